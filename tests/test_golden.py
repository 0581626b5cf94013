"""Hand-written edge cases for the gold builders.

All rider, station, payment and trip rows here are made up for the test; they
cover quoted commas, repeats that only appear after typing, unknown and NULL
riders, zero-padded ids, rides over midnight, negative durations, a
daylight-saving change and malformed text.
"""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions.keys import date_key
from ridelake.operators.contracts import key_violations
from ridelake.operators.star import dim_stations, dim_users, fact_payments, fact_trips
from ridelake.specs import ENTITY_COLUMNS

AS_OF = dt.date(2022, 9, 25)


def text_frame(spark, entity, rows):
    schema = ", ".join(f"`{c.name}` string" for c in ENTITY_COLUMNS[entity])
    return spark.createDataFrame(rows, schema)


@pytest.fixture
def riders(spark):
    return text_frame(spark, "riders", [
        ("1", "Ada", "Lane", "1 Main St, Apt 2", "1990-06-15", "2019-04-23", None, "True"),
        ("2", "Bo", "King", "2 Oak Ave", "2000-03-01", "2020-01-10", "2021-12-01", "False"),
        ("3", "Cy", "Moss", "3 Elm Rd", None, "2020-07-01", None, "True"),
    ])


TRIPS = [
    ("R1", "classic", "12/02/2021 16:14", "12/02/2021 16:21", "525", "KA15", "1"),
    ("R1", "classic", "12/02/2021 16:14", "12/02/2021 16:21", "525", "KA15", "1"),
    ("R2", "electric", "13/02/2021 23:50", "14/02/2021 00:10", "KA15", None, "1"),
    ("R3", "docked", "01/03/2021 10:00", "01/03/2021 09:55", "KA15", "KA15", "2"),
    ("R4", "classic", "14/03/2021 01:50", "14/03/2021 03:10", "525", "525", "1"),
    ("R5", "classic", "12/02/2021 08:00", "12/02/2021 08:30", "525", "525", "99"),
]


def test_fact_trips_golden(spark, riders):
    out = fact_trips(text_frame(spark, "trips", TRIPS), riders, AS_OF).orderBy("trip_id").collect()
    got = [
        (r.trip_id, r.start_at_time_id, r.start_at_date_id, r.end_at_time_id, r.end_at_date_id,
         r.total_trip_time_seconds, r.user_id, r.age, r.age_at_ride)
        for r in out
    ]
    assert got == [
        ("R1", 58440, 1613088000, 58860, 1613088000, 420, 1, 32, 30),
        ("R2", 85800, 1613174400, 600, 1613260800, 1200, 1, 32, 30),
        ("R3", 36000, 1614556800, 35700, 1614556800, -300, 2, 22, 20),
        ("R4", 6600, 1615680000, 11400, 1615680000, 4800, 1, 32, 30),
    ]
    assert all(r.trip_counter == 1 for r in out)


def test_duration_in_a_source_time_zone(spark, riders):
    trips = text_frame(spark, "trips", [TRIPS[4]])
    row = fact_trips(trips, riders, AS_OF, source_tz="America/Chicago").first()
    assert row.total_trip_time_seconds == 1200


@pytest.mark.parametrize("start", ["2021-02-12 16:14:56", "31/02/2021 10:00", "1/2/2021 6:14"])
def test_malformed_trip_time_fails_the_build(spark, riders, start):
    trips = text_frame(spark, "trips", [("X", "classic", start, "12/02/2021 16:21", "525", "525", "1")])
    with pytest.raises(Exception, match="NULL in required column"):
        fact_trips(trips, riders, AS_OF).collect()
    unchecked = fact_trips(trips, riders, AS_OF, checked=False).first()
    assert unchecked.start_at_date_id is None and unchecked.start_at_time_id is None


PAYMENTS = [
    ("1", "2021-02-01", "9.00", "1"),
    ("1", "2021-02-01", "9.0", "1"),
    ("2", "2021-04-01", "9.99", "1"),
    ("3", "2021-02-01", "12.50", "2"),
    ("4", "2021-02-01", "5.00", "99"),
    ("5", "2021-02-01", "5.00", None),
    ("6", "2021-02-01", "5.00", "001"),
    ("7", "2021-03-01", "9.00", "3"),
]


def test_fact_payments_golden(spark, riders):
    out = fact_payments(text_frame(spark, "payments", PAYMENTS), riders).orderBy("payment_id").collect()
    assert [tuple(r) for r in out] == [
        (1, 1, 1612137600, decimal.Decimal("9.00")),
        (2, 1, 1617235200, decimal.Decimal("9.99")),
        (3, 2, 1612137600, decimal.Decimal("12.50")),
        (7, 3, 1614556800, decimal.Decimal("9.00")),
    ]


def test_bad_amount_fails_and_bad_id_loads_as_null(spark, riders):
    bad_amount = text_frame(spark, "payments", [("8", "2021-02-01", "abc", "1")])
    with pytest.raises(Exception, match="NULL in required column"):
        fact_payments(bad_amount, riders).collect()
    bad_ids = text_frame(spark, "payments", [("x", "2021-02-01", "1.00", "1"), ("7.9", "2021-02-02", "1.00", "1")])
    gold = fact_payments(bad_ids, riders)
    assert [r.payment_id for r in gold.collect()] == [None, None]
    report = key_violations(gold, "payment_id", "gold_payments").collect()
    assert [(r.key_value, r.rows) for r in report] == [(None, 2)]


def test_dim_stations_merge_after_typing(spark):
    stations = text_frame(spark, "stations", [
        ("525", "Lake & Pine", "41.875", "-87.625"),
        ("525", "Lake and Pine", "41.875", "-87.625"),
        ("KA15", "Park & 5th", "41.75", "-87.5"),
        ("KA15", "Park & 5th", "41.750", "-87.50"),
    ])
    gold = dim_stations(stations)
    assert gold.count() == 3
    report = key_violations(gold, "station_id", "gold_stations").collect()
    assert [(r.key_value, r.rows) for r in report] == [("525", 2)]


def test_dim_users_conversions(spark, riders):
    extra = text_frame(spark, "riders", [
        ("4", "Di", "Ray", "4 Elm Rd" + " " * 100, "15/06/1990", "2020-01-01", "2019-01-01", " TRUE "),
        ("x", "Ed", "Roe", "5 Elm Rd", "1990-02-29", "bad", None, "yes"),
    ])
    rows = {r.first_name: r for r in dim_users(riders.unionByName(extra)).collect()}
    assert rows["Ada"].is_member is True and rows["Bo"].is_member is False
    assert rows["Di"].is_member is True and rows["Di"].birth_date is None and len(rows["Di"].address) == 100
    assert rows["Ed"].user_id is None and rows["Ed"].birth_date is None and rows["Ed"].is_member is None
    assert rows["Bo"].member_end_date_id == 1638316800
    assert rows["Ada"].member_end_date_id is None


def test_date_key_does_not_overflow(spark):
    row = spark.range(1).select(date_key(F.lit(dt.date(2038, 1, 20))).alias("k")).first()
    assert row.k == 2147558400
