"""Column functions and generated series, one behaviour each."""

import datetime as dt

from pyspark.sql import functions as F

from ridelake.functions.keys import age_years, date_of_key, duration_seconds, floor_div, time_key, time_parts, weekday_code
from ridelake.functions.parse import (
    day_first_minute,
    day_first_minute_second,
    iso_date,
    pad_seconds,
    parse_date,
    parse_timestamp,
    to_float,
    to_int,
    to_money,
    truthy,
)


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_strict_integer_and_number_parsing(spark):
    r = one(spark, to_int(F.lit("007")).alias("a"), to_int(F.lit("7.9")).alias("b"), to_int(F.lit(" 7")).alias("c"),
            to_int(F.lit("99999999999")).alias("d"), to_int(F.lit("-12")).alias("e"),
            to_float(F.lit("41.7500")).alias("f"), to_float(F.lit("north")).alias("g"),
            to_money(F.lit("12.995")).alias("h"), to_money(F.lit("abc")).alias("i"))
    assert (r.a, r.b, r.c, r.d, r.e) == (7, None, None, None, -12)
    assert abs(r.f - 41.75) < 1e-6 and r.g is None
    assert str(r.h) == "13.00" and r.i is None


def test_dates_and_flags(spark):
    r = one(spark, iso_date(F.lit("2021-02-29")).alias("a"), iso_date(F.lit("2020-02-29")).alias("b"),
            iso_date(F.lit("15/06/1990")).alias("c"), parse_date(F.lit("15/06/1990 10:00"), "dd/MM/yyyy HH:mm").alias("d"),
            truthy(F.lit(" True ")).alias("e"), truthy(F.lit("FALSE")).alias("f"), truthy(F.lit("yes")).alias("g"))
    assert (r.a, r.b, r.c, r.d) == (None, dt.date(2020, 2, 29), None, dt.date(1990, 6, 15))
    assert (r.e, r.f, r.g) == (True, False, None)


def test_day_first_minute_and_timestamps(spark):
    d, s = day_first_minute(F.lit("29/02/2020 23:59"))
    bad_d, bad_s = day_first_minute(F.lit("29/02/2021 10:00"))
    late_d, late_s = day_first_minute(F.lit("01/01/2021 24:00"))
    ts = parse_timestamp(pad_seconds(F.lit("12/02/2021 16:14")), ("dd/MM/yyyy HH:mm:ss",))
    r = one(spark, d.alias("d"), s.alias("s"), bad_d.alias("bd"), bad_s.alias("bs"), late_s.alias("ls"),
            pad_seconds(F.lit(None).cast("string")).alias("p"), time_key(ts).alias("tk"), *[c.alias(f"t{i}") for i, c in enumerate(time_parts(ts))])
    assert (r.d, r.s, r.bd, r.bs, r.ls, r.p) == (dt.date(2020, 2, 29), 86340, None, None, None, None)
    assert (r.tk, r.t0, r.t1, r.t2) == (58440, 16, 14, 0)


def test_epoch_seconds_of_day_first_text(spark):
    texts = ("29/02/2020 23:59", "29/02/2021 10:00", "01/01/2021 24:00", "01/01/2021 10:60", "1/01/2021 10:00", "01/13/2021 10:00", None)
    r = one(spark, *[day_first_minute_second(F.lit(t).cast("string")).alias(f"s{i}") for i, t in enumerate(texts)])
    assert tuple(r) == (1583020740, None, None, None, None, None, None)


def test_a_final_line_break_is_malformed(spark):
    for end in ("\n", "\r", "\r\n", "\u2028"):
        day, seconds = day_first_minute(F.lit("29/02/2020 23:59" + end))
        assert tuple(one(spark, to_int(F.lit("7" + end)), iso_date(F.lit("2020-02-29" + end)), day, seconds)) == (None,) * 4


def test_a_duration_of_a_century_is_null(spark):
    late = duration_seconds(F.lit(dt.date(2021, 1, 1)), F.lit(0), F.lit(dt.date(2121, 1, 1)), F.lit(0))
    day = duration_seconds(F.lit(dt.date(2021, 1, 1)), F.lit(0), F.lit(dt.date(2021, 1, 2)), F.lit(60))
    assert tuple(one(spark, late, day)) == (None, 86460)


def test_keys_ages_and_floor_division(spark):
    r = one(spark, date_of_key(F.lit(1613088000)).alias("a"), weekday_code(F.lit(dt.date(2021, 2, 14))).alias("b"),
            age_years(F.lit(dt.date(2000, 3, 1)), F.lit(dt.date(2001, 3, 1))).alias("c"),
            floor_div(F.lit(-1), F.lit(300)).alias("d"), floor_div(F.lit(600), F.lit(300)).alias("e"))
    assert (r.a, r.b, r.c, r.d, r.e) == (dt.date(2021, 2, 12), "1", 0, -1, 2)
