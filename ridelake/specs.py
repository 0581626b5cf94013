"""Table specifications for every layer of the lake.

A :class:`TableSpec` names a table, its columns in file order, the length limit
of each text column, the columns that must never be NULL and the columns
documented as its key.  Bronze and silver share the landing layout; gold holds
the star schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType = field(default_factory=StringType)
    limit: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.limit for c in self.columns if c.limit is not None}

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``: VARCHAR for limited text, NOT NULL left to the write plan."""
        parts = []
        for c in self.columns:
            sql_type = f"VARCHAR({c.limit})" if c.limit is not None else c.dtype.simpleString().upper()
            parts.append(f"`{c.name}` {sql_type}")
        return ", ".join(parts)


def _text(name: str, limit: int = 50) -> Column:
    return Column(name, StringType(), limit)


# Landing entities: field names in file order with their silver length limits
# (50 characters unless stated: riders.address 100, stations.name 75,
# trips.rideable_type 75).
ENTITY_COLUMNS: dict[str, tuple[Column, ...]] = {
    "riders": (
        _text("rider_id"), _text("first"), _text("last"), _text("address", 100),
        _text("birthday"), _text("account_start_date"), _text("account_end_date"),
        _text("is_member"),
    ),
    "stations": (_text("station_id"), _text("name", 75), _text("latitude"), _text("longitude")),
    "trips": (
        _text("trip_id"), _text("rideable_type", 75), _text("start_at"), _text("ended_at"),
        _text("start_station_id"), _text("end_station_id"), _text("rider_id"),
    ),
    "payments": (_text("payment_id"), _text("date"), _text("amount"), _text("rider_id")),
}

ENTITIES: tuple[str, ...] = ("riders", "stations", "trips", "payments")

ENTITY_KEYS: dict[str, str] = {
    "riders": "rider_id",
    "stations": "station_id",
    "trips": "trip_id",
    "payments": "payment_id",
}


def bronze_spec(entity: str) -> TableSpec:
    cols = tuple(Column(c.name, StringType()) for c in ENTITY_COLUMNS[entity])
    return TableSpec(f"bronze_{entity}", "bronze", cols, (ENTITY_KEYS[entity],))


def silver_spec(entity: str) -> TableSpec:
    return TableSpec(f"silver_{entity}", "silver", ENTITY_COLUMNS[entity], (ENTITY_KEYS[entity],))


ARCHIVE_TRIP_COLUMNS: tuple[str, ...] = tuple(c.name for c in ENTITY_COLUMNS["trips"])

GOLD_TRIPS = TableSpec(
    "gold_trips", "gold",
    (
        Column("trip_id", StringType(), 100),
        Column("trip_counter", IntegerType(), required=True),
        Column("start_at_time_id", IntegerType(), required=True),
        Column("start_at_date_id", LongType(), required=True),
        Column("end_at_time_id", IntegerType(), required=True),
        Column("end_at_date_id", LongType(), required=True),
        Column("total_trip_time_seconds", IntegerType(), required=True),
        Column("user_id", IntegerType(), required=True),
        Column("rideable_type", StringType(), 100),
        Column("age", IntegerType()),
        Column("start_station_id", StringType(), 50),
        Column("end_station_id", StringType(), 50),
        Column("age_at_ride", IntegerType()),
    ),
    partition_by=("start_at_date_id",),
)

GOLD_PAYMENTS = TableSpec(
    "gold_payments", "gold",
    (
        Column("payment_id", IntegerType()),
        Column("user_id", IntegerType(), required=True),
        Column("payment_date_id", LongType(), required=True),
        Column("payment_amount", DecimalType(12, 2), required=True),
    ),
    ("payment_id",),
)

GOLD_USERS = TableSpec(
    "gold_users", "gold",
    (
        Column("user_id", IntegerType()),
        Column("address", StringType(), 100),
        Column("first_name", StringType(), 100),
        Column("second_name", StringType(), 100),
        Column("birth_date", DateType()),
        Column("is_member", BooleanType()),
        Column("member_start_date_id", LongType()),
        Column("member_end_date_id", LongType()),
    ),
    ("user_id",),
)

GOLD_STATIONS = TableSpec(
    "gold_stations", "gold",
    (
        Column("station_id", StringType(), 50),
        Column("station_name", StringType(), 75),
        Column("station_latitude", FloatType()),
        Column("station_longitude", FloatType()),
    ),
    ("station_id",),
)

GOLD_DATE = TableSpec(
    "gold_date", "gold",
    (
        Column("date_id", LongType()),
        Column("day", IntegerType(), required=True),
        Column("month", IntegerType(), required=True),
        Column("year", IntegerType(), required=True),
        Column("day_of_week", StringType(), 100, required=True),
        Column("quarter", IntegerType(), required=True),
    ),
    ("date_id",),
)

GOLD_TIME = TableSpec(
    "gold_time", "gold",
    (
        Column("time_id", IntegerType()),
        Column("hour", IntegerType(), required=True),
        Column("min", IntegerType(), required=True),
        Column("second", IntegerType(), required=True),
    ),
    ("time_id",),
)

GOLD_RIDER_HISTORY = TableSpec(
    "gold_rider_history", "gold",
    (
        Column("user_id", IntegerType(), required=True),
        Column("address", StringType()),
        Column("first_name", StringType()),
        Column("second_name", StringType()),
        Column("birth_date", DateType()),
        Column("is_member", BooleanType()),
        Column("member_start_date_id", LongType()),
        Column("member_end_date_id", LongType()),
        Column("valid_from", DateType(), required=True),
        Column("valid_to", DateType()),
        Column("is_current", BooleanType(), required=True),
    ),
    ("user_id", "valid_from"),
)

GOLD_RIDER_SEGMENTS = TableSpec(
    "gold_rider_segments", "gold",
    (
        Column("user_id", IntegerType(), required=True),
        Column("rides", LongType()),
        Column("commute_share", DoubleType()),
        Column("weekend_share", DoubleType()),
        Column("long_share", DoubleType()),
        Column("segment", StringType()),
    ),
    ("user_id",),
)

# Rides for anyone to read: nothing in it says who rode.
PUBLIC_TRIPS = TableSpec(
    "public_trips", "public",
    (
        Column("trip_id", StringType()),
        Column("rideable_type", StringType()),
        Column("started_at", TimestampType()),
        Column("ended_at", TimestampType()),
        Column("start_station_id", StringType()),
        Column("start_station_name", StringType()),
        Column("start_latitude", FloatType()),
        Column("start_longitude", FloatType()),
        Column("end_station_id", StringType()),
        Column("end_station_name", StringType()),
        Column("end_latitude", FloatType()),
        Column("end_longitude", FloatType()),
        Column("is_member", BooleanType()),
    ),
)

GOLD_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (GOLD_PAYMENTS, GOLD_STATIONS, GOLD_TRIPS, GOLD_DATE, GOLD_TIME, GOLD_USERS)
}

# Quarantines: source rows that cannot enter a gold fact, with the first reason.
QUARANTINE_TRIPS = TableSpec(
    "quarantine_trips", "quarantine",
    (Column("trip_id", StringType()), Column("rider_id", StringType()), Column("reason", StringType())),
)

QUARANTINE_PAYMENTS = TableSpec(
    "quarantine_payments", "quarantine",
    (Column("payment_id", StringType()), Column("rider_id", StringType()), Column("reason", StringType())),
)
