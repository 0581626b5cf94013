"""Builders of the gold star schema from the silver (or landing) text tables.

Each builder is a pure function from DataFrames to a DataFrame made of
built-in expressions, so Catalyst prunes the rider columns nobody uses,
pushes the join's not-null filters into the scans and keeps every conversion
inside whole-stage code generation.

Joins to riders are on the *text* ``rider_id``: ``001`` does not match ``1``
and NULL matches nothing.  Duplicates are removed after conversion, so text
that differs only in spelling (``12.99`` / ``12.990``) merges, while different
rows sharing a key all stay.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.keys import age_years, date_key, duration_seconds
from ridelake.functions.parse import day_first_minute, iso_date, to_float, to_int, to_money, truthy
from ridelake.operators.contracts import enforce_not_null, varchar_cut
from ridelake.specs import GOLD_PAYMENTS, GOLD_TRIPS, ENTITY_COLUMNS

DEFAULT_AS_OF = dt.date(2023, 1, 1)

PARTS_PER_SPLIT = 8
"""Parts in which rides are compared, for each split of the source; rides take several times their stored size in memory."""


def parts_for(source: DataFrame) -> int:
    """Shuffle partitions for the rows of a stored table: more for more input, so that a task's share stays the same."""
    return PARTS_PER_SPLIT * source.rdd.getNumPartitions()


@dataclass(frozen=True)
class Landing:
    """The four text sources, columns named by position."""

    riders: DataFrame
    stations: DataFrame
    trips: DataFrame
    payments: DataFrame

    def table(self, entity: str) -> DataFrame:
        return getattr(self, entity)


def _as_date(d: str | dt.date | None) -> dt.date:
    if d is None:
        return DEFAULT_AS_OF
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def rider_keys(riders: DataFrame, *kept: str) -> DataFrame:
    """The rider attributes facts need, one row per distinct (rider_id, birth date) and columns in ``kept``."""
    return (
        riders.where(F.col("rider_id").isNotNull())
        .select(*kept, "rider_id", to_int("rider_id").alias("user_id"), iso_date("birthday").alias("birth_date"))
        .distinct()
    )


def trip_rows(
    trips: DataFrame, riders: DataFrame, as_of: str | dt.date | None = None, source_tz: str | None = None
) -> DataFrame:
    """Converted trips of known riders, before dedup and before the NOT NULL check.

    Each trip pairs with every distinct (rider_id, birth date) of its rider.
    """
    # The riders are the small side: with them in a hash table, the rides need not be sorted, however many there are.
    return convert_trips(trips.join(rider_keys(riders).hint("shuffle_hash"), "rider_id", "inner"), as_of, source_tz)


def convert_trips(trips: DataFrame, as_of: str | dt.date | None = None, source_tz: str | None = None, *kept: str) -> DataFrame:
    """Typed rows of trips that have their rider's ``user_id`` and ``birth_date``; columns in ``kept`` stay as they are.

    Times are ``dd/MM/yyyy HH:mm`` wall clock; each text is parsed once.
    """
    as_of = _as_date(as_of)
    sd, st = day_first_minute("start_at")
    ed, et = day_first_minute("ended_at")
    parsed = trips.select(
        *kept, "trip_id", "rideable_type", "start_station_id", "end_station_id", "user_id", "birth_date",
        sd.alias("_sd"), st.alias("_st"), ed.alias("_ed"), et.alias("_et"),
    )
    return parsed.select(
        *kept,
        "trip_id",
        F.lit(1).alias("trip_counter"),
        F.col("_st").alias("start_at_time_id"),
        date_key("_sd").alias("start_at_date_id"),
        F.col("_et").alias("end_at_time_id"),
        date_key("_ed").alias("end_at_date_id"),
        duration_seconds(F.col("_sd"), F.col("_st"), F.col("_ed"), F.col("_et"), source_tz).alias(
            "total_trip_time_seconds"
        ),
        "user_id",
        "rideable_type",
        age_years("birth_date", F.lit(as_of)).alias("age"),
        "start_station_id",
        "end_station_id",
        age_years("birth_date", F.col("_sd")).alias("age_at_ride"),
    )


def fact_trips(
    trips: DataFrame, riders: DataFrame, as_of: str | dt.date | None = None, source_tz: str | None = None,
    checked: bool = True,
) -> DataFrame:
    """``gold_trips``: distinct converted rides of known riders.

    With ``checked`` the required columns are guarded before the dedup, where
    they are grouping keys and cannot be pruned away: any NULL key, duration or
    user fails the job that evaluates the table.
    """
    rows = trip_rows(trips, riders, as_of, source_tz)
    if checked:
        rows = enforce_not_null(rows, GOLD_TRIPS)
    # Hardly any rides are equal, so dropping repeats before the shuffle too would only fill the memory of its tasks.
    # After it a task holds the rides of its part, so there are more parts for more input.
    return rows.repartition(parts_for(trips), "trip_id", "user_id", "start_at_date_id", "start_at_time_id").distinct()


def payment_rows(payments: DataFrame, riders: DataFrame) -> DataFrame:
    """Typed payments of known riders, before dedup and before the NOT NULL check."""
    known = riders.select("rider_id").where(F.col("rider_id").isNotNull())
    return convert_payments(payments.join(known.hint("shuffle_hash"), "rider_id", "left_semi"))


def convert_payments(payments: DataFrame, *kept: str) -> DataFrame:
    """Typed rows of payments; columns in ``kept`` stay as they are."""
    return payments.select(
        *kept,
        to_int("payment_id").alias("payment_id"),
        to_int("rider_id").alias("user_id"),
        date_key(iso_date("date")).alias("payment_date_id"),
        to_money("amount").alias("payment_amount"),
    )


def fact_payments(payments: DataFrame, riders: DataFrame, checked: bool = True) -> DataFrame:
    """``gold_payments``: distinct typed payments of riders that exist."""
    rows = payment_rows(payments, riders)
    if checked:
        rows = enforce_not_null(rows, GOLD_PAYMENTS)
    return rows.repartition(parts_for(payments), "payment_id", "user_id", "payment_date_id").distinct()


def _limit(entity: str, column: str) -> int:
    return next(c.limit for c in ENTITY_COLUMNS[entity] if c.name == column)


def dim_stations(stations: DataFrame, *kept: str) -> DataFrame:
    """``gold_stations``: distinct stations with 32-bit float coordinates (field 3 is latitude).

    Columns named in ``kept`` stay as they are.
    """
    return stations.select(
        *kept,
        "station_id",
        varchar_cut("name", _limit("stations", "name")).alias("station_name"),
        to_float("latitude").alias("station_latitude"),
        to_float("longitude").alias("station_longitude"),
    ).distinct()


def dim_users(riders: DataFrame, *kept: str) -> DataFrame:
    """``gold_users``: distinct converted riders; a user_id may repeat when other fields differ.

    Columns named in ``kept`` stay as they are.
    """
    return riders.select(
        *kept,
        to_int("rider_id").alias("user_id"),
        varchar_cut("address", _limit("riders", "address")).alias("address"),
        F.col("first").alias("first_name"),
        F.col("last").alias("second_name"),
        iso_date("birthday").alias("birth_date"),
        truthy("is_member").alias("is_member"),
        date_key(iso_date("account_start_date")).alias("member_start_date_id"),
        date_key(iso_date("account_end_date")).alias("member_end_date_id"),
    ).distinct()


def rider_history(extracts: DataFrame) -> DataFrame:
    """``gold_rider_history``: one row for each stretch of full extracts that list a user with the same values.

    ``extracts`` holds the text fields of all rider extracts and the date of each in ``extract_date``; a
    date whose extract lists nobody is a row of NULLs.  A user who is missing from an extract
    has left, and gets a new row on return.  Of different rows for a user in
    one extract, the greatest counts.
    """
    dates = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").collect()]
    spark = extracts.sparkSession
    order = spark.createDataFrame(list(enumerate(dates)), "number int, extract_date date")
    users = dim_users(extracts, "extract_date").where(F.col("user_id").isNotNull())
    values = [c for c in users.columns if c != "extract_date"]
    listed = users.groupBy("extract_date", "user_id").agg(F.max(F.struct(*values)).alias("row"))
    listed = listed.join(F.broadcast(order), "extract_date").select("number", "row.*")
    # Within equal values, the extract's number less the row's place stays the same as long as no extract is missing.
    stretch = F.col("number") - F.row_number().over(Window.partitionBy(*values).orderBy("number"))
    runs = listed.withColumn("stretch", stretch).groupBy(*values, "stretch").agg(
        F.min("number").alias("number"), (F.max("number") + 1).alias("until")
    )
    ends = order.select(F.col("number").alias("until"), F.col("extract_date").alias("valid_to"))
    dated = runs.join(F.broadcast(order), "number").join(F.broadcast(ends), "until", "left")
    return dated.select(*values, F.col("extract_date").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def user_profile(users: DataFrame) -> DataFrame:
    """One row per user_id: membership (true if any row says true, else false if any says false),
    earliest birth date, earliest account start and latest account end."""
    return (
        users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("is_member").alias("is_member"),
            F.min("birth_date").alias("birth_date"),
            F.min("member_start_date_id").alias("start_date_id"),
            F.max("member_end_date_id").alias("end_date_id"),
        )
    )


def station_names(stations: DataFrame) -> DataFrame:
    """One name per station id: the smallest by code point order (UTF-8 byte order)."""
    return stations.groupBy("station_id").agg(F.min("station_name").alias("station_name"))


@dataclass(frozen=True)
class Star:
    """The gold tables the questions read."""

    trips: DataFrame
    payments: DataFrame
    users: DataFrame
    stations: DataFrame

    @staticmethod
    def build(landing: Landing, as_of: str | dt.date | None = None, checked: bool = True) -> "Star":
        """Lazy gold tables derived from the text sources."""
        return Star(
            trips=fact_trips(landing.trips, landing.riders, as_of, checked=checked),
            payments=fact_payments(landing.payments, landing.riders, checked),
            users=dim_users(landing.riders),
            stations=dim_stations(landing.stations),
        )
