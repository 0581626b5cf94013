"""Audits of the sources and the gold tables: length limits, required columns,
primary and foreign keys, quarantined rows and a column profile.

Every audit is one distributed aggregation.  Column-wise audits unpivot the
table to (column, value) first so that a single grouped pass covers every
column, with map-side combining of repeated values.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.parse import day_first_minute, iso_date, to_int, to_money
from ridelake.operators.contracts import column_lengths, key_violations, reference_violations
from ridelake.operators.star import Landing, Star, fact_payments, fact_trips, parts_for
from ridelake.specs import ENTITIES, ENTITY_COLUMNS, ENTITY_KEYS, GOLD_PAYMENTS, GOLD_TRIPS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _long_form(landing: Landing) -> DataFrame:
    """Every source value as (table_name, column_name, value, n) with multiplicities."""
    return _union(
        [column_lengths(landing.table(e), e, [c.name for c in ENTITY_COLUMNS[e]]) for e in ENTITIES]
    )


def _columns(spark) -> DataFrame:
    rows = [(e, c.name, i, c.limit) for e in ENTITIES for i, c in enumerate(ENTITY_COLUMNS[e])]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, char_limit int")


def varchar_violations(landing: Landing) -> DataFrame:
    """Per source column: values that would fail the silver write, values that would be cut,
    and the longest untrimmed value.

    Only counts and maxima are needed, so each table is reduced by one global
    aggregation (partial per task, one row per table in the shuffle) and the
    single result row is unpivoted to one row per column.
    """
    frames = []
    for entity in ENTITIES:
        df = landing.table(entity)
        aggs, names = [], []
        for c in ENTITY_COLUMNS[entity]:
            v, limit = F.col(c.name), c.limit
            aggs += [
                F.count(F.when(F.length(F.rtrim(v)) > limit, 1)).alias(f"{c.name}__violations"),
                F.count(F.when((F.length(v) > limit) & (F.length(F.rtrim(v)) <= limit), 1)).alias(f"{c.name}__cut"),
                F.max(F.length(v)).alias(f"{c.name}__max"),
            ]
            names.append(c.name)
        row = df.agg(*aggs)
        stacked = row.select(
            F.explode(
                F.array(*[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.lit(next(c.limit for c in ENTITY_COLUMNS[entity] if c.name == n)).alias("char_limit"),
                        F.col(f"{n}__violations").alias("violations"),
                        F.col(f"{n}__cut").alias("cut_values"),
                        F.col(f"{n}__max").alias("max_length"),
                    )
                    for n in names
                ])
            ).alias("r")
        )
        frames.append(
            stacked.select(
                F.lit(entity).alias("table_name"), "r.column_name", F.col("r.char_limit").cast("int").alias("char_limit"),
                F.col("r.violations").cast("bigint").alias("violations"),
                F.col("r.cut_values").cast("bigint").alias("cut_values"),
                F.col("r.max_length").cast("int").alias("max_length"),
            )
        )
    return _union(frames)


def source_profile(landing: Landing) -> DataFrame:
    """Per source column: rows, repeated rows of the table, NULLs, distinct values, lengths, blank padding."""
    spark = landing.trips.sparkSession
    long = _long_form(landing)
    length = F.length("value")
    per_column = long.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
        F.sum(F.when(F.col("value").rlike("^ | $"), F.col("n")).otherwise(0)).cast("bigint").alias("blank_padded"),
    )
    repeats = _union(
        [
            landing.table(e)
            .groupBy(*[c.name for c in ENTITY_COLUMNS[e]])
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
            .select(F.lit(e).alias("table_name"), F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"))
            for e in ENTITIES
        ]
    )
    limits = _columns(spark).select("table_name", "column_name", "position")
    return (
        per_column.join(F.broadcast(limits), ["table_name", "column_name"], "inner")
        .join(F.broadcast(repeats), "table_name", "inner")
        .select("table_name", "column_name", "rows", "repeated_rows", "nulls", "distinct_values",
                "min_length", "max_length", "blank_padded")
    )


def gold_not_null_violations(landing: Landing, as_of: str | dt.date | None = None) -> DataFrame:
    """Per required gold column: deduplicated fact rows where it is NULL, before the write's check."""
    trips = fact_trips(landing.trips, landing.riders, as_of, checked=False)
    pays = fact_payments(landing.payments, landing.riders, checked=False)

    def nulls(df: DataFrame, spec) -> DataFrame:
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in spec.required])
        return counts.unpivot([], spec.required, "column_name", "null_rows").select(
            F.lit(spec.name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
        )

    return nulls(trips, GOLD_TRIPS).unionByName(nulls(pays, GOLD_PAYMENTS))


def primary_key_violations(landing: Landing, as_of: str | dt.date | None = None, star: Star | None = None) -> DataFrame:
    """NULL or repeated keys of the four sources (raw text) and of the gold tables.

    ``star`` supplies already built gold tables; without it they are derived
    from ``landing``.
    """
    gold = star or Star.build(landing, as_of)
    parts = {e: parts_for(landing.table(e)) for e in ENTITIES}
    frames = [key_violations(landing.table(e), ENTITY_KEYS[e], e, parts[e]) for e in ENTITIES]
    frames += [
        key_violations(gold.users, "user_id", "gold_users", parts["riders"]),
        key_violations(gold.stations, "station_id", "gold_stations", parts["stations"]),
        key_violations(gold.trips, "trip_id", "gold_trips", parts["trips"]),
        key_violations(gold.payments, "payment_id", "gold_payments", parts["payments"]),
    ]
    return _union(frames)


def foreign_key_violations(landing: Landing) -> DataFrame:
    """Child references to riders and stations that are NULL or match no parent as exact text."""
    return _union(
        [
            reference_violations(landing.trips, "rider_id", landing.riders, "rider_id", "trips.rider_id"),
            reference_violations(landing.payments, "rider_id", landing.riders, "rider_id", "payments.rider_id"),
            reference_violations(landing.trips, "start_station_id", landing.stations, "station_id", "trips.start_station_id"),
            reference_violations(landing.trips, "end_station_id", landing.stations, "station_id", "trips.end_station_id"),
        ]
    )


def _known_riders(landing: Landing) -> DataFrame:
    return (
        landing.riders.where(F.col("rider_id").isNotNull())
        .select("rider_id")
        .distinct()
        .withColumn("_known", F.lit(True))
    )


def trips_rejected(landing: Landing) -> DataFrame:
    """Trip rows that cannot enter gold_trips, with the first reason that applies."""
    _, st = day_first_minute("start_at")
    _, et = day_first_minute("ended_at")
    marked = landing.trips.join(_known_riders(landing), "rider_id", "left")
    reason = (
        F.when(st.isNull() | et.isNull(), "bad_time")
        .when(F.col("rider_id").isNull(), "null_rider")
        .when(F.col("_known").isNull(), "unknown_rider")
    )
    return marked.select("trip_id", "rider_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def payments_rejected(landing: Landing) -> DataFrame:
    """Payment rows that cannot enter gold_payments or enter it damaged, with the first reason."""
    marked = landing.payments.join(_known_riders(landing), "rider_id", "left")
    reason = (
        F.when(iso_date("date").isNull(), "bad_date")
        .when(to_money("amount").isNull(), "bad_amount")
        .when(F.col("rider_id").isNull(), "null_rider")
        .when(F.col("_known").isNull(), "unknown_rider")
        .when(to_int("payment_id").isNull(), "bad_payment_id")
    )
    return marked.select("payment_id", "rider_id", reason.alias("reason")).where(F.col("reason").isNotNull())
