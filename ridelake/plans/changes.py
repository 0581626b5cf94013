"""Changes between successive versions of the gold tables, one version for each date on which files landed.

No version is built.  Every gold row is given the stretch of dates at which it exists, which follows from
the stretches of the lines it is made of.  Where stretches of equal rows touch or overlap they are one.  A
row is added where its stretch begins and removed where it ends, so the work grows with the
landed lines, not with lines times versions.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.contracts import enforce_not_null, enforce_varchar
from ridelake.operators.star import convert_payments, convert_trips, dim_stations, dim_users, rider_keys
from ridelake.plans.pipeline import EXTRACT_KEYS, UNDATED, file_date, land_files
from ridelake.sources.tables import path_overwrite
from ridelake.specs import GOLD_PAYMENTS, GOLD_STATIONS, GOLD_TRIPS, GOLD_USERS, TableSpec, silver_spec

STRETCH = ("since", "until")
FOREVER = dt.date.max


def merged_stretches(rows: DataFrame) -> DataFrame:
    """Equal rows with stretches [since, until) that touch or overlap, as one row with the whole stretch."""
    values = [c for c in rows.columns if c not in STRETCH]
    rows = rows.where("since < until").distinct()
    same = Window.partitionBy(*values).orderBy("since", "until")
    before = F.max("until").over(same.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("starts", F.coalesce(F.col("since") > before, F.lit(True)).cast("int"))
    numbered = starts.withColumn("stretch", F.sum("starts").over(same.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*values, "stretch").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("stretch")


def extract_stretches(lines: DataFrame, key: str) -> DataFrame:
    """Lines of full extracts, each counting until the next extract that lists its id."""
    dates = lines.select(F.col(key).alias("id"), F.col("since").alias("listed")).distinct()
    until = F.lead("listed", 1, FOREVER).over(Window.partitionBy("id").orderBy("listed"))
    dates = dates.withColumn("until", until)
    return lines.join(dates, F.col(key).eqNullSafe(F.col("id")) & (F.col("since") == F.col("listed"))).drop("id", "listed")


def gold_stretches(files: DataFrame, root: str, as_of: str | dt.date | None = None) -> dict[TableSpec, DataFrame]:
    """Every row that a gold table ever had, with the stretches of landing dates at which it had it."""
    lines = {}
    for entity, rows in land_files(files, root).items():
        spec = silver_spec(entity)
        dated = enforce_varchar(rows.withColumn("since", F.coalesce(file_date(), F.lit(UNDATED))), spec).select(*spec.names, "since")
        lines[entity] = extract_stretches(dated, EXTRACT_KEYS[entity]) if entity in EXTRACT_KEYS else dated.withColumn("until", F.lit(FOREVER))

    births = merged_stretches(rider_keys(lines["riders"], *STRETCH)).withColumnsRenamed({"since": "known", "until": "left"})
    since = F.greatest("since", "known")
    trips = lines["trips"].join(births, "rider_id").withColumn("since", since).withColumn("until", F.col("left")).where("since < until")
    payments = lines["payments"].join(births.groupBy("rider_id").agg(F.min("known").alias("known")), "rider_id").withColumn("since", since)
    return {
        GOLD_TRIPS: enforce_not_null(convert_trips(trips, as_of, None, *STRETCH), GOLD_TRIPS),
        GOLD_PAYMENTS: enforce_not_null(convert_payments(payments, *STRETCH), GOLD_PAYMENTS),
        GOLD_USERS: dim_users(lines["riders"], *STRETCH),
        GOLD_STATIONS: dim_stations(lines["stations"], *STRETCH),
    }


def gold_change_feed(files: DataFrame, root: str, as_of: str | dt.date | None = None) -> DataFrame:
    """Write the rows that each landing date added to and removed from each gold table, and return their numbers by key.

    The rows lie below ``gold/changes`` in one dataset for each table, with ``version_date``
    and ``change``.  Lines without a date count from the first one.  Applied in order of date to empty tables, the changes
    give the tables of :func:`ridelake.plans.pipeline.landing_to_gold`.
    """
    spark = files.sparkSession
    first = files.select(F.min(file_date("path"))).first()[0]
    feed = []
    for spec, rows in gold_stretches(files, root, as_of).items():
        merged = merged_stretches(rows.withColumn("since", F.greatest("since", F.lit(first))))
        events = F.array(F.struct(F.col("since").alias("version_date"), F.lit("added").alias("change")), F.struct(F.col("until").alias("version_date"), F.lit("removed").alias("change")))
        changes = merged.select(F.explode(events).alias("event"), *spec.names).select("event.*", *spec.names).where(F.col("version_date") < FOREVER)
        path = path_overwrite(changes, f"{root.rstrip('/')}/gold/changes/{spec.name}")
        key = F.col(CHANGE_KEYS[spec]).cast("string").alias("key_value")
        feed.append(spark.read.parquet(path).groupBy("version_date", F.lit(spec.name).alias("table_name"), key).agg(
            F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "removed").alias("removed")
        ))
    return reduce(DataFrame.unionByName, feed)


CHANGE_KEYS = {GOLD_TRIPS: "trip_id", GOLD_PAYMENTS: "payment_id", GOLD_USERS: "user_id", GOLD_STATIONS: "station_id"}
"""The column that names a row of each gold table in the feed."""
