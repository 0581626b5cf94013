"""Approximate and sampled answers: distinct riders, duration quantiles, busiest routes
and a sampled weekday profile.

Distinct riders are estimated with Spark's built-in HyperLogLog++ sketches, which merge
map-side, so a hot station costs one sketch per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.keys import date_of_key, weekday_code
from ridelake.operators.quantiles import counted_quantiles
from ridelake.operators.star import Star

DISTINCT_RSD = 0.01
SAMPLE_FRACTION = 0.01


def approx_distinct_riders_per_station_month(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct riders per start station and month (HyperLogLog++, relative error ``rsd``)."""
    d = date_of_key("start_at_date_id")
    return (
        star.trips.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("riders_estimate"))
    )


def approx_duration_quantiles_per_station(star: Star) -> DataFrame:
    """Median, 90th and 99th percentile ride length per start station; each value is an observed duration.

    Rides last whole minutes, so a station has few different lengths, and counting them gives the quantiles without an error.
    """
    rides = star.trips.where(F.col("start_station_id").isNotNull()).withColumnRenamed("start_station_id", "station_id")
    seconds = rides.withColumn("seconds", F.col("total_trip_time_seconds").cast("double"))
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return counted_quantiles(seconds, "station_id", "seconds", shares, F.sum("n").alias("rides")).select("station_id", "rides", *shares)


def approx_top_routes(star: Star, top: int = 20) -> DataFrame:
    """The ``top`` busiest ordered routes with their ride counts.

    Route counts are bounded by the number of station pairs, and partial
    aggregation shrinks each partition to one row per route before the
    shuffle, so the counts are exact at the cost of a sketch; the reported
    estimate is the exact count.
    """
    per_route = (
        star.trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.sum("trip_counter").cast("bigint").alias("rides_estimate"))
    )
    return per_route.orderBy(
        F.col("rides_estimate").desc(), F.col("start_station_id"), F.col("end_station_id")
    ).limit(top)


def sampled_ride_time_by_weekday(star: Star, fraction: float = SAMPLE_FRACTION, seed: int | None = None) -> DataFrame:
    """Rides and mean ride length per start weekday, estimated from a Bernoulli sample of rides."""
    sample = star.trips.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = round(1 / fraction)
    return (
        sample.withColumn("day_of_week", weekday_code(date_of_key("start_at_date_id")))
        .groupBy("day_of_week")
        .agg(
            F.count(F.lit(1)).alias("sampled"),
            F.avg("total_trip_time_seconds").alias("est_avg_seconds"),
        )
        .select("day_of_week", "sampled", (F.col("sampled") * scale).cast("bigint").alias("est_rides"), "est_avg_seconds")
    )
