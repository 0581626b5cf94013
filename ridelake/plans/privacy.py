"""How far the public release of rides gives riders away, and the mildest coarsening that is enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.star import Star, parts_for
from ridelake.plans.stations import station_positions

TIME_LEVELS = ("minute", "hour", "day", "month")
"""Levels of the start time from fine to coarse."""

PLACE_LEVELS = {"station": None, "hundredth": 100, "tenth": 10, "none": None}
"""Levels of the start station from fine to coarse, with the parts of a degree."""


def coarse_place(level: str) -> Column:
    """The start station, the cell of the grid that it lies in, or one place for all."""
    if level == "station":
        return F.col("start_station_id")
    if level == "none":
        return F.lit(None).cast("string")
    lat, lon = (F.floor(F.col(c).cast("double") * PLACE_LEVELS[level]).cast("string") for c in ("lat", "lon"))
    return F.concat(lat, F.lit("/"), lon)


def release_reidentification_risk(star: Star, least_riders: int = 5, most_exposed: float = 0.05) -> DataFrame:
    """For each way to coarsen time and place, the rides that a passer-by could tie to fewer than ``least_riders`` riders.

    Rides that share their coarsened start time, place and bike type are one group.  The
    chosen way leaves at most ``most_exposed`` of the rides exposed, with as many groups as possible.

    All groups of a day lie within the rides of that day and bike type, and those of a month are made of them.  So rides are
    shuffled once, and each level of time is summed up from the finer one.  A group needs to
    know no more than ``least_riders`` of its riders, and it carries the results of the finer groups in it.
    """
    minute = F.floor((F.col("start_at_date_id") + F.col("start_at_time_id")) / 60)
    rides = star.trips.select("user_id", "rideable_type", "start_station_id", minute.alias("minute"), F.floor(minute / 1440).cast("int").alias("day"))
    placed = rides.join(station_positions(star).withColumnRenamed("station_id", "start_station_id"), "start_station_id", "left")
    places = [F.struct(F.lit(i).alias("p"), place.alias("place")) for i, place in enumerate(map(coarse_place, PLACE_LEVELS))]
    dealt = placed.repartition(parts_for(star.trips), "rideable_type", "day")
    groups = dealt.select("user_id", "rideable_type", "day", "minute", F.inline(F.array(*places)))

    times = [["day", "minute"], ["day", F.floor(F.col("minute") / 60).alias("minute")], ["day"], [F.trunc(F.date_from_unix_date("day"), "month").alias("day")]]
    riders, count, found = F.collect_set("user_id"), F.count("*"), []
    for t, time in enumerate(times):
        finer = [F.sum(c).alias(c) for c in found]
        groups = groups.groupBy("p", "place", "rideable_type", *time).agg(riders.alias("riders"), count.alias("rides"), *finer)
        exposed = F.when(F.size("riders") < least_riders, F.col("rides")).otherwise(0)
        groups = groups.withColumn("riders", F.slice("riders", 1, least_riders)).withColumns({f"groups{t}": F.lit(1), f"exposed{t}": exposed})
        riders, count = F.array_distinct(F.flatten(F.collect_set("riders"))), F.sum("rides")
        found += [f"groups{t}", f"exposed{t}"]
    totals = groups.groupBy("p").agg(F.sum("rides").alias("rides"), *[F.sum(c).alias(c) for c in found])
    each = [F.struct(F.lit(t).alias("t"), F.col(f"groups{t}").alias("groups"), F.col(f"exposed{t}").alias("exposed_rides")) for t in range(len(times))]
    risk = totals.select("p", "rides", F.inline(F.array(*each)))
    names = [(i, j, t, p) for i, t in enumerate(TIME_LEVELS) for j, p in enumerate(PLACE_LEVELS)]
    pairs = star.trips.sparkSession.createDataFrame(names, "t int, p int, time_level string, place_level string")
    risk = pairs.join(risk, ["t", "p"], "left").withColumn("exposed_share", F.coalesce(F.col("exposed_rides") / F.col("rides"), F.lit(0.0)))
    enough = F.col("exposed_share") <= most_exposed
    best = Window.partitionBy().orderBy(F.desc(enough), F.desc("groups"), "t", "p")
    return risk.select(
        "time_level", "place_level", F.coalesce("groups", F.lit(0)).alias("groups"), F.coalesce("exposed_rides", F.lit(0)).alias("exposed_rides"),
        "exposed_share", (enough & (F.row_number().over(best) == 1)).alias("chosen"),
    )
