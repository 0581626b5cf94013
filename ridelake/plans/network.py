"""Questions about the network that rides span between stations: whole journeys and travel times.

Both answers grow step by step, by one station or one route at a time.  Each step is a Spark
job over what the last one found new, kept in the shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.star import Star, parts_for
from ridelake.session import materialize


def day_paths(star: Star) -> DataFrame:
    """(user_id, path): the stations that a rider passes within a day, in order; equal paths of a rider appear once."""
    start, end = F.col("start_at_date_id") + F.col("start_at_time_id"), F.col("end_at_date_id") + F.col("end_at_time_id")
    rides = F.sort_array(F.collect_list(F.struct(start.alias("s"), end.alias("e"), "trip_id", "start_station_id", "end_station_id")))
    trips = star.trips.repartition(parts_for(star.trips), "user_id")
    days = trips.groupBy("user_id", "start_at_date_id").agg(rides.alias("rides"))
    ends = F.flatten(F.transform("rides", lambda r: F.array(r.start_station_id, r.end_station_id)))
    days = days.select("user_id", F.filter(ends, lambda s: s.isNotNull()).alias("ends"))
    path = F.expr("filter(ends, (s, i) -> i = 0 OR s != ends[greatest(i - 1, 0)])")
    return days.select("user_id", path.alias("path")).distinct()


def frequent_station_sequences(star: Star, least_riders: int = 5, least_share: float = 0.0005) -> DataFrame:
    """Sequences of three or more stations that many riders pass within a day, with or without others in between.

    A sequence is frequent only if what it starts with is.  So each step extends the frequent
    sequences of the last one by every station that follows later in the same paths.  It is enough to know where a
    path first completes a sequence, as all its continuations follow there.
    """
    least = max(least_riders, star.trips.agg(F.count_distinct("user_id") * F.lit(least_share)).first()[0] or 0)
    paths = materialize(day_paths(star).where(F.size("path") > 2))
    found, reached = [], paths.select("user_id", "path", F.array().cast("array<string>").alias("stations"), F.lit(0).alias("until"))
    while True:
        rest = reached.withColumn("rest", F.expr("slice(path, until + 1, size(path))"))
        longer = rest.withColumn("next", F.explode(F.array_distinct("rest"))).where(
            ~F.col("next").eqNullSafe(F.get("stations", F.size("stations") - 1))
        )
        longer = materialize(longer.select(
            "user_id", "path", F.concat("stations", F.array("next")).alias("stations"),
            (F.col("until") + F.array_position("rest", F.col("next"))).cast("int").alias("until"),
        ))
        frequent = longer.groupBy("stations").agg(F.count_distinct("user_id").alias("riders")).where(F.col("riders") >= least)
        frequent = materialize(frequent)
        found.append(frequent.where(F.size("stations") > 2))
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        reached = longer.join(frequent.select("stations"), "stations", "left_semi").where(F.col("until") < F.size("path"))


def station_routes(star: Star, least_rides: int = 5) -> DataFrame:
    """(start, end, seconds): the median ride time of each pair of different stations with enough rides."""
    rides = star.trips.where((F.col("total_trip_time_seconds") > 0) & (F.col("start_station_id") != F.col("end_station_id")))
    return rides.groupBy(F.col("start_station_id").alias("start"), F.col("end_station_id").alias("end")).agg(
        F.median("total_trip_time_seconds").alias("seconds"), F.count("*").alias("rides")
    ).where(F.col("rides") >= least_rides).drop("rides")


LEGS = 1 << 20
"""A journey is one number, its half seconds times this plus its legs: the smaller the better, and adding a route adds numbers."""


def station_travel_times(star: Star) -> DataFrame:
    """The quickest journey between any two stations over one or more routes, with the fewest routes if several are as quick.

    Each round adds one route to those journeys that the last round made quicker, and ends when none was.  A
    route that other routes beat is no part of a quickest journey, so later rounds leave it out.
    """
    routes = materialize(station_routes(star))
    best = routes.select("start", "end", ((F.col("seconds") * 2).cast("long") * LEGS + 1).alias("best"))
    newest = best
    while True:
        onward = best.where(F.col("best") % LEGS == 1).select(F.col("start").alias("end"), F.col("end").alias("stop"), F.col("best").alias("more"))
        longer = newest.join(onward, "end").where(F.col("start") != F.col("stop")).select(
            "start", F.col("stop").alias("end"), (F.col("best") + F.col("more")).alias("offer")
        )
        longer = longer.groupBy("start", "end").agg(F.min("offer").alias("offer"))
        quicker = F.col("offer").isNotNull() & (F.col("best").isNull() | (F.col("offer") < F.col("best")))
        both = best.join(longer, ["start", "end"], "full_outer").withColumn("quicker", quicker)
        both = materialize(both.select("start", "end", F.when(F.col("quicker"), F.col("offer")).otherwise(F.col("best")).alias("best"), "quicker"))
        best, newest = both.drop("quicker"), both.where("quicker").drop("quicker")
        if newest.isEmpty():
            return best.join(routes.withColumnRenamed("seconds", "direct"), ["start", "end"], "left").select(
                F.col("start").alias("from_station_id"), F.col("end").alias("to_station_id"),
                (F.shiftright("best", 20) / 2).alias("seconds"), (F.col("best") % LEGS).cast("int").alias("legs"),
                F.col("direct").alias("direct_seconds"),
            )
