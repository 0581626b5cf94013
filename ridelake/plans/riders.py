"""Rider behaviour: activity, retention, closures, gaps, chains and overlaps.

Per-rider orderings are computed in two levels so that no rider's whole
history has to sit in one task: neighbours within a (rider, day) are found
with a window over that day's rides, and neighbours across days with a window
over one summary row per (rider, day).  Both windows are bounded by a day of
one rider's rides, or by the number of days, not by the rider's total rides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.keys import SECONDS_PER_DAY, date_of_key, month_index
from ridelake.operators.star import DEFAULT_AS_OF, Star, parts_for, user_profile
from ridelake.plans.rides import membership
from ridelake.plans.spend import spend_per_user


def monthly_active_riders(star: Star) -> DataFrame:
    """Per month: distinct riding users, how many of them are members, and rides."""
    d = date_of_key("start_at_date_id")
    per_user_month = star.trips.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "user_id").agg(
        F.sum("trip_counter").cast("bigint").alias("rides")
    )
    return (
        per_user_month.join(membership(star), "user_id", "left")
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("active_riders"),
            F.count(F.when(F.col("is_member"), 1)).alias("active_members"),
            F.sum("rides").cast("bigint").alias("rides"),
        )
    )


def rider_cohort_retention(star: Star) -> DataFrame:
    """Share of each account-start-month cohort riding k months later."""
    cohorts = (
        user_profile(star.users)
        .where(F.col("start_date_id").isNotNull())
        .select("user_id", month_index(date_of_key("start_date_id")).alias("cohort"))
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = star.trips.select("user_id", month_index(date_of_key("start_at_date_id")).alias("active")).distinct()
    offsets = (
        cohorts.join(active, "user_id", "inner")
        .withColumn("month_offset", (F.col("active") - F.col("cohort")).cast("int"))
        .where(F.col("month_offset") >= 0)
        .groupBy("cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return offsets.join(sizes, "cohort", "inner").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.pmod("cohort", F.lit(12)) + 1).cast("int"), F.lit(1)).alias(
            "cohort_month"
        ),
        "month_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def account_closures_by_month(star: Star) -> DataFrame:
    """Closed accounts per month of closure and membership, with their lifetime rides and spend."""
    closed = user_profile(star.users).where(F.col("end_date_id").isNotNull())
    rides = star.trips.groupBy("user_id").agg(F.sum("trip_counter").cast("bigint").alias("rides"))
    d = date_of_key("end_date_id")
    joined = closed.join(rides, "user_id", "left").join(spend_per_user(star), "user_id", "left")
    return joined.groupBy(F.year(d).alias("year"), F.month(d).alias("month"), "is_member").agg(
        F.count(F.lit(1)).alias("closed_accounts"),
        F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("rides"),
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(22,2)").alias("spend"),
    )


def _starts(star: Star) -> DataFrame:
    return star.trips.select(
        "user_id", "start_at_date_id", (F.col("start_at_date_id") + F.col("start_at_time_id")).alias("start_s")
    )


def rider_ride_gaps(star: Star) -> DataFrame:
    """Shortest, longest and mean gap between a user's consecutive ride starts."""
    parts = parts_for(star.trips)
    rides = _starts(star).repartition(parts, "user_id", "start_at_date_id")
    day = Window.partitionBy("user_id", "start_at_date_id").orderBy("start_s")
    within = rides.withColumn("gap", F.col("start_s") - F.lag("start_s").over(day))
    per_day = within.groupBy("user_id", "start_at_date_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.min("start_s").alias("first_s"),
        F.max("start_s").alias("last_s"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
    )
    across = Window.partitionBy("user_id").orderBy("start_at_date_id")
    per_day = per_day.repartition(parts, "user_id").withColumn("cross_gap", F.col("first_s") - F.lag("last_s").over(across))
    return per_day.groupBy("user_id").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        F.least(F.min("min_gap"), F.min("cross_gap")).cast("bigint").alias("min_gap_seconds"),
        F.greatest(F.max("max_gap"), F.max("cross_gap")).cast("bigint").alias("max_gap_seconds"),
        F.min("first_s").alias("_first"),
        F.max("last_s").alias("_last"),
    ).select(
        "user_id", "rides", "min_gap_seconds", "max_gap_seconds",
        F.when(F.col("rides") > 1, (F.col("_last") - F.col("_first")).cast("double") / (F.col("rides") - 1)).alias(
            "mean_gap_seconds"
        ),
    )


def rider_trip_chains(star: Star) -> DataFrame:
    """How often a user's ride starts where the previous ride ended."""
    rides = star.trips.select(
        "user_id", "start_at_date_id",
        (F.col("start_at_date_id") + F.col("start_at_time_id")).alias("start_s"),
        (F.col("end_at_date_id") + F.col("end_at_time_id")).alias("end_s"),
        "trip_id", "start_station_id", "end_station_id",
    )
    order = [F.col(c).asc_nulls_first() for c in ("start_s", "end_s", "trip_id", "start_station_id", "end_station_id")]
    day = Window.partitionBy("user_id", "start_at_date_id").orderBy(*order)
    ranked = rides.select(
        "user_id", "start_at_date_id", "start_station_id", "end_station_id",
        F.lag("end_station_id").over(day).alias("prev_end"),
        F.row_number().over(day).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("user_id", "start_at_date_id")).alias("n"),
    )
    per_day = ranked.groupBy("user_id", "start_at_date_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count(F.when(F.col("start_station_id") == F.col("prev_end"), 1)).alias("chained"),
        F.max(F.when(F.col("rn") == 1, F.struct(F.col("start_station_id").alias("v")))).getField("v").alias("first_start"),
        F.max(F.when(F.col("rn") == F.col("n"), F.struct(F.col("end_station_id").alias("v")))).getField("v").alias("last_end"),
    )
    across = Window.partitionBy("user_id").orderBy("start_at_date_id")
    per_day = per_day.withColumn(
        "cross", F.when(F.col("first_start") == F.lag("last_end").over(across), 1).otherwise(0)
    )
    return per_day.groupBy("user_id").agg(
        F.sum("rides").cast("bigint").alias("rides"),
        (F.sum("chained") + F.sum("cross")).cast("bigint").alias("chained"),
    ).select(
        "user_id", "rides", (F.col("rides") - 1).alias("pairs"), "chained",
        F.when(F.col("rides") > 1, F.col("chained") / (F.col("rides") - 1)).alias("chain_share"),
    )


def rider_first_ride(star: Star) -> DataFrame:
    """First ride date per riding user and the days from account start to it."""
    first = star.trips.groupBy("user_id").agg(F.min("start_at_date_id").alias("_first"))
    starts = user_profile(star.users).select("user_id", "start_date_id")
    joined = first.join(starts, "user_id", "left")
    first_date = date_of_key("_first")
    start_date = date_of_key("start_date_id")
    return joined.select(
        "user_id", first_date.alias("first_ride_date"), start_date.alias("account_start"),
        F.datediff(first_date, start_date).alias("days_to_first_ride"),
    )


def rider_lifetime_summary(star: Star) -> DataFrame:
    """One row per user in either fact: rides, ride time, payments, spend, first and last activity."""
    rides = star.trips.groupBy("user_id").agg(
        F.sum("trip_counter").cast("bigint").alias("rides"),
        F.sum("total_trip_time_seconds").cast("bigint").alias("total_seconds"),
        F.min("start_at_date_id").alias("_rf"), F.max("start_at_date_id").alias("_rl"),
    )
    pays = star.payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("spend"),
        F.min("payment_date_id").alias("_pf"), F.max("payment_date_id").alias("_pl"),
    )
    j = rides.join(pays, "user_id", "full_outer")
    return j.select(
        "user_id",
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
        F.coalesce("total_seconds", F.lit(0)).cast("bigint").alias("total_seconds"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend"),
        date_of_key(F.least("_rf", "_pf")).alias("first_activity"),
        date_of_key(F.greatest("_rl", "_pl")).alias("last_activity"),
    )


def account_survival(star: Star, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of accounts that last beyond each age in days, for members and casual riders apart (Kaplan-Meier).

    An account that is still open on ``as_of`` counts among those at risk up to its age on that day,
    and never as closed.  Accounts are first reduced to counts per age, so the
    running products span at most one row per day.
    """
    last = F.lit(as_of)
    closes = date_of_key("end_date_id")
    accounts = user_profile(star.users).select(
        "is_member", date_of_key("start_date_id").alias("opened"), F.when(closes <= last, closes).alias("closed")
    )
    accounts = accounts.select(
        "is_member", F.col("closed").isNotNull().cast("int").alias("closed"), "opened",
        F.datediff(F.coalesce("closed", last), "opened").alias("days"),
    )
    ages = accounts.where("days >= 0").groupBy("is_member", "days").agg(F.count("*").alias("accounts"), F.sum("closed").alias("closed"))
    older = Window.partitionBy("is_member").orderBy(F.desc("days"))
    ages = ages.withColumn("at_risk", F.sum("accounts").over(older)).where("closed > 0")
    younger = Window.partitionBy("is_member").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return ages.select(
        "is_member", "days", "at_risk", "closed", F.product(1 - F.col("closed") / F.col("at_risk")).over(younger).alias("survival")
    )


LONG_RIDE_SECONDS = 4 * SECONDS_PER_DAY


def overlapping_rides(star: Star) -> DataFrame:
    """Pairs of one user's rides (different trip ids) whose [start, end) spans overlap.

    A range join, not an all-pairs join: a ride is listed under every hour that its span
    touches and meets the rides of the same user that start there, so each pair is found
    once, where the later ride starts.  A ride of more than four days, such as one
    whose end is wrong, is listed by half-years instead of hours.
    """
    rides = (
        star.trips.where(F.col("total_trip_time_seconds") > 0)
        .select(
            "user_id", "trip_id",
            (F.col("start_at_date_id") + F.col("start_at_time_id")).alias("s"),
            (F.col("end_at_date_id") + F.col("end_at_time_id")).alias("e"),
        )
        .distinct()
    )
    is_long = F.col("e") - F.col("s") > LONG_RIDE_SECONDS

    def started_during(spans: DataFrame, bucket: int) -> DataFrame:
        number = lambda second: F.floor(second / bucket)
        listed = spans.withColumn("bucket", F.explode(F.sequence(number(F.col("s")), number(F.col("e") - 1)))).alias("a")
        starts = rides.withColumn("bucket", number(F.col("s"))).alias("o")
        first = (F.col("a.s") < F.col("o.s")) | (F.col("a.s") == F.col("o.s")) & (F.col("a.trip_id") < F.col("o.trip_id"))
        within = (F.col("o.s") < F.col("a.e")) & (F.col("a.trip_id") != F.col("o.trip_id"))
        same = (F.col("a.user_id") == F.col("o.user_id")) & (F.col("a.bucket") == F.col("o.bucket"))
        return listed.join(starts, same & first & within).select(
            "a.user_id", F.least("a.trip_id", "o.trip_id").alias("trip_id_a"), F.greatest("a.trip_id", "o.trip_id").alias("trip_id_b"),
            (F.least("a.e", "o.e") - F.col("o.s")).alias("seconds"),
        )

    pairs = started_during(rides.where(~is_long), 3600).unionByName(started_during(rides.where(is_long), 183 * SECONDS_PER_DAY))
    return pairs.groupBy("user_id", "trip_id_a", "trip_id_b").agg(F.max("seconds").cast("bigint").alias("overlap_seconds"))


__all__ = [
    "account_closures_by_month", "account_survival", "monthly_active_riders", "overlapping_rides", "rider_cohort_retention",
    "rider_first_ride", "rider_lifetime_summary", "rider_ride_gaps", "rider_trip_chains", "SECONDS_PER_DAY",
]
