"""Spending questions: money per calendar period, per member and over time.

Amounts stay DECIMAL and are summed exactly; averages divide once, as DOUBLE.
Questions that combine several facts reduce each fact to one row per user
first, so rides and payments are never joined row to row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.keys import age_years, date_of_key, floor_div, month_index
from ridelake.operators.star import Star, user_profile


def spend_sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("total_amount")]


def _spend(star: Star, *parts: tuple[str, Column]) -> DataFrame:
    d = date_of_key("payment_date_id")
    keyed = star.payments.select(*[fn(d).alias(name) for name, fn in parts], "payment_amount")
    names = [name for name, _ in parts]
    return keyed.groupBy(*names).agg(*spend_sums()).withColumn(
        "avg_amount", F.col("total_amount").cast("double") / F.col("payments")
    )


def spend_by_month(star: Star) -> DataFrame:
    """Payments, exact total and average amount per (year, month) of the payment date."""
    return _spend(star, ("year", F.year), ("month", F.month))


def spend_by_quarter(star: Star) -> DataFrame:
    """Payments, exact total and average amount per (year, quarter)."""
    return _spend(star, ("year", F.year), ("quarter", F.quarter))


def spend_by_year(star: Star) -> DataFrame:
    """Payments, exact total and average amount per year."""
    return _spend(star, ("year", F.year))


def spend_per_user(star: Star) -> DataFrame:
    """Lifetime payments and spend per user_id."""
    return star.payments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_amount").alias("spend")
    )


def members(star: Star) -> DataFrame:
    """Users whose membership is true, once each, with their profile."""
    return user_profile(star.users).where(F.col("is_member"))


def member_spend(star: Star) -> DataFrame:
    """Every member once with payments and lifetime spend, zero when none."""
    return (
        members(star)
        .join(spend_per_user(star), "user_id", "left")
        .withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))
        .withColumn("spend", F.coalesce("spend", F.lit(0).cast("decimal(22,2)")))
    )


def _member_measures(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("members"), F.sum("spend").cast("decimal(22,2)").alias("total_amount")
    ).withColumn("amount_per_member", F.col("total_amount").cast("double") / F.col("members"))


def member_spend_by_start_age(star: Star) -> DataFrame:
    """Members, their spend and spend per member, per age at account start."""
    start_age = age_years(F.col("birth_date"), date_of_key("start_date_id"))
    return _member_measures(member_spend(star).withColumn("start_age", start_age), "start_age")


def member_activity(star: Star) -> DataFrame:
    """Per user: rides, ride seconds and active months (distinct start months)."""
    return star.trips.groupBy("user_id").agg(
        F.sum("trip_counter").cast("bigint").alias("rides"),
        F.sum("total_trip_time_seconds").cast("bigint").alias("seconds"),
        F.count_distinct(month_index(date_of_key("start_at_date_id"))).alias("active_months"),
    )


def member_spend_by_monthly_rides(star: Star, width: int = 1) -> DataFrame:
    """Member spend per band of rides per active month (band = its lower bound, step ``width``)."""
    if width <= 0:
        raise ValueError("width must be a positive integer")
    joined = member_spend(star).join(member_activity(star), "user_id", "left")
    band = F.coalesce(
        floor_div(F.col("rides"), F.col("active_months") * width) * width, F.lit(0)
    ).cast("bigint")
    return _member_measures(joined.withColumn("band", band), "band")


def member_spend_by_monthly_minutes(star: Star, width: int = 10) -> DataFrame:
    """Member spend per band of minutes ridden per active month (step ``width`` minutes)."""
    if width <= 0:
        raise ValueError("width must be a positive integer")
    joined = member_spend(star).join(member_activity(star), "user_id", "left")
    band = F.coalesce(
        floor_div(F.col("seconds"), F.col("active_months") * (60 * width)) * width, F.lit(0)
    ).cast("bigint")
    return _member_measures(joined.withColumn("band", band), "band")


def top_members_by_spend(star: Star, top: int = 100) -> DataFrame:
    """The ``top`` members by spend (ties broken by user_id), ranked from 1.

    The limit is the report itself; ``orderBy().limit()`` plans as a top-k that
    keeps at most ``top`` rows per partition before the final merge.
    """
    ranked = member_spend(star).orderBy(F.col("spend").desc(), F.col("user_id").asc()).limit(top)
    w = Window.orderBy(F.col("spend").desc(), F.col("user_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "user_id", "payments",
        F.col("spend").cast("decimal(22,2)").alias("spend"),
    )


def rider_running_spend(star: Star) -> DataFrame:
    """Each payment with the user's cumulative spend up to and including its day.

    The running sum is taken over one row per (user, day), which is bounded by
    the number of days, and joined back to the payments; a user with very many
    payments never puts them all through one window.
    """
    daily = star.payments.groupBy("user_id", "payment_date_id").agg(F.sum("payment_amount").alias("_day"))
    w = Window.partitionBy("user_id").orderBy("payment_date_id").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("user_id", "payment_date_id", F.sum("_day").over(w).cast("decimal(22,2)").alias("running_spend"))
    return star.payments.join(running, ["user_id", "payment_date_id"], "inner").select(
        "payment_id", "user_id", date_of_key("payment_date_id").alias("payment_date"), "payment_amount", "running_spend"
    )


def revenue_per_ride_by_month(star: Star) -> DataFrame:
    """Per month of either fact: money taken, rides taken and money per ride."""
    pay = star.payments.select(date_of_key("payment_date_id").alias("_d"), "payment_amount").groupBy(
        F.year("_d").alias("year"), F.month("_d").alias("month")
    ).agg(F.sum("payment_amount").alias("total_amount"))
    rides = star.trips.select(date_of_key("start_at_date_id").alias("_d"), "trip_counter").groupBy(
        F.year("_d").alias("year"), F.month("_d").alias("month")
    ).agg(F.sum("trip_counter").cast("bigint").alias("rides"))
    out = pay.join(rides, ["year", "month"], "full_outer")
    return out.select(
        "year", "month",
        F.coalesce("total_amount", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("total_amount"),
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"),
    ).withColumn(
        "amount_per_ride",
        F.when(F.col("rides") != 0, F.col("total_amount").cast("double") / F.col("rides")),
    )
