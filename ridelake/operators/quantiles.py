"""Quantiles of groups, from counted values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counted_quantiles(rows: DataFrame, key: str, value: str, shares: dict[str, float], *more: Column) -> DataFrame:
    """One row per ``key`` with its quantiles, named by ``shares``; each is a value that occurs there.

    Equal values are counted first, so that only distinct ones are shuffled and put in order.  A summary for each
    key would be an object, and with many keys Spark sorts all rows, spilling them, to have few of those at a time.
    ``more`` are further aggregates over the distinct values, whose column ``n`` has their number of rows.
    """
    whole = Window.partitionBy(key)
    known = F.when(F.col(value).isNotNull(), F.col("n"))
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    placed = counts.select("*", F.sum(known).over(whole.orderBy(value)).alias("_upto"), F.sum(known).over(whole).alias("_all"))
    quantiles = [F.min(F.when(F.col("_upto") >= F.col("_all") * share, F.col(value))).alias(name) for name, share in shares.items()]
    return placed.groupBy(key).agg(*quantiles, *more)
