"""Shards that all have the mixture of the whole: rows of each source are spread evenly over one order, which is then cut."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import store, without


def with_rank(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with each row's place (from 0) in the order of the whole table, sorted in parallel.

    Only the number of rows of each partition comes to the driver.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = store(placed.withColumn("__at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftrightunsigned("__at", 33)
    before, at = [], 0
    for row in sorted(placed.groupBy(part.alias("part")).count().collect()):
        before.append((row["part"], at))
        at += row["count"]
    offsets = df.sparkSession.createDataFrame(before, "__part bigint, __before bigint")
    joined = placed.join(F.broadcast(offsets), part == F.col("__part"))
    return joined.withColumn(name, F.col("__before") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))).drop("__at", "__part", "__before")


def shard_rows(df: DataFrame, key: str, source: str, shards: int, seed: int = 0) -> DataFrame:
    """Every row of ``df`` with its ``shard`` (from 0) and its ``slot`` in it (from 0, gapless).

    Rows of each source are shuffled by a seeded hash of the key and get the fractions
    (rank + 1/2) / count; the order of these interleaves all sources in proportion.  It is cut
    into shards whose numbers of rows differ by one at most.  A null source is a source of
    its own; rows that repeat a key are placed one by one.  Input columns called
    ``shard`` or ``slot`` are replaced.
    """
    rows = without(df, ["shard", "slot"])
    rows = rows.withColumn("__source", F.col(f"`{source}`")).withColumn("__mix", F.xxhash64(F.lit(seed), F.col(f"`{key}`").cast("string")))
    ranked = with_rank(rows, "__rank", F.col("__source"), F.col("__mix"))
    sources = ranked.groupBy("__source").agg(F.min("__rank").alias("__low"), F.count("*").alias("__n"))
    sources = sources.withColumnRenamed("__source", "__of")
    spread = ranked.join(sources, F.col("__source").eqNullSafe(F.col("__of")))
    spread = spread.withColumn("__fraction", (F.col("__rank") - F.col("__low") + 0.5) / F.col("__n"))
    total = ranked.count()
    placed = with_rank(spread.drop("__of", "__low", "__n", "__rank"), "__rank", F.col("__fraction"), F.col("__mix"))
    return (
        placed.withColumn("shard", F.expr(f"int(__rank * {shards} div {max(total, 1)})"))
        .withColumn("slot", F.expr(f"__rank - (shard * {total}L + {shards - 1}) div {shards}"))
        .drop("__source", "__mix", "__fraction", "__rank")
    )
