"""Graph jobs on the station network: PageRank and connected components.

Both are iterative DataFrame jobs.  Vertices and edges stay distributed; each
round is a join of edges with the current vertex values and a grouped
aggregation.  Lineage is cut with reliable ``checkpoint()`` into the shared
checkpoint folder, so a lost executor recomputes at most the rounds since the
last checkpoint and plans stay short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import materialize as _cut


def route_edges(trips: DataFrame, min_rides: int = 1) -> DataFrame:
    """Directed station edges (src, dst, weight) between different, non-NULL stations."""
    return (
        trips.where(
            F.col("start_station_id").isNotNull()
            & F.col("end_station_id").isNotNull()
            & (F.col("start_station_id") != F.col("end_station_id"))
        )
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.sum("trip_counter").cast("bigint").alias("weight"))
        .where(F.col("weight") >= min_rides)
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, rounds_per_check: int = 5
) -> DataFrame:
    """PageRank of the weighted directed graph, iterated to a fixed point.

    rank(v) = (1 - d)/n + d * (sum_u rank(u) w(u,v) / out(u) + dangling / n),
    where ``dangling`` is the rank held by vertices without out-edges.  Ranks
    sum to 1.  Every round is checkpointed, so each plan reads the previous
    ranks from one leaf; every ``rounds_per_check`` rounds the largest change
    of the last round is compared with ``tol``.
    """
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    nodes = _cut(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    links = _cut(
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
    )
    has_out = out.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    base = (1.0 - damping) / n
    rank = _cut(
        nodes.join(has_out, "node", "left").select(
            "node", F.col("_has_out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("rank"),
            F.lit(None).cast("double").alias("prev"),
        )
    )

    for rounds in count(1):
        contrib = (
            links.join(rank.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("contrib"))
        )
        dangling = rank.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
        nxt = (
            rank.select("node", "has_out", F.col("rank").alias("prev"))
            .join(contrib, "node", "left")
            .select(
                "node", "has_out",
                (F.lit(base) + F.lit(damping) * (F.coalesce("contrib", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
                "prev",
            )
        )
        rank = _cut(nxt)
        if rounds % rounds_per_check == 0:
            delta = rank.agg(F.max(F.abs(F.col("rank") - F.col("prev")))).first()[0]
            if delta is not None and delta < tol:
                break
    return rank.select("node", "rank")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components by minimum-label propagation.

    ``nodes`` has a ``node`` column and ``links`` undirected (a, b) pairs.
    Every vertex starts with its own id as label and takes the smallest label
    among itself and its neighbours and then the label of the vertex so named, until no
    label changes.  Labels thus travel twice as far in each round as in the one before.
    The component id is the smallest vertex id of the component.
    """
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    both = _cut(both.distinct())
    labels = _cut(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        offered = (
            both.join(labels.select(F.col("node").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        nxt = labels.join(offered, "node", "left").select(
            "node",
            F.when(F.col("offer").isNotNull() & (F.col("offer") < F.col("label")), F.col("offer"))
            .otherwise(F.col("label"))
            .alias("label"),
            (F.col("offer").isNotNull() & (F.col("offer") < F.col("label"))).alias("_changed"),
        )
        nxt = _cut(nxt)
        changed = nxt.where("_changed").limit(1).count()
        if changed == 0:
            return nxt.select("node", "label")
        named = nxt.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = _cut(nxt.select("node", "label").join(named, "label").select("node", F.col("further").alias("label")))
