"""Exact search for the greatest inner products, by M-trees searched best page first.

An M-tree needs a metric, and the inner product is none.  One more component makes it one:
each stored vector x gets sqrt(N - |x|^2), with N the greatest squared norm of all, and a query q gets 0.
Then distance^2 = |q|^2 + N - 2 q.x, so the nearest vectors are those with the greatest products.

* Vectors are dealt to regions by their nearest of some sampled centres, and each region is
  cut by distance from its centre into trees of bounded size.  A tree's pages hold objects with their
  distance from the page's own routing object and, above the leaves, a covering radius.
* Each query searches one tree near it first.  The worst of its best products so far is a reach
  that rules out most other trees and pages by the triangle inequality, often from stored distances alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import store

PAGE, FANOUT = 1024, 16
"""Most objects of a leaf page, and routing objects of a page above."""

TREE, CENTRES, QUERIES = 8192, 1024, 16384
"""Vectors of a tree, most regions, and queries that search a tree in one task."""

PAGES = "tree bigint, region int, near double, far double, page int, next array<int>, gap array<double>, radius array<double>, vectors array<bigint>, ids array<array<bigint>>"
"""Pages of an index.  ``next`` is each object's page below, or empty in a leaf; ``near`` and ``far`` bound the tree's distances from its region's centre."""


class Space:
    """The metric space of the stored vectors."""

    def __init__(self, width: int, norm: float):
        self.width, self.norm = width, norm
        self.exact = np.float64 if norm < 2**52 else np.int64
        """The faster of the types in which all products are exact."""

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Vectors as rows of integers; shorter ones end in zeros."""
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        rows = np.zeros((len(vectors), self.width), np.int64)
        rows[np.arange(self.width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        return rows

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes all norms equal."""
        rows = rows.astype(np.float64)
        return np.column_stack([rows, np.sqrt(np.maximum(self.norm - np.einsum("ij,ij->i", rows, rows), 0))])

    def distances(self, lifted: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Distance of each stored vector from each centre, all lifted."""
        return np.sqrt(np.maximum(2 * self.norm - 2 * lifted @ centres.T, 0))


def build_tree(space: Space, rows: np.ndarray, ids: list[list[int]]) -> list[dict]:
    """Pages of an M-tree over distinct vectors; page 0 is the root, and its own routing object is its first vector."""
    lifted, pages, random = space.lift(rows), [], np.random.default_rng(len(rows))
    waiting = [(np.arange(len(rows)), 0, None, 0)]
    while waiting:
        members, routing, above, slot = waiting.pop()
        if above is not None:
            above["next"][slot] = len(pages)
        if len(members) <= PAGE:
            objects, below = members, []
        else:
            objects = random.choice(members, FANOUT, replace=False)
            owner = space.distances(lifted[members], lifted[objects]).argmin(axis=1)
            if np.bincount(owner).max() == len(members):  # one object draws all others: deal them out evenly
                owner = np.arange(len(members)) % FANOUT
            below = [members[owner == i] for i in range(FANOUT)]
            objects = objects[[len(b) > 0 for b in below]]
            below = [b for b in below if len(b)]
        page = {
            "page": len(pages), "next": [0] * len(below), "gap": space.distances(lifted[objects], lifted[[routing]])[:, 0],
            "radius": [space.distances(lifted[b], lifted[[o]]).max() for b, o in zip(below, objects)],
            "vectors": rows[objects].ravel(), "ids": [] if below else [ids[i] for i in objects],
        }
        waiting += [(b, o, page, i) for i, (b, o) in enumerate(zip(below, objects))]
        pages.append(page)
    pages[0]["gap"] = np.zeros(len(pages[0]["gap"]))
    return pages


class Searcher:
    """Best-first search of one tree."""

    def __init__(self, space: Space, pages: pa.Table):
        self.space, self.pages = space, {}
        for page in pages.to_batches():
            for i in range(len(page)):
                row = {n: page[n][i] for n in ("next", "gap", "radius", "vectors", "ids")}
                numbers = {n: row[n].values.to_numpy(zero_copy_only=False) for n in ("next", "gap", "radius", "vectors")}
                self.pages[page["page"][i].as_py()] = numbers | {"ids": row["ids"].as_py(), "vectors": numbers["vectors"].reshape(-1, space.width).astype(space.exact)}

    def best(self, query: np.ndarray, most: int, floor: int | None) -> list[tuple[int, int]]:
        """The ``most`` best (product, -id) of the tree whose product is at least ``floor``."""
        found: list[tuple[int, int]] = []
        query = query.astype(self.space.exact)
        length = float(query @ query) + self.space.norm
        slack = 1e-6 * (1 + np.sqrt(length + self.space.norm))
        reach = np.inf if floor is None else np.sqrt(max(length - 2 * floor, 0)) + slack
        heap = [(0.0, 0, 0.0, True)]
        while heap:
            nearest, number, from_routing, is_root = heapq.heappop(heap)
            if nearest > reach:
                break
            page = self.pages[number]
            routes = len(page["next"]) > 0
            spread = page["radius"] if routes else 0.0
            close = np.arange(len(page["gap"]))
            if not is_root:
                close = close[np.abs(from_routing - page["gap"]) - spread <= reach]
            products = (page["vectors"] if len(close) == len(page["gap"]) else page["vectors"][close]) @ query
            if routes:
                distance = np.sqrt(np.maximum(length - 2.0 * products, 0))
                bound = np.maximum(distance - spread[close], 0)
                for i in np.flatnonzero(bound <= reach):
                    heapq.heappush(heap, (float(bound[i]), int(page["next"][close[i]]), float(distance[i]), False))
                continue
            good = np.arange(len(products)) if floor is None else np.flatnonzero(products >= floor)
            for i in good[np.argsort(-products[good], kind="stable")]:
                product = int(products[i])
                if len(found) == most and product < found[0][0]:
                    break
                for item in page["ids"][close[i]]:
                    (heapq.heappush if len(found) < most else heapq.heappushpop)(found, (product, -item))
            if len(found) == most:
                floor = found[0][0]
                reach = np.sqrt(max(length - 2 * floor, 0)) + slack
        return found


def greatest_products(
    df: DataFrame, asked: Column, *, key: str = "vec_id", vector: str = "embedding", most: int = 5, scale: int = 256
) -> DataFrame:
    """For each row where ``asked`` holds, the ``most`` other rows with the greatest inner products.

    Components become floor(``scale`` * x), and products are exact integers, which must fit 64
    bits.  Returned are ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key.

    Rows without a key or vector, or with a null or non-finite component, take no part.  Rows with
    one key count once, with the least of their vectors.  Shorter vectors count as ending in zeros.  Equal vectors
    are stored once with their ``most`` + 1 smallest keys, as no other can be among a result.  An
    empty table gives an empty result.
    """
    spark = df.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = df.where(finite & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), whole.alias("v"), asked.alias("asked"))
    rows = store(rows.groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked")), "vectors")

    first = Window.partitionBy("v").orderBy("id")
    points = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= most + 1)
    points = points.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    wanted = rows.where("asked").select("v").distinct().withColumn("asked", F.lit(True))
    points = store(points.join(wanted, "v", "left").select(F.col("ids")[0].alias("point"), "v", "ids", F.col("asked").isNotNull().alias("asked")), "points")
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, queries, width, longest = points.agg(F.count("*"), F.count_if("asked"), F.max(F.size("v")), F.max(norm)).first()
    if not count:
        return spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score bigint")

    space = Space(width, longest)
    sample = points.orderBy(F.xxhash64("point")).limit(min(CENTRES, -(-count // TREE))).select("v").toArrow()["v"]
    centres = space.lift(space.matrix(sample.combine_chunks()))
    index = store(index_pages(points, space, centres), "index")
    trees = index.where("page = 0").select("tree", "region", "near", "far")

    asked_points = points.where("asked").select("point", "v")
    near = first_trees(asked_points, trees, space, centres)
    home = store(search(near, index, space, most + 1, queries), "found")
    floors = home.groupBy("point").agg(F.count("*").alias("n"), F.min("score").alias("floor"))
    floors = floors.select("point", F.when(F.col("n") > most, F.col("floor")).alias("floor"))
    others = within_reach(asked_points.join(floors, "point"), trees, space, centres)
    others = others.join(near.select("tree", "point"), ["tree", "point"], "left_anti")
    found = home.unionByName(search(others, index, space, most + 1, queries))

    best = Window.partitionBy("point").orderBy(F.desc("score"), "id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most + 1).drop("place")
    asks = rows.where("asked").join(asked_points, "v").select(F.col("id").alias("query_id"), "point")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = asks.join(found, "point").where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def index_pages(points: DataFrame, space: Space, centres: np.ndarray) -> DataFrame:
    """Pages of trees over all points; see ``PAGES``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = space.distances(space.lift(space.matrix(batch["v"])), centres)
            region = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(region, pa.int32()), pa.array(distance[np.arange(len(region)), region]), batch["v"], batch["ids"]],
                names=["region", "distance", "v", "ids"],
            )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, []

        def tree() -> pa.RecordBatch:
            nonlocal number, waiting
            table = pa.Table.from_batches(waiting).combine_chunks()
            pages = build_tree(space, space.matrix(table["v"].combine_chunks()), table["ids"].to_pylist())
            shared = {"tree": number, "region": table["region"][0].as_py(), "near": table["distance"][0].as_py(), "far": table["distance"][-1].as_py()}
            number, waiting = number + 1, []
            return pa.RecordBatch.from_pylist([shared | p for p in pages], schema)

        for batch in batches:
            regions = batch["region"].to_numpy()
            start = 0
            while start < len(batch):
                if waiting and (waiting[0]["region"][0].as_py() != regions[start] or sum(map(len, waiting)) >= TREE):
                    yield tree()
                end = min(int(np.searchsorted(regions, regions[start], side="right")), start + TREE - sum(map(len, waiting)))
                waiting.append(batch.slice(start, end - start))
                start = end
        if waiting:
            yield tree()

    lists = {"next": pa.int32(), "gap": pa.float64(), "radius": pa.float64(), "vectors": pa.int64(), "ids": pa.list_(pa.int64())}
    single = {"tree": pa.int64(), "region": pa.int32(), "near": pa.float64(), "far": pa.float64(), "page": pa.int32()}
    schema = pa.schema(single | {n: pa.list_(t) for n, t in lists.items()})
    placed = points.mapInArrow(place, "region int, distance double, v array<bigint>, ids array<bigint>")
    placed = placed.repartitionByRange("region", "distance", F.col("ids")[0]).sortWithinPartitions("region", "distance")
    return placed.mapInArrow(build, PAGES)


def centre_distances(points: DataFrame, space: Space, centres: np.ndarray, reaches: np.ndarray | None) -> DataFrame:
    """(point, v, floor, region, distance, reach) for the nearest region of each query, or for all whose (near, far) is within its reach."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = space.matrix(batch["v"]).astype(np.float64)
            length = np.einsum("ij,ij->i", queries, queries) + space.norm
            distance = np.sqrt(np.maximum(length[:, None] - 2 * queries @ centres[:, :-1].T, 0))
            floor = batch["floor"].to_numpy(zero_copy_only=False).astype(np.float64)
            reach = np.where(np.isnan(floor), np.inf, np.sqrt(np.maximum(length - 2 * floor, 0)) * (1 + 1e-9) + 1e-6 * (1 + np.sqrt(length)))
            if reaches is None:
                query, region = np.arange(len(batch)), distance.argmin(axis=1)
            else:
                query, region = np.nonzero(np.maximum(distance - reaches[:, 1], reaches[:, 0] - distance) <= reach[:, None])
            rows = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(region, pa.int32()), pa.array(distance[query, region]), pa.array(reach[query])],
                names=["point", "v", "floor", "region", "distance", "reach"],
            )

    return points.select("point", "v", "floor").mapInArrow(
        measure, "point bigint, v array<bigint>, floor bigint, region int, distance double, reach double"
    )


def first_trees(points: DataFrame, trees: DataFrame, space: Space, centres: np.ndarray) -> DataFrame:
    """(tree, point, v, floor): one tree for each query, near it."""
    nearest = centre_distances(points.withColumn("floor", F.lit(None).cast("long")), space, centres, None)
    apart = F.greatest(F.col("distance") - F.col("far"), F.col("near") - F.col("distance"))
    return nearest.join(trees, "region").groupBy("point", "v", "floor").agg(F.min_by("tree", F.struct(apart, "tree")).alias("tree"))


def within_reach(points: DataFrame, trees: DataFrame, space: Space, centres: np.ndarray) -> DataFrame:
    """(tree, point, v, floor) for each tree that may hold a product of at least the query's floor."""
    reaches = np.array([[np.inf, -np.inf]] * len(centres))
    for region, near, far in trees.groupBy("region").agg(F.min("near"), F.max("far")).collect():
        reaches[region] = near, far
    apart = F.greatest(F.col("distance") - F.col("far"), F.col("near") - F.col("distance"))
    return centre_distances(points, space, centres, reaches).join(trees, "region").where(apart <= F.col("reach")).select("tree", "point", "v", "floor")


def search(requests: DataFrame, index: DataFrame, space: Space, most: int, queries: int) -> DataFrame:
    """(point, id, score): the best of each requested tree for each query."""
    blocks = -(-queries // QUERIES)

    def answer(asked: pa.Table, pages: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table({n: pa.array([], pa.int64()) for n in ("point", "id", "score")})
        tree, found = Searcher(space, pages), []
        vectors = space.matrix(asked["v"].combine_chunks())
        for point, query, floor in zip(asked["point"].to_pylist(), vectors, asked["floor"].to_pylist()):
            found += [(point, -item, product) for product, item in tree.best(query, most, floor)]
        return pa.table(dict(zip(("point", "id", "score"), np.array(found, np.int64).reshape(-1, 3).T.copy())))

    requests = requests.withColumn("block", F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int"))
    searched = requests.select(F.col("tree").alias("for_tree"), F.col("block").alias("for_block")).distinct()
    pages = index.join(searched, F.col("tree") == F.col("for_tree")).drop("tree")
    return requests.groupBy("tree", "block").cogroup(pages.groupBy("for_tree", "for_block")).applyInArrow(answer, "point bigint, id bigint, score bigint")
