"""SimHash near-duplicates: texts whose fingerprints differ in few bits, compared as vertical bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import add_text_columns, store
from ridelake.llm.components import components

SEED = 42
XXH64_PRIMES = (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
"""The five primes of the XXH64 hash."""

LANES = 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XXH64 of each span of ``data``: spans under 32 bytes all at once by length, the few longer ones singly."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in XXH64_PRIMES)
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    order = np.argsort(np.minimum(sizes, 32).astype(np.uint8), kind="stable")
    bounds = np.searchsorted(np.minimum(sizes, 32)[order], np.arange(34))
    for size in range(32):
        rows = order[bounds[size] : bounds[size + 1]]
        if not len(rows):
            continue
        at = starts[rows]
        h = np.full(len(rows), np.uint64(SEED + size) + p5)
        for _ in range(size // 8):
            h = rotate(h ^ rotate(words[at] * p2, 31) * p1, 27) * p1 + p4
            at = at + 8
        if size & 4:
            h = rotate(h ^ (words[at] & np.uint64(0xFFFFFFFF)) * p1, 23) * p2 + p3
            at = at + 4
        for _ in range(size & 3):
            h = rotate(h ^ padded[at] * p5, 11) * p1
            at = at + 1
        h = (h ^ h >> np.uint64(33)) * p2
        h = (h ^ h >> np.uint64(29)) * p3
        hashes[rows] = h ^ h >> np.uint64(32)
    for i in order[bounds[32] :].tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + sizes[i]], SEED)
    return hashes


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """64-bit fingerprint of each text: a bit is 1 if over half of the hashes of its ``shingle``-word runs have it."""
    result = np.zeros(len(texts), np.uint64)
    worded = [(i, b" ".join(words)) for i, t in enumerate(texts) if (words := t.lower().split())]
    if not worded:
        return result
    data = b" ".join([t for _, t in worded])
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    last = np.searchsorted(ends, np.cumsum([len(t) + 1 for _, t in worded]) - 1)
    first = np.append(0, last[:-1] + 1)
    counts = np.maximum(last - first + 2 - shingle, 1)
    offsets = np.append(0, np.cumsum(counts))
    run = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], counts)
    until = ends[np.minimum(run + shingle - 1, np.repeat(last, counts))]
    octets = hash_spans(data, starts[run], until - starts[run]).view(np.uint8).reshape(-1, 8)
    for (i, _), low, high in zip(worded, offsets.tolist(), offsets[1:].tolist()):
        ones = np.concatenate([np.bincount(octets[low:high, k], minlength=256) @ BITS_OF_BYTE for k in range(8)])
        result[i] = np.packbits(2 * ones > high - low, bitorder="little").view(np.uint64)[0]
    return result


def close(planes: list[np.ndarray], queries: np.ndarray, radius: int) -> np.ndarray:
    """Bit mask of the members within ``radius`` of each query.

    ``planes[b]`` holds bit b of 64 members in each word.  The mismatches of a plane
    are added to counters that lie across the words (a carry-save adder); a member
    that passes the radius stays out, and the block is given up once all are out.
    """
    shape = np.broadcast_shapes(planes[0].shape, queries.shape)
    counters = [np.zeros(shape, np.uint64) for _ in range(radius.bit_length())]
    out = np.zeros(shape, np.uint64)
    for b, plane in enumerate(planes):
        carry = plane ^ (np.uint64(0) - ((queries >> np.uint64(b)) & np.uint64(1)))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        out |= carry
        over, equal = np.zeros(shape, np.uint64), ~np.zeros(shape, np.uint64)
        for i in reversed(range(len(counters))):
            if radius >> i & 1:
                equal &= counters[i]
            else:
                over |= equal & counters[i]
                equal &= ~counters[i]
        out |= over
        if b % 4 == 3 and (out == ALL).all():
            break
    return ~out


def link_small(values: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """For buckets of 2 to 64 members (rows of ``values``), each member's root: its component's first member."""
    width = values.shape[1]
    lane = np.arange(width, dtype=np.uint64)
    planes = [(((values >> np.uint64(b)) & np.uint64(1)) << lane).sum(axis=1, dtype=np.uint64)[:, None] for b in range(16)]
    present = (ALL >> (np.uint64(LANES) - sizes.astype(np.uint64)))[:, None]
    reached = close(planes, values, radius) & present
    for k in range(width):
        reached |= reached[:, k : k + 1] & (np.uint64(0) - ((reached >> np.uint64(k)) & np.uint64(1)))
    first = reached & (np.uint64(0) - reached)
    return np.log2(np.maximum(first, np.uint64(1)).astype(np.float64)).astype(np.int64)


def link_large(values: np.ndarray, radius: int) -> np.ndarray:
    """Each member's root in one bucket of any size, found breadth first."""
    n = len(values)
    padded = np.zeros(-(-n // LANES) * LANES, np.uint64)
    padded[:n] = values
    planes = [np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.uint64)[None] for b in range(16)]
    roots = np.full(n, -1)
    left = n
    for root in range(n):
        if roots[root] >= 0:
            continue
        roots[root] = root
        left -= 1
        waiting = np.array([root])
        while len(waiting) and left:
            block, waiting = waiting[:256], waiting[256:]
            near = np.bitwise_or.reduce(close(planes, values[block, None], radius), axis=0)
            found = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little")[:n])
            found = found[roots[found] < 0]
            roots[found] = root
            left -= len(found)
            waiting = np.concatenate([waiting, found])
    return roots


def bucket_links(band: np.ndarray, key: np.ndarray, fp: np.ndarray, value: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from members to their roots in each run of equal (band, key)."""
    starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (band[1:] != band[:-1])])
    sizes = np.diff(np.r_[starts, len(key)])
    members, roots = [], []
    for low, high in ((2, 2), (3, 4), (5, 8), (9, 16), (17, 32), (33, LANES)):
        for at in np.array_split(np.flatnonzero((sizes >= low) & (sizes <= high)), 1 + int((sizes >= low).sum()) * high // 65536):
            if len(at):
                rows = starts[at, None] + np.minimum(np.arange(high), sizes[at, None] - 1)
                root = link_small(value[rows], sizes[at], radius)
                real = (np.arange(high) < sizes[at, None]) & (root < np.arange(high))
                members.append(fp[rows[real]])
                roots.append(fp[np.take_along_axis(rows, root, 1)[real]])
    for s in np.flatnonzero(sizes > LANES):
        rows = slice(starts[s], starts[s] + sizes[s])
        members.append(fp[rows])
        roots.append(fp[rows][link_large(value[rows], radius)])
    return (np.concatenate(members), np.concatenate(roots)) if members else (fp[:0], fp[:0])


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at most ``radius`` bits apart, without listing every pair.

    Fingerprints that differ in r bits differ in at most r of their 8 bytes.  So there
    is one band for each choice of r bytes, and all its other bytes are the key.
    The members of a bucket differ only in the r bytes left out: with a radius of 2,
    a bucket can't outgrow 65,536 fingerprints, however many texts there are.
    """
    if not 1 <= radius <= 2:
        raise ValueError("the radius must be 1 or 2")
    bands = []
    for i, (low, high) in enumerate(combinations(range(8), 2)):
        rest = int(np.uint64(ALL ^ np.uint64((0xFF << 8 * low) | (0xFF << 8 * high))).view(np.int64))
        value = F.shiftrightunsigned("fp", 8 * low).bitwiseAND(F.lit(0xFF)) + F.shiftleft(
            F.shiftrightunsigned("fp", 8 * high).bitwiseAND(F.lit(0xFF)), 8
        )
        bands.append(F.struct(F.lit(i).alias("band"), F.col("fp").bitwiseAND(F.lit(rest)).alias("key"), value.cast("int").alias("value")))
    rows = fingerprints.select("fp", F.explode(F.array(*bands)).alias("x")).select("fp", "x.band", "x.key", "x.value")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            held = [np.concatenate(x) for x in zip(held, now)] if held else now
            fp, band, key, value = held
            last = np.flatnonzero((key != key[-1]) | (band != band[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut:
                yield links(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held:
            yield links(*held)

    def links(fp, band, key, value) -> pa.RecordBatch:
        found = bucket_links(band, key, fp, value.astype(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["a", "b"])

    return rows.repartition("band", "key").sortWithinPartitions("band", "key", "fp").mapInArrow(apply, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key that links lead to.  Texts without words
    (null, empty, blank) share the fingerprint zero and are linked like any others;
    rows that repeat a key each keep their row.  A null key gets the smallest
    other key of its component, or null.  Other columns of ``docs`` are left out.
    """
    narrow = docs.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))
    marked = store(
        add_text_columns(
            narrow, "text", "fp bigint", lambda texts: [fingerprints(texts, shingle).view(np.int64)]
        ).select("id", "fp"),
        "fingerprints",
    )
    first = store(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(fingerprint_links(first.select("fp"), radius))
    grouped = first.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "root").select("fp", "component_id")
    return marked.join(labels, "fp").select(F.col("id").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
