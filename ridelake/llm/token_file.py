"""Token files: ids under one canonical, length-limited Huffman code, in blocks that are decoded independently by table look-up."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.common import ChunkIds, store

BLOCK_TOKENS = 65536
"""A block takes whole documents until it has this many ids."""

CHECKPOINT = 128
"""Every so many ids, a block notes the bit at which the next one starts."""

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""All characters that Unicode calls white space."""

CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
"""Spans that byte-level tokenizers never merge across: a word with one blank before it, or white space."""


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths, ``limit`` bits at most, of the best prefix code for symbols with these counts (package-merge); 0: unused."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    n, weights = len(used), counts[used].astype(np.int64)
    lengths = np.zeros(len(counts), np.int64)
    if n < 2:
        lengths[used] = 1
        return lengths
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    levels, packages = [], weights[:0]
    for _ in range(limit):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < n)
        items = items[order][: len(items) // 2 * 2]
        packages = items[::2] + items[1::2]
    taken = 2 * n - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Code:
    """The canonical code that a table of lengths stands for."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        spans = 1 << (self.width - lengths[used])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (np.cumsum(spans) - spans) >> (self.width - lengths[used])
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[: spans.sum()] = np.repeat(used, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the offsets of every ``CHECKPOINT``-th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        placed = self.codes[ids] << (64 - sizes - (starts & 31)).astype(np.uint64)
        word, n = starts >> 5, int(ends[-1] >> 5) + 3 if len(ids) else 2
        words = np.bincount(word, (placed >> np.uint64(32)).astype(np.float64), n)
        words += np.bincount(word + 1, (placed & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        return words.astype(">u4").tobytes(), starts[::CHECKPOINT].astype(np.int32)

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; the stretches between checkpoints are decoded side by side."""
        windows = np.ndarray(len(bits) - 3, ">u4", bits, strides=(1,))
        at = checkpoints.astype(np.int64)
        found = np.zeros((CHECKPOINT, len(at)), np.int64)
        for step in range(min(CHECKPOINT, n)):
            inside = at[: len(at) if step < (n - 1) % CHECKPOINT + 1 else len(at) - 1]
            code = windows[inside >> 3].astype(np.int64) >> (32 - self.width - (inside & 7)) & (1 << self.width) - 1
            found[step, : len(inside)] = ids = self.table[code]
            inside += self.lengths[ids]
        return found.T.reshape(-1)[:n]


LETTERS, MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f", r"!-&(-/:-@\[-`{-~"
"""Latin letters, and ASCII punctuation less the apostrophe."""

PLAIN_CHUNK = re.compile(f"( ?[{LETTERS}]+)([{MARKS}]*)")
"""A word with marks after it, which byte-level tokenizers always take apart there and nowhere else."""


class ByteLevelIds:
    """Splits texts into chunks and gives the ids of each by a byte-level tokenizer in its JSON form."""

    def __init__(self, tokenizer: str):
        self.encoder = Tokenizer.from_str(tokenizer)
        self.merge, split = self.encoder.model.tokenize, self.encoder.pre_tokenizer.pre_tokenize_str
        plain = filter(re.compile(f"[ {LETTERS}{MARKS}]").match, map(chr, range(0x180)))
        self.bytes_as_letters = {ord(c): split(c)[0][0] for c in plain}
        added = [re.escape(t.content) for t in self.encoder.get_added_tokens_decoder().values()]
        self.added = re.compile(f"({'|'.join(sorted(added, key=len, reverse=True)) or '(?!)'})")
        self.ids = ChunkIds(self.encode, limit=900_000, keep=True)

    def encode(self, chunk: str) -> list[int]:
        """Ids of a chunk.  Plain words go straight to the tokenizer's merges, which skips its search for places to split."""
        parts = PLAIN_CHUNK.fullmatch(chunk)
        if not parts:
            return self.encoder.encode(chunk, add_special_tokens=False).ids
        return [t.id for part in parts.groups() if part for t in self.merge(part.translate(self.bytes_as_letters))]

    def packed(self, text: str) -> bytes:
        """The ids of a whole text as packed int32.  Added tokens are cut out first, as white space before them isn't split."""
        parts = self.added.split(text)
        chunks = CHUNKS.findall(text) if len(parts) == 1 else [
            c for i, part in enumerate(parts) for c in ([part] if i % 2 else CHUNKS.findall(part))
        ]
        return b"".join(map(self.ids.__getitem__, chunks))


@lru_cache(maxsize=1)
def byte_level_ids(tokenizer: str) -> ByteLevelIds:
    """The last tokenizer used, kept by each worker."""
    return ByteLevelIds(tokenizer)


def write_token_file(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text", max_bits: int = 18
) -> None:
    """Tokenize every text with a byte-level tokenizer and write all ids to ``path`` in ascending order of the key.

    ``path/codes`` holds the code lengths, ``path/blocks`` the blocks.  Each document ends with
    ``end_id``; null and empty texts have only that.  Null keys come first; rows that repeat a key stand
    side by side.  Columns other than key and text are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    vocabulary = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    width = np.uint16 if vocabulary <= 1 << 16 else np.uint32

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_ids(tokenizer)
        segment, first, keys, sizes, ids, size = TaskContext.get().partitionId(), 0, [], [], [], 0
        end = np.array([end_id], np.int32).tobytes()

        def block() -> pa.RecordBatch:
            packed = np.frombuffer(b"".join(ids), np.int32).astype(width).tobytes()
            return pa.RecordBatch.from_pylist(
                [{"segment": segment, "first": first, "keys": keys, "sizes": sizes, "ids": packed}],
                pa.schema({"segment": pa.int32(), "first": pa.int64(), "keys": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "ids": pa.binary()}),
            )

        for batch in batches:
            for doc, string in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encoder.packed(string.as_py() or "") + end
                keys.append(doc)
                sizes.append(len(found) // 4)
                ids.append(found)
                size += sizes[-1]
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, keys, sizes, ids, size = first + size, [], [], [], 0
        if keys:
            yield block()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    ordered = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    blocks = store(
        ordered.mapInArrow(tokenize, "segment int, first bigint, keys array<bigint>, sizes array<bigint>, ids binary"), "token-blocks"
    )
    counts = np.zeros(vocabulary, np.int64)
    for row in blocks.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    lengths = code_lengths(counts, max_bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            rows = [code.encode(np.frombuffer(ids.as_buffer(), width)) for ids in batch.column(4)]
            columns = [pa.array([b for b, _ in rows], pa.binary()), pa.array([c for _, c in rows], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(batch.columns[:4] + columns, names=[*batch.schema.names[:4], "bits", "checkpoints"])

    blocks.mapInArrow(
        encode, "segment int, first bigint, keys array<bigint>, sizes array<bigint>, bits binary, checkpoints array<int>"
    ).write.parquet(f"{path}/blocks")
    used = np.flatnonzero(lengths)
    docs.sparkSession.createDataFrame(
        [(int(i), int(lengths[i])) for i in used] or [(end_id, 1)], "id int, bits int"
    ).coalesce(1).write.parquet(f"{path}/codes")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids) of every document in a token file.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max(r.id for r in codes) + 1, np.int64)
    for r in codes:
        lengths[r.id] = r.bits
    blocks = spark.read.parquet(f"{path}/blocks")
    totals = blocks.groupBy("segment").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()
    before, at = {}, 0
    for r in sorted(totals, key=lambda r: r.segment):
        before[r.segment], at = at, at + r.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                segment, first, keys, sizes = (batch.column(i)[row].as_py() for i in range(4))
                checkpoints = batch.column(5)[row].values.to_numpy()
                ids = code.decode(batch.column(4)[row].as_py(), checkpoints, sum(sizes)).astype("<u4")
                starts = np.cumsum([0, *sizes])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys, pa.int64()),
                        pa.array(starts[:-1] + first + before[segment]),
                        pa.array(sizes, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary()),
                    ],
                    names=["key", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(decode, "key bigint, start bigint, n_tokens bigint, ids binary")
