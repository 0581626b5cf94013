"""Collocations: phrases whose words stand together more often than the frequency of their parts explains.

Counting every phrase of a corpus by its text would shuffle the corpus several times
over, although nearly all phrases are too rare to matter.  So there are two passes.

1. Each block of text sends the 64-bit hashes of its phrases, counted within the block,
   to hash partitions.  A partition merges them into one Misra-Gries summary.  With more
   counters than its phrases' mass divided by the threshold, no frequent phrase can be lost.
2. Each block gets back which of its own hashes survived, and counts those phrases
   exactly, by their words.  Phrases that are rare after all drop out of the sums.

Nothing is broadcast: a block or a partition holds a bounded amount of text however
large the corpus is.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.common import store

BLOCK_BYTES = 4 << 20
"""Text that one block gathers before it is passed on."""

PARTITION_PHRASES = 2 << 20
"""Phrases, repeats included, that a hash partition gets on average."""

SPARE = 8
"""A summary has so many times the counters that the threshold demands, which keeps rare phrases out."""

PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
"""Lower-cases A-Z, turns tabs into blanks and everything that ends a piece into a line feed."""


def text_blocks(df: DataFrame, text: str, group: str) -> DataFrame:
    """(block, lang, text): the texts of each language run together, piece by piece, in blocks of bounded size."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        held: Counter[str] = Counter()
        numbers = count(TaskContext.get().partitionId() << 32)

        def pass_on(lang: str) -> Iterator[pa.RecordBatch]:
            whole, start = b"\n".join(waiting.pop(lang)), 0
            del held[lang]
            while start < len(whole):
                end = whole.find(b"\n", start + BLOCK_BYTES)
                end = len(whole) if end < 0 else end
                yield pa.RecordBatch.from_pydict({"block": [next(numbers)], "lang": [lang], "text": [whole[start:end]]})
                start = end + 1

        for batch in batches:
            for lang, value in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.setdefault(lang, []).append(value.translate(PLAIN))
                held[lang] += len(value)
                if held[lang] >= BLOCK_BYTES or held.total() >= 4 * BLOCK_BYTES:
                    yield from pass_on(held.most_common(1)[0][0])
        for lang in list(waiting):
            yield from pass_on(lang)

    rows = df.select(F.coalesce(F.col(group).cast("string"), F.lit("und")), F.col(text).cast("binary")).where(F.octet_length(text) > 0)
    return store(rows.mapInArrow(gather, "block bigint, lang string, text binary"), "text-blocks")


class Words:
    """The words of a block by place, numbered, with a break between pieces, and the hashes of its phrases."""

    def __init__(self, lang: str, text: bytes):
        words = list(filter(None, text.replace(b"\n", b" \n ").split(b" ")))
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        self.vocabulary = list(numbers)
        self.number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.is_word = self.number != numbers.get(b"\n", -1)
        seed = xxhash.xxh64_intdigest(lang.encode())
        self.hash = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers))[self.number]

    def written(self, places: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words at these places as text."""
        words = pa.array(self.vocabulary, pa.binary()).cast(pa.string())
        return pc.binary_join_element_wise(*[words.take(pa.array(self.number[places + i])) for i in range(size)], " ")

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: whether a phrase of so many words starts at each place, and its hash."""
        starts, mixed = self.is_word, self.hash
        for size in range(1, longest + 1):
            if size > 1:
                starts = starts[:-1] & self.is_word[size - 1 :]
                mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + self.hash[size - 1 :]
            yield starts, mixed ^ (mixed >> np.uint64(32))


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each value is one of the ordered ``keys``."""
    if not len(keys):
        return np.zeros(len(values), bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def frequent(parts: list[tuple[np.ndarray, np.ndarray]], threshold: int, spare: int = SPARE) -> np.ndarray:
    """Keys, in order, among which is each whose counts over all ``parts`` (keys, counts) reach the threshold.

    Parts are merged into a Misra-Gries summary of more counters than their mass divided
    by the threshold.  When a merge leaves too many, the largest count without a counter is taken
    from all; what was taken in all stays below the threshold, so a frequent key always keeps a counter.
    """
    capacity = spare * sum(int(c.sum()) for _, c in parts) // threshold + 1
    keys, counts, taken, waiting, held = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0, [], 0
    for i, part in enumerate(parts):
        waiting.append(part)
        held += len(part[0])
        if held < capacity and i + 1 < len(parts):
            continue
        keys, counts = merged(*(np.concatenate(column) for column in zip((keys, counts), *waiting)))
        if len(keys) > capacity:
            least = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            keys, counts, taken = keys[counts > least], counts[counts > least] - least, taken + least
        waiting, held = [], 0
    return keys[counts + taken >= threshold]


def frequent_phrases(blocks: DataFrame, longest: int, threshold: int) -> DataFrame:
    """(lang, phrase, words, n) for every phrase that occurs ``threshold`` times; also each language's number of words, as phrase ''."""
    size = blocks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (longest * size // 6 // PARTITION_PHRASES).bit_length())

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, text in (tuple(v.as_py() for v in row) for row in zip(*batch.columns)):
                keys = np.sort(np.concatenate([mixed[starts] for starts, mixed in Words(lang, text).phrases(longest)]))
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
                counts, keys = np.diff(np.append(first, len(keys))).astype(np.uint32), keys[first] >> np.uint64(32 - bits)
                cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
                keys = keys.astype(np.uint32)
                pieces = [(keys[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(1 << bits), pa.int32()),
                    "block": pa.array([block] * len(pieces), pa.int64()),
                    "once": [k[c == 1].tobytes() for k, c in pieces],
                    "more": [k[c > 1].tobytes() for k, c in pieces],
                    "counts": [c[c > 1].tobytes() for _, c in pieces],
                })

    def keep_frequent(table: pa.Table) -> pa.Table:
        rows = [[np.frombuffer(v, np.uint32) for v in table[c].to_pylist()] for c in ("once", "more", "counts")]
        parts = [
            (np.concatenate([once, more]), np.concatenate([np.ones(len(once), np.int64), counts.astype(np.int64)]))
            for once, more, counts in zip(*rows)
        ]
        found = frequent(parts, threshold)
        back = [keys[among(keys, found)].tobytes() for keys, _ in parts]
        return pa.table({"part": table["part"], "block": table["block"], "keys": pa.array(back, pa.binary())})

    def count_phrases(texts: pa.Table, survivors: pa.Table) -> pa.Table:
        keys = [
            np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(part << 32)
            for part, k in zip(survivors["part"].to_pylist(), survivors["keys"].to_pylist())
        ]
        keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
        lang, text = texts["lang"][0].as_py(), texts["text"][0].as_py()
        block = Words(lang, text)
        found = [pa.table({"lang": [lang], "phrase": [""], "words": pa.array([0], pa.int32()), "n": [int(block.is_word.sum())]})]
        name, known = np.zeros(len(block.number), np.int64), np.ones(len(block.number) + 1, bool)
        for words, (starts, mixed) in enumerate(block.phrases(longest), 1):
            place = np.flatnonzero(starts & known[: len(starts)] & known[1 : len(starts) + 1])
            place = place[among(mixed[place] >> np.uint64(32 - bits), keys)]
            exact = name[place] * len(block.vocabulary) + block.number[place + words - 1]
            _, first, names, counts = np.unique(exact, return_index=True, return_inverse=True, return_counts=True)
            known = np.zeros(len(block.number) + 1, bool)
            known[place], name[place] = True, names
            phrases = block.written(place[first], words)
            found.append(pa.table({
                "lang": pa.array([lang] * len(first), pa.string()), "phrase": phrases,
                "words": pa.array(np.full(len(first), words, np.int32)), "n": pa.array(counts, pa.int64()),
            }))
        return pa.concat_tables(found)

    hashes = blocks.mapInArrow(count_hashes, "part int, block bigint, once binary, more binary, counts binary")
    survivors = hashes.groupBy("part").applyInArrow(keep_frequent, "part int, block bigint, keys binary").where("octet_length(keys) > 0")
    counted = blocks.groupBy("block").cogroup(survivors.groupBy("block")).applyInArrow(count_phrases, "lang string, phrase string, words int, n bigint")
    return store(counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= threshold) | (F.col("words") == 0)), "phrases")


def exact(number: str | Column) -> Column:
    """A count in decimal form, so that products of counts don't overflow."""
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(20,0)")


def phrase_collocations(
    df: DataFrame, *, text: str = "text", group: str = "lang", longest: int = 4, threshold: int = 30, absorbed: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` best collocations of 2 to ``longest`` words in each language.

    Texts are lower-cased (A-Z), cut into pieces at ``. , ; : ! ?`` and line breaks, and those
    into words at blanks and tabs.  A phrase that occurs ``threshold`` times is cut in two wherever
    possible; its score is the lowest floor(2000000 * a / (l + r)), for ``a`` occurrences of the phrase and ``l``
    and ``r`` of its parts (ties: the cut with the shortest first part).  A phrase goes if one that contains it has
    at least ``absorbed`` per cent of its occurrences.  Returned are ``group``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``; ties rank by ``a``, then by the phrase's bytes.

    Rows without a language count as ``und``.  Null and empty texts have no words, repeated rows
    count each time, and an empty table gives an empty result.  Texts may have any length;
    a single piece must fit in a task.
    """
    known = frequent_phrases(text_blocks(df, text, group), longest, threshold)
    phrases = known.where("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    candidates = phrases.where("words > 1")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    parts = phrases.select("lang", "phrase", "a")
    scored = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    scored = scored.withColumn("a2", exact("a") * 2_000_000).withColumn("parts", exact("l") + exact("r"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("a2 div parts").alias("score"), "cut", "l", "r")).alias("best"))

    inside = candidates.where("words > 2").select(
        "lang", "a", F.explode(F.expr(
            "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1),"
            " i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
        )).alias("phrase"),
    )
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = best.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * absorbed)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = known.where("words = 0").select("lang", F.col("n").alias("total"))
    return ranked.join(totals, "lang").select(
        F.col("lang").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r",
        F.col("total").alias("n"), F.col("best.score").alias("score"),
    )
