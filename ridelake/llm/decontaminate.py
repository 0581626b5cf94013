"""Benchmark decontamination: latent semantic search proposes passages, which word order and the answer then confirm."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PASSAGE = 64
"""Words in a passage."""

STEP = 12
"""Words from one passage's start to the next: a quote of 52 words, four fifths of a passage, then lies whole in one."""

SHORT = 8
"""Items of fewer words are too short to tell by words in order, which unrelated texts hold as well."""

KEPT = 0.95
"""Share of a passage's squared length that its latent space must keep."""

WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256))
"""Byte table that leaves digits, lower-case letters and all bytes above ASCII, and blanks the rest."""


def words_of(data: bytes) -> list[bytes]:
    """The words of a UTF-8 text in lower case, accented letters included."""
    lowered = data.lower() if data.isascii() else data.decode("utf-8", "replace").lower().encode()
    return lowered.translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Passage:
    """A passage of a benchmark item: all of its words, and the answer's if it ends here."""

    item: int
    words: list[bytes]
    answer: list[bytes]


def item_passages(item: int, text: str | None, answer: str | None) -> list[Passage]:
    """Passages of an item.  Without an answer of its own, its last sentence is the answer."""
    words = words_of((text or "").encode())
    last = [s for s in (text or "").replace("?", ".").replace("!", ".").replace("\n", ".").split(".") if words_of(s.encode())]
    reply = words_of((answer if answer is not None else last[-1] if last else "").encode())
    starts = range(0, len(words) - PASSAGE + STEP, STEP) if len(words) > PASSAGE else [0]
    return [Passage(item, words[s : s + PASSAGE], reply) for s in starts if words]


def common_words(left: list[bytes], right: list[bytes]) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``left``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full = state = (1 << len(left)) - 1
    for word in right:
        if match := places.get(word):
            both = state & match
            state = (state + both | state - both) & full
    return len(left) - state.bit_count()


def holds(region: list[bytes], words: list[bytes]) -> bool:
    """Whether the words stand one after another in the region."""
    return b" %b " % b" ".join(words) in b" %b " % b" ".join(region)


def right_basis(passages: DataFrame, n_terms: int, rank: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors (terms x rank) of a table of weighted passages (terms, weights).

    Randomised: random vectors are multiplied by the table and its transpose in parallel and
    made orthogonal, ``rounds`` times; the driver only sees matrices of terms by rank.
    """

    def product(basis: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for terms, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    total[terms] += np.outer(weights, np.asarray(weights) @ basis[terms])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], names=["term", "row"]
            )

        found = np.zeros_like(basis)
        for row in passages.mapInArrow(multiply, "term bigint, row array<double>").toLocalIterator():
            found[row.term] += row.row
        return found

    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((n_terms, min(rank, n_terms))))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(product(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ product(basis))
    return basis @ turn[:, np.argsort(-values)]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", answer: str | None = None, rank: int = 256, similarity: float = 0.6,
    overlap: float = 0.8, paraphrase: float = 0.6, block: int = 2048,
) -> DataFrame:
    """(key, item_id, overlap) for each pair of a document and a benchmark item that it contains.

    Terms weigh by their rarity among the benchmark's passages, so an item is found however
    many texts hold it.  Passages of documents and items meet in latent spaces of
    at most ``rank`` dimensions.  A pair is a leak if what the two share has a cosine of at least
    ``similarity`` with the item's passage, and
    the item's words occur there in order to ``overlap``, or to ``paraphrase`` with the
    answer word for word.  Items of under 8 words must occur word for word.

    The documents are read once for every ``block`` passages of the benchmark, so its size
    bounds neither memory nor what is sent to the tasks.  Null and empty texts hold and match
    nothing; rows that repeat a key are searched together, repeated items too.  No documents or
    no items give no pairs, and other columns are left out.
    """
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    columns = [F.col(f"`{item}`").cast("long"), F.col(f"`{item_text}`"), F.col(f"`{answer}`") if answer else F.lit(None).cast("string")]
    found, waiting = None, []
    for row in benchmark.select(*columns).dropDuplicates().toLocalIterator():
        waiting += item_passages(*row)
        while len(waiting) >= block:
            found = joined(found, search(texts, waiting[:block], rank, similarity, overlap, paraphrase))
            waiting = waiting[block:]
    if waiting or found is None:
        found = joined(found, search(texts, waiting, rank, similarity, overlap, paraphrase))
    return found.groupBy("key", "item_id").agg(F.max("overlap").alias("overlap")).withColumnRenamed("key", key)


def joined(left: DataFrame | None, right: DataFrame) -> DataFrame:
    return right if left is None else left.unionByName(right)


@dataclass(frozen=True)
class Space:
    """A latent space of some benchmark passages, ready to compare texts with them."""

    passages: list[Passage]
    row: np.ndarray
    """For each term of the vocabulary its row in ``places``, or -1; the last entry stands for all other words."""
    places: np.ndarray
    items: np.ndarray


def latent_space(spark: SparkSession, passages: list[Passage], vocabulary: dict[bytes, int], rarity: np.ndarray) -> Space:
    """The space with the fewest dimensions that keep :data:`KEPT` of every passage's squared length.

    Passages of one long item overlap and share dimensions; unrelated items need one each.
    """
    used = np.unique([vocabulary[w] for p in passages for w in p.words])
    row = np.full(len(vocabulary) + 1, -1)
    row[used] = np.arange(len(used))
    rows, lengths = [], []
    for p in passages:
        terms, n = np.unique([vocabulary[w] for w in p.words], return_counts=True)
        weights = n * rarity[terms]
        lengths.append(np.linalg.norm(weights))
        rows.append((row[terms].tolist(), (weights / lengths[-1]).tolist()))
    table = spark.createDataFrame(rows, "terms array<bigint>, weights array<double>")
    basis = right_basis(table, len(used), len(rows))
    latent = np.array([np.asarray(weights) @ basis[terms] for terms, weights in rows])
    held = np.cumsum(latent**2, axis=1).min(axis=0)
    size = min(int(np.searchsorted(held, KEPT)) + 1, len(held))
    # A window's product with a column is the share of the passage's squared length that it holds; other words around it don't lower that.
    items = (latent[:, :size] / np.array(lengths)[:, None]).T
    return Space(passages, row, (basis[:, :size] * rarity[used, None]).astype(np.float32), items.astype(np.float32))


def search(texts: DataFrame, passages: list[Passage], rank: int, similarity: float, overlap: float, paraphrase: float) -> DataFrame:
    """(key, item_id, overlap) for the leaks of one block of benchmark passages, in one pass over the texts."""
    vocabulary = {w: i for i, w in enumerate(sorted({w for p in passages for w in p.words}))}
    result = texts.select("key").schema.add("item_id", "long").add("overlap", "double")
    if not vocabulary:
        return texts.sparkSession.createDataFrame([], result)

    holders = Counter(vocabulary[w] for p in passages for w in set(p.words))
    rarity = np.log((len(passages) + 1) / np.array([holders[t] for t in range(len(vocabulary))]))
    spaces = [latent_space(texts.sparkSession, passages[i : i + rank], vocabulary, rarity) for i in range(0, len(passages), rank)]
    half = PASSAGE // 2

    def candidates(space: Space, terms: np.ndarray) -> Iterator[tuple[int, Passage]]:
        """Windows of a text, by number, with the passages that they come close to."""
        rows = space.row[terms]
        at = np.flatnonzero(rows >= 0)
        if len(at):
            halves = np.zeros((len(terms) // half + 2, space.places.shape[1]), np.float32)
            first = np.flatnonzero(np.diff(at // half, prepend=-1))
            halves[at[first] // half] = np.add.reduceat(space.places[rows[at]], first, axis=0)
            for w, i in zip(*np.nonzero((halves[:-1] + halves[1:]) @ space.items >= similarity**2)):
                yield w, space.passages[i]

    def leaks(data: bytes) -> dict[int, float]:
        words = words_of(data)
        terms = np.fromiter((vocabulary.get(w, -1) for w in words), np.int64, len(words))
        best: dict[int, float] = {}
        for w, p in chain.from_iterable(candidates(space, terms) for space in spaces):
            region = words[max(w - 1, 0) * half : (w + 3) * half]
            if len(p.words) < SHORT:
                if holds(region, p.words):
                    best[p.item] = 1.0
                continue
            share = common_words(p.words, region) / len(p.words)
            if share >= overlap or share >= paraphrase and p.answer and holds(region, p.answer):
                best[p.item] = max(best.get(p.item, 0.0), share)
        return best

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *leak) for row, data in enumerate(batch.column(1).to_pylist()) for leak in leaks(data or b"").items()]
            rows, items, shares = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                names=["key", "item_id", "overlap"],
            )

    return texts.mapInArrow(scan, result)
