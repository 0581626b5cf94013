"""Text quality classifier: byte n-gram indicators scaled by naive Bayes log-count ratios under a linear hinge-loss model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import add_text_columns, store

BUCKET_BITS = 17
GRAM_BYTES = 4


@dataclass(frozen=True)
class QualityModel:
    """Weights by n-gram bucket; the score of a text is the logistic of ``slope * margin + offset``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, grams: np.ndarray) -> float:
        margin = self.bias + float(self.weights[grams] @ scaled(self.ratios, grams))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def gram_buckets(data: bytes) -> np.ndarray:
    """Buckets of the distinct ``GRAM_BYTES``-byte runs of a text; the first one says that a tenth of its words repeat the word before."""
    present = np.zeros(1 << BUCKET_BITS, bool)
    if len(data) >= GRAM_BYTES:
        grams = np.ndarray(len(data) - GRAM_BYTES + 1, "<u4", data, strides=(1,))
        present[grams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)] = True
    words = data.split()
    present[0] = 10 * sum(map(eq, words, words[1:])) > len(words)
    return np.flatnonzero(present).astype(np.int32)


def scaled(ratios: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The text's indicators times their log-count ratios, at unit length."""
    values = ratios[grams]
    return values / max(float(np.sqrt(values @ values)), 1e-9)


def hinge_fit(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float, passes: int) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared hinge loss, by dual coordinate descent."""
    signs = np.where(labels == 1, 1.0, -1.0)
    slack = 0.5 / penalty
    values = [scaled(ratios, r) for r in rows]
    duals = np.zeros(len(rows))
    weights, bias = np.zeros(len(ratios)), 0.0
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1 + slack * duals[i]
            after = max(duals[i] - gradient / (2.0 + slack), 0.0)
            if step := (after - duals[i]) * signs[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = after
    return weights, bias


def logistic_fit(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities; targets are smoothed as by Platt."""
    n1, n0 = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones_like(margins)])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-4 * np.eye(2)
        found = found - np.clip(np.linalg.solve(hessian, x @ (p - target) + 1e-4 * found), -5, 5)
    return float(found[0]), float(found[1])


def train_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    fit_rows: int = 6000, penalty: float = 10.0, passes: int = 15,
) -> QualityModel:
    """Learn to tell texts with label 1 from those with label 0.

    The log-count ratios are counted over all labelled texts.  The hinge-loss model is fitted
    to at most ``fit_rows`` of them, half of each class, picked by a hash of the
    key; another quarter as many set the scale of the scores.  Rows without a key or a
    label of 0 or 1 are left out.  Where a class has no text, all scores equal the
    smoothed share of label 1.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("y"))
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for y, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[y, gram_buckets(data or b"")] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["gram", "n0", "n1"])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [gram_buckets(data or b"").tobytes() for data in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["y", "grams"])

    # Labels grow with the texts, so both sides are shuffled at every size.
    counted = texts.join(known.hint("merge"), "id").select("y", "text").mapInArrow(count, "gram bigint, n0 bigint, n1 bigint")
    counts = counted.groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toPandas()
    totals = np.ones((2, 1 << BUCKET_BITS))
    totals[0, counts["gram"]] += counts["n0"]
    totals[1, counts["gram"]] += counts["n1"]
    ratios = np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())

    half = fit_rows * 5 // 8
    picked = [known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(half) for y in (0, 1)]
    sample = store(picked[0].unionByName(picked[1]), "labelled-sample")
    rows = texts.join(F.broadcast(sample), "id").select("y", "text").mapInArrow(grams, "y int, grams binary").toPandas()
    y = rows["y"].to_numpy()
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(ratios.astype(np.float32), np.zeros(len(ratios), np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    order = np.random.default_rng(1).permutation(len(y))
    found = [np.frombuffer(rows["grams"].iloc[i], np.int32) for i in order]
    y = y[order]
    fitted = max(len(y) * 4 // 5, 1)
    weights, bias = hinge_fit(found[:fitted], y[:fitted], ratios, penalty, passes)
    rest = slice(fitted, None) if len(set(y[fitted:].tolist())) == 2 else slice(None)
    margins = np.array([weights[g] @ scaled(ratios, g) + bias for g in found[rest]])
    return QualityModel(ratios.astype(np.float32), weights.astype(np.float32), bias, *logistic_fit(margins, y[rest]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Every row of ``docs`` with its ``score`` (0 to 1, higher: better) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts have no n-grams and get the score of the model's bias.
    Input columns called like a result column are replaced.
    """

    def batch(texts: list[bytes]) -> list:
        scores = np.array([model.score(gram_buckets(t)) for t in texts])
        return [scores, (scores >= threshold).astype(np.int32)]

    return add_text_columns(docs, text, "score double, predicted int", batch)
