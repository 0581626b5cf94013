"""Clean a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, folder): the documents that the stage before has
kept, and the folder with the tables ``labels`` and ``benchmark``.  Every stage
but the last returns documents with the columns of the first table; the last
returns their token ids.  Every row is a document of its own, whatever its id.  Null and
empty texts count as texts without words, no documents give none, and columns that are
called like an operator's results stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontaminate, nbsvm, pieces, quality_rules, simhash
from ridelake.llm.common import store
from ridelake.llm.jobs import quality_model, read, vocabulary

ROW, ABOUT = "corpus_row", "corpus_columns"
"""Columns within a stage: a number that tells rows apart, and all columns of a document but its text."""


def packed(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with all other columns in one, so that none is taken for a result of an operator."""
    return docs.select("text", F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias(ABOUT))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents of ``rows`` with the columns of ``docs``."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"{ABOUT}.`{c}`") for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good ones."""
    scored = nbsvm.score_quality(packed(docs), quality_model(docs, read(spark, folder, "labels")))
    return unpacked(scored.where("predicted = 1"), docs)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that survive line-first cleaning, without the lines that failed."""
    cleaned = unpacked(quality_rules.clean_lines(packed(docs)).where("kept").withColumn("text", F.col("clean_text")), docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, as ids may be missing or repeated; stored, so that every later read sees the same numbers."""
    return store(packed(docs).withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    doc_id = F.col(f"{ABOUT}.doc_id")
    ranked = rows.select(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"), ROW).alias("place"), "text")
    groups = simhash.near_duplicates(ranked, key="place", shingle=3, radius=2)
    first = groups.where(F.col("place") == F.col("component_id")).select(f"place.{ROW}")
    return unpacked(rows.join(first, ROW, "left_semi"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = numbered(docs)
    leaks = decontaminate.find_leaks(rows, read(spark, folder, "benchmark"), key=ROW).select(ROW).distinct()
    return unpacked(rows.join(leaks, ROW, "left_anti"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document."""
    return pieces.encode_pieces(docs.select("doc_id", "text"), vocabulary("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written to the shared folder before the next one reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
