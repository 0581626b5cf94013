"""Runnable corpus jobs: each takes a SparkSession and the folder with the tables, and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import collocations, decontaminate, licenses, mtree, nbsvm, pieces, quality_rules, shards, simhash, token_file, warc
from ridelake.llm.common import shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether it survives line-first cleaning."""
    return quality_rules.clean_lines(read(spark, folder, "documents").select("doc_id", "text")).drop("text", "clean_text")


def page_archives(spark: SparkSession, folder: str, segment_bytes: int = 32768) -> DataFrame:
    """Archive every page, read the archives back and list what they hold of each page."""
    path = shared_folder(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), path, segment_bytes=segment_bytes)

    def page(column: str) -> Column:
        return F.split(column, ":")[2].cast("long")

    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact"
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document into Huffman-coded files, read them back and list each document's ids by place and checksum."""
    path = shared_folder(spark, "tokens")
    token_file.write_token_file(read(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_file.read_token_file(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and identifier tags of every document."""
    return licenses.scan_licenses(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text again."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode_pieces(docs, vocabulary("piece_bpe_32k.model"), verify=True).drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, radius=2)


def held_out() -> Column:
    """Whether a document belongs to the quarter that is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> nbsvm.QualityModel:
    """The quality classifier, learnt from labelled documents outside the held-out quarter."""
    return nbsvm.train_quality(docs.where(~held_out()), labels.where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the quarter that no label was learnt from marked."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, read(spark, folder, "labels"))
    return nbsvm.score_quality(docs.withColumn("held_out", held_out()), model).select("doc_id", "held_out", "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def mixed_shards(spark: SparkSession, folder: str, count: int = 24) -> DataFrame:
    """Shard and slot of every document, with each shard holding the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.shard_rows(docs, "doc_id", "source", count)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five stored vectors with the greatest inner products for every fiftieth vector."""
    return mtree.greatest_products(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.phrase_collocations(read(spark, folder, "documents"))
