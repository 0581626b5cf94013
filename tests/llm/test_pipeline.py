"""The cleaning pipeline on small tables, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from ridelake.llm import jobs
from tests.conftest import data_dir
from tests.llm.rows import PROSE, documents


def test_stages_keep_columns_and_only_remove_documents(spark):
    folder = data_dir("sf0.001")
    docs = jobs.read(spark, folder, "documents")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder).cache()
        assert after.schema.names == docs.schema.names, name
        ids = [r.doc_id for r in after.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in before.select("doc_id").collect()}
        assert len(ids) > 0.6 * before.count(), name
        before = after
    assert corpus_pipeline.STAGES[-1][1](spark, before, folder).count() == before.count()


def test_stages_accept_odd_and_missing_rows(spark):
    folder = data_dir("sf0.001")
    docs = documents(spark).withColumn(corpus_pipeline.ROW, F.lit("mine"))
    docs = docs.unionByName(docs)
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, rows, folder)
            assert after.count() <= rows.count(), name
            if name != "tokens":
                assert after.columns == docs.columns
                assert {(r.Score, r.kept, r[corpus_pipeline.ROW]) for r in after.collect()} <= {("mine",) * 3}, name
    assert corpus_pipeline.drop_near_duplicates(spark, docs, folder).where("doc_id < 2").count() == 1


def test_missing_and_repeated_ids_cost_no_document(spark):
    folder = data_dir("sf0.001")
    item = jobs.read(spark, folder, "benchmark").orderBy("item_id").first().text
    other = "A baker sold warm bread near the harbour while gulls circled over boats that waited for the evening tide."
    third = "Snow closed the mountain pass for nine days, and the post was carried over on skis by two brothers."
    texts = [(None, PROSE), (None, PROSE), (None, other), (7, PROSE), (7, third), (7, item), (None, item + " " + third)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, PROSE), *texts[2:3], *texts[4:]], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(texts[:5], key=str)
