"""Quality classifier by held-out accuracy; benchmark search by planted passages."""

import random

import numpy as np

from ridelake.llm import jobs
from ridelake.llm.decontaminate import common_words, find_leaks, item_passages, latent_space, right_basis
from ridelake.llm.nbsvm import score_quality, train_quality
from tests.conftest import data_dir
from tests.llm.rows import documents


def test_held_out_documents_are_told_apart(spark):
    scored = jobs.quality_scores(spark, data_dir("sf0.1")).where("held_out")
    rows = scored.join(jobs.read(spark, data_dir("sf0.1"), "labels"), "doc_id").collect()
    assert len(rows) > 500
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_labels_of_one_class_or_none(spark):
    docs = documents(spark)
    for labels, better in (([], False), ([(0, 1), (1, 1), (2, 1), (3, None)], True)):
        model = train_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        scores = {r.score for r in score_quality(docs, model).collect()}
        assert len(scores) == 1 and (scores.pop() > 0.5) is better


def invented(n: int) -> list[str]:
    return ["".join(random.choice("bdfklmnprst") + random.choice("aeiou") for _ in range(3)) for _ in range(n)]


def test_planted_passages_are_found_and_others_left_alone(spark):
    random.seed(3)
    common = invented(30)
    write = lambda n: [random.choice(common) if random.random() < 0.5 else invented(1)[0] for _ in range(n)]
    items = [write(n) for n in (5, 20, 40, 60, 200)]
    answers = [" ".join(w[:-4]) + ". " + " ".join(w[-4:]) + "." for w in items]
    texts = [" ".join(write(random.randrange(1, 400))) for _ in range(60)]
    expected = set()
    for k, words in enumerate(items):
        for copy in range(3):
            expected.add((len(texts), k))
            texts.append(" ".join(write(37 * copy) + [w.upper() for w in words] + write(50)))
    reworded = [w if i % 10 or i > 35 else invented(1)[0] for i, w in enumerate(items[2])]
    expected.add((len(texts), 2))
    texts.append(" ".join(write(70) + reworded))
    texts += [None, "", "?!", " ".join(common)]
    benchmark = spark.createDataFrame([*enumerate(answers), (8, None), (9, ""), (0, answers[0])], "item_id bigint, text string")
    found = find_leaks(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    in_blocks = find_leaks(documents(spark, texts), benchmark, block=2)
    assert {(r.doc_id, r.item_id) for r in in_blocks.collect()} == expected
    assert find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0
    assert find_leaks(documents(spark).limit(0), benchmark).count() == 0


def test_an_item_in_a_third_of_all_texts_is_found(spark):
    random.seed(5)
    items = [invented(n) for n in (12, 30, 55)]
    texts = [" ".join(invented(90) + (items[0] if i % 3 == 0 else []) + invented(40)) for i in range(60)]
    texts[1] += " " + " ".join(items[2])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    expected = {(i, 0) for i in range(0, 60, 3)} | {(1, 2)}
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()} == expected
    copies = documents(spark, [texts[0]] * 2)
    assert {(r.doc_id, r.item_id) for r in find_leaks(copies, benchmark).collect()} == {(0, 0), (1, 0)}


def test_short_items_must_occur_word_for_word(spark):
    item = "Where is the old man now?"
    texts = [f"They asked: where is the OLD man now? {' '.join(invented(50))}", "Where she is, the road is old; a man waits there now.", "where is the old man"]
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    assert [tuple(r) for r in find_leaks(documents(spark, texts), benchmark).collect()] == [(0, 0, 1.0)]


def test_more_items_than_dimensions(spark):
    random.seed(6)
    words = invented(150)
    items = [random.sample(words, random.randrange(15, 60)) for _ in range(36)]
    texts = [" ".join(random.sample(words, 60) + item + random.sample(words, 60)) for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark, rank=12).collect()}
    assert found == {(i, i) for i in range(36)}


def test_paraphrases_of_many_items(spark):
    """Texts made up for the test: every tenth word is replaced, every tenth left out, and the answer stays."""
    random.seed(9)
    words = invented(4000)
    items = [random.sample(words, random.randrange(20, 60)) for _ in range(400)]
    told = [[w if i % 10 else "other" for i, w in enumerate(item[:-3]) if i % 10 != 5] + item[-3:] for item in items]
    texts = [" ".join(random.sample(words, 60) + p + random.sample(words, 60)) for p in told]
    clean = [" ".join(random.sample(words, 200)) for _ in range(100)]
    benchmark = spark.createDataFrame([(i, " ".join(w[:-3]) + ". " + " ".join(w[-3:])) for i, w in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts + clean), benchmark, rank=150).collect()}
    assert len(found) >= 0.95 * len(items) and all(doc == item for doc, item in found)


def test_passages_of_one_item_share_dimensions(spark):
    random.seed(10)
    passages = item_passages(0, " ".join(invented(1500)), None)
    vocabulary = {w: i for i, w in enumerate(sorted({w for p in passages for w in p.words}))}
    space = latent_space(spark, passages, vocabulary, np.ones(len(vocabulary)))
    assert space.items.shape[0] < 0.9 * len(passages)


def test_quotes_from_anywhere_in_a_long_item(spark):
    random.seed(8)
    item = invented(200)
    benchmark = spark.createDataFrame([(0, " ".join(item[:-4]) + ". " + " ".join(item[-4:]))], "item_id bigint, text string")
    quotes = [item[s : s + 52] for s in range(0, 149, 4)] + [item[14:84]]
    texts = [" ".join(invented(45) + quote + invented(45)) for quote in quotes]
    assert find_leaks(documents(spark, texts), benchmark).count() == len(texts)


def test_common_subsequence():
    def plain(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    random.seed(4)
    for _ in range(100):
        a, b = ([random.choice(b"abcde") for _ in range(random.randrange(1, 70))] for _ in range(2))
        assert common_words(a, b) == plain(a, b)


def test_basis_spans_the_leading_singular_vectors(spark):
    random_rows = np.random.default_rng(0)
    table = (random_rows.standard_normal((40, 5)) * [9, 7, 5, 3, 2]) @ random_rows.standard_normal((5, 12)) + random_rows.standard_normal((40, 12)) / 100
    rows = spark.createDataFrame([(list(range(12)), r.tolist()) for r in table], "terms array<bigint>, weights array<double>")
    basis = right_basis(rows.repartition(3), 12, 5)
    exact = np.linalg.svd(table)[2][:5].T
    assert np.linalg.norm(basis @ basis.T - exact @ exact.T) < 1e-3


def test_whole_benchmark_items_are_found_in_any_case(spark):
    folder = data_dir("sf0.1")
    items = [(r.item_id, r.text.lower()) for r in jobs.read(spark, folder, "benchmark").collect()]
    docs = [(r.doc_id, r.text.lower()) for r in jobs.read(spark, folder, "documents").where("text is not null").collect()]
    whole = {(doc, item) for doc, text in docs for item, passage in items if passage in text}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()}
    assert whole and whole <= found and len(found) <= len(whole) + 1
