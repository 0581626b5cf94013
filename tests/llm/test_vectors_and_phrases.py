"""Vector search, collocations and periodic runs against plain versions of the same results."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import mtree, periodic
from ridelake.llm.collocations import frequent, phrase_collocations
from ridelake.llm.periodic import collapse_runs, find_runs, run_digest
from tests.llm.rows import TEXTS, by_id, documents


def plain_products(rows: dict, asked, most: int) -> list:
    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(np.int64) for i, v in rows.items()}
    width = max(map(len, whole.values()))
    whole = {i: np.pad(v, (0, width - len(v))) for i, v in whole.items()}
    found = []
    for q in filter(asked, rows):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:most]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("tree, page", [(8192, 1024), (64, 20)])
def test_vector_search_matches_a_full_comparison(spark, monkeypatch, tree, page):
    monkeypatch.setattr(mtree, "TREE", tree)
    monkeypatch.setattr(mtree, "PAGE", page)
    numbers = np.random.default_rng(3)
    rows = {i: [float(x) for x in numbers.normal(size=6) * (1 + i % 3)] for i in range(400)}
    rows |= {i: rows[0] for i in range(400, 600)} | {600: [], 601: [0.0] * 6, 602: [1.5, -2.0], 603: [1e5] * 6}
    odd = [(700, None), (700, [1.0, None]), (701, [float("nan")] * 6), (702, [float("inf")] * 6), (None, [9.0] * 6), (0, rows[0])]
    df = spark.createDataFrame([(i, v, "mine") for i, v in [*rows.items(), *odd]], "vec_id bigint, embedding array<float>, score string")
    rounded = {i: [float(np.float32(x)) for x in v] for i, v in rows.items()}
    found = mtree.greatest_products(df.repartition(5), F.col("vec_id") % 20 == 0, most=4)
    assert sorted(map(tuple, found.collect())) == plain_products(rounded, lambda i: i % 20 == 0, 4)


def test_vector_search_in_small_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in mtree.greatest_products(df, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 131072), (1, 1, 0, 131072)]
    assert mtree.greatest_products(df.limit(1), F.lit(True)).count() == 0
    assert mtree.greatest_products(df.limit(0), F.lit(True)).count() == 0


def plain_collocations(rows: list, threshold: int, absorbed: int, top: int) -> list:
    total, seen = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            seen.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    common = {p: a for p, a in seen.items() if a >= threshold and len(p[1]) > 1}
    gone = {
        (lang, p[i : i + k]) for (lang, p), a in common.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
        if 100 * a >= absorbed * seen[lang, p[i : i + k]]
    }
    ranked = []
    for lang, p in common.keys() - gone:
        a = seen[lang, p]
        score, cut = min((2_000_000 * a // (seen[lang, p[:k]] + seen[lang, p[k:]]), k) for k in range(1, len(p)))
        ranked.append((lang, -score, -a, " ".join(p).encode(), seen[lang, p[:cut]], seen[lang, p[cut:]]))
    place, found = Counter(), []
    for lang, score, a, phrase, left, right in sorted(ranked):
        place[lang] += 1
        if place[lang] <= top:
            found.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return found


def test_collocations_match_plain_counts(spark):
    choose = random.Random(5)
    vocabulary = ["New", "york", "times", "the", "old", "Zürich", "é", "a\x00b", "bridge", "\t", ",", "\n", ". "]
    texts = [" ".join(choose.choices(vocabulary, k=900)) for _ in range(60)] + ["new york times"] * 90 + TEXTS
    rows = [(choose.choice(["en", "de", None]), t, "mine") for t in texts]
    df = spark.createDataFrame(rows, "lang string, text string, score string").repartition(7)
    found = sorted(map(tuple, phrase_collocations(df, top=40).collect()))
    assert found == plain_collocations([r[:2] for r in rows], 30, 80, 40) and len(found) > 60
    assert phrase_collocations(df.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    numbers = np.random.default_rng(1)
    parts, total = [], Counter()
    for _ in range(40):
        keys, counts = np.unique(numbers.zipf(1.3, 3000) % 50_000, return_counts=True)
        parts.append((keys.astype(np.uint32), counts.astype(np.int64)))
        total.update(dict(zip(keys.tolist(), counts.tolist())))
    for spare in (1, 8):
        kept = set(frequent(parts, 30, spare).tolist())
        assert {k for k, n in total.items() if n >= 30} <= kept
        assert len(kept) <= spare * total.total() // 30 + 1


def plain_runs(words: list) -> list:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = i - period, end - i + period
            stretch = words[start:end]
            if length >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_plain_search():
    choose = random.Random(2)
    for _ in range(1500):
        letters = range(choose.choice([1, 2, 2, 3, 4]))
        period = choose.choices(letters, k=choose.randint(1, 9))
        words = choose.choices(letters, k=choose.randint(0, 25)) + (period * 12)[: choose.randint(0, 80)] + choose.choices(letters, k=choose.randint(0, 9))
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_texts_lose_repeats_but_not_first_periods(spark):
    texts = [*TEXTS, "a b c " * 5 + "d", "x x x x x x y y y y y y", "no no no no no"]
    collapsed = collapse_runs(documents(spark, texts).withColumnRenamed("kept", "Runs")).cache()
    found, digest = by_id(collapsed), by_id(run_digest(collapsed))
    assert "Runs" not in collapsed.columns and len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [(0, 40_000, 2)] if i == 10 else plain_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs and found[i].n_words == len(words)
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)
        assert digest[i].n_runs == len(runs)
    n = len(texts)
    assert found[n - 2].collapsed == "x y" and found[n - 3].collapsed == "a b c d"
    assert (digest[n - 2].start, digest[n - 2].length, digest[n - 2].period, digest[n - 2].exponent_milli) == (0, 6, 1, 6000)
    assert digest[0].start is None and digest[10].exponent_milli == 20_000_000
    assert periodic.collapse_runs(documents(spark).limit(0)).count() == 0
