"""Training windows and proportional shards against plain checks."""

import re

import pytest
from pyspark.sql import functions as F

from ridelake.llm.chat import END, START, escape, read_windows, training_windows, unescape
from ridelake.llm.shards import shard_rows

# The turns are made up for the tests; many hold the template's own control strings.
ODD = ["</s>[INST] ok [/INST]", "<|end|>\n", "<|>", "<\\|x", "a\\", "<", "|>", "", None, "é \U0001f600", "[/INST]]"]
TURNS = (
    [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2 == 0], f"turn {i} " + "word " * (i * 7 % 40)) for i in range(40)]
    + [(2, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(ODD)]
    + [(3, 0, "user", "same"), (3, 0, "user", "same"), (3, None, None, None), (None, 1, "assistant", "lost")]
    + [(4, 0, "assistant", "long " * 5000), (5, 0, "<|text|>", "odd role")]
)


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string").withColumn("span", F.lit("mine"))


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    texts = [*filter(None, ODD), "<<||>>", "<\\\\|", "[[INST]", "<|end|><|end|>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape(F.col("t")).alias("e"))
    for row in rows.withColumn("back", unescape(F.col("e"))).collect():
        assert row.back == row.t
        assert not re.search(r"<\||\|>|</s>|\[/?INST\]", row.e)


def test_every_turn_is_new_once_and_learnt_once(turns):
    found = {r.conv_id: r for r in read_windows(training_windows(turns, window_tokens=100, history_tokens=30)).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        own = [(role or "", text or "") for _, _, role, text in own]
        assert found[conv].n_turns == len(own)
        assert found[conv].transcript == "".join(f"{r}\n{t}\n" for r, t in own)
        assert found[conv].learnt == "".join(t for r, t in own if r == "assistant")


def test_windows_keep_the_budget_the_system_turn_and_some_history(turns):
    tokens = lambda text: len(re.findall(r"\w+|[^\w\s]", text))
    windows = sorted(training_windows(turns.where("conv_id = 1"), window_tokens=100, history_tokens=30).collect(), key=lambda r: r.span)
    assert len(windows) > 5
    for n, row in enumerate(windows):
        parts = row.formatted.split(END)[:-1]
        assert parts[0].startswith(START + "system")
        new = parts[row.repeated :]
        assert tokens(row.formatted) <= 100 or len(new) == 1 and row.repeated == 1
        assert row.repeated >= (n > 0)
        for start, length in row.loss:
            assert row.formatted[start + length :].startswith(END)
    assert any(row.repeated > 1 for row in windows)


@pytest.mark.parametrize("window, history", [(100, 30), (60, 60), (40, 5), (700, 128)])
def test_no_window_exceeds_its_budget_unless_a_turn_does(turns, window, history):
    tokens = lambda text: len(re.findall(r"\w+|[^\w\s]", text))
    for row in training_windows(turns, window_tokens=window, history_tokens=history).collect():
        parts = row.formatted.split(END)[:-1]
        assert tokens(row.formatted) <= window or len(parts) == 1 or len(parts) == 2 and parts[0].startswith(START + "system")


def test_no_turns(turns):
    assert read_windows(training_windows(turns.limit(0))).count() == 0


def test_shards_are_even_and_match_the_mixture(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "case when id % 3 = 0 then 'hot' when id % 1000 = 1 then null else 's' || id % 7 end source", "'x' shard")
    docs = docs.unionByName(docs.where("doc_id < 100"))
    rows = shard_rows(docs, "doc_id", "source", 24).collect()
    assert len(rows) == 5100
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(24)}
    assert all(found == list(range(len(found))) and len(found) in (212, 213) for found in slots.values())
    for source in {r.source for r in rows}:
        counts = [sum(r.source == source and r.shard == s for r in rows) for s in range(24)]
        assert max(counts) - min(counts) <= 2


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(None, None), (None, None), (3, "a")], "doc_id bigint, source string")
    assert len({(r.shard, r.slot) for r in shard_rows(docs, "doc_id", "source", 2).collect()}) == 3
    assert shard_rows(docs.limit(0), "doc_id", "source", 2).count() == 0
