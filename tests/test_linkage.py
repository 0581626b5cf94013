"""Riders and kiosk accounts of the same people.  All names and addresses are made up for the test."""

import random

from pyspark.sql import functions as F

from ridelake.operators.linkage import parts, possible_parts, riders_registered_twice
from tests.test_plans import plan_of


def edited(rng, text, edits):
    """``text`` after so many insertions, deletions and replacements of single characters."""
    for _ in range(edits):
        at, kind = rng.randrange(len(text) + 1), rng.randrange(3)
        text = text[:at] + ("" if kind == 0 else rng.choice("abc")) + text[at + (kind != 1):] or "a"
    return text


def test_close_texts_share_one_of_few_parts(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2000)]
    for edits, most in ((1, 6), (2, 19)):
        pairs = spark.createDataFrame([(t, edited(rng, t, rng.randint(0, edits))) for t in texts], "r string, k string")
        found = pairs.select(F.arrays_overlap(parts("r", edits), possible_parts("k", edits)).alias("shared"), F.size(possible_parts("k", edits)).alias("n"))
        row = found.agg(F.min("shared").alias("shared"), F.max("n").alias("n")).first()
        assert row.shared and row.n <= most


def test_accounts_are_not_broadcast_with_their_parts(spark):
    riders = spark.createDataFrame(
        [("1", "Zoë", "Larkmoor", "12 Sable Ct", "1980-01-02"), ("2", "Ann", "Pell", "7 Yarrow Ln", None)],
        "rider_id string, first string, last string, address string, birthday string",
    )
    kiosk = spark.createDataFrame(
        [("K1", "Zoe", "Larkmor", "99 Quarry St", "1980-01-02"), ("K2", "Anne", "Pell", "7 Yarow Ln.", None), ("K3", "Ann", "Pell", "8 Elm St", None)],
        "kiosk_account_id string, first string, last string, address string, birthday string",
    )
    found = riders_registered_twice(riders, kiosk)
    assert "Broadcast" not in plan_of(found)
    assert sorted(map(tuple, found.collect())) == [("K1", "1", 2), ("K2", "2", 2)]
