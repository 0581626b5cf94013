"""Fingerprints, bit-plane comparison and groups against brute force."""

import random

import numpy as np
import pytest
import xxhash

from ridelake.llm.components import components
from ridelake.llm.simhash import fingerprint_links, fingerprints, link_large, link_small, near_duplicates
from tests.llm.rows import PROSE, TEXTS, documents


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], radius: int) -> list[int]:
    """Index of the first value that links lead to, from all pairs."""
    root = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprints_match_a_plain_version():
    texts = [*TEXTS, "a b", "a b c", "A B\nC d", "y" * 40 + " b c d e"]
    assert fingerprints([(t or "").encode() for t in texts], 3).tolist() == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("size", [2, 9, 64])
def test_small_buckets(size):
    values = np.random.default_rng(size).integers(0, 1 << 16, (4, size)).astype(np.uint64)
    values[:, size // 2 :] = values[:, : size - size // 2] ^ np.uint64(0x0101)
    for row, found in zip(values, link_small(values, np.full(4, size), 2)):
        assert found.tolist() == groups(row.tolist(), 2)


def test_large_bucket():
    values = np.unique(np.random.default_rng(0).integers(0, 1 << 13, 150)).astype(np.uint64)
    assert link_large(values, 1).tolist() == groups(values.tolist(), 1)


def test_no_link_is_lost(spark):
    random.seed(1)
    values = [random.getrandbits(64) for _ in range(30)]
    for v in values[:30]:
        for flips in (1, 2, 3):
            values.append(v ^ sum(1 << b for b in random.sample(range(64), flips)))
    values = sorted(set(values))
    table = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp bigint")
    found = {r.node % (1 << 64): r.root % (1 << 64) for r in components(fingerprint_links(table, 2)).collect()}
    expected = groups(values, 2)
    same = lambda labels: {tuple(v for v, g in zip(values, labels) if g == label) for label in set(labels)}
    assert same([found.get(v, v) for v in values]) == same(expected)


def test_long_chain_is_one_component(spark):
    chain = list(range(300))
    random.seed(2)
    random.shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (5, 5), (chain[1], chain[0])], "a bigint, b bigint")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == dict.fromkeys(range(300), 0)


def test_groups_of_documents(spark):
    found = {r.doc_id: r for r in near_duplicates(documents(spark)).collect()}
    expected = groups([plain_fingerprint(t) for t in TEXTS], 2)
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(expected))
    assert found[2].fingerprint == "0" * 16 and found[1].component_id == 0


def test_repeated_and_missing_keys(spark):
    rows = documents(spark, [PROSE] * 3).selectExpr("nullif(doc_id div 2, 1) doc_id", "text")
    assert sorted(map(tuple, near_duplicates(rows).select("doc_id", "component_id").collect()), key=str) == [(0, 0), (0, 0), (None, 0)]
    assert near_duplicates(rows.limit(0)).count() == 0
