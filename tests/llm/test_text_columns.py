"""Line cleaning, licence scan and piece encoding against plain versions of the same measures."""

import math
import os
import re
from collections import Counter

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from ridelake.llm import licenses, pieces, quality_rules
from tests.llm.rows import PROSE, TEXTS, by_id, documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_measures(text: str) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


def test_line_measures_match_plain_counts(spark):
    found = by_id(quality_rules.clean_lines(documents(spark)))
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain_measures(text or "")
        assert row.Score == "mine" and isinstance(row.kept, bool)
    assert found[0].kept and not found[2].kept and not found[8].kept


def test_failed_lines_go_and_documents_that_lose_most_are_rejected(spark):
    menu = "home | about | contact | news"
    rows = by_id(quality_rules.clean_lines(documents(spark, [f"{menu}\n{PROSE}\nAll rights reserved.", f"{menu}\n" * 9 + PROSE])))
    assert rows[0].clean_text == PROSE and rows[0].kept
    assert rows[1].clean_text.strip() == PROSE and not rows[1].kept


@pytest.mark.parametrize("expression, expected", [
    ("MIT", (["mit"], True)),
    ("MIT OR GPL-2.0 AND Proprietary", (["mit", "gpl-2.0", "proprietary"], True)),
    ("(MIT OR GPL-2.0) AND Proprietary", (["mit", "gpl-2.0", "proprietary"], False)),
    ("Apache-2.0 WITH LLVM-exception AND BSD-3-Clause", (["apache-2.0", "bsd-3-clause"], True)),
    ("MIT OR", None), ("(MIT", None), ("MIT)", None), ("MIT BSD", None), ("", None), ("AND", None), ("()", None),
])
def test_licence_expressions(expression, expected):
    assert licenses.parse_expression(expression) == expected


def test_licence_places_match_a_plain_search(spark):
    texts = TEXTS + [
        "Licensed under CC BY CC-BY 4.0. All rights reserved; all\nRIGHTS reserved", "ccc by and cc bye", "GNU General Public License",
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nint x;",
    ]
    found = by_id(licenses.scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [
            (k, label) for phrase, label in licenses.BASE_PHRASES.items() for k in range(len(words))
            if words[k : k + len(phrase.split())] == phrase.split()
        ]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((k for k, _ in places), default=None)
        assert row.last_word == max((k for k, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1
    last = found[len(texts) - 1]
    assert last.permissive and last.labels == "gpl-2.0-only,mit" and last.score == 1


@pytest.mark.parametrize("tag, labels", [
    ("TBD", ""), ("MIT,Apache-2.0", ""), ("MIT OR TBD", ""), ("GPL-2.0+ OR LicenseRef-own.1", "gpl-2.0+,licenseref-own.1"),
    ("Apache-2.0 WITH LLVM-exception", "apache-2.0"),
])
def test_tags_count_only_with_identifiers_of_licences(tag, labels):
    found = dict(zip((c.split()[0] for c in licenses.COLUMNS.split(", ")), licenses.scan(f"// SPDX-License-Identifier: {tag}\n".encode())))
    assert found["labels"] == labels and found["score"] == bool(labels) and (found["permissive"] is None) == (not labels)


def test_pieces_come_back_exactly(spark):
    encoded = pieces.encode_pieces(documents(spark), MODEL, verify=True)
    found = by_id(pieces.decode_pieces(encoded, MODEL))
    for i, text in enumerate(TEXTS):
        assert found[i].decoded == (text or "") and found[i].exact and found[i].n_tokens == len(found[i].piece_ids)
    assert found[0].piece_ids == found[1].piece_ids and found[2].piece_ids == found[3].piece_ids == []


def test_segmentation_is_as_good_as_the_librarys_unigram_model():
    with open(MODEL, "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    own = pieces.Pieces(proto.SerializeToString())
    scores = {}
    for i, piece in enumerate(proto.pieces):
        if piece.type in (1, 4):
            piece.type, piece.score = 1, -math.log(i + 1)
        scores[i] = piece.score
    proto.trainer_spec.model_type = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    for text in [PROSE, "Donaudampfschifffahrt überall", "aaaa bbbb  cccc", "internationalisation of tokenizers"]:
        mine = [int(i) for i in memoryview(own.encode(text)).cast("i")]
        theirs = library.encode(text)
        assert sum(map(scores.get, mine)) == pytest.approx(sum(map(scores.get, theirs)), abs=1e-3)


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark).limit(0)
    assert quality_rules.clean_lines(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert pieces.encode_pieces(empty, MODEL).count() == 0
