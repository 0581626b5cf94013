"""Web archives and token files: exact round trips, and damage that must be noticed."""

import hashlib
import base64
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm import warc
from ridelake.llm.common import shared_folder
from ridelake.llm.token_file import CHECKPOINT, ByteLevelIds, Code, code_lengths, read_token_file, write_token_file
from tests.llm.rows import TEXTS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PAGES = [*TEXTS, "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "\r\n0\r\n\r\n"]


def pages(spark, texts=PAGES):
    rows = [(i, "http://example.org/\r\nX: y" if i % 2 else None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


@pytest.mark.parametrize("segment_bytes", [200, 1 << 20])
def test_pages_come_back_from_archives(spark, segment_bytes):
    path = shared_folder(spark, "archives")
    warc.write_archives(pages(spark), path, segment_bytes=segment_bytes)
    found = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, path).collect()}
    payloads = [(t or "").encode() for t in PAGES]
    assert sorted(found) == list(range(len(PAGES)))
    for i, payload in enumerate(payloads):
        row, first = found[i], payloads.index(payload)
        assert row.intact and row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.record_type == ("response" if first == i else "revisit")
        assert (row.refers_to.split(":")[2] if row.refers_to else None) == (None if first == i else str(first))
        assert row.payload == (payload if first == i else None)


def test_missing_segment_is_noticed(spark):
    records = list(warc.page_records("7", None, b"z" * 1000, None, "2024-01-01T00:00:00Z", 300))
    assert len(records) > 3
    for kept, intact in ((records, True), (records[::-1], True), (records + records[1:2], True), (records[:1] + records[2:], False), (records[:-1], False)):
        path = shared_folder(spark, "archives")
        lines = spark.createDataFrame([(bytearray(r),) for r in kept], "r binary").select(F.col("r").cast("string"))
        lines.write.option("lineSep", "\r\n\r\n").text(path)
        row, = warc.read_archives(spark, path).collect()
        assert row.intact is intact and (row.payload == b"z" * 1000) is intact


def test_no_pages(spark):
    path = shared_folder(spark, "archives")
    warc.write_archives(pages(spark).limit(0), path)
    assert warc.read_archives(spark, path).count() == 0


def test_code_is_complete_limited_and_no_longer_than_entropy_plus_one():
    counts = np.array([0, 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 10_000, 0, 7])
    free, limited = code_lengths(counts, 20), code_lengths(counts, 5)
    share = counts[counts > 0] / counts.sum()
    assert (free * counts).sum() / counts.sum() <= 1 - (share * np.log2(share)).sum()
    for lengths in (free, limited):
        assert (0.5 ** lengths[lengths > 0]).sum() == 1 and (lengths[counts == 0] == 0).all()
    assert limited.max() == 5
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, int), 3)


@pytest.mark.parametrize("n", [1, CHECKPOINT - 1, CHECKPOINT, CHECKPOINT + 1, 5000])
def test_blocks_decode_to_the_same_ids(n):
    ids = np.minimum(np.random.default_rng(n).geometric(0.1, n), 60)
    code = Code(code_lengths(np.bincount(ids, minlength=61), 9))
    assert (code.decode(*code.encode(ids), n) == ids).all()


def test_token_file_holds_every_text(spark):
    path = shared_folder(spark, "tokens")
    write_token_file(documents(spark).repartition(5), path, TOKENIZER, end_id=2)
    found = sorted(read_token_file(spark, path).collect(), key=lambda r: r.key)
    library, start = Tokenizer.from_file(TOKENIZER), 0
    assert len(found) == len(TEXTS)
    for row, text in zip(found, TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_ids_are_those_of_the_library():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = ByteLevelIds(f.read())
    texts = [t or "" for t in TEXTS] + [
        "a\n\n<|endoftext|>  <|endoftext|>b \n<|endoftext|", "He said: (don't!) it's -- John's; x2 3y, straße... \u00aa\u00ba\u00d7 _a_ a'", " \u017f \u0180x!? \t\r\n end ",
        "".join(map(chr, range(1, 0x250))), " ".join(map(chr, range(33, 0x250))), " , ".join(f"{chr(i)}a{chr(i)}." for i in range(33, 0x200)),
    ]
    for text in texts:
        assert np.frombuffer(encoder.packed(text), np.int32).tolist() == encoder.encoder.encode(text, add_special_tokens=False).ids


def test_token_file_of_no_texts(spark):
    path = shared_folder(spark, "tokens")
    write_token_file(documents(spark).limit(0), path, TOKENIZER, end_id=2)
    assert read_token_file(spark, path).count() == 0
