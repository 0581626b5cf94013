"""Web archives: pages written as WARC records in segments, and put together again from any order of archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = b"\r\n"
CHUNK_BYTES = 8192
RECORD = (
    "record_id string, record_type string, refers_to string, payload_digest string, "
    "segment int, total_bytes bigint, block binary"
)
PAYLOAD = (
    "record_id string, record_type string, refers_to string, payload_digest string, "
    "payload_bytes bigint, payload binary, intact boolean"
)


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without the two line breaks that end it; line breaks inside header values are percent-encoded."""
    lines = [b"WARC/1.1"]
    for name, value in (headers | {"Content-Length": len(block)}).items():
        if value is not None:
            lines.append(f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A").encode())
    return BREAK.join([*lines, b"", block])


def page_records(page: str, url: str | None, payload: bytes, first: str | None, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit if ``first`` names an earlier equal page, else a response in one or more segments."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = f"<urn:page:{page}:{digest}>"
    common = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url}
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        about = {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{first}:{digest}>", "WARC-Profile": profile}
        yield record(about | common | http, head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    block = b"".join([head, b"Transfer-Encoding: chunked\r\n\r\n", *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])
    if len(block) <= segment_bytes:
        yield record({"WARC-Type": "response"} | common | http, block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, at in enumerate(starts, 1):
        headers = {"WARC-Type": "response"} | common | http
        if number > 1:
            headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
            headers |= common | {"WARC-Record-ID": f"<urn:page:{page}:{digest}:{number}>"}
        total = len(block) if number == len(starts) else None
        yield record(headers | {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}, block[at : at + segment_bytes])


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
    date: str = "2024-01-01T00:00:00Z", segment_bytes: int = 1 << 30,
) -> None:
    """Write one record for each page to compressed archives below ``path``.

    Of pages with equal payloads, the one with the smallest key is the response and the
    others revisit it; a null payload is empty.  Rows that repeat both key and payload
    are stored once.  Rows with a null key are all responses.  Records longer than
    ``segment_bytes`` continue in further records.
    """
    rows = pages.select(
        F.col(f"`{key}`").alias("page"), F.col(f"`{url}`").cast("string").alias("url"),
        F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    keys = rows.select("page", "digest").distinct()
    first = keys.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(first, "digest").where("page > first").select(
        F.col("page").alias("later"), F.col("digest").alias("same"), F.col("first").cast("string").alias("first")
    )
    marked = rows.join(revisits, (F.col("page") == F.col("later")) & (F.col("digest") == F.col("same")), "left")
    marked = marked.dropDuplicates(["page", "digest"]).select(F.col("page").cast("string").alias("page"), "url", "payload", "first")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                for found in page_records(page or "", *rest, date, segment_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([found], pa.binary())], names=["record"])

    # Each row of the text writer ends with the separator, here the two line breaks that end a record.
    lines = marked.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record; lengths alone decide where a record ends."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline().rstrip(BREAK)):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def http_payload(block: bytes) -> tuple[int, bytes | None]:
    """Length and bytes of an HTTP response's payload; no bytes where the block holds headers only.

    Raises ValueError if the chunked framing is broken.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {n.strip().lower(): v.strip() for n, _, v in (line.partition(b":") for line in head.split(BREAK)[1:])}
    if headers.get(b"transfer-encoding", b"").lower() != b"chunked":
        return int(headers.get(b"content-length", len(body))), body or None
    found, at = [], 0
    while True:
        end = body.index(BREAK, at)
        size = int(body[at:end].partition(b";")[0], 16)
        at = end + 2 + size
        if not size:
            return sum(map(len, found)), b"".join(found)
        found.append(body[end + 2 : at])
        if body[at : at + 2] != BREAK:
            raise ValueError("a chunk is longer or shorter than it says")
        at += 2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page record below ``path`` with its payload, whatever archives its segments lie in.

    ``intact`` is false where segments are missing, lengths differ from those stated, the
    chunked framing is broken or the payload has another digest; its payload is then null.  A
    revisit has the length and digest of its payload but no bytes.  A segment stored
    twice counts once.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_buffer())
                packed = raw.read(2) == b"\x1f\x8b"
                raw.seek(0)
                for h, block in parse(gzip.GzipFile(fileobj=raw) if packed else raw):
                    row = {
                        "record_id": h.get("warc-segment-origin-id", h["warc-record-id"]), "record_type": h["warc-type"],
                        "refers_to": h.get("warc-refers-to"), "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "segment": int(h.get("warc-segment-number", 0)), "total_bytes": int(h.get("warc-segment-total-length", -1)), "block": block,
                    }
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(row.values(), [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.binary()])], names=list(row)
                    )

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                *about, total, segments = (c[row].as_py() for c in batch.columns)
                block = b"".join(s["block"] for s in segments)
                numbers = [s["segment"] for s in segments]
                intact = numbers == [0] or numbers == list(range(1, len(segments) + 1)) and total == len(block)
                try:
                    size, payload = http_payload(block) if intact else (None, None)
                except ValueError:
                    intact, size, payload = False, None, None
                if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != about[3]:
                    intact, payload = False, None
                types = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], t) for v, t in zip([*about, size, payload, intact], types)], names=names
                )

    names = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "intact"]
    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD)
    segment = F.struct("segment", "block")
    whole = found.where("segment = 0").select(*names[:4], "total_bytes", F.array(segment).alias("segments"))
    origin = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in names[1:4]]
    split = found.where("segment > 0").groupBy("record_id").agg(
        *origin, F.max("total_bytes").alias("total_bytes"), F.array_sort(F.collect_set(segment)).alias("segments")
    )
    return whole.unionByName(split).mapInArrow(payloads, PAYLOAD)
