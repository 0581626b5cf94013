"""Helpers shared by the corpus operators: stored tables and text functions applied in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WORD_SEPARATORS = "\t\n\v\f\r "
"""The six characters that end a word; ``bytes.split()`` splits on exactly these."""


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path below the folder that driver and executors share.

    That is ``spark.checkpoint.dir`` where the cluster names it, else the
    session's checkpoint folder, else the warehouse.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = current.get() if current.isDefined() else spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a DataFrame that reads it back.

    Later plans start from the written files, so the work above is done once and
    a lost executor costs no more than the tasks it was running.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns called like any of ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def add_text_columns(
    df: DataFrame, text: str, ddl: str, measure: Callable[[list[bytes]], list[Sequence]]
) -> DataFrame:
    """Append the columns of ``ddl`` that ``measure`` derives, in order, from each Arrow batch of texts (UTF-8; null: empty).

    All other columns pass through; one that has the name of a new column is replaced.
    """
    schema = StructType.fromDDL(ddl)
    new = schema.fieldNames()
    passed = [c for c in df.columns if c.lower() not in {n.lower() for n in new}]
    source = df.select(*[df[f"`{c}`"] for c in passed], *([] if text in passed else [df[f"`{text}`"]]))
    result = StructType(source.schema.fields[: len(passed)] + schema.fields)
    at = source.columns.index(text)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, at)):
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            columns = measure(texts) if texts else [[] for _ in new]
            yield pa.RecordBatch.from_arrays(
                batch.columns[: len(passed)] + [c if isinstance(c, pa.Array) else pa.array(c, arrow_type(f)) for c, f in zip(columns, schema.fields)],
                names=passed + new,
            )

    return source.mapInArrow(apply, result)


def parts(batch: pa.RecordBatch, text: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices that start within the same ``most_bytes`` of text, so that work space doesn't grow with the batch."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    stretch = (np.cumsum(sizes) - sizes) // most_bytes
    starts = [*np.flatnonzero(np.diff(stretch, prepend=-1)).tolist(), len(sizes)]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


class ChunkIds(dict):
    """Token ids (packed int32) by chunk of text, worked out when first asked for.

    Words repeat a lot, so a worker that remembers up to ``limit`` short chunks
    tokenizes few of them twice.  When full it starts afresh or, with ``keep``, stays as
    it is: the first chunks seen include nearly all frequent ones.
    """

    def __init__(self, encode: Callable[[str], Sequence[int]], limit: int = 600_000, longest: int = 40, keep: bool = False):
        super().__init__()
        self.encode, self.limit, self.longest, self.keep = encode, limit, longest, keep

    def __missing__(self, chunk: str) -> bytes:
        packed = np.array(self.encode(chunk), np.int32).tobytes()
        if len(chunk) <= self.longest:
            if len(self) >= self.limit:
                if self.keep:
                    return packed
                self.clear()
            self[chunk] = packed
        return packed


def id_lists(packed: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Number of ids and the list of ids for each entry of packed int32 ids."""
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return sizes, pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))


def arrow_type(field) -> pa.DataType:
    """The Arrow type in which an operator hands over a column of Spark type ``field.dataType``."""
    return {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
        "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
        "array<string>": pa.list_(pa.string()),
    }[field.dataType.simpleString()]
