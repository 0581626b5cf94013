"""Incremental and continuous ingest of landed trip archives.

The archive listing is read as a file stream, so the checkpoint records which
landing files were taken; archives are deduplicated by path in checkpointed
state, so an archive landed twice is loaded once; each archive's lines are
parsed on the executors and appended to the bronze dataset through the file
sink, whose commit log makes every micro-batch visible whole or not at all.
Stopping at any point and starting again from the checkpoint neither loses
nor repeats an archive.

The incremental batch load compares the listing with what is in the dataset
instead, so it also finds archives added to a listing that it has read before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.archives import archive_trip_rows
from ridelake.sources.tables import append_version, complete_folders
from ridelake.streaming.common import append_to_files

ARCHIVE_LISTING_SCHEMA = "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"


def archive_stream(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed archives as a stream: stored listings, or ``binaryFile`` over ZIP files that ``path`` matches."""
    if fmt == "binaryFile":
        return spark.readStream.format("binaryFile").load(path).withColumnRenamed("modificationTime", "modification_time")
    return spark.readStream.schema(ARCHIVE_LISTING_SCHEMA).option("maxFilesPerTrigger", 1).format(fmt).load(path)


def start_archive_ingest(archives: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append every not-yet-loaded archive's lines, with its path, to the bronze archive dataset."""
    once = archives.dropDuplicates(["path"])
    rows = archive_trip_rows(once, with_source=True)
    return append_to_files(rows, sink, checkpoint, **trigger)


def archive_rows_result(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


def load_new_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Load the archives whose path isn't in the dataset below ``folder`` yet, and return the whole dataset.

    Rows carry their archive's path, so the rows are the record of what is loaded and
    both are committed in one step.  A run that stops before leaves nothing behind, and a
    listing may be rewritten or extended at will.
    """
    spark = archives.sparkSession
    if done := complete_folders(spark, folder):
        loaded = spark.read.parquet(*done).select("source_path").distinct()
        archives = archives.join(loaded, archives["path"] == loaded["source_path"], "left_anti")
    if not done or not archives.select("path").isEmpty():
        append_version(archive_trip_rows(archives.dropDuplicates(["path"]), with_source=True), folder)
    return spark.read.parquet(*complete_folders(spark, folder))
