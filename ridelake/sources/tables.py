"""Failure-safe writes of datasets by path and of catalog tables.

Plain Parquet has no transaction log, and an overwriting write removes the
old files before the new ones exist.  Every write here therefore goes to a
fresh folder first and is published only after the Spark job succeeded:

* a dataset addressed by path is a folder of numbered versions.  Readers take the
  latest one that has the marker which Spark writes last of all, so that one file
  switches them from the old version to the new one;
* a catalog table is written to a new versioned folder under its table folder,
  and the view that bears the table's name is turned to it in one catalog call.

A failed job leaves the previous data readable and removes only the partial
folder it created itself.  Replaced versions are kept, like the history of a
table format, for a retention job to clear; nothing here deletes data that an
earlier run wrote.  This assumes one writer per table and is not a
multi-table transaction.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import run_id
from ridelake.specs import TableSpec


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (a partial write)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + run_id()


def _write_new(df: DataFrame, path: str, fmt: str, partition_by: list[str] | None = None) -> None:
    spark = df.sparkSession
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(path)
    except Exception:
        _remove_own(spark, path)
        raise


def path_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the dataset at ``path`` and return the folder of its new version.

    Until that version is complete, and for good if writing it fails or stops at any
    point, :func:`read_dataset` gives the previous one.
    """
    fs, folder = _fs(df.sparkSession, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    last = max((int(n.split("-")[1]) for n in names if n.startswith("version-")), default=0)
    version = f"{path.rstrip('/')}/version-{last + 1:08d}-{run_id()}"
    _write_new(df, version, fmt)
    return version


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The dataset at ``path`` as its last complete write left it."""
    versions = complete_folders(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a dataset at {path}")
    return spark.read.format(fmt).load(versions[-1])


def table_exists(spark: SparkSession, name: str) -> bool:
    return bool(spark.catalog.tableExists(name))


def create_table(spark: SparkSession, spec: TableSpec, location: str, fmt: str = "parquet") -> None:
    """Register ``spec`` at ``location`` with its fixed schema (and its partitions, if any)."""
    partitioned = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {spec.name} ({spec.ddl()}) USING {fmt}{partitioned} LOCATION '{location}'"
    )
    if spec.partition_by:
        spark.sql(f"ALTER TABLE {spec.name} RECOVER PARTITIONS")


def drop_table(spark: SparkSession, spec_or_name: TableSpec | str) -> None:
    """Drop the catalog entry if it exists; the table's files are kept."""
    name = spec_or_name.name if isinstance(spec_or_name, TableSpec) else spec_or_name
    kind = "TABLE" if version_of(spark, name) is None else "VIEW"
    spark.sql(f"DROP {kind} IF EXISTS {name}")


def version_of(spark: SparkSession, name: str) -> str | None:
    """The table that the published name stands for just now."""
    if not table_exists(spark, name) or spark.catalog.getTable(name).tableType != "VIEW":
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('version')").first()["value"]


def publish_table(
    spark: SparkSession, spec: TableSpec, location: str, fmt: str = "parquet", kept: dict[str, str] | None = None
) -> None:
    """Let the table's name stand for a completely written folder.

    The folder becomes a table of its own first; ``kept`` adds folders of an earlier version by
    partition.  The name is a view, which one catalog call then turns from the old
    version to the new one, so a reader finds either of them whole.
    """
    version = replace(spec, name=f"{spec.name}__{run_id()}")
    create_table(spark, version, location, fmt)
    if kept:
        spark.sql(f"ALTER TABLE {version.name} ADD " + " ".join(f"PARTITION ({p}) LOCATION '{at}'" for p, at in kept.items()))
    if table_exists(spark, spec.name) and version_of(spark, spec.name) is None:
        drop_table(spark, spec)  # a plain table of this name can't be replaced by a view
    spark.sql(f"CREATE OR REPLACE VIEW {spec.name} TBLPROPERTIES ('version' = '{version.name}') AS SELECT * FROM {version.name}")


def partition_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of each partition (``column=value``) of a table with one partition column."""
    jvm = spark._jvm
    found = spark._jsparkSession.sessionState().catalog().listPartitions(
        jvm.org.apache.spark.sql.catalyst.TableIdentifier(table), jvm.scala.Option.empty()
    )
    parts = [found.apply(i) for i in range(found.size())]
    return {p.spec().head()._1() + "=" + p.spec().head()._2(): p.storage().locationUri().get().toString() for p in parts}


def write_version(df: DataFrame, spec: TableSpec, root: str, fmt: str = "parquet") -> str:
    """Write a new version of a catalog table, columns by name in the spec's order, and return its folder; publishing is up to the caller."""
    location = new_version_folder(root, spec)
    write_partitioned(df.select(*spec.names), location, spec.partition_by, fmt)
    return location


def table_overwrite(df: DataFrame, spec: TableSpec, root: str, fmt: str = "parquet") -> DataFrame:
    """Replace a catalog table's rows: write a new version, then publish it.

    Guards that are part of ``df``'s plan (length limits, required columns) fail
    the write job, and then nothing is published.
    """
    spark = df.sparkSession
    publish_table(spark, spec, write_version(df, spec, root, fmt), fmt)
    return spark.table(spec.name).select(*spec.names)


def write_partitioned(df: DataFrame, location: str, partition_by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Write ``df`` to a new folder, one sub-folder per partition value.

    Rows are dealt out by the partition columns, so that a partition value has few
    files.  Spark then divides them by their size, so a task doesn't get more rows
    when there are more in all, or when one partition value holds many.
    """
    if not partition_by:
        _write_new(df, location, fmt)
        return
    _write_new(df.hint("rebalance", *partition_by), location, fmt, list(partition_by))


def replace_partitions(spark: SparkSession, spec: TableSpec, location: str, touched: list) -> None:
    """Publish ``spec`` with the touched partitions from ``location`` and all others from where they are.

    ``location`` holds the complete new contents of the touched partitions; one
    without a folder there has lost all its rows.
    """
    (column,) = spec.partition_by
    gone = {f"{column}={value}" for value in touched}
    folders = partition_folders(spark, version_of(spark, spec.name))
    publish_table(spark, spec, location, kept={p: at for p, at in folders.items() if p not in gone})


def new_version_folder(root: str, spec: TableSpec, kind: str = "v") -> str:
    return f"{root.rstrip('/')}/{spec.layer}/{spec.name}/{kind}-{_version()}"


def source_state(spark: SparkSession, path: str) -> tuple:
    """Path, bytes, files and time of change of a source, from two calls however many files it has."""
    fs, hpath = _fs(spark, path)
    summary = fs.getContentSummary(hpath)
    return path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime()


def complete_folders(spark: SparkSession, folder: str) -> list[str]:
    """The sub-folders whose write was committed."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    found = [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(p for p in found if path_exists(spark, f"{p}/_SUCCESS"))


def append_version(df: DataFrame, folder: str) -> None:
    """Add ``df`` to the dataset of complete versions below ``folder``; until the write is committed, nothing of it counts."""
    _write_new(df, f"{folder}/v-{_version()}", "parquet")


def stored_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """What ``build`` makes, from a complete version below ``folder`` if there is one, else written there now."""
    versions = complete_folders(spark, folder)
    if not versions:
        versions = [f"{folder}/v-{_version()}"]
        _write_new(build(), versions[0], "parquet")
    return spark.read.parquet(versions[0])
