"""Session-level settings the jobs read: where the lake lives and where checkpoints go.

Nothing here creates a session.  Jobs receive the caller's ``SparkSession`` and
only read its settings; the one exception is :func:`ensure_checkpoint_dir`, which
sets a checkpoint folder when the cluster has named none (as in local tests).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.ridelake.lakeRoot"
"""Session setting naming the folder that holds bronze, silver and gold data."""


def lake_root(spark: SparkSession, root: str | None = None) -> str:
    """Folder holding the lake: ``root`` if given, else the session setting, else the warehouse."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/ridelake"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the checkpoint folder, setting one under the lake only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(current)
        return current
    target = fallback or lake_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def stream_checkpoint(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """Checkpoint folder of one streaming job over one source: the same one for every application."""
    return f"{lake_root(spark, root)}/_stream_checkpoints/{job}-{source_tag(source)}"


def source_tag(source: str) -> str:
    """Short stable tag naming data derived from one source folder."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def run_id() -> str:
    """Unique name for the folders one run writes."""
    return uuid.uuid4().hex[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    Cuts the lineage with a reliable checkpoint, so later plans start from the
    stored rows and a lost executor never recomputes them from the sources.
    The rows are persisted while the checkpoint is written, because an eager
    checkpoint otherwise evaluates the plan twice (once to count, once to save).
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
