"""Reading the landed sources: headerless CSV files or tables holding the same text fields.

Fields are named by position from the entity spec; every value stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.star import Landing
from ridelake.specs import ENTITIES, ENTITY_COLUMNS


def name_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Name columns by position; a different column count is an error."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns {names}, got {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def csv_scan(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Headerless delimited text, every column a string.

    The width comes from ``columns``: short lines are padded with NULL and long
    lines cut.  An empty field is NULL.  Quoted fields may hold the separator.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", "false")
        .csv(path)
    )


def entity_path(root: str, entity: str, fmt: str) -> str:
    suffix = {"csv": ".csv", "parquet": ".parquet"}.get(fmt, "")
    return f"{root.rstrip('/')}/{entity}{suffix}"


def read_entity(spark: SparkSession, root: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """One landed source with its fields named by position."""
    names = [c.name for c in ENTITY_COLUMNS[entity]]
    path = entity_path(root, entity, fmt)
    if fmt == "csv":
        df = csv_scan(spark, path, names)
    else:
        df = name_columns(spark.read.format(fmt).load(path), names)
    return df


def read_landing(spark: SparkSession, root: str, fmt: str = "parquet") -> Landing:
    """All four landed sources under ``root`` (``<entity>.csv`` or ``<entity>.parquet``)."""
    return Landing(**{e: read_entity(spark, root, e, fmt) for e in ENTITIES})
