"""Table contracts: length limits, required columns and key audits.

The guards (:func:`enforce_varchar`, :func:`enforce_not_null`) are expressions in
the write plan itself, so a violating row fails the Spark job that writes the
table and nothing is published.  The audits return the offending keys or
counts as DataFrames so that failures can be explained before a write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.specs import TableSpec


def fits_after_cut(c: Column, limit: int) -> Column:
    """True when the value fits its limit once trailing blanks are removed."""
    return F.length(F.rtrim(c)) <= limit


def varchar_cut(c: str | Column, limit: int) -> Column:
    """The value silver stores: cut to ``limit`` when only trailing blanks overflow it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when((F.length(c) > limit) & fits_after_cut(c, limit), F.substring(c, 1, limit)).otherwise(c)


def enforce_varchar(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail the job on a value longer than its limit after trailing blanks; cut trailing blanks."""
    out = []
    for name in df.columns:
        limit = spec.limits.get(name)
        if limit is None:
            out.append(F.col(name))
            continue
        c = F.col(name)
        message = F.lit(f"{spec.name}.{name} exceeds VARCHAR({limit}): ")
        guarded = (
            F.when(~fits_after_cut(c, limit), F.raise_error(F.concat(message, F.substring(c, 1, 120))))
            .when(F.length(c) > limit, F.substring(c, 1, limit))
            .otherwise(c)
        )
        out.append(guarded.alias(name))
    return df.select(*out)


def enforce_not_null(df: DataFrame, spec_or_columns: TableSpec | list[str], table: str | None = None) -> DataFrame:
    """Fail the job when a required column is NULL."""
    if isinstance(spec_or_columns, TableSpec):
        required, table = set(spec_or_columns.required), spec_or_columns.name
    else:
        required = set(spec_or_columns)
    out = []
    for name in df.columns:
        if name in required:
            msg = F.lit(f"NULL in required column {table}.{name}")
            out.append(F.coalesce(F.col(name), F.raise_error(msg)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def key_violations(df: DataFrame, key: str, table_name: str, parts: int | None = None) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts.

    Nearly all keys differ, so a task holds about as many counts as it gets rows; ``parts`` is the number of tasks.
    """
    keys = df.select(F.col(key).cast("string").alias("key_value"))
    missing, given = keys.where(F.col("key_value").isNull()), keys.where(F.col("key_value").isNotNull())
    if parts:
        given = given.repartition(parts, "key_value")
    missing, given = (k.groupBy("key_value").agg(F.count(F.lit(1)).alias("rows")) for k in (missing, given))
    return missing.unionByName(given.where(F.col("rows") > 1)).select(F.lit(table_name).alias("table_name"), "key_value", "rows")


def reference_violations(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, relation: str
) -> DataFrame:
    """Child key values that are NULL or match no parent key as exact text, with row counts.

    The child is reduced to one row per key value before the anti join, so the
    join moves distinct keys, not child rows.
    """
    counts = child.groupBy(F.col(child_key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_key).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(parents, "key_value", "left_anti").select(
        F.lit(relation).alias("relation"), "key_value", "rows"
    )


def column_lengths(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Long form of text columns: one row per (table, column, value) with the value's multiplicity.

    Unpivoting first lets one aggregation profile every column, and the
    per-value counts are combined map-side, so a frequent value costs one row
    per partition rather than one per occurrence.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "table_name", F.lit(table_name)
    )
