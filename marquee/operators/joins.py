"""Joins of the star schema and generic projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def project(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Select and order columns, then rename some of them."""
    out = df.select(*columns)
    return out.withColumnsRenamed(renames) if renames else out


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Exact match on one column; None keeps every row."""
    return df if value is None else df.where(F.col(column) == F.lit(value))


def enrich_left(master: DataFrame, attrs: DataFrame, key: str, flag: str = "is_enriched") -> DataFrame:
    """Every master row with the attribute row of the same key, and a 0/1 flag
    telling whether one was attached.  ``attrs`` must be unique per key, so the
    row count is the master's; Spark broadcasts it when it is small."""
    marked = attrs.withColumn("_attached", F.lit(1))
    joined = master.join(marked, key, "left")
    return (joined.withColumn(flag, F.when(F.col("_attached").isNotNull(), 1).otherwise(0)
                              .cast("int")).drop("_attached"))
