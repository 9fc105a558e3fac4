"""Set operations on key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union aligned on column names; a column missing on one side is null."""
    return a.unionByName(b, allowMissingColumns=True)


def pending_keys(source: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """Distinct non-null source keys equal to no known key (exact match)."""
    keys = source.select(key).where(F.col(key).isNotNull()).distinct()
    if known is None:
        return keys
    return keys.join(known.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def key_coverage(source: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """One row: distinct source keys, distinct known keys, and source keys not known."""
    s = source.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_s", F.lit(1))
    k = known.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_k", F.lit(1))
    both = s.join(k, key, "full_outer")
    return both.agg(F.count_if(F.col("_s") == 1).alias("source_keys"),
                    F.count_if(F.col("_k") == 1).alias("known_keys"),
                    F.count_if((F.col("_s") == 1) & F.col("_k").isNull()).alias("pending_keys"))
