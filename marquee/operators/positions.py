"""Consecutive numbers over a whole table, in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.session import checkpoint_root

# monotonically_increasing_id keeps the row's place in its partition in the low bits.
_ROW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in the given order.

    The rows are dealt into ranges and sorted there.  A row's number is its place in
    its range plus the sizes of the ranges before it, so only one count per range
    is ever gathered.  The order should be total: equal rows land in one range, and
    their numbers are arbitrary among them.  A reliable checkpoint fixes the ranges,
    which a recomputed shuffle could cut elsewhere.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    placed = ranged.withColumns({"_range": F.spark_partition_id(),
                                 "_row": F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))})
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    # One row per range: as many as there are partitions.
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(name, F.col("_before") + F.col("_row") + 1).select(*df.columns, name))
