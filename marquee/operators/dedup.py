"""Deduplication and upsert by business key.

The survivor of a key is decided by a total order: the order columns
descending (a null always loses), then the incoming side over the existing
one.  With every non-key column in the order, the winner does not depend on
how rows fall into batches, so loading batches one at a time gives the same
table as loading them all at once, and replaying a batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

_SIDE = "_upsert_side"
_RANK = "_upsert_rank"

# Spark writes rows for up to so many parts straight to disk (spark.shuffle.sort.bypassMergeThreshold).
# For more, each task has to hold them in memory.
MOST_PARTS = 200


def _survivor_order(order_by: list[str], extra: list[str] = ()) -> list[Column]:
    cols = [F.col(c).desc_nulls_last() for c in [*order_by, *extra]]
    return cols or [F.lit(0)]


def dedup_latest(df: DataFrame, keys: list[str], order_by: list[str],
                 ascending: bool = False) -> DataFrame:
    """Keep one whole row per key: the greatest by ``order_by``, or the smallest
    if ``ascending``.  Nulls lose either way.

    Null keys are equal to each other.  Planned as a ranked window with a
    group limit, which Spark also applies before the shuffle, so a hot key is
    cut down to one row per map task before it moves.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by] if ascending else _survivor_order(order_by)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(target: DataFrame | None, incoming: DataFrame, keys: list[str],
           order_by: list[str], target_unique: bool = True) -> DataFrame:
    """Insert new keys and replace whole rows where the incoming row wins.

    Plan: deduplicate the incoming rows, then split the target by whether
    its key occurs in them.  Untouched target rows pass straight through
    (a semi/anti join against the incoming keys, which Spark broadcasts when
    the batch is small, so the big target is never shuffled); only the
    touched keys are ranked.  A missing target is a first load.
    ``target_unique=False`` deduplicates the target as well, for a seed table
    that was not written by this function.
    """
    inc = dedup_latest(incoming, keys, order_by)
    if target is None:
        return inc
    target = target.select(*incoming.columns)
    if not target_unique:
        target = dedup_latest(target, keys, order_by)
    inc_keys = inc.select(*keys)
    untouched = target.join(inc_keys, _null_safe_on(target, inc_keys, keys), "left_anti")
    touched = target.join(inc_keys, _null_safe_on(target, inc_keys, keys), "left_semi")
    contest = touched.withColumn(_SIDE, F.lit(0)).unionByName(inc.withColumn(_SIDE, F.lit(1)))
    w = Window.partitionBy(*keys).orderBy(*_survivor_order(order_by, [_SIDE]))
    winners = (contest.withColumn(_RANK, F.row_number().over(w))
               .where(F.col(_RANK) == 1).drop(_RANK, _SIDE))
    return untouched.unionByName(winners)


def winning_rows(target: DataFrame, incoming: DataFrame, keys: list[str],
                 order_by: list[str]) -> DataFrame:
    """The incoming rows that an upsert would take over: new keys, and rows that beat the
    target's.  A row that ties with the target's changes nothing and is left out."""
    inc = dedup_latest(incoming, keys, order_by)
    touched = target.select(*incoming.columns).join(inc.select(*keys), _null_safe_on(target, inc, keys), "left_semi")
    contest = inc.withColumn(_SIDE, F.lit(0)).unionByName(touched.withColumn(_SIDE, F.lit(1)))
    return dedup_latest(contest, keys, [*order_by, _SIDE]).where(F.col(_SIDE) == 0).drop(_SIDE)


def replace_rows(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The target with ``rows`` in place of its own rows of the same keys."""
    old = target.select(*rows.columns)
    return old.join(rows.select(*keys), _null_safe_on(old, rows, keys), "left_anti").unionByName(rows)


def upsert_by_union(target: DataFrame | None, incoming: DataFrame, keys: list[str],
                    order_by: list[str]) -> DataFrame:
    """``upsert`` for a backfill: rank the union of both sides at once, whole target
    included.  The target may hold duplicate keys.
    """
    if target is None:
        return dedup_latest(incoming, keys, order_by)
    contest = (target.select(*incoming.columns).withColumn(_SIDE, F.lit(0))
               .unionByName(incoming.withColumn(_SIDE, F.lit(1))))
    w = Window.partitionBy(*keys).orderBy(*_survivor_order(order_by, [_SIDE]))
    return (contest.withColumn(_RANK, F.row_number().over(w))
            .where(F.col(_RANK) == 1).drop(_RANK, _SIDE))


def deal_by_key(df: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """The same rows, dealt by key into ``parts`` parts.

    Ranking sorts the rows of a task before it cuts them to one per key.  An input split can unpack
    to gigabytes, while these parts stay small if their number follows the size of the input.  Tables dealt into
    the same number of parts are ranked together without moving again.
    """
    return df.hint("rebalance", parts, *keys)


def dedup_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows before deduplication, distinct keys after, and removed."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("before"),
                        F.count(F.lit(1)).alias("after"))
            .withColumn("removed", F.col("before") - F.col("after")))


def merge_stats(target: DataFrame | None, incoming: DataFrame, merged: DataFrame) -> DataFrame:
    """One row: updated, inserted and total after an upsert.

    inserted = total - old total; updated = incoming - inserted, so an
    incoming row that loses to a newer target row still counts as updated.
    """
    sides = [merged.select(F.lit("total").alias("side")),
             incoming.select(F.lit("incoming").alias("side"))]
    if target is not None:
        sides.append(target.select(F.lit("old").alias("side")))
    tagged = reduce(DataFrame.unionByName, sides)
    counts = tagged.agg(*[F.count_if(F.col("side") == s).alias(s)
                          for s in ("old", "incoming", "total")])
    inserted = F.col("total") - F.col("old")
    return counts.select((F.col("incoming") - inserted).alias("updated"),
                         inserted.alias("inserted"), F.col("total"))
