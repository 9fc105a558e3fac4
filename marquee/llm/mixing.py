"""Mixes documents of several sources so that each source gives its share of words.

Each source gets a target.  Whole passes over it come first; the rest of the target is
filled by weighted sampling without replacement (Efraimidis and Spirakis): every
document draws an exponential key, divided by its quality weight, and the source's
documents are taken in the order of their keys until the words are used up.

No task sorts a whole source.  Words are summed by ranges of keys first, which decides
all ranges but the one in which the target is reached.  Only that one is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.positions import with_positions
from marquee.session import checkpoint_root

#: Ranges of keys in each source.
RANGES = 1 << 16
#: Sources up to this number are sent to every task.
LISTED = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's target to ``source`` and ``source_size``.

    The sources, in the order of their code points and null last, have the ``weights``
    in turn.  Together they get ``share`` times all words.  None gets over ``most``
    times its own; what is left over goes to the others by weight, until none is above."""
    place = (F.col("position") - 1) % len(weights)
    ranked = with_positions(sizes, [F.asc_nulls_last("source")]).withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")),
        "most": F.col("source_size") * F.lit(float(most))}).checkpoint()
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.lit(False)
    while True:
        spent, open_weight = ranked.agg(F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        reached = (budget - spent) / open_weight if open_weight else level
        if reached <= level:
            break
        level = reached
        full = F.col("most") <= F.lit(level) * F.col("weight")
    return ranked.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def sampling_key(weight: Column, seed: int) -> Column:
    """An exponential number divided by the weight.  It follows from the row and the
    seed alone, so that a rerun draws the same."""
    bits = F.xxhash64(F.lit(seed), "doc_id", "source", "size").bitwiseAND(F.lit((1 << 52) - 1))
    return -F.log((bits + 0.5) / float(1 << 52)) / weight


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words a mix takes of each document, repeats counted.

    ``docs`` has doc_id, source, size (in words; null counts as 0) and quality, the
    document's sampling weight: of two, the one with twice the weight is twice as likely
    to come first.  Null or non-positive weights count as 1.  See ``source_targets`` for the
    other parameters.  Returns doc_id, size, source_size, target (its source's) and taken.

    A source's documents add up to its target, rounded to a word: the last one is
    taken only as far as needed.  Null sources are one source.  Rows that repeat an id
    each count as documents.  Other columns are ignored; an empty table gives none."""
    checkpoint_root(docs.sparkSession)
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    drawn = (docs.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
             .select("doc_id", "source", "size", sampling_key(quality, seed).alias("key"))
             .withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES)).checkpoint())
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("passes", passes).withColumn(
        "rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")).checkpoint()

    # The first range that reaches the rest of the target, and the words before it.
    up_to = Window.partitionBy("source").orderBy("range")
    sums = ranges.withColumn("sum", F.sum("words").over(up_to)).withColumnRenamed("source", "of")
    reached = sums.join(targets, F.col("of").eqNullSafe(F.col("source"))).where("sum >= rest").groupBy("source").agg(
        F.min_by(F.struct("range", (F.col("sum") - F.col("words")).alias("before")), "range").alias("last"))
    plan = targets.withColumnRenamed("source", "of").join(reached, F.col("of").eqNullSafe(F.col("source"))).drop("source").checkpoint()
    if plan.count() <= LISTED:
        plan = F.broadcast(plan)

    rows = drawn.join(plan, F.col("source").eqNullSafe(F.col("of")))
    decided = rows.where(F.col("range") != F.col("last.range")).withColumn(
        "part", F.when(F.col("range") < F.col("last.range"), F.col("size")).otherwise(0))
    order = Window.partitionBy("of").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("last.before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    sorted_ = rows.where(F.col("range") == F.col("last.range")).withColumn(
        "part", F.greatest(F.lit(0), F.least("size", F.col("rest") - before)))
    return decided.unionByName(sorted_).select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("part")).alias("taken"))
