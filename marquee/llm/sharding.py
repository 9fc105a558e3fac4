"""Balanced shards of whole text groups by minimax contiguous partition.

Documents with equal texts form one atomic group.  Groups are ordered by the
hash of their text and summed into a fixed number of buckets, each a run of
that order.  The driver binary-searches the smallest shard capacity for which a
greedy pass over the bucket sizes needs no more than the wanted shards, and cuts
there.  It never sees more than the bucket sizes, whatever the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

BUCKETS = 1 << 16
SLOT_CELLS = 1 << 10


def text_bytes(text: Column) -> Column:
    """A document's size: UTF-8 bytes of its text (null: none) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_bucket(text: Column) -> Column:
    """The run of the hash order that holds this text; null counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(BUCKETS)).cast("int")


def greedy_cuts(prefix: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Starts of shards 1.. when each shard takes all the groups that fit.

    ``prefix[i]`` is the size of the first i groups.  None if groups remain."""
    cuts, at = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(prefix, prefix[at] + capacity, side="right")) - 1
        cuts.append(at)
    return cuts[:-1] if at == len(prefix) - 1 else None


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut ordered group sizes into contiguous shards with the smallest maximum."""
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low = max(int(sizes.max(initial=0)), -(-int(prefix[-1]) // shards))
    high = int(prefix[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(prefix, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(prefix, low, shards)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document: doc_id, size, text_crc32, shard and slot.

    Shard sizes in bytes are as near equal as whole groups of equal texts allow.
    Slots number a shard's documents without gaps.  Repeated rows each get a
    slot; null texts count as empty; an empty table gives an empty result.
    Other columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text")
    sized = docs.select(
        "doc_id", text_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        text_bucket(text).alias("bucket")).checkpoint()

    sums = sized.groupBy("bucket").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(BUCKETS, dtype=np.int64)
    sizes[sums["bucket"].to_numpy(dtype=np.int64)] = sums["size"]
    cuts = F.array(*[F.lit(cut) for cut in minimax_cuts(sizes, shards)]).cast("array<int>")

    # A shard may hold any number of rows, so slots are numbered within small
    # cells of it, and each cell starts where the one before it ends.
    placed = sized.select(
        "doc_id", "size", "text_crc32",
        F.size(F.filter(cuts, lambda cut: cut <= F.col("bucket"))).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_CELLS)).alias("cell"))
    in_order = Window.partitionBy("shard").orderBy("cell")
    starts = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows")).select(
        "shard", "cell", (F.sum("rows").over(in_order) - F.col("rows")).alias("start"))
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id")
    return (placed.withColumn("place", F.row_number().over(in_cell) - 1)
            .join(F.broadcast(starts), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot")))
