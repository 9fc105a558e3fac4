"""Near-duplicate groups by SimHash, found through the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit
of some half.  Each half, less one bit, is covered by the Hamming code of length 31:
every pattern lies within one bit of a code word.  The code words are the anchors, and
a fingerprint is copied to all of them within two bits (covering radius plus threshold).
Of two that differ in at most one bit of a half, one's nearest anchor is then among the
other's.  Only fingerprints at the same anchor are compared, over all 64 bits.

Equal fingerprints are one node throughout, and an anchor reports a spanning forest
of its links rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.text import split_words
from marquee.session import checkpoint_root

SHINGLE = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """Majority of each bit over the XXH64 hashes of all word shingles, repeats
    included.  Fewer words make one shingle; without words the fingerprint is 0."""
    words = split_words(text)
    if not words:
        return 0
    runs = zip(*(words[at:] for at in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = SHINGLE) -> Callable[[Column], Column]:
    """SimHash fingerprints of binary texts, as signed 64-bit integers."""
    @F.arrow_udf("long")
    def mark(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = np.array([fingerprint(text.as_py(), shingle) for text in batch], dtype=np.uint64)
            yield pa.array(values.view(np.int64))

    return mark


def syndromes(patterns: np.ndarray) -> np.ndarray:
    """Position 1..31 of the bit to flip for the nearest Hamming code word; 0: none."""
    out = np.zeros(len(patterns), dtype=np.int64)
    for position in range(1, 32):
        out ^= np.where((patterns >> np.uint64(position - 1)) & np.uint64(1), position, 0)
    return out


#: For each syndrome, the flips that lead to the code words within two bits: its one
#: bit, or two bits whose positions add up to it.  A code word has no other so near.
FLIPS = [[0]] + [[1 << (s - 1), *((1 << (a - 1)) | (1 << (b - 1))
                                  for a, b in combinations(range(1, 32), 2) if a ^ b == s)]
                 for s in range(1, 32)]


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of each fingerprint in both halves, and the row each belongs to."""
    rows, keys = [], []
    for half in (0, 1):
        patterns = (values >> np.uint64(32 * half)) & np.uint64((1 << 31) - 1)
        signs = syndromes(patterns)
        for sign, flips in enumerate(FLIPS):
            at = np.flatnonzero(signs == sign)
            for flip in flips:
                rows.append(at)
                keys.append((patterns[at] ^ np.uint64(flip)) | np.uint64(half << 31))
    return np.concatenate(rows), np.concatenate(keys).astype(np.int64)


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of linked rows; afterwards every row points to its root."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root != (above := root[root])).any():
            root = above
    return root


def near_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``max_bits`` at each anchor.

    Rows come sorted by anchor.  Each is compared with the next, the second next and
    so on at its anchor; only one link per row to its tree's root is returned."""
    root = np.arange(len(keys))
    at, ahead = root, 0
    while len(at):
        ahead += 1
        at = at[at + ahead < len(keys)]
        at = at[keys[at] == keys[at + ahead]]
        near = at[np.bitwise_count(values[at] ^ values[at + ahead]) <= max_bits]
        root = join_roots(root, near, near + ahead)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return values[linked], values[root[linked]]


def find_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b between distinct ``fingerprint`` values that join every pair within
    ``max_bits`` (three at most), directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors reach fingerprints that differ in at most three bits")

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = anchors(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], names=["anchor", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            a, b = near_links(keys, own.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        keys = own = np.empty(0, dtype=np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            own = np.concatenate([own, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield links(keys[:whole], own[:whole])
                keys, own = keys[whole:], own[whole:]
        yield links(keys, own)

    copies = values.select("fingerprint").mapInArrow(copy, "anchor long, fingerprint long")
    return (copies.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def fingerprint_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """The group of each distinct ``fingerprint``: its smallest fingerprint (``root``) and its
    smallest doc_id (``component_id``)."""
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    roots = connected_components(find_links(nodes, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").drop("least")


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed 64-bit) and component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; the
    component is named by its smallest doc_id.  Null counts as empty, and texts
    without words link like any other.  Repeated rows each stay; null ids get the
    component of their fingerprint.  Other columns of ``docs`` are ignored."""
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(shingle)(F.col("text").cast("binary")).alias("fingerprint")).checkpoint()
    return (marked.join(fingerprint_groups(marked, max_bits), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of each group of near copies, all columns unchanged.

    The row with the smallest doc_id stays; null ids stay only where a group has no
    other.  Rows are told apart by a digest of all their columns, so an id that comes with
    several texts loses only the copies among them, and of rows that are equal in every
    column one stays.  Null texts count as empty and are copies of one another."""
    checkpoint_root(docs.sparkSession)
    key = ["_row", "_row_check"]
    keyed = docs.withColumns({"_row": F.xxhash64(*docs.columns), "_row_check": F.hash(*docs.columns)})
    marked = keyed.select("doc_id", *key, fingerprints(shingle)(F.col("text").cast("binary")).alias("fingerprint")).checkpoint()
    rows = marked.join(fingerprint_groups(marked, max_bits), "fingerprint").groupBy("root", "doc_id", *key).count()
    order = Window.partitionBy("root").orderBy(F.asc_nulls_last("doc_id"), *key)
    first = rows.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place").checkpoint()
    dropped = marked.select(*key).distinct().join(first, key, "left_anti")
    repeated = first.where("count > 1").select(*key)
    once = Window.partitionBy(*key).orderBy("doc_id")
    one_of_equal = keyed.join(repeated, key, "left_semi").withColumn("_copy", F.row_number().over(once)).where("_copy = 1")
    return (keyed.join(dropped.unionAll(repeated), key, "left_anti").select(docs.columns)
            .unionAll(one_of_equal.select(docs.columns)))
