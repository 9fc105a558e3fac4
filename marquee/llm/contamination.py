"""Finds benchmark passages in training documents.

The benchmark's word windows go to every task as a sorted table.  A document's words
are first looked up in the benchmark's vocabulary; only where enough of them follow
each other is the window itself looked up, which also compares its words.  A large
benchmark is taken in blocks of bounded size, one after the other over the same
documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

WINDOW = 10
#: Benchmark text sent to the tasks at once.  Its windows take up to about 25 times as much.
BLOCK_BYTES = 4 << 20
#: Document windows looked up together.
TOGETHER = 1 << 16
FOUND = "n_words int, starts array<int>, ends array<int>, items array<string>"
FOUND_ARROW = pa.struct([("n_words", pa.int32()), ("starts", pa.list_(pa.int32())),
                         ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
#: Lower-cases A-Z and blanks the other ASCII characters that aren't 0-9 or a-z.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: bytes | None) -> list[bytes]:
    return text.translate(PLAIN).split() if text else []


class Windows:
    """Windows of consecutive item words, by length, with the items that have them.

    A window is kept as the numbers of its words, four bytes each, in one sorted table, so
    that finding it compares all its words.  An item of fewer words than a window is one
    window of its own length."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW) -> None:
        self.item_ids = [item_id for item_id, _ in items]
        self.vocabulary: dict[bytes, int] = {}
        written: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for item, (_, text) in enumerate(items):
            codes = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in plain_words(text)],
                             dtype=np.int32)
            if length := min(window, len(codes)):
                own = np.unique(as_bytes(sliding_window_view(codes, length)))
                written[length].append((own, np.full(len(own), item)))
        #: For each length: the distinct windows, where the items of each begin, and the items.
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length, parts in written.items():
            windows, owners = map(np.concatenate, zip(*parts))
            order = np.argsort(windows, kind="stable")
            distinct, first = np.unique(windows[order], return_index=True)
            self.by_length[length] = distinct, np.append(first, len(order)), owners[order].astype(np.int32)

    def find(self, text: bytes | None) -> tuple[int, np.ndarray, set[str | None]]:
        """The number of words, which of them lie in a known window, and its items."""
        words = plain_words(text)
        codes = np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.int32, count=len(words))
        hit, items = np.zeros(len(words), dtype=bool), set()
        unknown = np.concatenate([[0], np.cumsum(codes == 0)])
        for length, (windows, first, owners) in self.by_length.items():
            if len(words) < length:
                continue
            known = np.flatnonzero(unknown[length:] == unknown[:-length])
            for at in (known[k:k + TOGETHER] for k in range(0, len(known), TOGETHER)):
                own = as_bytes(sliding_window_view(codes, length)[at])
                places = np.minimum(np.searchsorted(windows, own), len(windows) - 1)
                found = windows[places] == own
                for k in range(length):
                    hit[at[found] + k] = True
                for place in np.unique(places[found]).tolist():
                    items.update(self.item_ids[item] for item in owners[first[place]:first[place + 1]].tolist())
        return len(words), hit, items


def as_bytes(codes: np.ndarray) -> np.ndarray:
    """Each row of word numbers as one value that can be sorted and compared."""
    return np.ascontiguousarray(codes).view(f"S{4 * codes.shape[1]}")[:, 0]


def _found(windows: Windows, text: bytes | None, before: dict | None) -> dict:
    n_words, hit, items = windows.find(text)
    items.discard(None)
    if before:
        items |= set(before["items"])
        for start, end in zip(before["starts"], before["ends"]):
            hit[start:end] = True
    edges = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    return {"n_words": n_words, "starts": np.flatnonzero(edges == 1).tolist(),
            "ends": np.flatnonzero(edges == -1).tolist(), "items": sorted(items)}


def _search(block: Broadcast, text: Column, before: Column) -> Column:
    """Search texts for one block of benchmark items, adding to what earlier blocks found."""
    @F.arrow_udf(FOUND)
    def search(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in columns:
            yield pa.array([_found(block.value, t.as_py(), b.as_py()) for t, b in zip(texts, found)], FOUND_ARROW)

    return search(text.cast("binary"), before)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, str]:
    """Add what ``docs.text`` shares with the benchmark's ``item_id`` and ``text``:
    n_words, the spans of hit words as starts and ends, and the items.  Also returns the
    new column's name, which no column of ``docs`` has.

    Null texts have no words.  Items without an id mark words, but aren't listed."""
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    name = "_".join(["found", *docs.columns])
    docs = docs.withColumn(name, F.lit(None).cast(f"struct<{FOUND}>"))
    for block in range(blocks):
        if block:  # written in between, so that no task holds the windows of two blocks
            checkpoint_root(spark)
            docs = docs.checkpoint()
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        known = Windows([(row["item_id"], row["text"] and bytes(row["text"])) for row in rows], window)
        docs = docs.withColumn(name, _search(spark.sparkContext.broadcast(known), F.col("text"), F.col(name)))
    return docs, name


def scan(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside any occurrence of a
    benchmark window), starts and ends of the hit spans, and the items' ids, sorted."""
    found, name = find_passages(docs.select("doc_id", "text"), benchmark, window)
    return found.select("doc_id", F.col(name).alias("found")).select(
        "doc_id", "found.*", F.aggregate(
            F.zip_with("found.ends", "found.starts", lambda end, start: end - start),
            F.lit(0), lambda total, n: total + n).alias("n_hit"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, all columns unchanged.
    Null and empty texts share none and stay."""
    found, name = find_passages(docs, benchmark, window)
    return found.where(F.size(F.col(name)["starts"]) == 0).drop(name)
