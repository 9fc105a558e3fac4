"""Finds periodic runs of words: phrases, lines or lists repeated back to back.

A run is a stretch of words with smallest period q (words q apart are identical) that
holds its period at least twice and can't be extended.  Every word of a run comes at
least twice in it.  So a word that comes once in a segment of text can be in no run
there and splits the segment; the parts are split again, with their own frequencies,
until nothing changes.  Only the segments that survive are scanned for equal words at
each lag.

Short lags are scanned word by word.  A run of a longer period q repeats every stretch
of q/4 to q/2 words, so there it is enough to look where one such stretch of each run
comes again.  The time grows with the number of words, times a logarithm, also for texts
that are one long run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs have at least so many words.
LEAST = 12
#: Lags below this are scanned word by word.
SHORT = 8
#: Words of several texts scanned together; one longer text is scanned alone.
TOGETHER = 1 << 19
RESULT = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def starts(*keys: np.ndarray) -> np.ndarray:
    """Where a stretch of consecutive rows begins that agree in all keys."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return new


def surviving_words(codes: np.ndarray, texts: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at words that come only once in their segment, again and again, and
    drop segments of fewer than ``least`` words.

    Returns the places of the words that stay, in order, and for each a number that
    equals another's if both are the same word of the same segment."""
    at, segment = np.arange(len(codes)), texts
    kinds = int(codes.max(initial=0)) + 1
    stable = []
    while len(at):
        _, word, times = np.unique(segment * kinds + codes[at], return_inverse=True, return_counts=True)
        single = times[word] < 2
        changed = np.bincount(segment, weights=single) > 0
        stable.append(at[~changed[segment]])
        rest = changed[segment] & ~single
        at, segment = at[rest], segment[rest]
        segment = np.cumsum(starts(at - np.arange(len(at)), segment)) - 1
        long = np.bincount(segment)[segment] >= least if len(at) else rest[:0]
        at, segment = at[long], segment[long]
    at = np.sort(np.concatenate([*stable, at]))
    segment = np.cumsum(starts(at - np.arange(len(at)), texts[at])) - 1
    return at, np.unique(segment * kinds + codes[at], return_inverse=True)[1]


class Stretches:
    """Names for all stretches of 1, 2, 4, ... words: equal stretches have one name.  A
    stretch that comes once is named -1."""

    def __init__(self, words: np.ndarray) -> None:
        self.n = len(words)
        self.names = [np.append(words, -1)]
        while True:
            last, size = self.names[-1], 1 << len(self.names) - 1
            both = np.full(self.n + 1, -1)
            at = np.flatnonzero((last[:max(0, self.n - size)] >= 0) & (last[size:self.n] >= 0))
            _, name, times = np.unique(last[at] * (self.n + 1) + last[at + size], return_inverse=True, return_counts=True)
            again = times[name] > 1
            if not again.any():
                return
            both[at[again]] = name[again]
            self.names.append(both)

    def common(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from two places on, forwards (``step`` 1) or before
        them, backwards (-1)."""
        total = np.zeros(len(left), dtype=np.int64)
        for level in reversed(range(len(self.names))):
            size = 1 << level
            shift = total if step > 0 else -total - size
            a, b = left + shift, right + shift
            inside = (a >= 0) & (b < self.n)
            name = self.names[level]
            a, b = name[np.where(inside, a, -1)], name[np.where(inside, b, -1)]
            total += np.where((a == b) & (a >= 0), size, 0)
        return total

    def repeats(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Places one stretch of 2^level words apart from which the stretch comes again
        between two and four times its length later, and those lags."""
        size, name = 1 << level, self.names[level]
        known = np.flatnonzero(name >= 0)
        keys = np.sort(name[known] * (self.n + 1) + known)
        anchors = known[known % size == 0]
        own = name[anchors] * (self.n + 1)
        low = np.searchsorted(keys, own + np.minimum(anchors + 2 * size, self.n))
        high = np.searchsorted(keys, own + np.minimum(anchors + 4 * size, self.n))
        times = high - low
        row = np.repeat(np.arange(len(anchors)), times)
        later = keys[np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + low[row]] - own[row]
        return anchors[row], later - anchors[row]


def lag_scan(words: np.ndarray, least: int = LEAST) -> np.ndarray:
    """All runs in ``words`` as rows of start, end and smallest period."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for lag in range(1, min(SHORT, len(words))):
        edges = np.flatnonzero(np.diff(words[lag:] == words[:-lag], prepend=False, append=False)).reshape(-1, 2)
        found.append(np.column_stack([edges[:, 0], edges[:, 1] + lag, np.full(len(edges), lag)]))
    stretches = Stretches(words)
    for level in range(SHORT.bit_length() - 2, len(stretches.names)):
        at, lag = stretches.repeats(level)
        # Inside a run of a shorter period, the lag can only be one of its multiples.
        known = np.concatenate(found)
        known = known[known[:, 2] <= 1 << level]
        reach = np.zeros(len(words), dtype=np.int64)
        np.maximum.at(reach, known[:, 0], known[:, 1])
        new = np.maximum.accumulate(reach)[at] < at + lag + (1 << level)
        at, lag = at[new], lag[new]
        before = stretches.common(at, at + lag, -1)
        after = stretches.common(at, at + lag, 1)
        found.append(np.unique(np.column_stack([at - before, at + lag + after, lag]), axis=0))
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[(length >= least) & (length >= 2 * runs[:, 2])]
    # A multiple of the period finds the same stretch again.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[starts(runs[:, 0], runs[:, 1])] if len(runs) else runs


def find_runs(texts: list[list[bytes]], least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Runs in texts given as word lists: the text of each and its start, length and
    period, ordered by these."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    codes = pa.array(chain.from_iterable(texts), pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    at, words = surviving_words(codes, text, least)
    runs = lag_scan(words, least)
    first = at[runs[:, 0]]
    own = text[first]
    runs = np.column_stack([first - (ends - sizes)[own], runs[:, 1] - runs[:, 0], runs[:, 2]])
    order = np.lexsort((runs[:, 2], runs[:, 0], own))
    return own[order], runs[order]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats: of each run only the first period stays."""
    if len(runs):
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
    return b" ".join(words)


def groups(words: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for own in words:
        if group and size + len(own) > TOGETHER:
            yield group
            group, size = [], 0
        group.append(own)
        size += len(own)
    yield group


def periodic_runs(text: Column, least: int = LEAST) -> Column:
    """Periodic runs of at least ``least`` words in a text, and the text without the
    repetitions.

    Gives a struct: ``runs``, each with start (word number from 0), length and period in
    words, ordered by start, then period; and ``collapsed``, the words that are left when
    each run keeps its first period only, joined by one space.  Words lie between white
    space and are compared as they are.  Null and empty texts have no runs and collapse
    to empty text.  Runs may overlap."""
    @F.arrow_udf(RESULT)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            offsets, runs, collapsed = [0], [np.empty((0, 3), dtype=np.int64)], []
            for group in groups([(value.as_py() or b"").split() for value in batch]):
                own, found = find_runs(group, least)
                ends = np.searchsorted(own, np.arange(len(group) + 1))
                collapsed += [collapse(words, found[a:b]) for words, a, b in zip(group, ends, ends[1:])]
                offsets += (ends[1:] + offsets[-1]).tolist()
                runs.append(found)
            parts = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs).T], ["start", "length", "period"])
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts),
                 pa.array([text.decode() for text in collapsed], pa.string())], ["runs", "collapsed"])

    return find(text.cast("binary"))
