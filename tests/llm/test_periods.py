"""Periodic runs against a plain scan of all lags."""

from __future__ import annotations

import random

from conftest import ROWS, SCHEMA
from marquee.llm import periods


def plain_runs(words, least=periods.LEAST):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            end = at
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > at and end + lag - at >= max(least, 2 * lag):
                found.setdefault((at, end + lag - at), lag)
            at = end + 1
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda run: (run[0], run[2]))


def plain_collapse(words):
    repeated = {k for start, length, lag in plain_runs(words) for k in range(start + lag, start + length)}
    return b" ".join(word for k, word in enumerate(words) if k not in repeated)


def random_words(draw):
    kinds, size = draw.choice([1, 2, 3, 5, 20]), draw.choice([0, 1, 11, 12, 13, 40, 90, 200])
    words = [b"%d" % draw.randrange(kinds) for _ in range(size)]
    for _ in range(draw.randint(0, 3)):
        if size > 4:
            first = draw.randrange(size)
            lag = draw.randint(1, max(1, (size - first) // 2))
            for at in range(first, draw.randint(first, size)):
                words[at] = words[first + (at - first) % lag]
    return words


def test_runs_equal_a_plain_scan():
    draw = random.Random(1)
    for _ in range(400):
        texts = [random_words(draw) for _ in range(draw.randint(1, 4))]
        own, runs = periods.find_runs(texts)
        for text, words in enumerate(texts):
            of_text = runs[own == text]
            assert list(map(tuple, of_text.tolist())) == plain_runs(words)
            assert periods.collapse(words, of_text) == plain_collapse(words)


def test_long_texts_of_one_run():
    own, runs = periods.find_runs([[b"a"] * 100_000, [b"%d" % (k % 7001) for k in range(100_000)]])
    assert own.tolist() == [0, 1]
    assert runs.tolist() == [[0, 100_000, 1], [0, 100_000, 7001]]


def test_column(spark, docs):
    texts = {row[0]: row[1] for row in ROWS}
    got = docs.select("doc_id", periods.periodic_runs(docs["text"]).alias("found")).collect()
    assert len(got) == len(ROWS)
    for row in got:
        words = (texts[row.doc_id] or "").encode().split()
        if len(words) < 1000:
            assert (row.found.runs, row.found.collapsed.encode()) == (plain_runs(words), plain_collapse(words))
        else:  # the long texts count up to 976 over and over
            assert [(run.start, run.length, run.period) for run in row.found.runs] == [(0, 20_000, 977)]
    empty = spark.createDataFrame([], SCHEMA)
    assert empty.select(periods.periodic_runs(empty["text"])).count() == 0
