"""Source targets and sampling against plain Python.  Sizes and weights are made up."""

from __future__ import annotations

from collections import defaultdict

import pytest

from marquee.llm import mixing

SCHEMA = "doc_id long, source string, size long, quality double"


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode()))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    full, budget = set(), share * sum(sizes.values())
    while True:
        left = budget - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / open_ for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def rows():
    out = [(k, ["a", "b", "Z", None, "é"][k * k % 5], (k * 37) % 50, 1.0 + k % 2) for k in range(600)]
    return [*out, (700, "empty", 0, None), (701, "empty", None, -1.0), (None, "one", 9, 1.0), (702, "large", 40_000, 1.0), (5, "a", 35, 2.0)]


def test_mix_reaches_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mixing.mix_sources(docs, (3, 1, 2)).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    targets = plain_targets(sizes, (3, 1, 2), 1.5, 2.0)
    source_of = {row[0]: row[1] for row in rows}
    taken = defaultdict(int)
    for row in got:
        source = source_of[row.doc_id]
        passes = int(targets[source] // sizes[source]) if sizes[source] else 0
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert passes * row["size"] <= row.taken <= min(passes + 1, 2) * row["size"]
        taken[source] += row.taken
    assert all(abs(taken[source] - targets[source]) <= 0.5 for source in sizes)
    partly = [row for row in got if 0 < row.taken % (row["size"] or 1)]
    assert len(partly) <= len(sizes)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(2), (3, 1, 2)).collect())) == sorted(map(str, got))


def test_better_documents_come_first(spark):
    """Half of the words are wanted.  Of two documents, the one with nine times the weight
    comes first nine times out of ten."""
    docs = spark.createDataFrame([(k, "a", 1, 9.0 if k % 2 else 1.0) for k in range(4000)], SCHEMA)
    got = mixing.mix_sources(docs, (1,), share=0.5).collect()
    assert sum(row.taken for row in got) == 2000
    assert 0.72 < sum(row.taken for row in got if row.doc_id % 2) / 2000 < 0.92


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), (1,)).count() == 0
