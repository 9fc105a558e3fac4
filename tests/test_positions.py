"""Global row numbers without a one-task sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee.operators.positions import with_positions


def test_positions_follow_the_order(spark):
    values = [(v, str(v)) for v in range(1, 2000)] + [(None, "b"), (None, "a")]
    random.Random(2).shuffle(values)
    df = spark.createDataFrame(values, "a long, b string").repartition(7)
    got = with_positions(df, [F.asc_nulls_first("a"), F.asc("b")], "place").collect()
    want = sorted(values, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == want
    assert sorted(r.place for r in got) == list(range(1, len(values) + 1))


def test_positions_of_an_empty_table(spark):
    assert with_positions(spark.createDataFrame([], "a long"), [F.asc("a")]).collect() == []
