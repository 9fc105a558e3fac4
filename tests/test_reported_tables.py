"""Gold publishing, label tables, first reports and text kept exactly in CSV files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.dedup import dedup_latest
from marquee.operators.history import first_reported
from marquee.operators.reports import top_movie_tables
from marquee.plans import gold, loads
from marquee.sources.files import append_csv, typed_csv_scan


def silver(spark, *titles):
    revenue = spark.createDataFrame([(t, "2024-01-05", t, 10, 1, "North", 100, "1970-01-01") for t in titles], schemas.REVENUE)
    return revenue, spark.createDataFrame([], schemas.METADATA)


def test_a_failed_gold_build_leaves_the_last_tables(spark, scratch, monkeypatch):
    assert loads.current_gold(spark, scratch) is None
    loads.build_gold(*silver(spark, "Alpha"), scratch)
    with monkeypatch.context() as patch:
        patch.setattr(gold, "dim_distributor", lambda rev: rev.select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            loads.build_gold(*silver(spark, "Alpha", "Beta"), scratch)
    counts = [t.count() for t in loads.read_gold(spark, loads.current_gold(spark, scratch)).values()]
    assert counts == [1, 1, 1]
    loads.build_gold(*silver(spark, "Alpha", "Beta"), scratch)
    assert loads.read_gold(spark, loads.current_gold(spark, scratch))["dim_movies"].count() == 2


def test_movie_table_labels(spark):
    wide = spark.createDataFrame(
        [("A", "a", 1_234_565_000, 1000, 7.5, "North", 1, "Drama", 2024, "2024-01-01"),
         ("A", "a", 0, 1001, 7.5, "South", 1, "Drama", 2024, "2024-01-02"),
         ("B", "b", -4_000, None, None, None, 0, None, 2024, "2024-01-01"),
         ("C", "c", 15_000, 3, 8.0, "-", 1, "Action", 2023, "2023-01-01")],
        "title string, _sk_movie string, revenue long, theaters long, imdb_rating double, distributor string, "
        "is_enriched int, genre string, year int, date string")
    rows = [tuple(r) for r in top_movie_tables(wide).orderBy(F.desc("board"), "position").collect()]
    assert rows == [("revenue", 1, "A", "$1234.56M", "1,000", 7.5, "North", None, None),
                    ("revenue", 2, "C", "$0.02M", "3", 8.0, "-", None, None),
                    ("revenue", 3, "B", "$-0.00M", "N/A", None, None, None, None),
                    ("rating", 1, "C", "$0.02M", None, 8.0, None, "Action", 2023),
                    ("rating", 2, "A", "$1234.56M", None, 7.5, None, "Drama", 2024)]


def test_first_reported(spark):
    rows = [("r1", "2024-01-05", "A", None, 1, "N", 100, "d1"), ("r2", "2024-01-05", "A", 7, None, "S", 100, "d1"),
            ("r1", "2024-01-05", "A", 9, 1, "N", 300, "d3"), ("r3", None, None, 5, 1, None, 200, "d2")]
    got = {r.title: tuple(r) for r in first_reported(spark.createDataFrame(rows, schemas.REVENUE)).collect()}
    assert got == {"A": ("r2", "2024-01-05", "A", 7, None, "S", 100, "d1", 9),
                   None: ("r3", None, None, 5, 1, None, 200, "d2", 5)}


def test_dedup_can_keep_the_smallest(spark):
    df = spark.createDataFrame([("k", 3), ("k", 1), ("k", None), ("m", None)], "k string, v int")
    assert {tuple(r) for r in dedup_latest(df, ["k"], ["v"], ascending=True).collect()} == {("k", 1), ("m", None)}


def test_csv_keeps_nul_characters(spark, scratch):
    # Made-up titles of control characters.
    rows = [(t, None, t, 1, 1, t, 1, None) for t in ("\0", "\0\0", "", "a\0", "\0a", None)]
    df = spark.createDataFrame(rows, schemas.REVENUE)
    append_csv(df, f"{scratch}/csv")
    back = typed_csv_scan(spark, f"{scratch}/csv", schemas.REVENUE)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
