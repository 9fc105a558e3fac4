"""Saved selections against figures worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from marquee import schemas
from marquee.operators.selections import kpis_per_selection, top_distributors_per_selection

W = ("date date, distributor string, genre string, is_enriched int, _sk_movie string, revenue bigint, "
     "theaters bigint, imdb_rating double")


def day(text):
    return datetime.date.fromisoformat(text)


@pytest.fixture(scope="module")
def tables(spark):
    # Rows and selections invented for the test.
    rows = [(day("2024-01-01"), "North", "Drama, Music", 1, "a", 10, 1, 8.0),
            (day("2024-01-02"), "North", "Drama, Music", 1, "a", 20, None, 8.0),
            (day("2024-01-03"), "South", "Horror", 1, "b", 5, 3, None),
            (day("2024-02-01"), None, None, 0, "c", 7, 4, None),
            (None, "South", None, 0, "d", None, 5, None)]
    selections = [(1, False, None, None, None, None), (2, False, "2024-01-02", "2024-01-31", "All", None),
                  (3, True, "2024-01-01", "2024-01-02", "North", "music"), (4, False, None, None, "South", None),
                  (5, False, "2024-02-01", "2024-01-01", None, None), (6, False, "2024-01-03", None, None, "^horror"),
                  (7, True, None, None, None, None), (8, False, "2024-01-02", "2024-02-01", None, None)]
    return spark.createDataFrame(rows, W), spark.createDataFrame(selections, schemas.DASHBOARD_SELECTIONS)


def test_headline_figures(tables):
    got = {r[0]: tuple(r)[1:] for r in kpis_per_selection(*tables).collect()}
    assert got == {
        1: (5, 42, 4, 3.25, 8.0, 60.0),
        2: (2, 25, 2, 3.0, 8.0, 100.0),
        3: (2, 30, 1, 1.0, 8.0, 100.0),
        4: (2, 5, 2, 4.0, None, 50.0),
        5: (0, 0, 0, None, None, 0.0),
        6: (1, 5, 1, 3.0, None, 100.0),
        7: (3, 35, 2, 2.0, 8.0, 100.0),
        8: (3, 32, 3, 3.5, 8.0, pytest.approx(200 / 3))}


def test_top_distributors(tables):
    got = sorted(tuple(r) for r in top_distributors_per_selection(*tables, k=1).collect())
    assert got == [(1, 1, "North", 30), (2, 1, "North", 20), (3, 1, "North", 30), (4, 1, "South", 5),
                   (6, 1, "South", 5), (7, 1, "North", 30), (8, 1, "North", 20)]


def test_no_selections_and_no_rows(tables):
    rows, selections = tables
    assert kpis_per_selection(rows, selections.limit(0)).count() == 0
    assert {r.records for r in kpis_per_selection(rows.limit(0), selections).collect()} == {0}


def test_rows_and_selections_meet_on_equal_keys(tables):
    for report in (kpis_per_selection, top_distributors_per_selection):
        plan = report(*tables)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
