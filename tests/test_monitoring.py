"""Feed monitoring, movie runs, the fetch queue and snapshot retention on worked rows.

All deliveries, titles and figures are invented for the tests."""

from __future__ import annotations

import json

from marquee import schemas
from marquee.jobs import enrichment, ingest, reports, silver
from marquee.operators.monitoring import box_office_coverage, weekly_runs
from marquee.plans import loads
from marquee.plans.model import Medallion

from fixture_tables import write_sources

DAY = 86_400


def tuples(df):
    return sorted(tuple(row) for row in df.collect())


def line(key, date, title, revenue, epoch, distributor="N"):
    return (key, date, title, revenue, "1", distributor, epoch)


def test_days_without_deliveries_are_listed(spark, scratch):
    feed = [line("a", "2024-01-05", "Alpha", "1", 10), line("a", "2024-01-05", "Alpha", "1", 10),
            line("a", "2024-01-05", "Alpha", "2", 20), line("b", "bad", "Beta", "1", 20),
            line("a", "2024-01-05", "Alpha", "2", 2 * DAY), line("c", "2024-01-05", "Beta", None, 2 * DAY),
            line("c", "2024-01-05", "Beta", "5", 3 * DAY), line("d", "2024-01-06", "Beta", "5", 3 * DAY + 1)]
    src = write_sources(spark, scratch, feed=feed)
    assert tuples(ingest.daily_delivery_monitor(spark, src)) == [
        ("1970-01-01", 2, 3, 1, 1, 0, 0), ("1970-01-02", 0, 0, 0, 0, 0, 0),
        ("1970-01-03", 1, 2, 0, 1, 0, 1), ("1970-01-04", 2, 2, 0, 1, 1, 0)]
    assert ingest.daily_delivery_monitor(spark, write_sources(spark, f"{scratch}/none", feed=[])).count() == 0


def test_weeks_count_from_the_opening(spark):
    rows = [("2024-01-03", "Alpha", 70), ("2024-01-04", "Alpha", None), ("2024-01-09", "Alpha", 30),
            ("2024-01-10", "Alpha", 20), ("2024-01-24", "Alpha", 10), ("2024-01-31", "Alpha", None),
            ("2024-02-29", "Beta", 0), ("2024-03-07", "Beta", 5)]
    got = {(r.title, r.run_week): r for r in weekly_runs(spark.createDataFrame(rows, "date string, title string, revenue bigint")).collect()}
    assert {k: (r.week_start, r.revenue, r.days_reported, r.revenue_per_day, r.change) for k, r in got.items()} == {
        ("Alpha", 1): ("2024-01-03", 100, 2, 50.0, None), ("Alpha", 2): ("2024-01-10", 20, 1, 20.0, -0.6),
        ("Alpha", 4): ("2024-01-24", 10, 1, 10.0, None), ("Alpha", 5): ("2024-01-31", 0, 0, None, None),
        ("Beta", 1): ("2024-02-29", 0, 1, 0.0, None), ("Beta", 2): ("2024-03-07", 5, 1, 5.0, None)}


def test_only_whole_dollar_totals_are_reconciled(spark):
    totals = {"a": "$1,000", "b": "$50", "c": "$1,00", "d": "N/A", "e": None, "f": "$5 ", "g": "$0", "h": "$5\n"}
    movies = spark.createDataFrame(list(totals.items()), "title string, box_office string")
    sums = spark.createDataFrame([(t, v) for t in totals for v in (100, None)], "title string, revenue bigint")
    assert tuples(box_office_coverage(movies, sums)) == [
        ("a", 100, 1, 1000, 0.1), ("b", 100, 1, 50, 2.0), ("g", 100, 1, 0, None)]


def answer(seq, run, title, **body):
    return (seq, run, title, json.dumps({"Response": "True", **body}))


def test_fetch_queue_and_answered_titles(spark, scratch):
    limit = {"Response": "False", "Error": "Request limit reached!"}
    feed = [line(t, "2024-01-05", t, "1", 10) for t in ("Alpha", "Beta", "Gamma", "Delta", "beta")]
    answers = [answer(1, 100, "Alpha", Title="The Alpha", imdbID="t1"), answer(2, 100, "Beta", **limit),
               answer(3, 100, "Gamma", Title="Gamma!"), answer(4, 200, "Alpha", Title="ALPHA", imdbID="t2"),
               answer(5, 200, "Delta", Title="Delta")]
    src = write_sources(spark, scratch, feed=feed, answers=answers)
    got = enrichment.metadata_fetch_schedule(spark, src, quota=2)
    assert tuples(got) == [(1, 1, "Beta", None), (1, 2, "Gamma", None), (2, 3, "beta", None), (2, 4, "Alpha", 200), (3, 5, "Delta", 200)]
    assert tuples(enrichment.answered_title_links(spark, src)) == [("Alpha", "ALPHA", "t2", 200, 2)]


def test_retention_counts_equal_replayed_snapshots(spark, scratch):
    history = [("h", "2023-12-01", "Old", 1, 1, "N", 5, "1970-01-01"), ("h", "2023-12-02", "Old", 1, 1, "N", 4, "1970-01-01")]
    feed = [line("a", "2024-01-05", "Alpha", "1", 10 * DAY), line("b", "2023-12-01", "Old", "1", 10 * DAY),
            line("a", "2024-01-05", "Alpha", "2", 45 * DAY), line("c", "2024-01-06", "Alpha", "2", 50 * DAY),
            line("d", "2024-01-07", "Alpha", "2", 50 * DAY)]
    src = write_sources(spark, f"{scratch}/src", feed=feed, history=history)
    m = Medallion(spark, src)
    table = loads.silver_revenue_table(spark, f"{scratch}/silver")
    loads.seed_snapshot(table, m.sources.path("revenue_history"))
    counts = [table.read().count()]
    for epoch in (10 * DAY, 45 * DAY, 50 * DAY):
        loads.merge_silver_revenue(table, m.bronze_revenue.where(f"_tf_ingestion_time <= {epoch}"))
        counts.append(table.read().count())
    everything = tuples(silver.silver_snapshot_retention(spark, src, retention_days=0))
    assert [(v, rows) for v, _, _, rows in everything] == list(enumerate(counts))[:-1]
    assert tuples(silver.silver_snapshot_retention(spark, src)) == [(0, 5, "1970-01-01", 2), (1, 10 * DAY, "1970-01-11", 3)]
    assert len(tuples(silver.silver_snapshot_retention(spark, src, now=1000 * DAY))) == 3  # never the newest


def test_a_days_merge_rewrites_only_its_months(spark, scratch):
    feed = [line("a", "2024-01-05", "Alpha", "1", DAY), line("b", "2024-02-05", "Alpha", "1", DAY),
            line("c", "2024-03-05", "Alpha", "1", 2 * DAY), line("a", "2024-01-05", "Alpha", "3", 2 * DAY)]
    src = write_sources(spark, scratch, feed=feed)
    got = silver.revenue_partition_rewrite(spark, src)
    assert got.columns == [*schemas.REVENUE.fieldNames(), "month", "rewritten"]
    assert {(r.id, r.revenue, r.month, r.rewritten) for r in got.collect()} == {
        ("a", 3, "2024-01", True), ("b", 1, "2024-02", False), ("c", 1, "2024-03", True)}


def test_an_open_date_range_costs_no_more_than_a_week(spark, scratch):
    """Selections of all time, of one day and of nothing."""
    selections = [(1, False, "0001-01-01", "9999-12-31", None, None), (2, False, "2024-01-06", "2024-01-06", "All", None),
                  (3, False, "2024-02-01", "2024-01-01", None, None), (4, False, None, "2024-01-01", "North", None)]
    src = write_sources(spark, scratch, selections=selections)
    got = {r.selection_id: (r.records, r.total_revenue) for r in reports.kpis_per_selection(spark, src).collect()}
    assert got == {1: (5, 800), 2: (1, 250), 3: (0, 0), 4: (2, 350)}
    from marquee.operators.selections import selection_keys
    assert selection_keys(spark.createDataFrame(selections, schemas.DASHBOARD_SELECTIONS)).count() <= 6
