"""Physical-plan checks: pruning, top-k, group limits and no Python on hot paths."""

from __future__ import annotations

from marquee import schemas
from marquee.jobs import reports
from marquee.plans import loads
from marquee.plans.model import Medallion
from marquee.sources.files import incremental_scan, parquet_scan

from fixture_tables import write_sources


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delta_scan_prunes_bronze_partitions(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(Medallion(spark, src).sources.revenue_feed(), wh.bronze_revenue,
                              wh.quarantine)
    bronze = parquet_scan(spark, wh.bronze_revenue, schemas.REVENUE)
    delta = incremental_scan(bronze, "_tf_ingestion_time", 100)
    plan = plan_of(delta)
    assert "PartitionFilters: [isnotnull(_tf_ingestion_time" in plan
    assert "(_tf_ingestion_time" in plan and "> 100)" in plan
    assert sorted(r.id for r in delta.collect()) == ["r5", "r6"]


def test_rankings_are_top_k_not_sorts(spark, small_dir):
    plan = plan_of(reports.top_distributors_by_revenue(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_dedup_limits_groups_before_the_shuffle(spark, small_dir):
    plan = plan_of(Medallion(spark, small_dir).silver_revenue)
    assert "WindowGroupLimit" in plan


def test_reports_run_without_python(spark, small_dir):
    for job in (reports.kpi_summary, reports.top_movies_by_revenue, reports.genre_options,
                reports.kpis_per_selection):
        plan = plan_of(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_reports_read_only_the_tables_they_need(spark, small_dir):
    daily = plan_of(reports.daily_revenue(spark, small_dir))
    assert "revenue_feed" in daily
    assert "api_responses" not in daily and "metadata_landed" not in daily
    shares = plan_of(reports.distributor_market_share(spark, small_dir))
    assert "api_responses" not in shares
    movies = plan_of(reports.top_movies_by_revenue(spark, small_dir))
    assert "api_responses" in movies


def test_a_date_filter_reaches_the_history_scan(spark, small_dir):
    plan = plan_of(reports.filtered_wide_rows(spark, small_dir))
    assert "GreaterThanOrEqual(date,2024-01-01)" in plan and "LessThanOrEqual(date,2024-12-31)" in plan


def test_wide_rows_join_only_movie_columns(spark, small_dir):
    assert "Join" not in plan_of(reports.top_distributors_by_revenue(spark, small_dir))
    plan = plan_of(reports.revenue_wide_view(spark, small_dir))
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("_sk_" in line or "distributor" in line for line in joins)
