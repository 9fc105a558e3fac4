"""Every job with an exact SQL statement agrees with DuckDB on the small tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pytest

from marquee.jobs import enrichment, gold, ingest, reports, silver, sql

TABLES = ["revenue_feed", "revenue_history", "metadata_landed", "api_responses",
          "dashboard_selections"]

JOBS = {
    "revenue_rows_typed": ingest.revenue_rows_typed,
    "revenue_ingest_quarantine": ingest.revenue_ingest_quarantine,
    "null_date_rows": ingest.null_date_rows,
    "duplicate_revenue_ids": ingest.duplicate_revenue_ids,
    "duplicate_title_dates": ingest.duplicate_title_dates,
    "revenue_csv_export": silver.revenue_csv_export,
    "late_arriving_rows": ingest.late_arriving_rows,
    "revenue_revision_keys": ingest.revenue_revision_keys,
    "pending_title_requests": enrichment.pending_title_requests,
    "title_key_coverage": enrichment.title_key_coverage,
    "classified_responses": enrichment.classified_responses,
    "response_ratings": enrichment.response_ratings,
    "accepted_responses": enrichment.accepted_responses,
    "bronze_metadata_append": enrichment.bronze_metadata_append,
    "fetch_run_summary": enrichment.fetch_run_summary,
    "persistent_not_found_titles": enrichment.persistent_not_found_titles,
    "silver_revenue_merge": silver.silver_revenue_merge,
    "silver_metadata_merge": enrichment.silver_metadata_merge,
    "revenue_dedup_stats": silver.revenue_dedup_stats,
    "revenue_merge_stats": silver.revenue_merge_stats,
    "metadata_json_roundtrip": enrichment.metadata_json_roundtrip,
    "movie_attribute_history": enrichment.movie_attribute_history,
    "fact_revenues_build": gold.fact_revenues_build,
    "dim_movies_build": gold.dim_movies_build,
    "dim_distributor_build": gold.dim_distributor_build,
    "revenue_wide_view": reports.revenue_wide_view,
    "top_distributors_entry": reports.top_distributors_entry,
    "gold_table_counts": reports.gold_table_counts,
    "fact_join_audit": reports.fact_join_audit,
    "orphan_fact_rows": reports.orphan_fact_rows,
    "multi_distributor_titles": silver.multi_distributor_titles,
    "title_day_coverage": silver.title_day_coverage,
    "kpi_summary": reports.kpi_summary,
    "formatted_kpis": reports.formatted_kpis,
    "daily_revenue": reports.daily_revenue,
    "monthly_revenue": reports.monthly_revenue,
    "weekday_revenue": reports.weekday_revenue,
    "date_bounds": reports.date_bounds,
    "distributor_options": reports.distributor_options,
    "genre_options": reports.genre_options,
    "rating_vs_revenue": reports.rating_vs_revenue,
    "filtered_wide_rows": reports.filtered_wide_rows,
    "sample_rows": reports.sample_rows,
    "genre_rows": reports.genre_rows,
    "top_genres_by_revenue": reports.top_genres_by_revenue,
    "top_genres_by_rating": reports.top_genres_by_rating,
    "genre_distribution": reports.genre_distribution,
    "top_distributors_by_revenue": reports.top_distributors_by_revenue,
    "top_distributors_by_movies": reports.top_distributors_by_movies,
    "distributor_market_share": reports.distributor_market_share,
    "top_movies_by_revenue": reports.top_movies_by_revenue,
    "top_movies_by_rating": reports.top_movies_by_rating,
    "filtered_completeness": reports.filtered_completeness,
    "enrichment_coverage": reports.enrichment_coverage,
    "kpis_per_selection": reports.kpis_per_selection,
    "top_distributors_per_selection": reports.top_distributors_per_selection,
    "distributor_monthly_revenue": reports.distributor_monthly_revenue,
    "genre_monthly_revenue": reports.genre_monthly_revenue,
    "silver_revenue_changes": silver.silver_revenue_changes,
    "quarantine_summary": ingest.quarantine_summary,
    "bronze_batch_summary": ingest.bronze_batch_summary,
    "metadata_fetch_schedule": enrichment.metadata_fetch_schedule,
    "silver_snapshot_retention": silver.silver_snapshot_retention,
    "revenue_partition_rewrite": silver.revenue_partition_rewrite,
    "daily_delivery_monitor": ingest.daily_delivery_monitor,
    "movie_weekly_run": silver.movie_weekly_run,
    "answered_title_links": enrichment.answered_title_links,
    "box_office_reconciliation": silver.box_office_reconciliation,
}


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        return v.date()
    return v


def canonical(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_sql(spark, small_dir, duck, name):
    expected = canonical(duck.execute(sql.oracle_queries()[name]).fetchall())
    got = canonical(JOBS[name](spark, small_dir).collect())
    assert got == expected
