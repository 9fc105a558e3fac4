"""Dashboard reports, each computed from the input tables in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import reports as R
from marquee.operators import quality as Q
from marquee.operators import selections as S
from marquee.plans.model import Medallion


def revenue_wide_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return Medallion(spark, source_dir).wide


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.kpi_summary(Medallion(spark, source_dir).wide)


def formatted_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.formatted_kpis(Medallion(spark, source_dir).wide)


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.daily_revenue(Medallion(spark, source_dir).wide_without_movies)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.monthly_revenue(Medallion(spark, source_dir).wide_without_movies)


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.weekday_revenue(Medallion(spark, source_dir).wide_without_movies)


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.date_bounds(Medallion(spark, source_dir).wide_without_movies)


def distributor_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.distributor_options(Medallion(spark, source_dir).wide_without_movies)


def genre_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.genre_options(Medallion(spark, source_dir).wide)


def top_movie_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's two top-ten movie tables with their labels."""
    return R.top_movie_tables(Medallion(spark, source_dir).wide)


def rating_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.rating_vs_revenue(Medallion(spark, source_dir).wide)


def filtered_wide_rows(spark: SparkSession, source_dir: str, enriched_only: bool = True,
                       start: str | None = "2024-01-01", end: str | None = "2024-12-31",
                       distributor: str | None = "Meridian Lantern Pictures",
                       genre_pattern: str | None = "drama") -> DataFrame:
    dates = None if start is None or end is None else (start, end)
    w = R.apply_filters(Medallion(spark, source_dir, dates).wide, enriched_only, start, end,
                        distributor, genre_pattern)
    return w.select("_sk_revenue_id", "date", "title", "revenue", "distributor", "genre",
                    "is_enriched")


def sample_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.sample_rows(Medallion(spark, source_dir).wide)


def genre_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.genre_rows(Medallion(spark, source_dir).wide)


def top_genres_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_genres_by_revenue(Medallion(spark, source_dir).wide)


def top_genres_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_genres_by_rating(Medallion(spark, source_dir).wide)


def genre_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.genre_distribution(Medallion(spark, source_dir).wide)


def genre_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.genre_monthly_revenue(Medallion(spark, source_dir).wide)


def top_distributors_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_distributors_by_revenue(Medallion(spark, source_dir).wide_without_movies)


def top_distributors_by_movies(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_distributors_by_movies(Medallion(spark, source_dir).wide_without_movies)


def distributor_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.distributor_market_share(Medallion(spark, source_dir).wide_without_movies)


def distributor_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.distributor_monthly_revenue(Medallion(spark, source_dir).wide_without_movies)


def top_movies_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_movies_by_revenue(Medallion(spark, source_dir).wide)


def top_movies_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.top_movies_by_rating(Medallion(spark, source_dir).wide)


def filtered_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.completeness(Medallion(spark, source_dir).wide)


def enrichment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.enrichment_coverage(Medallion(spark, source_dir).wide)


def gold_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return Q.table_counts(m.fact, m.movies, m.distributors)


def fact_join_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return Q.join_audit(m.fact, m.movies, "_sk_movie")


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return Q.orphan_rows(m.fact, m.movies, "_sk_movie")


def top_distributors_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten distributors by revenue straight from the raw tables: silver,
    the fact and the distributor dimension are derived inside one plan and
    nothing is written.  The movie dimension is not needed, so it is not built."""
    return R.top_distributors_by_revenue(Medallion(spark, source_dir).wide_without_movies)


def kpis_per_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return S.kpis_per_selection(m.wide, m.sources.dashboard_selections())


def top_distributors_per_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return S.top_distributors_per_selection(m.wide, m.sources.dashboard_selections())
