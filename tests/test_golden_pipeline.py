"""The whole pipeline on the hand-made tables, checked against worked results."""

from __future__ import annotations

import pytest

from marquee.jobs import enrichment, gold, reports, silver
from marquee.operators import reports as R
from marquee.plans.model import Medallion

from fixture_tables import write_sources


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_sources(spark, folder)


def test_silver_keeps_latest_row_per_day(spark, golden):
    got = sorted(r.id for r in silver.silver_revenue_merge(spark, golden).collect())
    assert got == ["r1", "r3", "r4", "r5", "r6"]


def test_movie_dimension_matches_titles_exactly(spark, golden):
    movies = {r.title: r for r in gold.dim_movies_build(spark, golden).collect()}
    assert set(movies) == {"Alpha", "Beta", "Gamma", "Delta"}
    assert movies["Gamma"].is_enriched == 0
    assert (movies["Alpha"].imdb_rating, movies["Beta"].imdb_rating,
            movies["Delta"].imdb_rating) == (8.0, None, 6.0)
    dist = {r.distributor for r in gold.dim_distributor_build(spark, golden).collect()}
    assert dist == {"North", "South", "-", None}


def test_pending_work_list_is_case_sensitive(spark, golden):
    assert [r.title for r in enrichment.pending_title_requests(spark, golden).collect()] == \
        ["Alpha", "Beta", "Delta", "Gamma"]


def test_headline_figures(spark, golden):
    k = reports.kpi_summary(spark, golden).first()
    assert (k.records, k.total_revenue, k.unique_movies) == (5, 800, 4)
    assert k.avg_theaters == pytest.approx(21.25)
    assert k.avg_rating == pytest.approx(22 / 3)
    assert k.enrichment_rate == pytest.approx(80.0)
    f = reports.formatted_kpis(spark, golden).first()
    assert (f.records_label, f.total_revenue_label, f.unique_movies_label,
            f.avg_theaters_label, f.avg_rating_label, f.enrichment_rate_label) == \
        ("5", "$0.0M", "4", "21", "7.3", "80%")


def test_time_series(spark, golden):
    daily = {str(r.date): r.revenue for r in reports.daily_revenue(spark, golden).collect()}
    assert daily == {"2024-01-05": 150, "2024-01-06": 250, "2024-02-05": 400}
    monthly = [(r.period, r.revenue) for r in
               reports.monthly_revenue(spark, golden).orderBy("year", "month").collect()]
    assert monthly == [("January 2024", 400), ("February 2024", 400)]
    week = [(r.day_of_week, r.revenue) for r in reports.weekday_revenue(spark, golden).collect()]
    assert week == [("Monday", 400), ("Tuesday", None), ("Wednesday", None), ("Thursday", None),
                    ("Friday", 150), ("Saturday", 250), ("Sunday", None)]


def test_rankings(spark, golden):
    assert [(r.genre, r.revenue) for r in reports.top_genres_by_revenue(spark, golden).collect()] \
        == [("Drama", 750), ("Musical", 400), ("Music", 350), ("N/A", 50)]
    rating = [(r.genre, r.imdb_rating) for r in reports.top_genres_by_rating(spark, golden).collect()]
    assert rating[0] == ("Music", 8.0) and rating[2] == ("Musical", 6.0)
    assert rating[1][0] == "Drama" and rating[1][1] == pytest.approx(22 / 3)
    assert rating[3] == ("N/A", None)
    share = [(r.distributor, r.revenue, r.share)
             for r in reports.distributor_market_share(spark, golden).collect()]
    assert share == [("South", 400, 0.5), ("North", 350, 0.4375), ("-", 50, 0.0625)]
    movies = [(r.title, r.revenue) for r in reports.top_movies_by_revenue(spark, golden).collect()]
    assert movies == [("Delta", 400), ("Alpha", 350), ("Beta", 50), ("Gamma", 0)]
    rated = [(r.title, r.year) for r in reports.top_movies_by_rating(spark, golden).collect()]
    assert rated == [("Alpha", 2024), ("Delta", 2024), ("Beta", 2024)]
    counts = {r.genre: r.rows for r in reports.genre_distribution(spark, golden).collect()}
    assert counts == {"Drama": 3, "Music": 2, "Musical": 1, "N/A": 1}


def test_filters_and_quality(spark, golden):
    w = Medallion(spark, golden).wide
    music = R.apply_filters(w, genre_pattern="Music")
    assert sorted(r.title + str(r.date) for r in music.collect()) == \
        ["Alpha2024-01-05", "Alpha2024-01-06", "Delta2024-02-05"]
    q = reports.filtered_completeness(spark, golden).first()
    assert (q.enriched_count, q.missing_revenue, q.missing_theaters, q.missing_distributor) == \
        (4, 1, 1, 1)
    audit = {r.match: r.rows for r in reports.fact_join_audit(spark, golden).collect()}
    assert audit == {"both": 5, "left_only": 0, "right_only": 0, "total": 5}
    labels = {r.is_enriched: r.label for r in reports.enrichment_coverage(spark, golden).collect()}
    assert labels == {0: "Not Enriched", 1: "Enriched"}


def test_all_enriched_selection_is_labelled_enriched(spark, golden):
    w = R.filter_enriched(Medallion(spark, golden).wide)
    assert [(r.is_enriched, r.label) for r in R.enrichment_coverage(w).collect()] == \
        [(1, "Enriched")]
