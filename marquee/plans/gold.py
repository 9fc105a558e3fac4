"""Gold star schema: the revenue fact, the movie and distributor dimensions,
and the wide table the reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee import schemas
from marquee.functions.calendar import calendar_columns
from marquee.functions.hashing import hash_key
from marquee.functions.numbers import parse_rating
from marquee.operators.joins import enrich_left


def fact_revenues(silver: DataFrame) -> DataFrame:
    """One fact row per silver row with MD5 keys for the row, movie and distributor.
    A projection only: no shuffle."""
    return silver.select(hash_key("title", "date").alias("_sk_revenue_id"),
                         hash_key("title").alias("_sk_movie"),
                         hash_key("distributor").alias("_sk_distributor"),
                         "date", "revenue", "theaters")


def movie_attributes(silver_meta: DataFrame) -> DataFrame:
    """Movie columns per title, with the rating as a number."""
    attrs = [parse_rating(a).alias(a) if a == "imdb_rating" else F.col(a)
             for a in schemas.MOVIE_ATTRIBUTES]
    return silver_meta.select("title", *attrs)


def dim_movies(silver: DataFrame, silver_meta: DataFrame) -> DataFrame:
    """One row per revenue title, enriched by the metadata row of the same title.

    Titles are made distinct before the join and hashed after it, so the join
    sees one row per movie on each side.
    """
    titles = silver.select("title").distinct()
    joined = enrich_left(titles, movie_attributes(silver_meta), "title")
    return joined.select(hash_key("title").alias("_sk_movie"), "title", *schemas.MOVIE_ATTRIBUTES,
                         "is_enriched")


def dim_distributor(silver: DataFrame) -> DataFrame:
    """Each distinct distributor, null and '-' included, with its key."""
    return (silver.select("distributor").distinct()
            .select(hash_key("distributor").alias("_sk_distributor"), "distributor"))


WIDE_COLUMNS = (["_sk_revenue_id", "_sk_movie", "_sk_distributor", "date", "revenue",
                 "theaters", "title", "release_year"]
                + [a for a in schemas.MOVIE_ATTRIBUTES if a != "year"]
                + ["is_enriched", "distributor", "year", "month", "month_name", "day_of_week"])


def wide_view(fact: DataFrame, movies: DataFrame | None = None,
              distributors: DataFrame | None = None) -> DataFrame:
    """The fact left-joined to the dimensions, with calendar columns.

    Dimension rows are unique per key, so the row count is the fact's.  The
    distributor dimension is tiny and is broadcast by the planner.  A report
    that uses no column of a dimension passes None for it and skips that
    join: Catalyst cannot drop a left join by itself, because it does not
    know the dimension's key is unique, and the movie dimension drags in the
    whole metadata pipeline.
    """
    joined = fact
    if movies is not None:
        joined = joined.join(movies.withColumnRenamed("year", "release_year"), "_sk_movie", "left")
    if distributors is not None:
        joined = joined.join(distributors, "_sk_distributor", "left")
    cols = [c for c in WIDE_COLUMNS if c in joined.columns or c in CALENDAR]
    return calendar_columns(joined, "date").select(*cols)


def wide_rows(silver: DataFrame, silver_meta: DataFrame | None = None) -> DataFrame:
    """The rows of ``wide_view``, made from silver without the star schema.

    Silver rows carry their title and distributor, so only the movie columns
    need a join.  Without ``silver_meta`` they are left out, and so is the join.
    """
    keys = {"_sk_revenue_id": hash_key("title", "date"), "_sk_movie": hash_key("title"),
            "_sk_distributor": hash_key("distributor")}
    rows = silver.withColumns(keys)
    if silver_meta is not None:
        rows = enrich_left(rows, movie_attributes(silver_meta), "title")
        rows = rows.withColumnRenamed("year", "release_year")
    cols = [c for c in WIDE_COLUMNS if c in rows.columns or c in CALENDAR]
    return calendar_columns(rows, "date").select(*cols)


CALENDAR = ["year", "month", "month_name", "day_of_week"]
