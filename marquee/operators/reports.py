"""Dashboard reports over the wide revenue table W.

Every measure follows the same rules: grouped reports drop null keys, a sum
with no non-null input is 0, means skip nulls, and rankings break ties by the
group key in ascending binary order.  Rankings end in ``orderBy(...).limit(k)``,
which Spark plans as a top-k (TakeOrderedAndProject) rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.functions.calendar import WEEKDAYS
from marquee.functions.formatting import (or_na, round_half_even_ratio, tenths_label,
                                          thousands)
from marquee.functions.genres import genre_matches, genre_tokens


def sum0(col: str | Column) -> Column:
    """Sum that is 0, not null, when every input is null or there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc()).limit(k)


# --- filters -----------------------------------------------------------------

def filter_enriched(w: DataFrame) -> DataFrame:
    return w.where(F.col("is_enriched") == 1)


def filter_date_range(w: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Inclusive on both ends, applied only when both are given.

    The bounds are compared as dates; ``date`` is a date column in W."""
    if start is None or end is None:
        return w
    return w.where(F.col("date").between(F.try_to_date(F.lit(start), "yyyy-MM-dd"),
                                         F.try_to_date(F.lit(end), "yyyy-MM-dd")))


def filter_distributor(w: DataFrame, distributor: str | None) -> DataFrame:
    """Exact match; None or 'All' keeps every row."""
    if distributor is None or distributor == "All":
        return w
    return w.where(F.col("distributor") == F.lit(distributor))


def filter_genre(w: DataFrame, pattern: str | None) -> DataFrame:
    """Case-insensitive regex search in the genre text; a null genre fails."""
    if pattern is None:
        return w
    return w.where(genre_matches("genre", pattern))


def apply_filters(w: DataFrame, enriched_only: bool = False, start: str | None = None,
                  end: str | None = None, distributor: str | None = None,
                  genre_pattern: str | None = None) -> DataFrame:
    """The dashboard's four filters, ANDed in order."""
    if enriched_only:
        w = filter_enriched(w)
    w = filter_date_range(w, start, end)
    w = filter_distributor(w, distributor)
    return filter_genre(w, genre_pattern)


# --- headline figures --------------------------------------------------------

def kpi_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("records"),
            sum0("revenue").alias("total_revenue"),
            F.count_distinct("_sk_movie").alias("unique_movies"),
            F.avg("theaters").alias("avg_theaters"),
            F.avg("imdb_rating").alias("avg_rating"),
            F.coalesce(F.try_divide(F.sum("is_enriched") * 100.0, F.count(F.lit(1))),
                       F.lit(0.0)).alias("enrichment_rate")]


def kpi_summary(w: DataFrame) -> DataFrame:
    """records, total_revenue, unique_movies, avg_theaters, avg_rating, enrichment_rate."""
    return w.agg(*kpi_aggregates())


def formatted_kpis(w: DataFrame) -> DataFrame:
    """The headline figures as display labels, rounded half to even on exact values.

    Means are rebuilt from integer sums and counts (ratings scaled to
    millionths), so no binary rounding error can flip a half.
    """
    rating_micro = F.round(F.col("imdb_rating") * 1_000_000).cast("bigint")
    s = w.agg(F.count(F.lit(1)).alias("records"), sum0("revenue").alias("total"),
              F.count_distinct("_sk_movie").alias("movies"),
              F.sum("theaters").cast("decimal(38,0)").alias("theaters_sum"),
              F.count("theaters").alias("theaters_n"),
              F.sum(rating_micro).cast("decimal(38,0)").alias("rating_sum"),
              F.count(rating_micro).alias("rating_n"),
              F.coalesce(F.sum("is_enriched"), F.lit(0)).alias("enriched"))
    total_tenths = round_half_even_ratio(F.col("total"), F.lit(100_000))
    theaters = round_half_even_ratio(F.col("theaters_sum"), F.col("theaters_n"))
    rating_tenths = round_half_even_ratio(F.col("rating_sum"), F.col("rating_n") * 100_000)
    rate = F.coalesce(round_half_even_ratio(F.col("enriched") * 100, F.col("records")),
                      F.lit(0))
    return s.select(
        or_na(thousands(F.col("records"))).alias("records_label"),
        or_na(F.concat(F.lit("$"), tenths_label(total_tenths), F.lit("M")))
        .alias("total_revenue_label"),
        or_na(thousands(F.col("movies"))).alias("unique_movies_label"),
        or_na(thousands(theaters)).alias("avg_theaters_label"),
        or_na(tenths_label(rating_tenths)).alias("avg_rating_label"),
        or_na(F.concat(rate.cast("string"), F.lit("%"))).alias("enrichment_rate_label"))


# --- time series -------------------------------------------------------------

def daily_revenue(w: DataFrame) -> DataFrame:
    return w.groupBy("date").agg(sum0("revenue").alias("revenue"))


def monthly_revenue(w: DataFrame) -> DataFrame:
    """Revenue per calendar month, labelled like 'January 2024'."""
    return (w.groupBy("year", "month", "month_name").agg(sum0("revenue").alias("revenue"))
            .withColumn("period", F.concat_ws(" ", "month_name", F.col("year").cast("string")))
            .select("year", "month", "month_name", "revenue", "period"))


def weekday_revenue(w: DataFrame) -> DataFrame:
    """Seven rows, Monday to Sunday; a weekday without rows has null revenue."""
    spark = w.sparkSession
    week = spark.createDataFrame([(i, d) for i, d in enumerate(WEEKDAYS)],
                                 "weekday_index int, day_of_week string")
    per_day = w.groupBy("day_of_week").agg(sum0("revenue").alias("revenue"))
    return (week.join(per_day, "day_of_week", "left").orderBy("weekday_index")
            .select("day_of_week", "revenue"))


def date_bounds(w: DataFrame) -> DataFrame:
    return w.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


# --- filter choices ----------------------------------------------------------

def distributor_options(w: DataFrame) -> DataFrame:
    return (w.select("distributor").where(F.col("distributor").isNotNull()).distinct()
            .orderBy("distributor"))


def genre_options(w: DataFrame) -> DataFrame:
    """Every distinct stripped token of the genre lists.  Genre text is
    made distinct before splitting: there are far fewer lists than rows."""
    lists = w.select("genre").where(F.col("genre").isNotNull()).distinct()
    return (lists.select(F.explode(genre_tokens("genre")).alias("genre")).distinct()
            .orderBy("genre"))


# --- genres ------------------------------------------------------------------

def genre_rows(w: DataFrame) -> DataFrame:
    """One row per genre token of each enriched row with a genre."""
    rows = w.where((F.col("is_enriched") == 1) & F.col("genre").isNotNull())
    return rows.select("_sk_revenue_id", F.explode(genre_tokens("genre")).alias("genre"),
                       "revenue", "theaters", "imdb_rating")


def top_genres_by_revenue(w: DataFrame, k: int = 10) -> DataFrame:
    g = genre_rows(w).groupBy("genre").agg(sum0("revenue").alias("revenue"))
    return top_k(g, "revenue", "genre", k)


def top_genres_by_rating(w: DataFrame, k: int = 10) -> DataFrame:
    g = genre_rows(w).groupBy("genre").agg(F.avg("imdb_rating").alias("imdb_rating"))
    return top_k(g, "imdb_rating", "genre", k)


def with_share(df: DataFrame, measure: str) -> DataFrame:
    """Share of each row in the sum of ``measure`` over the (already small) frame."""
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn("share", F.try_divide(F.col(measure).cast("double"), total))


def genre_distribution(w: DataFrame, k: int = 8) -> DataFrame:
    g = genre_rows(w).groupBy("genre").agg(F.count(F.lit(1)).alias("rows"))
    return with_share(top_k(g, "rows", "genre", k), "rows").select("genre", "rows", "share")


def genre_monthly_revenue(w: DataFrame) -> DataFrame:
    rows = w.where((F.col("is_enriched") == 1) & F.col("genre").isNotNull())
    exploded = rows.select(F.explode(genre_tokens("genre")).alias("genre"), "year", "month",
                           "revenue")
    return (exploded.groupBy("genre", "year", "month")
            .agg(sum0("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")))


# --- distributors ------------------------------------------------------------

def distributor_revenue(w: DataFrame) -> DataFrame:
    return (w.where(F.col("distributor").isNotNull())
            .groupBy("distributor").agg(sum0("revenue").alias("revenue")))


def top_distributors_by_revenue(w: DataFrame, k: int = 10) -> DataFrame:
    return top_k(distributor_revenue(w), "revenue", "distributor", k)


def top_distributors_by_movies(w: DataFrame, k: int = 10) -> DataFrame:
    g = (w.where(F.col("distributor").isNotNull()).groupBy("distributor")
         .agg(F.count_distinct("_sk_movie").alias("movies")))
    return top_k(g, "movies", "distributor", k)


def distributor_market_share(w: DataFrame, k: int = 8) -> DataFrame:
    return with_share(top_distributors_by_revenue(w, k), "revenue")


def distributor_monthly_revenue(w: DataFrame) -> DataFrame:
    return (w.where(F.col("distributor").isNotNull())
            .groupBy("distributor", "year", "month")
            .agg(sum0("revenue").alias("revenue"), F.count_distinct("_sk_movie").alias("movies"),
                 F.count(F.lit(1)).alias("rows")))


# --- movies ------------------------------------------------------------------

def first_non_null(col: str, order: str = "date") -> Column:
    """Value of ``col`` on the earliest ``order`` among rows where it is not null."""
    return F.min_by(col, F.when(F.col(col).isNotNull(), F.col(order)))


def top_movies_by_revenue(w: DataFrame, k: int = 10) -> DataFrame:
    g = (w.groupBy("title", "_sk_movie")
         .agg(sum0("revenue").alias("revenue"), F.avg("theaters").alias("theaters"),
              F.max("imdb_rating").alias("imdb_rating"),
              first_non_null("distributor").alias("distributor")))
    return top_k(g, "revenue", "title", k).select("title", "revenue", "theaters",
                                                  "imdb_rating", "distributor")


def top_movies_by_rating(w: DataFrame, k: int = 10) -> DataFrame:
    g = (filter_enriched(w).groupBy("title", "_sk_movie")
         .agg(F.max("imdb_rating").alias("imdb_rating"), sum0("revenue").alias("revenue"),
              F.max("genre").alias("genre"), F.min("year").alias("year")))
    return top_k(g, "imdb_rating", "title", k).select("title", "imdb_rating", "revenue",
                                                      "genre", "year")


def top_movie_tables(w: DataFrame, k: int = 10) -> DataFrame:
    """The boards of ``top_movies_by_revenue`` and ``top_movies_by_rating`` as shown: ranked from
    1, with display labels.

    Both come from one pass over ``w``: each movie stands once for each board it may enter.
    """
    cents = round_half_even_ratio(F.abs("revenue"), F.lit(10_000))
    revenue = F.concat(F.when(F.col("revenue") < 0, F.lit("$-")).otherwise(F.lit("$")),
                       F.floor(cents / 100).cast("string"), F.lit("."),
                       F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"), F.lit("M"))
    # A mean of whole numbers is a half only when its double is exactly one.
    theaters = or_na(thousands(F.bround("theaters", 0)))
    movies = (w.groupBy("title", "_sk_movie", "is_enriched")
              .agg(sum0("revenue").alias("revenue"), F.avg("theaters").alias("theaters"),
                   F.max("imdb_rating").alias("imdb_rating"), first_non_null("distributor").alias("distributor"),
                   F.max("genre").alias("genre"), F.min("year").alias("year")))
    by_revenue, by_rating = F.col("board") == "revenue", F.col("board") == "rating"
    entered = movies.withColumn("board", F.explode(F.array(F.lit("revenue"), F.lit("rating")))).where(
        by_revenue | (F.col("is_enriched") == 1))
    order = Window.partitionBy("board").orderBy(F.when(by_revenue, F.col("revenue")).desc_nulls_last(),
                                                F.when(by_rating, F.col("imdb_rating")).desc_nulls_last(), "title")
    return (entered.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("board", "position", "title", revenue.alias("revenue_label"),
                    F.when(by_revenue, theaters).alias("theaters_label"), "imdb_rating",
                    F.when(by_revenue, F.col("distributor")).alias("distributor"),
                    F.when(by_rating, F.col("genre")).alias("genre"),
                    F.when(by_rating, F.col("year")).cast("int").alias("year")))


def rating_vs_revenue(w: DataFrame) -> DataFrame:
    g = (filter_enriched(w).groupBy("title")
         .agg(sum0("revenue").alias("revenue"), F.max("imdb_rating").alias("imdb_rating"),
              F.avg("theaters").alias("theaters")))
    return g.where(F.col("imdb_rating").isNotNull() & F.col("theaters").isNotNull())


def sample_rows(w: DataFrame, n: int = 20) -> DataFrame:
    return (w.orderBy("date", "title").limit(n)
            .select("date", "title", "revenue", "theaters", "distributor", "imdb_rating",
                    "is_enriched"))


# --- data quality ------------------------------------------------------------

def completeness(w: DataFrame) -> DataFrame:
    """Enriched count and percent, and null counts of revenue, theaters, distributor."""
    return w.agg(F.coalesce(F.sum("is_enriched"), F.lit(0)).cast("bigint").alias("enriched_count"),
                 F.coalesce(F.try_divide(F.sum("is_enriched") * 100.0, F.count(F.lit(1))),
                            F.lit(0.0)).alias("enriched_pct"),
                 F.count_if(F.col("revenue").isNull()).alias("missing_revenue"),
                 F.count_if(F.col("theaters").isNull()).alias("missing_theaters"),
                 F.count_if(F.col("distributor").isNull()).alias("missing_distributor"))


def enrichment_coverage(w: DataFrame) -> DataFrame:
    """Rows per flag value, labelled from the flag itself."""
    return (w.groupBy("is_enriched").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("label", F.when(F.col("is_enriched") == 1, F.lit("Enriched"))
                        .otherwise(F.lit("Not Enriched"))))
