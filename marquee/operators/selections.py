"""Saved dashboard selections evaluated together in one job.

Each selection is a filter on W.  W is first summed into cells, which hold all
rows that no selection can tell apart by date.  Cells and selections then meet
on equal keys:

- The start and end dates of all selections cut the calendar into spans, and a
  dated selection covers whole spans.
- A cell is listed under its own span and distributor and under "any", so that
  a selection without one of these filters finds it there.
- Genre patterns are tried once on each cell, not on each row and selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.functions.genres import genre_matches
from marquee.operators.reports import sum0

ANY_DISTRIBUTOR = "All"
MEASURES = ["records", "revenue", "theaters", "theaters_known"]


def _day(column: str) -> Column:
    return F.try_to_date(column, "yyyy-MM-dd")


def _dated(selections: DataFrame) -> DataFrame:
    """Selections with a date filter that can keep a row."""
    return (selections.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
            .withColumns({"first": _day("start_date"), "last": _day("end_date")})
            .where(F.col("first") <= F.col("last")))


def calendar_cuts(selections: DataFrame) -> Column:
    """The days on which the set of covering selections may change, as one array.  Its size
    follows from the number of selections, however long their ranges are."""
    ends = F.array("first", F.date_add("last", 1))
    return _dated(selections).select(F.explode(ends).alias("cut")).agg(F.collect_set("cut")).scalar()


def selection_keys(selections: DataFrame) -> DataFrame:
    """One row per selection and span it covers, a span being named by its first day.  A null
    ``span_key`` or ``distributor_key`` stands for any."""
    inside = F.filter("cuts", lambda cut: cut.between(F.col("first"), F.col("last")))
    covered = (_dated(selections).withColumn("cuts", calendar_cuts(selections))
               .withColumn("span_key", F.explode(inside)))
    undated = (selections.where(F.col("start_date").isNull() | F.col("end_date").isNull())
               .withColumn("span_key", F.lit(None).cast("date")))
    named = F.when(F.col("distributor") != ANY_DISTRIBUTOR, F.col("distributor"))
    return covered.select(*undated.columns).unionByName(undated).select(
        "selection_id", "span_key", named.alias("distributor_key"),
        F.coalesce("enriched_only", F.lit(True)).alias("enriched_only"), "genre_pattern")


def selected_cells(w: DataFrame, selections: DataFrame, keep: list[str]) -> DataFrame:
    """Sums of W per selection and ``keep`` columns, in cells that the selection keeps."""
    span = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("date")))
    by = list(dict.fromkeys(["span", "distributor", "genre", "is_enriched", *keep]))
    cells = w.withColumn("cuts", calendar_cuts(selections)).withColumn("span", span).groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"), F.sum("revenue").alias("revenue"),
        F.sum("theaters").alias("theaters"), F.count("theaters").alias("theaters_known"))

    patterns = selections.agg(F.collect_set("genre_pattern")).scalar()
    listed = (cells.withColumn("patterns", patterns)
              .withColumn("patterns", F.filter("patterns", lambda p: genre_matches("genre", p))))
    for column in ("span", "distributor"):
        own_and_any = F.array_distinct(F.array(F.col(column), F.lit(None)))
        listed = listed.withColumn(f"{column}_key", F.explode(own_and_any))

    wanted = selection_keys(selections)
    same = (listed["span_key"].eqNullSafe(wanted["span_key"])
            & listed["distributor_key"].eqNullSafe(wanted["distributor_key"]))
    kept = ((~F.col("enriched_only") | (F.col("is_enriched") == 1))
            & (F.col("genre_pattern").isNull() | F.array_contains("patterns", F.col("genre_pattern"))))
    return (listed.join(wanted, same).where(kept).groupBy("selection_id", *keep)
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def kpis_per_selection(w: DataFrame, selections: DataFrame) -> DataFrame:
    """The headline figures of every selection, including selections that keep no row."""
    movies = selected_cells(w, selections, ["_sk_movie", "imdb_rating", "is_enriched"])
    rated = F.when(F.col("imdb_rating").isNotNull(), F.col("records"))
    figures = movies.groupBy("selection_id").agg(
        F.sum("records").alias("records"), sum0("revenue").alias("total_revenue"),
        F.count_distinct("_sk_movie").alias("unique_movies"),
        F.try_divide(F.sum("theaters"), F.sum("theaters_known")).alias("avg_theaters"),
        F.try_divide(F.sum(F.col("imdb_rating") * F.col("records")), F.sum(rated)).alias("avg_rating"),
        (F.sum(F.col("is_enriched") * F.col("records")) * 100.0 / F.sum("records")).alias("enrichment_rate"))
    out = selections.select("selection_id").join(figures, "selection_id", "left")
    return out.select("selection_id",
                      F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      F.coalesce("total_revenue", F.lit(0)).cast("bigint").alias("total_revenue"),
                      F.coalesce("unique_movies", F.lit(0)).cast("bigint").alias("unique_movies"),
                      "avg_theaters", "avg_rating",
                      F.coalesce("enrichment_rate", F.lit(0.0)).alias("enrichment_rate"))


def top_distributors_per_selection(w: DataFrame, selections: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distributors with the most revenue under each selection."""
    sums = selected_cells(w.where(F.col("distributor").isNotNull()), selections, ["distributor"])
    rank = Window.partitionBy("selection_id").orderBy(F.col("revenue").desc(),
                                                      F.col("distributor").asc())
    return (sums.withColumn("revenue", F.coalesce("revenue", F.lit(0)))
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("selection_id", F.col("rank").cast("int"), "distributor", "revenue"))
