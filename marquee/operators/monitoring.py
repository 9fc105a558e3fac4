"""Monitoring of the daily revenue feed and of each movie's run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee import schemas
from marquee.functions.calendar import epoch_to_date, epoch_to_date_text
from marquee.operators.dedup import dedup_latest
from marquee.operators.reports import sum0

FIGURES = ["revenue", "theaters", "distributor"]


def delivery_days(typed: DataFrame, checked: DataFrame, bronze: DataFrame) -> DataFrame:
    """One row per calendar day from the first delivery to the last, also for days
    without one: deliveries, valid and rejected rows, and how many movie-days it brought that
    were new, revised or unchanged.

    A movie-day counts once per delivery day, with the figures of the row that a merge
    would take.  It is compared with the latest earlier day that has it, so a key needs only
    its own few deliveries and no day is read twice.  Rows move once, by key, for both steps.
    """
    lines = checked.groupBy(epoch_to_date_text("delivery_epoch").alias("day")).agg(
        F.count_distinct("delivery_epoch").alias("deliveries"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"))

    by_key = bronze.drop("_tf_ingestion_date").repartition(*schemas.REVENUE_KEYS)
    daily = dedup_latest(by_key.withColumn("day", epoch_to_date_text("_tf_ingestion_time")),
                         ["day", *schemas.REVENUE_KEYS], schemas.REVENUE_ORDER)
    figures = F.struct(*FIGURES)
    earlier = F.lag(figures).over(Window.partitionBy(*schemas.REVENUE_KEYS).orderBy("day"))
    compared = daily.select("day", figures.alias("now"), earlier.alias("before"))
    kinds = compared.groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("new_keys"),
        F.count_if(F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).alias("revised_keys"),
        F.count_if(F.col("now").eqNullSafe(F.col("before"))).alias("unchanged_keys"))

    span = typed.agg(F.min("delivery_epoch").alias("first"), F.max("delivery_epoch").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence(epoch_to_date("first"), epoch_to_date("last"))).alias("day")).select(
        F.col("day").cast("string"))
    counts = ["deliveries", "valid_rows", "rejected_rows", "new_keys", "revised_keys", "unchanged_keys"]
    return (calendar.join(lines, "day", "left").join(kinds, "day", "left")
            .select("day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def weekly_runs(silver: DataFrame) -> DataFrame:
    """Each movie's revenue in the weeks since its own first day, with the change of the
    revenue per reported day against the week directly before.

    Weeks are summed before the window, so it sees one row per movie and week.
    """
    days = silver.where(F.col("title").isNotNull() & F.col("date").isNotNull()).select(
        "title", "revenue", F.to_date("date").alias("date"))
    # The first day is joined instead of found by a window: sums combine before the shuffle.
    opening = days.groupBy("title").agg(F.min("date").alias("opening"))
    week = (F.floor(F.datediff("date", "opening") / 7) + 1).cast("int")
    weeks = (days.join(opening, "title").groupBy("title", "opening", week.alias("run_week"))
             .agg(sum0("revenue").alias("revenue"), F.count("revenue").alias("days_reported"))
             .withColumn("revenue_per_day", F.try_divide("revenue", "days_reported")))
    order = Window.partitionBy("title").orderBy("run_week")
    before = F.when(F.lag("run_week").over(order) == F.col("run_week") - 1, F.lag("revenue_per_day").over(order))
    return weeks.withColumn("_before", before).select(
        "title", "run_week",
        F.date_add("opening", (F.col("run_week") - 1) * 7).cast("string").alias("week_start"),
        "revenue", "days_reported", "revenue_per_day",
        F.when(F.col("_before") > 0, F.col("revenue_per_day") / F.col("_before") - 1).alias("change"))


def box_office_coverage(movies: DataFrame, silver: DataFrame) -> DataFrame:
    """Summed daily revenue next to the box-office total of the movie's metadata.  Movies
    whose total isn't a dollar sign and a whole number are left out."""
    total = F.regexp_replace(F.regexp_extract("box_office", r"^\$(\d+|\d{1,3}(,\d{3})+)\z", 1), ",", "").try_cast("bigint")
    known = movies.select("title", total.alias("box_office")).where(F.col("box_office").isNotNull())
    sums = silver.groupBy("title").agg(sum0("revenue").alias("revenue"), F.count("revenue").alias("days_reported"))
    return known.join(sums, "title").select("title", "revenue", "days_reported", "box_office",
                                            F.try_divide("revenue", "box_office").alias("covered"))
