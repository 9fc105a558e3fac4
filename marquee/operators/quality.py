"""Data-quality and exploration checks on the revenue tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from marquee.functions.calendar import epoch_to_date


def table_counts(fact: DataFrame, movies: DataFrame, distributors: DataFrame) -> DataFrame:
    """One row with the row counts of the three gold tables."""
    tagged = reduce(DataFrame.unionByName, [
        fact.select(F.lit("fact").alias("t")), movies.select(F.lit("movie").alias("t")),
        distributors.select(F.lit("distributor").alias("t"))])
    return tagged.agg(F.count_if(F.col("t") == "fact").alias("fact_rows"),
                      F.count_if(F.col("t") == "movie").alias("movie_rows"),
                      F.count_if(F.col("t") == "distributor").alias("distributor_rows"))


def join_audit(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of a left join classed as both, left_only, right_only (always 0) and total."""
    marked = fact.select(key).join(dim.select(key).distinct().withColumn("_hit", F.lit(1)),
                                   key, "left")
    counts = marked.agg(F.count_if(F.col("_hit").isNotNull()).alias("both"),
                        F.count_if(F.col("_hit").isNull()).alias("left_only"),
                        F.lit(0).cast("bigint").alias("right_only"))
    counts = counts.withColumn("total", F.col("both") + F.col("left_only") + F.col("right_only"))
    return counts.unpivot([], ["both", "left_only", "right_only", "total"], "match", "rows")


def orphan_rows(fact: DataFrame, dim: DataFrame, key: str, n: int = 5,
                order_by: str = "_sk_revenue_id") -> DataFrame:
    """The first n fact rows (by ``order_by``) whose key has no dimension row."""
    return fact.join(dim.select(key), key, "left_anti").orderBy(order_by).limit(n) \
               .select(*fact.columns)


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Non-null key values seen more than once, with their count."""
    return (df.na.drop(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))


def late_arrivals(bronze: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Revenue days whose first delivery came more than ``threshold_days`` after the day."""
    first = bronze.groupBy("date", "title").agg(F.min("_tf_ingestion_time").alias("first_epoch"))
    late = first.withColumn("days_late",
                            F.datediff(epoch_to_date("first_epoch"), F.to_date("date")))
    return late.where(F.col("days_late") > threshold_days)


def revision_keys(bronze: DataFrame) -> DataFrame:
    """Revenue days whose figures changed between deliveries.

    Two-level aggregation: first one row per distinct figure triple (nulls
    equal), then per day.  Both levels combine map-side, so a hot day is
    reduced before it is shuffled.
    """
    versions = (bronze.groupBy("date", "title", "revenue", "theaters", "distributor")
                .agg(F.min("_tf_ingestion_time").alias("lo"), F.max("_tf_ingestion_time").alias("hi")))
    return (versions.groupBy("date", "title")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("lo").alias("first_epoch"),
                 F.max("hi").alias("last_epoch"))
            .where(F.col("versions") >= 2))


def title_day_coverage(silver: DataFrame) -> DataFrame:
    """Per title: first and last day, days with rows, days spanned, and their ratio."""
    g = silver.groupBy("title").agg(F.min("date").alias("first_date"),
                                     F.max("date").alias("last_date"),
                                     F.count_distinct("date").alias("days_present"))
    spanned = F.datediff(F.to_date("last_date"), F.to_date("first_date")) + 1
    return (g.withColumn("days_spanned", spanned.cast("int"))
            .withColumn("coverage", F.col("days_present") / F.col("days_spanned"))
            .select("title", "first_date", "last_date", "days_present", "days_spanned",
                    "coverage"))


def multi_distributor_titles(silver: DataFrame) -> DataFrame:
    """Titles carried by two or more distributors, with the first and last one seen."""
    rows = silver.where(F.col("distributor").isNotNull())
    g = rows.groupBy("title").agg(F.count_distinct("distributor").alias("distributors"),
                                  F.min_by("distributor", "date").alias("first_distributor"),
                                  F.max_by("distributor", "date").alias("last_distributor"))
    return g.where(F.col("distributors") >= 2)


def batch_summary(bronze: DataFrame) -> DataFrame:
    """Per ingestion batch: rows, distinct (date, title) keys, day range, null revenue."""
    per_key = (bronze.groupBy("_tf_ingestion_time", "date", "title")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("revenue").isNull()).alias("null_n")))
    return (per_key.groupBy("_tf_ingestion_time")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("keys"),
                 F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                 F.sum("null_n").cast("bigint").alias("null_revenue")))
