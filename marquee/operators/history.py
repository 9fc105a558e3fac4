"""Attribute history: validity intervals of a movie's fetched attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from marquee import schemas
from marquee.operators.dedup import dedup_latest

ATTRIBUTES = schemas.METADATA_FIELDS[1:]


def attribute_history(bronze_metadata: DataFrame, key: str = "title",
                      time: str = "_tf_ingestion_time") -> DataFrame:
    """One row per version of a title's attributes (type-2 history).

    Per title and fetch time the silver survivor is kept; a version starts at
    the first fetch and at every fetch whose attributes differ from the
    previous one (null equal to null).  valid_to is the next version's start;
    the open version is the current one and matches the silver row.
    """
    rows = bronze_metadata.where(F.col(key).isNotNull())
    per_fetch = dedup_latest(rows, [key, time], schemas.METADATA_ORDER)
    w = Window.partitionBy(key).orderBy(time)
    same = reduce(lambda a, b: a & b,
                  [F.col(a).eqNullSafe(F.lag(a).over(w)) for a in ATTRIBUTES])
    starts = (per_fetch.withColumns({"_first": F.row_number().over(w) == 1, "_same": same})
              .where(F.col("_first") | ~F.col("_same")))
    v = Window.partitionBy(key).orderBy(time)
    return (starts.withColumn("valid_to", F.lead(time).over(v))
            .select(key, F.col(time).alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), *ATTRIBUTES))


def first_reported(bronze: DataFrame) -> DataFrame:
    """The earliest delivered row of every (date, title), with the latest revenue.

    Ties go to the greater id, revenue, theaters and distributor; nulls lose.
    Both are maxima, so a movie-day's deliveries combine before the shuffle.
    """
    rest = ["id", "revenue", "theaters", "distributor"]
    time = F.col("_tf_ingestion_time")
    return (bronze.groupBy("date", "title")
            .agg(F.max(F.struct((-time).alias("before"), *rest, "_tf_ingestion_date")).alias("first"),
                 F.max(F.struct(time.alias("at"), *rest)).alias("last"))
            .select("first.id", "date", "title", "first.revenue", "first.theaters", "first.distributor",
                    (-F.col("first.before")).alias("_tf_ingestion_time"), "first._tf_ingestion_date",
                    F.col("last.revenue").alias("latest_revenue")))
