"""Revenue: typed deliveries, ingest validation, bronze rows and the silver merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee import schemas
from marquee.functions.calendar import epoch_to_date_text, iso_date
from marquee.functions.text import integer_text, null_tokens
from marquee.operators.dedup import MOST_PARTS, deal_by_key, dedup_latest, upsert_by_union

MISSING_ID, BAD_DATE, MISSING_TITLE = "missing_id", "bad_date", "missing_title"


def type_revenue_rows(feed: DataFrame) -> DataFrame:
    """Typed delivery lines: missing-value tokens become null, revenue and
    theaters become bigint where the text is a plain integer.  Other text is
    kept byte for byte."""
    return feed.select(
        null_tokens("id").alias("id"), null_tokens("date").alias("date"),
        null_tokens("title").alias("title"),
        integer_text(null_tokens("revenue")).alias("revenue"),
        integer_text(null_tokens("theaters")).alias("theaters"),
        null_tokens("distributor").alias("distributor"),
        F.col("delivery_epoch").cast("bigint").alias("delivery_epoch"))


def rejection_reason(df: DataFrame) -> Column:
    """First failing ingest check: missing id, bad date, missing title; else null."""
    return (F.when(F.col("id").isNull(), F.lit(MISSING_ID))
             .when(iso_date("date").isNull(), F.lit(BAD_DATE))
             .when(F.col("title").isNull(), F.lit(MISSING_TITLE)))


def with_reason(typed: DataFrame) -> DataFrame:
    return typed.withColumn("reason", rejection_reason(typed))


def quarantined_rows(typed: DataFrame) -> DataFrame:
    """Typed rows that fail validation, with the reason."""
    return with_reason(typed).where(F.col("reason").isNotNull())


def valid_rows(typed: DataFrame) -> DataFrame:
    return with_reason(typed).where(F.col("reason").isNull()).drop("reason")


def stamp_ingestion(df: DataFrame, epoch: Column) -> DataFrame:
    """Add the batch's ingestion second and its UTC date."""
    return df.withColumns({"_tf_ingestion_time": epoch.cast("bigint"),
                           "_tf_ingestion_date": epoch_to_date_text(epoch)})


def bronze_revenue_rows(feed: DataFrame) -> DataFrame:
    """Rows the bronze table holds once every delivery is loaded: each valid
    line stamped with its delivery's epoch.  Bronze never deduplicates."""
    stamped = stamp_ingestion(valid_rows(type_revenue_rows(feed)), F.col("delivery_epoch"))
    return stamped.select(*schemas.REVENUE.fieldNames())


def revenue_mark(silver: DataFrame) -> Column:
    """The newest committed ingestion time as a scalar subquery (0 when empty)."""
    return silver.agg(F.coalesce(F.max("_tf_ingestion_time"), F.lit(0)).cast("bigint")).scalar()


def revenue_delta(bronze: DataFrame, mark: int | Column) -> DataFrame:
    """Bronze rows ingested strictly after the mark."""
    m = mark if isinstance(mark, Column) else F.lit(mark).cast("bigint")
    return bronze.where(F.col("_tf_ingestion_time") > m)


# Bytes of compressed input for one part of the ranking.
PART_BYTES = 2 << 20


def rank_revenue(target: DataFrame, delta: DataFrame, size: int = 0) -> DataFrame:
    """Rank target and delta rows together per key.

    The right plan when the delta is as large as the target (a rebuild from
    raw deliveries); it also tolerates repeated keys in the target.  Both sides are dealt into
    small parts first, as either may come in large files.  ``size`` is that of their files in bytes.
    """
    parts = min(MOST_PARTS, max(target.sparkSession.sparkContext.defaultParallelism, size // PART_BYTES))
    target, delta = (deal_by_key(side.select(*schemas.REVENUE.fieldNames()), schemas.REVENUE_KEYS, parts)
                     for side in (target, delta))
    return upsert_by_union(target, delta,
                           schemas.REVENUE_KEYS, schemas.REVENUE_ORDER)


def dedup_revenue(df: DataFrame) -> DataFrame:
    return dedup_latest(df, schemas.REVENUE_KEYS, schemas.REVENUE_ORDER)
