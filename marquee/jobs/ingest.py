"""Revenue ingest: typing, validation, bronze loads and exploration checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.operators import quality as Q
from marquee.operators.monitoring import delivery_days
from marquee.plans import loads, revenue
from marquee.plans.model import Medallion
from marquee.session import new_work_dir
from marquee.sources.files import incremental_scan, parquet_scan
from marquee import schemas

# Default mark of the delta scan: 2025-01-01 00:00:00 UTC.
DEFAULT_AFTER = 1735689600


def revenue_rows_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return Medallion(spark, source_dir).typed_revenue


def null_date_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Medallion(spark, source_dir).typed_revenue.where(F.col("date").isNull())


def duplicate_revenue_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = Medallion(spark, source_dir).typed_revenue
    return Q.duplicate_keys(typed, ["delivery_epoch", "id"])


def duplicate_title_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    typed = Medallion(spark, source_dir).typed_revenue
    return Q.duplicate_keys(typed, ["delivery_epoch", "title", "date"])


def _loaded(spark: SparkSession, source_dir: str, purpose: str) -> loads.Warehouse:
    wh = loads.Warehouse(new_work_dir(spark, purpose))
    loads.load_bronze_revenue(Medallion(spark, source_dir).sources.revenue_feed(),
                              wh.bronze_revenue, wh.quarantine)
    return wh


def revenue_ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the deliveries and return what the validation set aside."""
    wh = _loaded(spark, source_dir, "quarantine")
    return loads.read_quarantine(spark, wh.quarantine, wh.bronze_revenue)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    q = Medallion(spark, source_dir).quarantine
    return q.groupBy("delivery_epoch", "reason").agg(F.count(F.lit(1)).alias("rows"))


def bronze_revenue_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivery into a new bronze table and read it back."""
    wh = _loaded(spark, source_dir, "bronze-revenue")
    return loads.read_bronze_revenue(spark, wh.bronze_revenue)


def bronze_delta_scan(spark: SparkSession, source_dir: str,
                      after: int = DEFAULT_AFTER) -> DataFrame:
    """Bronze rows ingested after ``after``; older partitions are never opened."""
    wh = _loaded(spark, source_dir, "bronze-delta")
    bronze = parquet_scan(spark, wh.bronze_revenue, schemas.REVENUE)
    return incremental_scan(bronze, "_tf_ingestion_time", after)


def bronze_batch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.batch_summary(Medallion(spark, source_dir).bronze_revenue)


def late_arriving_rows(spark: SparkSession, source_dir: str, threshold_days: int = 7) -> DataFrame:
    return Q.late_arrivals(Medallion(spark, source_dir).bronze_revenue, threshold_days)


def revenue_revision_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.revision_keys(Medallion(spark, source_dir).bronze_revenue)


def daily_delivery_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each day's deliveries brought, with the days that had none."""
    m = Medallion(spark, source_dir)
    return delivery_days(m.typed_revenue, revenue.with_reason(m.typed_revenue), m.bronze_revenue)
