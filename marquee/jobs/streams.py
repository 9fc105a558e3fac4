"""Streaming merges over bronze tables that the batch loaders build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.plans import loads
from marquee.plans.model import Medallion
from marquee.session import new_work_dir
from marquee.sources.snapshots import SnapshotTable
from marquee.streaming.silver import DAILY, stream_daily_revenue, stream_upsert


def _bronze(spark: SparkSession, source_dir: str, purpose: str):
    m = Medallion(spark, source_dir)
    wh = loads.Warehouse(new_work_dir(spark, purpose))
    loads.load_bronze_revenue(m.sources.revenue_feed(), wh.bronze_revenue, wh.quarantine)
    return m, wh


def silver_revenue_stream_merge(spark: SparkSession, source_dir: str,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the bronze revenue files into silver (seeded with the legacy table)."""
    m, wh = _bronze(spark, source_dir, "silver-stream")
    table = loads.silver_revenue_table(spark, wh.silver_revenue)
    loads.seed_snapshot(table, m.sources.path("revenue_history"))
    stream_upsert(spark, wh.bronze_revenue, schemas.REVENUE, table, schemas.REVENUE_KEYS,
                  schemas.REVENUE_ORDER, wh.path("_checkpoints", "silver_revenue"),
                  files_per_trigger)
    return table.read()


def silver_metadata_stream_merge(spark: SparkSession, source_dir: str,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Stream the bronze metadata files (landed plus appended) into silver metadata."""
    m = Medallion(spark, source_dir)
    wh = loads.Warehouse(new_work_dir(spark, "silver-metadata-stream"))
    loads.import_landed_metadata(m.metadata_landed, wh.bronze_metadata)
    loads.load_bronze_metadata(m.sources.api_responses(), m.bronze_revenue, wh.bronze_metadata)
    table = loads.silver_metadata_table(spark, wh.silver_metadata)
    stream_upsert(spark, wh.bronze_metadata, schemas.METADATA, table,
                  schemas.METADATA_KEYS, schemas.METADATA_ORDER,
                  wh.path("_checkpoints", "silver_metadata"), files_per_trigger)
    return table.read()


def streaming_daily_revenue(spark: SparkSession, source_dir: str,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Daily revenue kept current while bronze revenue files stream in."""
    m, wh = _bronze(spark, source_dir, "daily-stream")
    silver = loads.silver_revenue_table(spark, wh.silver_revenue)
    loads.seed_snapshot(silver, m.sources.path("revenue_history"))
    daily = SnapshotTable(spark, wh.path("gold", "daily_revenue"), DAILY)
    stream_daily_revenue(spark, wh.bronze_revenue, silver, daily,
                         wh.path("_checkpoints", "daily"), files_per_trigger)
    return daily.read()
