"""Silver revenue and metadata: merges, statistics, replays and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee import schemas
from marquee.operators import dedup
from marquee.operators import quality as Q
from marquee.operators.history import first_reported
from marquee.operators.monitoring import box_office_coverage, weekly_runs
from marquee.plans import loads, revenue
from marquee.plans.model import Medallion
from marquee.plans.retention import expired_versions
from marquee.session import new_work_dir
from marquee.sources.files import (append_csv, append_json, json_scan, parquet_scan,
                                   typed_csv_scan)


def _merged_revenue(spark: SparkSession, source_dir: str, purpose: str):
    m = Medallion(spark, source_dir)
    wh = loads.Warehouse(new_work_dir(spark, purpose))
    loads.load_bronze_revenue(m.sources.revenue_feed(), wh.bronze_revenue, wh.quarantine)
    table = loads.silver_revenue_table(spark, wh.silver_revenue)
    loads.seed_snapshot(table, m.sources.path("revenue_history"))
    loads.merge_new_batches(table, wh.bronze_revenue, after=loads.seed_mark(table))
    return m, wh, table


def silver_revenue_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze, then upsert the rows above the legacy snapshot's mark into a
    new silver snapshot, and read it back."""
    return _merged_revenue(spark, source_dir, "silver-revenue")[2].read()


def revenue_high_water_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    table = _merged_revenue(spark, source_dir, "mark")[2]
    return table.read().agg(F.coalesce(F.max("_tf_ingestion_time"), F.lit(0))
                            .cast("bigint").alias("mark"))


def revenue_dedup_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup.dedup_stats(Medallion(spark, source_dir).revenue_delta, schemas.REVENUE_KEYS)


def revenue_merge_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    incoming = revenue.dedup_revenue(m.revenue_delta)
    return dedup.merge_stats(m.revenue_history, incoming, m.silver_revenue)


def silver_revenue_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the merged silver table that are new or differ from the legacy rows."""
    m = Medallion(spark, source_dir)
    cols = schemas.REVENUE.fieldNames()
    old = m.revenue_history.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    new = m.silver_revenue
    on = [new[k].eqNullSafe(old[f"_old_{k}"]) for k in schemas.REVENUE_KEYS]
    joined = new.join(old, on, "left")
    same = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_old_date").isNull() & F.col("_old_title").isNull(), F.lit("insert"))
               .when(~same, F.lit("update")))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select("change", *cols))


def title_day_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.title_day_coverage(Medallion(spark, source_dir).silver_revenue)


def multi_distributor_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.multi_distributor_titles(Medallion(spark, source_dir).silver_revenue)


def revenue_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append silver revenue to a headed CSV folder and read it back."""
    folder = new_work_dir(spark, "revenue-csv") + "/export"
    append_csv(Medallion(spark, source_dir).silver_revenue, folder)
    return typed_csv_scan(spark, folder, schemas.REVENUE)


def batchwise_silver_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver by merging bronze one delivery at a time, in epoch order."""
    m = Medallion(spark, source_dir)
    wh = loads.Warehouse(new_work_dir(spark, "replay"))
    loads.load_bronze_revenue(m.sources.revenue_feed(), wh.bronze_revenue, wh.quarantine)
    table = loads.silver_revenue_table(spark, wh.silver_revenue)
    loads.seed_snapshot(table, m.sources.path("revenue_history"))
    loads.replay_batches(table, loads.read_bronze_revenue(spark, wh.bronze_revenue))
    return table.read()


def first_reported_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each movie-day as first delivered, next to its latest revenue."""
    return first_reported(Medallion(spark, source_dir).bronze_revenue)


def movie_weekly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each movie's revenue week by week from its opening."""
    return weekly_runs(Medallion(spark, source_dir).silver_revenue)


def box_office_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each movie's box-office total the daily revenue covers."""
    m = Medallion(spark, source_dir)
    return box_office_coverage(m.movies, m.silver_revenue)


def silver_snapshot_retention(spark: SparkSession, source_dir: str, retention_days: int = 30,
                              now: int | None = None) -> DataFrame:
    """Silver versions older than the retention window, for an operator to remove."""
    m = Medallion(spark, source_dir)
    return expired_versions(m.revenue_history, m.bronze_revenue, retention_days, now)


def revenue_partition_rewrite(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """Merge one day's deliveries into silver revenue, and show which months that rewrote.

    All earlier deliveries are merged before.  ``day`` is a UTC date, by default that of the
    newest delivery."""
    m = Medallion(spark, source_dir)
    table = loads.silver_revenue_table(spark, new_work_dir(spark, "month-rewrite"))
    loads.seed_snapshot(table, m.sources.path("revenue_history"))
    day = day or m.revenue_delta.agg(F.max("_tf_ingestion_date")).first()[0] or ""
    keys = schemas.REVENUE_KEYS, schemas.REVENUE_ORDER
    earlier = m.revenue_delta.where(F.col("_tf_ingestion_date") < day)
    loads.upsert_snapshot(table, dedup.deal_by_key(earlier, schemas.REVENUE_KEYS, dedup.MOST_PARTS), *keys)
    before = table.latest().slices
    loads.upsert_snapshot(table, m.revenue_delta.where(F.col("_tf_ingestion_date") == day), *keys)
    rewritten = [month for month, folder in table.latest().slices.items() if before.get(month) != folder]
    month = F.substring("date", 1, 7)
    return table.read().withColumns({"month": month, "rewritten": F.coalesce(month.isin(rewritten), F.lit(False))})
