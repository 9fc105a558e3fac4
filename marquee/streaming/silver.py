"""Streaming silver merges and the streaming daily revenue table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from marquee import schemas
from marquee.operators.dedup import dedup_latest, upsert
from marquee.operators.reports import sum0
from marquee.plans.loads import SEED_TAG, in_delivery_order, upsert_snapshot, with_origin
from marquee.sources.snapshots import SnapshotTable

DAILY = T.StructType([T.StructField("date", T.StringType()),
                      T.StructField("revenue", T.LongType())])


def _source(spark: SparkSession, path: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(with_origin(schema)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _merge(table: SnapshotTable, batch: DataFrame, keys: list[str], order_by: list[str],
           tag: str) -> None:
    head = table.latest()
    if head is not None and head.tag == tag:
        return
    upsert_snapshot(table, batch, keys, order_by, tag=tag)


def stream_upsert(spark: SparkSession, source_path: str, source_schema: T.StructType,
                  table: SnapshotTable, keys: list[str], order_by: list[str], checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Upsert every unread bronze file into a snapshot table, then stop.

    Each micro-batch becomes one snapshot tagged with its batch id.  A batch
    replayed after its snapshot was committed finds its tag and is skipped;
    one replayed before that is merged again, which the total survivor order
    makes harmless.  Files older than rows already merged simply lose where
    they should.
    """
    source = _source(spark, source_path, source_schema, max_files_per_trigger)
    prefix = f"stream-{checkpoint.rstrip('/').rsplit('/', 1)[-1]}-"

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge(table, in_delivery_order(batch, source_path, source_schema), keys, order_by, prefix + str(batch_id))

    (source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def daily_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("date").agg(sum0("revenue").alias("revenue"))


def stream_daily_revenue(spark: SparkSession, bronze_path: str, silver: SnapshotTable,
                         daily: SnapshotTable, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep per-day revenue current as bronze files stream in.

    Each micro-batch is upserted into silver; then only the days it touched
    are re-summed from the new silver (a semi-join on those days) and
    replace their rows in the daily table.  Both tables are snapshots tagged
    with the batch id, so a restart neither loses nor double-counts a batch.
    """
    source = _source(spark, bronze_path, schemas.REVENUE, max_files_per_trigger)
    prefix = f"stream-{checkpoint.rstrip('/').rsplit('/', 1)[-1]}-"
    if not daily.exists():
        head = silver.latest()
        start = silver.read_or_empty()
        if head is not None and head.tag == SEED_TAG:
            start = dedup_latest(start, schemas.REVENUE_KEYS, schemas.REVENUE_ORDER)
        daily.commit(daily_totals(start), tag="initial")

    def update(batch: DataFrame, batch_id: int) -> None:
        tag = prefix + str(batch_id)
        _merge(silver, in_delivery_order(batch, bronze_path, schemas.REVENUE), schemas.REVENUE_KEYS, schemas.REVENUE_ORDER, tag)
        head = daily.latest()
        if head is not None and head.tag == tag:
            return
        days = batch.select("date").distinct()
        fresh = daily_totals(silver.read(silver.slices_of(batch)).join(days, "date", "left_semi"))
        daily.commit(upsert(daily.read(), fresh, ["date"], []), tag=tag)

    (source.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
