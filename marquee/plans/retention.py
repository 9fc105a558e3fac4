"""Which old versions of silver revenue an operator may remove."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from marquee import schemas
from marquee.functions.calendar import epoch_to_date_text
from marquee.plans.revenue import revenue_delta, revenue_mark

DAY = 86_400


def expired_versions(history: DataFrame, bronze: DataFrame, retention_days: int = 30,
                     now: int | None = None) -> DataFrame:
    """Versions older than the window, with the rows each held; nothing is removed.

    Version 0 is ``history``, and each later bronze batch made one more.  A merge never
    deletes a key, so a version's rows are the keys that had arrived by then: the first
    arrival of each key is enough, and no version is read.  The newest version is never
    listed.  ``now`` is the newest version's epoch unless given.
    """
    keys = schemas.REVENUE_KEYS
    delta = revenue_delta(bronze, revenue_mark(history))
    arrivals = (history.select(*keys, F.lit(None).cast("bigint").alias("epoch"))
                .unionByName(delta.select(*keys, F.col("_tf_ingestion_time").alias("epoch"))))
    # Keys of the history have a null epoch; they count from version 0 on.
    first = arrivals.groupBy(*keys).agg(F.when(F.count_if(F.col("epoch").isNull()) == 0, F.min("epoch")).alias("epoch"))
    new_keys = first.groupBy("epoch").agg(F.count(F.lit(1)).alias("new"))
    start = (history.agg(F.count(F.lit(1)).alias("held"), F.max("_tf_ingestion_time").alias("snapshot_epoch"))
             .where("held > 0").select(F.lit(0).cast("bigint").alias("version"), "snapshot_epoch", F.col("held").alias("rows")))

    # From here on there is one row for each delivery.
    batches = delta.select(F.col("_tf_ingestion_time").alias("epoch")).distinct()
    order = Window.orderBy(F.asc_nulls_first("epoch"))
    counted = (batches.withColumn("batch", F.lit(1)).join(new_keys, "epoch", "full")
               .select("epoch", F.sum(F.coalesce("batch", F.lit(0))).over(order).alias("version"),
                       F.sum(F.coalesce("new", F.lit(0))).over(order).alias("rows")))
    versions = start.unionByName(counted.where("epoch is not null").select(
        "version", F.col("epoch").alias("snapshot_epoch"), "rows"))
    newest = versions.agg(F.max(F.struct("version", "snapshot_epoch")).alias("last")).select("last.*")
    limit = F.lit(now).cast("bigint") if now is not None else newest.select("snapshot_epoch").scalar()
    return versions.where((F.col("snapshot_epoch") < limit - retention_days * DAY)
                          & (F.col("version") < newest.select("version").scalar())).select(
        "version", "snapshot_epoch", epoch_to_date_text("snapshot_epoch").alias("snapshot_date"), "rows")
