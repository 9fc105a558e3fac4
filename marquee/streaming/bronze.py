"""Streaming bronze loads: revenue delivery files and metadata API answers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from marquee import schemas
from marquee.operators.responses import OK, RATE_LIMITED, classify_responses, extract_ratings, \
    FIELD_SOURCES
from marquee.plans import loads, revenue
from marquee.plans.metadata import requested_pending
from marquee.plans.revenue import stamp_ingestion


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _source(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch in the bronze ledger; a replayed batch has the same name."""
    return f"{loads.STREAM}{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def stream_bronze_revenue(spark: SparkSession, landing: str, bronze_path: str,
                          quarantine_path: str, checkpoint: str, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None) -> None:
    """Type, validate, stamp and load every delivery file that has landed.

    Each micro-batch is a source of its own, so a delivery may come in several
    files and batches.  A batch replayed after it entered the ledger is skipped, and
    rows of one that never did count for nothing.  Loaded epochs are also written to the bronze ledger, so batch
    loads see them as done, and what those have loaded is left out here.
    """
    source = _file_stream(spark, landing, schemas.REVENUE_FEED, fmt, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        ledger = loads.Ledger(spark, bronze_path)
        name = _source(checkpoint, batch_id)
        if not ledger.epochs(name).isEmpty():
            return
        by_batch_load = (ledger.entries().where(loads.source_of(F.col("origin")) == loads.FEED)
                         .select(F.col("epoch").alias("delivery_epoch")))
        checked = revenue.with_reason(revenue.type_revenue_rows(batch)).join(
            by_batch_load, "delivery_epoch", "left_anti")
        # Lines are read again from their files rather than kept: a first batch may hold years.
        epochs = checked.groupBy("delivery_epoch").agg(F.count(F.lit(1)).alias("lines")).cache()
        largest, total = epochs.agg(F.max("lines"), F.sum("lines")).first()
        if largest:
            origin = loads.new_origin(name)
            loads.write_bronze_revenue(checked, bronze_path, quarantine_path, origin, largest, total)
            ledger.record(epochs, origin)
        epochs.unpersist()

    (source.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


# Columns handed to the per-run cut: request order, status and the flattened row.
_CUT_INPUT = T.StructType(
    [T.StructField("run_epoch", T.LongType()), T.StructField("request_seq", T.LongType()),
     T.StructField("status", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in schemas.METADATA_FIELDS])
_CUT_OUTPUT = T.StructType([T.StructField("run_epoch", T.LongType())]
                           + [T.StructField(f, T.StringType()) for f in schemas.METADATA_FIELDS])
_CUT_STATE = T.StructType([T.StructField("cut_seq", T.LongType())])


def _cut_function():
    """The per-run cut as a pandas function.

    Built inside a function so it is shipped to the Python workers by value;
    it needs only pandas and the constants captured here.
    """
    ok, limited_status = OK, RATE_LIMITED
    out_cols = _CUT_OUTPUT.fieldNames()

    def cut_run(key, batches, state):
        """Drop a run's answers at or after the first rate-limit answer seen so
        far, in this micro-batch or an earlier one, and remember the cut."""
        import pandas as pd
        rows = pd.concat(list(batches), ignore_index=True)
        cut = state.get[0] if state.exists else None
        limited = rows.loc[rows["status"] == limited_status, "request_seq"]
        if len(limited):
            first = int(limited.min())
            cut = first if cut is None else min(cut, first)
            state.update((cut,))
        keep = rows["status"] == ok
        if cut is not None:
            keep &= rows["request_seq"] < cut
        yield rows.loc[keep, out_cols]

    return cut_run


def stream_bronze_metadata(spark: SparkSession, landing: str, pending: DataFrame,
                           bronze_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Append accepted metadata rows as API answers stream in.

    Answers for pending titles are classified and flattened on the JVM; the
    only Python step is the per-run cut, kept in Spark's checkpointed state so
    it holds across micro-batches and restarts.  Each micro-batch enters the
    ledger of the bronze metadata table once its rows are written, so a replayed batch appends nothing twice and batch loads and
    silver merges see the rows.
    """
    answers = _file_stream(spark, landing, schemas.API_RESPONSES, "parquet",
                           max_files_per_trigger)
    classified = classify_responses(requested_pending(answers, pending))
    parsed = F.col("parsed")
    ratings = extract_ratings(parsed)
    flat = classified.select(
        "run_epoch", "request_seq", "status",
        *[(ratings[f] if f in ratings else parsed[FIELD_SOURCES[f]]).alias(f)
          for f in schemas.METADATA_FIELDS])
    accepted = flat.groupBy("run_epoch").applyInPandasWithState(
        _cut_function(), _CUT_OUTPUT, _CUT_STATE, "append", GroupStateTimeout.NoTimeout)
    rows = stamp_ingestion(accepted, F.col("run_epoch")).select(*schemas.METADATA.fieldNames())

    def load(batch: DataFrame, batch_id: int) -> None:
        ledger, name = loads.Ledger(spark, bronze_path), _source(checkpoint, batch_id)
        if not ledger.epochs(name).isEmpty():
            return
        batch = batch.cache()
        runs = batch.select("_tf_ingestion_time").distinct()
        if runs.limit(1).count():
            origin = loads.new_origin(name)
            loads.append_batches(batch, bronze_path, origin, batch.count())
            ledger.record(runs, origin)
        batch.unpersist()

    (rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
