"""Movie metadata: the request work list, bronze rows from API answers, the
silver merge, and the replay of fetch runs in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee import schemas
from marquee.operators.dedup import dedup_latest
from marquee.operators.responses import (OK, RATE_LIMITED, accept_until_limit,
                                         classify_responses, flatten_metadata, rate_limit_cuts)
from marquee.operators.positions import with_positions
from marquee.operators.setops import pending_keys
from marquee.plans.revenue import stamp_ingestion


def pending_titles(bronze_revenue: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Revenue titles with no landed metadata under exactly the same text."""
    return pending_keys(bronze_revenue, landed, "title")


def requested_pending(responses: DataFrame, pending: DataFrame) -> DataFrame:
    """Answers whose requested title is on the work list."""
    wanted = pending.select(F.col("title").alias("requested_title"))
    return responses.join(wanted, "requested_title", "left_semi")


def metadata_rows(accepted: DataFrame) -> DataFrame:
    """Flatten accepted answers and stamp them with their run's epoch."""
    flat = flatten_metadata(accepted)
    return stamp_ingestion(flat, F.col("run_epoch")).select(*schemas.METADATA.fieldNames())


def bronze_metadata_rows(responses: DataFrame, pending: DataFrame) -> DataFrame:
    """Metadata rows one fetch pass appends: answers for pending titles,
    classified, cut at each run's first rate-limit answer, flattened."""
    classified = classify_responses(requested_pending(responses, pending))
    return metadata_rows(accept_until_limit(classified))


def silver_metadata(bronze_metadata: DataFrame) -> DataFrame:
    """First load of silver metadata: one row per returned title (null titles form one group)."""
    return dedup_latest(bronze_metadata.select(*schemas.METADATA.fieldNames()),
                        schemas.METADATA_KEYS, schemas.METADATA_ORDER)


def backfill_candidates(responses: DataFrame, bronze_revenue: DataFrame,
                        landed: DataFrame) -> DataFrame:
    """Classified answers that a replay could ever keep: the requested title is
    a revenue title and was not already landed."""
    pending = pending_titles(bronze_revenue, landed)
    classified = classify_responses(requested_pending(responses, pending))
    return classified.withColumn("returned_title", F.col("parsed")["Title"])


def backfill_step(candidates: DataFrame, accepted: DataFrame) -> DataFrame:
    """One evaluation of the replay rules given a guess of the accepted answers.

    A run keeps an answer unless an accepted answer of an earlier run already
    returned exactly the requested title; the run is then cut at its first
    kept rate-limit answer.  Returns the (run_epoch, request_seq) accepted.
    """
    first_run = (accepted.where(F.col("returned_title").isNotNull())
                 .groupBy(F.col("returned_title").alias("requested_title"))
                 .agg(F.min("run_epoch").alias("known_since")))
    kept = (candidates.join(first_run, "requested_title", "left")
            .where(F.col("known_since").isNull() | (F.col("known_since") >= F.col("run_epoch")))
            .drop("known_since"))
    return (accept_until_limit(kept)
            .select("run_epoch", "request_seq", "returned_title"))


def replay_fetch_runs(candidates: DataFrame) -> DataFrame:
    """Accepted answers of the in-order replay, found as a fixpoint.

    The decisions of run n depend only on runs before n, so after k rounds
    the first k runs are settled and an unchanged round is the unique answer.
    In practice two or three rounds suffice; each round's result is
    checkpointed so the lineage stays short.
    """
    spark = candidates.sparkSession
    from marquee.session import checkpoint_root
    checkpoint_root(spark)
    candidates = candidates.checkpoint()
    accepted = spark.createDataFrame([], "run_epoch bigint, request_seq bigint, "
                                         "returned_title string")
    while True:
        nxt = backfill_step(candidates, accepted).checkpoint()
        keys = ["run_epoch", "request_seq"]
        changed = (nxt.select(*keys).withColumn("_new", F.lit(1))
                   .join(accepted.select(*keys).withColumn("_old", F.lit(1)), keys, "full_outer")
                   .where(F.col("_new").isNull() | F.col("_old").isNull())
                   .limit(1).count())
        accepted = nxt
        if changed == 0:
            break
    return candidates.join(accepted.select("run_epoch", "request_seq"),
                           ["run_epoch", "request_seq"], "left_semi")


def last_requests(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """When the API last served each title.  From a run's first rate-limit answer on,
    nobody was served."""
    classified = classify_responses(responses).select("run_epoch", "request_seq", "requested_title", "status")
    served = classified.join(rate_limit_cuts(classified), "run_epoch", "left").where(
        F.col("cut_seq").isNull() | (F.col("request_seq") < F.col("cut_seq")))
    times = (served.select(F.col("requested_title").alias("title"), F.col("run_epoch").alias("time"))
             .unionByName(landed.select("title", F.col("_tf_ingestion_time").alias("time"))))
    return times.groupBy("title").agg(F.max("time").alias("last_request"))


def fetch_schedule(bronze_revenue: DataFrame, responses: DataFrame, landed: DataFrame,
                   quota: int = 1000) -> DataFrame:
    """The coming fetch runs: every revenue title, ``quota`` to a run.

    Titles never served come first, then those that wait longest; ties go by title.
    Positions count over the whole queue, which no single task ever sees.
    """
    titles = bronze_revenue.select("title").where(F.col("title").isNotNull()).distinct()
    queue = titles.join(last_requests(responses, landed), "title", "left")
    placed = with_positions(queue, [F.asc_nulls_first("last_request"), F.asc("title")])
    run = F.floor((F.col("position") - 1) / quota) + 1
    return placed.select(run.cast("int").alias("run"), "position", "title", "last_request")


def answered_titles(responses: DataFrame, pending: DataFrame, silver_titles: DataFrame) -> DataFrame:
    """For requested titles without metadata of their own: the title that the API returned
    last instead, and how many different ones it ever returned."""
    flat = flatten_metadata(accept_until_limit(classify_responses(requested_pending(responses, pending))))
    known = silver_titles.select(F.col("title").alias("requested_title"))
    kept = flat.where(F.col("title").isNotNull()).join(known, "requested_title", "left_anti")
    answer = F.struct("run_epoch", "request_seq", "title", "imdb_id")
    return kept.groupBy("requested_title").agg(
        F.max(answer).alias("last"), F.count_distinct("title").alias("returned_titles")).select(
        F.col("requested_title").alias("title"), F.col("last.title").alias("returned_title"), "last.imdb_id",
        "last.run_epoch", "returned_titles")
