"""Metadata enrichment: API answers, the request work list and the bronze and
silver metadata tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.functions.text import title_key
from marquee.operators import responses as E
from marquee.operators.history import attribute_history
from marquee.operators.setops import key_coverage
from marquee.plans import loads, metadata
from marquee.plans.model import Medallion
from marquee.session import new_work_dir


def classified_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    answers = Medallion(spark, source_dir).sources.api_responses()
    return E.classify_responses(answers).select("request_seq", "run_epoch", "requested_title",
                                                "status")


def response_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = E.classify_responses(Medallion(spark, source_dir).sources.api_responses())
    ok = classified.where(F.col("status") == E.OK)
    r = E.extract_ratings(F.col("parsed"))
    return ok.select("request_seq", *[r[k].alias(k) for k in
                                      ("imdb_rating", "rotten_tomatoes", "metacritic")])


def accepted_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = E.classify_responses(Medallion(spark, source_dir).sources.api_responses())
    return E.accept_until_limit(classified).select("request_seq", "run_epoch", "requested_title")


def fetch_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetch run: answers by status, accepted answers and the rate-limit cut."""
    classified = E.classify_responses(Medallion(spark, source_dir).sources.api_responses())
    cuts = E.rate_limit_cuts(classified)
    with_cuts = classified.join(cuts, "run_epoch", "left")
    accepted = (F.col("status") == E.OK) & (F.col("cut_seq").isNull()
                                            | (F.col("request_seq") < F.col("cut_seq")))
    return with_cuts.groupBy("run_epoch").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("status") == s).alias(s)
          for s in (E.OK, E.NOT_FOUND, E.ERROR, E.RATE_LIMITED)],
        F.count_if(accepted).alias("accepted"),
        F.min("cut_seq").alias("first_limit_seq"))


def persistent_not_found_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    classified = E.classify_responses(Medallion(spark, source_dir).sources.api_responses())
    g = classified.groupBy("requested_title").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != E.NOT_FOUND).alias("_other"),
        F.min("run_epoch").alias("first_run"), F.max("run_epoch").alias("last_run"))
    return (g.where((F.col("requests") >= 2) & (F.col("_other") == 0))
            .select("requested_title", "requests", "first_run", "last_run"))


def pending_title_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return Medallion(spark, source_dir).pending_titles.orderBy("title")


def title_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Medallion(spark, source_dir)
    return key_coverage(m.bronze_revenue, m.metadata_landed, "title")


def respelled_title_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending titles equal to a landed title once case, outer and repeated inner
    white space and Unicode compatibility forms are ignored.  Both sides are
    made distinct before the normalisation UDF runs, and then equi-joined."""
    m = Medallion(spark, source_dir)
    pending = m.pending_titles.withColumn("_key", title_key("title"))
    landed = (m.metadata_landed.select(F.col("title").alias("matched_title"))
              .where(F.col("matched_title").isNotNull()).distinct()
              .withColumn("_key", title_key("matched_title")))
    return (pending.join(landed, "_key")
            .groupBy("title").agg(F.min("matched_title").alias("matched_title"),
                                  F.count(F.lit(1)).alias("candidates")))


def bronze_metadata_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append metadata for pending titles to a new bronze metadata table and
    return the appended rows.  The work list is the revenue titles bronze
    holds (derived here from the feed) less the titles already landed."""
    m = Medallion(spark, source_dir)
    wh = loads.Warehouse(new_work_dir(spark, "bronze-metadata"))
    loads.load_bronze_metadata(m.sources.api_responses(), m.bronze_revenue, wh.bronze_metadata,
                               landed=m.metadata_landed)
    return loads.read_bronze_metadata(spark, wh.bronze_metadata, source=loads.API)


def silver_metadata_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze metadata (landed plus appended) merged into a new silver snapshot."""
    m = Medallion(spark, source_dir)
    wh = loads.Warehouse(new_work_dir(spark, "silver-metadata"))
    loads.load_bronze_metadata(m.sources.api_responses(), m.bronze_revenue, wh.bronze_metadata,
                               landed=m.metadata_landed)
    table = loads.silver_metadata_table(spark, wh.silver_metadata)
    bronze = m.metadata_landed.unionByName(loads.read_bronze_metadata(spark, wh.bronze_metadata))
    loads.merge_silver_metadata(table, bronze)
    return table.read()


def metadata_backfill_rounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every fetch run in order against a growing set of known titles,
    append each run's rows as its own bronze batch, and return them."""
    m = Medallion(spark, source_dir)
    candidates = metadata.backfill_candidates(m.sources.api_responses(), m.bronze_revenue,
                                              m.metadata_landed)
    rows = metadata.metadata_rows(metadata.replay_fetch_runs(candidates))
    path = new_work_dir(spark, "backfill") + "/bronze_metadata"
    loads.append_runs(rows, m.sources.api_responses().select("run_epoch"), path)
    return loads.read_bronze_metadata(spark, path, source=loads.API)


def movie_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return attribute_history(Medallion(spark, source_dir).bronze_metadata)


def metadata_json_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append silver metadata to a JSON Lines folder and read it back with its schema."""
    from marquee import schemas
    from marquee.sources.files import append_json, json_scan
    folder = new_work_dir(spark, "metadata-json") + "/export"
    append_json(Medallion(spark, source_dir).silver_metadata, folder)
    return json_scan(spark, folder, schemas.METADATA)


def metadata_fetch_schedule(spark: SparkSession, source_dir: str, quota: int = 1000) -> DataFrame:
    """Which title each of the coming fetch runs asks for, within the API's daily quota."""
    m = Medallion(spark, source_dir)
    return metadata.fetch_schedule(m.bronze_revenue, m.sources.api_responses(), m.metadata_landed, quota)


def answered_title_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles without metadata, with the differently spelled title that the API returned."""
    m = Medallion(spark, source_dir)
    return metadata.answered_titles(m.sources.api_responses(), m.pending_titles, m.silver_metadata)
