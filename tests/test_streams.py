"""Structured Streaming merges equal their batch versions across restarts."""

from __future__ import annotations

from marquee import schemas
from marquee.plans import loads
from marquee.plans.model import Medallion
from marquee.sources.snapshots import SnapshotTable
from marquee.streaming.bronze import stream_bronze_metadata
from marquee.streaming.silver import DAILY, stream_daily_revenue, stream_upsert

from fixture_tables import REVENUE_FEED, api_rows, write_sources


def table_rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stream_upsert_equals_batch_merge_and_restarts_cleanly(spark, scratch):
    # The second delivery lands only after the stream has run once, and is
    # then merged by a restarted stream from the same checkpoint.
    first = [r for r in REVENUE_FEED if r[6] == 100]
    src1 = write_sources(spark, f"{scratch}/src1", feed=first)
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(Medallion(spark, src1).sources.revenue_feed(), wh.bronze_revenue,
                              wh.quarantine)
    table = loads.silver_revenue_table(spark, wh.silver_revenue)
    checkpoint = f"{scratch}/ckpt"
    stream_upsert(spark, wh.bronze_revenue, schemas.REVENUE, table, schemas.REVENUE_KEYS,
                  schemas.REVENUE_ORDER, checkpoint, max_files_per_trigger=1)
    assert sorted(r.id for r in table.read().collect()) == ["r1", "r2", "r3", "r4"]
    src2 = write_sources(spark, f"{scratch}/src2")
    loads.load_bronze_revenue(Medallion(spark, src2).sources.revenue_feed(), wh.bronze_revenue,
                              wh.quarantine)
    stream_upsert(spark, wh.bronze_revenue, schemas.REVENUE, table, schemas.REVENUE_KEYS,
                  schemas.REVENUE_ORDER, checkpoint, max_files_per_trigger=1)
    versions = len(table.commits())
    stream_upsert(spark, wh.bronze_revenue, schemas.REVENUE, table, schemas.REVENUE_KEYS,
                  schemas.REVENUE_ORDER, checkpoint, max_files_per_trigger=1)
    assert len(table.commits()) == versions
    assert table_rows(table.read()) == table_rows(Medallion(spark, src2).silver_revenue)


def test_streaming_daily_revenue_replaces_revised_days(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(Medallion(spark, src).sources.revenue_feed(), wh.bronze_revenue,
                              wh.quarantine)
    silver = loads.silver_revenue_table(spark, wh.silver_revenue)
    loads.seed_snapshot(silver, f"{src}/revenue_history.parquet")
    daily = SnapshotTable(spark, wh.path("gold", "daily"), DAILY)
    stream_daily_revenue(spark, wh.bronze_revenue, silver, daily, f"{scratch}/ckpt",
                         max_files_per_trigger=1)
    got = {r.date: r.revenue for r in daily.read().collect()}
    assert got == {"2024-01-05": 150, "2024-01-06": 250, "2024-02-05": 400}


def test_streamed_metadata_keeps_the_cut_and_reaches_silver(spark, scratch):
    # One run in three files: answers, the rate limit, and an answer after it.
    answers = api_rows()
    pending = spark.createDataFrame([(a[2],) for a in answers], "title string")
    wh = loads.Warehouse(scratch)
    for part in (answers[:4], answers[4:7], answers[7:]):
        spark.createDataFrame(part, schemas.API_RESPONSES).coalesce(1).write.mode("append").parquet(wh.path("landing"))
        stream_bronze_metadata(spark, wh.path("landing"), pending, wh.bronze_metadata, wh.path("checkpoint"))
    bronze = loads.read_bronze_metadata(spark, wh.bronze_metadata)
    assert sorted(r.title for r in bronze.collect()) == ["Alpha", "Beta", "Delta", "GAMMA"]
    table = loads.silver_metadata_table(spark, wh.silver_metadata)
    loads.merge_silver_metadata(table, bronze)
    assert table.read().count() == 4
    responses = spark.createDataFrame(answers, schemas.API_RESPONSES)
    assert loads.load_bronze_metadata(responses, pending, wh.bronze_metadata) == 0
