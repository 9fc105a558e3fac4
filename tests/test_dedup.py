"""Deduplication and upsert laws."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.dedup import dedup_latest, dedup_stats, merge_stats, upsert, upsert_by_union

KEYS, ORDER = schemas.REVENUE_KEYS, schemas.REVENUE_ORDER


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def revenue_rows(spark, rows):
    return spark.createDataFrame(
        [(*r[:7], None) for r in rows], schemas.REVENUE)


def test_golden_batches(spark):
    b1 = revenue_rows(spark, [("r1", "2024-01-05", "Alpha", 100, 10, "North", 100),
                              ("r2", "2024-01-06", "Alpha", 200, 20, "North", 100),
                              ("r3", "2024-01-05", "Beta", 50, None, "-", 100),
                              ("r4", "2024-02-05", "Gamma", None, 5, None, 100)])
    b2 = revenue_rows(spark, [("r5", "2024-01-06", "Alpha", 250, 30, "North", 200),
                              ("r6", "2024-02-05", "Delta", 400, 40, "South", 200)])
    first = upsert(None, b1, KEYS, ORDER)
    second = upsert(first, b2, KEYS, ORDER)
    assert sorted(r.id for r in second.collect()) == ["r1", "r3", "r4", "r5", "r6"]
    stats = merge_stats(first, dedup_latest(b2, KEYS, ORDER), second).first()
    assert (stats.updated, stats.inserted, stats.total) == (1, 1, 5)
    d = dedup_stats(b1.unionByName(b2), KEYS).first()
    assert (d.before, d.after, d.removed) == (6, 5, 1)


def random_rows(seed, n):
    rnd = random.Random(seed)
    titles = ["A", "B", None, "C "]
    out = []
    for i in range(n):
        out.append((rnd.choice(["x", "y", None]), rnd.choice(["2024-01-01", "2024-01-02", None]),
                    rnd.choice(titles), rnd.choice([1, 2, None]), rnd.choice([3, None]),
                    rnd.choice(["N", "-", None]), rnd.choice([1, 2, 3, None])))
    return out


def test_upsert_matches_single_shuffle_form_and_batch_order(spark):
    target = dedup_latest(revenue_rows(spark, random_rows(1, 40)), KEYS, ORDER)
    incoming = revenue_rows(spark, random_rows(2, 60))
    fast = rows_of(upsert(target, incoming, KEYS, ORDER))
    assert fast == rows_of(upsert_by_union(target, incoming, KEYS, ORDER))
    a, b = incoming.where("_tf_ingestion_time <= 2"), incoming.where(
        "_tf_ingestion_time > 2 OR _tf_ingestion_time IS NULL")
    assert fast == rows_of(upsert(upsert(target, a, KEYS, ORDER), b, KEYS, ORDER))
    assert fast == rows_of(upsert(upsert(target, b, KEYS, ORDER), a, KEYS, ORDER))


def test_upsert_is_idempotent_and_keeps_null_keys_once(spark):
    target = dedup_latest(revenue_rows(spark, random_rows(3, 50)), KEYS, ORDER)
    incoming = revenue_rows(spark, random_rows(4, 30))
    once = upsert(target, incoming, KEYS, ORDER)
    assert rows_of(once) == rows_of(upsert(once, incoming, KEYS, ORDER))
    per_key = once.groupBy(*KEYS).count().where("count > 1").count()
    assert per_key == 0


def test_stale_incoming_row_loses(spark):
    target = revenue_rows(spark, [("new", "d", "t", 1, 1, "N", 9)])
    stale = revenue_rows(spark, [("old", "d", "t", 2, 2, "N", 5)])
    assert [r.id for r in upsert(target, stale, KEYS, ORDER).collect()] == ["new"]


def test_null_order_value_always_loses(spark):
    rows = revenue_rows(spark, [("a", "d", "t", 1, 1, "N", None), ("b", "d", "t", 1, 1, "N", 1)])
    assert [r.id for r in dedup_latest(rows, KEYS, ORDER).collect()] == ["b"]
