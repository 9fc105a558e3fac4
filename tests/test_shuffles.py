"""How often the largest tables are read and moved."""

from __future__ import annotations

import re
from pathlib import Path

from marquee import schemas
from marquee.operators import reports as R
from marquee.operators.monitoring import delivery_days
from marquee.plans import loads, revenue


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delivery_lines_move_once_by_movie_day(spark):
    typed = revenue.type_revenue_rows(spark.createDataFrame([], schemas.REVENUE_FEED))
    bronze = spark.createDataFrame([("r1", "2024-01-05", "Alpha", 1, 1, "-", 100, "1970-01-01")], schemas.REVENUE)
    days = delivery_days(typed, revenue.with_reason(typed), bronze)
    assert len(re.findall(r"hashpartitioning\([^)]*title", plan(days))) == 1


def test_ranking_deals_delivery_lines_before_it_sorts_them(spark):
    rows = spark.createDataFrame([("r1", "2024-01-05", "Alpha", 1, 1, "-", 100, "1970-01-01")], schemas.REVENUE)
    assert "REBALANCE_PARTITIONS_BY_COL" in plan(revenue.rank_revenue(rows, rows))


def test_ranking_deals_both_sides_before_it_sorts_them(spark):
    rows = [spark.createDataFrame([("r1", "2024-01-05", title, 1, 1, "-", 100, "1970-01-01")], schemas.REVENUE) for title in "AB"]
    assert plan(revenue.rank_revenue(*rows)).split("+- == Initial Plan ==")[-1].count("REBALANCE_PARTITIONS_BY_COL") == 2


def test_both_movie_boards_come_from_one_scan(spark):
    w = spark.createDataFrame(
        [("Alpha", "a", 1, 5_000_000, 10, 7.5, "D", "2024-01-05", "Drama", 2024),
         ("Alpha", "a", 1, 1_000_000, 20, 7.5, None, "2024-01-04", "Drama", 2024),
         ("Beta", "b", 0, 9_000_000, None, None, "E", "2024-01-05", None, 2024)],
        "title string, _sk_movie string, is_enriched int, revenue bigint, theaters bigint, imdb_rating double, "
        "distributor string, date string, genre string, year int")
    tables = R.top_movie_tables(w)
    assert plan(tables).count("Scan ExistingRDD") == 1
    assert sorted(map(tuple, tables.collect())) == [
        ("rating", 1, "Alpha", "$6.00M", None, 7.5, None, "Drama", 2024),
        ("revenue", 1, "Beta", "$9.00M", "N/A", None, "E", None, None),
        ("revenue", 2, "Alpha", "$6.00M", "15", 7.5, "D", None, None)]


def bronze_rows(spark, epochs):
    """Made-up bronze rows, one for each second."""
    return spark.createDataFrame([(f"r{e}", "2024-01-05", "Alpha", 1, 1, "-", e, "1970-01-01") for e in epochs], schemas.REVENUE)


def test_ranking_moves_each_side_once(spark):
    first = plan(revenue.rank_revenue(bronze_rows(spark, [1]), bronze_rows(spark, [2]))).split("+- == Initial Plan ==")[-1]
    assert first.count("Exchange") == 2


def test_large_loads_are_written_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "PART_ROWS", 1)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    loads.append_batches(bronze_rows(spark, range(100)), str(tmp_path / "bronze"), "feed~1", 1, 100)
    parts = {re.match(r"part-(\d+)", file.name)[1] for file in Path(tmp_path).rglob("part-*.parquet")}
    assert len(parts) > tasks


def test_backfills_shuffle_into_many_parts(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    with loads.many_parts(spark):
        assert int(spark.conf.get(name)) >= 200
    assert spark.conf.get(name) == before


def test_micro_batches_are_read_in_delivery_order(spark, tmp_path):
    path, checkpoint = str(tmp_path / "bronze table"), str(tmp_path / "checkpoint")
    epochs = range(100, 200)
    loads.append_batches(bronze_rows(spark, epochs), path, "feed~1")
    seen = []

    def read(batch, _):
        rows = loads.in_delivery_order(batch, path, schemas.REVENUE)
        parts = rows.select("_tf_ingestion_time").rdd.glom().collect()
        seen.extend([row[0] for row in part] for part in parts if part)

    (spark.readStream.schema(loads.with_origin(schemas.REVENUE)).parquet(path).writeStream.foreachBatch(read)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    assert sorted(epoch for part in seen for epoch in part) == list(epochs)
    assert all(max(part) - min(part) < len(part) for part in seen)


def parts_of(folder) -> list[str]:
    return [re.match(r"part-(\d+)", file.name)[1] for file in Path(folder).rglob("part-*.parquet")]


def made_up_lines(epochs):
    """Delivery lines made up for the test: of each second a good one, twice, and one without a date."""
    return [line for e in epochs for line in [(f"r{e}", "2024-01-05", "Alpha", "1", "1", "-", e)] * 2
            + [(f"r{e}", None, "Beta", "1", "1", "-", e)]]


def test_large_batches_are_written_by_the_tasks_that_read_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "FILE_ROWS", 1)
    feed = spark.createDataFrame(made_up_lines(range(100, 140)), schemas.REVENUE_FEED)
    feed.coalesce(1).write.parquet(str(tmp_path / "feed"))
    bronze, split_size = str(tmp_path / "bronze"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert loads.load_bronze_revenue(spark.read.parquet(str(tmp_path / "feed")), bronze, str(tmp_path / "bad")) == 40
    assert set(parts_of(bronze)) == {"00000"}
    rows = loads.read_bronze_revenue(spark, bronze).select("id", "_tf_ingestion_time", "_tf_ingestion_date").collect()
    assert sorted(map(tuple, rows)) == [(f"r{e}", e, "1970-01-01") for e in range(100, 140) for _ in range(2)]
    assert loads.read_quarantine(spark, str(tmp_path / "bad"), bronze).count() == 40
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size


def test_scattered_batches_are_gathered_before_they_are_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "FILE_ROWS", 100)
    lines = made_up_lines(range(100, 104))
    feed = spark.createDataFrame(lines * 8, schemas.REVENUE_FEED).repartition(8)
    bronze = str(tmp_path / "bronze")
    loads.load_bronze_revenue(feed, bronze, str(tmp_path / "bad"))
    assert len(parts_of(bronze)) == 4
    assert loads.read_bronze_revenue(spark, bronze).count() == 64


def test_large_csv_files_are_written_by_the_tasks_that_read_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "FILE_ROWS", 1)
    for epoch in (100, 200):
        for name in "ab":
            file = tmp_path / f"landing/delivery_epoch={epoch}/{name}.csv"
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(f"id,date,title,revenue,theaters,distributor\n{name}{epoch},2024-01-05,Alpha,1,1,-\n")
    monkeypatch.setattr(loads, "SPLIT_BYTES", 1)
    bronze = str(tmp_path / "bronze")
    assert loads.load_revenue_csv(spark, str(tmp_path / "landing"), None, bronze, str(tmp_path / "bad")) == 4
    assert len(parts_of(bronze)) == 4
    rows = loads.read_bronze_revenue(spark, bronze).select("id", "_tf_ingestion_time").collect()
    assert sorted(map(tuple, rows)) == [("a100", 100), ("a200", 200), ("b100", 100), ("b200", 200)]
