"""Snapshot tables, bronze loads and the daily job's rerun law."""

from __future__ import annotations

from pathlib import Path

import pytest

from marquee import schemas
from marquee.plans import loads
from marquee.plans.model import Medallion
from marquee.sources.files import by_name
from marquee.sources.snapshots import SnapshotTable, qualified
from marquee.streaming.bronze import stream_bronze_revenue

from fixture_tables import REVENUE_FEED, write_sources


def table_rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_snapshot_versions_and_marks(spark, scratch):
    t = SnapshotTable(spark, f"{scratch}/t", schemas.REVENUE, mark_column="_tf_ingestion_time")
    assert t.read() is None and t.mark() == 0
    rows = [("a", "2024-01-01", "x", 1, 1, "N", 5, "1970-01-01")]
    t.commit(spark.createDataFrame(rows, schemas.REVENUE))
    t.commit(spark.createDataFrame(rows + [("b", "2024-01-02", "x", 1, 1, "N", 9, "1970-01-01")],
                                   schemas.REVENUE))
    assert [c.version for c in t.commits()] == [0, 1]
    assert t.mark() == 9 and t.read().count() == 2


def test_bronze_load_appends_each_delivery_once(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    feed = Medallion(spark, src).sources.revenue_feed()
    wh = loads.Warehouse(f"{scratch}/wh")
    assert loads.load_bronze_revenue(feed, wh.bronze_revenue, wh.quarantine) == 2
    first = table_rows(loads.read_bronze_revenue(spark, wh.bronze_revenue))
    assert loads.load_bronze_revenue(feed, wh.bronze_revenue, wh.quarantine) == 0
    assert table_rows(loads.read_bronze_revenue(spark, wh.bronze_revenue)) == first
    assert len(first) == len(REVENUE_FEED)


def test_quarantine_reasons(spark, scratch):
    # Invented delivery lines, each failing one check (or none).
    feed = [(None, "2024-01-01", "A", "1", "1", "N", 1), ("i2", "2024-02-30", "A", "1", "1", "N", 1),
            ("i3", "2024-01-01", None, "1", "1", "N", 1), ("i4", "N/A", None, "1", "1", "N", 1),
            ("i5", "2024-01-01", " A ", "1,000", "1.0", "-", 1)]
    src = write_sources(spark, f"{scratch}/src", feed=feed)
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(Medallion(spark, src).sources.revenue_feed(), wh.bronze_revenue,
                              wh.quarantine)
    reasons = {r.id: r.reason for r in loads.read_quarantine(spark, wh.quarantine).collect()}
    assert reasons == {None: "missing_id", "i2": "bad_date", "i3": "missing_title",
                       "i4": "bad_date"}
    kept = loads.read_bronze_revenue(spark, wh.bronze_revenue).first()
    assert (kept.title, kept.revenue, kept.theaters, kept.distributor) == (" A ", None, 1, "-")


def test_daily_refresh_rerun_changes_nothing(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    m = Medallion(spark, src)
    wh = loads.Warehouse(f"{scratch}/wh")

    def run():
        return loads.daily_refresh(spark, m.sources.revenue_feed(),
                                   m.sources.path("revenue_history"), m.metadata_landed,
                                   m.sources.api_responses(), wh)

    paths = run()
    before = {k: table_rows(v) for k, v in loads.read_gold(spark, paths).items()}
    silver_versions = len(loads.silver_revenue_table(spark, wh.silver_revenue).commits())
    run()
    after = {k: table_rows(v) for k, v in loads.read_gold(spark, paths).items()}
    assert before == after
    assert len(loads.silver_revenue_table(spark, wh.silver_revenue).commits()) == silver_versions
    assert len(before["fact_revenues"]) == 5
    meta = loads.read_bronze_metadata(spark, wh.bronze_metadata)
    assert sorted(r.title for r in meta.collect()) == ["Alpha", "Beta", "Delta", "GAMMA"]


def test_replay_one_batch_at_a_time_equals_one_merge(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    m = Medallion(spark, src)
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(m.sources.revenue_feed(), wh.bronze_revenue, wh.quarantine)
    table = loads.silver_revenue_table(spark, wh.silver_revenue)
    loads.seed_snapshot(table, m.sources.path("revenue_history"))
    bronze = loads.read_bronze_revenue(spark, wh.bronze_revenue)
    assert loads.replay_batches(table, bronze) == 2
    assert loads.replay_batches(table, bronze) == 0
    assert table.mark() == 200
    assert table_rows(table.read()) == table_rows(m.silver_revenue)


def test_grouped_replay_equals_one_merge_on_real_deliveries(spark, scratch, small_dir):
    m = Medallion(spark, small_dir)
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(m.sources.revenue_feed(), wh.bronze_revenue, wh.quarantine)
    bronze = loads.read_bronze_revenue(spark, wh.bronze_revenue)
    table = loads.silver_revenue_table(spark, wh.silver_revenue)
    loads.seed_snapshot(table, m.sources.path("revenue_history"))
    epochs = bronze.select("_tf_ingestion_time").distinct().count()
    assert loads.replay_batches(table, bronze, batches_per_job=200) == epochs
    assert len(table.commits()) == epochs + 1
    assert table_rows(table.read()) == table_rows(m.silver_revenue)
    third = table.commits()[epochs // 3]
    assert third.mark == sorted(r[0] for r in bronze.select("_tf_ingestion_time")
                                .distinct().collect())[epochs // 3 - 1]


def test_reading_above_the_mark_opens_only_newer_partitions(spark, scratch):
    src = write_sources(spark, f"{scratch}/src")
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(Medallion(spark, src).sources.revenue_feed(), wh.bronze_revenue,
                              wh.quarantine)
    after = loads.read_bronze_revenue_after(spark, wh.bronze_revenue, 100)
    assert sorted(r.id for r in after.collect()) == ["r5", "r6"]
    assert "_tf_ingestion_time=100" not in after._jdf.queryExecution().executedPlan().toString()
    assert loads.read_bronze_revenue_after(spark, wh.bronze_revenue, 200).count() == 0


def test_reports_over_written_gold_equal_the_one_plan_rebuild(spark, scratch):
    from marquee.operators import reports as R
    src = write_sources(spark, f"{scratch}/src")
    m = Medallion(spark, src)
    paths = loads.daily_refresh(spark, m.sources.revenue_feed(),
                                m.sources.path("revenue_history"), m.metadata_landed,
                                m.sources.api_responses(), loads.Warehouse(f"{scratch}/wh"))
    written = loads.read_wide(spark, paths)
    assert table_rows(R.kpi_summary(written)) == table_rows(R.kpi_summary(m.wide))
    assert table_rows(written) == table_rows(m.wide)


def test_csv_delivery_reads_by_header_name(spark, scratch):
    # An invented delivery with reordered columns, a quoted comma and an outer space.
    csv = f"{scratch}/delivery.csv"
    with open(csv, "w", encoding="utf-8") as f:
        f.write('title,id,date,revenue,theaters,distributor\n'
                '"Alpha, Part 2",r1,2024-01-05,1234.0,N/A,North\n'
                ' Beta ,r2,2024-01-06,"12,345",7,-\n')
    wh = loads.Warehouse(f"{scratch}/wh")
    assert loads.load_revenue_csv(spark, csv, 500, wh.bronze_revenue, wh.quarantine) == 1
    rows = {r.id: r for r in loads.read_bronze_revenue(spark, wh.bronze_revenue).collect()}
    assert (rows["r1"].title, rows["r1"].revenue, rows["r1"].theaters) == ("Alpha, Part 2", 1234, None)
    assert (rows["r2"].title, rows["r2"].revenue, rows["r2"].distributor) == (" Beta ", None, "-")
    assert rows["r1"]._tf_ingestion_time == 500


def test_project_and_enrich_left(spark):
    from marquee.operators.joins import enrich_left, filter_equals, project
    master = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    attrs = spark.createDataFrame([("a", "x")], "k string, attr string")
    out = {r.k: (r.attr, r.is_enriched) for r in enrich_left(master, attrs, "k").collect()}
    assert out == {"a": ("x", 1), "b": (None, 0)}
    assert project(master, ["v", "k"], {"v": "value"}).columns == ["value", "k"]
    assert filter_equals(master, "k", "b").count() == 1 and filter_equals(master, "k", None).count() == 2


def test_deliveries_of_one_second_are_all_kept(spark, scratch):
    wh = loads.Warehouse(scratch)
    header = "distributor,id,date,title,revenue,theaters\n"
    for name, lines in (("a", "N,r1,2024-01-05,Alpha,1,1\nN,r1,2024-01-05,Alpha,1,1\n"),
                        ("b", "N,r1,2024-01-05,Alpha,1,1\nN,r2,bad,Beta,1,1\n"), ("c", "")):
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(header + lines)
    loaded = [loads.load_revenue_csv(spark, f"{scratch}/{name}.csv", 100, wh.bronze_revenue, wh.quarantine)
              for name in ("a", "b", "c", "a", "b")]
    assert loaded == [1, 1, 0, 0, 0]
    assert loads.read_bronze_revenue(spark, wh.bronze_revenue).count() == 3
    assert loads.read_bronze_revenue_after(spark, wh.bronze_revenue, 99).count() == 3
    assert loads.read_quarantine(spark, wh.quarantine).count() == 1


def test_a_streamed_delivery_may_span_batches(spark, scratch):
    wh = loads.Warehouse(scratch)
    landing = wh.path("landing")
    for k in range(2):
        spark.createDataFrame([(f"r{k}", "2024-01-05", f"T{k}", "1", "1", "N", 100)], schemas.REVENUE_FEED).coalesce(
            1).write.mode("append").parquet(landing)
    for _ in range(2):  # the second run finds nothing new
        stream_bronze_revenue(spark, landing, wh.bronze_revenue, wh.quarantine, wh.path("checkpoint"),
                              max_files_per_trigger=1)
        assert loads.read_bronze_revenue(spark, wh.bronze_revenue).count() == 2
    feed = spark.read.schema(schemas.REVENUE_FEED).parquet(landing)
    assert loads.load_bronze_revenue(feed, wh.bronze_revenue, wh.quarantine) == 0


def revenue_row(key, date, title, revenue, epoch):
    return (key, date, title, revenue, 1, "N", epoch, "1970-01-01")


def test_a_merge_rewrites_only_the_months_it_touches(spark, scratch):
    # Invented history: a repeated key (the later row stays), an undated row and two months.
    history = [revenue_row("a", "2024-01-05", "Alpha", 1, 5), revenue_row("b", "2024-01-05", "Alpha", 2, 6),
               revenue_row("c", "2024-02-05", "Alpha", 3, 5), revenue_row("d", None, "Alpha", 4, 5)]
    src = write_sources(spark, f"{scratch}/src", history=history)
    table = loads.silver_revenue_table(spark, f"{scratch}/silver")
    loads.seed_snapshot(table, f"{src}/revenue_history.parquet")

    def merge(*rows):
        loads.merge_silver_revenue(table, spark.createDataFrame(rows, schemas.REVENUE))
        return table.latest().slices

    first = merge(revenue_row("e", "2024-03-01", "Beta", 5, 7))
    assert sorted(first) == ["2024-01", "2024-02", "2024-03", "undated"]
    second = merge(revenue_row("f", "2024-02-05", "Alpha", 6, 8), revenue_row("g", "2024-04-01", "Beta", 7, 8))
    assert {m for m in second if second[m] != first.get(m)} == {"2024-02", "2024-04"}
    assert sorted(r.id for r in table.read().collect()) == ["b", "d", "e", "f", "g"]
    assert table.mark() == 8


def test_a_stopped_replay_resumes_after_the_last_committed_batch(spark, scratch, monkeypatch):
    rows = [revenue_row(f"r{e}", "2024-01-05" if e % 2 else "2024-02-05", "Alpha", e, e) for e in range(1, 6)]
    bronze = spark.createDataFrame(rows, schemas.REVENUE)
    table = loads.silver_revenue_table(spark, f"{scratch}/silver")
    publish = SnapshotTable.publish

    def stop_at_four(self, location, mark=None, tag=None, slices=None, merged=None):
        if mark == 4:
            raise RuntimeError("stopped")
        return publish(self, location, mark, tag, slices, merged)

    monkeypatch.setattr(SnapshotTable, "publish", stop_at_four)
    with pytest.raises(RuntimeError):
        loads.replay_batches(table, bronze)
    assert table.mark() == 3 and sorted(r.id for r in table.read().collect()) == ["r2", "r3"]
    monkeypatch.undo()
    assert loads.replay_batches(table, bronze) == 2
    assert [c.mark for c in table.commits()] == [1, 2, 3, 4, 5]
    assert sorted(r.id for r in table.read().collect()) == ["r4", "r5"]


def test_paths_without_a_scheme_follow_the_default_file_system(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://127.0.0.1:9")
    try:
        assert qualified(spark, "/silver") == "hdfs://127.0.0.1:9/silver"
        assert qualified(spark, "file:/silver") == "file:/silver"
    finally:
        conf.set("fs.defaultFS", before)


def test_a_stopped_backfill_resumes_at_the_first_missing_run(spark, scratch, monkeypatch):
    metadata = spark.createDataFrame([("Alpha", 1), ("Beta", 3)], "title string, _tf_ingestion_time bigint")
    rows = by_name(metadata, schemas.METADATA)
    runs = spark.createDataFrame([(3,), (1,), (2,)], "run_epoch bigint")  # run 2 adds nothing
    record = loads.Ledger.record_one

    def stop_at_two(self, epoch, origin):
        if epoch == 2:
            raise RuntimeError("stopped")
        record(self, epoch, origin)

    monkeypatch.setattr(loads.Ledger, "record_one", stop_at_two)
    with pytest.raises(RuntimeError):
        loads.append_runs(rows, runs, f"{scratch}/bronze")
    assert [r.title for r in loads.read_bronze_metadata(spark, f"{scratch}/bronze").collect()] == ["Alpha"]
    monkeypatch.undo()
    assert loads.append_runs(rows, runs, f"{scratch}/bronze") == 2
    assert loads.append_runs(rows, runs, f"{scratch}/bronze") == 0
    assert sorted(r.title for r in loads.read_bronze_metadata(spark, f"{scratch}/bronze").collect()) == ["Alpha", "Beta"]


def load_csv(spark, wh, path, epoch=None):
    return loads.load_revenue_csv(spark, path, epoch, wh.bronze_revenue, wh.quarantine)


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    """Made-up files of one folder: swapped columns, a byte-exact title, a header alone and an empty file."""
    wh = loads.Warehouse(f"{scratch}/wh")
    landing = Path(scratch) / "landing" / "delivery_epoch=300"
    landing.mkdir(parents=True)
    title = ' A,\r\n"B"\n\\'
    quoted = title.replace('"', '""')
    (landing / "one file%20.csv").write_bytes(f'id,date,title,revenue,theaters,distributor\nr1,2024-01-05,"{quoted}",5,,N\n'.encode())
    (landing / "two.csv").write_text("title,extra,date,id,revenue\nBeta,x,2024-01-05,r2,7.0\n,x,2024-01-05,r3,1\n")
    (landing / "three.csv").write_text("id,date,title,revenue,theaters,distributor\n")
    (landing / "four.csv").write_text("")
    assert load_csv(spark, wh, f"{scratch}/landing") == 2
    rows = {r.id: r for r in loads.read_bronze_revenue(spark, wh.bronze_revenue).collect()}
    assert {r.id: (r.title, r.revenue, r.distributor, r._tf_ingestion_time) for r in rows.values()} == {
        "r1": (title, 5, "N", 300), "r2": ("Beta", 7, None, 300)}
    assert [r.reason for r in loads.read_quarantine(spark, wh.quarantine).collect()] == ["missing_title"]
    # Again, also with a later second: nothing new.
    assert load_csv(spark, wh, f"{scratch}/landing") == 0
    assert load_csv(spark, wh, str(landing / "two.csv"), epoch=900) == 0
    assert loads.read_bronze_revenue(spark, wh.bronze_revenue).count() == 2


def test_a_stopped_csv_load_takes_its_files_again(spark, scratch, monkeypatch):
    wh = loads.Warehouse(f"{scratch}/wh")
    (Path(scratch) / "in.csv").write_text("id,date,title\nr1,2024-01-05,Alpha\n")

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(loads.Ledger, "record_files", stop)
    with pytest.raises(RuntimeError):
        load_csv(spark, wh, f"{scratch}/in.csv", 5)
    assert loads.read_bronze_revenue(spark, wh.bronze_revenue).count() == 0
    monkeypatch.undo()
    assert load_csv(spark, wh, f"{scratch}/in.csv", 5) == 1
    assert loads.read_bronze_revenue(spark, wh.bronze_revenue).count() == 1


def test_a_file_of_a_merged_second_reaches_silver(spark, scratch):
    wh = loads.Warehouse(f"{scratch}/wh")
    table = loads.silver_revenue_table(spark, wh.silver_revenue, with_runs=True)
    header = "id,date,title,revenue\n"
    for name, lines in (("a", "r1,2024-01-05,Alpha,1\nr2,2024-02-05,Alpha,2\n"), ("b", "r3,2024-01-05,Beta,3\n")):
        (Path(scratch) / f"{name}.csv").write_text(header + lines)
        load_csv(spark, wh, f"{scratch}/{name}.csv", 100)
        assert loads.merge_new_batches(table, wh.bronze_revenue).delta_rows == 1
        assert loads.merge_new_batches(table, wh.bronze_revenue).version is None
    assert {r.id: r.merged_run for r in table.read().collect()} == {"r1": 0, "r2": 0, "r3": 1}
    assert table.mark() == 100


def test_merging_the_same_rows_again_writes_no_month(spark, scratch):
    table = loads.silver_revenue_table(spark, f"{scratch}/silver")
    rows = [revenue_row("a", "2024-01-05", "Alpha", 1, 5), revenue_row("b", "2024-02-05", "Alpha", 2, 5)]
    keys = schemas.REVENUE_KEYS, schemas.REVENUE_ORDER
    loads.upsert_snapshot(table, spark.createDataFrame(rows, schemas.REVENUE), *keys)
    before = table.latest().slices
    older = revenue_row("c", "2024-01-05", "Alpha", 9, 4)
    loads.upsert_snapshot(table, spark.createDataFrame([*rows, older], schemas.REVENUE), *keys)
    assert table.latest().slices == before and table.mark() == 5
    loads.upsert_snapshot(table, spark.createDataFrame([revenue_row("b", "2024-02-05", "Alpha", None, 6)], schemas.REVENUE), *keys)
    after = table.latest().slices
    assert [month for month in after if after[month] != before[month]] == ["2024-02"]
    assert sorted((r.id, r.revenue) for r in table.read().collect()) == [("a", 1), ("b", None)]


def test_replayed_batches_share_a_layer_and_the_last_merge_turns_it_into_months(spark, scratch):
    rows = [revenue_row(f"r{e}", "2024-01-05" if e % 2 else "2024-02-05", "Alpha", e, e) for e in range(1, 7)]
    table = loads.silver_revenue_table(spark, f"{scratch}/silver")
    assert loads.replay_batches(table, spark.createDataFrame(rows, schemas.REVENUE)) == 6
    commits = table.commits()
    assert [len(table.layers_of(c)) for c in commits] == [0, 1, 1, 1, 1, 0]
    assert len({folder for c in commits for folder in table.layers_of(c)}) == 1
    assert sorted(r.id for r in table.read().collect()) == ["r5", "r6"]


def test_bronze_rows_stay_in_place_when_joined_with_the_ledger(spark, scratch):
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.load_bronze_revenue(Medallion(spark, write_sources(spark, f"{scratch}/src")).sources.revenue_feed(),
                              wh.bronze_revenue, wh.quarantine)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for rows in (loads.read_bronze_revenue(spark, wh.bronze_revenue),
                     loads.read_bronze_revenue_after(spark, wh.bronze_revenue, 0)):
            assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_commits_are_listed_once_however_many_follow(spark, scratch, monkeypatch):
    table, other = (SnapshotTable(spark, f"{scratch}/t", schemas.REVENUE, mark_column="_tf_ingestion_time") for _ in range(2))
    table.publish("folder", 1)
    assert other.latest().mark == 1

    def listed(*args, **kwargs):
        raise AssertionError("listed again")

    monkeypatch.setattr("marquee.sources.snapshots.pafs.FileSelector", listed)
    assert [table.publish("folder", mark) for mark in (2, 3)] == [1, 2]
    assert other.latest().mark == table.mark() == 3


def test_a_backfill_reads_deliveries_in_runs(spark, scratch):
    """Each invented delivery repeats the day before it."""
    wh = loads.Warehouse(scratch)
    days = 2 + 2 * spark.sparkContext.defaultParallelism
    feed = [(f"r{day}", f"2024-01-{day:02}", "Alpha", str(epoch), "1", "N", epoch)
            for epoch in range(1, days + 1) for day in (epoch, epoch + 1)]
    loads.load_bronze_revenue(spark.createDataFrame(feed, schemas.REVENUE_FEED), wh.bronze_revenue, wh.quarantine)
    rows = loads.read_bronze_revenue_after(spark, wh.bronze_revenue, 0)
    assert "Coalesce" in plan_text(rows) and "Coalesce" not in plan_text(
        loads.read_bronze_revenue_after(spark, wh.bronze_revenue, days - 1))
    assert table_rows(rows) == table_rows(loads.read_bronze_revenue(spark, wh.bronze_revenue))
    assert rows.count() == 2 * days
    assert loads.runs_of({"a": 4, "b": 4, "c": 9, "d": 1, "e": 1}, 8) == [["a", "b"], ["c"], ["d", "e"]]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
