"""Jobs that write: bronze loads, silver snapshot merges and gold builds.

Bronze tables are partitioned by ingestion second and only ever gain files.  Each
load marks its rows with an origin of its own and, once all are written, records the
batches it finished in a ledger (a small JSON Lines table inside the bronze
folder, hidden from partition discovery by its leading underscore).  Readers take
only rows that the ledger names, so what a stopped run left behind counts for
nothing and the next run appends those batches again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from marquee import schemas
from marquee.operators.dedup import MOST_PARTS, replace_rows, upsert, upsert_by_union, winning_rows
from marquee.plans import gold, metadata, revenue
from marquee.sources.files import (by_name, csv_files, csv_scan, parquet_scan,
                                   read_if_exists)
from marquee.sources.snapshots import SnapshotTable, filesystem

LEDGER_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()),
                              T.StructField("origin", T.StringType())])
# Batches that came as files also name these.
FILE_LEDGER_SCHEMA = T.StructType([*LEDGER_SCHEMA.fields,
                                   T.StructField("files", T.ArrayType(T.StringType()))])

# Sources of bronze batches, which may share a second.  An origin is a source and, after "~",
# the load that wrote the rows.
FEED, LANDED, API = "feed", "landed", "api"
# Streams read deliveries and answers too; each of their micro-batches has an origin of its own.
STREAM = "stream-"
FILES = "files"
BATCH = ["_tf_ingestion_time", "origin"]


def new_origin(source: str) -> str:
    return f"{source}~{uuid.uuid4().hex}"


def source_of(origin: Column) -> Column:
    return F.substring_index(origin, "~", 1)


# Rows of one batch that a task writes, and rows of all batches that it should write.
TASK_ROWS, PART_ROWS = 1_000_000, 250_000

# Rows that a file of a batch should hold on average.
FILE_ROWS = 3_000
# Bytes of compressed input for one task that writes the rows it reads.
SPLIT_BYTES = 8 << 20


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Large files are read by many tasks inside, so that each can sort its rows in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def lie_together(pieces: int, total: int) -> bool:
    """Whether rows can be written by the tasks that read them.  A piece is what one task reads of one
    batch, and becomes a file.  Many small pieces are gathered and dealt over all tasks instead."""
    return total >= FILE_ROWS * pieces


def append_batches(rows: DataFrame, path: str, origin: str, largest: int = 0, total: int = 0,
                   in_place: bool = False) -> None:
    """Append rows to a bronze table.

    A backfill has many small batches, so they are dealt over all tasks: each batch costs
    a folder, which takes longer than its rows.  ``largest`` is the row count of the largest
    batch; big ones are split over several tasks.  ``total`` is that of all batches: a task sorts its
    rows by batch, so a large load gets more tasks than the session's shuffles have.  Files may appear one by one, because no reader
    takes them before the ledger does.  With ``in_place``, rows are written by the tasks that read them and
    don't move (see ``lie_together``).  Columns that follow from the batch (the origin, and the ingestion
    date if ``rows`` lack it) are added after the rows have moved.
    """
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min(MOST_PARTS, total // PART_ROWS))
    share = F.pmod(F.xxhash64(*rows.columns), F.lit(1 + largest // TASK_ROWS))
    dealt = rows if in_place else rows.repartition(tasks, "_tf_ingestion_time", share)
    if "_tf_ingestion_date" not in rows.columns:
        dealt = revenue.stamp_ingestion(dealt, F.col("_tf_ingestion_time"))
    (dealt.withColumn("origin", F.lit(origin))
     .write.mode("append").option("compression", "zstd").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy("_tf_ingestion_time").parquet(path))


class Ledger:
    """Batches (epoch and origin) a bronze table has fully loaded."""

    def __init__(self, spark: SparkSession, table_path: str):
        self.spark, self.path = spark, f"{table_path.rstrip('/')}/_ledger"

    def entries(self) -> DataFrame:
        """One row for each batch.  Joins broadcast them, so that the table's rows stay where they are."""
        df = read_if_exists(lambda p: self.spark.read.schema(LEDGER_SCHEMA).json(p), self.path)
        return F.broadcast(df if df is not None else self.spark.createDataFrame([], LEDGER_SCHEMA))

    def epochs(self, source: str) -> DataFrame:
        """Seconds loaded from a source, or from a stream of it."""
        same = source_of(F.col("origin")) == source
        if source in (FEED, API):
            same |= F.col("origin").startswith(STREAM)
        return self.entries().where(same).select("epoch")

    def record(self, epochs: DataFrame, origin: str) -> None:
        """Record batches in one file.  Only their seconds move to the task that writes it."""
        (epochs.select(F.col(epochs.columns[0]).cast("bigint").alias("epoch")).distinct()
         .withColumn("origin", F.lit(origin)).repartition(1).write.mode("append").json(self.path))

    def files(self) -> DataFrame:
        """Paths of all files ever loaded."""
        df = read_if_exists(lambda p: self.spark.read.schema(FILE_LEDGER_SCHEMA).json(p), self.path)
        df = df if df is not None else self.spark.createDataFrame([], FILE_LEDGER_SCHEMA)
        return df.select(F.explode("files").alias("path"))

    def record_files(self, files: DataFrame, origin: str) -> None:
        """Record batches together with the files (epoch and path) they came from.  One
        file holds the whole record, so all of it becomes visible at once."""
        (files.groupBy("epoch").agg(F.collect_list("path").alias("files"))
         .withColumn("origin", F.lit(origin)).repartition(1).write.mode("append").json(self.path))

    def record_one(self, epoch: int, origin: str) -> None:
        """Record a single batch without a Spark job."""
        fs, root = filesystem(self.spark, self.path)
        fs.create_dir(root, recursive=True)
        name = f"{origin}-{epoch}.json"
        with fs.open_output_stream(f"{root}/.{name}.tmp") as file:
            file.write(json.dumps({"epoch": epoch, "origin": origin}).encode("utf-8"))
        fs.move(f"{root}/.{name}.tmp", f"{root}/{name}")


def with_origin(schema: T.StructType) -> T.StructType:
    """A bronze table's columns as written, with the origin of each batch."""
    return T.StructType([*schema.fields, T.StructField("origin", T.StringType(), True)])


def committed_rows(spark: SparkSession, table_path: str, schema: T.StructType,
                   keep_origin: bool = False) -> DataFrame:
    """Rows of a bronze table whose batch (second and origin) is in its ledger;
    empty when the table is new."""
    wanted = with_origin(schema) if keep_origin else schema
    data = read_if_exists(lambda p: parquet_scan(spark, p, with_origin(schema)), table_path)
    if data is None:
        return spark.createDataFrame([], wanted)
    done = Ledger(spark, table_path).entries().withColumnRenamed("epoch", "_tf_ingestion_time")
    return data.join(done, BATCH, "left_semi").select(*wanted.fieldNames())


# --- bronze revenue --------------------------------------------------------------

def load_bronze_revenue(feed: DataFrame, bronze_path: str, quarantine_path: str,
                        source: str = FEED) -> int:
    """Load every delivery not yet in the ledger; returns how many were loaded.

    ``source`` tells feeds apart that deliver in the same second.

    Invalid lines go to the quarantine table, valid lines to bronze, stamped with their delivery's epoch.  A delivery with no
    valid line adds nothing to bronze but is still recorded as done.
    """
    spark = feed.sparkSession
    ledger = Ledger(spark, bronze_path)
    todo = revenue.type_revenue_rows(feed).join(
        ledger.epochs(source).withColumnRenamed("epoch", "delivery_epoch"), "delivery_epoch",
        "left_anti")
    new_epochs = (todo.groupBy("delivery_epoch", F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("lines"))
                  .groupBy("delivery_epoch").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("pieces")).cache())
    with small_splits(spark):
        count, largest, total, pieces = new_epochs.agg(
            F.count(F.lit(1)), F.max("lines"), F.sum("lines"), F.sum("pieces")).first()
    if count == 0:
        new_epochs.unpersist()
        return 0
    origin = new_origin(source)
    write_bronze_revenue(revenue.with_reason(todo), bronze_path, quarantine_path, origin, largest, total,
                         lie_together(pieces, total))
    ledger.record(new_epochs, origin)
    new_epochs.unpersist()
    return count


def write_bronze_revenue(checked: DataFrame, bronze_path: str, quarantine_path: str,
                         origin: str, largest: int, total: int, in_place: bool = False) -> None:
    """Write validated lines to bronze and rejected ones to the quarantine."""
    bad = checked.where(F.col("reason").isNotNull()).select(*schemas.QUARANTINE.fieldNames())
    bad.withColumn("origin", F.lit(origin)).hint("rebalance").write.mode("append").parquet(quarantine_path)
    good = checked.where(F.col("reason").isNull()).withColumnRenamed("delivery_epoch", "_tf_ingestion_time")
    with small_splits(checked.sparkSession) if in_place else nullcontext():
        append_batches(good.drop("reason"), bronze_path, origin, largest, total, in_place)


def load_revenue_csv(spark: SparkSession, csv_path: str, epoch: int | None, bronze_path: str,
                     quarantine_path: str, delimiter: str = ",", encoding: str = "UTF-8") -> int:
    """Load the headed CSV deliveries below a path (a file or a folder) into bronze.

    Every file counts once, by its path: loading it again adds nothing, whatever the
    epoch.  All new files are loaded in one job.  Fields are read by each file's own
    header, so files may order their columns differently, and are typed like every other
    delivery.  Text may hold commas, quotes and line breaks.

    ``epoch`` is the second in which the files landed.  If it is None, it is taken from a folder
    named ``delivery_epoch=<second>`` in a file's path, or else from its modification time.

    The batch and its files enter the ledger in one record after the rows are written.  A load
    that stops before leaves rows that no reader takes, and the next one loads its files
    again.  Returns how many of the new files hold more than a header.
    """
    ledger = Ledger(spark, bronze_path)
    known = {row.path for row in ledger.files().collect()}
    new = [path for path in csv_files(spark, csv_path) if path not in known]
    if not new:
        return 0
    text = T.StructType([f for f in schemas.REVENUE_FEED.fields if f.name != "delivery_epoch"])
    lines, files = csv_scan(spark, new, text, delimiter, encoding)
    named = F.regexp_extract("path", r"/delivery_epoch=(\d+)/", 1)
    landed = (F.lit(epoch) if epoch is not None
              else F.when(named != "", named).otherwise(F.unix_seconds("modified")))
    files = files.withColumn("epoch", landed.cast("bigint")).cache()
    feed = lines.join(F.broadcast(files.select("path", F.col("epoch").alias("delivery_epoch"))), "path").drop("path")
    origin = new_origin(FILES)
    # Each file is read by one task, and is a piece of its batch.
    batches = files.groupBy("epoch").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("pieces"))
    largest, total, pieces = batches.agg(F.max("lines"), F.sum("lines"), F.sum("pieces")).first()
    write_bronze_revenue(revenue.with_reason(revenue.type_revenue_rows(feed)), bronze_path, quarantine_path, origin,
                         largest or 0, total or 0, lie_together(pieces or 0, total or 0))
    ledger.record_files(files, origin)
    filled = files.where(F.col("lines") > 1).count()
    files.unpersist()
    return filled


def read_bronze_revenue(spark: SparkSession, bronze_path: str) -> DataFrame:
    return committed_rows(spark, bronze_path, schemas.REVENUE)


def read_bronze_revenue_after(spark: SparkSession, bronze_path: str, mark: int) -> DataFrame:
    """Committed bronze revenue rows ingested after ``mark``."""
    done = Ledger(spark, bronze_path).entries().where(F.col("epoch") > mark)
    return read_bronze_batches(spark, bronze_path, [(r.epoch, r.origin) for r in done.distinct().collect()])


# Bytes of bronze files that one task of a backfill reads.  Sorting takes up to 50 times as much memory.
RUN_BYTES = 12 << 20


def read_bronze_batches(spark: SparkSession, bronze_path: str, batches: list[tuple[int, str]]) -> DataFrame:
    """Revenue rows of the named batches (epoch and origin).

    Their partition folders are addressed directly instead of listing every partition of
    the table: a daily merge reads one folder however many years bronze holds.  The batch
    list (one entry for each delivery) is small enough for the driver.

    Each delivery repeats the days before it.  A backfill therefore reads deliveries that follow one
    another in the same task, where ranking drops the repeated days before any row moves.
    """
    base = bronze_path.rstrip("/")
    fs, root = filesystem(spark, base)
    sizes = {}
    for folder in (f"_tf_ingestion_time={epoch}" for epoch in sorted({epoch for epoch, _ in batches})):
        files = fs.get_file_info(pafs.FileSelector(f"{root}/{folder}", allow_not_found=True))
        if files:  # a batch without a valid line has no folder
            sizes[f"{base}/{folder}"] = sum(file.size or 0 for file in files)
    if not sizes:
        return spark.createDataFrame([], schemas.REVENUE)
    df = read_in_runs(spark, base, schemas.REVENUE, sizes)
    wanted = spark.createDataFrame(batches, "_tf_ingestion_time bigint, origin string")
    return by_name(df.join(F.broadcast(wanted), BATCH, "left_semi"), schemas.REVENUE)


def read_in_runs(spark: SparkSession, bronze_path: str, schema: T.StructType, sizes: dict[str, int]) -> DataFrame:
    """Bronze rows of the given files or folders, with their origin.  Those that follow one another are
    read by the same task."""
    reader = spark.read.schema(with_origin(schema)).option("basePath", bronze_path)
    tasks = 2 * spark.sparkContext.defaultParallelism
    if len(sizes) <= tasks:
        return reader.parquet(*sizes)
    return reduce(DataFrame.unionAll, [
        reader.parquet(*run).coalesce(1 + sum(map(sizes.get, run)) // (2 * RUN_BYTES))
        for run in runs_of(sizes, min(RUN_BYTES, sum(sizes.values()) // tasks))])


def in_delivery_order(batch: DataFrame, bronze_path: str, schema: T.StructType) -> DataFrame:
    """The rows of a stream's micro-batch, read from its files in the order of their seconds.

    Spark deals a stream's files to tasks by size.  In order, the days that deliveries repeat meet in
    one task and are dropped before they move."""
    spark = batch.sparkSession
    files = sorted(unquote(row[0]) for row in batch.select(F.input_file_name()).distinct().collect())
    if not files:
        return batch
    fs, _ = filesystem(spark, bronze_path)
    found = fs.get_file_info([filesystem(spark, file)[1] for file in files])
    return read_in_runs(spark, bronze_path, schema, {file: info.size or 0 for file, info in zip(files, found)})


def runs_of(sizes: dict[str, int], most: int) -> list[list[str]]:
    """Folders in their order, cut into runs of about ``most`` bytes."""
    runs: list[list[str]] = []
    filled = most
    for folder, size in sizes.items():
        if filled + size / 2 >= most:
            runs.append([])
            filled = 0
        runs[-1].append(folder)
        filled += size
    return runs


def read_quarantine(spark: SparkSession, quarantine_path: str, bronze_path: str | None = None) -> DataFrame:
    """Rejected lines.  With the bronze table that they were kept out of, lines left by a
    stopped load are passed over."""
    scan = read_if_exists(lambda p: parquet_scan(spark, p, with_origin(schemas.QUARANTINE)), quarantine_path)
    if scan is None:
        return spark.createDataFrame([], schemas.QUARANTINE)
    if bronze_path is not None:
        done = Ledger(spark, bronze_path).entries().withColumnRenamed("epoch", "delivery_epoch")
        scan = scan.join(done, ["delivery_epoch", "origin"], "left_semi")
    return scan.select(*schemas.QUARANTINE.fieldNames())


# --- silver ----------------------------------------------------------------------

SEED_TAG = "seed"


def silver_revenue_table(spark: SparkSession, path: str, with_runs: bool = False) -> SnapshotTable:
    """Silver revenue, sliced by month, so that a merge rewrites only months it touches.
    ``with_runs`` adds the column ``merged_run`` of ``merge_new_batches``."""
    month = F.coalesce(F.regexp_extract("date", r"^(\d{4}-\d{2})-", 1), F.lit(""))
    schema = T.StructType([*schemas.REVENUE.fields, *([T.StructField(RUN, T.IntegerType())] if with_runs else [])])
    return SnapshotTable(spark, path, schema, mark_column="_tf_ingestion_time",
                         slice_by=F.when(month == "", F.lit("undated")).otherwise(month),
                         survivors=revenue.dedup_revenue)


def silver_metadata_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, schemas.METADATA, mark_column="_tf_ingestion_time")


def seed_snapshot(table: SnapshotTable, location: str) -> None:
    """Start a snapshot table from an existing dataset, without copying it."""
    if not table.exists():
        table.adopt(location, tag=SEED_TAG)


def seed_mark(table: SnapshotTable) -> int:
    """The newest second in the dataset that a table was started from; 0 without one."""
    first = next(iter(table.commits()), None)
    return int(first.mark or 0) if first is not None and first.tag == SEED_TAG else 0


@dataclass
class MergeResult:
    version: int | None
    mark: int
    delta_rows: int


@contextmanager
def many_parts(spark: SparkSession) -> Iterator[None]:
    """Shuffles inside deal rows to many parts, so that a backfill's sorts fit in memory.  Adaptive
    execution joins small ones again."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), MOST_PARTS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def upsert_snapshot(table: SnapshotTable, incoming: DataFrame, keys: list[str],
                    order_by: list[str], tag: str | None = None, mark: int | None = None,
                    merged: dict[str, list[int]] | None = None) -> int:
    """Commit the table upserted with ``incoming``; returns the new version.

    Of a sliced table, only the slices in which an incoming row wins are
    rewritten; a batch that was merged before rewrites none.  The first merge after
    seeding rewrites all, because a seed has no slices and may repeat keys.  So does the first after
    layers, which it turns into slices.
    """
    head = table.latest()
    rows = by_name(incoming, table.schema)
    if head is None or head.slices is None or table.layers_of(head):
        # A seed is followed by a backfill rather than a day's rows: one shuffle ranks them all.
        merge = upsert_by_union if head is not None and head.tag == SEED_TAG else upsert
        upserted = merge(table.read(), rows, keys, order_by)
        with many_parts(upserted.sparkSession):
            return table.commit(upserted, tag, mark, merged=merged)
    wins = winning_rows(table.read(table.slices_of(rows)), rows, keys, order_by).cache()
    changed = table.slices_of(wins)
    if changed:
        version = table.commit(replace_rows(table.read(changed), wins, keys), tag, mark, keep_slices=True, merged=merged)
    else:
        version = table.publish(head.location, max(mark or 0, head.mark or 0), tag, head.slices, merged)
    wins.unpersist()
    return version


def merge_into_snapshot(table: SnapshotTable, bronze: DataFrame, keys: list[str],
                        order_by: list[str]) -> MergeResult:
    """Upsert the bronze rows above the committed mark into a new snapshot.

    Only bronze partitions above the mark are read.  An empty delta commits
    nothing, so a rerun without new input leaves the table as it was.  A
    seeded snapshot (not written by this function) is deduplicated as well.
    """
    head = table.latest()
    mark = int(head.mark) if head is not None and head.mark is not None else 0
    delta = revenue.revenue_delta(bronze, mark)
    stats = delta.agg(F.count(F.lit(1)).alias("rows"),
                      F.max("_tf_ingestion_time").alias("top")).collect()[0]
    if stats["rows"] == 0 and head is not None and head.tag != SEED_TAG:
        return MergeResult(None, mark, 0)
    new_mark = max(mark, int(stats["top"])) if stats["top"] is not None else mark
    version = upsert_snapshot(table, delta, keys, order_by, mark=new_mark)
    return MergeResult(version, new_mark, int(stats["rows"]))


RUN = "merged_run"


def merge_new_batches(table: SnapshotTable, bronze_path: str, after: int = 0) -> MergeResult:
    """Merge every bronze revenue batch that no earlier merge has taken, whatever its second.

    Each commit names the batches that the table holds, so a file that lands late, in a
    second already merged, isn't passed over, and a stopped merge takes up the same
    batches again.  Batches up to the second ``after`` are left to the table's seed.  If the
    table has a column ``merged_run``, it tells for each row which version brought it.
    The list has one entry for each delivery.
    """
    head = table.latest()
    merged = dict((head.merged if head is not None else None) or {})
    known = {(epoch, origin) for origin, epochs in merged.items() for epoch in epochs}
    entries = Ledger(table.spark, bronze_path).entries().where(F.col("epoch") > after).distinct().collect()
    new = [(row.epoch, row.origin) for row in entries if (row.epoch, row.origin) not in known]
    mark = table.mark()
    if not new and head is not None and head.tag != SEED_TAG:
        return MergeResult(None, mark, 0)
    for epoch, origin in sorted(new):
        merged[origin] = [*merged.get(origin, []), epoch]
    rows = read_bronze_batches(table.spark, bronze_path, new).withColumn(
        RUN, F.lit(0 if head is None else head.version + 1))
    mark = max([mark, *(epoch for epoch, _ in new)])
    version = upsert_snapshot(table, rows, schemas.REVENUE_KEYS, schemas.REVENUE_ORDER, mark=mark, merged=merged)
    return MergeResult(version, mark, len(new))


def merge_silver_revenue(table: SnapshotTable, bronze: DataFrame) -> MergeResult:
    return merge_into_snapshot(table, bronze, schemas.REVENUE_KEYS, schemas.REVENUE_ORDER)


def merge_silver_metadata(table: SnapshotTable, bronze: DataFrame) -> MergeResult:
    return merge_into_snapshot(table, bronze, schemas.METADATA_KEYS, schemas.METADATA_ORDER)


# --- bronze metadata ---------------------------------------------------------------

def import_landed_metadata(landed: DataFrame, bronze_path: str) -> int:
    """Copy metadata landed by earlier fetch runs into the bronze metadata table,
    once per epoch."""
    spark = landed.sparkSession
    ledger = Ledger(spark, bronze_path)
    todo = landed.join(ledger.epochs(LANDED).withColumnRenamed("epoch", "_tf_ingestion_time"),
                       "_tf_ingestion_time", "left_anti")
    epochs = todo.select("_tf_ingestion_time").distinct().cache()
    n = epochs.count()
    if n:
        origin = new_origin(LANDED)
        append_batches(by_name(todo, schemas.METADATA), bronze_path, origin)
        ledger.record(epochs, origin)
    epochs.unpersist()
    return n


def load_bronze_metadata(responses: DataFrame, bronze_revenue: DataFrame,
                         bronze_path: str, landed: DataFrame | None = None) -> int:
    """Append metadata for revenue titles still unknown, from fetch runs not yet loaded.

    Known titles are those of committed bronze metadata batches, plus
    ``landed``, metadata that earlier fetch runs left in a table of their own
    and that is read in place rather than copied.  A run that was
    interrupted therefore sees the same work list when it is loaded again.
    """
    spark = responses.sparkSession
    ledger = Ledger(spark, bronze_path)
    known = read_bronze_metadata(spark, bronze_path).select("title")
    if landed is not None:
        known = known.unionByName(landed.select("title"))
    runs = responses.join(ledger.epochs(API).withColumnRenamed("epoch", "run_epoch"),
                          "run_epoch", "left_anti")
    new_runs = runs.select("run_epoch").distinct().cache()
    n = new_runs.count()
    if n:
        rows = metadata.bronze_metadata_rows(runs, metadata.pending_titles(bronze_revenue, known))
        origin = new_origin(API)
        append_batches(rows, bronze_path, origin)
        ledger.record(new_runs, origin)
    new_runs.unpersist()
    return n


def read_bronze_metadata(spark: SparkSession, bronze_path: str,
                         source: str | None = None) -> DataFrame:
    """Committed bronze metadata rows, optionally of one source only."""
    rows = committed_rows(spark, bronze_path, schemas.METADATA, keep_origin=True)
    if source is not None:
        rows = rows.where(source_of(F.col("origin")) == source)
    return rows.drop("origin")


def append_runs(rows: DataFrame, runs: DataFrame, bronze_path: str) -> int:
    """Append fetch-run rows as one bronze batch per run, in run order.

    ``runs`` lists every run processed, including runs that added nothing.  One
    job writes the partitions of all runs not yet loaded.  Readers see a run
    once the ledger names it, and runs enter the ledger one by one, so a
    stopped backfill resumes at the first run that is missing there.
    """
    ledger = Ledger(rows.sparkSession, bronze_path)
    epoch = F.col("run_epoch").alias("epoch")
    todo = [r.epoch for r in runs.select(epoch).distinct().join(ledger.epochs(API), "epoch", "left_anti")
            .orderBy("epoch").collect()]
    origin = new_origin(API)
    if todo:
        loaded = ledger.epochs(API).withColumnRenamed("epoch", "_tf_ingestion_time")
        fresh = rows.join(loaded, "_tf_ingestion_time", "left_anti")
        append_batches(fresh, bronze_path, origin)
    for run in todo:
        ledger.record_one(run, origin)
    return len(todo)


# --- gold ------------------------------------------------------------------------

def build_gold(silver_rev: DataFrame, silver_meta: DataFrame, gold_path: str) -> dict[str, str]:
    """Rebuild the three gold tables in full from the silver snapshots.

    They are written to a new folder and published by one commit record, so
    readers see all three of one run, and a failed run leaves the last ones.
    """
    location = f"{gold_path.rstrip('/')}/v-{uuid.uuid4().hex}"
    for name, table in (("fact_revenues", gold.fact_revenues(silver_rev)),
                        ("dim_movies", gold.dim_movies(silver_rev, silver_meta)),
                        ("dim_distributor", gold.dim_distributor(silver_rev))):
        table.write.mode("errorifexists").parquet(f"{location}/{name}")
    gold_commits(silver_rev.sparkSession, gold_path).publish(location)
    return gold_tables(location)


def gold_commits(spark: SparkSession, gold_path: str) -> SnapshotTable:
    return SnapshotTable(spark, gold_path, T.StructType())


def gold_tables(location: str) -> dict[str, str]:
    return {name: f"{location}/{name}" for name in ("fact_revenues", "dim_movies", "dim_distributor")}


def current_gold(spark: SparkSession, gold_path: str) -> dict[str, str] | None:
    """Paths of the gold tables published last; None before the first run."""
    last = gold_commits(spark, gold_path).latest()
    return gold_tables(last.location) if last else None


def read_gold(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {"fact_revenues": parquet_scan(spark, paths["fact_revenues"], schemas.FACT_REVENUES),
            "dim_movies": parquet_scan(spark, paths["dim_movies"], schemas.DIM_MOVIES),
            "dim_distributor": parquet_scan(spark, paths["dim_distributor"],
                                            schemas.DIM_DISTRIBUTOR)}


# --- the daily job ---------------------------------------------------------------

@dataclass
class Warehouse:
    """Folder layout of one deployment of the pipeline."""
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_revenue(self) -> str:
        return self.path("bronze", "revenue")

    @property
    def quarantine(self) -> str:
        return self.path("bronze", "revenue_quarantine")

    @property
    def bronze_metadata(self) -> str:
        return self.path("bronze", "metadata")

    @property
    def silver_revenue(self) -> str:
        return self.path("silver", "revenue")

    @property
    def silver_metadata(self) -> str:
        return self.path("silver", "metadata")

    @property
    def gold(self) -> str:
        return self.path("gold")


def daily_refresh(spark: SparkSession, feed: DataFrame, history_location: str,
                  landed: DataFrame, responses: DataFrame, wh: Warehouse) -> dict[str, str]:
    """Raw deliveries and API answers through bronze and silver to gold.

    Each step commits before the next starts, so a failure leaves every
    earlier table readable, and a rerun on the same inputs changes nothing.
    """
    load_bronze_revenue(feed, wh.bronze_revenue, wh.quarantine)
    rev = silver_revenue_table(spark, wh.silver_revenue)
    seed_snapshot(rev, history_location)
    merge_new_batches(rev, wh.bronze_revenue, after=seed_mark(rev))
    bronze_rev = read_bronze_revenue(spark, wh.bronze_revenue)
    load_bronze_metadata(responses, bronze_rev, wh.bronze_metadata, landed=landed)
    meta = silver_metadata_table(spark, wh.silver_metadata)
    merge_silver_metadata(meta, landed.unionByName(read_bronze_metadata(spark, wh.bronze_metadata)))
    return build_gold(rev.read(), meta.read(), wh.gold)


def replay_batches(table: SnapshotTable, bronze: DataFrame, batches_per_job: int = 128) -> int:
    """Merge bronze one ingestion batch at a time, in epoch order, one snapshot each.

    The first and the last batch are ordinary merges.  Those between are committed as
    layers: rewriting months for each small delivery would write every row many times.
    One Spark job writes the rows of the next ``batches_per_job`` batches; the number changes the
    speed only.  Snapshots are committed in epoch order, each with its own
    mark, so a stopped replay resumes after the last committed batch.  Returns
    the number of batches merged.  The batch list (one epoch per delivery) is
    small enough for the driver.
    """
    mark = table.mark()
    todo = [r[0] for r in revenue.revenue_delta(bronze, mark).select("_tf_ingestion_time")
            .distinct().orderBy("_tf_ingestion_time").collect()]
    if not todo:
        return 0
    merge_silver_revenue(table, bronze.where(F.col("_tf_ingestion_time") <= F.lit(todo[0])))
    for start in range(1, len(todo) - 1, batches_per_job):
        epochs = todo[start:min(start + batches_per_job, len(todo) - 1)]
        layer = table.write_layer(bronze.where(F.col("_tf_ingestion_time").between(epochs[0], epochs[-1])))
        head = table.latest()
        for epoch in epochs:
            table.publish(head.location, epoch, slices={**head.slices, **layer})
    if len(todo) > 1:
        merge_silver_revenue(table, bronze)
    return len(todo)


def read_wide(spark: SparkSession, gold_paths: dict[str, str], movies: bool = True,
              distributors: bool = True) -> DataFrame:
    """The wide report table over written gold tables, for dashboards that read
    the daily job's output instead of rebuilding it from the raw inputs."""
    g = read_gold(spark, gold_paths)
    return gold.wide_view(g["fact_revenues"], g["dim_movies"] if movies else None,
                          g["dim_distributor"] if distributors else None)
