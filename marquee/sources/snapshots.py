"""Versioned snapshot tables on plain Parquet.

Spark cannot safely overwrite a Parquet table it is reading in the same job,
and Parquet has no MERGE.  A snapshot table therefore writes every commit as
a complete new version folder and only then publishes a small commit record
``_commits/<version>.json`` naming that folder and its high-water mark.
Readers resolve the newest record, so they see the old or the new table,
never a half-written one; a failed write leaves an unpublished folder that no
reader opens.  Records are tiny files handled on the driver through
``pyarrow.fs``, which speaks to local disks, HDFS and object stores alike.
One writer per table is assumed.

A big table can be cut into slices, such as months.  A commit then names one
folder per slice, so a merge rewrites only the slices it touches and the new
version shares all other folders with the old one.

Many small merges in a row can also be committed as layers.  A layer is a folder of rows
still to be ranked against the slices; a version takes its rows up to the version's mark.  So one
folder serves many versions, and the next full merge turns it into slices again.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from marquee.sources.files import by_name


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme.  One without a scheme lies on the cluster's
    default file system, where Spark itself would write it."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    return given.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(given).toString()


def filesystem(spark: SparkSession, path: str) -> tuple[pafs.FileSystem, str]:
    """A pyarrow file system and the path inside it for a Spark-style path."""
    path = qualified(spark, path)
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    uri = "s3://" + path.split("://", 1)[1] if path.startswith("s3a://") else path
    return pafs.FileSystem.from_uri(uri)


@dataclass(frozen=True)
class Commit:
    version: int
    location: str
    mark: int | None
    tag: str | None
    committed_at: float
    slices: dict[str, str] | None = None
    merged: dict[str, list[int]] | None = None


SLICE = "_slice"
# Begins the names of layers among a version's slices.
LAYER = "~"


class SnapshotTable:
    """A table whose every commit is a whole new version.

    ``mark_column`` names the column whose maximum is recorded with each
    commit: the high-water mark an incremental load resumes from.
    ``slice_by`` gives the slice of a row as short text.  It must follow from
    the table's key, so that a key never changes slices, and have few values:
    each commit record lists them all.  ``survivors`` picks one row per key from the rows
    of slices and layers together.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 mark_column: str | None = None, slice_by: Column | None = None,
                 survivors: Callable[[DataFrame], DataFrame] | None = None):
        self.survivors = survivors
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.mark_column, self.slice_by = mark_column, slice_by
        self._fs, self._root = filesystem(spark, self.path)
        self._seen: int | None = None

    @property
    def _commit_dir(self) -> str:
        return f"{self._root}/_commits"

    def commits(self) -> list[Commit]:
        info = self._fs.get_file_info(pafs.FileSelector(self._commit_dir, allow_not_found=True))
        names = sorted(i.base_name for i in info
                       if i.type == pafs.FileType.File and i.base_name.endswith(".json"))
        out = []
        for name in names:
            with self._fs.open_input_stream(f"{self._commit_dir}/{name}") as f:
                out.append(Commit(**json.loads(f.read().decode("utf-8"))))
        return out

    def _record(self, version: int) -> str:
        return f"{self._commit_dir}/{version:020d}.json"

    def latest(self) -> Commit | None:
        """The newest commit record, or None when nothing was committed.

        Versions are numbered without gaps.  So all records are listed once only; from then on, the
        search starts at the last one seen, and a commit costs the same however many came before.
        """
        if self._seen is None or not self._has(self._seen):
            info = self._fs.get_file_info(pafs.FileSelector(self._commit_dir, allow_not_found=True))
            names = [i.base_name for i in info
                     if i.type == pafs.FileType.File and i.base_name.endswith(".json")]
            if not names:
                return None
            self._seen = int(max(names).removesuffix(".json"))
        while self._has(self._seen + 1):
            self._seen += 1
        with self._fs.open_input_stream(self._record(self._seen)) as f:
            return Commit(**json.loads(f.read().decode("utf-8")))

    def _has(self, version: int) -> bool:
        return self._fs.get_file_info(self._record(version)).type == pafs.FileType.File

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, slices: list[str] | None = None) -> DataFrame | None:
        """The committed table, or None for a table never committed.

        ``slices`` limits a sliced version to those named; a version without
        slices is always read whole.
        """
        head = self.latest()
        if head is None:
            return None
        if head.slices is None:
            folders = [head.location]
        else:
            folders = [f for name, f in head.slices.items()
                       if not name.startswith(LAYER) and (slices is None or name in slices)]
        rows = self._scan(folders)
        layers = self.layers_of(head)
        if not layers:
            return rows
        newer = self._scan(layers).where(F.col(self.mark_column) <= head.mark)
        if slices is not None:
            newer = newer.where(self.slice_by.isin(slices))
        return self.survivors(rows.unionByName(newer))

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return by_name(self.spark.read.schema(self.schema).parquet(*folders), self.schema)

    @staticmethod
    def layers_of(commit: Commit) -> list[str]:
        return [f for name, f in (commit.slices or {}).items() if name.startswith(LAYER)]

    def write_layer(self, rows: DataFrame) -> dict[str, str]:
        """Write rows as a layer; returns its name and folder, to be published with the slices."""
        name = uuid.uuid4().hex
        location = f"{self.path}/layer-{name}"
        by_name(rows, self.schema).write.option("compression", "zstd").parquet(location)
        return {LAYER + name: location}

    def slices_of(self, rows: DataFrame) -> list[str] | None:
        """Names of the slices that hold the keys of ``rows``; None if the table has none."""
        if self.slice_by is None:
            return None
        return [r[0] for r in rows.select(self.slice_by).distinct().collect()]

    def read_or_empty(self) -> DataFrame:
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], self.schema)

    def mark(self) -> int:
        """High-water mark of the committed version; 0 when there is none."""
        head = self.latest()
        return int(head.mark) if head is not None and head.mark is not None else 0

    def publish(self, location: str, mark: int | None = None, tag: str | None = None,
                slices: dict[str, str] | None = None,
                merged: dict[str, list[int]] | None = None) -> int:
        """Publish an already written version folder as the next version.

        ``merged`` names the source batches that this version holds.  Without it, those
        of the version before still count.
        """
        head = self.latest()
        version = 0 if head is None else head.version + 1
        if mark is None and self.mark_column:
            row = (self.spark.read.schema(self.schema).parquet(location)
                   .agg(F.max(self.mark_column)).collect()[0][0])
            mark = max((int(m) for m in (row, head.mark if head else None) if m is not None), default=None)
        if merged is None and head is not None:
            merged = head.merged
        record = Commit(version, location, mark, tag, time.time(), slices, merged)
        self._fs.create_dir(self._commit_dir, recursive=True)
        staging = f"{self._commit_dir}/.{version:020d}.{uuid.uuid4().hex}.tmp"
        with self._fs.open_output_stream(staging) as f:
            f.write(json.dumps(record.__dict__).encode("utf-8"))
        self._fs.move(staging, self._record(version))
        self._seen = version
        return version

    def commit(self, df: DataFrame, tag: str | None = None, mark: int | None = None,
               keep_slices: bool = False, merged: dict[str, list[int]] | None = None) -> int:
        """Write ``df`` as the next version and publish it; returns the version.

        ``mark`` may be passed when the caller already knows the new maximum
        of the mark column; otherwise it is read from the written data.  With
        ``keep_slices``, ``df`` replaces only the slices it holds.
        """
        location = f"{self.path}/v-{uuid.uuid4().hex}"
        rows = by_name(df, self.schema)
        if self.slice_by is None:
            rows.write.mode("errorifexists").option("compression", "zstd").parquet(location)
            return self.publish(location, mark, tag, merged=merged)
        (rows.withColumn(SLICE, self.slice_by).hint("rebalance", SLICE)
         .write.mode("errorifexists").option("compression", "zstd").partitionBy(SLICE).parquet(location))
        kept = (self.latest().slices or {}) if keep_slices else {}
        return self.publish(location, mark, tag, {**kept, **self.written_slices(location)}, merged)

    def written_slices(self, location: str) -> dict[str, str]:
        """Folder of each slice below a folder partitioned by slice."""
        fs, root = filesystem(self.spark, location)
        names = [i.base_name for i in fs.get_file_info(pafs.FileSelector(root))]
        return {n.split("=", 1)[1]: f"{location}/{n}" for n in names if n.startswith(f"{SLICE}=")}

    def adopt(self, location: str, tag: str | None = None) -> int:
        """Publish an existing Parquet dataset as the next version, without copying."""
        return self.publish(location, None, tag)
