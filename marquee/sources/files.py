"""File sources and sinks.

Every reader binds columns by name and casts to an explicit schema; every
writer states its mode.  Appends never rewrite earlier files.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import AnalysisException


def by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types.

    A column the input lacks comes back null, so a source that drifts by
    adding or dropping columns still yields the declared shape.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a whole Parquet table, partition columns included, with ``schema``."""
    return by_name(spark.read.schema(schema).parquet(path), schema)


def incremental_scan(df: DataFrame, column: str, after: int) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``after``; 0 reads everything.

    On a table partitioned by ``column`` the predicate becomes a partition
    filter, so folders at or below the mark are never opened.
    """
    return df.where(F.col(column) > F.lit(after).cast(df.schema[column].dataType))


CSV_OPTIONS = {"header": "true", "sep": ",", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """URIs of all files at or below a path, as Spark's file metadata spells them."""
    found = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    return [re.sub("^file:/+", "file:/", uri) for uri in found]


def csv_scan(spark: SparkSession, files: list[str], schema: T.StructType, delimiter: str = ",",
             encoding: str = "UTF-8") -> tuple[DataFrame, DataFrame]:
    """Read headed delimited text files, each by its own header row.

    Gives their rows, as the schema's columns and ``path``, and the files: path, header,
    lines and the time they were modified.  Spark's CSV reader names columns by the
    first file's header, so files are read together only if their headers are equal.  Fields are
    cast by name, because a schema handed to the reader binds by position.  Quoted text
    may hold line breaks, so each file is read by one task.
    """
    source = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified")]
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    heads = (spark.read.text(list(map(unquote, files))).select("value", *source, place.alias("place"))
             .groupBy("path").agg(F.min_by("value", "place").alias("header"), F.count(F.lit(1)).alias("lines"),
                                  F.max("modified").alias("modified")).cache())
    groups = heads.groupBy("header").agg(F.collect_list("path").alias("paths")).orderBy("header").collect()
    reader = (spark.read.options(**{**CSV_OPTIONS, "sep": delimiter, "encoding": encoding})
              .option("multiLine", "true"))
    schema = T.StructType([*schema.fields, T.StructField("path", T.StringType())])
    rows = spark.createDataFrame([], schema)
    for group in groups:
        found = reader.csv(list(map(unquote, group.paths))).withColumn("path", F.col("_metadata.file_path"))
        rows = rows.unionByName(by_name(found, schema))
    return rows, heads


# Stands for a quoted empty field while reading, so that empty text stays
# distinct from an unquoted empty field, which is null.  Text of nothing but
# this character is written with one more of it.
_EMPTY_MARK = "\u0000"


def typed_csv_scan(spark: SparkSession, path: str, schema: T.StructType,
                   multiline: bool = True) -> DataFrame:
    """Read back a folder written by ``append_csv`` with its explicit schema."""
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS)
           .option("multiLine", str(multiline).lower()).option("enforceSchema", "false")
           .option("nullValue", "").option("emptyValue", _EMPTY_MARK).csv(path))
    return raw.select(*[
        F.regexp_replace(f.name, r"^\x00(\x00*)$", "$1").alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def append_csv(df: DataFrame, path: str) -> None:
    """Append headed CSV that reads back to the same rows.

    Quotes are doubled, outer spaces are kept, a null is an empty field and
    empty text is a quoted empty string, so the two stay distinct.
    """
    marked = df.select(*[
        F.regexp_replace(f.name, r"^(\x00+)$", "$1\u0000").alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    (marked.write.mode("append").options(**CSV_OPTIONS).option("nullValue", "")
     .option("emptyValue", '""').csv(path))


def json_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema."""
    return by_name(spark.read.schema(schema).option("mode", "FAILFAST").json(path), schema)


def append_json(df: DataFrame, path: str) -> None:
    """Append JSON Lines, one object per row; null members are omitted."""
    df.write.mode("append").json(path)


def read_if_exists(reader, *args) -> DataFrame | None:
    """Call a reader; a missing path gives None, any other error propagates."""
    try:
        return reader(*args)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or \
                "PATH_NOT_FOUND" in str(err):
            return None
        raise
