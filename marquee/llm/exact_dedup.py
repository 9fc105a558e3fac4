"""Exact deduplication by content hash, with the texts themselves compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import fold_ascii


def find_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Documents are grouped by the 128-bit MD5 of that text and by the text itself,
    so texts whose hashes collide stay apart.  ``keep`` says which doc_id of a
    group stays, ``smallest`` or ``largest``.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Rows that share a
    doc_id and text stay or go together.  Null ids stay only where a group has no
    other.  Other columns of ``docs`` are ignored.

    Copies are combined before the shuffle, so a text that fills a third of the
    table costs one row per task.  The sizes then return to the documents by a
    join on both digests, whose hot keys adaptive execution can split.
    """
    stays = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    hashed = (docs.select("doc_id", fold_ascii(F.coalesce("text", F.lit(""))).alias("text"))
              .select("doc_id", "text", F.unhex(F.md5("text")).alias("hash")))
    groups = (hashed.groupBy("hash", "text")
              .agg(stays.alias("keep_id"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (hashed.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256"))
            .join(groups, ["hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Exactly one row for each text, all columns unchanged.

    Rows are chosen one by one, so an id that comes with several texts keeps a row for
    each, and a repeated row stays once.  ``keep`` says which doc_id stays; null ids
    stay only where a text has no other.  Ties are broken by the other columns.  Each
    task cuts a text to one row before the shuffle."""
    first = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("doc.doc_id")
    text = fold_ascii(F.coalesce("text", F.lit("")))
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    tie = F.xxhash64(F.to_json(F.struct(*others))) if others else F.lit(0)
    hashed = docs.select(F.struct(*docs.columns).alias("doc"), F.unhex(F.md5(text)).alias("hash"),
                         F.sha2(text, 256).alias("text_sha256"), tie.alias("tie"))
    order = Window.partitionBy("hash", "text_sha256").orderBy(first, "doc.text", "tie")
    return hashed.withColumn("copy", F.row_number().over(order)).where("copy = 1").select("doc.*")
