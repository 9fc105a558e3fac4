"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

The results carry digests of texts and token ids instead of the texts themselves."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (chat, contamination, exact_dedup, language_model, main_text, mixing, packing, periods, phrases,
                         quality, sharding, simhash, toxicity)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return table(spark, folder, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with equal texts in the same one."""
    return sharding.assign_shards(table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 4096 token ids, with digests of the packed ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(table(spark, folder, "documents"), tokenizer, with_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the
    assistant texts under the loss, per conversation."""
    windows = chat.format_conversations(conversations)
    parts = chat.read_turns(windows.withColumn("window", F.struct("window", F.length("formatted").alias("chars")))).select(
        "conv_id", F.struct(
            "window", F.size("turns").alias("n"),
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join("targets", "").alias("loss")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        "conv_id", "parts", F.array_join("parts.turns", "").alias("turns"), F.array_join("parts.loss", "").alias("loss"))

    def total(numbers: str) -> Column:
        return F.aggregate(numbers, F.lit(0).cast("long"), lambda sum_, n: sum_ + n)

    return whole.select(
        "conv_id", total("parts.n").alias("n_turns"), F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        total("parts.window.chars").alias("formatted_chars"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in few bits."""
    return simhash.group_near_copies(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the newest document of the same text."""
    return exact_dedup.find_copies(table(spark, folder, "documents"), keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, under a model of six folds out of seven."""
    held_out = fold(7) == 2
    scored = language_model.score_documents(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four folds out of five."""
    held_out = fold(5) == 0
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination.scan(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from two folds out of three."""
    held_out = fold(3) == 1
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(table(spark, folder, "documents"), labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(table(spark, folder, "documents"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of words in documents: their number, the longest one, and digests of
    all runs and of the text without the repetitions."""
    found = documents.select("doc_id", periods.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(run["length"] > best["length"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One and a half times the words of all documents, dealt over the sources by weight.
    Documents labelled as good are four times as likely to be taken early as bad ones."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    sized = table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("size"))
    weight = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    return mixing.mix_sources(sized.join(labels, "doc_id", "left").withColumn("quality", weight), weights=(3, 1, 2))
