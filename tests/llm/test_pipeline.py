"""The stages in order over a small sample."""

from __future__ import annotations

import corpus_pipeline
from marquee.llm import packing


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, small_dir)
    left = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(left) < docs.count()
    assert packed.agg({"length": "max"}).first()[0] <= 4096
    lengths = {row.sequence_id: row.n for row in packed.groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "n").collect()}
    assert {row.sequence_id: len(row.ids) // 4 for row in packing.sequences(packed).collect()} == lengths
