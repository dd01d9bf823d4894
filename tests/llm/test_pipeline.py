"""The corpus pipeline stage by stage, on a small corpus with planted cases. All texts added here are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from dcflow.sources.sinks import materialize


def test_stages_take_out_what_they_should(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    leak = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("text is not null").orderBy(F.desc(F.length("text"))).first().text
    long = docs.where("lang is not null").orderBy(F.desc("n_chars"), "doc_id").first()
    planted = [
        (900_001, None, "en", "made-up", None), (900_002, "", "en", "made-up", 0), (None, long.text, long.lang, "made-up", 1),
        (900_003, long.text, long.lang, "made-up", 1), (900_004, leak, long.lang, "made-up", len(leak)),
    ]
    docs = materialize(docs.unionByName(spark.createDataFrame(planted, docs.schema)))
    ids = {r.doc_id for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = materialize(stage(spark, docs, small_dir))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept[name] <= ids
        assert name == "tokens" or docs.columns == columns
        ids = kept[name]
    assert not kept["language"] & {None, 900_001, 900_002}
    assert 900_003 in kept["language"] and 900_003 not in kept["near duplicates"]
    assert 900_004 not in kept["benchmark"]
    assert kept["tokens"] == kept["benchmark"] and len(kept["tokens"]) > 100


def test_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.isEmpty()
