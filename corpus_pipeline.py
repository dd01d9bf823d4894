"""Corpus cleaning as a chain of stages over the documents table.

Each stage takes (spark, docs, data_dir) and returns what the next one reads:
``run`` writes every stage's result as Parquet and reads it again. Stages know
documents by their doc_id: rows without one are dropped by the first stage, and
of rows that share one all go or all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.llm import bpe, decontaminate, jaccard_join, language_id, line_dedup
from dcflow.sources.sinks import materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the models reject, and those without a doc_id."""
    accepted = language_id.identify(docs, language_id.train(docs)).where("accepted").select("doc_id").distinct()
    return docs.join(accepted, "doc_id", "left_semi")


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that stand elsewhere already, and documents of which nothing is left."""
    kept = line_dedup.dedup_lines(docs).where("n_removed = 0 or trim(text) != ''")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles are 80 % alike."""
    first = jaccard_join.jaccard_components(docs, n=5, percent=80).where("doc_id = component_id")
    return docs.join(first.select("doc_id").distinct(), "doc_id", "left_semi")


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    items = decontaminate.prepare(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(decontaminate.find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token count and digests of every document left."""
    return bpe.encode_and_decode(docs, bpe.default_vocabulary())


STAGES = [
    ("language", known_language),
    ("lines", unique_lines),
    ("near duplicates", unique_documents),
    ("benchmark", no_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
