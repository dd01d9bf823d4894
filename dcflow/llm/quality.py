"""Text quality from hashed word n-grams: logistic regression trained by FTRL updates.

Features are single words and pairs of neighbours, of the words themselves and
of their shapes (kinds of the first and the last characters, and whether the
word repeats), hashed into one weight table. A text's value of a feature is its
share of the text, so a score is one sparse dot product whatever the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.llm.words import mix, slices, split_words

BUCKETS = 1 << 18
# Most labelled rows that the model is fitted on, drawn evenly over all of them.
TRAINING_ROWS = 4000
EPOCHS = 4
ACCEPTED = 0.3

_KIND = np.full(256, 1, np.uint64)  # letters of other scripts
_KIND[:128] = np.arange(2, 130)  # punctuation marks count each for itself
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 1, 200, 201


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram, and the row bounds; each row starts with a constant feature."""
    words = split_words(texts)
    n = len(words.hashes)
    kind = _KIND[words.data]
    last = words.ends - 1
    same = np.zeros(n, np.uint64)
    if n:
        same[1:] = words.hashes[1:] == words.hashes[:-1]
    shape = kind[words.starts] if n else np.zeros(0, np.uint64)
    for back in range(3):
        at = np.maximum(last - back, words.starts)
        shape = shape * np.uint64(1009) + (kind[at] if n else shape)
    shape = shape * np.uint64(2) + same
    head = np.zeros(n, bool)
    head[words.first[:-1][np.diff(words.first) > 0]] = True
    before = lambda h: np.where(head, np.uint64(0), np.roll(h, 1)) * np.uint64(0x9FB21C651E98DF25)
    groups = [words.hashes, words.hashes + before(words.hashes), mix(shape + np.uint64(1 << 50)), mix(shape + before(shape))]
    found = np.empty((n, 4), np.int64)
    for k, h in enumerate(groups):
        found[:, k] = mix(h + np.uint64(k)) % np.uint64(BUCKETS - 1) + np.uint64(1)
    first = words.first * 4
    return np.insert(found.ravel(), first[:-1], 0), first + np.arange(len(first))


def fit(examples: list[tuple[float, np.ndarray, np.ndarray]], alpha: float = 0.5, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over (label, buckets, shares)."""
    z, n, w = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            label, at, share = examples[i]
            here = np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((0.1 + np.sqrt(n[at])) / alpha + l2))
            g = (1 / (1 + np.exp(-np.clip(here @ share, -30, 30))) - label) * share
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * here
            n[at] += g * g
    w = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((0.1 + np.sqrt(n)) / alpha + l2))
    return w.astype(np.float32)


def train(labelled: DataFrame) -> np.ndarray:
    """Fit on columns ``text`` and ``label`` (0 or 1); rows with a null label are left out.

    Uses at most about ``TRAINING_ROWS`` rows, chosen by a hash of the text.
    Executors turn them into features; only those reach the driver.
    """
    labelled = labelled.where("label is not null")
    share = TRAINING_ROWS / max(1, labelled.count())
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            found, first = features(part.column("text"))
            at, share = [], []
            for lo, hi in zip(first, first[1:]):
                bucket, count = np.unique(found[lo:hi], return_counts=True)
                at.append(bucket.astype(np.int32))
                share.append(np.where(bucket == 0, 1, count / max(1, hi - lo - 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [part.column("label").cast(pa.float64()), pa.array(at, pa.list_(pa.int32())), pa.array(share, pa.list_(pa.float32()))],
                names=["label", "at", "share"],
            )

    rows = sample.select("text", "label").mapInArrow(describe, "label double, at array<int>, share array<float>").toArrow()
    at, share = rows["at"].combine_chunks(), rows["share"].combine_chunks()
    return fit([(y, at[i].values.to_numpy(), share[i].values.to_numpy()) for i, y in enumerate(rows["label"].to_pylist())])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) for every row's whole ``text``; null counts as empty."""
    table = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            found, first = features(part.column("text"))
            total = np.append(0, np.cumsum(table.value[found], dtype=np.float64))
            constant = float(table.value[0])
            mean = (total[first[1:]] - total[first[:-1]] - constant) / np.maximum(1, np.diff(first) - 1)
            value = 1 / (1 + np.exp(-np.clip(mean + constant, -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(value)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train(docs.where(~held_out).join(labels, "doc_id"))
    return score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
