"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors lie in tiles, and in a tile in blocks of similar ones. A block keeps
the largest and smallest value of each component, which bound the score of any
of its vectors. Each query takes the blocks in order of their bounds and stops
when the next bound is below its k-th score so far.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TILE = 8192
BLOCK = 256


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best k scores and ids per query; missing places have id -1."""
    strongest = np.abs(vectors).argmax(axis=1)
    order = np.lexsort((ids, np.sign(vectors[np.arange(len(ids)), strongest]), strongest))
    vectors, ids = vectors[order], ids[order]
    cuts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    plan = np.argsort(-bound, axis=1, kind="stable")
    worst = np.iinfo(np.int64).min
    best, found = np.full((len(queries), k), worst), np.full((len(queries), k), -1)
    going = np.arange(len(queries))
    for turn in range(len(cuts)):
        block = plan[going, turn]
        going = going[bound[going, block] >= best[going, -1]]
        block = plan[going, turn]
        for b in np.unique(block):
            own, span = going[block == b], slice(cuts[b], cuts[b] + BLOCK)
            score = queries[own] @ vectors[span].T
            score = np.where(query_ids[own, None] == ids[span], worst, score)
            score = np.hstack([best[own], score])
            name = np.hstack([found[own], np.broadcast_to(ids[span], (len(own), len(ids[span])))])
            top = np.lexsort((name, -np.maximum(score, worst + 1)), axis=1)[:, :k]
            best[own], found[own] = np.take_along_axis(score, top, 1), np.take_along_axis(name, top, 1)
    found[best == worst] = -1
    return best, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Best ``k`` vectors of each query by the inner product of ``floor(scale * x)``.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id, and a
    query is never its own result. Vectors that are null or empty or hold null
    or non-finite components take no part, nor do rows without a vec_id.
    Vectors of different lengths are compared only with their like. Scores are
    exact while they fit 64 bits. Every tile of queries meets every tile of
    vectors, each pair in a task of its own; only k rows per query leave it.
    """

    def clean(df: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.where("vec_id is not null and size(embedding) > 0").where(fine).select("vec_id", whole.alias("v"), F.size("embedding").alias("n"))

    vectors, queries = clean(vectors), clean(queries)
    tiles, query_tiles = (max(1, math.ceil(df.count() / TILE)) for df in (vectors, queries))

    def deal(df: DataFrame, own: str, count: int, other: str, times: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(times - 1).cast("long"))))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = right["vec_id"].to_numpy()
        best, found = _search(np.stack(right["v"]), ids, np.stack(left["v"]), left["vec_id"].to_numpy(), k)
        at, place = np.nonzero(found != -1)
        return pd.DataFrame({"query_id": ids[at], "vec_id": found[at, place], "score": best[at, place]})

    near = (
        deal(vectors, "tile", tiles, "query_tile", query_tiles).groupBy("n", "tile", "query_tile")
        .cogroup(deal(queries, "query_tile", query_tiles, "tile", tiles).groupBy("n", "tile", "query_tile"))
        .applyInPandas(meet, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
