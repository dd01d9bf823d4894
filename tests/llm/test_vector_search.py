"""Top-k search against a plain comparison of every query with every vector."""

from __future__ import annotations

import math

import numpy as np

from dcflow.llm import vector_search


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    monkeypatch.setattr(vector_search, "TILE", 100)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6) / 4]) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(60)]  # copies make ties
    odd = [(900, None), (950, []), (1000, [float("nan")] * 6), (1050, [None] * 6), (1100, [float("inf")] * 6), (None, rows[0][1])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.top_k(df, df.where("vec_id % 50 = 0")).collect()
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_k(one, one.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.top_k(one.limit(0), one.limit(0)).count() == 0
