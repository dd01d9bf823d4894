"""Distributed rank-sum test against a direct pandas computation on tied data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from dcflow.functions.stats import rank_sum_test


def _direct(x: np.ndarray, y: np.ndarray, alternative: str) -> tuple[float, float]:
    both = pd.Series(np.concatenate([x, y]))
    ranks = both.rank(method="average").to_numpy()
    n1, n2 = len(x), len(y)
    n = n1 + n2
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    ties = both.value_counts().to_numpy().astype(float)
    var = n1 * n2 / 12 * ((n + 1) - (ties**3 - ties).sum() / (n * (n - 1)))
    u = {"less": n1 * n2 - u1, "greater": u1, "two-sided": max(u1, n1 * n2 - u1)}[alternative]
    z = (u - n1 * n2 / 2 - 0.5) / math.sqrt(var)
    tail = 0.5 * math.erfc(z / math.sqrt(2))
    return u1, min(1.0, 2 * tail) if alternative == "two-sided" else tail


@pytest.mark.parametrize("alternative", ["less", "greater", "two-sided"])
def test_rank_sum_matches_direct(spark, alternative):
    rng = np.random.default_rng(11)
    x = rng.integers(0, 20, size=150).astype(float)
    y = rng.integers(3, 25, size=90).astype(float)
    rows = [(0, float(v)) for v in x] + [(1, float(v)) for v in y] + [(0, None), (2, 5.0)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = rank_sum_test(df, "g", "v", 0, 1, alternative).first()
    u1, p = _direct(x, y, alternative)
    assert got["n1"] == 150 and got["n2"] == 90
    assert abs(got["u_statistic"] - u1) < 1e-9
    assert abs(got["p_value"] - p) < 1e-12


def test_rank_sum_empty_side_is_null(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0)], "g long, v double")
    got = rank_sum_test(df, "g", "v", 0, 1, "less").first()
    assert got["n2"] == 0 and got["u_statistic"] is None and got["p_value"] is None
