"""Exact distributed quantiles against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

from dcflow.functions.stats import exact_quantiles, with_buckets

PROBS = {"q10": 0.1, "median": 0.5, "q90": 0.9}


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 4, 500), rng.integers(0, 30, 500))]
    rows += [(9, 4.0), (9, 7.0), (1, None), (None, 3.0)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
    assert None not in got
    for g in {r[0] for r in rows if r[0] is not None}:
        values = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in PROBS.items():
            assert abs(got[g][name] - np.quantile(values, p)) < 1e-9
    assert got[9]["median"] == 5.5


def test_ungrouped_quantiles_match_numpy(spark):
    values = [3.0, 1.0, 1.0, 8.0, 2.0, 2.0, 2.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    got = exact_quantiles(df, [], "v", PROBS).first()
    for name, p in PROBS.items():
        assert abs(got[name] - np.quantile(values, p)) < 1e-9


def test_one_extreme_value_leaves_rows_spread(spark):
    df = spark.range(20_000).select((F.col("id") % 2).alias("g"), F.when(F.col("id") == 7, 1e12).otherwise(F.col("id")).alias("v"))
    buckets = with_buckets(df, ["g"], "v").groupBy("g", "_bucket").agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    rows = buckets.orderBy("g", "_bucket").collect()
    assert max(r.n for r in rows) < 1000
    assert all(a.hi < b.lo for a, b in zip(rows, rows[1:]) if a.g == b.g)
    got = {r.g: r.median for r in exact_quantiles(df, ["g"], "v", {"median": 0.5}).collect()}
    assert got == {0: 9999.0, 1: 10002.0}
