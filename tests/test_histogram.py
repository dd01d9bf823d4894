"""Equal-width histograms against numpy.histogram, per group and with a zero range."""

from __future__ import annotations

import numpy as np

from dcflow.functions.stats import equal_width_histogram


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 3, 400), rng.normal(50, 20, 400))]
    rows += [(7, 4.0), (7, 4.0), (0, None)]
    df = spark.createDataFrame(rows, "g long, v double")
    got = equal_width_histogram(df, ["g"], "v", 10).collect()
    for g in {r[0] for r in rows}:
        values = np.array([v for k, v in rows if k == g and v is not None])
        lo, hi = values.min(), values.max()
        if hi == lo:
            lo, hi = lo - 0.5, hi + 0.5
        counts, edges = np.histogram(values, bins=10, range=(lo, hi))
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["bin"])
        assert [r["lines"] for r in mine] == counts.tolist()
        assert np.allclose([r["bin_start"] for r in mine], edges[:-1])
