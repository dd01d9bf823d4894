"""Distributed statistics against brute-force pandas / numpy versions."""

from __future__ import annotations

import itertools
import json

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dcflow.operators import assignment, promotions


def _promo_input(spark, rows):
    df = spark.createDataFrame(rows, "quantity long, original_unit_price double, direct_discount_per_unit double")
    df = df.withColumn("source_seq", F.monotonically_increasing_id()).withColumn("order_id", F.lit("o"))
    df = df.withColumn("type", F.lit(1))
    df = df.withColumn("final_unit_price", F.col("original_unit_price") - F.coalesce("direct_discount_per_unit", F.lit(0.0)))
    for c in promotions.DISCOUNT_COLUMNS[1:]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    return promotions.promo_lines(df)


def test_spearman_with_ties_matches_pandas(spark):
    rng = np.random.default_rng(7)
    rows = []
    for _ in range(400):
        price = float(rng.choice([10.0, 20.0, 0.0]))
        disc = float(rng.choice([0.0, 0.0, 0.0, 1.0, 2.0, 5.0]))
        rows.append((int(rng.integers(1, 6)), price, disc if price else None))
    rows.append((None, 10.0, 1.0))
    promo = _promo_input(spark, rows)
    got = promotions.discount_spearman(promo).first()
    local = promo.select("discount_rate", "quantity").toPandas().dropna(subset=["discount_rate"])
    want = local["discount_rate"].rank().corr(local["quantity"].astype(float).rank())
    assert got["pairs"] == len(local)
    assert abs(got["spearman"] - want) < 1e-9


def test_pearson_matches_numpy(spark):
    rows = [(q, 10.0, d) for q, d in [(1, 0.0), (2, 1.0), (3, 2.5), (1, 0.5), (5, 4.0), (2, 0.0)]]
    promo = _promo_input(spark, rows)
    got = promotions.discount_pearson(promo).first()
    local = promo.select("discount_rate", "quantity").toPandas()
    want = np.corrcoef(local["discount_rate"], local["quantity"].astype(float))[0, 1]
    assert abs(got["pearson"] - want) < 1e-9


def _brute_force(classes, caps):
    """Enumerate every split of every class over its options; most lines, then least cost."""
    per_class = []
    for sig, n in classes:
        opts = json.loads(sig)
        splits = []
        for counts in itertools.product(range(n + 1), repeat=len(opts)):
            if sum(counts) <= n:
                splits.append([(int(dc), c, float(w)) for (dc, w), c in zip(opts, counts)])
        per_class.append(splits)
    best = None
    for choice in itertools.product(*per_class):
        load: dict[int, int] = {}
        for split in choice:
            for dc, c, _ in split:
                load[dc] = load.get(dc, 0) + c
        if any(load.get(dc, 0) > cap for dc, cap in caps.items()):
            continue
        lines = sum(c for split in choice for _, c, _ in split)
        cost = sum(c * w for split in choice for _, c, w in split)
        key = (-lines, round(cost, 9))
        if best is None or key < best:
            best = key
    return best


def test_min_cost_max_flow_matches_enumeration():
    rng = np.random.default_rng(3)
    for _ in range(25):
        dcs = [1, 2, 3]
        counts: dict[str, int] = {}
        for _ in range(int(rng.integers(1, 4))):
            k = int(rng.integers(1, 3))
            opts = [[int(dc), float(rng.integers(1, 9))] for dc in rng.choice(dcs, size=k, replace=False)]
            sig = json.dumps(sorted(opts))
            counts[sig] = counts.get(sig, 0) + int(rng.integers(1, 4))
        classes = list(counts.items())
        caps = {dc: int(rng.integers(0, 4)) for dc in dcs if rng.random() < 0.7}
        alloc = assignment.min_cost_max_flow(classes, caps)
        lines = sum(n for _, _, n, _ in alloc)
        cost = sum(n * w for _, _, n, w in alloc)
        assert (-lines, round(cost, 9)) == _brute_force(classes, caps)
        for sig, n in classes:
            assert sum(a[2] for a in alloc if a[0] == sig) <= n
        for dc, cap in caps.items():
            assert sum(a[2] for a in alloc if a[1] == dc) <= cap


def test_min_cost_assignment_picks_cheapest_stocked(spark):
    costs = spark.createDataFrame(
        [("l1", 1, "2018-03-01", 5.0, 1), ("l1", 2, "2018-03-01", 3.0, 1), ("l1", 3, "2018-03-01", 1.0, 0),
         ("l2", 1, "2018-03-01", 2.0, 1), ("l2", 2, "2018-03-01", 2.0, 1), ("l3", 4, "2018-03-01", 9.0, None)],
        "order_line_id string, candidate_dc long, order_date string, assignment_cost double, inventory_available long",
    )
    got = {r["order_line_id"]: r for r in assignment.min_cost_assignment(costs).collect()}
    assert set(got) == {"l1", "l2"}
    assert got["l1"]["candidate_dc"] == 2 and got["l1"]["assignment_cost"] == 3.0
    assert got["l2"]["candidate_dc"] == 1
    local = pd.DataFrame(costs.collect(), columns=costs.columns)
    assert sum(r["assignment_cost"] for r in got.values()) == local[local.inventory_available == 1].groupby(
        "order_line_id")["assignment_cost"].min().sum()
