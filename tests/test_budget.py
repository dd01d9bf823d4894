"""Budgeted selection takes as many rows as possible."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dcflow.functions.stats import equal_width_histogram, take_within_budget, within_reach


@pytest.mark.parametrize(
    ("values", "budget"),
    [([1.0, 2.0, 3.0, 4.0, 5.0], 15.0), ([1.0, 2.0, 3.0, 4.0, 5.0], 9.5), ([2.0] * 7 + [3.0] * 4, 17.0), ([-2.0, 0.0, 0.0, 1.0, 1.5, 4.0], 1.0), ([5.0], 1.0)],
)
def test_takes_the_most_rows_that_fit(spark, values, budget):
    rows = spark.createDataFrame(list(enumerate(values)), "id long, hours double")
    taken = [r.hours for r in take_within_budget(rows, "hours", budget, "id").collect()]
    total, most = 0.0, 0
    for v in sorted(values):  # smallest first is the most that any choice can hold
        if v > 0 and total + v > budget:
            break
        total, most = total + v, most + 1
    assert len(taken) == most and sum(taken) <= budget


def test_histogram_of_nothing_has_no_rows(spark):
    empty = spark.createDataFrame([(None,)], "hours double")
    assert equal_width_histogram(empty, [], "hours", 40).count() == 0


def test_rows_beyond_the_budget_are_dropped_first(spark):
    rows = spark.range(1, 20001).select("id", (F.col("id") / 100).alias("hours"))
    kept = {r.id for r in within_reach(rows, "hours", 50.0).collect()}
    assert kept >= set(range(1, 100))  # the first 99 take 49.5 hours
    assert len(kept) < 200
    assert within_reach(rows, "hours", 1e9).count() == 20000
