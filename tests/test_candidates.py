"""Candidates of order lines are described and scored without shuffling each of them."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from dcflow.operators.assignment import historical_status, written_line_status
from dcflow.operators.facts import assignment_candidates
from dcflow.operators.model import CANDIDATE_LINE_ATTRIBUTES, score_candidates, score_lines, score_written_lines
from dcflow.plans import queries

DAY = datetime.date(2018, 3, 1)


class QuantityModel:
    """Stands in for a fitted model: hours are the quantity, and one more for a remote DC."""

    def predicted_hours(self):
        return F.col("quantity") + F.col("remote_fulfillment_flag")


@pytest.fixture
def lines(spark):
    rows = [
        ("a", 1, 1, [1, 2, 3], [2, 3, 9]),
        ("b", 2, 9, [1, 2, 3], [9]),
        ("b", 2, 2, [1, 2, 3], [2]),
        ("c", 1, None, None, [1]),
        ("d", 3, 3, [1, 2, 3], None),
        (None, 1, 1, [1, 2], [1]),
    ]
    schema = "order_line_id string, dc_des long, dc_ori long, _region_dcs array<long>, _stocked_dcs array<long>"
    df = spark.createDataFrame(rows, schema)
    return df.withColumns({c: F.lit("x") for c in ("order_id", "sku_id", "user_id")} | {"order_date": F.lit(DAY), "destination_region_id": F.lit(1)})


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_status_counts_distinct_values_without_more_rows(lines):
    twice = assignment_candidates(lines)
    found = historical_status(lines, twice.union(twice))
    status = {r.order_line_id: r for r in found.collect()}
    assert {k: (r.feasible_candidate_count, r.remote_option_values) for k, r in status.items()} == {"a": (2, 1), "b": (1, 1), "c": (0, 0), "d": (0, 0)}
    assert [k for k, r in status.items() if r.historical_feasible_flag] == ["b"]
    assert "Expand" not in _plan(found)


def test_lines_are_scored_like_their_candidates(spark, lines):
    sample = spark.createDataFrame([("a", 5, 1), ("b", 7, None), ("b", 8, 2), ("d", 9, 3)], "order_line_id string, quantity long, package_count long")
    sample = sample.withColumns({c: F.lit(1) for c in CANDIDATE_LINE_ATTRIBUTES if c not in sample.columns})
    found = score_lines(lines, sample, QuantityModel())
    expected = score_candidates(assignment_candidates(lines), sample, QuantityModel())
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.count() == 3 + 2 * 2 * 3 + 3 + 2
    plan = _plan(found)
    assert plan.index("Generate") < plan.index("Join")  # lines are joined first, then expanded


def _same(found, expected) -> bool:
    return found.count() == expected.count() > 0 and found.exceptAll(expected).isEmpty()


def test_written_lines_are_described_and_scored_without_a_shuffle(spark, small_dir):
    tables = queries.written_lines(spark, small_dir)
    sample = queries.modeling_sample(spark, small_dir)
    status = written_line_status(tables.stocked_lines)
    scored = score_written_lines(tables.stocked_lines, sample, QuantityModel())
    assert _same(status, queries.historical_status(spark, small_dir))
    assert _same(scored, score_lines(queries.processed(spark, small_dir).stocked_lines, sample, QuantityModel()))
    assert not any(step in _plan(df) for df in (status, scored) for step in ("Join", "Aggregate"))
