"""Lines leave overloaded DCs for all DCs with room, within the hour budget."""

from __future__ import annotations

from dcflow.operators import assignment, balancing
from dcflow.plans import queries


def test_equal_targets_fill_up_together(spark, monkeypatch):
    """Thirteen equally fast DCs: one is far above its cap, twelve have room for the rest."""
    rows = [(f"l{i:03}", dc, 10.0, int(dc > 0), 1) for i in range(390) for dc in range(13)]
    decision = spark.createDataFrame(rows, "order_line_id string, candidate_dc long, predicted_hours_to_delivery double, candidate_remote_flag long, destination_region_id long")
    caps = spark.createDataFrame([(dc, 0, 30.5) for dc in range(13)], "candidate_dc long, baseline_load long, proxy_cap double")
    rounds, apply = [], balancing._apply
    monkeypatch.setattr(balancing, "_apply", lambda *args: rounds.append(1) or apply(*args))
    relief = balancing.overload_relief(decision, caps, assignment.service_optimum(decision))
    found = relief.collect()
    assert len({r.order_line_id for r in found}) == len(found) == 390
    assert found[0].total_overload == 0 and found[0].total_hours == 3900
    assert len(rounds) <= 6


def test_faster_dc_with_room(spark):
    """Stage B moves the lines that gain most to the faster DC, up to its cap."""
    rows = [(f"l{i}", dc, hours, 0, 1) for i in range(8) for dc, hours in ((1, 20.0), (2, 19.0 - i))]
    decision = spark.createDataFrame(rows, "order_line_id string, candidate_dc long, predicted_hours_to_delivery double, candidate_remote_flag long, destination_region_id long")
    caps = spark.createDataFrame([(1, 0, 8.0), (2, 0, 3.5)], "candidate_dc long, baseline_load long, proxy_cap double")
    found = balancing.workload_policy(decision, caps, decision.where("candidate_dc = 1")).collect()
    assert {r.order_line_id for r in found if r.candidate_dc == 2} == {"l5", "l6", "l7"}
    assert found[0].total_hours == 5 * 20 + 14 + 13 + 12 and found[0].total_overload == 0


def test_line_pool_needs_no_model(spark, small_dir, monkeypatch):
    def fit(*_):
        raise AssertionError("the pool does not depend on predictions")

    monkeypatch.setattr(queries, "_STUDIES", {})
    monkeypatch.setattr(queries, "fitted_model", fit)
    assert queries.sample_pool(spark, small_dir).count() > 0
