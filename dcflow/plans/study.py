"""The warehouse-assignment study as one lazily built object.

The decision set is materialized once (written to the shared folder); the
policies and every evaluation read from it. Candidates are scored where they
are read: that needs one pass over the lines and no join, and the decision set
scores stocked ones only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.operators import assignment, balancing, evaluation, model
from dcflow.plans.pipeline import Processed
from dcflow.sources.sinks import materialize


class Study:
    def __init__(self, spark: SparkSession, prepared: Processed, fit: Callable[[], model.RidgeModel], scored: DataFrame | None = None):
        self.spark = spark
        self.p = prepared
        self._fit = fit
        self._scored = scored

    @cached_property
    def fitted(self) -> model.RidgeModel:
        """The delivery-time model, fitted when a table first needs its predictions."""
        return self._fit()

    @cached_property
    def lines(self) -> DataFrame:
        return self.p.order_line_with_inventory

    @cached_property
    def sample(self) -> DataFrame:
        return model.modeling_sample(self.lines)

    @cached_property
    def scored(self) -> DataFrame:
        if self._scored is not None:
            return self._scored
        return model.score_written_lines(self.p.stocked_lines, self.sample, self.fitted)

    @cached_property
    def status(self) -> DataFrame:
        return materialize(assignment.written_line_status(self.p.stocked_lines))

    @cached_property
    def decision(self) -> DataFrame:
        return materialize(assignment.decision_candidates(self.scored, self.status))

    @cached_property
    def baseline(self) -> DataFrame:
        return assignment.strict_baseline(self.decision, self.status)

    @cached_property
    def service(self) -> DataFrame:
        return materialize(assignment.service_optimum(self.decision))

    @cached_property
    def lexicographic(self) -> DataFrame:
        return materialize(assignment.lexicographic_policy(self.decision, self.service))

    @cached_property
    def caps(self) -> DataFrame:
        return balancing.workload_caps(self.baseline, self.decision)

    @cached_property
    def relief(self) -> DataFrame:
        return materialize(balancing.overload_relief(self.decision, self.caps, self.service))

    @cached_property
    def workload(self) -> DataFrame:
        return materialize(balancing.workload_policy(self.decision, self.caps, self.relief))

    def policies(self) -> dict[str, DataFrame]:
        cols = list(assignment.ASSIGNMENT_COLUMNS)
        return {
            "service_stage1": self.service.select(*cols),
            "lexicographic_remote": self.lexicographic.select(*cols),
            "workload_proxy": self.workload.select(*cols),
        }

    @cached_property
    def unassigned(self) -> DataFrame:
        """Decision lines that a policy gives no DC, one row per policy and line."""
        lines = self.decision.select("order_line_id").distinct()
        left = [lines.join(df, "order_line_id", "left_anti").select(F.lit(n).alias("policy"), "order_line_id") for n, df in self.policies().items()]
        return reduce(DataFrame.unionByName, left)

    @cached_property
    def comparison(self) -> DataFrame:
        return evaluation.policy_comparison(self.baseline, self.policies())

    @cached_property
    def summary(self) -> DataFrame:
        return evaluation.policy_summary(self.comparison)

    @cached_property
    def detail(self) -> DataFrame:
        return evaluation.workload_detail(self.caps, self.policies())

    @cached_property
    def workload_summary(self) -> DataFrame:
        return evaluation.workload_summary(self.detail)

    @cached_property
    def spread(self) -> DataFrame:
        return evaluation.candidate_spread(self.decision)

    @cached_property
    def optimality(self) -> DataFrame:
        return evaluation.baseline_optimality(self.baseline, self.spread)

    @cached_property
    def tradeoff(self) -> DataFrame:
        return evaluation.local_remote_tradeoff(self.decision, self.status)

    @cached_property
    def pool(self) -> DataFrame:
        return assignment.sample_pool(self.lines)

    def outputs(self) -> dict[str, DataFrame]:
        """Every table the study writes, by name."""
        d = self.decision
        return {
            "scored_candidates": self.scored,
            "sample_pool": self.pool,
            "historical_status": self.status,
            "decision_candidates": d.select(*assignment.DECISION_COLUMNS),
            "strict_baseline": self.baseline,
            "service_optimum": self.service,
            "lexicographic_policy": self.lexicographic,
            "workload_caps": self.caps,
            "overload_relief": self.relief,
            "workload_policy": self.workload,
            "policy_comparison": self.comparison,
            "policy_summary": self.summary,
            "workload_detail": self.detail,
            "workload_summary": self.workload_summary,
            "assignment_changes": evaluation.assignment_changes(self.policies()),
            "top_dc_loads": evaluation.top_dc_loads(self.detail),
            "sample_summary": evaluation.sample_summary(
                self.pool, assignment.selected_dates(self.lines), assignment.selected_regions(self.lines), d, self.baseline, self.status
            ),
            "baseline_status_summary": evaluation.baseline_status_summary(d, self.status),
            "lexicographic_summary": evaluation.lexicographic_summary(
                self.service, self.lexicographic, assignment.LEXICOGRAPHIC_TOLERANCE_HOURS
            ),
            "workload_policy_summary": evaluation.workload_policy_summary(
                self.relief, self.workload, balancing.WORKLOAD_GAMMA, balancing.WORKLOAD_FLOOR,
                balancing.WORKLOAD_TOLERANCE_HOURS,
            ),
            "candidate_spread": self.spread,
            "baseline_optimality": self.optimality,
            "local_remote_tradeoff": self.tradeoff,
            "remote_switch_histogram": evaluation.remote_switch_histogram(self.tradeoff),
            "policy_diagnostics": evaluation.policy_diagnostics(
                d, self.baseline, self.optimality, self.spread, self.tradeoff, self.workload_summary, self.summary
            ),
        }
