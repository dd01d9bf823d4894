"""Evaluation of assignment policies against the historical baseline.

Every function accepts any assignment table with one row per line
(``order_line_id, candidate_dc, predicted_hours_to_delivery,
candidate_remote_flag``), so the same reports serve every policy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcflow.functions.stats import equal_width_histogram, join_one_row, median

POLICY_NAMES = ("service_stage1", "lexicographic_remote", "workload_proxy")

COMPARISON_COLUMNS = (
    "policy_name", "order_line_id", "baseline_candidate_dc", "baseline_predicted_hours", "baseline_remote_flag",
    "chosen_candidate_dc", "optimized_predicted_hours", "optimized_remote_flag", "hours_improvement",
    "reassigned_flag", "historical_baseline_feasible_share",
)


def policy_comparison(baseline: DataFrame, policies: dict[str, DataFrame]) -> DataFrame:
    """Baseline joined one-to-one to each policy's choice, with hours gained and moves."""
    parts = []
    for name, assignment in policies.items():
        chosen = assignment.select(
            "order_line_id",
            F.col("candidate_dc").alias("chosen_candidate_dc"),
            F.col("predicted_hours_to_delivery").alias("optimized_predicted_hours"),
            F.col("candidate_remote_flag").alias("optimized_remote_flag"),
        )
        df = baseline.join(chosen, "order_line_id", "inner").select(
            F.lit(name).alias("policy_name"),
            "order_line_id", "baseline_candidate_dc", "baseline_predicted_hours", "baseline_remote_flag",
            "chosen_candidate_dc", "optimized_predicted_hours", "optimized_remote_flag",
            (F.col("baseline_predicted_hours") - F.col("optimized_predicted_hours")).alias("hours_improvement"),
            (F.col("chosen_candidate_dc") != F.col("baseline_candidate_dc")).cast("long").alias("reassigned_flag"),
            F.col("baseline_feasible_share").alias("historical_baseline_feasible_share"),
        )
        parts.append(df)
    return reduce(DataFrame.unionByName, parts)


def policy_summary(comparison: DataFrame) -> DataFrame:
    agg = comparison.groupBy("policy_name").agg(
        F.count(F.lit(1)).cast("long").alias("comparable_order_lines"),
        F.first("historical_baseline_feasible_share").alias("historical_baseline_feasible_share"),
        F.avg("optimized_predicted_hours").alias("mean_predicted_fulfillment_hours"),
        F.avg("optimized_remote_flag").alias("remote_fulfillment_share"),
        F.sum("reassigned_flag").cast("long").alias("reassigned_order_lines"),
        F.avg("reassigned_flag").alias("reassignment_share"),
        F.avg("hours_improvement").alias("average_improvement_vs_historical_baseline"),
        F.avg(F.when(F.col("reassigned_flag") == 1, F.col("hours_improvement"))).alias("average_improvement_reassigned_only"),
    )
    meds = median(comparison, ["policy_name"], "optimized_predicted_hours", "median_predicted_fulfillment_hours")
    out = agg.join(meds, "policy_name", "left")
    return out.select(
        "policy_name", "comparable_order_lines", "historical_baseline_feasible_share",
        "mean_predicted_fulfillment_hours", "median_predicted_fulfillment_hours", "remote_fulfillment_share",
        "reassigned_order_lines", "reassignment_share", "average_improvement_vs_historical_baseline",
        "average_improvement_reassigned_only",
    )


def workload_detail(caps: DataFrame, policies: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, assignment in policies.items():
        loads = assignment.groupBy("candidate_dc").agg(F.count(F.lit(1)).alias("_load"))
        df = caps.join(loads, "candidate_dc", "left")
        load = F.coalesce(F.col("_load"), F.lit(0)).cast("long")
        parts.append(
            df.select(
                F.lit(name).alias("policy_name"),
                "candidate_dc",
                "baseline_load",
                "proxy_cap",
                load.alias("policy_load"),
                (load - F.col("baseline_load")).cast("long").alias("load_gap_vs_baseline"),
                F.greatest(load - F.col("proxy_cap"), F.lit(0.0)).alias("overload_above_proxy_cap"),
                (load >= F.col("proxy_cap") - 1e-9).cast("long").alias("hitting_proxy_cap_flag"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def workload_summary(detail: DataFrame) -> DataFrame:
    return detail.groupBy("policy_name").agg(
        F.count_if(F.col("policy_load") > 0).cast("long").alias("used_dcs"),
        F.max("policy_load").cast("long").alias("max_dc_load"),
        F.avg(F.abs("load_gap_vs_baseline")).alias("mean_abs_load_gap_vs_baseline"),
        F.sum("overload_above_proxy_cap").alias("total_overload_above_proxy_cap"),
        F.sum("hitting_proxy_cap_flag").cast("long").alias("dcs_hitting_proxy_cap"),
        F.avg("hitting_proxy_cap_flag").alias("share_dcs_hitting_proxy_cap"),
    )


def change_rate(a: DataFrame, b: DataFrame) -> DataFrame:
    """Share of lines in both assignments placed at different DCs (one row)."""
    both = a.select("order_line_id", F.col("candidate_dc").alias("_a")).join(
        b.select("order_line_id", F.col("candidate_dc").alias("_b")), "order_line_id"
    )
    return both.agg(F.avg((F.col("_a") != F.col("_b")).cast("double")).alias("assignment_change_rate"))


def assignment_changes(policies: dict[str, DataFrame]) -> DataFrame:
    names = list(policies)
    parts = []
    for i, x in enumerate(names):
        for y in names[i + 1 :]:
            parts.append(change_rate(policies[x], policies[y]).select(
                F.lit(x).alias("from_policy"), F.lit(y).alias("to_policy"), "assignment_change_rate"
            ))
    return reduce(DataFrame.unionByName, parts)


def top_dc_loads(detail: DataFrame, n: int = 12) -> DataFrame:
    """The DCs with the most baseline lines, each policy's load side by side (a top-k report)."""
    wide = detail.groupBy("candidate_dc", "baseline_load", "proxy_cap").pivot("policy_name", list(POLICY_NAMES)).agg(
        F.first("policy_load")
    )
    top = wide.orderBy(F.col("baseline_load").desc(), F.col("candidate_dc")).limit(n)
    rows = top.collect()
    spark = detail.sparkSession
    data = [
        (i + 1, r["candidate_dc"], r["baseline_load"], r["proxy_cap"], *[int(r[p] or 0) for p in POLICY_NAMES])
        for i, r in enumerate(rows)
    ]
    schema = ("rank bigint, candidate_dc bigint, baseline_load bigint, proxy_cap double, load_service_stage1 bigint, "
              "load_lexicographic_remote bigint, load_workload_proxy bigint")
    return spark.createDataFrame(data, schema)


def sample_summary(pool: DataFrame, dates: DataFrame, chosen: DataFrame, decision: DataFrame, baseline: DataFrame, status: DataFrame) -> DataFrame:
    span = dates.agg(F.min("order_date").alias("sample_period_start"), F.max("order_date").alias("sample_period_end"))
    regions = chosen.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("region_rank", "destination_region_id"))), lambda s: s["destination_region_id"].cast("string")),
            ", ",
        ).alias("top_destination_regions")
    )
    pool_n = pool.agg(F.count(F.lit(1)).cast("long").alias("sample_pool_order_lines"))
    lines = decision.select("order_line_id").distinct()
    dec_n = lines.agg(F.count(F.lit(1)).cast("long").alias("analysis_order_lines"))
    base_n = baseline.agg(F.count(F.lit(1)).cast("long").alias("comparable_order_lines"))
    feas = lines.join(status, "order_line_id").agg(F.avg("feasible_candidate_count").alias("mean_feasible_candidates"))
    out = reduce(join_one_row, [span, regions, pool_n, dec_n, base_n, feas])
    return out.select(
        "sample_period_start", "sample_period_end", "top_destination_regions", "sample_pool_order_lines",
        "analysis_order_lines", "comparable_order_lines", "mean_feasible_candidates",
    )


STATUS_LABELS = (
    (1, "historical_feasible", "historical_feasible_flag"),
    (2, "historical_present_but_inventory_blocked", "historical_present_but_inventory_blocked_flag"),
    (3, "historical_missing_from_candidate_set", "historical_missing_from_candidate_set_flag"),
)


def baseline_status_summary(decision: DataFrame, status: DataFrame) -> DataFrame:
    lines = status.join(decision.select("order_line_id").distinct(), "order_line_id", "left_semi")
    sums = lines.agg(*[F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias(name) for _, name, flag in STATUS_LABELS])
    structs = [F.struct(F.lit(i).alias("_o"), F.lit(name).alias("status"), F.col(name).alias("order_lines")) for i, name, _ in STATUS_LABELS]
    total = sum((F.col(name) for _, name, _ in STATUS_LABELS), F.lit(0))
    df = sums.select(total.alias("_total"), F.explode(F.array(*structs)).alias("_s"))
    return df.select(
        "_s.status",
        "_s.order_lines",
        F.when(F.col("_total") > 0, F.col("_s.order_lines") / F.col("_total")).alias("share"),
    )


def lexicographic_summary(service: DataFrame, lexicographic: DataFrame, tolerance: float) -> DataFrame:
    t = service.agg(F.first("service_total_hours").alias("stage_1_total_predicted_time"))
    lx = lexicographic.agg(
        F.sum("predicted_hours_to_delivery").alias("stage_2_total_predicted_time"),
        F.avg("candidate_remote_flag").alias("stage_2_remote_share"),
    )
    ch = change_rate(service, lexicographic).select(F.col("assignment_change_rate").alias("assignment_change_stage1_to_stage2"))
    out = reduce(join_one_row, [t, lx, ch])
    return out.select(
        "stage_1_total_predicted_time",
        F.lit(float(tolerance)).alias("stage_2_time_tolerance_total_hours"),
        "stage_2_total_predicted_time",
        "stage_2_remote_share",
        "assignment_change_stage1_to_stage2",
    )


def workload_policy_summary(relief: DataFrame, workload: DataFrame, gamma: float, floor: float, tolerance: float) -> DataFrame:
    a = relief.agg(
        F.first("total_overload").alias("best_total_overload_above_proxy_caps"),
        F.first("overload_lower_bound").alias("overload_lower_bound"),
    )
    b = workload.agg(
        F.sum("predicted_hours_to_delivery").alias("workload_policy_total_predicted_time"),
        F.avg("candidate_remote_flag").alias("workload_policy_remote_share"),
    )
    out = join_one_row(a, b)
    return out.select(
        F.lit(float(gamma)).alias("workload_gamma"),
        F.lit(float(floor)).alias("workload_floor_load"),
        F.lit(float(tolerance)).alias("service_tolerance_total_hours"),
        "best_total_overload_above_proxy_caps",
        "overload_lower_bound",
        "workload_policy_total_predicted_time",
        "workload_policy_remote_share",
    )


def candidate_spread(decision: DataFrame) -> DataFrame:
    return decision.groupBy("order_line_id").agg(
        F.count_distinct("candidate_dc").cast("long").alias("candidate_count"),
        F.min("predicted_hours_to_delivery").alias("min_predicted_hours"),
        F.max("predicted_hours_to_delivery").alias("max_predicted_hours"),
    ).withColumn("spread_hours", F.col("max_predicted_hours") - F.col("min_predicted_hours"))


def baseline_optimality(baseline: DataFrame, spread: DataFrame) -> DataFrame:
    df = baseline.join(spread.select("order_line_id", F.col("min_predicted_hours").alias("best_feasible_time")), "order_line_id", "left")
    gap = F.col("baseline_predicted_hours") - F.col("best_feasible_time")
    return df.select(
        "order_line_id",
        "baseline_predicted_hours",
        "best_feasible_time",
        gap.alias("time_gap_vs_best"),
        (F.abs(gap) <= F.lit(1e-8) + F.lit(1e-5) * F.abs(F.col("best_feasible_time"))).cast("long").alias("baseline_time_optimal_flag"),
    )


def local_remote_tradeoff(decision: DataFrame, status: DataFrame) -> DataFrame:
    mixed = status.where(F.col("mixed_local_remote_flag") == 1).select("order_line_id")
    df = decision.join(mixed, "order_line_id", "left_semi")
    out = df.groupBy("order_line_id").agg(
        F.min(F.when(F.col("candidate_remote_flag") == 0, F.col("predicted_hours_to_delivery"))).alias("best_local_hours"),
        F.min(F.when(F.col("candidate_remote_flag") == 1, F.col("predicted_hours_to_delivery"))).alias("best_remote_hours"),
    )
    return out.withColumn("remote_minus_local_hours", F.col("best_remote_hours") - F.col("best_local_hours"))


def remote_switch_histogram(tradeoff: DataFrame, bins: int = 40) -> DataFrame:
    return equal_width_histogram(tradeoff, [], "remote_minus_local_hours", bins, "lines")


def policy_diagnostics(
    decision: DataFrame,
    baseline: DataFrame,
    optimality: DataFrame,
    spread: DataFrame,
    tradeoff: DataFrame,
    workload: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    a = decision.select("order_line_id").distinct().agg(F.count(F.lit(1)).cast("long").alias("analysis_order_lines"))
    b = baseline.agg(F.count(F.lit(1)).cast("long").alias("comparable_order_lines"))
    c = optimality.agg(
        F.avg("baseline_time_optimal_flag").alias("share_baseline_time_optimal"),
        F.avg("time_gap_vs_best").alias("mean_time_gap_baseline_to_best"),
    )
    d = spread.agg(F.avg("spread_hours").alias("mean_spread_hours"))
    diff = F.col("remote_minus_local_hours")
    e = tradeoff.agg(
        F.avg(F.when(diff >= 0, 1.0).otherwise(0.0)).alias("share_local_beats_remote"),
        F.avg(F.when(diff < -0.1, 1.0).otherwise(0.0)).alias("share_remote_beats_local_by_0_1h"),
    )
    ov = F.col("total_overload_above_proxy_cap")
    f = workload.agg(
        F.max(F.when(F.col("policy_name") == "service_stage1", ov)).alias("service_overload"),
        F.max(F.when(F.col("policy_name") == "lexicographic_remote", ov)).alias("lexicographic_overload"),
        F.max(F.when(F.col("policy_name") == "workload_proxy", ov)).alias("workload_overload"),
    )
    g = summary.agg(F.max("average_improvement_vs_historical_baseline").alias("_best_gain"))
    out = reduce(join_one_row, [a, b, c, d, e, f, g])
    return out.select(
        "analysis_order_lines", "comparable_order_lines", "share_baseline_time_optimal",
        "mean_time_gap_baseline_to_best", "mean_spread_hours", "share_local_beats_remote",
        "share_remote_beats_local_by_0_1h", "service_overload", "lexicographic_overload", "workload_overload",
        (F.col("share_baseline_time_optimal") >= 0.8).alias("baseline_mostly_optimal"),
        (F.col("share_local_beats_remote") >= 0.95).alias("local_usually_wins"),
        (F.col("workload_overload") < F.col("service_overload")).alias("workload_relieves"),
        (F.col("_best_gain") < 1.0).alias("modest_gains"),
    )
