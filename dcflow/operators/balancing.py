"""Workload balancing across DCs: caps from the historical baseline, overload relief
(stage A) and the fastest assignment keeping that relief (stage B).

Both stages are bounded rounds of set-wise moves, not a general solver. Per
round only DC loads (one row per DC, a fixed-size set) reach the driver; the
lines stay on executors. Each move goes from a DC above its cap to a DC with
whole-line room, so overload never grows; the moves a source or target can use
are taken cheapest first with the skew-safe ``take_first``; and stage A spends
its hour budget on the cheapest moves first. Each round's assignment is
written to the shared folder with the candidates of its lines, so a lost executor
costs one round at most and no round joins the candidates again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dcflow.functions.stats import join_one_row, take_first, take_within_budget
from dcflow.operators.assignment import ASSIGNMENT_COLUMNS
from dcflow.sources.sinks import materialize

WORKLOAD_GAMMA = 0.10
WORKLOAD_FLOOR = 10.0
WORKLOAD_TOLERANCE_HOURS = 20.0


def workload_caps(baseline: DataFrame, decision: DataFrame, gamma: float = WORKLOAD_GAMMA, floor: float = WORKLOAD_FLOOR) -> DataFrame:
    """Per candidate DC: baseline load and cap = max(floor, (1 + gamma) x load)."""
    dcs = decision.select("candidate_dc").distinct()
    loads = baseline.groupBy(F.col("baseline_candidate_dc").alias("candidate_dc")).agg(F.count(F.lit(1)).alias("_load"))
    df = dcs.join(loads, "candidate_dc", "left")
    load = F.coalesce(F.col("_load"), F.lit(0)).cast("long")
    return df.select(
        "candidate_dc",
        load.alias("baseline_load"),
        F.greatest(F.lit(float(floor)), F.lit(1.0 + gamma) * load).alias("proxy_cap"),
    )


def _loads(assignment: DataFrame, caps: dict[int, float]) -> dict[int, int]:
    rows = assignment.groupBy("candidate_dc").agg(F.count(F.lit(1)).alias("n")).collect()
    loads = {int(r["candidate_dc"]): int(r["n"]) for r in rows}
    for dc in caps:
        loads.setdefault(dc, 0)
    return loads


def overload_of(loads: dict[int, int], caps: dict[int, float]) -> float:
    return float(sum(max(loads.get(dc, 0) - cap, 0.0) for dc, cap in caps.items()))


def _caps(caps: DataFrame) -> dict[int, float]:
    return {int(r["candidate_dc"]): float(r["proxy_cap"]) for r in caps.select("candidate_dc", "proxy_cap").collect()}


def _with_options(assignment: DataFrame, decision: DataFrame) -> DataFrame:
    """Assigned lines with all their candidates beside them, so that no round has to look these up again."""
    options = decision.groupBy("order_line_id").agg(F.collect_list(F.struct(*ASSIGNMENT_COLUMNS[1:])).alias("_options"))
    return materialize(assignment.select(*ASSIGNMENT_COLUMNS).join(options, "order_line_id", "left"))


def _moves(assignment: DataFrame, out: dict[int, float], room: dict[int, float]) -> DataFrame:
    """Each line's cheapest move from a DC of ``out`` to one with ``room``.

    Among equally cheap targets a line draws one by its id, in proportion to
    their room, so that all of them fill up in the same round.
    """
    limits = assignment.sparkSession.createDataFrame(
        [({k: float(v) for k, v in out.items()}, {k: float(v) for k, v in room.items()})], "_outs map<long,double>, _ins map<long,double>"
    )
    df = assignment.crossJoin(F.broadcast(limits)).withColumn("_out", F.try_element_at("_outs", F.col("candidate_dc"))).where("_out is not null")

    def move(option: Column) -> Column:
        free = F.try_element_at("_ins", option["candidate_dc"])
        draw = (F.pmod(F.xxhash64("order_line_id", option["candidate_dc"]), F.lit(1 << 30)) + 1) / F.lit(float((1 << 30) + 1))
        return F.struct(
            (option["predicted_hours_to_delivery"] - F.col("predicted_hours_to_delivery")).alias("_extra"),
            (-F.log(draw) / free).alias("_turn"), *[option[c].alias(c) for c in ASSIGNMENT_COLUMNS[1:]], free.alias("_in"),
        )

    usable = F.filter("_options", lambda o: (o["candidate_dc"] != F.col("candidate_dc")) & F.try_element_at("_ins", o["candidate_dc"]).isNotNull())
    best = df.select("order_line_id", F.col("candidate_dc").alias("_from"), "_out", F.array_min(F.transform(usable, move)).alias("_m"))
    return best.where("_m is not null").select("order_line_id", "_from", "_out", "_m.*").drop("_turn")


def _apply(assignment: DataFrame, moves: DataFrame) -> DataFrame:
    moved = moves.select("order_line_id", F.struct(*ASSIGNMENT_COLUMNS[1:]).alias("_to"))
    now = [F.when(F.col("_to").isNotNull(), F.col("_to")[c]).otherwise(F.col(c)).alias(c) for c in ASSIGNMENT_COLUMNS[1:]]
    return assignment.join(moved, "order_line_id", "left").select("order_line_id", *now, "_options")


def overload_lower_bound(decision: DataFrame, caps: DataFrame) -> DataFrame:
    """Sum over destination regions of max(lines - total cap of the region's DCs, 0)."""
    lines = decision.groupBy("destination_region_id").agg(F.count_distinct("order_line_id").alias("_lines"))
    region_dcs = decision.select("destination_region_id", "candidate_dc").distinct().join(caps, "candidate_dc")
    cap = region_dcs.groupBy("destination_region_id").agg(F.sum("proxy_cap").alias("_cap"))
    per = lines.join(cap, "destination_region_id", "left")
    return per.agg(
        F.coalesce(F.sum(F.greatest(F.col("_lines") - F.coalesce(F.col("_cap"), F.lit(0.0)), F.lit(0.0))), F.lit(0.0)).alias(
            "overload_lower_bound"
        )
    )


def overload_relief(
    decision: DataFrame,
    caps: DataFrame,
    service: DataFrame,
    tolerance: float = WORKLOAD_TOLERANCE_HOURS,
) -> DataFrame:
    """Stage A: cut total load above the caps, total hours within T + tolerance."""
    cap = _caps(caps)
    assignment = _with_options(service, decision)
    budget = float(tolerance)
    while True:
        loads = _loads(assignment, cap)
        out = {dc: math.ceil(loads[dc] - c) for dc, c in cap.items() if loads.get(dc, 0) > c}
        room = {dc: math.floor(c - loads.get(dc, 0)) for dc, c in cap.items() if math.floor(c - loads.get(dc, 0)) >= 1}
        if not out or not room or budget <= 0:
            break
        moves = _moves(assignment, out, room)
        moves = take_first(moves, ["_from"], "_extra", F.col("_out"), "order_line_id")
        moves = take_first(moves, ["candidate_dc"], "_extra", F.col("_in"), "order_line_id")
        moves = materialize(take_within_budget(moves, "_extra", budget, "order_line_id"))
        spent = moves.agg(F.sum("_extra")).first()[0]
        if spent is None:
            break
        budget -= float(spent)
        assignment = materialize(_apply(assignment, moves))
    loads = _loads(assignment, cap)
    totals = assignment.agg(F.sum("predicted_hours_to_delivery").alias("total_hours")).withColumn(
        "total_overload", F.lit(overload_of(loads, cap))
    )
    out = join_one_row(join_one_row(assignment.drop("_options"), totals), overload_lower_bound(decision, caps))
    return out.select(*ASSIGNMENT_COLUMNS, "total_overload", "total_hours", "overload_lower_bound")


def workload_policy(decision: DataFrame, caps: DataFrame, relief: DataFrame) -> DataFrame:
    """Stage B: from stage A, move lines to faster DCs with whole-line room.

    A move never enters a DC at or above its cap, so overload cannot grow,
    and only hour-saving moves are made, so total hours only fall.
    """
    cap = _caps(caps)
    assignment = _with_options(relief, decision)
    while True:
        loads = _loads(assignment, cap)
        room = {dc: math.floor(c - loads.get(dc, 0)) for dc, c in cap.items() if math.floor(c - loads.get(dc, 0)) >= 1}
        if not room:
            break
        moves = _moves(assignment, loads, room).where(F.col("_extra") < 0)
        moves = materialize(take_first(moves, ["candidate_dc"], "_extra", F.col("_in"), "order_line_id"))
        if moves.isEmpty():
            break
        assignment = materialize(_apply(assignment, moves))
    loads = _loads(assignment, cap)
    totals = assignment.agg(F.sum("predicted_hours_to_delivery").alias("total_hours")).withColumn(
        "total_overload", F.lit(overload_of(loads, cap))
    )
    return join_one_row(assignment.drop("_options"), totals).select(*ASSIGNMENT_COLUMNS, "total_overload", "total_hours")
