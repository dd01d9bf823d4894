"""Warehouse assignment: costs, cheapest and capacity-limited choices, line pools,
historical status of the shipping DC, and the service and fewest-remote policies.

Every policy is a Spark job over the candidate table. Per-line choices are
``min_by`` aggregates; a policy that couples lines through a global budget
(fewest remote lines within an hour tolerance) takes the cheapest switches
first through distributed running sums. Capacity limits per DC and day are met
exactly by a min-cost max-flow per (region, day) over line *classes*: lines
with the same set of stocked DCs and costs are interchangeable, so each group
is solved on class counts inside one executor task and the lines are then
dealt out to DCs by a range join on their position within the class.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcflow.functions.stats import cumulative_before, global_rank, join_one_row, take_within_budget
from dcflow.sources.sinks import materialize

REMOTE_PENALTY = 1.0
STOCKOUT_PENALTY = 1000.0
LEXICOGRAPHIC_TOLERANCE_HOURS = 50.0

COST_COLUMNS = (
    "order_line_id", "candidate_dc", "order_date", "candidate_remote_flag", "inventory_available", "assignment_cost",
)


class NoFeasibleCandidate(ValueError):
    """No candidate row is stocked, so nothing can be assigned."""


def candidate_costs(
    candidates: DataFrame,
    remote_penalty: float = REMOTE_PENALTY,
    stockout_penalty: float = STOCKOUT_PENALTY,
) -> DataFrame:
    """Cost of each (line, DC): remote penalty if remote plus stockout penalty if unstocked."""
    df = candidates.where(F.col("candidate_dc").isNotNull())
    cost = F.lit(remote_penalty) * F.col("candidate_remote_flag") + F.lit(stockout_penalty) * (
        F.lit(1) - F.col("inventory_available")
    )
    df = df.withColumn("assignment_cost", cost.cast("double"))
    rest = [c for c in df.columns if c not in COST_COLUMNS]
    return df.select(*COST_COLUMNS, *rest)


def _stocked(costs: DataFrame) -> DataFrame:
    return costs.where(F.col("inventory_available") == 1)


def min_cost_assignment(costs: DataFrame) -> DataFrame:
    """Cheapest stocked candidate per line (lowest DC on ties); lines without one are absent."""
    stocked = _stocked(costs)
    if stocked.isEmpty():
        raise NoFeasibleCandidate("no candidate row is stocked")
    best = stocked.groupBy("order_line_id").agg(
        F.min_by(
            F.struct("candidate_dc", "order_date", "assignment_cost"),
            F.struct("assignment_cost", "candidate_dc"),
        ).alias("_b")
    )
    return best.select(
        "order_line_id", "_b.candidate_dc", "_b.order_date", "_b.assignment_cost", F.lit(1).cast("long").alias("selected")
    )


# ---- capacity-limited assignment --------------------------------------------


def min_cost_max_flow(classes: list[tuple[str, int]], caps: dict[int, int]) -> list[tuple[str, int, int, float]]:
    """Allocate class counts to DCs: most lines first, then least total cost.

    ``classes`` holds (signature, lines) pairs, a signature being the JSON list
    of [dc, cost] options of its lines; ``caps`` limits lines per DC (absent
    means unlimited).
    All lines begin at a waiting place. The cheapest chain of moves from there
    to a DC with room is found among the DCs alone, since the best class for a
    move between two places is known, and carries as many lines as it can.
    Returns (sig, dc, lines, cost) allocations.
    """
    options = [json.loads(sig) for sig, _ in classes]
    dcs = sorted({int(dc) for opts in options for dc, _ in opts})
    column, wait = {dc: i for i, dc in enumerate(dcs)}, len(dcs)
    cost = np.full((len(classes), wait + 1), np.inf)
    for i, opts in enumerate(options):
        for dc, w in opts:
            cost[i, column[int(dc)]] = min(cost[i, column[int(dc)]], float(w))
    cost[:, wait] = 0.0
    lines = np.zeros(cost.shape, np.int64)
    lines[:, wait] = [n for _, n in classes]
    total = int(lines.sum())
    room = np.array([max(int(caps.get(dc, total)), 0) for dc in dcs], np.int64)
    # Extra cost of the cheapest move between two places, and the class that makes it.
    step, mover = np.full((wait + 1, wait + 1), np.inf), np.zeros((wait + 1, wait + 1), np.int64)

    def reprice(place: int) -> None:
        here = np.flatnonzero(lines[:, place])
        step[place] = np.inf
        if len(here):
            extra = cost[here] - cost[here, place][:, None]
            best = extra.argmin(axis=0)
            mover[place], step[place] = here[best], extra[best, np.arange(wait + 1)]
            step[place, [place, wait]] = np.inf

    reprice(wait)
    while room.any():
        dist, prev = step[wait].copy(), np.full(wait + 1, wait)
        for _ in range(wait):
            through = dist[:, None] + step
            via = through.argmin(axis=0)
            shorter = through[via, np.arange(wait + 1)] < dist - 1e-12
            if not shorter.any():
                break
            dist[shorter], prev[shorter] = through[via, np.arange(wait + 1)][shorter], via[shorter]
        end = int(np.where(room > 0, dist[:wait], np.inf).argmin())
        if room[end] <= 0 or dist[end] == np.inf:
            break
        moves, at = [], end
        while at != wait:
            moves.append((mover[prev[at], at], prev[at], at))
            at = prev[at]
        push = min(room[end], *(lines[c, a] for c, a, _ in moves))
        room[end] -= push
        changed = set()
        for c, a, b in moves:
            changed |= {b} if lines[c, b] == 0 else set()
            lines[c, a] -= push
            lines[c, b] += push
            changed |= {a} if lines[c, a] == 0 else set()
        for place in changed:
            reprice(place)
    return [(classes[i][0], dcs[j], int(lines[i, j]), float(cost[i, j])) for i, j in np.argwhere(lines[:, :wait] > 0)]


ALLOCATION_SCHEMA = "_region long, order_date date, _sig string, _parts array<struct<dc: long, cost: double, start: long, end: long>>, _split boolean"


def _allocate(classes: pd.DataFrame, caps: pd.DataFrame) -> pd.DataFrame:
    """Per class the DCs that take its lines, with the positions each of them takes."""
    columns = ["_region", "order_date", "_sig", "_parts", "_split"]
    if classes.empty:
        return pd.DataFrame(columns=columns)
    limits = {int(dc): int(c) for dc, c in zip(caps["candidate_dc"], caps["cap"])} if not caps.empty else {}
    parts: dict[str, list[dict]] = {}
    for sig, dc, n, w in min_cost_max_flow(list(zip(classes["_sig"], classes["n"])), limits):
        own = parts.setdefault(sig, [])
        start = own[-1]["end"] if own else 0
        own.append({"dc": dc, "cost": w, "start": start, "end": start + n})
    region, day, size = classes["_region"].iloc[0], classes["order_date"].iloc[0], dict(zip(classes["_sig"], classes["n"]))
    rows = [(region, day, sig, own, own[0]["end"] < size[sig]) for sig, own in parts.items()]
    return pd.DataFrame(rows, columns=columns)


def capacitated_assignment(costs: DataFrame, capacity: DataFrame, regions: DataFrame) -> DataFrame:
    """Most lines assigned, then least total cost, with at most ``floor(capacity)`` lines
    per DC and day; a DC-day without a capacity row is unlimited.

    ``regions`` maps ``candidate_dc`` to ``region_id`` (each DC in one region),
    which makes (region, day) groups independent. Lines with a null day take
    their cheapest stocked DC. Lines that cannot be placed keep a null DC.
    """
    region_of = F.broadcast(regions.select(F.col("dc_id").alias("candidate_dc"), F.col("region_id").alias("_region")))
    stocked = _stocked(costs).join(region_of, "candidate_dc", "left")
    # Written once: the classes and the lines dealt out to them are read from it.
    per_line = materialize(stocked.groupBy("order_line_id", "order_date").agg(
        F.min("_region").alias("_region"),
        F.to_json(F.array_sort(F.collect_list(F.array(F.col("candidate_dc").cast("double"), F.col("assignment_cost"))))).alias("_sig"),
        F.min(F.struct("assignment_cost", "candidate_dc")).alias("_cheapest"),
    ))
    dated = per_line.where(F.col("order_date").isNotNull())
    classes = dated.groupBy("_region", "order_date", "_sig").agg(F.count(F.lit(1)).alias("n"))
    caps = (
        capacity.select("candidate_dc", "order_date", F.floor("capacity").cast("long").alias("cap"))
        .dropDuplicates(["candidate_dc", "order_date"])
        .join(region_of, "candidate_dc", "left")
    )
    # The classes are few bytes but much work: a fixed number of partitions keeps them from being put into one task.
    tasks = int(costs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alloc = materialize(
        classes.repartition(tasks, "_region", "order_date").groupBy("_region", "order_date")
        .cogroup(caps.repartition(tasks, "_region", "order_date").groupBy("_region", "order_date"))
        .applyInPandas(_allocate, ALLOCATION_SCHEMA)
    )
    name = F.concat_ws("|", "_region", "order_date", "_sig").alias("_class")
    placed = dated.select("order_line_id", "order_date", name).join(alloc.select(name, "_parts", "_split"), "_class", "left")
    # Only lines of classes that several DCs share, or that find no room for all, need a position in their class.
    split = placed.where("_split").withColumn("_h", F.xxhash64("order_line_id").cast("double")).withColumn("_one", F.lit(1))
    split = cumulative_before(split, ["_class"], "_h", "_one", tie_cols=("order_line_id",), few_groups=True)
    own = F.get(F.filter("_parts", lambda p: (p["start"] <= F.col("_before")) & (F.col("_before") < p["end"])), 0)

    def chosen(df: DataFrame, part: Column) -> DataFrame:
        return df.select("order_line_id", "order_date", part["dc"].alias("candidate_dc"), part["cost"].alias("assignment_cost"))

    undated = per_line.where(F.col("order_date").isNull())
    return (
        chosen(placed.where("_split is null or not _split"), F.get("_parts", 0))
        .unionByName(chosen(split, own))
        .unionByName(undated.select("order_line_id", "order_date", "_cheapest.candidate_dc", "_cheapest.assignment_cost"))
    )


# ---- policy study: pool, status, decision set --------------------------------


def selected_regions(lines: DataFrame, n_dates: int | None = 14, n_regions: int | None = 5) -> DataFrame:
    """Busiest destination regions on the selected dates, ranked from 1."""
    regions = (
        lines.join(F.broadcast(selected_dates(lines, n_dates)), "order_date", "left_semi")
        .where(F.col("destination_region_id").isNotNull())
        .groupBy("destination_region_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .orderBy(F.col("_lines").desc(), F.col("destination_region_id"))
    )
    if n_regions is not None:
        regions = regions.limit(n_regions)
    rank = F.row_number().over(Window.orderBy(F.col("_lines").desc(), F.col("destination_region_id"))).cast("long")
    return regions.withColumn("region_rank", rank).drop("_lines")


def sample_pool(lines: DataFrame, n_dates: int | None = 14, n_regions: int | None = 5, n_lines: int | None = 3000) -> DataFrame:
    """Earliest dates, their busiest destination regions, then the first lines by (day, id)."""
    on_dates = lines.join(F.broadcast(selected_dates(lines, n_dates)), "order_date", "left_semi")
    regions = selected_regions(lines, n_dates, n_regions)
    pool = (
        on_dates.where(F.col("order_line_id").isNotNull())
        .join(F.broadcast(regions), "destination_region_id")
        .select("order_line_id", "order_date", "destination_region_id", "region_rank")
        .dropDuplicates(["order_line_id"])
    )
    if n_lines is not None:
        pool = pool.orderBy("order_date", "order_line_id").limit(n_lines)
    ranked = global_rank(pool, ["order_date", "order_line_id"], "pool_rank")
    return ranked.select("order_line_id", "order_date", "destination_region_id", "region_rank", "pool_rank")


def selected_dates(lines: DataFrame, n_dates: int | None = 14) -> DataFrame:
    dates = lines.where(F.col("order_date").isNotNull()).select("order_date").distinct()
    return dates.orderBy("order_date").limit(n_dates) if n_dates is not None else dates


def package_complexity(lines: DataFrame) -> DataFrame:
    proxy = F.least(F.greatest(F.coalesce("package_count", "quantity", F.lit(1).cast("long")), F.lit(1)), F.lit(6)).cast("long")
    return lines.select(
        "order_line_id", "package_count", "quantity",
        proxy.alias("package_complexity_proxy"), (proxy - 1).alias("extra_package_count"),
    )


STATUS_COLUMNS = (
    "order_line_id", "historical_in_candidate_set_flag", "historical_feasible_flag",
    "historical_missing_from_candidate_set_flag", "historical_present_but_inventory_blocked_flag",
    "feasible_candidate_count", "remote_option_values", "multi_feasible_flag", "mixed_local_remote_flag",
)


def historical_status(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Whether the DC that shipped each line was a candidate, stocked, blocked or missing."""
    match = F.col("candidate_dc") == F.col("dc_ori")
    stocked = F.col("inventory_available") == 1
    # Sets of a line's few values are built before the shuffle, which distinct counts are not.
    per_line = candidates.groupBy("order_line_id").agg(
        F.max(F.coalesce(match, F.lit(False)).cast("long")).alias("_in"),
        F.max(F.coalesce(match & stocked, F.lit(False)).cast("long")).alias("_feasible"),
        F.size(F.collect_set(F.when(stocked, F.col("candidate_dc")))).alias("_count"),
        F.size(F.collect_set(F.when(stocked, F.col("candidate_remote_flag")))).alias("_values"),
    )
    ids = lines.where(F.col("order_line_id").isNotNull()).select("order_line_id").distinct()
    return _status_flags(ids.join(per_line, "order_line_id", "left"))


def written_line_status(lines: DataFrame) -> DataFrame:
    """``historical_status`` of lines that hold their region's DCs and, of these, the stocked ones; one line per id.

    A line's candidates are counted in its own lists, so they are neither expanded nor shuffled.
    """
    local = F.array_contains("_stocked_dcs", F.col("dc_des")).cast("long")
    return _status_flags(lines.where(F.col("order_line_id").isNotNull()).select(
        "order_line_id",
        F.array_contains("_region_dcs", F.col("dc_ori")).cast("long").alias("_in"),
        F.array_contains("_stocked_dcs", F.col("dc_ori")).cast("long").alias("_feasible"),
        F.greatest(F.size("_stocked_dcs"), F.lit(0)).alias("_count"),
        (local + (F.size("_stocked_dcs") > local).cast("long")).alias("_values"),
    ))


def _status_flags(df: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    inn = F.coalesce(F.col("_in"), zero)
    feas = F.coalesce(F.col("_feasible"), zero)
    cnt = F.coalesce(F.col("_count"), zero).cast("long")
    vals = F.coalesce(F.col("_values"), zero).cast("long")
    return df.select(
        "order_line_id",
        inn.alias("historical_in_candidate_set_flag"),
        feas.alias("historical_feasible_flag"),
        (F.lit(1) - inn).cast("long").alias("historical_missing_from_candidate_set_flag"),
        ((inn == 1) & (feas == 0)).cast("long").alias("historical_present_but_inventory_blocked_flag"),
        cnt.alias("feasible_candidate_count"),
        vals.alias("remote_option_values"),
        (cnt > 1).cast("long").alias("multi_feasible_flag"),
        (vals > 1).cast("long").alias("mixed_local_remote_flag"),
    )


DECISION_COLUMNS = (
    "order_line_id", "candidate_dc", "order_date", "dc_ori", "dc_des", "candidate_remote_flag",
    "predicted_hours_to_delivery", "tie_break_rank",
)


def decision_candidates(scored: DataFrame, status: DataFrame) -> DataFrame:
    """In-region, stocked, scored candidates of lines with more than one stocked DC."""
    keep = scored.where(
        (F.col("inventory_available") == 1) & F.col("predicted_hours_to_delivery").isNotNull() & F.col("candidate_dc").isNotNull()
    )
    if "candidate_in_destination_region_flag" in scored.columns:
        keep = keep.where(F.col("candidate_in_destination_region_flag") == 1)
    multi = status.where(F.col("multi_feasible_flag") == 1).select("order_line_id")
    df = keep.join(multi, "order_line_id", "left_semi")
    rank = F.row_number().over(Window.partitionBy("order_line_id").orderBy("candidate_dc")).cast("long")
    df = df.withColumn("tie_break_rank", rank)
    rest = [c for c in ("destination_region_id",) if c in df.columns]
    return df.select(*DECISION_COLUMNS, *rest)


BASELINE_COLUMNS = (
    "order_line_id", "baseline_candidate_dc", "baseline_predicted_hours", "baseline_remote_flag", "baseline_feasible_share",
)


def strict_baseline(decision: DataFrame, status: DataFrame) -> DataFrame:
    """The shipping DC's own decision row, for lines where that DC was stocked."""
    feasible = status.where(F.col("historical_feasible_flag") == 1).select("order_line_id")
    rows = decision.where(F.col("candidate_dc") == F.col("dc_ori")).join(feasible, "order_line_id", "left_semi")
    lines = decision.select("order_line_id").distinct().join(
        status.select("order_line_id", "historical_feasible_flag"), "order_line_id", "left"
    )
    share = lines.agg(
        F.avg(F.coalesce(F.col("historical_feasible_flag"), F.lit(0)).cast("double")).alias("baseline_feasible_share")
    )
    out = join_one_row(rows, share)
    return out.select(
        "order_line_id",
        F.col("candidate_dc").alias("baseline_candidate_dc"),
        F.col("predicted_hours_to_delivery").alias("baseline_predicted_hours"),
        F.col("candidate_remote_flag").alias("baseline_remote_flag"),
        "baseline_feasible_share",
    )


ASSIGNMENT_COLUMNS = ("order_line_id", "candidate_dc", "predicted_hours_to_delivery", "candidate_remote_flag")


def fastest_choice(decision: DataFrame) -> DataFrame:
    """Per line the row with the fewest predicted hours (lowest DC on ties)."""
    best = decision.groupBy("order_line_id").agg(
        F.min_by(
            F.struct("candidate_dc", "predicted_hours_to_delivery", "candidate_remote_flag"),
            F.struct("predicted_hours_to_delivery", "candidate_dc"),
        ).alias("_b")
    )
    return best.select("order_line_id", "_b.*")


def total_hours(assignment: DataFrame) -> DataFrame:
    return assignment.agg(F.sum("predicted_hours_to_delivery").alias("_total"))


def service_optimum(decision: DataFrame) -> DataFrame:
    """Each decision line at a fastest DC; ``service_total_hours`` is the optimum T."""
    best = fastest_choice(decision)
    t = best.agg(F.sum("predicted_hours_to_delivery").alias("service_total_hours"))
    return join_one_row(best, t).select(*ASSIGNMENT_COLUMNS, "service_total_hours")


def lexicographic_policy(
    decision: DataFrame,
    service: DataFrame,
    tolerance: float = LEXICOGRAPHIC_TOLERANCE_HOURS,
) -> DataFrame:
    """Fewest remote lines with total hours within T + tolerance.

    Starting from the service optimum, each remote line with a local option
    can switch for ``best_local - chosen`` extra hours and removes exactly one
    remote line, so taking the cheapest switches first maximizes the number of
    switches that fit the budget.
    """
    local = decision.where(F.col("candidate_remote_flag") == 0).groupBy("order_line_id").agg(
        F.min_by(F.struct("candidate_dc", "predicted_hours_to_delivery", "candidate_remote_flag"),
                 F.struct("predicted_hours_to_delivery", "candidate_dc")).alias("_local")
    )
    base = service.select(*ASSIGNMENT_COLUMNS)
    switches = (
        base.where(F.col("candidate_remote_flag") == 1)
        .join(local, "order_line_id")
        .select("order_line_id", (F.col("_local.predicted_hours_to_delivery") - F.col("predicted_hours_to_delivery")).alias("_extra"), "_local")
    )
    taken = take_within_budget(switches, "_extra", float(tolerance), "order_line_id")
    moved = taken.select("order_line_id", "_local.*")
    kept = base.join(moved.select("order_line_id"), "order_line_id", "left_anti")
    out = kept.unionByName(moved.select(*ASSIGNMENT_COLUMNS))
    totals = out.agg(
        F.count_if(F.col("candidate_remote_flag") == 1).cast("long").alias("remote_lines"),
        F.sum("predicted_hours_to_delivery").alias("total_hours"),
    )
    return join_one_row(out, totals)
