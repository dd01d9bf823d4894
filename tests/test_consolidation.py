"""Order consolidation against every possible choice of DCs."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import combinations

from dcflow.operators.consolidation import order_consolidation_plan, smallest_choice
from dcflow.operators.sourcing import with_options
from dcflow.plans.pipeline import clean_tables


def best_of_all(lines):
    """Fewest DCs, then fewest remote lines, over all subsets; ``lines`` are pairs of options and destination."""
    lines = [(frozenset(o), d) for o, d in lines if o]
    dcs = sorted(set().union(*[o for o, _ in lines])) if lines else []
    for size in range(len(dcs) + 1):
        remote = [sum(d not in o & set(c) for o, d in lines) for c in combinations(dcs, size) if all(o & set(c) for o, _ in lines)]
        if remote:
            return size, min(remote)


def test_smallest_choice():
    rng = random.Random(6)
    for _ in range(400):
        lines = [(rng.sample(range(9), rng.randint(1, 4)), rng.randrange(9)) for _ in range(rng.randint(1, 9))]
        local = defaultdict(int)
        for options, own in lines:
            local[own] += own in options
        chosen = set(smallest_choice(list({frozenset(o) for o, _ in lines}), local))
        remote = sum(d not in set(o) & chosen for o, d in lines)
        assert all(chosen & set(o) for o, _ in lines) and (len(chosen), remote) == best_of_all(lines)


def test_whole_orders(spark, data_root):
    c = clean_tables(spark, os.path.join(data_root, "sf0.01"))
    plan = {r.source_seq: r for r in order_consolidation_plan(c.orders, c.inventory, c.network).collect()}
    rows = with_options(c.orders, c.inventory, c.network).select("source_seq", "order_id", "dc_des", "options").collect()
    assert len(plan) == sum(r.order_id is not None for r in rows)
    orders = defaultdict(list)
    for r in rows:
        if r.order_id is not None:
            orders[r.order_id].append(r)
    for lines in orders.values():
        found = [plan[r.source_seq] for r in lines]
        assert all(p.assigned_dc in r.options if r.options else p.assigned_dc is None for p, r in zip(found, lines))
        used = {p.assigned_dc for p in found} - {None}
        remote = sum(p.assigned_dc not in (None, r.dc_des) for p, r in zip(found, lines))
        assert {(p.order_dcs, p.order_remote_lines) for p in found} == {(len(used), remote)} == {best_of_all([(r.options, r.dc_des) for r in lines])}
