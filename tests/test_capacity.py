"""Lines dealt to DCs of limited daily capacity."""

from __future__ import annotations

import json
import time

from dcflow.operators import assignment


def test_many_classes_in_one_group():
    """Every set of nine DCs with every home DC: thousands of classes take seconds."""
    classes = []
    for chosen in range(1, 512):
        dcs = [d for d in range(9) if chosen >> d & 1]
        classes += [(json.dumps([[d, float(d != home)] for d in dcs]), 1 + (chosen * 7 + home) % 40) for home in range(9)]
    total = sum(n for _, n in classes)
    caps = {d: total // 12 + 50 * d for d in range(9)}
    begin = time.process_time()
    placed = assignment.min_cost_max_flow(classes, caps)
    assert time.process_time() - begin < 30
    assert sum(n for _, _, n, _ in placed) == min(total, sum(caps.values()))
    assert all(sum(n for _, dc, n, _ in placed if dc == d) <= cap for d, cap in caps.items())


def test_shared_classes_and_lines_without_a_day(spark):
    rows = [(f"l{i:02}", dc, "2024-03-01", int(dc == 2), 1, float(dc == 2)) for i in range(20) for dc in (1, 2)]
    rows += [("free", dc, None, 0, 1, float(dc)) for dc in (1, 2)] + [("alone", 3, "2024-03-01", 0, 1, 0.0)]
    costs = spark.createDataFrame(rows, "order_line_id string, candidate_dc long, order_date string, candidate_remote_flag long, inventory_available long, assignment_cost double")
    costs = costs.withColumn("order_date", costs["order_date"].cast("date"))
    capacity = spark.sql("SELECT dc AS candidate_dc, date'2024-03-01' AS order_date, cap AS capacity FROM VALUES (1L, 7.9D), (2L, 5.0D) AS t(dc, cap)")
    regions = spark.createDataFrame([(1, 1), (1, 2)], "region_id long, dc_id long")
    found = {r.order_line_id: r for r in assignment.capacitated_assignment(costs, capacity, regions).collect()}
    assert len(found) == 22
    dcs = [found[f"l{i:02}"].candidate_dc for i in range(20)]
    assert (dcs.count(1), dcs.count(2), dcs.count(None)) == (7, 5, 8)
    assert found["free"].candidate_dc == 1 and found["free"].assignment_cost == 1.0
    assert found["alone"].candidate_dc == 3
