"""Processed line tables and the studies built on them, against SQL over whole extracts."""

from __future__ import annotations

import os

import pytest
from sql import assert_same

from dcflow.operators import facts
from dcflow.plans import queries

FACT, STOCK, CANDIDATES = facts.ORDER_LINE_FACT_SQL, facts.ORDER_LINE_WITH_INVENTORY_SQL, facts.ASSIGNMENT_CANDIDATES_SQL

TABLES = [
    (queries.order_line_fact, FACT, ["source_seq"]),
    (queries.order_line_with_inventory, STOCK, ["order_line_id"]),
    (queries.assignment_candidates, CANDIDATES, ["order_line_id", "candidate_dc"]),
    (queries.availability_counts, f"SELECT inventory_available, count(*) AS candidate_rows FROM ({CANDIDATES}) GROUP BY ALL", ["inventory_available"]),
    (
        queries.quality_checks,
        f"""SELECT 'order_line_fact' AS table_name, 'order_line_id' AS grain, count(*) AS rows, count(*) - count(DISTINCT coalesce(order_line_id, '')) AS duplicate_key_rows FROM ({FACT})
        UNION ALL SELECT 'order_line_with_inventory', 'order_line_id', count(*), count(*) - count(DISTINCT coalesce(order_line_id, '')) FROM ({FACT})
        UNION ALL SELECT 'assignment_candidates', 'order_line_id,candidate_dc', count(*), count(*) - count(DISTINCT (coalesce(order_line_id, ''), coalesce(candidate_dc, -1))) FROM ({CANDIDATES})
        UNION ALL SELECT 'delivery_summary', 'order_id', count(DISTINCT trim(order_id)), 0 FROM delivery""",
        ["table_name"],
    ),
]


@pytest.mark.parametrize(("query", "sql", "keys"), TABLES, ids=lambda v: getattr(v, "__name__", ""))
def test_table_equals_sql(spark, data_root, query, sql, keys):
    folder = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, folder), folder, sql, keys)


def test_profile_counts_what_queries_return(spark, small_dir):
    found = {r.table_name: (r.rows, r.columns) for r in queries.table_profile(spark, small_dir).collect()}
    names = {"orders": "clean_order_lines"} | {t: f"clean_{t}" for t in ("delivery", "inventory", "network", "users", "skus")}
    for table, (rows, columns) in found.items():
        df = getattr(queries, names.get(table, table))(spark, small_dir)
        assert (rows, columns) == (df.count(), len(df.columns)), table
