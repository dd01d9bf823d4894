"""Studies of baskets, sourcing, demand and raw data against their SQL, over whole extracts and odd made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from sql import assert_same

from dcflow.operators import audit, baskets, demand, lanes, promotions, sourcing
from dcflow.plans import jobs, queries
from dcflow.sources.sinks import job_folder, latest_run, read_output
from dcflow.sources.tables import RAW_SCHEMAS

STUDIES = [
    (queries.bundle_candidates, baskets.BUNDLE_CANDIDATES_SQL, ["sku_a", "sku_b"]),
    (queries.repeat_purchase_after_promotion, baskets.REPEAT_PURCHASE_AFTER_PROMOTION_SQL, ["promoted_flag"]),
    (queries.avoidable_splits, sourcing.AVOIDABLE_SPLITS_SQL, ["order_id"]),
    (queries.dc_outage_impact, sourcing.DC_OUTAGE_IMPACT_SQL, ["dc_id"]),
    (jobs.restock_plan, sourcing.RESTOCK_PLAN_SQL, ["dc_des", "sku_id"]),
    (jobs.promotion_demand_study, demand.DEMAND_SLOPES_SQL, ["seller_type"]),
    (jobs.raw_data_audit, audit.RAW_DATA_AUDIT_SQL, ["table_name", "rule"]),
    (queries.late_delivery_sources, lanes.LATE_DELIVERY_SOURCES_SQL, ["dc_ori", "stage"]),
    (jobs.lane_promise_plan, lanes.LANE_PROMISE_PLAN_SQL, ["dc_ori", "dc_des"]),
    (queries.remote_delay_effect, lanes.REMOTE_DELAY_EFFECT_SQL, ["destination"]),
    (queries.promotion_order_timing, promotions.PROMOTION_ORDER_TIMING_SQL, ["order_weekday", "order_hour"]),
    (jobs.demand_forecast, demand.DEMAND_FORECAST_SQL, ["dc_des", "sku_id"]),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """A few made-up rows with nulls, repeated rows, a DC in two regions and orders shared between DCs."""
    folder = str(tmp_path_factory.mktemp("odd"))
    day, time = dt.date(2024, 3, 1), dt.datetime(2024, 3, 1, 9)
    lines = [
        # order, buyer, product, day offset, promise, bundle discount, from, to
        ("a", "u1", "s1", 0, "2", 1.0, 1, 1), ("a", "u1", "s1", 0, "2", 0.0, 2, 1), ("a", "u1", "s2", 0, " 1.0", 3.0, 2, 1),
        ("b", "u1", "s1", 3, "-", 0.0, 3, 3), ("b ", "u1", "S1", 3, None, None, 1, 3), ("c", "u1", "s2", 9, "1", 0.0, None, 2),
        ("c", None, None, 9, "1", 0.0, 1, None), (None, "u2", "s1", 20, "1", 0.0, 1, 9), ("d", "u2", "s3", 20, "3", 0.0, 2, 2), ("d", "u2", "s1", 20, "3", 5.0, 1, 2),
    ]
    rows = {
        "order_lines": [
            {"source_seq": i, "order_id": o, "user_id": u, "sku_id": s, "order_date": day + dt.timedelta(d), "order_time": time + dt.timedelta(d), "quantity": i % 4,
             "type": i % 3, "promise": p, "original_unit_price": 10.0, "final_unit_price": 10.0 - (b or 0), "bundle_discount_per_unit": b, "dc_ori": a, "dc_des": z}
            for i, (o, u, s, d, p, b, a, z) in enumerate(lines)
        ],
        "delivery": [{"package_id": p, "order_id": o, "arr_time": t} for p, o, t in (("p", "a", time), ("p", "a", time), ("q", "a", None), ("r", "x", None), (None, None, None), (None, None, None))],
        "inventory": [{"dc_id": d, "sku_id": s, "date": time} for d, s in ((1, "s1"), (2, "s1"), (2, "s2"), (2, "s2 "), (3, "s1"), (None, None), (None, None))],
        "network": [{"region_id": r, "dc_id": d} for r, d in ((1, 1), (1, 2), (2, 2), (2, 3), (3, 7))],
        "users": [{"user_id": u, "plus": p} for u, p in (("u1", 1), ("u1 ", 1), ("u2", 0), ("u2", 1), (None, 0), (None, 1))],
        "skus": [{"source_seq": i, "sku_id": s} for i, s in enumerate(("s1", "s2", "s1", None, None))],
    }
    for table, values in rows.items():
        schema = RAW_SCHEMAS[table]
        spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize(("study", "sql", "keys"), STUDIES, ids=lambda v: getattr(v, "__name__", ""))
def test_study_equals_sql(spark, data_root, study, sql, keys):
    folder = os.path.join(data_root, "sf0.01")
    found = study(spark, folder)
    assert not found.isEmpty()
    assert_same(found, folder, sql, keys)


@pytest.mark.parametrize(("study", "sql", "keys"), STUDIES, ids=lambda v: getattr(v, "__name__", ""))
def test_odd_rows(spark, odd_dir, study, sql, keys, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRED_TOGETHER", 1)
    monkeypatch.setattr(audit, "COPIES", 1)
    assert_same(study(spark, odd_dir), odd_dir, sql, keys)


def test_quarantine_holds_every_offender(spark, odd_dir):
    report = {(r.table_name, r.rule): r.bad_rows for r in jobs.raw_data_audit(spark, odd_dir).collect()}
    rows = read_output(spark, job_folder(spark, "raw_data_audit", odd_dir), "quarantine")
    assert {(r.table_name, r.rule): r["count"] for r in rows.groupBy("table_name", "rule").count().collect()} == {k: n for k, n in report.items() if n}
    assert rows.where("rule = 'conflicting_user'").select(F.get_json_object("row", "$.user_id")).distinct().count() == 1


def test_rerun_replaces_the_plan(spark, odd_dir, tmp_path):
    folder = str(tmp_path)
    first = jobs.restock_plan(spark, odd_dir, folder)
    before = latest_run(spark, folder)
    jobs.restock_plan(spark, odd_dir, folder)
    assert latest_run(spark, folder) > before
    assert read_output(spark, folder, "restock_plan").exceptAll(first).isEmpty()
