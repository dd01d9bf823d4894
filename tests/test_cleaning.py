"""Cleaners on hand-built rows, including odd ones (padding, null tokens, repeats)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dcflow.functions.columns import clean_text
from dcflow.operators import cleaning, facts


def test_clean_text_and_promise(spark):
    rows = [
        ("  o1 ", " u1", "s1 ", " 2 ", 10.0, 8.0, 1.0, 0.5, 0.5, 0.0),
        ("nan", "None", "", "1.0", 5.0, 5.0, None, None, None, None),
        ("o3", "u3", "s3", "two", 4.0, 3.0, 0.2, 0.0, 0.0, 0.0),
    ]
    cols = ["order_id", "user_id", "sku_id", "promise", "original_unit_price", "final_unit_price",
            *cleaning.DISCOUNT_COLUMNS]
    raw = spark.createDataFrame(rows, cols)
    for c in cleaning.ORDER_LINE_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    out = {r["original_unit_price"]: r for r in cleaning.clean_order_lines(raw).collect()}
    assert out[10.0]["order_id"] == "o1" and out[10.0]["user_id"] == "u1" and out[10.0]["sku_id"] == "s1"
    assert out[10.0]["promise"] == 2 and out[5.0]["promise"] == 1 and out[4.0]["promise"] is None
    assert out[5.0]["order_id"] is None and out[5.0]["user_id"] is None and out[5.0]["sku_id"] is None
    assert out[10.0]["discount_total_per_unit"] == 2.0
    assert out[10.0]["discount_consistency_flag"] == 1
    assert out[5.0]["discount_total_per_unit"] == 0.0
    assert out[4.0]["discount_consistency_flag"] == 0


def test_clean_inventory_dedups_and_marks(spark):
    raw = spark.createDataFrame(
        [("2018-03-01", 1, " a"), ("2018-03-01", 1, "a"), ("2018-03-02", 1, "a"), ("2018-03-01", None, "b")],
        "date string, dc_id int, sku_id string",
    )
    out = sorted((r["date"], r["dc_id"], r["sku_id"], r["inventory_available"])
                 for r in cleaning.clean_inventory(raw).collect() if r["dc_id"] is not None)
    assert out == [(dt.date(2018, 3, 1), 1, "a", 1), (dt.date(2018, 3, 2), 1, "a", 1)]
    assert cleaning.clean_inventory(raw).count() == 3


def test_clean_skus_first_row_wins(spark):
    raw = spark.createDataFrame(
        [("s1", 5, 1, "b9", "x", "y", "2018-01-01", None),
         ("s1", 2, 2, "b1", "p", "q", "2018-02-01", "2018-05-01"),
         (" s2", 7, 1, "b2", "nan", "", None, None),
         (None, 1, 1, "b3", None, None, None, None)],
        "sku_id string, source_seq int, type int, brand_id string, attribute1 string, "
        "attribute2 string, activate_date string, deactivate_date string",
    )
    out = {r["sku_id"]: r for r in cleaning.clean_skus(raw).collect()}
    assert set(out) == {"s1", "s2"}
    assert out["s1"]["source_seq"] == 2 and out["s1"]["brand_id"] == "b1"
    assert out["s2"]["attribute1"] is None and out["s2"]["attribute2"] is None


def test_delivery_summary_matches_brute_force(spark):
    rows = [
        ("p1", "o1", 1, dt.datetime(2018, 3, 1, 8), dt.datetime(2018, 3, 1, 20), dt.datetime(2018, 3, 2, 9)),
        ("p2", "o1", 1, dt.datetime(2018, 3, 1, 6), None, dt.datetime(2018, 3, 3, 9)),
        ("p2", "o1", 1, dt.datetime(2018, 3, 1, 7), dt.datetime(2018, 3, 1, 21), None),
        ("p3", "o2", 2, None, None, None),
        ("p4", None, 1, dt.datetime(2018, 3, 1, 6), None, None),
    ]
    raw = spark.createDataFrame(rows, "package_id string, order_id string, type int, ship_out_time timestamp, "
                                      "arr_station_time timestamp, arr_time timestamp")
    got = {r["order_id"]: r for r in facts.delivery_summary(cleaning.clean_delivery(raw)).collect()}
    assert set(got) == {"o1", "o2"}
    for oid in ("o1", "o2"):
        mine = [r for r in rows if r[1] == oid]
        assert got[oid]["package_count"] == len({r[0] for r in mine})
        ship = [r[3] for r in mine if r[3] is not None]
        assert got[oid]["first_ship_out_time"] == (min(ship) if ship else None)
        arr = [r[5] for r in mine if r[5] is not None]
        assert got[oid]["final_arrival_time"] == (max(arr) if arr else None)


def test_outer_white_space_of_any_kind_is_trimmed(spark):
    """The same characters as in Java's Unicode white space, found without a regular expression."""
    texts = [f"{chr(i)}{chr(i)}a{chr(i)}b{chr(i)}" for i in range(1, 0x10000) if not 0xD800 <= i < 0xE000]
    df = spark.createDataFrame([(t,) for t in [*texts, " \t\n", "\u3000nan ", "a\r\n", None]], "text string")
    expected = F.regexp_replace("text", r"(?U)^\s+|\s+$", "")
    both = df.select(clean_text("text").alias("found"), F.when(~expected.isin("", "nan", "None"), expected).alias("expected"))
    assert both.where("not found <=> expected").isEmpty()
    assert "regexp" not in both.select("found")._jdf.queryExecution().optimizedPlan().toString()
