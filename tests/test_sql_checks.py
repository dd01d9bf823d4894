"""Queries compared with their SQL statements run by DuckDB over the same extracts."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

from dcflow.operators.cleaning import CLEAN_INVENTORY_SQL, CLEAN_NETWORK_SQL
from dcflow.operators.facts import DELIVERY_SUMMARY_SQL
from dcflow.operators.promotions import RECONCILE_BAD_RATIO_SQL
from dcflow.plans import queries


def _duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con.execute(sql).df()


def _same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    got = got.sort_values(keys).reset_index(drop=True)
    want = want[got.columns].sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        if pd.api.types.is_datetime64_any_dtype(got[c]):
            got[c] = got[c].astype("datetime64[us]")
            want[c] = want[c].astype("datetime64[us]")
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_delivery_summary_matches_sql(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    got = queries.delivery_summary(spark, sf_dir).toPandas()
    _same(got, _duck(sf_dir, DELIVERY_SUMMARY_SQL), ["order_id"])


def test_clean_network_matches_sql(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    got = queries.clean_network(spark, sf_dir).toPandas()
    _same(got, _duck(sf_dir, CLEAN_NETWORK_SQL), ["region_id", "dc_id"])


def test_clean_inventory_matches_sql(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    got = queries.clean_inventory(spark, sf_dir).toPandas()
    want = _duck(sf_dir, CLEAN_INVENTORY_SQL)
    got["date"] = pd.to_datetime(got["date"])
    want["date"] = pd.to_datetime(want["date"])
    _same(got.fillna({"sku_id": "", "dc_id": -1}), want.fillna({"sku_id": "", "dc_id": -1}), ["date", "dc_id", "sku_id"])


def test_reconcile_bad_ratio_matches_sql(spark, data_root):
    sf_dir = os.path.join(data_root, "sf0.01")
    got = queries.reconcile_bad_ratio(spark, sf_dir).toPandas()
    _same(got, _duck(sf_dir, RECONCILE_BAD_RATIO_SQL), ["bad_lines"])
