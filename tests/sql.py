"""Compare query results with SQL run by DuckDB over the same extracts."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for file in os.listdir(data_dir):
        if file.endswith(".parquet"):
            path = os.path.join(data_dir, file)
            path += "/*.parquet" if os.path.isdir(path) else ""
            con.execute(f"CREATE VIEW {file[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def assert_same(found: DataFrame, data_dir: str, sql: str, keys: list[str]) -> None:
    """Same rows in any order; doubles may differ in their last digits."""
    got, want = found.toPandas(), run_sql(data_dir, sql)
    assert len(got) == len(want)
    got, want = (df.sort_values(keys).reset_index(drop=True) for df in (got, want[list(got.columns)]))
    for c in got.columns:
        if pd.api.types.is_datetime64_any_dtype(want[c]):
            got[c], want[c] = got[c].astype("datetime64[us]"), want[c].astype("datetime64[us]")
        elif pd.api.types.is_numeric_dtype(want[c]):
            got[c], want[c] = got[c].astype(float), want[c].astype(float)
        else:
            got[c], want[c] = got[c].where(got[c].notna(), None), want[c].where(want[c].notna(), None)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=1e-9)
