"""Extracts without a position column keep their file order."""

from __future__ import annotations

from dcflow.operators.cleaning import clean_skus
from dcflow.sources.tables import read_raw


def test_first_row_of_a_product_wins(spark, tmp_path):
    (tmp_path / "skus.csv").write_text(
        "sku_ID,type,brand_ID,attribute1,attribute2,activate_date,deactivate_date\n"
        "s1,1,b1,3,60,2024-01-01,-\ns1,2,b2,4,70,2024-01-02,-\ns2,1,b3,-,-,-,-\n"
    )
    rows = {r["sku_id"]: r for r in clean_skus(read_raw(spark, str(tmp_path), "skus", "csv")).collect()}
    assert rows["s1"]["type"] == 1 and rows["s1"]["brand_id"] == "b1" and len(rows) == 2
