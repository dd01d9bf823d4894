"""CSV extracts: quoted line breaks across blocks, file names, null fields. All rows are made up."""

from __future__ import annotations

import csv
import os
import random

import pytest

from dcflow.plans.jobs import ingest_csv_extracts
from dcflow.sources.extracts import NULL_FIELDS, find_extract, read_csv_extract
from dcflow.sources.sinks import job_folder, read_output
from dcflow.sources.tables import RAW_SCHEMAS, SchemaError


def write(path, header, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_survive_any_block_border(spark, tmp_path, end):
    rng = random.Random(2)
    pieces = ["a", "é", ",", '"', '""', "\n", "\r\n", " ", "x" * 40, "\\", "'"]
    rows = [[str(i), "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))), rng.choice(["", "NA", "None", "ok"])] for i in range(400)]
    path = str(tmp_path / "t.csv")
    write(path, ["id", "Text, quoted", "flag"], rows, end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = read_csv_extract(spark, path, "position").orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r[0], r[1]) for r in found] == [(i, t) for i, t, _ in rows]
    assert [r.flag for r in found] == [None if f in NULL_FIELDS else f for _, _, f in rows]


def extracts(folder, without=None):
    rows = {
        "order.csv": ("order_lines", {"order_id": " o1 ", "sku_id": "s1", "promise": "2.0", "order_time": "2024-03-01 10:00:00", "dc_ori": "3"}),
        "delivery.csv": ("delivery", {"order_id": "o1", "package_id": "p1"}),
        "inventory.csv": ("inventory", {"sku_id": "s1", "dc_id": "3", "date": "2024-03-01"}),
        "network.csv": ("network", {"region_id": "1", "dc_id": "3"}),
        "user.csv": ("users", {"user_id": "u1"}),
    }
    for name, (table, values) in rows.items():
        columns = [c for c in RAW_SCHEMAS[table].fieldNames() if c not in ("source_seq", without)]
        write(os.path.join(folder, name), columns, [[values.get(c, "NA") for c in columns]])
    # The first row of a SKU wins with all its values, nulls included.
    columns = ["sku_id", "type", "brand_id", "attribute1", "attribute2", "activate_date", "deactivate_date"]
    write(os.path.join(folder, "skus.csv"), columns, [["s1", "", "b", "one\nline, two", "-", "2024/01/02", ""], ["s1", "1", "c", "x", "y", "-", "-"]])


def test_ingest_replaces_and_names_what_is_missing(spark, tmp_path):
    source = str(tmp_path)
    extracts(source)
    for _ in range(2):
        counts = {r.table_name: (r.rows, r.null_cells) for r in ingest_csv_extracts(spark, source).collect()}
    assert {n: c[0] for n, c in counts.items()} == dict.fromkeys(("order_lines", "delivery", "inventory", "network", "users", "skus"), 1)
    assert counts["network"] == (1, 0) and counts["skus"] == (1, 2)
    folder = job_folder(spark, "ingest_csv_extracts", source)
    sku = read_output(spark, folder, "skus").first()
    assert (sku.type, sku.brand_id, sku.attribute1, str(sku.activate_date)) == (None, "b", "one\nline, two", "2024-01-02")
    assert read_output(spark, folder, "order_lines").first().promise == 2
    extracts(source, without="package_id")
    with pytest.raises(SchemaError, match="package_id"):
        ingest_csv_extracts(spark, source)
    with pytest.raises(FileNotFoundError, match="orders.csv, order.csv"):
        find_extract(spark, os.path.join(source, "elsewhere"), "order_lines")
