"""CSV extracts: found by any of their known names, read in parallel, rows numbered in file order.

Quoted text may hold line breaks, so a line need not start a record. Whether it
does follows from the number of quotes before it in the file. Spark counts them
per block of the file, a small table carries the counts over from block to
block, and every block is then cut into records on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dcflow.sources.sinks import path_exists

# File names of each table, the first that exists is taken.
EXTRACT_NAMES = {
    "order_lines": ("orders.csv", "order.csv"),
    "delivery": ("delivery.csv",),
    "inventory": ("inventory.csv",),
    "network": ("network.csv",),
    "users": ("users.csv", "user.csv"),
    "skus": ("skus.csv", "sku.csv"),
}

# Fields that stand for "no value".
NULL_FIELDS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#NA", "#N/A",
    "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

_FORMAT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def find_extract(spark: SparkSession, folder: str, table: str) -> str:
    """Path of a table's file (or folder of part files) in a folder of extracts."""
    names = EXTRACT_NAMES.get(table, (f"{table}.csv",))
    for name in names:
        if path_exists(spark, os.path.join(folder, name)):
            return os.path.join(folder, name)
    raise FileNotFoundError(f"no file for table {table!r} in {folder}; looked for {', '.join(names)}")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of CSV files as text, without their headers and blank lines.

    Returns ``position`` (rising in file order, files by name) and ``record``. A
    quote that is never closed makes the rest of its file one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    within = Window.partitionBy("file", "block").orderBy("at")
    before = F.coalesce(F.sum(quotes).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lines = lines.withColumns({"quotes": quotes, "odd": before % 2})

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even"), F.count_if(F.col("odd") == 1).alias("other")
    )
    blocks = blocks.withColumn("flip", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    blocks = blocks.withColumn("starts", F.when(F.col("flip") == 0, F.col("even")).otherwise(F.col("other")))
    files = blocks.groupBy("file").agg(F.sum("starts").alias("records"))  # one row per file
    first = F.coalesce(F.sum("records").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("file", "block", "flip", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("offset"))
    blocks = blocks.join(files.select("file", first.alias("first")), "file")

    lines = lines.join(blocks, ["file", "block"]).withColumn("start", F.col("odd") == F.col("flip"))
    number = F.col("offset") + F.sum(F.col("start").cast("long")).over(within.rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumns({"number": number, "whole": F.col("start") & F.coalesce(F.lead("start").over(within), F.lit(False))})
    # Only records of several lines, and the last of each block, are put together by a shuffle.
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    broken = lines.where("not whole").groupBy("file", "first", "number").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"))
    records = lines.where("whole").select("file", "first", "number", "value").unionByName(broken)
    record = F.regexp_replace("value", r"\r$", "")
    return records.where(F.col("number") > 1).select((F.col("first") + F.col("number")).alias("position"), record.alias("record")).where("record != ''")


def read_csv_extract(spark: SparkSession, path: str, position: str | None = None) -> DataFrame:
    """All columns of a CSV file with a header, as text; fields of ``NULL_FIELDS`` are null.

    Commas, quotes and line breaks in quoted text survive. ``position`` names a
    column to add, or to replace, with the row's place in file order. Fields
    missing at a row's end are null, additional ones are ignored.
    """
    names = spark.read.options(**_FORMAT).csv(path).columns
    schema = ", ".join(f"_{i} string" for i in range(len(names)))
    fields = F.from_csv("record", schema, {**_FORMAT, "header": "false"})
    rows = csv_records(spark, path).select("position", fields.alias("row"))
    values = {n: F.when(~F.col(f"row._{i}").isin(*NULL_FIELDS), F.col(f"row._{i}")) for i, n in enumerate(names)}
    if position:
        values[position] = F.col("position")
    return rows.select(*[c.alias(n) for n, c in values.items()])
