"""Raw table schemas, conformance to them, and table I/O.

Each raw extract has a declared schema. ``conform`` maps whatever arrived
(Parquet with types, or CSV with text) onto it: names are normalized, required
columns are checked, known columns are cast safely and unknown ones are kept.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dcflow.functions.columns import normalize_name, safe_double, to_timestamp_ntz, whole_number
from dcflow.sources.extracts import find_extract, read_csv_extract

S, L, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _schema(
        ("source_seq", L), ("order_id", S), ("user_id", S), ("sku_id", S),
        ("order_date", DT), ("order_time", TS), ("quantity", L), ("type", L),
        ("promise", S), ("original_unit_price", D), ("final_unit_price", D),
        ("direct_discount_per_unit", D), ("quantity_discount_per_unit", D),
        ("bundle_discount_per_unit", D), ("coupon_discount_per_unit", D),
        ("gift_item", L), ("dc_ori", L), ("dc_des", L),
    ),
    "delivery": _schema(
        ("package_id", S), ("order_id", S), ("type", L),
        ("ship_out_time", TS), ("arr_station_time", TS), ("arr_time", TS),
    ),
    "inventory": _schema(("dc_id", L), ("sku_id", S), ("date", TS)),
    "network": _schema(("region_id", L), ("dc_id", L)),
    "users": _schema(
        ("user_id", S), ("first_order_month", S), ("user_level", L), ("plus", L),
        ("gender", S), ("age", S), ("marital_status", S), ("education", L),
        ("city_level", L), ("purchase_power", L),
    ),
    "skus": _schema(
        ("source_seq", L), ("sku_id", S), ("type", L), ("brand_id", S),
        ("attribute1", S), ("attribute2", S), ("activate_date", S), ("deactivate_date", S),
    ),
    "dc_capacity": _schema(("candidate_dc", L), ("order_date", DT), ("capacity", D)),
}

# Columns a raw table must carry; the job stops when one is absent.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_lines": (
        "order_id", "user_id", "sku_id", "order_date", "order_time", "quantity", "type",
        "promise", "original_unit_price", "final_unit_price", "direct_discount_per_unit",
        "quantity_discount_per_unit", "bundle_discount_per_unit", "coupon_discount_per_unit",
        "gift_item", "dc_ori", "dc_des",
    ),
    "delivery": ("package_id", "order_id", "type", "ship_out_time", "arr_station_time", "arr_time"),
    "inventory": ("dc_id", "sku_id", "date"),
    "network": ("region_id", "dc_id"),
    "users": ("user_id",),
    "skus": ("sku_id",),
    "dc_capacity": ("candidate_dc", "order_date", "capacity"),
}

RAW_TABLES = ("order_lines", "delivery", "inventory", "network", "users", "skus")


class SchemaError(ValueError):
    """A raw table does not meet its declared schema."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names; two names normalizing alike is an error."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise SchemaError(f"columns {seen[name]!r} and {raw!r} both normalize to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def _cast(col_name: str, source: T.DataType, target: T.DataType):
    c = F.col(col_name)
    if source == target:
        return c
    if isinstance(target, T.LongType):
        return whole_number(c) if isinstance(source, T.StringType) else c.try_cast("long")
    if isinstance(target, T.DoubleType):
        return safe_double(c)
    if isinstance(target, T.TimestampNTZType):
        return to_timestamp_ntz(c)
    if isinstance(target, T.DateType):
        return c.try_cast("date")
    return c.cast(target)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project a raw frame onto its declared schema, keeping extra columns last."""
    df = normalize_columns(df)
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in REQUIRED_COLUMNS[table] if c not in present]
    if missing:
        raise SchemaError(f"table {table!r} lacks required column(s): {', '.join(missing)}")
    declared = RAW_SCHEMAS[table]
    if "source_seq" in declared.fieldNames() and "source_seq" not in present:
        # Row ids rise with the file's partitions and rows, so they keep file order.
        df = df.withColumn("source_seq", F.monotonically_increasing_id())
        present["source_seq"] = T.LongType()
    cols = []
    for field in declared.fields:
        if field.name in present:
            cols.append(_cast(field.name, present[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in declared.fieldNames()]
    return df.select(*cols, *extra)


def table_path(data_dir: str, table: str) -> str:
    """Location of a table inside a folder of extracts (Parquet file or folder)."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract and conform it to its declared schema.

    Parquet is read with its own types (projection and filters reach the scan).
    CSV is found by any of the table's known names, read as text with a header
    and cast by ``conform``; a row's place in the file gives its ``source_seq``.
    """
    if fmt == "csv":
        position = "source_seq" if "source_seq" in RAW_SCHEMAS[table].fieldNames() else None
        return conform(read_csv_extract(spark, find_extract(spark, data_dir, table), position), table)
    return conform(spark.read.parquet(table_path(data_dir, table)), table)


@dataclass(frozen=True)
class RawTables:
    """The six raw extracts a preparation run starts from."""

    order_lines: DataFrame
    delivery: DataFrame
    inventory: DataFrame
    network: DataFrame
    users: DataFrame
    skus: DataFrame


def read_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> RawTables:
    return RawTables(*(read_raw(spark, data_dir, t, fmt) for t in RAW_TABLES))
