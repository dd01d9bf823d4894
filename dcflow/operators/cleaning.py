"""Cleaning of the six raw extracts.

Each cleaner takes a frame already conformed to its declared schema
(``dcflow.sources.tables.conform``) and returns the typed, cleaned table.
All are single projections or one aggregate; none collects anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcflow.functions.columns import clean_text, day_from_text, flag, month_from_text, whole_number

DISCOUNT_COLUMNS = (
    "direct_discount_per_unit",
    "quantity_discount_per_unit",
    "bundle_discount_per_unit",
    "coupon_discount_per_unit",
)

ORDER_LINE_COLUMNS = (
    "source_seq", "order_id", "user_id", "sku_id", "order_date", "order_time", "quantity",
    "type", "promise", "original_unit_price", "final_unit_price", *DISCOUNT_COLUMNS,
    "gift_item", "dc_ori", "dc_des",
)


def _text_columns(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return df.withColumns({n: clean_text(n) for n in names if n in df.columns})


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Normalize text, type the promise, add discount total, price gap and consistency flag.

    No row is dropped: repeated lines and repeated (order, SKU) pairs stay.
    """
    df = _text_columns(raw, ("order_id", "user_id", "sku_id"))
    df = df.withColumn("promise", whole_number(clean_text("promise")))
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in DISCOUNT_COLUMNS), F.lit(0.0))
    gap = F.col("original_unit_price") - F.col("final_unit_price") - F.col("discount_total_per_unit")
    df = df.withColumn("discount_total_per_unit", total)
    df = df.withColumn("discount_gap", gap)
    df = df.withColumn(
        "discount_consistency_flag",
        flag(F.abs(F.col("discount_gap")) <= F.lit(1e-6)),
    )
    keep = [*ORDER_LINE_COLUMNS, "discount_total_per_unit", "discount_gap", "discount_consistency_flag"]
    extra = [c for c in df.columns if c not in keep]
    return df.select(*keep, *extra)


def clean_delivery(raw: DataFrame) -> DataFrame:
    """Trim package and order ids; times stay as they are; no deduplication."""
    df = _text_columns(raw, ("package_id", "order_id"))
    return df.select("package_id", "order_id", "type", "ship_out_time", "arr_station_time", "arr_time")


# Daily stock rows stated in SQL over the raw ``inventory`` table: distinct
# (day, DC, trimmed SKU, with '', 'nan' and 'None' as null), each available.
CLEAN_INVENTORY_SQL = """
SELECT DISTINCT
    CAST(date AS DATE) AS date,
    dc_id,
    CASE WHEN regexp_replace(sku_id, '^\\s+|\\s+$', '', 'g') IN ('', 'nan', 'None') THEN NULL
         ELSE regexp_replace(sku_id, '^\\s+|\\s+$', '', 'g') END AS sku_id,
    1 AS inventory_available
FROM inventory
"""


def inventory_rows(raw: DataFrame) -> DataFrame:
    """Stock records with day, DC and trimmed SKU, repeated ones included."""
    return raw.select(
        F.to_date("date").alias("date"),
        F.col("dc_id"),
        clean_text("sku_id").alias("sku_id"),
    )


def clean_inventory(raw: DataFrame) -> DataFrame:
    """One row per (day, DC, SKU) present, nulls as values; each marked available."""
    df = inventory_rows(raw)
    # A distinct on the three keys is a partial (map-side) aggregate, then one shuffle.
    return df.dropDuplicates(["date", "dc_id", "sku_id"]).withColumn("inventory_available", F.lit(1).cast("long"))


# Region-to-DC membership stated in SQL over the raw ``network`` table.
CLEAN_NETWORK_SQL = "SELECT DISTINCT region_id, dc_id FROM network"


def clean_network(raw: DataFrame) -> DataFrame:
    """Distinct (region, DC) membership pairs."""
    return raw.select("region_id", "dc_id").dropDuplicates(["region_id", "dc_id"])


USER_TEXT = ("user_id", "gender", "age", "marital_status")


def clean_users(raw: DataFrame) -> DataFrame:
    """Trim text, null the empty tokens, parse the first order month; no deduplication."""
    df = _text_columns(raw, USER_TEXT)
    df = df.withColumn("first_order_month", month_from_text(clean_text("first_order_month")))
    return df.select(
        "user_id", "first_order_month", "user_level", "plus", "gender", "age",
        "marital_status", "education", "city_level", "purchase_power",
    )


SKU_TEXT = ("sku_id", "brand_id", "attribute1", "attribute2", "activate_date", "deactivate_date")
SKU_COLUMNS = (
    "sku_id", "source_seq", "type", "brand_id", "attribute1", "attribute2",
    "activate_date", "deactivate_date",
)


def sku_rows(raw: DataFrame) -> DataFrame:
    """Catalogue rows with trimmed text, repeated SKUs included."""
    return _text_columns(raw, SKU_TEXT).select(*SKU_COLUMNS)


def clean_skus(raw: DataFrame) -> DataFrame:
    """One row per SKU: the row with the smallest ``source_seq`` wins whole.

    ``min_by`` over a struct is a partial aggregate, so even a SKU listed on a
    huge number of rows is reduced map-side before its single final merge.
    """
    df = sku_rows(raw).where(F.col("sku_id").isNotNull())
    rest = [c for c in SKU_COLUMNS if c != "sku_id"]
    first = df.groupBy("sku_id").agg(
        F.min_by(F.struct(*rest), F.col("source_seq")).alias("_first")
    )
    out = first.select("sku_id", *[F.col(f"_first.{c}").alias(c) for c in rest])
    return out.withColumns(
        {
            "activate_date": day_from_text("activate_date"),
            "deactivate_date": day_from_text("deactivate_date"),
        }
    )


def distinct_users(users: DataFrame) -> DataFrame:
    """Cleaned users reduced to distinct rows (identical repeats are not conflicts)."""
    return users.distinct()
