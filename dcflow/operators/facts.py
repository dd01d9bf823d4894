"""Processed tables: delivery timeline, order-line fact, stock features, candidates.

Shuffle plan of the fact: lines and the delivery roll-up are both hash
partitioned on ``order_id`` (the line numbering window on
``(order_id, sku_id)`` reuses that partitioning), then buyers and products are
joined on their keys (AQE broadcasts them when small at run time and splits a
hot buyer or SKU when not). Same-day stock is collapsed to one row per
``(date, sku_id)`` carrying the array of stocked DCs, so a single join answers
destination stock, shipping-DC stock, regional availability and candidate stock.
The region network is a fixed-size dimension and is broadcast after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dcflow.functions.columns import flag, hours_between
from dcflow.functions.joins import bounded_broadcast, key_violations, require_unique
from dcflow.operators.cleaning import distinct_users

# Column lists of the processed tables as published.
DELIVERY_SUMMARY_COLUMNS = (
    "order_id", "package_count", "first_ship_out_time", "first_arr_station_time", "final_arrival_time",
)

FACT_COLUMNS = (
    "order_line_id", "source_seq", "order_id", "user_id", "sku_id", "order_date", "order_time",
    "quantity", "type", "type_sku", "promise", "dc_ori", "dc_des", "user_level", "plus",
    "city_level", "purchase_power", "package_count", "first_ship_out_time", "final_arrival_time",
    "gross_merchandise_value", "net_merchandise_value", "discount_rate", "is_discounted",
    "remote_fulfillment_flag", "order_hour", "order_weekday", "order_weekend_flag",
    "promise_days", "delivery_logged_flag", "hours_to_ship", "hours_to_delivery",
)

INVENTORY_FEATURE_COLUMNS = (
    "destination_region_id", "inventory_at_dc_des", "inventory_at_dc_ori",
    "num_available_dcs_in_region", "any_inventory_in_region", "local_available_but_remote_shipped",
)

CANDIDATE_COLUMNS = (
    "order_line_id", "order_id", "sku_id", "user_id", "order_date", "dc_des", "dc_ori",
    "destination_region_id", "candidate_dc", "candidate_in_destination_region_flag",
    "candidate_remote_flag", "inventory_available",
)

GRAINS = {
    "delivery_summary": ("order_id",),
    "order_line_fact": ("order_line_id",),
    "order_line_with_inventory": ("order_line_id",),
    "assignment_candidates": ("order_line_id", "candidate_dc"),
}


# The per-order delivery timeline stated in SQL over the raw ``delivery`` table
# (text trimmed, the tokens '', 'nan' and 'None' read as null), used to check
# ``delivery_summary`` independently.
DELIVERY_SUMMARY_SQL = """
WITH cleaned AS (
    SELECT
        CASE WHEN regexp_replace(order_id, '^\\s+|\\s+$', '', 'g') IN ('', 'nan', 'None') THEN NULL
             ELSE regexp_replace(order_id, '^\\s+|\\s+$', '', 'g') END AS order_id,
        CASE WHEN regexp_replace(package_id, '^\\s+|\\s+$', '', 'g') IN ('', 'nan', 'None') THEN NULL
             ELSE regexp_replace(package_id, '^\\s+|\\s+$', '', 'g') END AS package_id,
        ship_out_time, arr_station_time, arr_time
    FROM delivery
)
SELECT order_id,
       count(DISTINCT package_id) AS package_count,
       min(ship_out_time) AS first_ship_out_time,
       min(arr_station_time) AS first_arr_station_time,
       max(arr_time) AS final_arrival_time
FROM cleaned
WHERE order_id IS NOT NULL
GROUP BY order_id
"""


def delivery_summary(delivery: DataFrame) -> DataFrame:
    """One timeline row per order: distinct packages, first ship-out and station, last arrival."""
    return (
        delivery.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_distinct("package_id").alias("package_count"),
            F.min("ship_out_time").alias("first_ship_out_time"),
            F.min("arr_station_time").alias("first_arr_station_time"),
            F.max("arr_time").alias("final_arrival_time"),
        )
    )


def join_cardinality_check(users: DataFrame, skus: DataFrame, network: DataFrame) -> DataFrame:
    """Keys breaking the many-to-one joins: buyers, products and DC-to-region membership."""
    return (
        key_violations(distinct_users(users), ["user_id"], "users.user_id")
        .unionByName(key_violations(skus, ["sku_id"], "skus.sku_id"))
        .unionByName(key_violations(network, ["dc_id"], "network.dc_id"))
    )


def _line_ids(lines: DataFrame) -> DataFrame:
    """``order_id_sku_id_k`` with k numbering repeats of the pair by ``source_seq``."""
    w = Window.partitionBy("order_id", "sku_id").orderBy("source_seq")
    k = (F.row_number().over(w) - 1).cast("string")
    return lines.withColumn(
        "order_line_id", F.concat(F.col("order_id"), F.lit("_"), F.col("sku_id"), F.lit("_"), k)
    )


def order_line_fact(
    lines: DataFrame,
    users: DataFrame,
    skus: DataFrame,
    summary: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """One row per clean order line, with buyer, product and delivery timeline.

    ``strict`` stops the build when buyers or products repeat a key after
    cleaning, since a many-to-many join would multiply lines.
    """
    users_d = distinct_users(users)
    if strict:
        require_unique(users_d, ["user_id"], "users.user_id")
        require_unique(skus, ["sku_id"], "skus.sku_id")

    sku_side = skus.select(
        "sku_id",
        F.col("type").alias("type_sku"),
        F.col("source_seq").alias("source_seq_sku"),
        *[c for c in skus.columns if c not in ("sku_id", "type", "source_seq")],
    )
    user_side = users_d
    timeline = summary.withColumn("_logged", F.lit(1).cast("long"))

    df = lines.join(timeline, "order_id", "left")
    df = _line_ids(df)
    df = df.join(user_side, "user_id", "left").join(sku_side, "sku_id", "left")

    remote = F.col("dc_ori") != F.col("dc_des")
    weekday = F.weekday("order_time")
    df = df.withColumns(
        {
            "gross_merchandise_value": F.col("quantity") * F.col("original_unit_price"),
            "net_merchandise_value": F.col("quantity") * F.col("final_unit_price"),
            "discount_rate": F.when(
                F.col("original_unit_price") != 0,
                F.col("discount_total_per_unit") / F.col("original_unit_price"),
            ),
            "is_discounted": flag(F.col("discount_total_per_unit") > 0),
            "remote_fulfillment_flag": flag(remote),
            "order_hour": F.hour("order_time").cast("long"),
            "order_weekday": weekday.cast("long"),
            "order_weekend_flag": F.coalesce(flag(weekday >= 5), F.lit(0).cast("long")),
            "promise_days": F.col("promise"),
            "delivery_logged_flag": F.coalesce(F.col("_logged"), F.lit(0).cast("long")),
            "hours_to_ship": hours_between("first_ship_out_time", "order_time"),
            "hours_to_delivery": hours_between("final_arrival_time", "order_time"),
        }
    ).drop("_logged")
    rest = [c for c in df.columns if c not in FACT_COLUMNS]
    return df.select(*FACT_COLUMNS, *rest)


@dataclass(frozen=True)
class NetworkLookups:
    """Broadcastable views of the region network."""

    dc_region: DataFrame  # dc_id -> region_id
    region_dcs: DataFrame  # region_id -> array of its DCs


def network_lookups(network: DataFrame, strict: bool = True) -> NetworkLookups:
    """DC-to-region map and region DC lists; a DC in two regions is an error when strict."""
    pairs = network.where(F.col("dc_id").isNotNull() & F.col("region_id").isNotNull()).distinct()
    if strict:
        require_unique(pairs, ["dc_id"], "network.dc_id")
    dc_region = bounded_broadcast(pairs.select(F.col("dc_id").alias("_dc"), F.col("region_id").alias("destination_region_id")))
    region_dcs = bounded_broadcast(
        pairs.groupBy(F.col("region_id").alias("destination_region_id")).agg(
            F.array_sort(F.collect_set("dc_id")).alias("_region_dcs")
        )
    )
    return NetworkLookups(dc_region, region_dcs)


def stock_by_day(inventory: DataFrame) -> DataFrame:
    """One row per (day, SKU) with the sorted array of DCs holding stock that day."""
    return (
        inventory.where(F.col("date").isNotNull() & F.col("dc_id").isNotNull() & F.col("sku_id").isNotNull())
        .groupBy(F.col("date").alias("_stock_date"), F.col("sku_id").alias("_stock_sku"))
        .agg(F.array_sort(F.collect_set("dc_id")).alias("_stocked_dcs"))
    )


def line_stock(fact: DataFrame, inventory: DataFrame, lookups: NetworkLookups) -> DataFrame:
    """Fact lines with destination region, the region's DCs and the DCs stocked that day."""
    stock = stock_by_day(inventory)
    df = fact.join(
        stock,
        (fact["order_date"] == stock["_stock_date"]) & (fact["sku_id"] == stock["_stock_sku"]),
        "left",
    ).drop("_stock_date", "_stock_sku")
    df = df.join(lookups.dc_region, df["dc_des"] == lookups.dc_region["_dc"], "left").drop("_dc")
    return df.join(lookups.region_dcs, "destination_region_id", "left")


def _stocked(dc: str) -> F.Column:
    return F.coalesce(flag(F.array_contains(F.col("_stocked_dcs"), F.col(dc))), F.lit(0).cast("long"))


def with_stock_features(stocked_lines: DataFrame) -> DataFrame:
    """Lines with same-day stock at destination, shipping DC and across the region beside their lists of DCs."""
    n_region = F.coalesce(
        F.size(F.array_intersect(F.col("_stocked_dcs"), F.col("_region_dcs"))).cast("long"),
        F.lit(0).cast("long"),
    )
    df = stocked_lines.withColumns(
        {
            "inventory_at_dc_des": _stocked("dc_des"),
            "inventory_at_dc_ori": _stocked("dc_ori"),
            "num_available_dcs_in_region": n_region,
        }
    )
    return df.withColumns(
        {
            "any_inventory_in_region": flag(F.col("num_available_dcs_in_region") > 0),
            # Three-valued AND: 0 wins over null, null stays when the other side is 1.
            "local_available_but_remote_shipped": flag(
                (F.col("inventory_at_dc_des") == 1) & (F.col("remote_fulfillment_flag") == 1)
            ),
        }
    )


def order_line_with_inventory(stocked_lines: DataFrame) -> DataFrame:
    """Fact lines plus same-day stock at destination, shipping DC and across the region."""
    df = with_stock_features(stocked_lines)
    rest = [c for c in df.columns if c not in FACT_COLUMNS and c not in INVENTORY_FEATURE_COLUMNS and not c.startswith("_")]
    return df.select(*FACT_COLUMNS, *INVENTORY_FEATURE_COLUMNS, *rest)


def assignment_candidates(stocked_lines: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """Each line expanded to every DC of its destination region, with stock that day.

    A line without a region keeps one row with a null DC. The expansion is a
    narrow ``explode`` after the single stock join; no extra shuffle. Other
    ``attributes`` of the lines are kept on request. Lines written without the
    ids of their order, product and buyer give candidates without these.
    """
    ids = [c for c in ("order_id", "sku_id", "user_id") if c in stocked_lines.columns]
    df = stocked_lines.select(
        "order_line_id", *ids, "order_date", "dc_des", "dc_ori",
        "destination_region_id", "_stocked_dcs", *attributes,
        F.explode_outer("_region_dcs").alias("candidate_dc"),
    )
    return df.select(
        "order_line_id", *ids, "order_date", "dc_des", "dc_ori",
        "destination_region_id", "candidate_dc",
        F.lit(1).cast("long").alias("candidate_in_destination_region_flag"),
        F.when(F.col("candidate_dc").isNotNull(), flag(F.col("candidate_dc") != F.col("dc_des"))).alias(
            "candidate_remote_flag"
        ),
        _stocked("candidate_dc").alias("inventory_available"),
        *attributes,
    )


def grain_check(df: DataFrame, table_name: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows and rows beyond the first per grain-key tuple (a null counts as a value)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*keys)).alias("_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("grain"),
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("duplicate_key_rows"),
    )


def table_profile_row(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long"),
        F.lit(len(df.columns)).cast("long").alias("columns"),
    )


def availability_counts(candidates: DataFrame) -> DataFrame:
    """Candidate rows per stock availability value, null included."""
    return candidates.groupBy("inventory_available").agg(F.count(F.lit(1)).cast("long").alias("candidate_rows"))


# The processed tables stated in SQL over the raw ones.
_FACT_SQL = """
WITH summary AS (
    SELECT nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, min(ship_out_time) AS first_ship_out_time, max(arr_time) AS final_arrival_time,
           count(DISTINCT nullif(nullif(nullif(trim(package_id), ''), 'nan'), 'None')) AS package_count FROM delivery GROUP BY 1
), lines AS (
    SELECT * REPLACE (nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, nullif(nullif(nullif(trim(user_id), ''), 'nan'), 'None') AS user_id,
                      nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id,
                      CAST(CASE WHEN regexp_full_match(trim(promise), '[+-]?[0-9]+(\\.0*)?') THEN CAST(trim(promise) AS DOUBLE) END AS BIGINT) AS promise),
           coalesce(direct_discount_per_unit, 0) + coalesce(quantity_discount_per_unit, 0) + coalesce(bundle_discount_per_unit, 0) + coalesce(coupon_discount_per_unit, 0) AS discount
    FROM order_lines
), buyers AS (SELECT DISTINCT nullif(nullif(nullif(trim(user_id), ''), 'nan'), 'None') AS user_id, user_level, plus, city_level, purchase_power FROM users),
products AS (SELECT nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id, arg_min(coalesce(type, -1), source_seq) AS type_sku FROM skus GROUP BY 1),
fact AS (
    SELECT order_id || '_' || sku_id || '_' || (row_number() OVER (PARTITION BY order_id, sku_id ORDER BY source_seq) - 1) AS order_line_id,
           source_seq, order_id, user_id, sku_id, order_date, order_time, quantity, type, nullif(type_sku, -1) AS type_sku, promise, dc_ori, dc_des,
           user_level, plus, city_level, purchase_power, package_count, first_ship_out_time, final_arrival_time,
           quantity * original_unit_price AS gross_merchandise_value, quantity * final_unit_price AS net_merchandise_value,
           discount / nullif(original_unit_price, 0) AS discount_rate, CAST(discount > 0 AS INT) AS is_discounted, CAST(dc_ori <> dc_des AS INT) AS remote_fulfillment_flag,
           hour(order_time) AS order_hour, isodow(order_time) - 1 AS order_weekday, CAST(coalesce(isodow(order_time) > 5, false) AS INT) AS order_weekend_flag,
           promise AS promise_days, CAST(package_count IS NOT NULL AS INT) AS delivery_logged_flag,
           (epoch_us(first_ship_out_time) - epoch_us(order_time)) / 3.6e9 AS hours_to_ship, (epoch_us(final_arrival_time) - epoch_us(order_time)) / 3.6e9 AS hours_to_delivery
    FROM lines LEFT JOIN summary USING (order_id) LEFT JOIN buyers USING (user_id) LEFT JOIN products USING (sku_id)
)
"""
ORDER_LINE_FACT_SQL = _FACT_SQL + "SELECT * FROM fact"

_STOCK_SQL = _FACT_SQL + """
, stock AS (SELECT DISTINCT CAST(date AS DATE) AS day, dc_id, nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id FROM inventory),
regions AS (SELECT DISTINCT region_id, dc_id FROM network)
"""
ORDER_LINE_WITH_INVENTORY_SQL = _STOCK_SQL + """
, stocked AS (
    SELECT order_line_id, r.region_id AS destination_region_id, remote_fulfillment_flag, hours_to_delivery,
           CAST(EXISTS (FROM stock s WHERE s.day = order_date AND s.sku_id = f.sku_id AND s.dc_id = dc_des) AS INT) AS inventory_at_dc_des,
           CAST(EXISTS (FROM stock s WHERE s.day = order_date AND s.sku_id = f.sku_id AND s.dc_id = dc_ori) AS INT) AS inventory_at_dc_ori,
           (SELECT count(*) FROM stock s JOIN regions n USING (dc_id) WHERE s.day = order_date AND s.sku_id = f.sku_id AND n.region_id = r.region_id) AS num_available_dcs_in_region
    FROM fact f LEFT JOIN regions r ON r.dc_id = dc_des
)
SELECT *, CAST(num_available_dcs_in_region > 0 AS INT) AS any_inventory_in_region,
       CAST(inventory_at_dc_des = 1 AND remote_fulfillment_flag = 1 AS INT) AS local_available_but_remote_shipped FROM stocked
"""
ASSIGNMENT_CANDIDATES_SQL = _STOCK_SQL + """
SELECT order_line_id, order_id, f.sku_id, user_id, order_date, dc_des, dc_ori, r.region_id AS destination_region_id, c.dc_id AS candidate_dc,
       1 AS candidate_in_destination_region_flag, CAST(c.dc_id <> dc_des AS INT) AS candidate_remote_flag, CAST(s.dc_id IS NOT NULL AS INT) AS inventory_available
FROM fact f LEFT JOIN regions r ON r.dc_id = dc_des LEFT JOIN regions c USING (region_id)
LEFT JOIN stock s ON s.day = order_date AND s.sku_id = f.sku_id AND s.dc_id = c.dc_id
"""
