"""Audit of the raw extracts: every row against the rules that later joins and measures rely on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules per table, in report order.
RULES = {
    "order_lines": ("missing_id", "unknown_user", "unknown_sku", "unknown_dc", "price_mismatch", "date_mismatch"),
    "delivery": ("unknown_order", "repeated_row", "time_disorder"),
    "inventory": ("repeated_row",),
    "users": ("conflicting_user",),
    "skus": ("repeated_sku",),
}
# Copies of one repeated row that a task writes at once.
COPIES = 100_000


def _absent(df: DataFrame, column: str, known: DataFrame, key: str, rule: str) -> DataFrame:
    """Flag rows whose non-null ``column`` is no ``key`` of ``known``."""
    keys = known.select(F.col(key).alias("_key")).where("_key is not null").distinct().withColumn("_known", F.lit(True))
    joined = df.join(keys, F.col(column) == F.col("_key"), "left")
    return joined.withColumn(rule, F.col("_known").isNull() & F.col(column).isNotNull()).drop("_key", "_known")


def _broken(df: DataFrame, table: str, flags: dict[str, Column | str]) -> DataFrame:
    """One row per broken rule and row: ``table_name``, ``rule`` and the row as JSON."""
    content = F.to_json(F.struct(*[c for c in df.columns if c not in flags]), {"ignoreNullFields": "false"})
    rules = F.array_compact(F.array(*[F.when(F.col(c) if isinstance(c, str) else c, F.lit(name)) for name, c in flags.items()]))
    return df.select(F.lit(table).alias("table_name"), F.explode(rules).alias("rule"), content.alias("row"))


def _repeated(df: DataFrame, keys: list[str], table: str) -> DataFrame:
    """All but one of the rows that agree in ``keys``, nulls being equal.

    Equal rows are counted, not gathered, and their copies are made again in
    pieces, so that one row repeated very often is spread over tasks.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    pieces = counts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 2, F.lit(COPIES).cast("long"))).alias("_from"))
    pieces = pieces.repartition(*keys, "_from")
    copies = F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + COPIES, F.col("_n") - 1) - 1))
    return _broken(pieces.select(*keys, copies.alias("_copy")).drop("_copy"), table, {"repeated_row": F.lit(True)})


def offending_rows(
    orders: DataFrame, delivery: DataFrame, inventory: DataFrame, network: DataFrame, users: DataFrame, skus: DataFrame
) -> DataFrame:
    """Every row that breaks a rule, once per rule: ``table_name``, ``rule``, ``row`` as JSON.

    The tables are typed and trimmed, with all their rows. A comparison with a
    null breaks no rule, but nulls are equal where whole rows are compared.
    """
    lines = _absent(orders, "user_id", users, "user_id", "unknown_user")
    lines = _absent(lines, "sku_id", skus, "sku_id", "unknown_sku")
    lines = _absent(lines, "dc_des", network, "dc_id", "unknown_dc")
    lines = _broken(lines, "order_lines", {
        "missing_id": F.col("order_id").isNull() | F.col("user_id").isNull() | F.col("sku_id").isNull(),
        "unknown_user": "unknown_user", "unknown_sku": "unknown_sku", "unknown_dc": "unknown_dc",
        "price_mismatch": F.col("discount_consistency_flag") == 0,
        "date_mismatch": F.col("order_date") != F.to_date("order_time"),
    })
    packages = _absent(delivery, "order_id", orders, "order_id", "unknown_order")
    ship, station, arrival = (F.col(c) for c in ("ship_out_time", "arr_station_time", "arr_time"))
    disorder = F.coalesce(station < ship, F.lit(False)) | F.coalesce(arrival < ship, F.lit(False)) | F.coalesce(arrival < station, F.lit(False))
    packages = _broken(packages, "delivery", {"unknown_order": "unknown_order", "time_disorder": disorder})

    variants = users.where("user_id is not null").distinct().groupBy("user_id").count().where("count > 1")
    conflicts = _broken(users.join(variants, "user_id", "left_semi"), "users", {"conflicting_user": F.lit(True)})
    first = skus.where("sku_id is not null").groupBy("sku_id").agg(F.min("source_seq").alias("_first"))
    later = skus.join(first, "sku_id").where("source_seq > _first").drop("_first")
    later = _broken(later, "skus", {"repeated_sku": F.lit(True)})
    parts = [lines, packages, _repeated(delivery, delivery.columns, "delivery"), _repeated(inventory, ["date", "dc_id", "sku_id"], "inventory"), conflicts, later]
    return reduce(DataFrame.unionByName, parts)


def audit_report(offending: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and rows that break it, for every rule of every table."""
    checked = reduce(DataFrame.unionByName, [tables[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows_checked")) for t in RULES])
    rules = offending.sparkSession.createDataFrame([(t, r) for t, names in RULES.items() for r in names], "table_name string, rule string")
    bad = offending.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("bad_rows"))
    return rules.join(checked, "table_name").join(bad, ["table_name", "rule"], "left").fillna(0, "bad_rows")


RAW_DATA_AUDIT_SQL = """
WITH o AS (
    SELECT * REPLACE (nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, nullif(nullif(nullif(trim(user_id), ''), 'nan'), 'None') AS user_id,
                      nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id) FROM order_lines
), d AS (
    SELECT * REPLACE (nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, nullif(nullif(nullif(trim(package_id), ''), 'nan'), 'None') AS package_id) FROM delivery
), i AS (SELECT CAST(date AS DATE) AS day, dc_id, nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id FROM inventory),
u AS (
    SELECT * REPLACE (nullif(nullif(nullif(trim(user_id), ''), 'nan'), 'None') AS user_id, nullif(nullif(nullif(trim(gender), ''), 'nan'), 'None') AS gender,
                      nullif(nullif(nullif(trim(age), ''), 'nan'), 'None') AS age, nullif(nullif(nullif(trim(marital_status), ''), 'nan'), 'None') AS marital_status,
                      try_strptime(trim(first_order_month), '%Y-%m') AS first_order_month) FROM users
), s AS (SELECT nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id, source_seq FROM skus)
SELECT 'order_lines' AS table_name, rule, (SELECT count(*) FROM o) AS rows_checked, bad_rows FROM (
    SELECT count(*) FILTER (order_id IS NULL OR user_id IS NULL OR sku_id IS NULL) AS missing_id,
           count(*) FILTER (user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL)) AS unknown_user,
           count(*) FILTER (sku_id NOT IN (SELECT sku_id FROM s WHERE sku_id IS NOT NULL)) AS unknown_sku,
           count(*) FILTER (dc_des NOT IN (SELECT dc_id FROM network)) AS unknown_dc,
           count(*) FILTER (abs(original_unit_price - final_unit_price - (coalesce(direct_discount_per_unit, 0) + coalesce(quantity_discount_per_unit, 0)
                            + coalesce(bundle_discount_per_unit, 0) + coalesce(coupon_discount_per_unit, 0))) > 1e-6) AS price_mismatch,
           count(*) FILTER (order_date <> CAST(order_time AS DATE)) AS date_mismatch FROM o
) UNPIVOT (bad_rows FOR rule IN (missing_id, unknown_user, unknown_sku, unknown_dc, price_mismatch, date_mismatch))
UNION ALL SELECT 'delivery', rule, (SELECT count(*) FROM d), bad_rows FROM (
    SELECT count(*) FILTER (order_id NOT IN (SELECT order_id FROM o WHERE order_id IS NOT NULL)) AS unknown_order,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d)) AS repeated_row,
           count(*) FILTER (arr_station_time < ship_out_time OR arr_time < ship_out_time OR arr_time < arr_station_time) AS time_disorder FROM d
) UNPIVOT (bad_rows FOR rule IN (unknown_order, repeated_row, time_disorder))
UNION ALL SELECT 'inventory', 'repeated_row', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM i)) FROM i
UNION ALL SELECT 'users', 'conflicting_user', count(*),
                 count(*) FILTER (user_id IN (SELECT user_id FROM (SELECT DISTINCT * FROM u) WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) FROM u
UNION ALL SELECT 'skus', 'repeated_sku', count(*), count(*) FILTER (sku_id IS NOT NULL AND source_seq > first) FROM (SELECT *, min(source_seq) OVER (PARTITION BY sku_id) AS first FROM s)
"""
