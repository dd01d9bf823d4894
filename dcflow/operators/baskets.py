"""What buyers put together and whether they come back: product pairs and repeat purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dcflow.functions.joins import bounded_broadcast
from dcflow.functions.stats import exact_quantiles, safe_ratio

# Products of an order that one task pairs with as many others.
PAIRED_TOGETHER = 500
RETURN_DAYS = 7

BUNDLE_CANDIDATES_SQL = """
WITH baskets AS (
    SELECT order_id, sku_id, max(CAST(coalesce(bundle_discount_per_unit > 0, false) AS INT)) AS bundled FROM (
        SELECT nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id,
               nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id, bundle_discount_per_unit FROM order_lines)
    WHERE order_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY order_id, sku_id
), products AS (SELECT sku_id, count(*) AS orders FROM baskets GROUP BY sku_id),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders_together, sum(a.bundled * b.bundled) AS bundled_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL
)
SELECT sku_a, sku_b, orders_together, a.orders AS orders_a, b.orders AS orders_b, orders_together / n AS support,
       orders_together / a.orders AS confidence_a_to_b, orders_together / b.orders AS confidence_b_to_a,
       orders_together::DOUBLE * n / (a.orders::DOUBLE * b.orders) AS lift, bundled_orders
FROM pairs JOIN products a ON a.sku_id = sku_a JOIN products b ON b.sku_id = sku_b, total
"""


def bundle_candidates(lines: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of products found in one order.

    A very large order is cut into blocks of products, and each pair of blocks
    is paired by itself. Pairs are counted before they are shuffled, so best
    sellers arrive as one count per task and partner.
    """
    bundled = F.coalesce(F.col("bundle_discount_per_unit") > 0, F.lit(False))
    baskets = lines.where("order_id is not null and sku_id is not null").groupBy("order_id", "sku_id").agg(F.max(bundled).alias("bundled"))
    products = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("size"))
    n = sizes.count()

    blocks = F.ceil(F.col("size") / PAIRED_TOGETHER)
    placed = baskets.join(sizes.where("size > 1"), "order_id").withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("sku_id"), blocks)})
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    a = placed.select("order_id", F.col("own").alias("i"), others.alias("j"), F.col("sku_id").alias("sku_a"), F.col("bundled").alias("a"))
    b = placed.select("order_id", others.alias("i"), F.col("own").alias("j"), F.col("sku_id").alias("sku_b"), F.col("bundled").alias("b"))
    pairs = a.join(b, ["order_id", "i", "j"]).where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(
        F.count(F.lit(1)).alias("orders_together"), F.count_if(F.col("a") & F.col("b")).alias("bundled_orders")
    )
    known = bounded_broadcast(products)
    pairs = pairs.join(known.select(F.col("sku_id").alias("sku_a"), F.col("orders").alias("orders_a")), "sku_a")
    pairs = pairs.join(known.select(F.col("sku_id").alias("sku_b"), F.col("orders").alias("orders_b")), "sku_b")
    together = F.col("orders_together")
    return pairs.select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b", (together / n).alias("support"),
        (together / F.col("orders_a")).alias("confidence_a_to_b"), (together / F.col("orders_b")).alias("confidence_b_to_a"),
        (together.cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"), "bundled_orders",
    )


REPEAT_PURCHASE_AFTER_PROMOTION_SQL = """
WITH purchases AS (
    SELECT user_id, order_id, min(order_time) AS time, max(CAST(discount > 0 AS INT)) AS promoted_flag FROM (
        SELECT nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id,
               nullif(nullif(nullif(trim(user_id), ''), 'nan'), 'None') AS user_id, order_time,
               coalesce(direct_discount_per_unit, 0) + coalesce(quantity_discount_per_unit, 0)
               + coalesce(bundle_discount_per_unit, 0) + coalesce(coupon_discount_per_unit, 0) AS discount FROM order_lines)
    WHERE user_id IS NOT NULL AND order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY user_id, order_id
), followed AS (
    SELECT *, (epoch_us(lead(time) OVER (PARTITION BY user_id ORDER BY time, order_id)) - epoch_us(time)) / 86400e6 AS gap FROM purchases
), counted AS (SELECT * FROM followed WHERE time <= (SELECT max(time) FROM purchases) - INTERVAL 7 DAY)
SELECT promoted_flag, count(user_id) AS purchases, count(DISTINCT user_id) AS buyers, count(*) FILTER (gap <= 7) AS returned,
       count(*) FILTER (gap <= 7) / nullif(count(user_id), 0) AS return_rate, median(gap) FILTER (gap <= 7) AS median_gap_days
FROM (VALUES (0), (1)) flags(promoted_flag) LEFT JOIN counted USING (promoted_flag) GROUP BY promoted_flag
"""


def next_purchases(purchases: DataFrame) -> DataFrame:
    """Add ``next_time``, when the buyer's next purchase was made.

    Purchases are ordered within each hour, and the first of an hour follows the
    last of the buyer's hour before. A buyer with very many purchases is
    therefore spread over tasks, and its list of hours stays short.
    """
    hour = F.date_trunc("hour", "time")
    within = Window.partitionBy("user_id", "hour").orderBy("time", "order_id")
    rows = purchases.withColumn("hour", hour)
    hours = rows.groupBy("user_id", "hour").agg(F.min("time").alias("first"))
    later = F.lead("first").over(Window.partitionBy("user_id").orderBy("hour"))
    hours = hours.select("user_id", "hour", later.alias("later"))
    rows = rows.withColumn("next", F.lead("time").over(within)).join(hours, ["user_id", "hour"])
    return rows.withColumn("next_time", F.coalesce("next", "later")).drop("hour", "next", "later")


def repeat_purchase_after_promotion(lines: DataFrame) -> DataFrame:
    """Share of promoted and of other purchases that the buyer followed by another within seven days.

    Only purchases at least that long before the latest one of all buyers are counted.
    """
    promoted = F.max((F.col("discount_total_per_unit") > 0).cast("long"))
    purchases = lines.where("user_id is not null and order_id is not null and order_time is not null").groupBy("user_id", "order_id").agg(
        F.min("order_time").alias("time"), promoted.alias("promoted_flag")
    )
    latest = lines.where("user_id is not null and order_id is not null").agg(F.max("order_time")).first()[0]
    gap = F.timestamp_diff("MICROSECOND", F.col("time"), F.col("next_time")) / F.lit(86400e6)
    counted = next_purchases(purchases).where(F.col("time") <= F.lit(latest).cast("timestamp_ntz") - F.expr(f"interval {RETURN_DAYS} days"))
    counted = counted.withColumn("gap_days", gap)
    back = F.col("gap_days") <= RETURN_DAYS
    found = counted.groupBy("promoted_flag").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"), F.count_if(back).alias("returned")
    )
    median = exact_quantiles(counted.where(back), ["promoted_flag"], "gap_days", {"median_gap_days": 0.5})
    flags = lines.sparkSession.createDataFrame([(1,), (0,)], "promoted_flag long")
    out = flags.join(found, "promoted_flag", "left").join(median, "promoted_flag", "left").fillna(0, ["purchases", "buyers", "returned"])
    return out.select(
        "promoted_flag", "purchases", "buyers", "returned", safe_ratio(F.col("returned"), F.col("purchases")).alias("return_rate"), "median_gap_days"
    )
