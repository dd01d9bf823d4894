"""How demand moves with the discount rate, from a daily sales panel per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcflow.operators.promotions import promo_lines

# Below this spread of discount rates no slope is reported.
LEAST_SPREAD = 1e-12

DEMAND_SLOPES_SQL = """
WITH lines AS (
    SELECT CASE type WHEN 1 THEN '1P' WHEN 2 THEN '3P' ELSE 'Unknown' END AS seller_type,
           nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id, order_date, quantity,
           least(greatest((coalesce(direct_discount_per_unit, 0) + coalesce(quantity_discount_per_unit, 0) + coalesce(bundle_discount_per_unit, 0)
                           + coalesce(coupon_discount_per_unit, 0)) / original_unit_price, 0), 1) AS rate
    FROM order_lines WHERE original_unit_price > 0 AND quantity > 0 AND order_date IS NOT NULL
), panel AS (
    SELECT seller_type, sku_id, order_date, sum(quantity) AS units, sum(rate * quantity) / sum(quantity) AS rate
    FROM lines WHERE sku_id IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT *, rate - avg(rate) OVER own AS x, ln(units) - avg(ln(units)) OVER own AS y FROM panel WINDOW own AS (PARTITION BY seller_type, sku_id)
), grouped AS (SELECT * FROM centred UNION ALL SELECT 'All' AS seller_type, concat(seller_type, sku_id), * EXCLUDE (seller_type, sku_id) FROM centred),
slopes AS (SELECT seller_type, CASE WHEN sum(x * x) >= 1e-12 THEN sum(x * y) / sum(x * x) END AS slope FROM grouped GROUP BY ALL)
SELECT seller_type, count(DISTINCT sku_id) AS products, count(*) AS panel_rows, sum(units) AS units, any_value(slope) AS demand_slope,
       CASE WHEN count(*) - count(DISTINCT sku_id) >= 2
            THEN sqrt(sum((y - slope * x) ** 2) / (count(*) - count(DISTINCT sku_id) - 1) / sum(x * x)) END AS slope_error
FROM grouped JOIN slopes USING (seller_type) GROUP BY seller_type
"""


def sales_panel(lines: DataFrame) -> DataFrame:
    """Units sold and mean discount rate (weighted by quantity) per seller type, product and day with sales."""
    sold = promo_lines(lines, ("sku_id", "order_date")).where(
        "sku_id is not null and order_date is not null and discount_rate is not null and quantity > 0"
    )
    rate = F.sum(F.col("discount_rate") * F.col("quantity")) / F.sum("quantity")
    return sold.groupBy("seller_type", "sku_id", "order_date").agg(F.sum("quantity").alias("units"), rate.alias("rate"))


def demand_slopes(panel: DataFrame) -> DataFrame:
    """Slope of log units on the discount rate within products, per seller type and over all.

    Each product's means are removed first, so differences between products do
    not count. A second pass takes the residuals for the slope's standard error.
    """
    own = Window.partitionBy("seller_type", "sku_id")  # at most one row per day
    log_units = F.log("units")
    rows = panel.select(
        F.explode(F.array("seller_type", F.lit("All"))).alias("group"), "seller_type", "sku_id", "units",
        (F.col("rate") - F.avg("rate").over(own)).alias("x"), (log_units - F.avg(log_units).over(own)).alias("y"),
    )
    products = panel.select("seller_type", "sku_id").distinct().select(F.explode(F.array("seller_type", F.lit("All"))).alias("group")).groupBy("group")
    sums = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("panel_rows"), F.sum("units").alias("units"), F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("x") * F.col("x")).alias("xx")
    ).join(products.agg(F.count(F.lit(1)).alias("products")), "group")
    sums = sums.withColumn("demand_slope", F.when(F.col("xx") >= LEAST_SPREAD, F.col("xy") / F.col("xx")))
    # One row per seller type at most.
    left = F.col("y") - F.col("demand_slope") * F.col("x")
    errors = rows.join(F.broadcast(sums.select("group", "demand_slope")), "group").groupBy("group").agg(F.sum(left * left).alias("squares"))
    free = F.col("panel_rows") - F.col("products")
    error = F.when(free >= 2, F.sqrt(F.col("squares") / (free - 1) / F.col("xx")))
    return sums.join(errors, "group").select(
        F.col("group").alias("seller_type"), "products", "panel_rows", "units", "demand_slope", error.alias("slope_error")
    )


# Weight of a day against the day after it, tried in this order; days held back to choose one.
DECAYS = (0.8, 0.9, 0.95, 1.0)
TEST_DAYS = 7


def daily_units(lines: DataFrame) -> DataFrame:
    """Units sold per destination DC, product and day with sales."""
    sold = lines.where("sku_id is not null and dc_des is not null and order_date is not null and quantity > 0")
    return sold.groupBy("dc_des", "sku_id", "order_date").agg(F.sum("quantity").alias("units"))


def demand_forecast(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Expected daily units of every product at every destination DC, and the squared error of each decay.

    A forecast is the mean of a pair's daily units over the calendar, a day k
    days before the newest weighing decay ** k and days without sales counting as
    0. The decay that would have forecast the last ``TEST_DAYS`` days best serves all pairs.
    """
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    days = (last - first).days + 1 if last else 0
    tested = days > TEST_DAYS
    age = F.date_diff(F.lit(last).cast("date"), "order_date")

    def forecast(decay: float, skipped: int) -> Column:
        """From all calendar days but the newest ``skipped`` ones."""
        weights = sum(decay**k for k in range(days - skipped)) or 1.0
        weighed = F.when(age >= skipped, F.col("units") * F.pow(F.lit(decay), age - skipped)).otherwise(0.0)
        return F.sum(weighed) / F.lit(weights)

    recent = F.when(age < TEST_DAYS, F.col("units")).otherwise(0)
    pairs = daily.groupBy("dc_des", "sku_id").agg(
        F.sum("units").alias("units"), F.sum(recent).alias("test_units"), F.sum(recent * recent).alias("squares"),
        *[forecast(d, 0).alias(f"all_{i}") for i, d in enumerate(DECAYS)], *[forecast(d, TEST_DAYS if tested else 0).alias(f"test_{i}") for i, d in enumerate(DECAYS)],
    )
    errors = [F.sum(TEST_DAYS * F.col(f"test_{i}") ** 2 - 2 * F.col(f"test_{i}") * F.col("test_units") + F.col("squares")) for i in range(len(DECAYS))]
    found = list(pairs.agg(*errors).first()) if tested else [None] * len(DECAYS)
    best = min(range(len(DECAYS)), key=lambda i: (found[i], -DECAYS[i])) if tested else DECAYS.index(1.0)
    forecasts = pairs.select(
        "dc_des", "sku_id", F.lit(DECAYS[best]).alias("decay"), "units", F.col(f"all_{best}").alias("daily_forecast"),
        (F.col(f"test_{best}") if tested else F.lit(None).cast("double")).alias("test_forecast"), "test_units",
    )
    return forecasts, daily.sparkSession.createDataFrame(list(zip(DECAYS, found)), "decay double, squared_error double")


DEMAND_FORECAST_SQL = """
WITH daily AS (
    SELECT dc_des, nullif(nullif(nullif(trim(sku_id), ''), 'nan'), 'None') AS sku_id, order_date AS day, sum(quantity) AS units
    FROM order_lines WHERE dc_des IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 GROUP BY ALL HAVING sku_id IS NOT NULL
), span AS (SELECT min(day) AS first, max(day) AS last FROM daily),
calendar AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day, last FROM span),
decays AS (SELECT unnest([0.8::DOUBLE, 0.9, 0.95, 1]) AS decay),
grid AS (
    SELECT dc_des, sku_id, day, date_diff('day', day, last) AS age, coalesce(units, 0) AS units
    FROM (SELECT DISTINCT dc_des, sku_id FROM daily) CROSS JOIN calendar LEFT JOIN daily USING (dc_des, sku_id, day)
), forecasts AS (
    SELECT dc_des, sku_id, decay, sum(units * decay ** age) / sum(decay ** age) AS daily_forecast,
           sum(units * decay ** (age - 7)) FILTER (age >= 7) / sum(decay ** (age - 7)) FILTER (age >= 7) AS test_forecast,
           sum(units) AS units, sum(units) FILTER (age < 7) AS test_units FROM grid, decays GROUP BY ALL
), best AS (
    SELECT decay FROM forecasts JOIN grid USING (dc_des, sku_id) WHERE age < 7 GROUP BY decay ORDER BY sum((test_forecast - grid.units) ** 2), decay DESC LIMIT 1
)
SELECT * FROM forecasts WHERE decay = (SELECT decay FROM best)
"""
