"""Fulfillment performance: local versus remote shipping, product types, promises, stock.

All studies start from ``fulfillment_measures`` over the line table with stock
features, and most restrict to the timing sample (0 <= hours <= 240).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dcflow.functions.columns import flag, hours_between
from dcflow.functions.stats import equal_width_histogram, exact_quantiles, join_one_row, median, rank_sum_test
from dcflow.operators.facts import ORDER_LINE_WITH_INVENTORY_SQL

TIMING_MIN_HOURS = 0.0
TIMING_MAX_HOURS = 240.0

# Labels of the three inventory groups, in report order.
INVENTORY_GROUPS = (
    (1, "No dest-DC inventory recorded"),
    (2, "Dest DC available, local fulfilled"),
    (3, "Dest DC available, remote fulfilled"),
)

PROMISE_STATUSES = ((1, "On Time / Early"), (2, "Late"))

MEASURE_COLUMNS = (
    "order_line_id", "product_type", "is_cross_dc", "inventory_at_dc_des",
    "local_available_but_remote_shipped", "hours_to_delivery", "post_ship_delivery_hours",
    "promise_hours_proxy", "fulfillment_gap_hours_proxy", "late_delivery_proxy", "in_timing_sample",
)


def fulfillment_measures(lines: DataFrame) -> DataFrame:
    """Per-line cross-DC flag, stock flags, post-ship hours, promise gap and timing-sample mark."""
    zero = F.lit(0).cast("long")
    gap = F.col("hours_to_delivery") - F.col("promise_days") * F.lit(24.0)
    hours = F.col("hours_to_delivery")
    df = lines.withColumns(
        {
            "product_type": F.col("type_sku"),
            "is_cross_dc": F.coalesce(F.col("remote_fulfillment_flag"), zero),
            "inventory_at_dc_des": F.coalesce(F.col("inventory_at_dc_des"), zero),
            "local_available_but_remote_shipped": F.coalesce(F.col("local_available_but_remote_shipped"), zero),
            "post_ship_delivery_hours": hours_between("final_arrival_time", "first_ship_out_time"),
            "promise_hours_proxy": F.col("promise_days") * F.lit(24.0),
            "fulfillment_gap_hours_proxy": gap,
            "late_delivery_proxy": flag(gap > 0),
            "in_timing_sample": F.coalesce(
                flag((hours >= TIMING_MIN_HOURS) & (hours <= TIMING_MAX_HOURS)), zero
            ),
        }
    )
    rest = [c for c in df.columns if c not in MEASURE_COLUMNS]
    return df.select(*MEASURE_COLUMNS, *rest)


def timing_sample(measures: DataFrame) -> DataFrame:
    return measures.where(F.col("in_timing_sample") == 1)


def missing_profile(measures: DataFrame) -> DataFrame:
    """Missing delivery, post-ship and promise hours, and the timing-sample size."""
    return measures.agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("hours_to_delivery").isNull()).cast("long").alias("missing_delivery_hours"),
        F.count_if(F.col("post_ship_delivery_hours").isNull()).cast("long").alias("missing_post_ship_hours"),
        F.count_if(F.col("promise_hours_proxy").isNull()).cast("long").alias("missing_promise_hours"),
        F.count_if(F.col("in_timing_sample") == 1).cast("long").alias("timing_sample_lines"),
    )


def two_group_comparison(
    df: DataFrame,
    group: str,
    value: str,
    x_value,
    y_value,
    alternative: str,
    names: tuple[str, str, str, str],
) -> DataFrame:
    """Sizes, exact medians and rank-sum test of two groups of one table (one row).

    ``names`` are the output names of (x count, y count, x median, y median).
    """
    test = rank_sum_test(df, group, value, x_value, y_value, alternative)
    meds = median(df.where(F.col(group).isin(x_value, y_value)), [group], value, "_med")
    row = meds.agg(
        F.max(F.when(F.col(group) == F.lit(x_value), F.col("_med"))).alias(names[2]),
        F.max(F.when(F.col(group) == F.lit(y_value), F.col("_med"))).alias(names[3]),
    )
    out = join_one_row(test, row)
    return out.select(
        F.col("n1").alias(names[0]),
        F.col("n2").alias(names[1]),
        names[2],
        names[3],
        "u_statistic",
        "p_value",
    )


def cross_dc_comparison(measures: DataFrame) -> DataFrame:
    """Same-DC versus cross-DC delivery hours; test that same-DC is faster."""
    return two_group_comparison(
        timing_sample(measures), "is_cross_dc", "hours_to_delivery", 0, 1, "less",
        ("same_dc_lines", "cross_dc_lines", "same_dc_median_hours", "cross_dc_median_hours"),
    )


def product_type_comparison(measures: DataFrame) -> DataFrame:
    """1P versus 3P delivery hours, two-sided."""
    return two_group_comparison(
        timing_sample(measures), "product_type", "hours_to_delivery", 1, 2, "two-sided",
        ("type1_lines", "type2_lines", "type1_median_hours", "type2_median_hours"),
    )


def stocked_local_vs_remote(measures: DataFrame) -> DataFrame:
    """Among lines stocked at the destination: local versus remote hours, local faster."""
    stocked = timing_sample(measures).where(F.col("inventory_at_dc_des") == 1)
    return two_group_comparison(
        stocked, "is_cross_dc", "hours_to_delivery", 0, 1, "less",
        ("local_lines", "remote_lines", "local_median_hours", "remote_median_hours"),
    )


def _labels(spark, pairs: tuple[tuple[int, str], ...], order_col: str, label_col: str) -> DataFrame:
    return spark.createDataFrame(list(pairs), f"{order_col} bigint, {label_col} string")


def promise_attainment(measures: DataFrame) -> DataFrame:
    """On-time versus late among promised, timed lines; both statuses always shown."""
    df = timing_sample(measures).where(F.col("promise_hours_proxy").isNotNull())
    gap = F.col("fulfillment_gap_hours_proxy")
    status = F.when(gap > 0, F.lit(2)).otherwise(F.lit(1)).cast("long")
    counts = df.groupBy(status.alias("_order")).agg(F.count(F.lit(1)).alias("_lines"))
    totals = df.agg(F.count(F.lit(1)).alias("_all"), F.avg(gap).alias("mean_gap_hours"))
    labels = _labels(measures.sparkSession, PROMISE_STATUSES, "_order", "status")
    out = join_one_row(labels.join(counts, "_order", "left"), totals)
    lines = F.coalesce(F.col("_lines"), F.lit(0)).cast("long")
    return out.select(
        "status",
        lines.alias("lines"),
        F.when(F.col("_all") > 0, lines / F.col("_all")).alias("share"),
        "mean_gap_hours",
    )


def inventory_group():
    """First-match group of a line: stocked-and-remote, stocked-and-local, else no record."""
    return (
        F.when(F.col("local_available_but_remote_shipped") == 1, F.lit(3))
        .when((F.col("inventory_at_dc_des") == 1) & (F.col("is_cross_dc") == 0), F.lit(2))
        .otherwise(F.lit(1))
        .cast("long")
    )


def inventory_group_performance(measures: DataFrame) -> DataFrame:
    """Delivery hours of stocked-but-remote lines against stocked-local and no-stock lines.

    Always three rows; an empty group has 0 lines and null hours.
    """
    df = timing_sample(measures).withColumn("group_order", inventory_group())
    stats = df.groupBy("group_order").agg(
        F.count(F.lit(1)).alias("_lines"), F.avg("hours_to_delivery").alias("mean_hours")
    )
    meds = median(df, ["group_order"], "hours_to_delivery", "median_hours")
    labels = _labels(measures.sparkSession, INVENTORY_GROUPS, "group_order", "inventory_group")
    out = labels.join(stats, "group_order", "left").join(meds, "group_order", "left")
    return out.select(
        "inventory_group",
        "group_order",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
        "median_hours",
        "mean_hours",
    )


def delivery_hours_quantiles_approx(measures: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per inventory group from a bounded-memory sketch.

    ``accuracy`` 10000 bounds the rank error by 1/10000 of the group's lines.
    """
    df = timing_sample(measures).withColumn("group_order", inventory_group())
    probs = [0.10, 0.25, 0.50, 0.75, 0.90]
    q = df.groupBy("group_order").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.percentile_approx("hours_to_delivery", probs, accuracy).alias("_q"),
    )
    labels = _labels(measures.sparkSession, INVENTORY_GROUPS, "group_order", "inventory_group")
    out = labels.join(q, "group_order", "left")
    names = ["p10_hours", "p25_hours", "p50_hours", "p75_hours", "p90_hours"]
    return out.select(
        "inventory_group",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("lines"),
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
    )


def delivery_hours_histogram(measures: DataFrame, bins: int = 50) -> DataFrame:
    """Density histograms of hours for same-DC and cross-DC lines over each group's range."""
    return equal_width_histogram(
        timing_sample(measures), ["is_cross_dc"], "hours_to_delivery", bins, "lines", density=True
    )


def delivery_hours_distribution_profile(measures: DataFrame, points: int = 100) -> DataFrame:
    """Quartiles and Gaussian kernel density of hours for 1P and 3P products.

    The density is evaluated on a fixed grid of ``points`` per type: each
    distinct value (with its count) contributes to every grid point, and the
    partial sums are combined map-side before one small shuffle.
    """
    df = timing_sample(measures).where(F.col("product_type").isin(1, 2))
    key = "product_type"
    v = "hours_to_delivery"
    params = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        F.stddev_samp(v).alias("_s"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    ).where((F.col("lines") >= 2) & (F.col("_s") > 0))
    params = params.withColumn("_h", F.col("_s") * F.pow(F.col("lines").cast("double"), F.lit(-0.2)))
    params = params.withColumns(
        {
            "_g0": F.col("_min") - 2 * F.col("_h"),
            "_step": ((F.col("_max") + 2 * F.col("_h")) - (F.col("_min") - 2 * F.col("_h"))) / F.lit(float(points - 1)),
        }
    )
    quart = exact_quantiles(df, [key], v, {"q1_hours": 0.25, "median_hours": 0.5, "q3_hours": 0.75})
    counts = df.groupBy(key, v).agg(F.count(F.lit(1)).alias("_cnt"))
    small = F.broadcast(params.select(key, "_h", "_g0", "_step"))
    grid = counts.join(small, key).select(
        key, v, "_cnt", "_h", "_g0", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    )
    x = F.col("_g0") + F.col("point") * F.col("_step")
    u = (x - F.col(v)) / F.col("_h")
    phi = F.exp(-0.5 * u * u) / F.lit((2 * 3.141592653589793) ** 0.5)
    dens = grid.groupBy(key, "point").agg(F.sum(F.col("_cnt") * phi).alias("_sum"))
    out = params.join(quart, key).join(dens, key)
    return out.select(
        F.col(key).cast("long").alias(key),
        F.col("lines").cast("long"),
        "q1_hours",
        "median_hours",
        "q3_hours",
        F.col("point").cast("long"),
        (F.col("_g0") + F.col("point") * F.col("_step")).alias("hours"),
        (F.col("_sum") / (F.col("lines") * F.col("_h"))).alias("density"),
    )


def dc_daily_fulfillment(lines: DataFrame) -> DataFrame:
    """Per shipping DC and day: lines, remote share, avoidable remote shipments, hours."""
    df = lines.where(F.col("dc_ori").isNotNull() & F.col("order_date").isNotNull())
    hours = F.col("hours_to_delivery")
    timed = (hours >= TIMING_MIN_HOURS) & (hours <= TIMING_MAX_HOURS)
    base = df.groupBy("dc_ori", "order_date").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("remote_fulfillment_flag") == 1).cast("long").alias("remote_lines"),
        F.count_if(F.col("local_available_but_remote_shipped") == 1).cast("long").alias("avoidable_remote_lines"),
        F.count_if(timed).cast("long").alias("timed_lines"),
        F.avg(F.when(timed, hours)).alias("mean_hours_to_delivery"),
    )
    meds = median(df.where(timed), ["dc_ori", "order_date"], "hours_to_delivery", "median_hours_to_delivery")
    out = base.join(meds, ["dc_ori", "order_date"], "left")
    return out.select(
        "dc_ori", "order_date", "lines", "remote_lines", "avoidable_remote_lines", "timed_lines",
        "median_hours_to_delivery", "mean_hours_to_delivery",
    )


# The studies stated in SQL over the raw tables. Ranks are mid-ranks; the tests' p-values are not part of it.
_MEASURES_SQL = ORDER_LINE_WITH_INVENTORY_SQL.replace("SELECT *, CAST(num", ", flags AS (SELECT *, CAST(num", 1) + """
), measures AS (
    SELECT f.order_line_id, f.dc_ori, f.order_date, f.type_sku AS product_type, coalesce(f.remote_fulfillment_flag, 0) AS is_cross_dc, inventory_at_dc_des,
           coalesce(local_available_but_remote_shipped, 0) AS avoidable, f.hours_to_delivery AS hours, 24 * f.promise_days AS promise_hours,
           (epoch_us(final_arrival_time) - epoch_us(first_ship_out_time)) / 3.6e9 AS post_ship_hours, coalesce(f.hours_to_delivery BETWEEN 0 AND 240, false) AS timed
    FROM fact f JOIN flags USING (order_line_id)
)
"""


def _rank_sum_sql(x: str, y: str, names: str) -> str:
    """Lines, medians and rank sum statistic of two groups of timed lines."""
    return _MEASURES_SQL + f"""
, pair AS (SELECT hours, ({x}) AS first FROM measures WHERE timed AND (({x}) OR ({y}))),
ranked AS (SELECT *, rank() OVER (ORDER BY hours) + (count(*) OVER (PARTITION BY hours) - 1) / 2 AS place FROM pair)
SELECT count(*) FILTER (first) AS {names.split()[0]}_lines, count(*) FILTER (NOT first) AS {names.split()[1]}_lines,
       median(hours) FILTER (first) AS {names.split()[0]}_median_hours, median(hours) FILTER (NOT first) AS {names.split()[1]}_median_hours,
       sum(place) FILTER (first) - count(*) FILTER (first) * (count(*) FILTER (first) + 1) / 2 AS u_statistic FROM ranked
"""


CROSS_DC_COMPARISON_SQL = _rank_sum_sql("is_cross_dc = 0", "is_cross_dc = 1", "same_dc cross_dc")
PRODUCT_TYPE_COMPARISON_SQL = _rank_sum_sql("product_type = 1", "product_type = 2", "type1 type2")
STOCKED_LOCAL_VS_REMOTE_SQL = _rank_sum_sql(
    "inventory_at_dc_des = 1 AND is_cross_dc = 0", "inventory_at_dc_des = 1 AND is_cross_dc = 1", "local remote"
)
PROMISE_ATTAINMENT_SQL = _MEASURES_SQL + """
, gaps AS (SELECT hours - promise_hours AS gap FROM measures WHERE timed AND promise_hours IS NOT NULL)
SELECT status, count(*) FILTER ((gap > 0) = (status = 'Late')) AS lines, count(*) FILTER ((gap > 0) = (status = 'Late')) / count(*) AS share, avg(gap) AS mean_gap_hours
FROM gaps, (VALUES ('On Time / Early'), ('Late')) s(status) GROUP BY status
"""
INVENTORY_GROUP_PERFORMANCE_SQL = _MEASURES_SQL + """
, grouped AS (SELECT hours, CASE WHEN avoidable = 1 THEN 3 WHEN inventory_at_dc_des = 1 AND is_cross_dc = 0 THEN 2 ELSE 1 END AS group_order FROM measures WHERE timed)
SELECT inventory_group, group_order, count(hours) AS lines, median(hours) AS median_hours, avg(hours) AS mean_hours
FROM (VALUES ('No dest-DC inventory recorded', 1), ('Dest DC available, local fulfilled', 2), ('Dest DC available, remote fulfilled', 3)) g(inventory_group, group_order)
LEFT JOIN grouped USING (group_order) GROUP BY ALL
"""
MISSING_PROFILE_SQL = _MEASURES_SQL + """
SELECT count(*) AS lines, count(*) - count(hours) AS missing_delivery_hours, count(*) - count(post_ship_hours) AS missing_post_ship_hours,
       count(*) - count(promise_hours) AS missing_promise_hours, count(*) FILTER (timed) AS timing_sample_lines FROM measures
"""
DC_DAILY_FULFILLMENT_SQL = _MEASURES_SQL + """
SELECT dc_ori, order_date, count(*) AS lines, count(*) FILTER (is_cross_dc = 1) AS remote_lines, count(*) FILTER (avoidable = 1) AS avoidable_remote_lines,
       count(*) FILTER (timed) AS timed_lines, median(hours) FILTER (timed) AS median_hours_to_delivery, avg(hours) FILTER (timed) AS mean_hours_to_delivery
FROM measures WHERE dc_ori IS NOT NULL AND order_date IS NOT NULL GROUP BY dc_ori, order_date
"""
