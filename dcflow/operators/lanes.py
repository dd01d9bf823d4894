"""Delivery times by lane: where late lines lose time, what promise a lane keeps, what remote shipping costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dcflow.functions.columns import hours_between
from dcflow.functions.stats import exact_quantiles, safe_ratio

MAX_HOURS = 240.0
# Share of a lane's lines that a planned promise must keep, in percent.
KEPT_PERCENT = 90

# Stages of a delivery, each from one time to the next.
STAGES = {
    "warehouse": ("order_time", "first_ship_out_time"),
    "transit": ("first_ship_out_time", "first_arr_station_time"),
    "last_mile": ("first_arr_station_time", "final_arrival_time"),
}


def timed_lines(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Order lines with their order's delivery times and ``hours`` to the last arrival, if these are 0 to 240."""
    timed = lines.join(summary, "order_id").withColumn("hours", hours_between("final_arrival_time", "order_time"))
    return timed.where(F.col("hours").between(0, MAX_HOURS))


_TIMED_SQL = """
WITH lines AS (
    SELECT nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, order_time, type, dc_ori, dc_des,
           CAST(CASE WHEN regexp_full_match(trim(promise), '[+-]?[0-9]+(\\.0*)?') THEN CAST(trim(promise) AS DOUBLE) END AS BIGINT) AS promise
    FROM order_lines
), records AS (
    SELECT * REPLACE (nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, nullif(nullif(nullif(trim(package_id), ''), 'nan'), 'None') AS package_id) FROM delivery
), summary AS (
    SELECT order_id, count(DISTINCT package_id) AS package_count, min(ship_out_time) AS shipped, min(arr_station_time) AS station, max(arr_time) AS arrived
    FROM records WHERE order_id IS NOT NULL GROUP BY order_id
), timed AS (
    SELECT *, (epoch_us(arrived) - epoch_us(order_time)) / 3.6e9 AS hours FROM lines JOIN summary USING (order_id)
    WHERE (epoch_us(arrived) - epoch_us(order_time)) / 3.6e9 BETWEEN 0 AND 240
)
"""

LATE_DELIVERY_SOURCES_SQL = _TIMED_SQL + """
, staged AS (
    SELECT dc_ori, hours > 24 * promise AS late, (epoch_us(shipped) - epoch_us(order_time)) / 3.6e9 AS warehouse,
           (epoch_us(station) - epoch_us(shipped)) / 3.6e9 AS transit, (epoch_us(arrived) - epoch_us(station)) / 3.6e9 AS last_mile
    FROM timed WHERE dc_ori IS NOT NULL AND promise IS NOT NULL AND shipped IS NOT NULL AND station IS NOT NULL
), normal AS (
    SELECT coalesce(median(warehouse), 0) AS nw, coalesce(median(transit), 0) AS nt, coalesce(median(last_mile), 0) AS nl FROM staged WHERE NOT late
), excess AS (SELECT dc_ori, warehouse - nw AS w, transit - nt AS t, last_mile - nl AS l, nw, nt, nl FROM staged, normal WHERE late)
SELECT dc_ori, 'warehouse' AS stage, count(*) AS late_lines, any_value(nw) AS normal_hours, avg(w) AS excess_hours, count(*) FILTER (w >= t AND w >= l) AS main_lines FROM excess GROUP BY dc_ori
UNION ALL SELECT dc_ori, 'transit', count(*), any_value(nt), avg(t), count(*) FILTER (t > w AND t >= l) FROM excess GROUP BY dc_ori
UNION ALL SELECT dc_ori, 'last_mile', count(*), any_value(nl), avg(l), count(*) FILTER (l > w AND l > t) FROM excess GROUP BY dc_ori
"""


def late_delivery_sources(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Per shipping DC and stage, how much longer late lines take than the median punctual line of all DCs."""
    rows = timed_lines(lines, summary).where(
        "dc_ori is not null and promise is not null and first_ship_out_time is not null and first_arr_station_time is not null"
    )
    spent = {stage: hours_between(end, start) for stage, (start, end) in STAGES.items()}
    rows = rows.select("dc_ori", (F.col("hours") > 24 * F.col("promise")).alias("late"), *[h.alias(s) for s, h in spent.items()])
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("spent")) for s in STAGES])).alias("e")
    punctual = rows.where("not late").select(each).select("e.*")
    normal = dict.fromkeys(STAGES, 0.0) | {r.stage: r.normal for r in exact_quantiles(punctual, ["stage"], "spent", {"normal": 0.5}).collect()}

    excess = [F.struct((F.col(s) - F.lit(normal[s])).alias("excess"), F.lit(-i).alias("earlier"), F.lit(s).alias("stage")) for i, s in enumerate(STAGES)]
    late = rows.where("late").select("dc_ori", F.greatest(*excess)["stage"].alias("main"), F.explode(F.array(*excess)).alias("e"))
    found = late.groupBy("dc_ori", F.col("e.stage").alias("stage")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.avg("e.excess").alias("excess_hours"), F.count_if(F.col("main") == F.col("e.stage")).alias("main_lines")
    )
    usual = F.coalesce(*[F.when(F.col("stage") == s, F.lit(float(n))) for s, n in normal.items()])
    return found.select("dc_ori", "stage", "late_lines", usual.alias("normal_hours"), "excess_hours", "main_lines")


LANE_PROMISE_PLAN_SQL = _TIMED_SQL + """
, lanes AS (SELECT *, greatest(ceil(hours / 24), 1) AS need FROM timed WHERE dc_ori IS NOT NULL AND dc_des IS NOT NULL),
planned AS (SELECT dc_ori, dc_des, CAST(quantile_disc(need, 0.9) AS BIGINT) AS planned_days FROM lanes GROUP BY ALL)
SELECT dc_ori, dc_des, count(*) AS lines, planned_days, count(*) FILTER (need <= planned_days) / count(*) AS planned_kept_share, count(promise) AS promised_lines,
       count(*) FILTER (hours <= 24 * promise) / nullif(count(promise), 0) AS kept_share,
       count(*) FILTER (promise > planned_days) AS shorten_lines, count(*) FILTER (promise < planned_days) AS lengthen_lines
FROM lanes JOIN planned USING (dc_ori, dc_des) GROUP BY ALL
"""


def lane_promise_plan(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Per lane the shortest promise in whole days that nine in ten lines keep, against the promises made.

    Lines are first counted by the days they needed and were promised, so a busy lane is a few rows.
    """
    need = F.greatest(F.ceil(F.col("hours") / 24), F.lit(1)).alias("need")
    counts = timed_lines(lines, summary).where("dc_ori is not null and dc_des is not null").groupBy("dc_ori", "dc_des", need, "promise").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("hours") <= 24 * F.col("promise")).alias("kept")
    )
    lane = Window.partitionBy("dc_ori", "dc_des")
    upto = F.sum("n").over(lane.orderBy("need").rangeBetween(Window.unboundedPreceding, 0))
    enough = F.when(100 * upto >= KEPT_PERCENT * F.sum("n").over(lane), F.col("need"))
    counts = counts.withColumn("enough", enough).withColumn("planned_days", F.min("enough").over(lane))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    promise, planned, promised = F.col("promise"), F.col("planned_days"), total(F.col("promise").isNotNull())
    return counts.groupBy("dc_ori", "dc_des", "planned_days").agg(
        F.sum("n").alias("lines"), (total(F.col("need") <= planned) / F.sum("n")).alias("planned_kept_share"), promised.alias("promised_lines"),
        safe_ratio(F.sum("kept"), promised).alias("kept_share"), total(promise > planned).alias("shorten_lines"), total(promise < planned).alias("lengthen_lines"),
    ).select("dc_ori", "dc_des", "lines", "planned_days", "planned_kept_share", "promised_lines", "kept_share", "shorten_lines", "lengthen_lines")


REMOTE_DELAY_EFFECT_SQL = _TIMED_SQL + """
, cells AS (
    SELECT dc_des, count(*) FILTER (dc_ori <> dc_des) AS r, count(*) FILTER (dc_ori = dc_des) AS l,
           avg(hours) FILTER (dc_ori <> dc_des) AS mr, avg(hours) FILTER (dc_ori = dc_des) AS ml,
           var_samp(hours) FILTER (dc_ori <> dc_des) AS v, var_samp(hours) FILTER (dc_ori = dc_des) AS w
    FROM timed WHERE dc_ori IS NOT NULL AND dc_des IS NOT NULL GROUP BY dc_des, promise, type, package_count HAVING r >= 2 AND l >= 2
), grouped AS (SELECT CAST(dc_des AS VARCHAR) AS destination, * FROM cells UNION ALL SELECT 'All', * FROM cells)
SELECT destination, count(*) AS cells, sum(r) AS remote_lines, sum(l) AS local_lines, sum(r * (mr - ml)) / sum(r) AS delay_hours,
       sqrt(sum(r * r * (v / r + w / l))) / sum(r) AS delay_error, sum(r * mr) / sum(r) - sum(l * ml) / sum(l) AS plain_hours
FROM grouped GROUP BY destination
"""


def remote_delay_effect(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Extra hours of remote lines over local ones of the same destination, promise, type and package count.

    Only cells with at least two lines of each kind count; ``plain_hours`` is the difference without matching.
    """
    rows = timed_lines(lines, summary).where("dc_ori is not null and dc_des is not null")
    remote = F.when(F.col("dc_ori") != F.col("dc_des"), F.col("hours"))
    local = F.when(F.col("dc_ori") == F.col("dc_des"), F.col("hours"))
    cells = rows.groupBy("dc_des", "promise", "type", "package_count").agg(
        F.count(remote).alias("r"), F.count(local).alias("l"), F.avg(remote).alias("mr"), F.avg(local).alias("ml"),
        F.var_samp(remote).alias("v"), F.var_samp(local).alias("w"),
    ).where("r >= 2 and l >= 2")
    cells = cells.withColumn("destination", F.explode(F.array(F.col("dc_des").cast("string"), F.lit("All"))))
    return cells.groupBy("destination").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("r").alias("remote_lines"), F.sum("l").alias("local_lines"),
        F.expr("sum(r * (mr - ml)) / sum(r)").alias("delay_hours"), F.expr("sqrt(sum(r * r * (v / r + w / l))) / sum(r)").alias("delay_error"),
        F.expr("sum(r * mr) / sum(r) - sum(l * ml) / sum(l)").alias("plain_hours"),
    )
