"""Live load of every DC and day against its capacity, from a stream of order lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dcflow.sources.tables import conform, read_raw
from dcflow.streaming.changes import ChangeLog
from dcflow.streaming.files import progress_folder

_DAY = ("dc_ori", "order_date")

CAPACITY_WATCH_SQL = """
WITH placed AS (
    SELECT dc_ori, order_date, order_time, row_number() OVER (PARTITION BY dc_ori, order_date ORDER BY order_time NULLS LAST) AS place
    FROM order_lines WHERE dc_ori IS NOT NULL AND order_date IS NOT NULL
), limits AS (SELECT DISTINCT candidate_dc AS dc_ori, order_date, capacity FROM dc_capacity)
SELECT dc_ori, order_date, count(*) AS lines, capacity, count(*) FILTER (place > capacity) AS over_lines,
       min_by(order_time, place) FILTER (place > capacity AND place <= capacity + 1) AS breach_time
FROM placed LEFT JOIN limits USING (dc_ori, order_date) GROUP BY dc_ori, order_date, capacity
"""


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_DAY, "order_time").agg(F.sum("lines").alias("lines"))


def line_loads(batch: DataFrame) -> DataFrame:
    """One line of load per order line with a DC and day."""
    lines = conform(batch, "order_lines").where("dc_ori is not null and order_date is not null")
    return lines.select(*_DAY, "order_time", F.lit(1).cast("long").alias("lines"))


def daily_loads(counts: DataFrame, capacity: DataFrame) -> DataFrame:
    """Load of each DC and day, its lines beyond capacity, and when the first of these was ordered.

    ``counts`` has ``lines`` per DC, day and order time. Lines are taken in order
    of time, those without one last; a DC and day without capacity is unlimited.
    Hours are added up first, and only the hour in which capacity ran out is
    looked at in detail, so a busy DC is no task of its own.
    """
    limits = capacity.select(F.col("candidate_dc").alias("dc_ori"), "order_date", "capacity").distinct()
    hours = counts.groupBy(*_DAY, F.date_trunc("hour", "order_time").alias("hour")).agg(F.sum("lines").alias("in_hour"))
    hours = hours.join(limits, list(_DAY), "left")
    upto = Window.partitionBy(*_DAY).orderBy(F.col("hour").asc_nulls_last())
    hours = hours.withColumn("before", F.sum("in_hour").over(upto.rowsBetween(Window.unboundedPreceding, 0)) - F.col("in_hour"))
    # The first line beyond capacity has this place; a negative capacity is none.
    first = F.when(F.col("capacity").isNotNull(), F.floor(F.greatest("capacity", F.lit(0.0))) + 1)
    full = hours.where((F.col("before") < first) & (first <= F.col("before") + F.col("in_hour"))).select(*_DAY, "hour", "before", first.alias("first"))
    minutes = counts.withColumn("hour", F.date_trunc("hour", "order_time")).join(full, [*_DAY, "hour"])
    reached = F.col("before") + F.sum("lines").over(Window.partitionBy(*_DAY, "hour").orderBy("order_time"))
    breach = minutes.withColumn("reached", reached).where("reached >= first").groupBy(*_DAY).agg(F.min("order_time").alias("breach_time"))
    over = F.greatest(F.col("lines") - first + 1, F.lit(0))  # nulls are skipped
    days = hours.groupBy(*_DAY, "capacity").agg(F.sum("in_hour").alias("lines"))
    return days.join(breach, list(_DAY), "left").select(*_DAY, "lines", "capacity", over.cast("long").alias("over_lines"), "breach_time")


class CapacityWatch(ChangeLog):
    """Lines per DC, day and order time, kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "dc_ori long, order_date date, order_time timestamp_ntz, lines long", _counted)

    def run(self, lines: str, max_files: int | None = None) -> None:
        """Catch up on the order lines."""
        self.catch_up({"lines": (lines, line_loads)}, max_files)

    def loads(self, capacity: DataFrame) -> DataFrame:
        return daily_loads(self.state(), capacity)


def capacity_watch_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Catch up on a folder's order lines and return the load of every DC and day.

    A later call with the same ``folder`` reads only lines added since.
    """
    watch = CapacityWatch(spark, folder or progress_folder(spark, "capacity_watch", data_dir, "order_lines"))
    watch.run(os.path.join(data_dir, "order_lines.parquet"))
    return watch.loads(read_raw(spark, data_dir, "dc_capacity"))
