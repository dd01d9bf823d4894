"""Live tracking of delivery promises from streams of order lines and package records.

What is known of an order or package is the maximum of each column over its
rows, so repeated, late or reordered records change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.operators import cleaning
from dcflow.sources.tables import conform
from dcflow.streaming.changes import ChangeLog
from dcflow.streaming.files import progress_folder

_KNOWN = ("deadline", "arrival", "clock")


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id", "package_id").agg(*[F.max(c).alias(c) for c in _KNOWN])


def line_changes(batch: DataFrame) -> DataFrame:
    """Deadlines per order, and the latest order time of the batch in a row without an order."""
    lines = cleaning.clean_order_lines(conform(batch, "order_lines"))
    deadline = F.timestamp_add("HOUR", (24 * F.col("promise")).try_cast("int"), "order_time")
    none = F.lit(None).cast("string")
    rows = F.array(
        F.struct("order_id", deadline.alias("deadline"), F.lit(None).cast("timestamp_ntz").alias("clock")),
        F.struct(none.alias("order_id"), F.lit(None).cast("timestamp_ntz").alias("deadline"), F.col("order_time").alias("clock")),
    )
    rows = lines.select(F.explode(rows).alias("r")).select("r.*").where("deadline is not null and order_id is not null or clock is not null")
    return rows.withColumns({"package_id": none, "arrival": F.lit(None).cast("timestamp_ntz")})


def delivery_changes(batch: DataFrame) -> DataFrame:
    """Latest arrival per order and package."""
    records = cleaning.clean_delivery(conform(batch, "delivery")).where("order_id is not null and package_id is not null")
    none = F.lit(None).cast("timestamp_ntz")
    return records.select("order_id", "package_id", F.col("arr_time").alias("arrival"), none.alias("deadline"), none.alias("clock"))


class PromiseTracker(ChangeLog):
    """What is known of every order and package, kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "order_id string, package_id string, " + ", ".join(f"{c} timestamp_ntz" for c in _KNOWN), _merged)

    def run(self, lines: str, delivery: str, max_files: int | None = None) -> None:
        """Catch up on both sources."""
        self.catch_up({"lines": (lines, line_changes), "delivery": (delivery, delivery_changes)}, max_files)

    def status(self) -> DataFrame:
        """One row per order with a promise: its deadline, packages and status.

        ``status`` is ``untracked`` without packages; with all packages arrived
        ``on_time`` or ``late``; otherwise ``overdue`` once an order line was placed
        anywhere after the deadline, and ``open`` until then.
        """
        known = self.state()
        clock = known.agg(F.max("clock")).first()[0]
        orders = known.where("order_id is not null").groupBy("order_id").agg(
            F.max("deadline").alias("deadline"), F.count("package_id").alias("packages"),
            F.count("arrival").alias("arrived_packages"), F.max("arrival").alias("last_arrival"),
        )
        status = (
            F.when(F.col("packages") == 0, "untracked")
            .when(F.col("arrived_packages") < F.col("packages"), F.when(F.lit(clock).cast("timestamp_ntz") > F.col("deadline"), "overdue").otherwise("open"))
            .when(F.col("last_arrival") <= F.col("deadline"), "on_time")
            .otherwise("late")
        )
        return orders.where("deadline is not null").withColumn("status", status)


# The tracker's final state stated in SQL over the raw tables.
PROMISE_STATUS_SQL = """
WITH lines AS (
    SELECT nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id, order_time,
           CAST(CASE WHEN regexp_full_match(trim(promise), '[+-]?[0-9]+(\\.0*)?') THEN CAST(trim(promise) AS DOUBLE) END AS BIGINT) AS promise
    FROM order_lines
), records AS (
    SELECT nullif(nullif(nullif(trim(order_id), ''), 'nan'), 'None') AS order_id,
           nullif(nullif(nullif(trim(package_id), ''), 'nan'), 'None') AS package_id, arr_time
    FROM delivery
), promised AS (
    SELECT order_id, max(order_time + to_hours(24 * promise)) AS deadline
    FROM lines WHERE order_id IS NOT NULL AND promise IS NOT NULL AND order_time IS NOT NULL GROUP BY order_id
), packages AS (
    SELECT order_id, package_id, max(arr_time) AS arrival
    FROM records WHERE order_id IS NOT NULL AND package_id IS NOT NULL GROUP BY order_id, package_id
), tracked AS (
    SELECT order_id, deadline, count(package_id) AS packages, count(arrival) AS arrived_packages, max(arrival) AS last_arrival
    FROM promised LEFT JOIN packages USING (order_id) GROUP BY order_id, deadline
)
SELECT *, CASE WHEN packages = 0 THEN 'untracked'
               WHEN arrived_packages = packages THEN CASE WHEN last_arrival <= deadline THEN 'on_time' ELSE 'late' END
               WHEN (SELECT max(order_time) FROM lines) > deadline THEN 'overdue' ELSE 'open' END AS status
FROM tracked
"""


def promise_tracker_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Catch up on a folder's order lines and package records and return every promised order's status.

    A later call with the same ``folder`` reads only records added since.
    """
    tracker = PromiseTracker(spark, folder or progress_folder(spark, "promise_tracker", data_dir, "order_lines"))
    tracker.run(os.path.join(data_dir, "order_lines.parquet"), os.path.join(data_dir, "delivery.parquet"))
    return tracker.status()
