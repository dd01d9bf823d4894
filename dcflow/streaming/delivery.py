"""Streaming per-order delivery timeline.

Package records are read as a stream of appended files. Each micro-batch is
reduced to one partial row per (order, package) and written into a table
partitioned by batch id, overwriting only that batch's partition, so a batch
replayed after a restart replaces its own output instead of adding to it. The
per-order timeline is the merge of all partials: earliest ship-out and station
arrival, latest arrival, and the number of distinct packages. Min, max and a
distinct count are insensitive to repeats and to how records were split into
batches, so the merged result equals the batch summary over every record read.

``compact_partials`` folds all batches into one partition when the partial
table grows; it rewrites the table from its own committed contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dcflow.functions.columns import clean_text
from dcflow.sources.sinks import path_exists
from dcflow.streaming.files import progress_folder, start_stream, write_partition

PARTIAL_COLUMNS = ("order_id", "package_id", "ship_out_time", "arr_station_time", "arr_time")


def _partials(batch: DataFrame) -> DataFrame:
    """One row per (order, package) of a batch; rows without an order are dropped."""
    df = batch.select(
        clean_text("order_id").alias("order_id"),
        clean_text("package_id").alias("package_id"),
        "ship_out_time", "arr_station_time", "arr_time",
    ).where(F.col("order_id").isNotNull())
    return df.groupBy("order_id", "package_id").agg(
        F.min("ship_out_time").alias("ship_out_time"),
        F.min("arr_station_time").alias("arr_station_time"),
        F.max("arr_time").alias("arr_time"),
    )


def start_delivery_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``source`` (Parquet files) into the partial table ``table``.

    Progress lives in ``checkpoint``; restarting with the same folders resumes
    after the last committed batch.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_partition(_partials(batch), table, batch_id=batch_id)

    return start_stream(spark, source, write_batch, checkpoint, max_files_per_trigger, available_now)


def timeline_from_partials(spark: SparkSession, table: str) -> DataFrame:
    """Per-order timeline merged from every committed partial."""
    parts = spark.read.parquet(table) if path_exists(spark, table) else None
    if parts is None:
        empty = "order_id string, package_count bigint, first_ship_out_time timestamp_ntz, " \
                "first_arr_station_time timestamp_ntz, final_arrival_time timestamp_ntz"
        return spark.createDataFrame([], empty)
    return merge_partials(parts)


def merge_partials(parts: DataFrame) -> DataFrame:
    """Per-order timeline from (order, package) partials of any number of batches."""
    return parts.groupBy("order_id").agg(
        F.count_distinct("package_id").cast("long").alias("package_count"),
        F.min("ship_out_time").alias("first_ship_out_time"),
        F.min("arr_station_time").alias("first_arr_station_time"),
        F.max("arr_time").alias("final_arrival_time"),
    )


def compact_partials(spark: SparkSession, table: str, target: str) -> None:
    """Fold all partial batches into ``target`` (one row per order and package)."""
    merged = spark.read.parquet(table).groupBy("order_id", "package_id").agg(
        F.min("ship_out_time").alias("ship_out_time"),
        F.min("arr_station_time").alias("arr_station_time"),
        F.max("arr_time").alias("arr_time"),
    )
    merged.withColumn("batch_id", F.lit(-1).cast("long")).write.mode("overwrite").partitionBy("batch_id").parquet(target)


def delivery_summary_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Catch up on a folder's delivery records and return the timeline of all read so far.

    A later call with the same ``folder`` reads only records added since.
    """
    folder = folder or progress_folder(spark, "delivery_summary_stream", data_dir, "delivery")
    table = os.path.join(folder, "partials")
    query = start_delivery_stream(
        spark, os.path.join(data_dir, "delivery.parquet"), table, os.path.join(folder, "checkpoint")
    )
    query.awaitTermination()
    return timeline_from_partials(spark, table)
