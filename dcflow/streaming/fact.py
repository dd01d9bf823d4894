"""Order-line fact kept current from streams of order lines and delivery records.

Both inputs arrive as appended files. Each micro-batch first lands as an
idempotent partial (its own ``batch_id`` partition, overwritten on replay):
cleaned lines for the line stream, one row per (order, package) for the
delivery stream. The written fact is partitioned into hash buckets of
``order_id``. After a batch lands, every bucket holding an order the batch
touched is rebuilt from the partials and overwritten in place (dynamic
partition overwrite); other buckets are left alone. A line's id numbers the
repeats of its (order, SKU) pair by ``source_seq``, and a delivery timeline
belongs to one order, so a bucket's rows depend only on the partials of its
own orders: rebuilding it gives exactly the batch fact rows for those orders,
whatever the arrival order, and a replayed batch rebuilds the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.operators import cleaning, facts
from dcflow.plans.pipeline import clean_tables
from dcflow.sources.sinks import path_exists
from dcflow.sources.tables import conform
from dcflow.streaming.delivery import _partials, merge_partials, timeline_from_partials
from dcflow.streaming.files import progress_folder, start_stream, write_partition

FACT_BUCKETS = 64


def _bucket(col: str = "order_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(FACT_BUCKETS)).cast("int")


class FactStream:
    """Folders of one incremental fact: the two partial tables and the fact itself."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame, skus: DataFrame):
        self.spark = spark
        self.lines = os.path.join(folder, "line_partials")
        self.delivery = os.path.join(folder, "delivery_partials")
        self.fact = os.path.join(folder, "fact")
        self.checkpoints = os.path.join(folder, "checkpoints")
        self.users = users
        self.skus = skus

    def _read(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def refresh(self, touched: DataFrame) -> None:
        """Rebuild every fact bucket that holds one of the ``touched`` orders."""
        lines = self._read(self.lines)
        if lines is None:
            return
        buckets = touched.select(_bucket().alias("_bucket")).distinct()
        in_buckets = lines.withColumn("_bucket", _bucket()).join(F.broadcast(buckets), "_bucket", "left_semi")
        parts = self._read(self.delivery)
        if parts is None:
            timeline = timeline_from_partials(self.spark, self.delivery)
        else:
            parts = parts.withColumn("_bucket", _bucket()).join(F.broadcast(buckets), "_bucket", "left_semi")
            timeline = merge_partials(parts)
        fact = facts.order_line_fact(in_buckets.drop("_bucket", "batch_id"), self.users, self.skus, timeline)
        (
            fact.select(*facts.FACT_COLUMNS)
            .withColumn("_bucket", _bucket())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket")
            .parquet(self.fact)
        )

    def _write_lines(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = cleaning.clean_order_lines(conform(batch, "order_lines"))
        write_partition(cleaned, self.lines, batch_id=batch_id)
        self.refresh(self.spark.read.parquet(self.lines).where(F.col("batch_id") == batch_id).select("order_id"))

    def _write_delivery(self, batch: DataFrame, batch_id: int) -> None:
        write_partition(_partials(batch), self.delivery, batch_id=batch_id)
        self.refresh(self.spark.read.parquet(self.delivery).where(F.col("batch_id") == batch_id).select("order_id"))

    def _stream(self, source: str, name: str, handler, max_files: int | None):
        return start_stream(self.spark, source, handler, os.path.join(self.checkpoints, name), max_files)

    def run(self, lines_source: str, delivery_source: str, max_files: int | None = None) -> None:
        """Catch up on both sources, one stream after the other (one writer of the fact at a time)."""
        self._stream(lines_source, "lines", self._write_lines, max_files).awaitTermination()
        self._stream(delivery_source, "delivery", self._write_delivery, max_files).awaitTermination()

    def table(self) -> DataFrame:
        """The written fact (an error until a first line batch has landed)."""
        return self.spark.read.parquet(self.fact).select(*facts.FACT_COLUMNS)


def order_line_fact_incremental(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Catch up on a folder's extracts and return the fact of all records read so far.

    A later call with the same ``folder`` reads only records added since.
    """
    c = clean_tables(spark, data_dir)
    folder = folder or progress_folder(spark, "order_line_fact_incremental", data_dir, "order_lines")
    job = FactStream(spark, folder, c.users, c.skus)
    job.run(os.path.join(data_dir, "order_lines.parquet"), os.path.join(data_dir, "delivery.parquet"))
    return job.table()
