"""Incremental order-line fact: split batches, late lines, repeated records and a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dcflow.plans import queries
from dcflow.plans.pipeline import clean_tables
from dcflow.streaming.fact import FactStream


def _publish(spark, df, folder, name):
    """Write ``df`` as one Parquet file named ``name`` inside ``folder``."""
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "t"))
    part = next(f for f in os.listdir(os.path.join(staging, "t")) if f.endswith(".parquet"))
    os.replace(os.path.join(staging, "t", part), os.path.join(folder, name))


def test_incremental_fact_equals_batch_fact(spark, small_dir):
    root = tempfile.mkdtemp(prefix="fact-test-", dir="/tmp")
    lines_dir, delivery_dir = os.path.join(root, "lines"), os.path.join(root, "delivery")
    os.makedirs(lines_dir)
    os.makedirs(delivery_dir)
    lines = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))
    delivery = spark.read.parquet(os.path.join(small_dir, "delivery.parquet"))
    # Late lines carry the smaller source_seq values; one delivery file repeats records.
    cut = lines.agg(F.expr("percentile_disc(0.3) within group (order by source_seq)")).first()[0]
    _publish(spark, lines.where(F.col("source_seq") > cut), lines_dir, "a.parquet")
    _publish(spark, delivery.where(F.xxhash64("package_id") % 2 == 0), delivery_dir, "a.parquet")

    c = clean_tables(spark, small_dir)
    job = FactStream(spark, os.path.join(root, "out"), c.users, c.skus)
    job.run(lines_dir, delivery_dir)

    _publish(spark, lines.where(F.col("source_seq") <= cut), lines_dir, "b.parquet")
    _publish(spark, delivery, delivery_dir, "b.parquet")
    restarted = FactStream(spark, os.path.join(root, "out"), c.users, c.skus)
    restarted.run(lines_dir, delivery_dir, max_files=1)

    got = restarted.table()
    want = queries.order_line_fact(spark, small_dir).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
