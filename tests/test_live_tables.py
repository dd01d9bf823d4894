"""Promise tracker and capacity watch: late and repeated records, restarts, merged logs. Hand-built rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from sql import assert_same

from dcflow.sources.tables import read_raw
from dcflow.streaming import changes
from dcflow.streaming.capacity import CAPACITY_WATCH_SQL, CapacityWatch, daily_loads
from dcflow.streaming.promises import PROMISE_STATUS_SQL, PromiseTracker, promise_tracker_stream


@pytest.mark.parametrize("merge_after", [1, 50])
def test_appended_records_in_any_split(spark, data_root, tmp_path, monkeypatch, merge_after):
    monkeypatch.setattr(changes, "MERGE_AFTER", merge_after)
    data, whole = str(tmp_path / "in"), os.path.join(data_root, "sf0.001")
    tracker = PromiseTracker(spark, str(tmp_path / "tracker"))
    paths = [os.path.join(data, f"{t}.parquet") for t in ("order_lines", "delivery")]
    for seed in range(3):  # each restart finds other records, some of them again
        for path in paths:
            rows = spark.read.parquet(os.path.join(whole, os.path.basename(path)))
            part = rows.where(f"pmod(xxhash64(struct(*)), 3) <= {seed}").repartition(2)
            part.write.mode("append").parquet(path)
        tracker = PromiseTracker(spark, str(tmp_path / "tracker"))
        tracker.run(*paths, max_files=1)
    assert_same(tracker.status(), whole, PROMISE_STATUS_SQL, ["order_id"])


def test_second_call_goes_on(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    assert_same(promise_tracker_stream(spark, folder), folder, PROMISE_STATUS_SQL, ["order_id"])
    assert_same(promise_tracker_stream(spark, folder), folder, PROMISE_STATUS_SQL, ["order_id"])


def test_capacity_watch_in_any_split(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "MERGE_AFTER", 2)
    whole, path = os.path.join(data_root, "sf0.01"), str(tmp_path / "order_lines.parquet")
    capacity = read_raw(spark, whole, "dc_capacity")
    for part in range(3):  # no record twice: every line counts
        rows = spark.read.parquet(os.path.join(whole, "order_lines.parquet")).where(f"pmod(source_seq * 7, 3) = {part}")
        rows.repartition(2).write.mode("append").parquet(path)
        watch = CapacityWatch(spark, str(tmp_path / "watch"))
        watch.run(path, max_files=1)
    assert_same(watch.loads(capacity), whole, CAPACITY_WATCH_SQL, ["dc_ori", "order_date"])
    # Capacities that every DC and day exceeds, one of them by lines without a time.
    tight = spark.createDataFrame([(1, "2024-03-01", 2.5), (1, "2024-03-02", 0.0), (1, "2024-03-03", 3.0)], "candidate_dc long, order_date string, capacity double")
    tight = tight.withColumn("order_date", F.to_date("order_date"))
    times = [(1, d, t) for d, t in (("01", 9), ("01", 7), ("01", 8), ("01", 8), ("02", 5), ("03", 1), ("03", 2), ("03", 3), ("03", None))]
    lines = spark.createDataFrame([(dc, f"2024-03-{d}", t) for dc, d, t in times], "dc_ori long, order_date string, hour int").select(
        "dc_ori", F.to_date("order_date").alias("order_date"), F.expr("timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(0, hour)").alias("order_time"), F.lit(1).cast("long").alias("lines")
    )
    found = {r.order_date.day: (r.lines, r.over_lines, r.breach_time and r.breach_time.hour) for r in daily_loads(lines, tight).collect()}
    assert found == {1: (4, 2, 8), 2: (1, 1, 5), 3: (4, 1, None)}
