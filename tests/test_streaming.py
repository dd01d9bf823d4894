"""Streaming delivery timeline: batch splits, repeats, late records and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from dcflow.operators import cleaning, facts
from dcflow.streaming.delivery import start_delivery_stream, timeline_from_partials

SCHEMA = ("package_id string, order_id string, type bigint, ship_out_time timestamp_ntz, "
          "arr_station_time timestamp_ntz, arr_time timestamp_ntz")


def _t(day, hour):
    return dt.datetime(2018, 3, day, hour)


BATCHES = [
    [("p1", "o1", 1, _t(1, 8), _t(1, 20), _t(2, 9)), ("p2", "o2", 1, _t(1, 9), None, None)],
    [("p1", "o1", 1, _t(1, 8), _t(1, 20), _t(2, 9)), ("p3", "o1", 1, _t(1, 6), None, _t(3, 1)),
     (None, "o3", 2, None, None, None)],
    # A late record of an order already seen, a repeat, and a record without an order.
    [("p2", "o2", 1, _t(1, 7), _t(1, 22), _t(2, 5)), ("p3", "o1", 1, _t(1, 6), None, _t(3, 1)),
     ("p9", None, 1, _t(1, 1), None, None), (" p4", "o1 ", 1, None, None, None)],
]


def test_stream_with_restart_equals_batch_summary(spark):
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    source, table, ckpt = (os.path.join(root, n) for n in ("source", "partials", "checkpoint"))
    for i, rows in enumerate(BATCHES[:2]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    # The stream watches a flat folder of files; move each written part file there.
    flat = os.path.join(root, "flat")
    os.makedirs(flat)

    def publish(i):
        part = os.path.join(source, f"part{i}")
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.replace(os.path.join(part, name), os.path.join(flat, f"batch{i}.parquet"))

    publish(0)
    publish(1)
    q1 = start_delivery_stream(spark, flat, table, ckpt, max_files_per_trigger=1)
    q1.awaitTermination()
    spark.createDataFrame(BATCHES[2], SCHEMA).coalesce(1).write.parquet(os.path.join(source, "part2"))
    publish(2)
    q2 = start_delivery_stream(spark, flat, table, ckpt, max_files_per_trigger=1)
    q2.awaitTermination()

    got = timeline_from_partials(spark, table)
    every = spark.createDataFrame([r for rows in BATCHES for r in rows], SCHEMA)
    want = facts.delivery_summary(cleaning.clean_delivery(every)).select(*got.columns)
    assert got.count() == want.count() == 3
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    o1 = {r["order_id"]: r for r in got.collect()}["o1"]
    assert o1["package_count"] == 3 and o1["first_ship_out_time"] == _t(1, 6)
