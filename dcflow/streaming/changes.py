"""State kept from streams as a log of merged batches, with snapshots to start reads from.

Every batch of a stream is reduced to a few rows and written as a partition of
its own, so a batch that is repeated after a restart replaces only itself. Rows
of any batches may be merged in any grouping. Once the log holds many batches it
is merged into a snapshot, and later reads start from there.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.sources.sinks import IncompleteTableError, Run, path_exists, read_output
from dcflow.streaming.files import start_stream, write_partition

# Batches that the log may hold before it is merged into a snapshot.
MERGE_AFTER = 50


class ChangeLog:
    """Log, snapshots and progress of one job, all in ``folder``.

    ``merge`` reduces rows of the given ``schema`` to one per key.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.schema, self.merge = spark, schema, merge
        self.log = os.path.join(folder, "log")
        self.snapshots = os.path.join(folder, "snapshots")
        self.checkpoints = os.path.join(folder, "checkpoints")

    def catch_up(self, sources: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]], max_files: int | None = None) -> None:
        """Read all sources at once, each a path and the changes that a batch of it makes."""
        queries = [
            start_stream(
                self.spark, path, lambda batch, i, name=name, changes=changes: write_partition(self.merge(changes(batch)), self.log, stream=name, batch=i),
                os.path.join(self.checkpoints, name), max_files,
            )
            for name, (path, changes) in sources.items()
        ]
        for query in queries:
            query.awaitTermination()
        recent = self._recent()
        if recent is not None and recent.select("stream", "batch").distinct().count() > MERGE_AFTER:
            self.write_snapshot()

    def _merged_batches(self) -> dict[str, int]:
        """The last batch of each stream that the snapshot holds."""
        try:
            return {r.stream: r.batch for r in read_output(self.spark, self.snapshots, "batches").collect()}
        except IncompleteTableError:
            return {}

    def _recent(self) -> DataFrame | None:
        """The log's rows that no snapshot holds."""
        if not path_exists(self.spark, self.log):
            return None
        log = self.spark.read.parquet(self.log)
        for stream, batch in self._merged_batches().items():
            log = log.where((F.col("stream") != stream) | (F.col("batch") > batch))
        return log

    def state(self) -> DataFrame:
        """Everything read so far, one row per key."""
        recent = self._recent()
        if recent is None:
            return self.spark.createDataFrame([], self.schema)
        rows = recent.drop("stream", "batch")
        if self._merged_batches():
            rows = rows.unionByName(read_output(self.spark, self.snapshots, "state"))
        return self.merge(rows)

    def write_snapshot(self) -> None:
        last = self.spark.read.parquet(self.log).groupBy("stream").agg(F.max("batch").alias("batch"))
        run = Run(self.spark, self.snapshots)
        run.write({"state": self.state(), "batches": last})
        run.finish()
