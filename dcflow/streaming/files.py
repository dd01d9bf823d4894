"""Tables that grow by appended Parquet files, read as streams."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dcflow.sources.sinks import file_times, job_folder


def progress_folder(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    """Where a stream on ``data_dir`` keeps its progress if the caller names no folder.

    The same in every run while ``table`` only grows; a table that was replaced is read from the start.
    """
    first = min(file_times(spark, os.path.join(data_dir, f"{table}.parquet")), default=0)
    return os.path.join(job_folder(spark, job, data_dir), str(first))


def start_stream(
    spark: SparkSession,
    source: str,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Hand the files of ``source`` to ``write_batch``, going on after the last batch that ``checkpoint`` knows."""
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(source):
        # A single-file extract: watch its folder, admitting only that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    writer = reader.parquet(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def write_partition(df: DataFrame, table: str, **partition: str | int) -> None:
    """Write a batch as a partition of its own; a batch that is repeated replaces only that."""
    df = df.withColumns({name: F.lit(value) for name, value in partition.items()})
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition).parquet(table)
