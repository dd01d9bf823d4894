"""Writing and re-reading job outputs, and the shared folder jobs write into.

A job keeps its outputs in one folder, each run in a numbered folder of its own
(``Run``). Readers get the latest run that finished, so a rerun replaces all
results at once and one that stopped half-way replaces none. Nothing is
deleted: earlier runs stay until the folder's owner removes them.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class IncompleteTableError(RuntimeError):
    """A table folder exists but its write never committed."""


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def file_times(spark: SparkSession, path: str) -> list[int]:
    """Modification times of a file, or of the data files of a table's folder."""
    fs, hpath = _jvm_fs(spark, path)
    return [f.getModificationTime() for f in fs.listStatus(hpath) if not f.getPath().getName().startswith(("_", "."))]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a table folder carries the commit marker of a finished write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting must name shared storage. Only a local session
    without it gets a fresh private folder, which is then set as the setting.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        folder = tempfile.mkdtemp(prefix="dcflow-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_output_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return os.path.join(shared_folder(spark), "dcflow-out", job, uuid.uuid4().hex)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed table; a folder without its commit marker is an error."""
    if not is_committed(spark, path):
        raise IncompleteTableError(f"{path} has no committed write")
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize to the shared checkpoint folder (reliable, survives lost executors)."""
    shared_folder(spark)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job on ``data_dir`` keeps its outputs if the caller names no folder: the same in every run."""
    return os.path.join(shared_folder(spark), "dcflow-out", job, re.sub(r"\W+", "-", data_dir).strip("-"))


def _runs(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of all runs in a folder, rising."""
    fs, hpath = _jvm_fs(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(int(n[4:]) for n in names if re.fullmatch(r"run-\d+", n))


class Run:
    """A new run of a job in ``folder``. Its tables count once ``finish`` has listed them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = os.path.join(folder, f"run-{max(_runs(spark, folder), default=0) + 1:06d}")
        self.written: dict[str, DataFrame] = {}

    def write(self, outputs: dict[str, DataFrame], listed: bool = True) -> dict[str, DataFrame]:
        """Write each output as a table of its name and return the committed tables.

        Tables that are not ``listed`` are kept with the run but not counted among its results.
        """
        committed = {}
        for name, df in outputs.items():
            path = os.path.join(self.path, name)
            df.write.parquet(path)
            committed[name] = read_table(self.spark, path)
        self.written |= committed if listed else {}
        return committed

    def finish(self, name_col: str = "output") -> DataFrame:
        """Make this the run that readers get. Returns each output's name and rows."""
        counts = [(name, df.count()) for name, df in self.written.items()]
        self.spark.createDataFrame(counts, "output string, rows bigint").coalesce(1).write.parquet(os.path.join(self.path, "outputs"))
        return read_table(self.spark, os.path.join(self.path, "outputs")).withColumnRenamed("output", name_col).orderBy(name_col)


def latest_run(spark: SparkSession, folder: str) -> str:
    """Path of the latest finished run of a job."""
    for number in reversed(_runs(spark, folder)):
        path = os.path.join(folder, f"run-{number:06d}")
        if is_committed(spark, os.path.join(path, "outputs")):
            return path
    raise IncompleteTableError(f"{folder} has no finished run")


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the latest finished run of a job."""
    return read_table(spark, os.path.join(latest_run(spark, folder), name))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh folder inside the shared folder and read it back.

    This cuts lineage like a reliable checkpoint, and the re-read table carries
    its real size. Iterative rounds that re-join their own outputs would
    otherwise carry the optimizer's size estimate of the producing plan into
    every later join, where it compounds round after round.
    """
    spark = df.sparkSession
    path = new_output_folder(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
