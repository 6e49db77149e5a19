"""Tables written between the steps of a job, and fixed-size tables of flags.

Executors can be lost at any time, so what a later step reads again is written
as Parquet below the folder that the cluster shares for checkpoints. Nothing is
kept in executor memory or on an executor's own disk.
"""

from __future__ import annotations

import uuid

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, or the one given to setCheckpointDir()."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark hand texts to Python in batches of at most `rows` rows for the rest of the session.

    Its default of 10,000 takes too much memory with long texts.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


class Workspace:
    """A new folder of intermediate Parquet tables for one run of a job.

    The tables that a returned DataFrame reads must outlive the call, so the folder
    stays until the session's process ends; `drop` removes a table of this run once
    nothing needs it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"

    def save(self, table: DataFrame, name: str) -> DataFrame:
        """Write `table` and return it as read back from its files."""
        path = f"{self.folder}/{name}"
        table.write.parquet(path)
        files, folder = self._files("")
        files.deleteOnExit(folder)
        return self.spark.read.schema(table.schema).parquet(path)

    def _files(self, name: str) -> tuple[JavaObject, JavaObject]:
        """The file system that holds a table of this run, and the table's path there."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def drop(self, name: str) -> None:
        files, path = self._files(name)
        files.delete(path, True)

    def finish(self, result: DataFrame) -> DataFrame:
        """Write `result` and remove all tables that this run saved before."""
        kept = Workspace(self.spark, self.folder.rpartition("/")[2].rpartition("-")[0]).save(result, "result")
        self.drop("")
        return kept


class Flags:
    """Which 64-bit values were marked, as one bit each in a table of 2**bits bits.

    A value that shares its low bits with a marked one counts as marked too, so
    callers must stay right when too much is marked. The size doesn't depend on
    the data.
    """

    def __init__(self, values: DataFrame, bits: int):
        """Mark the values in the first column of `values`, of type long."""
        at = F.col(values.columns[0]).bitwiseAND((1 << bits) - 1)
        words = values.select(F.shiftright(at, 6).alias("word"), F.expr(f"shiftleft(1L, cast({values.columns[0]} & 63 as int))").alias("bit"))
        found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.mask = np.uint64((1 << bits) - 1)
        self.words = np.zeros(1 << (bits - 6), dtype=np.uint64)
        self.words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)

    def marked(self, values: np.ndarray) -> np.ndarray:
        at = values.astype(np.uint64, copy=False) & self.mask
        return (self.words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
