"""Exactly-once micro-batch outputs for Structured Streaming's foreachBatch.

Each micro-batch writes its results into folders named by its batch id,
replacing that folder if the batch is replayed after a failure. Spark's
checkpoint records which batches committed; a replayed batch reads only the
folders of earlier batches, so a replay reproduces exactly what the first
attempt wrote. Readers merge the per-batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under `root`, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """All rows written under `root` (by batches with id < `before`, when given)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df
