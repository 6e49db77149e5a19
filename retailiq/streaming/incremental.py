"""Upsert delivered sales rows into a fact table keyed by (order_id, product_id), window by window.

Deliveries are cut into windows of `loaded_at`. For each window the load records how
many rows it merged and a checksum of them. A later run compares both with what is
there now and merges every window that changed, so rows that turn up in a window
already merged are never missed. The row with the latest `loaded_at` wins, ties
broken by the greatest (customer_id, store_id, order_date, quantity, total_amount)
with NULL lowest. That rule is associative, commutative and idempotent, so neither
window sizes nor merging a window twice change the result.

A window's latest rows are first added as a layer beside the table at `<target>/table`.
Readers of `read_merged` see both, the latest delivery per key. A window thus costs as
much as its own rows, however large the table is. At the end of each run the layers are
folded into the table, which holds one row per key for any reader, in parts of
neighbouring order ids: the run writes the new versions of the parts it touches beside
the table, then replaces the parts, then notes which layers are in the table. A run that
finds layers without such a note folds them again, so a stop between any two writes
loses nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailiq.sources.star import SALES_SCHEMA, tasks_for
from retailiq.streaming.ledger import path_exists

KEY = ["order_id", "product_id"]
TIE_BREAK = ["loaded_at", "customer_id", "store_id", "order_date", "quantity", "total_amount"]
PART_ORDERS = 1_000_000
EPOCH = dt.datetime(2000, 1, 1)

TABLE_SCHEMA = T.StructType([*SALES_SCHEMA.fields, T.StructField("part", T.LongType())])
PROGRESS_SCHEMA = "days int, number long, rows long, checksum string, merged boolean"


def merge_latest(rows: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): the greatest by (loaded_at, then the other
    columns), NULL lowest."""
    best = F.max(F.struct(*[F.col(c) for c in TIE_BREAK])).alias("_best")
    merged = rows.groupBy(*KEY).agg(best)
    return merged.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in TIE_BREAK]).select(*SALES_SCHEMA.fieldNames())


def _table(spark: SparkSession, target: str) -> DataFrame:
    if not path_exists(spark, f"{target}/table"):
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{target}/table")


def _notes(spark: SparkSession, target: str) -> list[Row]:
    return spark.read.schema(PROGRESS_SCHEMA).json(f"{target}/progress/*").collect() if path_exists(spark, f"{target}/progress") else []


def _note(spark: SparkSession, target: str, window, merged: bool) -> None:
    row = [(window["days"], window["number"], window["rows"], window["checksum"], merged)]
    path = f"{target}/progress/{window['days']}-{window['number']}"
    spark.createDataFrame(row, PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").json(path)


def _layers(spark: SparkSession, target: str, notes: list) -> DataFrame:
    """The rows of windows that are noted but not yet folded into the table."""
    paths = [f"{target}/layers/{n['days']}-{n['number']}" for n in notes if n["merged"] is False]
    return spark.read.schema(SALES_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SALES_SCHEMA)


def _latest(rows: DataFrame, count: int) -> DataFrame:
    """`merge_latest` in ranges of order ids, so that each written file belongs to few parts of the table."""
    return merge_latest(rows.repartitionByRange(tasks_for(rows, count), "order_id"))


def _stage(spark: SparkSession, target: str, notes: list) -> None:
    """Write new versions of the table's parts that the layers touch."""
    part = F.floor(F.col("order_id") / PART_ORDERS).cast("long")
    rows = _layers(spark, target, notes)
    touched = [r["part"] for r in rows.select(part.alias("part")).distinct().collect()]
    rows = _table(spark, target).where(F.col("part").isin(touched)).drop("part").unionByName(rows)
    _latest(rows, rows.count()).withColumn("part", part).write.mode("overwrite").parquet(f"{target}/staged")


def _publish(spark: SparkSession, target: str) -> None:
    """Replace the staged parts in the table; doing it again changes nothing."""
    staged = spark.read.schema(TABLE_SCHEMA).parquet(f"{target}/staged")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{target}/table")


def _fold(spark: SparkSession, target: str) -> None:
    """Bring all layers into the table."""
    waiting = [n for n in _notes(spark, target) if n["merged"] is False]
    if waiting:
        _stage(spark, target, waiting)
        _publish(spark, target)
        for window in waiting:
            _note(spark, target, window, True)


def load_incrementally(delivered: DataFrame, target: str, batch_days: int = 90, max_batches: int | None = None) -> int:
    """Merge into the table at `target` every window of `batch_days` whose deliveries
    changed since it was merged. Returns the number of windows merged now;
    `max_batches` stops early, and the next call resumes."""
    spark = delivered.sparkSession
    _fold(spark, target)  # layers of a run that was stopped
    notes = _notes(spark, target)
    known = {(n["days"], n["number"]): (n["rows"], n["checksum"]) for n in notes}
    number = F.floor(F.datediff("loaded_at", F.lit(EPOCH.date())) / batch_days).cast("long")
    checksum = F.sum(F.xxhash64(*SALES_SCHEMA.fieldNames()).cast("decimal(38,0)")).cast("string")
    windows = delivered.groupBy(number.alias("number")).agg(F.lit(batch_days).alias("days"), F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"))
    todo = [w for w in windows.orderBy("number").collect() if known.get((w["days"], w["number"])) != (w["rows"], w["checksum"])]
    for window in todo[:max_batches]:
        start = EPOCH + dt.timedelta(days=window["number"] * batch_days)
        low, high = (F.lit(str(start + dt.timedelta(days=d))).cast("timestamp") for d in (0, batch_days))
        rows = delivered.where((F.col("loaded_at") >= low) & (F.col("loaded_at") < high))
        _latest(rows, window["rows"]).write.mode("overwrite").parquet(f"{target}/layers/{window['days']}-{window['number']}")
        _note(spark, target, window, False)
    _fold(spark, target)
    return len(todo[:max_batches])


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The fact table: the latest delivery per key, also while a load is under way."""
    table = _table(spark, target).drop("part")
    waiting = [n for n in _notes(spark, target) if n["merged"] is False]
    if not waiting:
        return table
    return merge_latest(table.unionByName(_layers(spark, target, waiting)))
