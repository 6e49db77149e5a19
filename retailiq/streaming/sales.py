"""Streaming loads of delivered sales rows.

The delivered files are read with `readStream` in arrival order. Every query
de-duplicates repeated deliveries against a ledger of the lines already
accepted: within a micro-batch each line keeps its earliest copy, and a line
already in the ledger is dropped however late the copy comes. Copies share their
order_id, so the lookup reads only the ledger rows of the batch's orders (their
range is pruned by Parquet statistics).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailiq.operators.joins import null_safe_join
from retailiq.plans.quality import on_time
from retailiq.sources.star import LINE_COLUMNS, SALES_SCHEMA
from retailiq.streaming.ledger import read_batches, write_batch


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered sales files under `source` (a folder or a file glob) as a stream."""
    reader = spark.readStream.schema(SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _new_lines(batch: DataFrame, ledger_root: str, batch_id: int) -> DataFrame:
    """Lines of this batch (earliest copy each) that no earlier batch accepted."""
    spark = batch.sparkSession
    earliest = batch.groupBy(*LINE_COLUMNS).agg(F.min("loaded_at").alias("loaded_at"))
    seen = read_batches(spark, ledger_root, SALES_SCHEMA, before=batch_id)
    low, high = batch.agg(F.min("order_id"), F.max("order_id")).first()
    if low is None:
        return earliest.limit(0)
    orders = batch.select("order_id").distinct()
    keys = seen.where(F.col("order_id").between(low, high)).join(orders, "order_id", "left_semi").select(*LINE_COLUMNS).distinct()
    return null_safe_join(earliest, keys, LINE_COLUMNS, "left_anti").select(*SALES_SCHEMA.fieldNames())


def _run(stream: DataFrame, checkpoint: str, handler, trigger_once: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def ingest_sales_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger_once: bool = True,
):
    """Append each distinct line once, with its earliest arrival, to the fact table at
    `target` (one folder per micro-batch; the table is the union of the folders)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_new_lines(batch, target, batch_id), target, batch_id)

    return _run(stream, checkpoint, handle, trigger_once)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The fact table written by `ingest_sales_stream`."""
    return read_batches(spark, target, SALES_SCHEMA).select(*SALES_SCHEMA.fieldNames())


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("revenue", T.DecimalType(20, 2)),
        T.StructField("lines", T.LongType()),
    ]
)


def stream_daily_store_revenue(
    stream: DataFrame,
    output_dir: str,
    checkpoint: str,
    lateness_days: int = 8,
    trigger_once: bool = True,
):
    """Per-store daily revenue from lines arriving before midnight UTC of order_date +
    `lateness_days`; later lines go unchanged to a side table."""
    ledger = os.path.join(output_dir, "lines")
    partials = os.path.join(output_dir, "daily_partials")
    late_root = os.path.join(output_dir, "late_rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _new_lines(batch, ledger, batch_id).persist()
        write_batch(new, ledger, batch_id)
        ok = on_time("order_date", "loaded_at", lateness_days)
        write_batch(new.where(~ok), late_root, batch_id)
        daily = new.where(ok).groupBy("store_id", "order_date").agg(
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
        write_batch(daily, partials, batch_id)
        new.unpersist()

    return _run(stream, checkpoint, handle, trigger_once)


def read_daily_store_revenue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current per-store daily revenue: the per-batch partial sums merged."""
    parts = read_batches(spark, os.path.join(output_dir, "daily_partials"), DAILY_SCHEMA)
    return parts.groupBy("store_id", "order_date").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
    )


def read_late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(output_dir, "late_rows"), SALES_SCHEMA).drop("batch_id")


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("spend", T.DecimalType(20, 2)),
        T.StructField("last_order_date", T.DateType()),
    ]
)
PAIRS_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("order_id", T.LongType())]
)


def stream_customer_totals(
    stream: DataFrame,
    output_dir: str,
    checkpoint: str,
    trigger_once: bool = True,
):
    """Keep per-customer order count, spend and last order date from the stream.

    Each batch adds the increments of its new lines: spend, the latest date, and
    one order per (customer, order) pair not seen in an earlier batch.
    """
    ledger = os.path.join(output_dir, "lines")
    pairs_root = os.path.join(output_dir, "order_pairs")
    partials = os.path.join(output_dir, "totals_partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _new_lines(batch, ledger, batch_id).persist()
        write_batch(new, ledger, batch_id)
        pairs = new.select("customer_id", "order_id").distinct()
        seen = read_batches(spark, pairs_root, PAIRS_SCHEMA, before=batch_id).drop("batch_id")
        fresh = null_safe_join(pairs, seen, ["customer_id", "order_id"], "left_anti")
        write_batch(fresh, pairs_root, batch_id)
        fresh_counts = fresh.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_new_orders"))
        money = new.groupBy("customer_id").agg(
            F.sum("total_amount").cast("decimal(20,2)").alias("spend"),
            F.max("order_date").alias("last_order_date"),
        )
        delta = null_safe_join(money, fresh_counts, ["customer_id"], "left").select(
            "customer_id",
            F.coalesce(F.col("_new_orders"), F.lit(0)).cast("long").alias("orders"),
            "spend",
            "last_order_date",
        )
        write_batch(delta, partials, batch_id)
        new.unpersist()

    return _run(stream, checkpoint, handle, trigger_once)


def read_customer_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current per-customer totals: the per-batch increments merged."""
    parts = read_batches(spark, os.path.join(output_dir, "totals_partials"), TOTALS_SCHEMA)
    return parts.groupBy("customer_id").agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("spend").cast("decimal(20,2)").alias("spend"),
        F.max("last_order_date").alias("last_order_date"),
    )
