"""Exact global ranks without a single-partition window, and tables written between steps.

A window with no PARTITION BY moves every row to one task. Instead the distinct
values are cut into ranges by Spark's own range partitioning, each range counts
its rows in order, and the few ranges' totals give every range its offset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from retailiq.operators.joins import fits_broadcast, null_safe_join, salted_join, shuffle_partitions, split_hot_keys


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result that is read several times, once, and return it as a written table.

    The rows go to a new folder below the session's checkpoint directory, which
    all executors share: they survive lost executors, never change on a second
    read, and belong to this run alone, so no later run can reuse them by mistake.
    The folder is removed when the session's process ends.
    """
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{folder}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.schema(df.schema).parquet(path)


def in_ranges(df: DataFrame, *order: Column, tasks: int = 0) -> DataFrame:
    """`df` with `_range`, the number of an order-preserving range of rows, fixed by writing the table.

    There are as many ranges as the session has shuffle partitions, or `tasks` if that is more.
    """
    ranged = df.repartitionByRange(max(1, tasks, shuffle_partitions(df)), *order)
    return materialize(ranged.withColumn("_range", F.spark_partition_id()))


def value_ranks(counts: DataFrame, *order: Column) -> DataFrame:
    """Add to distinct values with their `rows` the rows and values before each one in `order`, as `rows_before` and `values_before`."""
    ranged = in_ranges(counts, *order).withColumn("values", F.lit(1))

    def before(name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = ranged.groupBy("_range").agg(F.sum("rows").alias("rows"), F.sum("values").alias("values"))
    # One row per range, so this window is small however many rows there are.
    whole, within = Window.orderBy("_range"), Window.partitionBy("_range").orderBy(*order)
    offsets = totals.select("_range", before("rows", whole).alias("rows_offset"), before("values", whole).alias("values_offset"))
    found = ranged.withColumns({f"{c}_before": before(c, within) for c in ("rows", "values")}).join(F.broadcast(offsets), "_range")
    return found.withColumns({f"{c}_before": F.col(f"{c}_before") + F.col(f"{c}_offset") for c in ("rows", "values")})


def number_rows(df: DataFrame, group: str, order: list[str], name: str, tasks: int = 0) -> DataFrame:
    """Add `name`: each row's number in its group, from 1, in `order` (ascending, NULLs first).

    Ranges of (group, order...) are numbered in their own tasks. Only groups that reach over
    several ranges, fewer than there are ranges, need an offset from the ranges before.
    `tasks` is the least number of tasks that share the work.
    """
    sort = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = in_ranges(df, *sort, tasks=tasks)
    dealt = ranged.repartition(tasks, "_range", group) if tasks > shuffle_partitions(df) else ranged
    numbered = dealt.withColumn(name, F.row_number().over(Window.partitionBy("_range", group).orderBy(*sort)).cast("long"))
    parts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_before", F.sum("rows").over(before)).where("_before > 0").drop("rows")
    found = null_safe_join(numbered, F.broadcast(offsets), [group, "_range"], "left")
    return found.withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0))).drop("_range", "_before")


def attach_ranks(
    df: DataFrame,
    value: str,
    rank: str | None = None,
    dense_rank: str | None = None,
    descending: bool = True,
) -> DataFrame:
    """Add competition rank (`rank`) and/or dense rank (`dense_rank`) of `value` over the
    whole frame; NULL counts as the lowest value.

    Each value is ranked once, however many rows share it. The ranks join back on the value:
    broadcast when they are few, else in a shuffle join that splits popular values.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    counts = materialize(df.groupBy(value).agg(F.count(F.lit(1)).alias("rows")))
    ranks = value_ranks(counts, order)
    new = {rank: "rows_before", dense_rank: "values_before"}
    ranks = ranks.select(value, *((F.col(before) + 1).alias(name) for name, before in new.items() if name))
    if fits_broadcast(counts):
        return null_safe_join(df, F.broadcast(ranks), [value])
    total = counts.agg(F.sum("rows")).first()[0]
    return salted_join(df, ranks, value, hot=split_hot_keys(counts, total, shuffle_partitions(df)), null_safe=True)
