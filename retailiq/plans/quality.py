"""Data-quality reports: key violations, repeated deliveries, orphans, arrival lag,
and a validating load that splits delivered rows into accepted and quarantined.

Every check first reduces rows to one per key value with a partial aggregate,
so a key, or a group of identical copies, that holds a large share of the
table never lands whole on one task; joins then run on those reduced tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailiq.functions.columns import MICROS_PER_DAY, utc_date, utc_midnight_micros
from retailiq.operators.joins import fits_broadcast
from retailiq.operators.ranking import materialize
from retailiq.plans.sales import dimension, join_customers
from retailiq.sources.star import LINE_COLUMNS, PRIMARY_KEYS, SALES_SCHEMA, Star, by_order, sales_count


def key_violations(star: Star) -> DataFrame:
    """Per table and offending key value: values held by more than one row, and one row
    for all NULL keys. Rows count as delivered, repeats included."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        counts = star.table(table).groupBy(F.col(key).cast("long").alias("key_value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        bad = counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        parts.append(bad.select(F.lit(table).alias("table_name"), "key_value", "occurrences"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_sales(star: Star) -> DataFrame:
    """Sales lines delivered more than once, with copies, distinct load times and the
    first and last arrival."""
    per_load = star.sales.groupBy(*LINE_COLUMNS, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_load.groupBy(*LINE_COLUMNS).agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return groups.where(F.col("copies") > 1)


def _orphans(check: str, child: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    per_key = child.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("_key")).distinct()
    parents = parents.withColumn("_known", F.lit(True))
    flagged = per_key.join(parents, "_key", "left")
    orphan = F.col("_key").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.lit(check).alias("check_name"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )


def orphan_fact_rows(star: Star) -> DataFrame:
    """Per relationship: child rows with a key that matches no parent, rows with a NULL key,
    and distinct unmatched keys. All five checks appear."""
    checks = [
        _orphans("sales.customer_id", star.sales, "customer_id", star.customers.select("customer_id")),
        _orphans("sales.product_id", star.sales, "product_id", star.products.select("product_id")),
        _orphans("sales.store_id", star.sales, "store_id", star.stores.select("store_id")),
        _orphans("products.category_id", star.products, "category_id", star.categories.select("category_id")),
        _orphans("returns.order_id", star.returns, "order_id", star.sales.select("order_id")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


LAG_BUCKETS = ["no_date", "negative", "0-1", "2-7", "8-30", "31-120", "over_120"]


def arrival_lag_profile(star: Star) -> DataFrame:
    """How late rows arrive: whole days from order date to the UTC date of arrival, in
    buckets, with each bucket's share of all rows."""
    lag = F.datediff(utc_date("loaded_at"), F.col("order_date"))
    bucket = (
        F.when(F.col("order_date").isNull(), "no_date")
        .when(lag < 0, "negative")
        .when(lag <= 1, "0-1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .when(lag <= 120, "31-120")
        .otherwise("over_120")
    )
    counts = star.sales.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    # At most seven bucket rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("bucket", "rows", (F.col("rows") / total).cast("double").alias("share"))


def on_time(order_date: str = "order_date", loaded_at: str = "loaded_at", days: int = 8):
    """True when the row arrived before midnight UTC at the start of order_date + `days`."""
    limit = utc_midnight_micros(F.date_add(F.col(order_date), days))
    return F.col(order_date).isNotNull() & (F.unix_micros(F.col(loaded_at)) < limit)


QUARANTINE_REASONS = [
    "missing_key",
    "unknown_customer",
    "unknown_product",
    "unknown_store",
    "bad_quantity",
    "bad_amount",
    "duplicate",
]


def _known(keys: DataFrame, key: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(f"_known_{key}", F.lit(True))


def _with_unknown_customers(star: Star, rows: DataFrame) -> DataFrame:
    """Mark sales rows whose customer isn't in the customer table. Few customers are unknown,
    so they are found first and sent to the rows; only if they are many, the rows are shuffled."""
    bought = star.sales.select("customer_id").where("customer_id is not null").distinct()
    unknown = materialize(bought.join(star.customers.select("customer_id"), "customer_id", "left_anti"))
    unknown = unknown.withColumn("_unknown_customer", F.lit(True))
    if fits_broadcast(unknown):
        return rows.join(F.broadcast(unknown), "customer_id", "left")
    return join_customers(star, rows, unknown, how="left")


def sales_quarantine(star: Star) -> DataFrame:
    """Every delivered row with the first failed check as reject_reason (NULL when accepted).

    The rows of an order are brought together once. There, identical deliveries (all eight
    columns equal) are counted, the earliest arrival of each line decides which copy
    passes, and rows are regenerated from the counts.
    """
    rows = by_order(star.sales, sales_count(star)).groupBy(*SALES_SCHEMA.fieldNames()).agg(F.count(F.lit(1)).alias("_copies"))
    flags = rows.join(_known(dimension(star, "dim_products"), "product_id"), "product_id", "left")
    flags = flags.join(_known(dimension(star, "dim_store"), "store_id"), "store_id", "left")
    flags = _with_unknown_customers(star, flags)
    basic = (
        F.when(
            F.col("customer_id").isNull()
            | F.col("product_id").isNull()
            | F.col("store_id").isNull()
            | F.col("order_date").isNull(),
            "missing_key",
        )
        .when(F.col("_unknown_customer").isNotNull(), "unknown_customer")
        .when(F.col("_known_product_id").isNull(), "unknown_product")
        .when(F.col("_known_store_id").isNull(), "unknown_store")
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), "bad_quantity")
        .when(F.col("total_amount").isNull() | (F.col("total_amount") <= 0), "bad_amount")
    )
    # All rows of a line pass or fail these checks alike, so its first arrival is that of the passing ones.
    first = F.min("loaded_at").over(Window.partitionBy(*LINE_COLUMNS))
    checked = flags.withColumns({"_basic": basic, "_first_loaded": first})
    expanded = checked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    reason = F.when(F.col("_basic").isNotNull(), F.col("_basic")).when(
        (F.col("loaded_at") == F.col("_first_loaded")) & (F.col("_copy") == 1), F.lit(None)
    ).otherwise(F.lit("duplicate"))
    return expanded.select(*SALES_SCHEMA.fieldNames(), reason.cast("string").alias("reject_reason"))


def write_quarantine(checked: DataFrame, fact_path: str, quarantine_path: str) -> None:
    """Write accepted rows to the fact table and rejected rows, with reasons, to quarantine."""
    checked.where(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(
        fact_path
    )
    checked.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def sales_quarantine_load(star: Star, output_dir: str) -> DataFrame:
    """Validate, write both tables under `output_dir`, and return all rows with reasons
    as read back from the two written tables."""
    checked = materialize(sales_quarantine(star))
    fact_path = os.path.join(output_dir, "fact_sales")
    quarantine_path = os.path.join(output_dir, "sales_quarantine")
    write_quarantine(checked, fact_path, quarantine_path)
    spark = star.spark
    accepted = spark.read.schema(SALES_SCHEMA).parquet(fact_path).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    rejected = spark.read.parquet(quarantine_path).select(*SALES_SCHEMA.fieldNames(), "reject_reason")
    return accepted.unionByName(rejected)


__all__ = [
    "MICROS_PER_DAY",
    "arrival_lag_profile",
    "duplicate_sales",
    "key_violations",
    "on_time",
    "orphan_fact_rows",
    "sales_quarantine",
    "sales_quarantine_load",
]
