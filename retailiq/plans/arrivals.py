"""Reports that compare when things happened: late deliveries against the stream, first purchases against signups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.operators.joins import null_safe_join
from retailiq.sources.star import LINE_COLUMNS, Star

DAY_MICROS = 86_400_000_000


def late_arrival_reconciliation(star: Star, streamed: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Per store and order day, revenue of the whole table beside the stream's.

    `streamed` holds the stream's on-time revenue and lines, `late_rows` the lines
    that it set aside. `max_lag_days` is the longest time from the order day to a
    line's first arrival, so it shows which lateness limit would lose nothing.
    """
    key = ["store_id", "order_date"]
    arrival_day = F.floor(F.unix_micros(F.min("loaded_at")) / DAY_MICROS).cast("int")
    lines = star.sales.groupBy(*LINE_COLUMNS).agg(arrival_day.alias("arrived"))
    batch = lines.groupBy(*key).agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("batch_revenue"), F.max(F.col("arrived") - F.unix_date("order_date")).alias("max_lag_days")
    )
    on_time = streamed.select(*key, F.col("revenue").alias("on_time_revenue"), F.col("lines").alias("on_time_lines"))
    late = late_rows.groupBy(*key).agg(F.sum("total_amount").cast("decimal(20,2)").alias("late_revenue"), F.count(F.lit(1)).alias("late_lines"))
    rows = null_safe_join(null_safe_join(batch, on_time, key, "left"), late, key, "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("on_time_lines", "late_lines")]
    return rows.select(*key, "batch_revenue", "on_time_revenue", "late_revenue", *counts, "max_lag_days")


def signup_conversion(star: Star) -> DataFrame:
    """Per signup month, the share of customers who ever bought and the median days to their first order.

    Customers without a signup date form a row of their own. Buyers without any
    order date count as buyers but not for the median.
    """
    first = star.sales.where("customer_id is not null").groupBy("customer_id").agg(F.min("order_date").alias("first_order"), F.lit(1).alias("bought"))
    rows = star.customers.select("customer_id", "signup_date").join(first, "customer_id", "left")
    months = rows.groupBy(F.trunc("signup_date", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("bought").alias("buyers"), F.percentile(F.datediff("first_order", "signup_date"), 0.5).alias("median_days_to_first")
    )
    return months.select("signup_month", "customers", "buyers", (F.col("buyers") / F.col("customers")).alias("conversion"), "median_days_to_first")
