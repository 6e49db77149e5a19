"""Returns: return rates per category, counts per normalised reason, and net spend.

A return names an order, not a product, so a returned order counts as returned
in full. Returned orders are reduced to one row per distinct order id before
they meet the sales rows, so repeated returns of one order count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.functions.columns import normalise_reason
from retailiq.plans.sales import clean_lines_by_customer, clean_sales, complete_customers
from retailiq.sources.star import Star


def returned_orders(star: Star) -> DataFrame:
    """Distinct order ids named by at least one return."""
    return (
        star.returns.where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("_returned", F.lit(True))
    )


def return_rates_by_category(star: Star) -> DataFrame:
    """Per category: cleaned orders, returned orders, their ratio and the returned revenue."""
    per_order = clean_sales(star).groupBy("category_id", "order_id").agg(
        F.sum("total_amount").alias("_rev")
    )
    flagged = per_order.join(returned_orders(star), "order_id", "left")
    is_returned = F.coalesce(F.col("_returned"), F.lit(False))
    agg = flagged.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_returned).alias("returned_orders"),
        F.coalesce(F.sum(F.when(is_returned, F.col("_rev"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("returned_revenue"),
    )
    return agg.select(
        "category_id",
        "orders",
        "returned_orders",
        (F.col("returned_orders") / F.col("orders")).cast("double").alias("return_rate"),
        "returned_revenue",
    )


def returns_by_reason(star: Star) -> DataFrame:
    """Return counts per normalised reason: trimmed, inner white space collapsed,
    lower-cased; blank or missing reasons become 'unknown'."""
    keyed = star.returns.select(normalise_reason("reason").alias("reason_key"), "order_id")
    per_order = keyed.groupBy("reason_key", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    sold = star.sales.select("order_id").distinct().withColumn("_sold", F.lit(True))
    matched = per_order.join(sold, "order_id", "left")
    return matched.groupBy("reason_key").agg(
        F.sum("_n").cast("long").alias("returns"),
        F.count("order_id").alias("orders"),
        F.count_if(F.col("_sold") & F.col("order_id").isNotNull()).alias("matched_orders"),
    )


def net_customer_spend(star: Star) -> DataFrame:
    """Per buying customer: cleaned spend, spend in returned orders, the difference, and
    the number of distinct returned orders."""
    per_order = clean_lines_by_customer(star).groupBy("customer_id", "order_id").agg(
        F.sum("total_amount").alias("_rev")
    )
    flagged = per_order.join(returned_orders(star), "order_id", "left")
    is_returned = F.coalesce(F.col("_returned"), F.lit(False))
    agg = flagged.groupBy("customer_id").agg(
        F.sum("_rev").cast("decimal(20,2)").alias("gross_spend"),
        F.coalesce(F.sum(F.when(is_returned, F.col("_rev"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("returned_spend"),
        F.count_if(is_returned).alias("returned_orders"),
    )
    # One row per customer meets the customer table: no hot key left.
    agg = agg.join(complete_customers(star).select("customer_id"), "customer_id", "left_semi")
    return agg.select(
        "customer_id",
        "gross_spend",
        "returned_spend",
        (F.col("gross_spend") - F.col("returned_spend")).cast("decimal(21,2)").alias("net_spend"),
        "returned_orders",
    )
