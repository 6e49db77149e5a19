"""Customer rankings, order histories, product sales and the single customer view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailiq.functions.columns import days_between
from retailiq.operators.joins import shuffle_partitions
from retailiq.operators.ranking import attach_ranks, materialize
from retailiq.operators.sequence import neighbours
from retailiq.plans.rfm import as_of_date, per_customer
from retailiq.plans.sales import dimension, join_customers, join_dimension
from retailiq.sources.star import Star, by_order, sales_count, sales_lines, sales_tasks

RANK_COLUMNS = ["total_spent", "total_orders", "spend_rank", "spend_dense_rank", "frequency_rank"]


def _rank(df: DataFrame) -> DataFrame:
    df = materialize(df)
    df = attach_ranks(df, "total_spent", rank="spend_rank", dense_rank="spend_dense_rank")
    return attach_ranks(df, "total_orders", rank="frequency_rank")


def customer_rankings(star: Star) -> DataFrame:
    """Spend and order-count ranks per customer name (namesakes merge, NULL names form
    one group). Lines roll up to (customer, order) before meeting the customer table."""
    orders = sales_lines(star).where(F.col("customer_id").isNotNull()).groupBy(
        "customer_id", "order_id"
    ).agg(F.sum("total_amount").alias("_spend"))
    names = star.customers.select("customer_id", "customer_name")
    named = by_order(join_customers(star, orders, names), sales_count(star))
    by_name_order = named.groupBy("customer_name", "order_id").agg(F.sum("_spend").alias("_spend"))
    by_name = by_name_order.groupBy("customer_name").agg(
        F.sum("_spend").cast("decimal(20,2)").alias("total_spent"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return _rank(by_name).select("customer_name", *RANK_COLUMNS)


def customer_rankings_by_id(star: Star) -> DataFrame:
    """The same ranks per customer id, so namesakes stay apart."""
    agg = per_customer(sales_lines(star).where(F.col("customer_id").isNotNull()))
    names = star.customers.select("customer_id", "customer_name")
    per_id = agg.join(names, "customer_id", "inner").select(
        "customer_id",
        "customer_name",
        F.col("monetary").alias("total_spent"),
        F.col("frequency").alias("total_orders"),
    )
    return _rank(per_id).select("customer_id", "customer_name", *RANK_COLUMNS)


def order_sequence(star: Star) -> DataFrame:
    """Each known customer's orders in date order (NULL dates first, then order id) with
    the previous and next order amounts and days since the previous order."""
    orders = (
        sales_lines(star)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id", "order_date")
        .agg(F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))
    )
    # Orders are joined and sorted over as many tasks as they need, the guest account's too.
    names = star.customers.select("customer_id", "customer_name")
    orders = join_customers(star, orders, names)
    ranges = max(sales_tasks(star), shuffle_partitions(orders))
    seq = neighbours(orders, "customer_id", ["order_date", "order_id"], ["total_amount", "order_date"], ranges)
    return seq.select(
        "customer_id",
        "customer_name",
        "order_id",
        "order_date",
        "total_amount",
        F.col("prev_total_amount").alias("previous_order_amount"),
        F.col("next_total_amount").alias("next_order_amount"),
        days_between("order_date", "prev_order_date").alias("days_since_last_order"),
    )


def purchase_interval_stats(star: Star) -> DataFrame:
    """Per repeat customer: orders, gaps, and the mean, smallest and largest gap in days."""
    seq = order_sequence(star)
    stats = seq.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("days_since_last_order").alias("gaps"),
        F.avg("days_since_last_order").alias("avg_gap_days"),
        F.min("days_since_last_order").alias("min_gap_days"),
        F.max("days_since_last_order").alias("max_gap_days"),
    )
    return stats.where(F.col("gaps") > 0)


def product_sales(star: Star) -> DataFrame:
    """Revenue and lines sold per (category, product name), ranked inside the category.

    Products and categories are bounded dimensions joined by broadcast; the rank
    window runs over the aggregated groups (products per category), not sales rows.
    """
    lines = join_dimension(star, sales_lines(star), "dim_products", ["product_id", "product_name", "category_id"])
    lines = lines.join(dimension(star, "dim_category"), "category_id", "inner")
    groups = lines.groupBy("category_id", "category_name", "product_name").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("times_sold"),
    )
    w = Window.partitionBy("category_id").orderBy(F.col("total_revenue").desc_nulls_last())
    return groups.withColumn("rank_in_category", F.rank().over(w).cast("long"))


def top_products(star: Star, n: int = 1) -> DataFrame:
    """Products ranked at most `n` in their category by revenue, ties kept."""
    return product_sales(star).where(F.col("rank_in_category") <= n)


def customer_single_view(star: Star, as_of=None, view_name: str = "customer_single_view") -> DataFrame:
    """Every registered customer with orders, spend, last purchase, days since it and
    average order value; published as a temporary view for SQL."""
    agg = per_customer(sales_lines(star).where(F.col("customer_id").isNotNull()))
    view = star.customers.join(agg, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "city",
        "state",
        "signup_date",
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("total_orders"),
        F.col("monetary").alias("total_spent"),
        F.col("last_purchase").alias("last_purchase_date"),
        days_between(as_of_date(as_of), "last_purchase").alias("days_since_purchase"),
        F.round(F.try_divide(F.col("monetary"), F.col("frequency")), 2)
        .cast("decimal(38,2)")
        .alias("avg_order_value"),
    )
    view.createOrReplaceTempView(view_name)
    return view


__all__ = [
    "customer_rankings",
    "customer_rankings_by_id",
    "customer_single_view",
    "order_sequence",
    "product_sales",
    "purchase_interval_stats",
    "top_products",
]
