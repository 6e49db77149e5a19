"""Approximate summaries for very large data: order value percentiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.operators.ranking import materialize
from retailiq.plans.sales import clean_sales
from retailiq.sources.star import Star, sales_lines


def approx_order_value_percentiles(
    star: Star, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile order value per month from mergeable quantile
    sketches (each reported value is an actual order value; rank error about 1/accuracy)."""
    orders = (
        clean_sales(star)
        .withColumn("month", F.trunc("order_date", "month"))
        .groupBy("order_id", "month")
        .agg(F.sum("total_amount").cast("decimal(20,2)").alias("value"))
    )
    agg = orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        "month",
        "orders",
        *[F.col("_q")[i].cast("decimal(20,2)").alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)],
    )


def approx_top_products(star: Star, min_share: float = 0.01) -> DataFrame:
    """Products on at least `min_share` of all sales lines that name one.

    The sales are read once; counts per product are as few as there are products.
    """
    counts = materialize(sales_lines(star).where("product_id is not null").groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("lines")))
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.where(F.col("lines") >= min_share * total)
