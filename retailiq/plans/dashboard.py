"""The tables behind the customer dashboard, revenue trends and segment summaries.

Panels derive from one materialized profile table and the cleaned sales rows,
so totals agree across panels. Revenue by customer city rolls cleaned lines up
to customers before meeting the customer table; the other revenue panels group
cleaned lines directly (partial aggregates, so hot keys are harmless).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailiq.functions.columns import money_text, percent_text
from retailiq.operators.ranking import attach_ranks, materialize
from retailiq.plans.rfm import (
    clean_customer_orders,
    customer_profiles,
    profile_columns,
    rfm_base_cleaned,
    score_customers,
    scored_customers,
)
from retailiq.plans.sales import clean_lines_by_customer, clean_sales, complete_customers, join_customers
from retailiq.sources.star import Star, sales_lines

PANELS = [
    "segment_breakdown",
    "score_distribution",
    "top_customers_by_spend",
    "segment_points",
    "revenue_by_city",
    "top_customers_by_clv",
]


def segment_breakdown(star: Star, as_of=None) -> DataFrame:
    """Customers per segment and their share (percent, unrounded) of all profiles."""
    counts = customer_profiles(star, as_of).groupBy("Segment").agg(F.count(F.lit(1)).alias("customers"))
    # At most six segment rows: a window over all of them is bounded.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        "Segment", "customers", (F.col("customers") / total * F.lit(100.0)).alias("share_pct")
    )


def score_distribution(star: Star, as_of=None) -> DataFrame:
    """Customers per RFM total score."""
    return customer_profiles(star, as_of).groupBy("RFM_Total").agg(
        F.count(F.lit(1)).alias("customers")
    )


def segment_points(star: Star, as_of=None) -> DataFrame:
    """Each profile's recency and spend keyed by segment: the scatter panel's data."""
    return customer_profiles(star, as_of).select("customer_id", "Segment", "Recency", "Monetary")


def write_segment_points(points: DataFrame, path: str) -> DataFrame:
    """Write the scatter data partitioned by Segment (replacing earlier output) and read it back."""
    points.write.mode("overwrite").partitionBy("Segment").parquet(path)
    back = points.sparkSession.read.parquet(path)
    return back.select(
        F.col("customer_id").cast("long"),
        F.col("Segment").cast("string"),
        F.col("Recency").cast("int"),
        F.col("Monetary").cast("decimal(20,2)"),
    )


def revenue_by_city(star: Star) -> DataFrame:
    """Cleaned revenue per customer home city (exact text)."""
    per_customer = clean_lines_by_customer(star).groupBy("customer_id").agg(
        F.sum("total_amount").alias("_rev")
    )
    cities = complete_customers(star).select("customer_id", "city")
    return per_customer.join(cities, "customer_id", "inner").groupBy("city").agg(
        F.sum("_rev").cast("decimal(20,2)").alias("revenue")
    )


def _top(profiles: DataFrame, by: str, k: int) -> DataFrame:
    # orderBy + limit plans as a distributed top-k; the numbering window sees k rows.
    top = profiles.orderBy(F.col(by).desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col(by).desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "customer_id", "customer_name", by)


def top_customers_by_spend(star: Star, as_of=None, k: int = 7) -> DataFrame:
    """The k largest spenders among profiled customers."""
    return _top(customer_profiles(star, as_of), "Monetary", k)


def top_customers_by_clv(star: Star, as_of=None, k: int = 7) -> DataFrame:
    """The k customers with the highest projected lifetime value."""
    return _top(customer_profiles(star, as_of), "CLV_Projected", k)


def kpi_summary(star: Star, as_of=None) -> DataFrame:
    """Customers, orders, revenue, average order value and the top customer by spend and
    by projected lifetime value (lowest id wins a tie).

    Everything comes from one roll-up of the sales to orders. The profiles' orders and spend
    add up to the totals; only orders whose lines name several customers were counted
    more than once, and these few are taken off again.
    """
    orders = clean_customer_orders(star)
    shared = orders.where("_buyers > 1").join(complete_customers(star).select("customer_id"), "customer_id", "left_semi")
    repeats = shared.groupBy("order_id").agg((1 - F.count(F.lit(1))).alias("Frequency"))
    columns = ["customer_id", "customer_name", "Frequency", "Monetary", "CLV_Projected"]
    rows = customer_profiles(star, as_of).select(*columns).unionByName(repeats.select("Frequency"), allowMissingColumns=True)

    def highest(amount: str) -> Column:
        return F.when(F.col("customer_id").isNotNull(), F.struct(F.col(amount), -F.col("customer_id")))

    row = rows.agg(
        F.count("customer_id").alias("total_customers"),
        F.coalesce(F.sum("Frequency"), F.lit(0)).alias("total_orders"),
        F.sum("Monetary").cast("decimal(20,2)").alias("total_revenue"),
        F.max_by("customer_name", highest("Monetary")).alias("top_customer_by_spend"),
        F.max_by("customer_name", highest("CLV_Projected")).alias("top_customer_by_clv"),
    )
    average = F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double"))
    return row.select("total_customers", "total_orders", "total_revenue", average.alias("avg_order_value"), "top_customer_by_spend", "top_customer_by_clv")


def monthly_revenue(star: Star) -> DataFrame:
    """Cleaned revenue, distinct orders and buyers, and average order value per month."""
    orders = clean_lines_by_customer(star).groupBy(
        "order_id", "customer_id", F.trunc("order_date", "month").alias("month")
    ).agg(F.sum("total_amount").alias("spend"))
    orders = join_customers(star, orders, complete_customers(star).select("customer_id"), "left_semi")
    agg = orders.groupBy("month").agg(
        F.sum("spend").cast("decimal(20,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("buyers"),
    )
    return agg.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))


def store_revenue(star: Star) -> DataFrame:
    """Cleaned revenue, distinct orders and lines per store city (exact text)."""
    return clean_sales(star).groupBy("store_city").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def segment_revenue(star: Star, as_of=None) -> DataFrame:
    """Customers, total spend, share of all spend and mean spend per segment."""
    agg = customer_profiles(star, as_of).groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("Monetary").cast("decimal(30,2)").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select(
        "Segment",
        "customers",
        "revenue",
        (F.col("revenue").cast("double") / total.cast("double")).alias("revenue_share"),
        (F.col("revenue").cast("double") / F.col("customers")).alias("avg_monetary"),
    )


def churn_risk_customers(star: Star, as_of=None) -> DataFrame:
    """At-risk and churn-risk customers ranked by projected lifetime value (ties share a rank)."""
    risky = customer_profiles(star, as_of).where(F.col("Segment").isin("At Risk", "Churn Risk"))
    risky = risky.select(
        "customer_id", "customer_name", "city", "Segment", "Recency", "Frequency", "Monetary", "CLV_Projected"
    )
    ranked = attach_ranks(materialize(risky), "CLV_Projected", rank="value_rank")
    return ranked.select(
        "customer_id",
        "customer_name",
        "city",
        "Segment",
        "Recency",
        "Frequency",
        "Monetary",
        "CLV_Projected",
        "value_rank",
    )


def segment_mix_by_state(star: Star, as_of=None) -> DataFrame:
    """Profiles per (state, segment) and their share within the state."""
    counts = customer_profiles(star, as_of).groupBy("state", "Segment").agg(
        F.count(F.lit(1)).alias("customers")
    )
    # A state holds at most six segment rows.
    in_state = F.sum("customers").over(Window.partitionBy("state"))
    return counts.select(
        "state", "Segment", "customers", (F.col("customers") / in_state).cast("double").alias("share_in_state")
    )


def profiles_before(star: Star, date) -> DataFrame:
    """Profiles as of `date`, computed only from cleaned rows dated before it."""
    base = rfm_base_cleaned(star, date, with_attributes=True, before=date)
    return profile_columns(materialize(score_customers(materialize(base))))


def segment_migration(star: Star, from_date, to_date) -> DataFrame:
    """Customers per (segment at from_date, segment at to_date); NULL from_segment for
    customers first profiled at to_date."""
    before = profiles_before(star, from_date).select("customer_id", F.col("Segment").alias("from_segment"))
    after = profiles_before(star, to_date).select("customer_id", F.col("Segment").alias("to_segment"))
    moved = after.join(before, "customer_id", "left")
    return moved.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def dashboard_refresh(star: Star, output_dir: str, as_of=None, k: int = 7) -> DataFrame:
    """Rewrite the six panel tables under `output_dir` and return the headline KPI row.

    All panels read the same materialized profiles, so their totals agree.
    """
    clean_customer_orders(star)
    scored_customers(star, as_of)
    panels = {
        "segment_breakdown": segment_breakdown(star, as_of),
        "score_distribution": score_distribution(star, as_of),
        "top_customers_by_spend": top_customers_by_spend(star, as_of, k),
        "revenue_by_city": revenue_by_city(star),
        "top_customers_by_clv": top_customers_by_clv(star, as_of, k),
    }
    for name, df in panels.items():
        df.write.mode("overwrite").parquet(os.path.join(output_dir, name))
    write_segment_points(segment_points(star, as_of), os.path.join(output_dir, "segment_points"))
    return kpi_summary(star, as_of)


def store_daily_sales(star: Star) -> DataFrame:
    """Revenue and lines per (store, order day) over every sales line (repeats collapsed,
    no cleaning, no lateness cut): the batch figure the streaming daily store revenue
    is reconciled against. NULL store ids and dates form groups of their own."""
    return sales_lines(star).groupBy("store_id", "order_date").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def segment_order_gaps(star: Star, as_of=None) -> DataFrame:
    """How often each profile segment buys again: per Segment, the profiled customers with
    at least one gap between orders, their gaps, and the mean, smallest and largest gap."""
    from retailiq.plans.rankings import purchase_interval_stats

    gaps = purchase_interval_stats(star).select(
        "customer_id", "gaps", (F.col("avg_gap_days") * F.col("gaps")).alias("_gap_days"), "min_gap_days",
        "max_gap_days",
    )
    profiles = customer_profiles(star, as_of).select("customer_id", "Segment")
    joined = profiles.join(gaps, "customer_id", "inner")
    agg = joined.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("repeat_customers"),
        F.sum("gaps").cast("long").alias("gaps"),
        F.sum("_gap_days").alias("_days"),
        F.min("min_gap_days").alias("min_gap_days"),
        F.max("max_gap_days").alias("max_gap_days"),
    )
    return agg.select(
        "Segment",
        "repeat_customers",
        "gaps",
        (F.col("_days") / F.col("gaps")).alias("avg_gap_days"),
        "min_gap_days",
        "max_gap_days",
    )


def kpi_report(star: Star, as_of=None) -> DataFrame:
    """The printed analysis summary as numbered lines: headline figures (amounts with
    the currency symbol and thousands commas) followed by one line per segment with
    its customers and whole-percent share, largest segment first."""
    kpi = kpi_summary(star, as_of)
    headline = kpi.select(
        "total_customers",
        "total_orders",
        money_text("total_revenue").alias("_revenue_text"),
        money_text("avg_order_value").alias("_aov_text"),
        "top_customer_by_spend",
        "top_customer_by_clv",
    ).select(
        F.expr(
            "stack(6, "
            "1, 'Total customers', cast(total_customers as string), "
            "2, 'Total orders', cast(total_orders as string), "
            "3, 'Total revenue', _revenue_text, "
            "4, 'Average order value', _aov_text, "
            "5, 'Top customer by spend', top_customer_by_spend, "
            "6, 'Top customer by lifetime value', top_customer_by_clv"
            ") as (line, label, value)"
        )
    )
    # At most six segment rows: numbering them in one task is bounded.
    w = Window.orderBy(F.col("customers").desc(), F.col("Segment"))
    segments = segment_breakdown(star, as_of).select(
        (F.row_number().over(w) + 6).alias("line"),
        F.col("Segment").alias("label"),
        F.concat(F.col("customers").cast("string"), F.lit(" ("), percent_text("share_pct"), F.lit(")")).alias("value"),
    )
    return headline.select(F.col("line").cast("int"), "label", "value").unionByName(
        segments.select(F.col("line").cast("int"), "label", "value")
    )
