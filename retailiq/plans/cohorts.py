"""Monthly cohort analysis: first purchases, buyers per month offset, retention and revenue.

One aggregate turns the cleaned lines into one row per customer: the first purchase
and the set of months with purchases. It is partial, so even the busiest account
adds only its few months to the shuffle, and repeated deliveries need no removal.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailiq.functions.columns import month_index, round_half_even
from retailiq.operators.ranking import materialize
from retailiq.plans.sales import clean_lines_by_customer, complete_customers, join_customers
from retailiq.sources.files import subfolders
from retailiq.sources.star import Star

DEFAULT_OFFSETS = list(range(13))


def _customers_with_months(star: Star) -> DataFrame:
    """Each buying customer's first purchase, the month of it, and all months with purchases."""
    lines = clean_lines_by_customer(star, with_repeats=True)
    found = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase_date"), F.collect_set(F.trunc("order_date", "month")).alias("months")
    )
    found = found.join(complete_customers(star).select("customer_id"), "customer_id", "left_semi")
    return found.withColumn("cohort_month", F.trunc("first_purchase_date", "month"))


def _months_since_join(month: str) -> Column:
    return (month_index(month) - month_index("cohort_month")).cast("int").alias("months_since_join")


def customer_months(star: Star) -> DataFrame:
    """One row per (customer_id, month) with clean purchases: the customer's cohort month
    and the months since joining."""
    months = _customers_with_months(star).select("customer_id", "cohort_month", F.explode("months").alias("month"))
    return months.select("customer_id", "cohort_month", _months_since_join("month"))


def customer_cohorts(star: Star) -> DataFrame:
    """Each buying customer's first purchase date and the calendar month it falls in."""
    return _customers_with_months(star).select("customer_id", "first_purchase_date", "cohort_month")


def cohort_counts(star: Star) -> DataFrame:
    """Distinct buyers per (cohort month, months since joining); absent offsets stay absent."""
    months = customer_months(star)
    return months.groupBy("cohort_month", "months_since_join").agg(
        F.count(F.lit(1)).alias("num_customers")
    )


def with_retention(counts: DataFrame) -> DataFrame:
    """Add retention_pct: buyers over the cohort's month-0 buyers, rounded to 3 decimals
    halves to even, times 100. The window spans one cohort's offsets only."""
    w = Window.partitionBy("cohort_month")
    base = F.max(F.when(F.col("months_since_join") == 0, F.col("num_customers"))).over(w)
    ratio = F.col("num_customers").cast("double") / base.cast("double")
    return counts.withColumn("retention_pct", round_half_even(ratio, 3) * F.lit(100.0))


def cohort_retention(star: Star) -> DataFrame:
    """Monthly cohort retention in long form."""
    return with_retention(cohort_counts(star)).select(
        "cohort_month", "months_since_join", "num_customers", "retention_pct"
    )


def retention_matrix(star: Star, offsets: list[int] | None = None) -> DataFrame:
    """One row per cohort month, one column per shown month offset ('0', '1', ...)."""
    offsets = DEFAULT_OFFSETS if offsets is None else list(offsets)
    long = cohort_retention(star)
    wide = long.groupBy("cohort_month").pivot("months_since_join", offsets).agg(F.first("retention_pct"))
    return wide.select("cohort_month", *[F.col(str(o)).cast("double").alias(str(o)) for o in offsets])


def cohort_revenue(star: Star) -> DataFrame:
    """Revenue, distinct orders and distinct buyers per (cohort month, month offset).

    The fact table is read once, into a written table of orders by customer and month.
    """
    lines = clean_lines_by_customer(star)
    orders = materialize(
        lines.groupBy("customer_id", "order_id", F.trunc("order_date", "month").alias("month")).agg(
            F.sum("total_amount").alias("spend")
        )
    )
    cohorts = orders.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    cohorts = cohorts.join(complete_customers(star).select("customer_id"), "customer_id", "left_semi")
    tagged = join_customers(star, orders, cohorts).select(
        "cohort_month", _months_since_join("month"), "customer_id", "order_id", "spend"
    )
    cell = ["cohort_month", "months_since_join"]
    # An order counts once in a cell, also when its lines name several customers.
    per_order = tagged.groupBy(*cell, "order_id").agg(F.sum("spend").alias("spend"))
    revenue = per_order.groupBy(*cell).agg(
        F.sum("spend").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    buyers = tagged.select(*cell, "customer_id").distinct().groupBy(*cell).agg(F.count(F.lit(1)).alias("buyers"))
    return revenue.join(buyers, cell).select(*cell, "revenue", "orders", "buyers")


CELL = ["cohort_month", "months_since_join"]
SKETCH_SIZE = 14  # 2**14 registers: a standard error of 0.8 %


def buyer_sketches(months: DataFrame) -> DataFrame:
    """Per (cohort month, months since joining), a sketch of the buyers that can be merged with others."""
    return months.groupBy(*CELL).agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("buyers"))


def estimated_counts(sketches: DataFrame) -> DataFrame:
    """Buyers per cell from any number of sketches, each buyer counted once."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("buyers", F.lit(True)))
    return sketches.groupBy(*CELL).agg(merged.cast("double").alias("num_customers"))


def approx_cohort_counts(star: Star) -> DataFrame:
    """Cohort buyer counts estimated by distinct-count sketches."""
    return estimated_counts(buyer_sketches(customer_months(star)))


def add_cohort_months(star: Star, folder: str, first_month: str, last_month: str) -> DataFrame:
    """Add the buyers of the months from `first_month` to `last_month` to the stored cohorts; return all estimates.

    `folder` keeps each customer's cohort month and the cells' sketches, by the first month of
    the run that added them. Only sales of the new months are read. Months are added in order,
    the oldest first; adding some again replaces them. A customer stays in its cohort when an
    earlier purchase arrives after its month was added.
    """
    spark = star.spark
    new = replace(star, sales=star.sales.where(F.col("order_date").between(first_month, F.last_day(F.lit(last_month)))), memo={})
    months = _customers_with_months(new).drop("first_purchase_date")
    cohorts, sketches = f"{folder}/cohorts", f"{folder}/sketches"
    known = spark.createDataFrame([], "customer_id long, cohort_month date")
    if any(part < f"added={first_month}" for part in subfolders(spark, cohorts)):
        known = spark.read.schema("customer_id long, cohort_month date, added date").parquet(cohorts).where(F.col("added") < first_month)
    known = known.select("customer_id", F.col("cohort_month").alias("known"))
    months = materialize(months.join(known, "customer_id", "left"))
    first_time = months.where("known is null").select("customer_id", "cohort_month")
    first_time.write.mode("overwrite").parquet(f"{cohorts}/added={first_month}")
    months = months.select("customer_id", F.coalesce("known", "cohort_month").alias("cohort_month"), F.explode("months").alias("month"))
    found = buyer_sketches(months.select("customer_id", "cohort_month", _months_since_join("month")))
    found.write.mode("overwrite").parquet(f"{sketches}/added={first_month}")
    schema = "cohort_month date, months_since_join int, buyers binary, added date"
    return estimated_counts(spark.read.schema(schema).parquet(sketches))
