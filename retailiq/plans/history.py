"""Customers over time: profiles at every month's start, and each customer's whole timeline.

Both read the fact table once. Monthly profiles come from running totals per customer;
the score thresholds of all months come from one ordered count of all their values.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from retailiq.functions.columns import days_between
from retailiq.operators.binning import edge_positions, threshold_positions
from retailiq.operators.ranking import materialize, number_rows, value_ranks
from retailiq.plans.rfm import profile_columns, with_score_code
from retailiq.plans.sales import clean_lines_by_customer, complete_customers, join_customers
from retailiq.sources.star import Star, by_order, sales_count, sales_lines, sales_tasks

BINS = 5
ID_CELLS = 1000  # cells for the customers of one Frequency
AMOUNT_CELLS = 500  # cells for amounts that differ by a factor of e
MEASURES = {"F": ("Frequency", "customer_id"), "M": ("cents", None), "R": ("Recency", None)}


def monthly_customers(star: Star, first_month: str, last_month: str) -> DataFrame:
    """Frequency, Monetary and last purchase of each customer, with the first and last month's start for which they hold."""
    lines = clean_lines_by_customer(star).where(F.col("order_date") < F.lit(last_month).cast("date"))
    orders = lines.groupBy("customer_id", "order_id", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_amount").alias("spend"), F.max("order_date").alias("last")
    )
    # An order with lines in several months counts from the first one on.
    first = F.min("month").over(Window.partitionBy("order_id", "customer_id")) == F.col("month")
    months = orders.withColumn("new", first.cast("int")).groupBy("customer_id", "month").agg(
        F.sum("new").alias("new"), F.sum("spend").alias("spend"), F.max("last").alias("last")
    )
    months = months.join(complete_customers(star).select("customer_id", "customer_name", "city", "state"), "customer_id")
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    limits = [F.lit(d).cast("date") for d in (first_month, last_month)]
    months = months.select(
        "customer_id", "customer_name", "city", "state",
        F.sum("new").over(so_far).alias("Frequency"),
        F.sum("spend").over(so_far).cast("decimal(20,2)").alias("Monetary"),
        F.max("last").over(so_far).alias("last"),
        F.greatest(F.add_months("month", 1), limits[0]).alias("since"),
        F.least(F.lead("month").over(by_month), limits[1]).alias("until"),
    )
    return months.where("since <= until")


def at_each_month(months: DataFrame) -> DataFrame:
    """One row per customer and month's start, with the Recency at that date."""
    months = months.withColumn("as_of", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    return months.drop("since", "until").withColumn("Recency", days_between("as_of", "last")).drop("last")


def _at_positions(customers: DataFrame, positions: DataFrame) -> list[Row]:
    """The (major, minor) value at each position (as_of, measure, position) of the sorted values.

    Values are first counted in narrow cells, in the same order. Only the few cells that
    hold a position are then counted value by value, so hardly any rows are shuffled.
    """
    low, high = customers.agg(F.min("customer_id"), F.max("customer_id")).first()
    width = max(1, ((high or 0) - (low or 0)) // ID_CELLS)
    values = [F.struct(F.lit(m).alias("measure"), F.col(a).cast("long").alias("major"), (F.col(b) if b else F.lit(0)).cast("long").alias("minor")) for m, (a, b) in MEASURES.items()]
    values = customers.select("as_of", F.inline(F.array(*values)))
    # Cells of amounts widen with the amount; those of other measures hold one value, and a range of ids.
    major = F.when(F.col("measure") == "M", F.floor(F.log1p("major") * AMOUNT_CELLS)).otherwise(F.col("major"))
    values = values.withColumns({"cell": major, "ids": F.floor(F.col("minor") / width)})
    cell = ["as_of", "measure", "cell", "ids"]
    counts = values.groupBy(cell).agg(F.count(F.lit(1)).alias("rows"))
    ranked = value_ranks(counts, *map(F.col, cell))
    first = ranked.groupBy("as_of", "measure").agg(F.min("rows_before").alias("first"))
    at = positions.join(first, ["as_of", "measure"]).withColumn("at", F.col("first") + F.col("position"))
    held = ranked.join(F.broadcast(at), ["as_of", "measure"]).where("rows_before <= at and at < rows_before + rows")
    held = materialize(held.select(*cell, "position", (F.col("at") - F.col("rows_before")).alias("inside")))

    inner = values.join(F.broadcast(held.select(cell).distinct()), cell).groupBy(*cell, "major", "minor").agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(cell).orderBy("major", "minor"))
    inner = inner.withColumn("upto", upto).join(F.broadcast(held), cell)
    return inner.where("inside < upto and inside >= upto - rows").select("as_of", "measure", "position", "major", "minor").collect()


def _thresholds(customers: DataFrame) -> DataFrame:
    """One row per as_of date with what its scores need: bounds, and the values above which each higher bin starts.

    `R_above` and `M_above` are NULL where quantile edges collide and bins have equal widths.
    """
    bounds = [f(c).alias(f"{m}_{f.__name__}") for m, c in (("R", "Recency"), ("M", "cents")) for f in (F.min, F.max)]
    months = {r["as_of"]: r for r in customers.groupBy("as_of").agg(F.count(F.lit(1)).alias("n"), *bounds).collect()}
    wanted = []
    for as_of, row in months.items():
        starts = threshold_positions(row["n"], BINS) if row["n"] > 1 else []
        edges = [p for pair in edge_positions(row["n"], BINS) for p in pair] if row["n"] > 1 else []
        wanted += [(as_of, m, p) for m in MEASURES for p in {*starts, *(edges if m != "F" else [])}]
    spark = customers.sparkSession
    found = _at_positions(customers, spark.createDataFrame(wanted, "as_of date, measure string, position long"))
    value = {(r["as_of"], r["measure"], r["position"]): (r["major"], r["minor"]) for r in found}

    rows = []
    for as_of, row in months.items():
        above: dict[str, list | None] = {}
        for m in MEASURES:
            collide = row["n"] > 1 and m != "F" and any(value[as_of, m, a] == value[as_of, m, b] for a, b in edge_positions(row["n"], BINS))
            above[m] = None if collide else [value[as_of, m, p] for p in (threshold_positions(row["n"], BINS) if row["n"] > 1 else [])]
        rows.append((as_of, row["n"], row["R_min"], row["R_max"], row["M_min"], row["M_max"], above["R"], above["M"], above["F"]))
    pairs = "array<struct<major: long, minor: long>>"
    return spark.createDataFrame(rows, f"as_of date, n long, R_min long, R_max long, M_min long, M_max long, R_above {pairs}, M_above {pairs}, F_above {pairs}")


def _bin(measure: str) -> Column:
    """The bin of a row's value among all customers of its as_of date."""
    major, minor = (F.col(c) if c else F.lit(0) for c in MEASURES[measure])
    own = F.struct(major.cast("long").alias("major"), minor.cast("long").alias("minor"))
    by_quantile = F.size(F.filter(f"{measure}_above", lambda limit: limit < own)) + 1
    middle = F.lit((BINS + 1) // 2)
    if measure == "F":
        return F.when(F.col("n") == 1, middle).otherwise(by_quantile)
    low, high = F.col(f"{measure}_min"), F.col(f"{measure}_max")
    by_width = F.greatest(F.lit(1), F.call_function("div", BINS * (major - low) + high - low - 1, F.nullif(high - low, F.lit(0))))
    return F.when(low == high, middle).when(F.col(f"{measure}_above").isNull(), by_width).otherwise(by_quantile)


def monthly_profiles(star: Star, first_month: str, last_month: str) -> DataFrame:
    """The customer profiles as of the first day of every month from `first_month` to `last_month`, from the sales before it."""
    customers = at_each_month(materialize(monthly_customers(star, first_month, last_month))).withColumn("cents", (F.col("Monetary") * 100).cast("long"))
    scored = customers.join(F.broadcast(_thresholds(customers)), "as_of")  # one row per month
    scored = scored.withColumns({"R": BINS + 1 - _bin("R"), "F": _bin("F"), "M": _bin("M")})
    scored = scored.withColumns({c: F.col(c).cast("int") for c in "RFM"})
    return profile_columns(with_score_code(scored), "as_of")


def month_starts(first_month: str, last_month: str) -> list[dt.date]:
    first, last = dt.date.fromisoformat(first_month), dt.date.fromisoformat(last_month)
    return [dt.date(k // 12, k % 12 + 1, 1) for k in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def segment_history(star: Star, first_month: str, last_month: str, output_dir: str) -> DataFrame:
    """Customers and revenue of each segment at every month's start.

    The profiles are written to `output_dir`, one folder per as_of date; a later run
    replaces the months that it covers, also those that have no customers any more.
    """
    spark = star.spark
    profiles = monthly_profiles(star, first_month, last_month)
    profiles.write.partitionBy("as_of").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(output_dir)
    found = {r["as_of"] for r in profiles.select("as_of").distinct().collect()}
    for month in month_starts(first_month, last_month):
        if month not in found:
            profiles.limit(0).drop("as_of").write.mode("overwrite").parquet(os.path.join(output_dir, f"as_of={month}"))
    written = spark.read.schema(profiles.schema).parquet(output_dir).where(F.col("as_of").between(first_month, last_month))
    return written.groupBy("as_of", "Segment").agg(F.count(F.lit(1)).alias("customers"), F.sum("Monetary").cast("decimal(30,2)").alias("revenue"))


def customer_timeline(star: Star) -> DataFrame:
    """Signups, orders and returns of every known customer, numbered in date order (events without a date first).

    A customer's events are numbered over as many tasks as they need, so one account may
    hold any share of all orders.
    """
    customers = star.customers
    orders = sales_lines(star).where("customer_id is not null").groupBy("customer_id", "order_id", "order_date")
    orders = orders.agg(F.sum("total_amount").cast("decimal(20,2)").alias("amount"))
    orders = materialize(join_customers(star, orders, customers.select("customer_id"), "left_semi"))
    buyers = by_order(orders.select("order_id", "customer_id"), sales_count(star)).distinct()
    kinds = {
        "signup": customers.select("customer_id", F.col("signup_date").alias("event_date")),
        "order": orders.withColumnRenamed("order_date", "event_date"),
        "return": star.returns.join(buyers, "order_id").withColumnRenamed("return_date", "event_date"),
    }
    events = None
    for place, (kind, rows) in enumerate(kinds.items()):
        rows = rows.withColumns({"event_type": F.lit(kind), "_kind": F.lit(place)})
        events = rows if events is None else events.unionByName(rows, allowMissingColumns=True)
    numbered = number_rows(events, "customer_id", ["event_date", "_kind", "order_id", "return_id"], "event_no", sales_tasks(star))
    return numbered.select("customer_id", "event_no", "event_date", "event_type", "order_id", "return_id", "amount", "reason")
