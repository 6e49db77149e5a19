"""Recency, frequency and monetary (RFM) measures, labels, scores, segments and CLV.

Every per-customer measure is computed in two partial aggregates (lines to
orders, orders to customers), so the guest account that holds a large share
of all rows costs one partial row per task, and only then meets the customer
table. The per-customer table is materialized once because the score binning
reads it several times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailiq.functions.columns import (
    days_between,
    monetary_label,
    recency_label,
    rule_segment,
    score_segment,
)
from retailiq.operators.binning import (
    edge_positions,
    equal_width_bins as add_equal_width_bin,
    position_bin,
    quantile_bins,
    threshold_bin,
    threshold_positions,
    width_bin,
)
from retailiq.operators.ranking import materialize
from retailiq.operators.selection import order_statistics
from retailiq.plans.sales import clean_lines_by_customer, complete_customers
from retailiq.sources.star import Star, sales_lines

SCORE_COLUMNS = [
    "customer_id",
    "Recency",
    "Frequency",
    "Monetary",
    "R",
    "F",
    "M",
    "RFM_Score",
    "RFM_Total",
]

PROFILE_COLUMNS = SCORE_COLUMNS + [
    "Segment",
    "CLV_Basic",
    "avg_order_value",
    "CLV_Projected",
    "customer_name",
    "city",
    "state",
]


def as_of_date(as_of: str | dt.date | None) -> Column:
    """The as-of date: a given date, or today when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def per_customer(lines: DataFrame) -> DataFrame:
    """First and last order date, distinct orders and spend per customer_id from sales lines.

    Lines roll up to (customer_id, order_id) first, then to customers; both steps
    are partial aggregates. NULL customer_id forms one group of its own.
    """
    return orders_per_customer(customer_orders(lines))


def customer_orders(lines: DataFrame) -> DataFrame:
    """First and last date and spend per (customer_id, order_id) from sales lines."""
    return lines.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.sum("total_amount").alias("_spend")
    )


def clean_customer_orders(star: Star) -> DataFrame:
    """The clean orders of all customers, written once in each job that needs them for more than its profiles.

    `_buyers` counts an order's customers; it is 1 unless its lines disagree.
    """
    if "orders" not in star.memo:
        buyers = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
        star.memo["orders"] = materialize(customer_orders(clean_lines_by_customer(star)).withColumn("_buyers", buyers))
    return star.memo["orders"]


def orders_per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_spend").cast("decimal(20,2)").alias("monetary"),
    )


def rfm_base(star: Star, as_of=None) -> DataFrame:
    """Raw recency, frequency and spend per customer id straight from the fact table:
    no joins and no cleaning."""
    agg = per_customer(sales_lines(star))
    return agg.select(
        "customer_id",
        "last_purchase",
        days_between(as_of_date(as_of), "last_purchase").alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_report(
    star: Star, as_of=None, recent: int = 30, churn: int = 90, repeat: int = 2
) -> DataFrame:
    """The callable RFM report: known customers with name, city, recency, frequency,
    spend and a five-way rule segment, largest spenders first."""
    base = rfm_base(star, as_of)
    customers = star.customers.select("customer_id", "customer_name", "city")
    joined = base.join(customers, "customer_id", "inner")
    return joined.select(
        "customer_id",
        "customer_name",
        "city",
        "recency",
        "frequency",
        "monetary",
        rule_segment("recency", "frequency", recent, churn, repeat).alias("segment"),
    ).orderBy(F.col("monetary").desc_nulls_last(), "customer_id")


def rfm_labels(
    star: Star,
    as_of=None,
    recent: int = 30,
    moderate: int = 90,
    high=60000,
    mid=10000,
) -> DataFrame:
    """Fixed-threshold recency and spend labels per known customer, largest spenders first."""
    base = rfm_base(star, as_of)
    customers = star.customers.select("customer_id", "customer_name", "city", "state")
    joined = base.join(customers, "customer_id", "inner")
    return joined.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        recency_label("recency", recent, moderate).alias("recency_label"),
        monetary_label("monetary", high, mid).alias("monetary_label"),
        "customer_name",
        "city",
        "state",
    ).orderBy(F.col("monetary").desc_nulls_last(), "customer_id")


def rfm_base_cleaned(
    star: Star, as_of=None, with_attributes: bool = False, before=None
) -> DataFrame:
    """Recency, Frequency and Monetary per customer over the cleaned sales rows
    (only rows dated before `before`, when given).

    Aggregates before joining: the customer filter of the cleaning (name, city
    and state present) is applied to one row per customer, not to every line.
    """
    if before is None and "orders" in star.memo:
        agg = orders_per_customer(star.memo["orders"])
    else:
        lines = clean_lines_by_customer(star)
        if before is not None:
            lines = lines.where(F.col("order_date") < F.lit(str(before)).cast("date"))
        agg = per_customer(lines)
    cols = ["customer_id", "customer_name", "city", "state"] if with_attributes else ["customer_id"]
    customers = complete_customers(star).select(*cols)
    joined = agg.join(customers, "customer_id", "inner")
    out = [
        "customer_id",
        days_between(as_of_date(as_of), "last_purchase").alias("Recency"),
        F.col("frequency").alias("Frequency"),
        F.col("monetary").alias("Monetary"),
    ]
    if with_attributes:
        out += ["customer_name", "city", "state"]
    return joined.select(*out)


def with_score_code(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "RFM_Score", F.concat(F.col("R").cast("string"), F.col("F").cast("string"), F.col("M").cast("string"))
    ).withColumn("RFM_Total", (F.col("R") + F.col("F") + F.col("M")).cast("int"))


def score_customers(base: DataFrame, bins: int = 5) -> DataFrame:
    """Add R, F, M, RFM_Score and RFM_Total to a materialized per-customer table.

    R bins Recency with labels reversed, M bins Monetary, and F bins each
    customer's position in (Frequency, customer_id) order.
    """
    recency, monetary, frequency = quantile_bins(base, ["Recency", "Monetary"], bins, ("Frequency", "customer_id"))
    scored = base.withColumns({"R": (F.lit(bins + 1) - recency).cast("int"), "F": frequency, "M": monetary})
    return with_score_code(scored)


def scored_customers(star: Star, as_of=None, bins: int = 5) -> DataFrame:
    """Materialized per-customer scores with name, city and state (memoised per as-of date)."""
    key = ("scored", str(as_of), bins)
    if key not in star.memo:
        base = materialize(rfm_base_cleaned(star, as_of, with_attributes=True))
        star.memo[key] = materialize(score_customers(base, bins))
    return star.memo[key]


def rfm_scores(star: Star, as_of=None, bins: int = 5) -> DataFrame:
    """Quintile R, F and M scores per customer, falling back to equal-width bins
    wherever quantile edges collide, with the score code and total."""
    return scored_customers(star, as_of, bins).select(*SCORE_COLUMNS)


def profile_columns(scored: DataFrame, *more: str, months: int = 12) -> DataFrame:
    """Segment and lifetime value on top of the scores, in the 16-column profile order, then the columns `more`."""
    return scored.select(
        *SCORE_COLUMNS,
        score_segment("R", "F").alias("Segment"),
        (F.col("Monetary") * F.col("Frequency")).cast("decimal(38,2)").alias("CLV_Basic"),
        (F.col("Monetary").cast("double") / F.col("Frequency")).alias("avg_order_value"),
        # Average order value times frequency times the horizon is exactly months x spend.
        (F.col("Monetary") * F.lit(months)).cast("decimal(38,2)").alias("CLV_Projected"),
        "customer_name",
        "city",
        "state",
        *more,
    )


def customer_profiles(star: Star, as_of=None, months: int = 12) -> DataFrame:
    """The 16-column customer profile: RFM values and scores, six-way segment, basic and
    projected lifetime value, and the customer's name, city and state."""
    return profile_columns(scored_customers(star, as_of), months=months)


def equal_width_scores(star: Star, as_of=None, bins: int = 5) -> DataFrame:
    """Equal-width bins of Recency, Frequency and Monetary on their own (not reversed)."""
    base = materialize(rfm_base_cleaned(star, as_of))
    out = add_equal_width_bin(base, "Recency", "recency_bin", bins)
    out = add_equal_width_bin(out, "Frequency", "frequency_bin", bins)
    out = add_equal_width_bin(out, "Monetary", "monetary_bin", bins)
    return out.select("customer_id", "recency_bin", "frequency_bin", "monetary_bin")


def _probability(position: int, rows: int) -> float:
    """The percentile that stands for a 0-based sorted position among `rows` values."""
    return (position + 0.5) / rows


def _approx_thresholds(base: DataFrame, columns: list[str], n: int, bins: int, accuracy: int) -> dict[str, list | None]:
    """Approximate bin thresholds of each column, or None where quantile edges collide.

    Edges collide when one value fills all positions of some pair. Such a value
    also lies halfway between them, far from where an approximate percentile could
    miss it, so counting the rows below and up to the value found there decides exactly.
    """
    pairs = edge_positions(n, bins)
    wanted = [_probability(p, n) for p in threshold_positions(n, bins) + [(a + b) // 2 for a, b in pairs]]
    found = base.agg(*[F.percentile_approx(c, wanted, accuracy).alias(c) for c in columns]).collect()[0]
    middles = {c: found[c][bins - 1 :] for c in columns}
    counts = base.agg(
        *[
            F.count_if(F.col(c) < F.lit(v) if side == "below" else F.col(c) <= F.lit(v)).alias(f"{c}_{k}_{side}")
            for c in columns
            for k, v in enumerate(middles[c])
            for side in ("below", "upto")
        ]
    ).collect()[0]
    return {
        c: None
        if any(counts[f"{c}_{k}_below"] <= a and b < counts[f"{c}_{k}_upto"] for k, (a, b) in enumerate(pairs))
        else list(found[c][: bins - 1])
        for c in columns
    }


def _approx_position_bin(base: DataFrame, n: int, most: int, bins: int, accuracy: int) -> Column:
    """F from approximate thresholds in (Frequency, customer_id) order; no Frequency is above `most`.

    The Frequency at each threshold's position is exact. Only the customer_id at
    which the threshold falls inside its Frequency group is estimated, by an
    approximate percentile over that group.
    """
    positions = threshold_positions(n, bins)
    at = order_statistics(base, {"Frequency": set(positions)}, {"Frequency": (0, most)})["Frequency"]
    own = [F.col("Frequency") == F.lit(at[p].value) for p in positions]
    sizes = base.agg(*[F.count_if(g) for g in own]).collect()[0]
    ids = base.agg(
        *[
            F.percentile_approx(F.when(g, F.col("customer_id")), _probability(p - at[p].before, size), accuracy)
            for p, g, size in zip(positions, own, sizes)
        ]
    ).collect()[0]
    return position_bin(F.col("Frequency"), F.col("customer_id"), [(at[p].value, i) for p, i in zip(positions, ids)])


def approx_rfm_scores(star: Star, as_of=None, bins: int = 5, accuracy: int = 10000) -> DataFrame:
    """RFM scores whose bin thresholds are approximate order statistics: aggregate passes
    and no rank join or sort of customers, at the price of rare off-by-one scores near
    a threshold. With fewer than `accuracy` customers the scores are exact."""
    base = materialize(rfm_base_cleaned(star, as_of))
    values = ["Recency", "Monetary"]
    stats = base.agg(
        F.count(F.lit(1)).alias("n"), F.max("Frequency").alias("most"), *[f(c).alias(f"{c}_{f.__name__}") for c in values for f in (F.min, F.max)]
    ).collect()[0]
    n = int(stats["n"])
    middle = F.lit((bins + 1) // 2)
    found = dict.fromkeys([*values, "Frequency"], middle)
    if n > 1:
        thresholds = _approx_thresholds(base, values, n, bins, accuracy)
        for c in values:
            if thresholds[c] is None:
                found[c] = width_bin(F.col(c), base.schema[c].dataType, stats[f"{c}_min"], stats[f"{c}_max"], bins)
            else:
                found[c] = threshold_bin(F.col(c), thresholds[c])
        found["Frequency"] = _approx_position_bin(base, n, stats["most"], bins, accuracy)
    scored = base.select(
        *SCORE_COLUMNS[:4],
        (F.lit(bins + 1) - found["Recency"]).cast("int").alias("R"),
        found["Frequency"].cast("int").alias("F"),
        found["Monetary"].cast("int").alias("M"),
    )
    return with_score_code(scored).select(*SCORE_COLUMNS)


__all__ = [
    "approx_rfm_scores",
    "customer_profiles",
    "equal_width_scores",
    "per_customer",
    "rfm_base",
    "rfm_base_cleaned",
    "rfm_labels",
    "rfm_report",
    "rfm_scores",
]
