"""Edge cases of the measures, binning, labels, segments, cohorts and baskets.

All customers, orders and baskets here are made up for the tests."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest
from seed import CUSTOMERS, seed_star

from retailiq.functions import monetary_label, recency_label, score_segment
from retailiq.operators import binning
from retailiq.operators import itemsets as mining
from retailiq.plans import cohorts, rankings, rfm

D = dt.date.fromisoformat


def test_lines_of_one_order_count_once(spark):
    star = seed_star(spark, sales=[
        (1, 1, 101, 1, D("2024-03-01"), 1, Decimal("10")),
        (1, 1, 102, 1, D("2024-03-01"), 1, Decimal("20")),
    ])
    row = rfm.customer_profiles(star, "2024-04-01").collect()[0]
    assert (row["Frequency"], row["Monetary"], row["avg_order_value"]) == (1, Decimal("30.00"), 30.0)


def test_future_order_gives_negative_recency(spark):
    star = seed_star(spark, sales=[(1, 1, 101, 1, D("2024-04-02"), 1, Decimal("10"))])
    assert rfm.rfm_base(star, "2024-04-01").collect()[0]["recency"] == -1


def test_dirty_rows_leave_cleaning_but_count_in_raw_measures(spark):
    customers = CUSTOMERS + [(8, "Null State", "Pune", None, None)]
    star = seed_star(spark, customers=customers, sales=[
        (1, 1, 101, 1, D("2024-03-01"), 1, Decimal("0")),
        (2, 1, 101, 1, D("2024-03-02"), 0, Decimal("10")),
        (3, 8, 101, 1, D("2024-03-03"), 1, Decimal("10")),
        (4, 1, 999, 1, D("2024-03-04"), 1, Decimal("10")),
        (5, 1, 101, 1, D("2024-03-05"), 1, Decimal("-5")),
    ])
    assert rfm.rfm_base_cleaned(star, "2024-04-01").count() == 0
    raw = {r["customer_id"]: r for r in rfm.rfm_base(star, "2024-04-01").collect()}
    assert raw[1]["frequency"] == 4 and raw[1]["monetary"] == Decimal("15.00")


@pytest.mark.parametrize(
    "values,expected",
    [
        ([1, 1, 1, 1, 3, 11], [1, 1, 1, 1, 1, 5]),  # colliding quantile edges: equal-width bins
        ([7, 7, 7], [3, 3, 3]),  # constant column: the middle bin
        ([4], [3]),  # a single row
        ([7, 10, 12, 14, 17, 22, 31], [1, 1, 2, 3, 4, 5, 5]),  # quantile bins, not ntile
    ],
)
def test_value_bins(spark, values, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, x int")
    got = sorted((r["id"], r["b"]) for r in df.withColumn("b", *binning.quantile_bins(df, ["x"])).collect())
    assert [b for _, b in got] == expected


def test_value_bins_empty(spark):
    df = spark.createDataFrame([], "id long, x int")
    assert df.withColumn("b", *binning.quantile_bins(df, ["x"])).count() == 0


def test_thresholds_equal_the_rank_formula():
    rng = random.Random(4)
    for _ in range(2000):
        values = sorted(rng.randint(0, 40) for _ in range(rng.randint(2, 60)))
        n = len(values)
        thresholds = [values[p] for p in binning.threshold_positions(n, 5)]
        for x in values:
            smaller = sum(v < x for v in values)
            assert max(1, (5 * smaller + n - 2) // (n - 1)) == 1 + sum(x > t for t in thresholds)


def test_segment_grid(spark):
    grid = spark.createDataFrame(list(itertools.product(range(1, 6), range(1, 6))), "R int, F int")
    counts = {r["s"]: r["count"] for r in grid.groupBy(score_segment("R", "F").alias("s")).count().collect()}
    assert counts == {"Champions": 4, "Loyal Customers": 5, "New Customers": 4, "At Risk": 6,
                      "Churn Risk": 4, "Average": 2}


def test_label_thresholds(spark):
    df = spark.createDataFrame([(30,), (31,), (90,), (91,), (None,)], "r int")
    assert [r[0] for r in df.select(recency_label("r")).collect()] == [
        "Recent buyer", "Moderate", "Moderate", "Lapsed", "Lapsed"]
    m = spark.createDataFrame([(60000,), (59999,), (10000,), (None,)], "m int")
    assert [r[0] for r in m.select(monetary_label("m")).collect()] == [
        "High value", "Mid value", "Mid value", "Low value"]


def test_single_view_keeps_customers_without_sales_and_null_amounts(spark):
    star = seed_star(spark, sales=[
        (1, 1, 101, 1, D("2024-03-01"), 1, Decimal("10")),
        (2, 1, 101, 1, D("2024-03-02"), 1, None),
    ])
    view = {r["customer_id"]: r for r in rankings.customer_single_view(star, "2024-04-01").collect()}
    assert (view[1]["total_orders"], view[1]["total_spent"], view[1]["avg_order_value"]) == (
        2, Decimal("10.00"), Decimal("5.00"))
    assert (view[2]["total_orders"], view[2]["total_spent"], view[2]["last_purchase_date"]) == (0, None, None)
    assert spark.sql("SELECT count(*) FROM customer_single_view").collect()[0][0] == 7


def test_namesakes_merge_in_name_rankings(spark):
    customers = CUSTOMERS + [(8, "Amit Shah", "Pune", "Maharashtra", None)]
    star = seed_star(spark, customers=customers, sales=[
        (1, 1, 101, 1, D("2024-03-01"), 1, Decimal("10")),
        (2, 8, 101, 1, D("2024-03-02"), 1, Decimal("20")),
    ])
    rows = rankings.customer_rankings(star).collect()
    assert len(rows) == 1 and rows[0]["total_spent"] == Decimal("30.00") and rows[0]["total_orders"] == 2
    assert rankings.customer_rankings_by_id(star).count() == 2


def test_same_day_orders_follow_order_id(spark):
    star = seed_star(spark, sales=[
        (5, 1, 101, 1, D("2024-03-01"), 1, Decimal("50")),
        (4, 1, 101, 1, D("2024-03-01"), 1, Decimal("40")),
    ])
    seq = {r["order_id"]: r for r in rankings.order_sequence(star).collect()}
    assert seq[4]["previous_order_amount"] is None and seq[4]["next_order_amount"] == Decimal("50.00")
    assert seq[5]["days_since_last_order"] == 0


def test_retention_rounds_before_scaling(spark):
    customers = [(i, f"Buyer {i}", "Pune", "MH", None) for i in range(1, 17)]
    sales = [(i, i, 101, 1, D("2024-01-15"), 1, Decimal("10")) for i in range(1, 17)]
    sales.append((100, 1, 101, 1, D("2024-03-31"), 1, Decimal("10")))
    star = seed_star(spark, customers=customers, sales=sales)
    long = {r["months_since_join"]: r["retention_pct"] for r in cohorts.cohort_retention(star).collect()}
    assert long[0] == 100.0 and long[2] == pytest.approx(6.2) and 1 not in long


def test_calendar_month_offset(spark):
    star = seed_star(spark, sales=[
        (1, 1, 101, 1, D("2024-01-31"), 1, Decimal("10")),
        (2, 1, 101, 1, D("2024-02-01"), 1, Decimal("10")),
    ])
    offsets = sorted(r["months_since_join"] for r in cohorts.cohort_counts(star).collect())
    assert offsets == [0, 1]


def _baskets(spark, lists):
    return spark.createDataFrame([(i, items) for i, items in enumerate(lists)], "order_id long, items array<string>")


def test_support_boundary_is_exact(spark):
    lists = [["a"]] * 7 + [["b"]] * 93
    sets = {tuple(r["itemsets"]): r["freq"] for r in mining.frequent_itemsets(_baskets(spark, lists), 0.07).collect()}
    assert sets[("a",)] == 7


def test_multi_item_consequents(spark):
    data = _baskets(spark, [["a", "b", "c"]] * 3)
    sets = mining.frequent_itemsets(data, 0.5)
    assert sets.count() == 7
    rules = mining.association_rules(sets, 3, 1.0).collect()
    assert len(rules) == 12
    assert all(r["lift"] == 1.0 and r["conviction"] == float("inf") for r in rules)


def test_rule_measures(spark):
    data = _baskets(spark, [["a", "b"], ["a", "b"], ["a"], ["c"]])
    sets = mining.frequent_itemsets(data, 0.25)
    rule = [r for r in mining.association_rules(sets, 4, 1.0).collect()
            if r["antecedents"] == ["a"] and r["consequents"] == ["b"]][0]
    assert rule["support"] == pytest.approx(0.5)
    assert rule["confidence"] == pytest.approx(2 / 3)
    assert rule["lift"] == pytest.approx(4 / 3)
    assert rule["leverage"] == pytest.approx(1 / 8)
    assert rule["conviction"] == pytest.approx(1.5)
    assert rule["zhangs_metric"] == pytest.approx(1.0)
    assert rule["jaccard"] == pytest.approx(2 / 3)
    assert rule["certainty"] == pytest.approx(1 / 3)
    assert rule["kulczynski"] == pytest.approx(5 / 6)
    assert rule["representativity"] == 1.0
