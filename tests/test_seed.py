"""Golden results on the tiny seed star, as of 2024-04-01."""

from decimal import Decimal

import pytest
from seed import seed_star

from retailiq.plans import cohorts, dashboard, rankings, rfm

AS_OF = "2024-04-01"


@pytest.fixture(scope="module")
def star(spark):
    return seed_star(spark)


def test_profiles_golden(star):
    rows = {r["customer_id"]: r for r in rfm.customer_profiles(star, AS_OF).collect()}
    expected = {
        1: (10, 3, 84000, 5, 5, 5, "555", 15, "Champions", 252000, 28000, 1008000),
        2: (7, 2, 30000, 5, 5, 4, "554", 14, "Champions", 60000, 15000, 360000),
        3: (31, 1, 6000, 1, 1, 2, "112", 4, "Churn Risk", 6000, 6000, 72000),
        4: (22, 1, 5000, 1, 1, 1, "111", 3, "Churn Risk", 5000, 5000, 60000),
        5: (17, 1, 60000, 2, 2, 5, "225", 9, "Churn Risk", 60000, 60000, 720000),
        6: (14, 1, 6000, 3, 3, 2, "332", 8, "Loyal Customers", 6000, 6000, 72000),
        7: (12, 1, 3000, 4, 4, 1, "441", 9, "Champions", 3000, 3000, 36000),
    }
    assert set(rows) == set(expected)
    for cid, exp in expected.items():
        r = rows[cid]
        got = (
            r["Recency"], r["Frequency"], r["Monetary"], r["R"], r["F"], r["M"], r["RFM_Score"],
            r["RFM_Total"], r["Segment"], r["CLV_Basic"], r["avg_order_value"], r["CLV_Projected"],
        )
        assert got == exp, (cid, got, exp)
    assert rows[1]["customer_name"] == "Amit Shah" and rows[6]["state"] == "UP"


def test_retention_golden(star):
    m = {r["cohort_month"].isoformat(): r for r in cohorts.retention_matrix(star).collect()}
    assert [m["2024-01-01"][str(i)] for i in range(3)] == [100.0, 100.0, 100.0]
    assert [m["2024-02-01"][str(i)] for i in range(3)] == [100.0, 100.0, None]
    assert [m["2024-03-01"][str(i)] for i in range(3)] == [100.0, None, None]
    sizes = sorted(r["num_customers"] for r in cohorts.cohort_counts(star).collect() if r["months_since_join"] == 0)
    assert sizes == [1, 1, 5]


def test_rankings_labels_and_rule_segments(star):
    ranks = {r["customer_name"]: r for r in rankings.customer_rankings(star).collect()}
    expected = {
        "Amit Shah": (1, 1, 1), "Priya Mehta": (3, 3, 2), "Rahul Verma": (4, 4, 3), "Sneha Iyer": (6, 5, 3),
        "Karan Patel": (2, 2, 3), "Neha Singh": (4, 4, 3), "Rohit Sharma": (7, 6, 3),
    }
    for name, exp in expected.items():
        r = ranks[name]
        assert (r["spend_rank"], r["spend_dense_rank"], r["frequency_rank"]) == exp
    labels = {r["customer_id"]: (r["recency_label"], r["monetary_label"]) for r in rfm.rfm_labels(star, AS_OF).collect()}
    assert labels[1] == ("Recent buyer", "High value")
    assert labels[2] == ("Recent buyer", "Mid value")
    assert labels[3] == ("Moderate", "Low value")
    segs = {r["customer_id"]: r["segment"] for r in rfm.rfm_report(star, AS_OF).collect()}
    assert segs == {1: "Champion", 2: "Champion", 3: "Average", 4: "Recent Customer", 5: "Recent Customer",
                    6: "Recent Customer", 7: "Recent Customer"}


def test_order_sequence(star):
    seq = [r for r in rankings.order_sequence(star).collect() if r["customer_id"] == 1]
    seq.sort(key=lambda r: r["order_date"])
    assert [r["days_since_last_order"] for r in seq] == [None, 36, 36]
    assert [r["previous_order_amount"] for r in seq] == [None, Decimal("60000.00"), Decimal("4000.00")]
    assert [r["next_order_amount"] for r in seq] == [Decimal("4000.00"), Decimal("20000.00"), None]


def test_dashboard_panels(star):
    seg = {r["Segment"]: (r["customers"], round(r["share_pct"])) for r in dashboard.segment_breakdown(star, AS_OF).collect()}
    assert seg == {"Champions": (3, 43), "Churn Risk": (3, 43), "Loyal Customers": (1, 14)}
    dist = sorted((r["RFM_Total"], r["customers"]) for r in dashboard.score_distribution(star, AS_OF).collect())
    assert dist == [(3, 1), (4, 1), (8, 1), (9, 2), (14, 1), (15, 1)]
    by_spend = [r["customer_id"] for r in dashboard.top_customers_by_spend(star, AS_OF).orderBy("position").collect()]
    by_clv = [r["customer_id"] for r in dashboard.top_customers_by_clv(star, AS_OF).orderBy("position").collect()]
    assert by_spend == by_clv == [1, 5, 2, 3, 6, 4, 7]
    cities = {r["city"]: r["revenue"] for r in dashboard.revenue_by_city(star).collect()}
    assert cities["Ahmedabad"] == Decimal("84000.00") and cities["Pune"] == Decimal("3000.00")
    kpi = dashboard.kpi_summary(star, AS_OF).collect()[0]
    assert (kpi["total_customers"], kpi["total_orders"], kpi["total_revenue"], kpi["avg_order_value"]) == (
        7, 10, Decimal("194000.00"), 19400.0)
    assert kpi["top_customer_by_spend"] == kpi["top_customer_by_clv"] == "Amit Shah"


def test_printed_summary(star):
    lines = {r["label"]: r["value"] for r in dashboard.kpi_report(star, AS_OF).collect()}
    assert lines["Total revenue"] == "₹194,000" and lines["Average order value"] == "₹19,400"
    assert lines["Total customers"] == "7" and lines["Total orders"] == "10"
    assert lines["Champions"] == "3 (43%)" and lines["Loyal Customers"] == "1 (14%)"


def test_views_and_loaded_rows(spark, star):
    from retailiq.sources import catalog
    from retailiq.sources.star import load_rows

    names = catalog.register_views(star, AS_OF, prefix="seed_")
    assert "seed_customer_single_view" in names
    assert spark.sql("SELECT count(*) FROM seed_fact_sales").collect()[0][0] == 10
    rows = load_rows(spark, "fact_sales", [(1, 1, 101, 1, "2024-01-10", 1, "60000", "2024-01-11 06:00:00")])
    r = rows.collect()[0]
    assert str(r["order_date"]) == "2024-01-10" and r["total_amount"] == Decimal("60000.00")
    with pytest.raises(Exception):
        load_rows(spark, "fact_sales", [(1, 1, 101, 1, "not a date", 1, "1", "2024-01-11 06:00:00")]).collect()
