"""CSV hand-off files round-trip exactly; catalog saves replace; models behave."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import data_root
from seed import CUSTOMERS, seed_star

from retailiq import jobs
from retailiq.plans import cohorts, rfm
from retailiq.sources import catalog, files

D = dt.date.fromisoformat
AS_OF = "2025-01-01"


def test_profiles_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up names with commas, quotes, line breaks, edge white space, accents, and an empty one.
    awkward = [
        (1, 'Shah, Amit "AJ"', "  Ahmedabad ", "Gujarat", None),
        (2, "Priya\nMehta", "Mumbai", "Maha\trashtra", None),
        (3, "Rāhul Vérma", "", "Delhi", None),
    ] + CUSTOMERS[3:]
    star = seed_star(spark, customers=awkward)
    profiles = rfm.customer_profiles(star, "2024-04-01")
    back = files.export_profiles(profiles, os.path.join(scratch_dir, "profiles"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in profiles.schema]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, profiles.collect()))
    again = files.export_profiles(profiles, os.path.join(scratch_dir, "profiles"))
    assert again.count() == profiles.count()


def test_retention_csv_months_as_text_and_empty_cells(spark, scratch_dir):
    star = seed_star(spark)
    back = files.export_retention(cohorts.retention_matrix(star), os.path.join(scratch_dir, "retention"))
    rows = {r["cohort_month"]: r for r in back.collect()}
    assert set(rows) == {"2024-01", "2024-02", "2024-03"}
    assert rows["2024-03"]["0"] == 100.0 and rows["2024-03"]["1"] is None
    text = "".join(p.read_text() for p in (scratch_dir_path(scratch_dir) / "retention").glob("part-*.csv"))
    assert "2024-03,100.0,,," in text


def scratch_dir_path(path):
    from pathlib import Path

    return Path(path)


def test_star_build_replaces_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    first = {r["table_name"]: r["rows_written"] for r in jobs.star_schema_build(spark, folder, "retail_star_twice").collect()}
    second = {r["table_name"]: r["rows_written"] for r in jobs.star_schema_build(spark, folder, "retail_star_twice").collect()}
    assert first == second
    assert second["fact_sales"] == spark.read.parquet(os.path.join(folder, "fact_sales.parquet")).count()
    saved = catalog.read_saved_star(spark, "retail_star_twice")
    assert saved.sales.schema["total_amount"].dataType.simpleString() == "decimal(10,2)"


def test_quarantine_reasons(spark, scratch_dir):
    t = dt.datetime(2024, 3, 2, 6)
    sales = [
        (1, 1, 101, 1, D("2024-03-01"), 1, Decimal("10"), t),
        (1, 1, 101, 1, D("2024-03-01"), 1, Decimal("10"), t),  # exact twin
        (1, 1, 101, 1, D("2024-03-01"), 1, Decimal("10"), t + dt.timedelta(days=5)),  # later copy
        (2, None, 101, 1, D("2024-03-01"), 1, Decimal("10"), t),
        (3, 99, 101, 1, D("2024-03-01"), 1, Decimal("10"), t),
        (4, 1, 999, 1, D("2024-03-01"), 1, Decimal("10"), t),
        (5, 1, 101, 9, D("2024-03-01"), 1, Decimal("10"), t),
        (6, 1, 101, 1, D("2024-03-01"), 0, Decimal("10"), t),
        (7, 1, 101, 1, D("2024-03-01"), 1, Decimal("-1"), t),
        (8, 1, 101, 1, D("2031-03-01"), 1, Decimal("10"), t),  # far-future date is accepted
    ]
    star = seed_star(spark, sales=sales)
    from retailiq.plans import quality

    out = quality.sales_quarantine_load(star, scratch_dir)
    reasons = sorted((r["order_id"], r["reject_reason"] or "") for r in out.collect())
    assert reasons == [
        (1, ""), (1, "duplicate"), (1, "duplicate"), (2, "missing_key"), (3, "unknown_customer"),
        (4, "unknown_product"), (5, "unknown_store"), (6, "bad_quantity"), (7, "bad_amount"), (8, ""),
    ]
    assert spark.read.parquet(os.path.join(scratch_dir, "fact_sales")).count() == 2
    assert spark.read.parquet(os.path.join(scratch_dir, "sales_quarantine")).count() == 8


def test_quarantine_shuffles_the_sales_once(spark):
    from retailiq.plans import quality

    plan = quality.sales_quarantine(seed_star(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and plan.count("Join") == 3
    assert "_r_order_id" not in plan  # no second copy of the sales is joined


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_kmeans_assigns_every_profiled_customer(spark, folder):
    seg = jobs.rfm_kmeans_segments(spark, folder, AS_OF, k=4)
    rows = seg.collect()
    assert len(rows) == jobs.rfm_base_cleaned(spark, folder, AS_OF).count()
    assert {r["cluster"] for r in rows} == {0, 1, 2, 3}
    # Clusters are numbered by their centre's log spend: mean log spend rises with the number.
    import math

    by = {}
    for r in rows:
        by.setdefault(r["cluster"], []).append(math.log1p(float(r["Monetary"])))
    means = [sum(v) / len(v) for _, v in sorted(by.items())]
    assert means == sorted(means)


def test_churn_propensity_beats_chance_on_a_held_out_period(spark, folder):
    """Score as of 2024-07-01 and check against who really bought in the next 90 days."""
    scored = {r["customer_id"]: r["churn_probability"] for r in jobs.churn_propensity(spark, folder, "2024-07-01").collect()}
    star_clean = jobs.clean_sales(spark, folder)
    active = {r[0] for r in star_clean.where("order_date >= '2024-07-01' AND order_date < '2024-09-29'")
              .select("customer_id").distinct().collect()}
    pos = [p for c, p in scored.items() if c not in active]
    neg = [p for c, p in scored.items() if c in active]
    assert pos and neg and all(0.0 <= p <= 1.0 for p in scored.values())
    # Area under the ROC curve from pairwise comparisons.
    import bisect

    neg_sorted = sorted(neg)
    wins = sum(bisect.bisect_left(neg_sorted, p) + 0.5 * (bisect.bisect_right(neg_sorted, p) - bisect.bisect_left(neg_sorted, p)) for p in pos)
    assert wins / (len(pos) * len(neg)) > 0.6


def test_clv_forecast_beats_zero_forecast(spark, folder):
    """Forecast as of 2024-01-01 and compare with the spend of the following year."""
    pred = {r["customer_id"]: r["forecast_12m_spend"] for r in jobs.clv_forecast(spark, folder, "2024-01-01").collect()}
    clean = jobs.clean_sales(spark, folder).where("order_date >= '2024-01-01' AND order_date < '2025-01-01'")
    actual = {r[0]: float(r[1]) for r in clean.groupBy("customer_id").sum("total_amount").collect()}
    assert all(v >= 0 for v in pred.values())
    err_model = sum((pred[c] - actual.get(c, 0.0)) ** 2 for c in pred)
    err_zero = sum(actual.get(c, 0.0) ** 2 for c in pred)
    assert err_model < err_zero


def test_rules_csv_writes_infinite_conviction_as_infinity(spark, scratch_dir):
    row = (["a"], ["b", "c"], 0.5, 0.5, 0.5, 1.0, 2.0, 1.0, 0.25, float("inf"), 1.0, 1.0, 1.0, 1.0)
    schema = ("antecedents array<string>, consequents array<string>, antecedent_support double, "
              "consequent_support double, support double, confidence double, lift double, "
              "representativity double, leverage double, conviction double, zhangs_metric double, "
              "jaccard double, certainty double, kulczynski double")
    back = files.export_rules(spark.createDataFrame([row], schema), os.path.join(scratch_dir, "rules")).collect()
    assert back[0]["consequents"] == "b, c" and back[0]["conviction"] == float("inf")
    text = "".join(p.read_text() for p in scratch_dir_path(scratch_dir).joinpath("rules").glob("part-*.csv"))
    assert ",Infinity," in text


def test_written_panels_equal_their_own_queries(spark, scratch_dir):
    small = os.path.join(data_root(), "sf0.001")
    jobs.dashboard_refresh(spark, small, as_of=AS_OF, output_dir=scratch_dir)
    own = {
        "segment_breakdown": jobs.segment_breakdown(spark, small, as_of=AS_OF),
        "score_distribution": jobs.score_distribution(spark, small, as_of=AS_OF),
        "top_customers_by_spend": jobs.top_customers_by_spend(spark, small, as_of=AS_OF, k=7),
        "top_customers_by_clv": jobs.top_customers_by_clv(spark, small, as_of=AS_OF, k=7),
        "revenue_by_city": jobs.revenue_by_city(spark, small),
        "segment_points": jobs.customer_profiles(spark, small, as_of=AS_OF).select("customer_id", "Segment", "Recency", "Monetary"),
    }
    for name, want in own.items():
        written = spark.read.parquet(os.path.join(scratch_dir, name)).select(*want.columns)
        assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr), name
    segments = {r["Segment"] for r in own["segment_points"].select("Segment").distinct().collect()}
    assert {f"Segment={s}" for s in segments} == {f for f in os.listdir(os.path.join(scratch_dir, "segment_points")) if "=" in f}


def test_analysis_run_writes_the_same_files_as_the_single_exports(spark, scratch_dir):
    small = os.path.join(data_root(), "sf0.001")
    jobs.customer_analytics_batch(spark, small, as_of=AS_OF, output_dir=scratch_dir)
    jobs.export_profiles_csv(spark, small, as_of=AS_OF, output_dir=os.path.join(scratch_dir, "own", "profiles"))
    jobs.export_retention_csv(spark, small, output_dir=os.path.join(scratch_dir, "own", "retention"))
    jobs.export_rules_csv(spark, small, output_dir=os.path.join(scratch_dir, "own", "rules"))
    for name in ("profiles", "retention", "rules"):
        both = [sorted(r["value"] for r in spark.read.text(os.path.join(at, name)).collect()) for at in (files.current_run(spark, scratch_dir), os.path.join(scratch_dir, "own"))]
        assert both[0] and set(both[0]) == set(both[1]), name
