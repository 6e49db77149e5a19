"""Physical plan checks: no Python UDFs anywhere, no single-partition exchange for the
customer-sized scores, ranks and order histories, filters pushed into the fact scan,
and results independent of the number of shuffle partitions."""

import os

import pytest
from compare import data_root

from retailiq import jobs
from retailiq.operators.ranking import materialize
from retailiq.plans.rfm import score_customers

AS_OF = "2025-01-01"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BUILDERS = {
    "customer_profiles": lambda s, d: jobs.customer_profiles(s, d, AS_OF),
    "rfm_scores": lambda s, d: jobs.rfm_scores(s, d, AS_OF),
    "customer_rankings_by_id": lambda s, d: jobs.customer_rankings_by_id(s, d),
    "order_sequence": lambda s, d: jobs.order_sequence(s, d),
    "cohort_retention": lambda s, d: jobs.cohort_retention(s, d),
    "clean_sales": lambda s, d: jobs.clean_sales(s, d),
    "cross_sell_candidates": lambda s, d: jobs.cross_sell_candidates(s, d, 0.005, 1.0),
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_no_python_udfs(spark, folder, name):
    plan = executed_plan(BUILDERS[name](spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["customer_profiles", "rfm_scores", "order_sequence"])
def test_customer_sized_work_is_not_funnelled_into_one_partition(spark, folder, name):
    plan = executed_plan(BUILDERS[name](spark, folder))
    assert "SinglePartition" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scoring_neither_ranks_nor_joins_customers(spark, folder):
    base = materialize(jobs.rfm_base_cleaned(spark, folder, AS_OF))
    plan = executed_plan(score_customers(base))
    assert "Window" not in plan and "Join" not in plan and "Exchange" not in plan


def test_grouping_lines_by_order_needs_one_shuffle_of_the_fact_table(spark, folder):
    plan = executed_plan(jobs.rfm_base(spark, folder, AS_OF))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning(") == 2  # lines by order, then orders by customer


def test_monthly_revenue_reads_the_fact_table_once(spark, folder):
    plan = executed_plan(jobs.monthly_revenue(spark, folder))
    assert sum("FileScan" in line and "fact_sales" in line for line in plan.splitlines()) == 1


def test_cohort_revenue_reads_orders_instead_of_lines_again(spark, folder):
    assert "fact_sales" not in executed_plan(jobs.cohort_revenue(spark, folder))


def test_headline_figures_read_the_fact_table_once(spark, folder):
    plan = executed_plan(jobs.kpi_summary(spark, folder, AS_OF))
    assert "fact_sales" not in plan  # only the orders and profiles written from it


def test_cleaning_filters_reach_the_fact_scan(spark, folder):
    df = jobs.rfm_base_cleaned(spark, folder, AS_OF)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    fact_scan = [ln for ln in text.splitlines() if "PushedFilters" in ln and "GreaterThan(total_amount" in ln]
    assert fact_scan and "GreaterThan(quantity,0)" in fact_scan[0]


def test_results_do_not_depend_on_shuffle_partitions(spark):
    small = os.path.join(data_root(), "sf0.001")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, jobs.customer_profiles(spark, small, AS_OF).collect())))
            results.append(sorted(map(tuple, jobs.order_sequence(spark, small).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[2] and results[1] == results[3]
