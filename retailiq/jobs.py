"""Runnable jobs: each reads the star from a folder of Parquet files and returns the
result DataFrame. Jobs that write (exports, panels, streams, loads) take an
`output_dir`; without one they use a fresh folder under the session's
checkpoint directory, which on a cluster is shared storage.

Signature of every job: (spark, folder, **parameters) -> DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from retailiq.plans import approx, arrivals, baskets, batch, cohorts, dashboard, history, models, people, quality, rankings, returns, rfm, sales
from retailiq.sources import catalog, files
from retailiq.sources.star import read_star, read_table
from retailiq.streaming import incremental
from retailiq.streaming import sales as streams


def work_dir(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """`output_dir`, or a new folder for this run under the session's checkpoint directory."""
    if output_dir:
        return output_dir
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError(f"{name}: pass output_dir or set a checkpoint directory on the session")
    return os.path.join(base, "retailiq-output", f"{name}-{uuid.uuid4().hex}")


# Sales frames
def enriched_sales(spark, folder):
    return sales.enriched_sales(read_star(spark, folder))


def clean_sales(spark, folder):
    return sales.clean_sales(read_star(spark, folder))


def cleaning_audit(spark, folder):
    return sales.cleaning_audit(read_star(spark, folder))


def null_profile(spark, folder):
    return sales.null_profile(read_star(spark, folder))


def sales_preview(spark, folder, n: int = 5):
    return sales.sales_preview(read_star(spark, folder), n)


def order_details(spark, folder):
    return sales.order_details(read_star(spark, folder))


# RFM
def rfm_base(spark, folder, as_of=None):
    return rfm.rfm_base(read_star(spark, folder), as_of)


def rfm_base_cleaned(spark, folder, as_of=None):
    return rfm.rfm_base_cleaned(read_star(spark, folder), as_of)


def rfm_report(spark, folder, as_of=None, recent=30, churn=90, repeat=2):
    return rfm.rfm_report(read_star(spark, folder), as_of, recent, churn, repeat)


def rfm_labels(spark, folder, as_of=None, recent=30, moderate=90, high=60000, mid=10000):
    return rfm.rfm_labels(read_star(spark, folder), as_of, recent, moderate, high, mid)


def rfm_scores(spark, folder, as_of=None):
    return rfm.rfm_scores(read_star(spark, folder), as_of)


def approx_rfm_scores(spark, folder, as_of=None):
    return rfm.approx_rfm_scores(read_star(spark, folder), as_of)


def equal_width_bins(spark, folder, as_of=None):
    return rfm.equal_width_scores(read_star(spark, folder), as_of)


def customer_profiles(spark, folder, as_of=None):
    return rfm.customer_profiles(read_star(spark, folder), as_of)


# Rankings and histories
def customer_rankings(spark, folder):
    return rankings.customer_rankings(read_star(spark, folder))


def customer_rankings_by_id(spark, folder):
    return rankings.customer_rankings_by_id(read_star(spark, folder))


def order_sequence(spark, folder):
    return rankings.order_sequence(read_star(spark, folder))


def purchase_interval_stats(spark, folder):
    return rankings.purchase_interval_stats(read_star(spark, folder))


def product_sales(spark, folder):
    return rankings.product_sales(read_star(spark, folder))


def top_products(spark, folder, n: int = 1):
    return rankings.top_products(read_star(spark, folder), n)


def customer_single_view(spark, folder, as_of=None):
    return rankings.customer_single_view(read_star(spark, folder), as_of)


# Cohorts
def customer_cohorts(spark, folder):
    return cohorts.customer_cohorts(read_star(spark, folder))


def cohort_counts(spark, folder):
    return cohorts.cohort_counts(read_star(spark, folder))


def cohort_retention(spark, folder):
    return cohorts.cohort_retention(read_star(spark, folder))


def retention_matrix(spark, folder, offsets=None):
    return cohorts.retention_matrix(read_star(spark, folder), offsets)


def cohort_revenue(spark, folder):
    return cohorts.cohort_revenue(read_star(spark, folder))


def cohort_counts_update(spark, folder, first_month, last_month, output_dir=None):
    out = work_dir(spark, "cohort_counts", output_dir)
    return cohorts.add_cohort_months(read_star(spark, folder), out, first_month, last_month)


def approx_cohort_counts(spark, folder):
    return cohorts.approx_cohort_counts(read_star(spark, folder))


# Baskets
def baskets_by_order(spark, folder):
    return baskets.baskets(read_star(spark, folder))


def basket_matrix(spark, folder):
    return baskets.basket_matrix(read_star(spark, folder))


def frequent_itemsets(spark, folder, min_support=baskets.MINING_MIN_SUPPORT):
    return baskets.frequent_itemsets(read_star(spark, folder), min_support)


def association_rules(spark, folder, min_support=baskets.MINING_MIN_SUPPORT, min_lift=1.0):
    return baskets.association_rules(read_star(spark, folder), min_support, min_lift)


def category_association_rules(spark, folder, min_support=baskets.MINING_MIN_SUPPORT, min_lift=1.0):
    return baskets.category_association_rules(read_star(spark, folder), min_support, min_lift)


def cross_sell_candidates(spark, folder, min_support=baskets.MINING_MIN_SUPPORT, min_lift=1.0):
    return baskets.cross_sell_candidates(read_star(spark, folder), min_support, min_lift)


# Dashboard and summaries
def segment_breakdown(spark, folder, as_of=None):
    return dashboard.segment_breakdown(read_star(spark, folder), as_of)


def score_distribution(spark, folder, as_of=None):
    return dashboard.score_distribution(read_star(spark, folder), as_of)


def segment_points(spark, folder, as_of=None, output_dir=None):
    out = work_dir(spark, "segment_points", output_dir)
    return dashboard.write_segment_points(dashboard.segment_points(read_star(spark, folder), as_of), out)


def revenue_by_city(spark, folder):
    return dashboard.revenue_by_city(read_star(spark, folder))


def top_customers_by_spend(spark, folder, as_of=None, k: int = 7):
    return dashboard.top_customers_by_spend(read_star(spark, folder), as_of, k)


def top_customers_by_clv(spark, folder, as_of=None, k: int = 7):
    return dashboard.top_customers_by_clv(read_star(spark, folder), as_of, k)


def kpi_summary(spark, folder, as_of=None):
    return dashboard.kpi_summary(read_star(spark, folder), as_of)


def kpi_report(spark, folder, as_of=None):
    return dashboard.kpi_report(read_star(spark, folder), as_of)


def monthly_revenue(spark, folder):
    return dashboard.monthly_revenue(read_star(spark, folder))


def store_revenue(spark, folder):
    return dashboard.store_revenue(read_star(spark, folder))


def segment_revenue(spark, folder, as_of=None):
    return dashboard.segment_revenue(read_star(spark, folder), as_of)


def churn_risk_customers(spark, folder, as_of=None):
    return dashboard.churn_risk_customers(read_star(spark, folder), as_of)


def segment_mix_by_state(spark, folder, as_of=None):
    return dashboard.segment_mix_by_state(read_star(spark, folder), as_of)


def segment_migration(spark, folder, from_date, to_date):
    return dashboard.segment_migration(read_star(spark, folder), from_date, to_date)


def store_daily_sales(spark, folder):
    return dashboard.store_daily_sales(read_star(spark, folder))


def segment_order_gaps(spark, folder, as_of=None):
    return dashboard.segment_order_gaps(read_star(spark, folder), as_of)


def dashboard_refresh(spark, folder, as_of=None, output_dir=None):
    out = work_dir(spark, "dashboard", output_dir)
    return dashboard.dashboard_refresh(read_star(spark, folder), out, as_of)


# Returns
def return_rates_by_category(spark, folder):
    return returns.return_rates_by_category(read_star(spark, folder))


def returns_by_reason(spark, folder):
    return returns.returns_by_reason(read_star(spark, folder))


def net_customer_spend(spark, folder):
    return returns.net_customer_spend(read_star(spark, folder))


# Approximate summaries
def approx_order_value_percentiles(spark, folder):
    return approx.approx_order_value_percentiles(read_star(spark, folder))


def approx_top_products(spark, folder):
    return approx.approx_top_products(read_star(spark, folder))


# Data quality
def key_violations(spark, folder):
    return quality.key_violations(read_star(spark, folder))


def duplicate_sales(spark, folder):
    return quality.duplicate_sales(read_star(spark, folder))


def orphan_fact_rows(spark, folder):
    return quality.orphan_fact_rows(read_star(spark, folder))


def arrival_lag_profile(spark, folder):
    return quality.arrival_lag_profile(read_star(spark, folder))


def sales_quarantine(spark, folder, output_dir=None):
    out = work_dir(spark, "sales_quarantine", output_dir)
    return quality.sales_quarantine_load(read_star(spark, folder), out)


# Files and catalog
def star_schema_build(spark, folder, database: str = "retail_star"):
    return catalog.save_star(read_star(spark, folder), database)


def export_profiles_csv(spark, folder, as_of=None, output_dir=None):
    out = work_dir(spark, "profiles_csv", output_dir)
    return files.export_profiles(rfm.customer_profiles(read_star(spark, folder), as_of), out)


def export_retention_csv(spark, folder, output_dir=None):
    out = work_dir(spark, "retention_csv", output_dir)
    return files.export_retention(cohorts.retention_matrix(read_star(spark, folder)), out)


def export_rules_csv(spark, folder, min_support=baskets.MINING_MIN_SUPPORT, min_lift=1.0, output_dir=None):
    out = work_dir(spark, "rules_csv", output_dir)
    return files.export_rules(baskets.association_rules(read_star(spark, folder), min_support, min_lift), out)


def customer_analytics_batch(spark, folder, as_of=None, output_dir=None):
    out = work_dir(spark, "analytics_batch", output_dir)
    return batch.customer_analytics_batch(read_star(spark, folder), out, as_of)


# Models
def rfm_kmeans_segments(spark, folder, as_of=None, k: int = 4):
    return models.rfm_kmeans_segments(read_star(spark, folder), as_of, k)


def churn_propensity(spark, folder, as_of):
    return models.churn_propensity(read_star(spark, folder), as_of)


def clv_forecast(spark, folder, as_of):
    return models.clv_forecast(read_star(spark, folder), as_of)


# Streams and incremental loads
def _sales_files(folder: str) -> str:
    # The file stream source lists a folder or a glob; a one-file glob selects the fact file.
    return os.path.join(folder, "fact_sales.parque[t]")


def sales_stream_ingest(spark, folder, output_dir=None, max_files_per_trigger=None):
    out = work_dir(spark, "stream_ingest", output_dir)
    stream = streams.sales_stream(spark, _sales_files(folder), max_files_per_trigger)
    streams.ingest_sales_stream(stream, os.path.join(out, "fact_sales"), os.path.join(out, "_checkpoint"))
    return streams.read_ingested(spark, os.path.join(out, "fact_sales"))


def streaming_daily_store_revenue(spark, folder, output_dir=None, max_files_per_trigger=None):
    out = work_dir(spark, "stream_daily", output_dir)
    stream = streams.sales_stream(spark, _sales_files(folder), max_files_per_trigger)
    streams.stream_daily_store_revenue(stream, out, os.path.join(out, "_checkpoint"))
    return streams.read_daily_store_revenue(spark, out)


def streaming_customer_totals(spark, folder, output_dir=None, max_files_per_trigger=None):
    out = work_dir(spark, "stream_totals", output_dir)
    stream = streams.sales_stream(spark, _sales_files(folder), max_files_per_trigger)
    streams.stream_customer_totals(stream, out, os.path.join(out, "_checkpoint"))
    return streams.read_customer_totals(spark, out)


def incremental_sales_load(spark, folder, output_dir=None, batch_days: int = 90):
    out = work_dir(spark, "incremental_load", output_dir)
    delivered = read_table(spark, folder, "fact_sales")
    incremental.load_incrementally(delivered, out, batch_days)
    return incremental.read_merged(spark, out)


def late_arrival_reconciliation(spark, folder, output_dir=None):
    out = work_dir(spark, "late_arrivals", output_dir)
    streamed = streaming_daily_store_revenue(spark, folder, out)
    return arrivals.late_arrival_reconciliation(read_star(spark, folder), streamed, streams.read_late_rows(spark, out))


def signup_conversion(spark, folder):
    return arrivals.signup_conversion(read_star(spark, folder))


# Customers over time, and customers registered twice
def segment_history(spark, folder, first_month, last_month, output_dir=None):
    out = work_dir(spark, "segment_history", output_dir)
    return history.segment_history(read_star(spark, folder), first_month, last_month, out)


def customer_timeline(spark, folder):
    return history.customer_timeline(read_star(spark, folder))


def duplicate_customers(spark, folder):
    return people.duplicate_customers(read_star(spark, folder))
