"""Retail customer analytics on Spark.

From a sales star schema (customers, stores, categories, products, a sales
fact and returns) the package computes per-customer summaries, rankings and
order histories, RFM scores and segments, lifetime value, monthly cohort
retention, market-basket itemsets and association rules, data-quality
reports, streaming loads and the tables behind a customer dashboard.

Every operator is a plain function from DataFrames to a DataFrame, planned by
Catalyst; nothing is collected to the driver except bounded summaries such as
quantile boundaries or a handful of order statistics.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
