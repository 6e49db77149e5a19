"""The denormalised sales frame, its cleaning, and the first-look reports over it.

Plan shape: the sales lines (repeats collapsed by a partial aggregate) meet the
product and store dimensions in broadcast hash joins when those dimensions are
proven small, and the customer dimension in a shuffle join whose hot keys (the
shared guest account holds a large share of all rows) are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.operators.joins import fits_broadcast, hot_keys, salted_join
from retailiq.sources.star import Star, sales_lines, sales_tasks

ENRICHED_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "quantity",
    "customer_name",
    "city",
    "state",
    "product_name",
    "category_id",
    "store_city",
]


def dimension(star: Star, name: str) -> DataFrame:
    """A dimension table, marked for broadcast when its size check, made once in each job, passes."""
    table = star.table(name)
    if ("fits", name) not in star.memo:
        star.memo["fits", name] = fits_broadcast(table)
    return F.broadcast(table) if star.memo["fits", name] else table


def hot_sales_keys(star: Star, key: str) -> DataFrame:
    """Keys with a large share of the sales rows, and how far to split each; found once in each job."""
    if ("hot", key) not in star.memo:
        star.memo["hot", key] = hot_keys(star.sales, key, tasks=sales_tasks(star))
    return star.memo["hot", key]


def hot_customers(star: Star) -> DataFrame:
    return hot_sales_keys(star, "customer_id")


def join_dimension(star: Star, lines: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Inner join of sales lines to a dimension on `columns[0]`: broadcast when it is small, else with best-sellers split."""
    table = dimension(star, name).select(*columns)
    if star.memo["fits", name]:
        return lines.join(table, columns[0])
    return salted_join(lines, table, columns[0], hot=hot_sales_keys(star, columns[0]), tasks=sales_tasks(star))


def join_customers(star: Star, rows: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    """Join sales-grain rows to customer rows on customer_id, salting the hot accounts."""
    return salted_join(rows, customers, "customer_id", how=how, hot=hot_customers(star), tasks=sales_tasks(star))


def _lines_with_products_and_stores(star: Star, lines: DataFrame) -> DataFrame:
    lines = join_dimension(star, lines, "dim_products", ["product_id", "product_name", "category_id"])
    return join_dimension(star, lines, "dim_store", ["store_id", "store_city"])


def enriched_sales(star: Star) -> DataFrame:
    """Each sales line with its customer, product and store attributes.

    Lines whose customer, product or store key is NULL or unknown are dropped;
    values are copied as stored.
    """
    lines = _lines_with_products_and_stores(star, sales_lines(star))
    customers = star.customers.select("customer_id", "customer_name", "city", "state")
    return join_customers(star, lines, customers).select(*ENRICHED_COLUMNS)


def clean_filter(df: DataFrame) -> DataFrame:
    """Keep rows with positive amount and quantity and no NULL in any of the 11 columns."""
    cond = (F.col("total_amount") > 0) & (F.col("quantity") > 0)
    for c in ENRICHED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def clean_sales(star: Star) -> DataFrame:
    """The cleaned sales frame: enriched lines with positive amount and quantity and no
    missing value. Catalyst pushes each condition to the side that owns the column:
    amounts and keys to the fact scan, attribute checks to the dimension scans."""
    return clean_filter(enriched_sales(star))


def clean_lines_by_customer(star: Star, with_repeats: bool = False) -> DataFrame:
    """Cleaned lines of all customers, without customer attributes. Restricted to
    `complete_customers`, they are the rows of `clean_sales`; aggregates roll up to
    customers first. Results that repeated deliveries can't change, such as first
    dates, may keep them (`with_repeats`) and save a shuffle."""
    lines = star.sales.drop("loaded_at") if with_repeats else sales_lines(star)
    lines = _lines_with_products_and_stores(star, lines)
    cond = (F.col("total_amount") > 0) & (F.col("quantity") > 0)
    for c in ["order_id", "customer_id", "order_date", "product_name", "category_id", "store_city"]:
        cond = cond & F.col(c).isNotNull()
    return lines.where(cond)


def complete_customers(star: Star) -> DataFrame:
    """Customers whose name, city and state are all present."""
    return star.customers.where(
        F.col("customer_name").isNotNull() & F.col("city").isNotNull() & F.col("state").isNotNull()
    )


def cleaning_audit(star: Star) -> DataFrame:
    """Row counts before and after cleaning, in one pass over the enriched frame."""
    enriched = enriched_sales(star)
    cond = (F.col("total_amount") > 0) & (F.col("quantity") > 0)
    for c in ENRICHED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return enriched.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if(cond).alias("rows_after")
    ).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    )


def null_profile(star: Star) -> DataFrame:
    """Missing values per column of the enriched frame, beside the total row count.

    One aggregate computes every count; `unpivot` turns the single wide row into
    one row per column.
    """
    enriched = enriched_sales(star)
    wide = enriched.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ENRICHED_COLUMNS],
    )
    long = wide.unpivot("row_count", ENRICHED_COLUMNS, "column_name", "null_count")
    return long.select("column_name", F.col("null_count").cast("long"), F.col("row_count").cast("long"))


def sales_preview(star: Star, n: int = 5) -> DataFrame:
    """The first `n` enriched rows ordered by all 11 columns (NULLs first): a top-k, so
    Spark keeps only `n` rows per task before the final merge."""
    enriched = enriched_sales(star)
    return enriched.orderBy(*[F.col(c).asc_nulls_first() for c in ENRICHED_COLUMNS]).limit(n)


def order_details(star: Star) -> DataFrame:
    """Order lines with the buyer's name, product name, store city and amount."""
    return enriched_sales(star).select(
        "order_id", "customer_name", "product_name", "store_city", "total_amount"
    )
