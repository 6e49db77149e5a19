"""Reading the enriched sales frame out of a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The joined extract, pushed down to the database as a derived table. Repeated
# deliveries are collapsed there as well, by grouping on every line column.
ENRICHED_EXTRACT_SQL = """
(SELECT l.order_id, l.customer_id, l.order_date, l.total_amount, l.quantity,
        c.customer_name, c.city, c.state, p.product_name, p.category_id, s.store_city
 FROM (SELECT order_id, customer_id, product_id, store_id, order_date, quantity, total_amount
       FROM fact_sales
       GROUP BY order_id, customer_id, product_id, store_id, order_date, quantity, total_amount) l
 JOIN dim_customers c ON c.customer_id = l.customer_id
 JOIN dim_products p ON p.product_id = l.product_id
 JOIN dim_store s ON s.store_id = l.store_id) enriched
"""


def order_id_bounds(spark: SparkSession, url: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest order_id in the database's fact table."""
    row = (
        spark.read.jdbc(
            url, "(SELECT MIN(order_id) AS lo, MAX(order_id) AS hi FROM fact_sales) bounds", properties=properties
        )
        .collect()[0]
    )
    return int(row[0]), int(row[1])


def read_enriched_sales(
    spark: SparkSession, url: str, properties: dict, num_partitions: int = 8
) -> DataFrame:
    """The enriched sales frame read in `num_partitions` parallel order_id ranges.

    Spark's partitioned JDBC read turns [lower, upper] into ranges whose first
    and last are open-ended, so every row, including the extreme ids, is read
    exactly once. `properties` carries the driver class and credentials; they
    come from configuration and are never logged here.
    """
    lo, hi = order_id_bounds(spark, url, properties)
    return spark.read.jdbc(
        url,
        ENRICHED_EXTRACT_SQL,
        column="order_id",
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=properties,
    )
