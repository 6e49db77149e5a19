"""Saving the star schema as catalog tables in one namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailiq.sources.star import SCHEMAS, Star


def save_star(star: Star, database: str = "retail_star") -> DataFrame:
    """Create `database` if absent and replace its six star tables with the inputs.

    Returns one row per table with rows_written, counted from the written table
    as read back, so a re-run never duplicates rows.
    """
    spark = star.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    location = database_location(spark, database)
    for name in SCHEMAS:
        # An explicit location lets a re-run replace the table even when the catalog
        # was recreated but the files of an earlier run are still there.
        (
            star.table(name)
            .write.mode("overwrite")
            .format("parquet")
            .option("path", f"{location.rstrip('/')}/{name}")
            .saveAsTable(f"`{database}`.`{name}`")
        )
    return written_counts(spark, database)


def database_location(spark: SparkSession, database: str) -> str:
    rows = spark.sql(f"DESCRIBE DATABASE `{database}`").collect()
    return next(r["info_value"] for r in rows if r["info_name"] == "Location")


def written_counts(spark: SparkSession, database: str) -> DataFrame:
    parts = [
        spark.table(f"`{database}`.`{name}`").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written")
        )
        for name in SCHEMAS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_saved_star(spark: SparkSession, database: str = "retail_star") -> Star:
    """The six tables of a saved star, read back from the catalog."""
    t = {name: spark.table(f"`{database}`.`{name}`") for name in SCHEMAS}
    return Star(
        customers=t["dim_customers"],
        stores=t["dim_store"],
        categories=t["dim_category"],
        products=t["dim_products"],
        sales=t["fact_sales"],
        returns=t["fact_returns"],
    )


def register_views(star: Star, as_of=None, prefix: str = "") -> list[str]:
    """Publish the six star tables and the single customer view as temporary views,
    for SQL over the star. Returns the view names."""
    from retailiq.plans.rankings import customer_single_view

    names = []
    for name in SCHEMAS:
        star.table(name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    customer_single_view(star, as_of, view_name=prefix + "customer_single_view")
    names.append(prefix + "customer_single_view")
    return names
