"""The sales star schema: typed table schemas, reading, and the de-duplicated sales rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)
STORE_SCHEMA = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("store_city", T.StringType())]
)
CATEGORY_SCHEMA = T.StructType(
    [T.StructField("category_id", T.LongType()), T.StructField("category_name", T.StringType())]
)
PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("price", MONEY),
    ]
)
SALES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_amount", MONEY),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("return_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("return_date", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": CUSTOMERS_SCHEMA,
    "dim_store": STORE_SCHEMA,
    "dim_category": CATEGORY_SCHEMA,
    "dim_products": PRODUCTS_SCHEMA,
    "fact_sales": SALES_SCHEMA,
    "fact_returns": RETURNS_SCHEMA,
}

# Declared primary key of each table.
PRIMARY_KEYS: dict[str, str] = {
    "dim_customers": "customer_id",
    "dim_store": "store_id",
    "dim_category": "category_id",
    "dim_products": "product_id",
    "fact_sales": "order_id",
    "fact_returns": "return_id",
}

# Most sales rows that one task groups or joins, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000

# A sales line as the business sees it: every fact column except the arrival time.
LINE_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "store_id",
    "order_date",
    "quantity",
    "total_amount",
]


@dataclass(eq=False)
class Star:
    """The six star tables as DataFrames with their declared schemas.

    `memo` keeps small facts learned about the tables (hot keys, whether a
    dimension fits a broadcast) so one run of several reports asks only once.
    """

    customers: DataFrame
    stores: DataFrame
    categories: DataFrame
    products: DataFrame
    sales: DataFrame
    returns: DataFrame
    memo: dict = field(default_factory=dict, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.sales.sparkSession

    def table(self, name: str) -> DataFrame:
        return {
            "dim_customers": self.customers,
            "dim_store": self.stores,
            "dim_category": self.categories,
            "dim_products": self.products,
            "fact_sales": self.sales,
            "fact_returns": self.returns,
        }[name]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one star table stored as `<folder>/<name>.parquet` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read all six star tables from a folder of Parquet files."""
    return Star(
        customers=read_table(spark, folder, "dim_customers"),
        stores=read_table(spark, folder, "dim_store"),
        categories=read_table(spark, folder, "dim_category"),
        products=read_table(spark, folder, "dim_products"),
        sales=read_table(spark, folder, "fact_sales"),
        returns=read_table(spark, folder, "fact_returns"),
    )


def star_from_frames(
    customers: DataFrame,
    stores: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    returns: DataFrame | None = None,
) -> Star:
    """Build a Star from arbitrary DataFrames, conforming each to its schema."""
    spark = sales.sparkSession
    if returns is None:
        returns = spark.createDataFrame([], RETURNS_SCHEMA)
    return Star(
        customers=conform(customers, CUSTOMERS_SCHEMA),
        stores=conform(stores, STORE_SCHEMA),
        categories=conform(categories, CATEGORY_SCHEMA),
        products=conform(products, PRODUCTS_SCHEMA),
        sales=conform(sales, SALES_SCHEMA),
        returns=conform(returns, RETURNS_SCHEMA),
    )


def load_rows(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Rows of one star table given as plain values (dates as 'yyyy-MM-dd' text, amounts
    as text or numbers), coerced to the declared column types; a value that does not
    parse as its type raises."""
    schema = SCHEMAS[name]
    loose = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    text_rows = [tuple(None if v is None else str(v) for v in row) for row in rows]
    return conform(spark.createDataFrame(text_rows, loose), schema)


def tasks_for(rows: DataFrame, count: int) -> int:
    """How many tasks should group `count` sales rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK))


def by_order(rows: DataFrame, count: int) -> DataFrame:
    """Bring the rows of each order together, `count` rows in all, over as many tasks as they need."""
    return rows.repartition(tasks_for(rows, count), "order_id")


def sales_count(star: Star) -> int:
    """Delivered sales rows, counted once in each job."""
    if "sales_count" not in star.memo:
        star.memo["sales_count"] = star.sales.count()
    return star.memo["sales_count"]


def sales_tasks(star: Star) -> int:
    """How many tasks should share a step over all sales lines or orders."""
    return tasks_for(star.sales, sales_count(star))


def sales_lines(star: Star) -> DataFrame:
    """Sales lines with repeated deliveries collapsed.

    Rows equal in every column but `loaded_at` are one line. The lines of an order
    are brought together first, so that grouping them by order afterwards needs no
    second shuffle of the fact table.
    """
    return by_order(star.sales.select(*LINE_COLUMNS), sales_count(star)).distinct()
