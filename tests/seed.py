"""A tiny star schema built in the tests: 7 customers, 3 stores, 3 categories,
5 products and 10 single-line orders. All names and values are made up for the tests."""

import datetime as dt
from decimal import Decimal

from retailiq.sources.star import (
    CATEGORY_SCHEMA,
    CUSTOMERS_SCHEMA,
    PRODUCTS_SCHEMA,
    RETURNS_SCHEMA,
    SALES_SCHEMA,
    STORE_SCHEMA,
    star_from_frames,
)

D = dt.date.fromisoformat

CUSTOMERS = [
    (1, "Amit Shah", "Ahmedabad", "Gujarat", D("2022-01-10")),
    (2, "Priya Mehta", "Mumbai", "Maharashtra", D("2022-03-15")),
    (3, "Rahul Verma", "Delhi", "Delhi", D("2022-05-20")),
    (4, "Sneha Iyer", "Chennai", "Tamil Nadu", D("2022-07-18")),
    (5, "Karan Patel", "Surat", "Gujarat", D("2023-01-05")),
    (6, "Neha Singh", "Lucknow", "UP", D("2023-02-25")),
    (7, "Rohit Sharma", "Pune", "Maharashtra", D("2023-04-12")),
]
STORES = [(1, "Ahmedabad"), (2, "Mumbai"), (3, "Delhi")]
CATEGORIES = [(1, "Electronics"), (2, "Accessories"), (3, "Fashion")]
PRODUCTS = [
    (101, "Laptop", 1, Decimal("60000")),
    (102, "Mobile", 1, Decimal("20000")),
    (103, "Headphones", 2, Decimal("2000")),
    (104, "Shoes", 3, Decimal("3000")),
    (105, "Watch", 3, Decimal("5000")),
]
LOADED = dt.datetime(2024, 4, 1, 6, 0, 0)
SALES = [
    (1, 1, 101, 1, D("2024-01-10"), 1, Decimal("60000")),
    (2, 1, 103, 1, D("2024-02-15"), 2, Decimal("4000")),
    (3, 2, 102, 2, D("2024-02-20"), 1, Decimal("20000")),
    (4, 3, 104, 3, D("2024-03-01"), 2, Decimal("6000")),
    (5, 4, 105, 2, D("2024-03-10"), 1, Decimal("5000")),
    (6, 5, 101, 1, D("2024-03-15"), 1, Decimal("60000")),
    (7, 6, 103, 3, D("2024-03-18"), 3, Decimal("6000")),
    (8, 7, 104, 2, D("2024-03-20"), 1, Decimal("3000")),
    (9, 1, 102, 1, D("2024-03-22"), 1, Decimal("20000")),
    (10, 2, 105, 2, D("2024-03-25"), 2, Decimal("10000")),
]


def seed_star(spark, sales=None, customers=None, products=None, returns=None):
    rows = [r + (LOADED,) if len(r) == 7 else r for r in (SALES if sales is None else sales)]
    return star_from_frames(
        spark.createDataFrame(CUSTOMERS if customers is None else customers, CUSTOMERS_SCHEMA),
        spark.createDataFrame(STORES, STORE_SCHEMA),
        spark.createDataFrame(CATEGORIES, CATEGORY_SCHEMA),
        spark.createDataFrame(PRODUCTS if products is None else products, PRODUCTS_SCHEMA),
        spark.createDataFrame(rows, SALES_SCHEMA),
        spark.createDataFrame(returns or [], RETURNS_SCHEMA),
    )
