"""Registrations that look like the same person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailiq.operators.joins import salted_join, shuffle_partitions, split_hot_keys
from retailiq.operators.ranking import materialize
from retailiq.plans.rfm import per_customer
from retailiq.sources.star import Star, sales_lines

PERSON = ["customer_name", "city", "state"]


def plain_text(text: str) -> str:
    """`text` without accents, in lower case, with single spaces and none outside."""
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return " ".join(text.lower().split())


@F.pandas_udf(T.StringType())
def plain_text_column(texts: pd.Series) -> pd.Series:
    return texts.map(plain_text, na_action="ignore")


def duplicate_customers(star: Star) -> DataFrame:
    """Customers whose name, city and state agree with another one's but for accents, case and
    white space, with their orders and spend; `match_id` is the lowest id of the matching ones.

    Customers without one of the three match no one.
    """
    plain = [F.nullif(plain_text_column(c), F.lit("")) for c in PERSON]
    people = star.customers.withColumn("_parts", F.array(*plain)).where("forall(_parts, x -> x is not null)")
    # No part holds a line break any more, so the joined text tells the three apart.
    people = materialize(people.withColumn("_person", F.array_join("_parts", "\n")).drop("_parts"))
    groups = people.groupBy("_person").agg(F.min("customer_id").alias("match_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    hot = split_hot_keys(groups.select("_person", "group_size"), people.count(), shuffle_partitions(people))
    matched = salted_join(people, groups, "_person", hot=hot)
    bought = per_customer(sales_lines(star).where(F.col("customer_id").isNotNull()))
    return matched.join(bought, "customer_id", "left").select(
        "match_id", "customer_id", "group_size", *PERSON, "signup_date",
        F.coalesce("frequency", F.lit(0)).cast("long").alias("total_orders"),
        F.col("monetary").alias("total_spent"),
    )
