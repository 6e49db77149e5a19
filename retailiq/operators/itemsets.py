"""Frequent itemsets and association rules over baskets of items.

Items are counted first: only frequent ones can be in a frequent set, and only
baskets with two or more of them can hold a larger set. The search over these
baskets runs in MLlib's distributed FP-Growth. Its support threshold is a float; an
exact integer minimum count is turned into a threshold that lands on exactly
that count. Rules are built from the itemsets (FP-Growth's
own rules keep single-item consequents only): each itemset of k >= 2 items is
split by every bit mask 1..2^k-2, and both sides look up their counts in the
itemset table.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailiq.operators.joins import bounded_broadcast
from retailiq.operators.ranking import materialize

ITEMSET_SCHEMA = T.StructType(
    [
        T.StructField("itemsets", T.ArrayType(T.StringType())),
        T.StructField("freq", T.LongType()),
        T.StructField("support", T.DoubleType()),
    ]
)

RULE_COLUMNS = [
    "antecedents",
    "consequents",
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
]


def min_count(min_support: float, n_baskets: int) -> int:
    """Smallest integer count c with c >= min_support * N, in exact arithmetic."""
    return max(1, math.ceil(Fraction(str(min_support)) * n_baskets))


def frequent_itemsets(baskets: DataFrame, min_support: float, items: str = "items") -> DataFrame:
    """Every itemset contained in at least min_support of the baskets (no size limit).

    Returns itemsets (sorted ascending), freq and support. Baskets must hold
    distinct items; empty baskets count towards N. They are read several times.
    """
    spark = baskets.sparkSession
    data = baskets.select(F.col(items).alias("items"))
    n = data.count()
    need = min_count(min_support, n)
    counts = data.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    # No more items than an average basket holds, divided by the least support.
    single = counts.where(F.col("freq") >= need).collect()
    if not single:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    singles = spark.createDataFrame(single, counts.schema)
    found = singles.select(F.array("item").alias("items"), "freq")
    larger = materialize(baskets_of(data, singles.select("item")))
    if rows := larger.count():
        # With fewer baskets than `need` the threshold passes 1, and no set can be frequent.
        model = FPGrowth(itemsCol="items", minSupport=min(1.0, (need - 0.5) / rows), minConfidence=1.0).fit(larger)
        found = found.union(model.freqItemsets.where(F.size("items") > 1).select("items", F.col("freq").cast("long")))
    support = (F.col("freq") / F.lit(float(n))).alias("support")
    return materialize(found.where(F.col("freq") >= need).select(F.array_sort("items").alias("itemsets"), "freq", support))


def baskets_of(data: DataFrame, items: DataFrame) -> DataFrame:
    """Each basket's part that is among `items` (a small table), where two or more are."""
    rows = data.withColumn("_basket", F.monotonically_increasing_id()).select("_basket", F.explode("items").alias("item"))
    kept = rows.join(F.broadcast(items), "item").groupBy("_basket").agg(F.collect_list("item").alias("items"))
    return kept.where(F.size("items") > 1).select("items")


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_lift: float = 1.0
) -> DataFrame:
    """Rules A -> C from every split of every frequent itemset of two or more items,
    kept when lift >= min_lift (tested exactly on integer counts), with twelve measures."""
    lift = Fraction(str(min_lift))
    big = itemsets.where(F.size("itemsets") >= 2).select("itemsets", F.col("freq").alias("f_s"))
    masks = big.withColumn("_k", F.size("itemsets")).withColumn(
        "_mask", F.explode(F.sequence(F.lit(1), F.expr("cast(pow(2, _k) as int) - 2")))
    )

    def side(bit_set: bool):
        test = f"(shiftright(_mask, i) & 1) = {1 if bit_set else 0}"
        return F.expr(f"filter(itemsets, (x, i) -> {test})")

    splits = masks.select(
        side(True).alias("antecedents"), side(False).alias("consequents"), "f_s"
    )
    counts = bounded_broadcast(itemsets.select(F.col("itemsets").alias("_set"), F.col("freq").alias("_f")))
    with_a = splits.join(counts, splits["antecedents"] == counts["_set"]).select(
        "antecedents", "consequents", "f_s", F.col("_f").alias("f_a")
    )
    with_c = with_a.join(counts, with_a["consequents"] == counts["_set"]).select(
        "antecedents", "consequents", "f_s", "f_a", F.col("_f").alias("f_c")
    )
    big_int = T.DecimalType(38, 0)
    lhs = F.col("f_s").cast(big_int) * F.lit(n_baskets).cast(big_int) * F.lit(lift.denominator).cast(big_int)
    rhs = F.col("f_a").cast(big_int) * F.col("f_c").cast(big_int) * F.lit(lift.numerator).cast(big_int)
    kept = with_c.where(lhs >= rhs)
    return rule_measures(kept, n_baskets)


def rule_measures(rules: DataFrame, n_baskets: int) -> DataFrame:
    """The twelve rule measures from the counts f_s (union), f_a and f_c."""
    n = F.lit(float(n_baskets))
    s_ac = F.col("f_s") / n
    s_a = F.col("f_a") / n
    s_c = F.col("f_c") / n
    conf = F.col("f_s") / F.col("f_a")
    lev = s_ac - s_a * s_c
    zhang_den = F.greatest(s_ac * (F.lit(1.0) - s_a), s_a * (s_c - s_ac))
    return rules.select(
        "antecedents",
        "consequents",
        s_a.alias("antecedent_support"),
        s_c.alias("consequent_support"),
        s_ac.alias("support"),
        conf.alias("confidence"),
        (conf / s_c).alias("lift"),
        F.lit(1.0).alias("representativity"),
        lev.alias("leverage"),
        F.when(F.col("f_s") == F.col("f_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - s_c) / (F.lit(1.0) - conf))
        .alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0)).otherwise(lev / zhang_den).alias("zhangs_metric"),
        (s_ac / (s_a + s_c - s_ac)).alias("jaccard"),
        F.when(F.col("f_c") == F.lit(n_baskets), F.lit(0.0))
        .otherwise((conf - s_c) / (F.lit(1.0) - s_c))
        .alias("certainty"),
        ((s_ac / s_a + s_ac / s_c) / F.lit(2.0)).alias("kulczynski"),
    )
