"""The distributed operators equal their single-task definitions, whatever the bucketing.

Ranks, positions and neighbours are checked against plain Python on generated
rows with heavy ties and one group holding most rows; buckets are forced small
so that groups and tie runs straddle bucket edges.
"""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailiq.operators import binning, joins, ranking, selection
from retailiq.operators.sequence import neighbours
from retailiq.plans import history, rankings
from retailiq.sources.star import ROWS_PER_TASK, sales_lines
from seed import seed_star


@pytest.fixture()
def tiny_buckets(spark, monkeypatch):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def competition_rank(values, descending=True):
    """rank(): 1 + rows with a strictly better value; None is below everything."""
    def better(a, b):
        if a is None:
            return False
        if b is None:
            return True
        return a > b if descending else a < b

    return [1 + sum(better(o, v) for o in values) for v in values]


def dense(values, descending=True):
    distinct = set(values)
    out = []
    for v in values:
        out.append(1 + sum(1 for o in distinct if (o is not None and (v is None or (o > v if descending else o < v)))))
    return out


def test_popular_values_are_split_when_ranks_are_too_many_to_broadcast(spark, tiny_buckets, monkeypatch):
    monkeypatch.setattr(ranking, "fits_broadcast", lambda df: False)
    values = [None] * 60 + [7] * 80 + [k % 30 for k in range(90)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    out = ranking.attach_ranks(df, "v", rank="r", dense_rank="d")
    want_r, want_d = competition_rank(values), dense(values)
    assert {r["id"]: (r["r"], r["d"]) for r in out.collect()} == {i: (want_r[i], want_d[i]) for i in range(len(values))}


def test_row_numbers_of_a_group_over_many_ranges(spark, tiny_buckets):
    rnd = random.Random(4)
    rows = [(None if k % 7 == 0 else 1 if k % 3 else k % 11, rnd.choice([None, *range(9)]), k) for k in range(400)]
    out = ranking.number_rows(spark.createDataFrame(rows, "g long, v long, id long"), "g", ["v", "id"], "no").collect()
    want = {}
    for g in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want |= {r[2]: k + 1 for k, r in enumerate(own)}
    assert {r["id"]: r["no"] for r in out} == want


def test_hot_keys_get_parts_by_their_share(spark, tiny_buckets):
    rows = [(1,)] * 600 + [(2,)] * 100 + [(None,)] * 100 + [(k,) for k in range(10, 210)]
    found = {r["k"]: r["parts"] for r in joins.hot_keys(spark.createDataFrame(rows, "k long"), "k").collect()}
    assert found == {1: 6, 2: 1}  # 1,000 rows in 5 partitions: a part holds 100 rows


values_strategy = st.lists(st.one_of(st.none(), st.integers(-5, 40)), min_size=1, max_size=120)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values_strategy)
def test_attach_ranks_equals_definition(spark, tiny_buckets, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    out = ranking.attach_ranks(df, "v", rank="r", dense_rank="d").collect()
    got = {r["id"]: (r["r"], r["d"]) for r in out}
    want_r, want_d = competition_rank(values), dense(values)
    assert got == {i: (want_r[i], want_d[i]) for i in range(len(values))}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(freqs=st.lists(st.integers(1, 4), min_size=2, max_size=150))
def test_position_bins_equal_sorted_order(spark, tiny_buckets, freqs):
    rows = [(f, 10_000_019 * (500 - 7 * i)) for i, f in enumerate(freqs)]
    df = spark.createDataFrame(rows, "f long, id long")
    got = {(r["f"], r["id"]): r["b"] for r in df.withColumn("b", *binning.quantile_bins(df, [], order=("f", "id"))).collect()}
    n = len(rows)
    assert got == {key: max(1, (5 * before + n - 2) // (n - 1)) for before, key in enumerate(sorted(rows))}


def test_order_statistics_equal_sorted_values(spark):
    rnd = random.Random(8)
    wide = [rnd.choice([rnd.randint(-50, 50), rnd.randint(0, 10**14), 7]) for _ in range(500)]
    df = spark.createDataFrame([(v, None if k % 3 else v % 10) for k, v in enumerate(wide)], "wide long, few long")
    few = sorted(v % 10 for v in wide[::3])
    found = selection.order_statistics(df, {"wide": {0, 1, 250, 499}, "few": {0, 90, 400}}, {"wide": (-50, 10**14), "few": (0, 9)})
    assert found["wide"] == {p: (v, sorted(wide).index(v)) for p in (0, 1, 250, 499) for v in [sorted(wide)[p]]}
    assert found["few"] == {p: (few[p], few.index(few[p])) for p in (0, 90)}  # only 167 values, so none at 400


def test_neighbours_with_one_group_over_many_buckets(spark):
    rnd = random.Random(3)
    rows = []
    for order_id in range(400):
        group = 1 if order_id % 10 else rnd.randint(2, 9)  # group 1 holds nine in ten rows
        day = rnd.randint(0, 60) if order_id % 17 else None
        rows.append((group, order_id, day, order_id * 10))
    df = spark.createDataFrame(rows, "g long, o long, day int, amt long")
    got = {r["o"]: (r["prev_amt"], r["next_amt"], r["prev_day"]) for r in
           neighbours(df, "g", ["day", "o"], ["amt", "day"], ranges=7).collect()}

    def sort_key(r):
        return (r[2] is not None, r[2] if r[2] is not None else 0, r[1])

    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == g], key=sort_key)
        for i, r in enumerate(seq):
            prev = seq[i - 1] if i else None
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            want[r[1]] = (prev[3] if prev else None, nxt[3] if nxt else None, prev[2] if prev else None)
    assert got == want


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(5)
    big = spark.createDataFrame(
        [(i, 1 if i % 3 else rnd.choice([2, 3, 4, None, 99])) for i in range(600)], "id long, k long"
    )
    dim = spark.createDataFrame([(k, f"name{k}") for k in [1, 2, 3, 4]], "k long, name string")
    hot = spark.createDataFrame([(1, 6)], "k long, parts int")
    for how in ["inner", "left", "left_anti", "left_semi"]:
        salted = joins.salted_join(big, dim, "k", how=how, hot=hot)
        plain = big.join(dim, "k", how)
        assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=repr) == sorted(
            map(tuple, plain.collect()), key=repr
        ), how


def test_value_bins_with_heavy_ties_equal_the_rank_formula(spark):
    rnd = random.Random(11)
    values = [rnd.choice([1, 2, 3, 4, 5, 8, 8, 9, 13, 21]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, x long")
    got = {r["id"]: r["b"] for r in df.withColumn("b", *binning.quantile_bins(df, ["x"])).collect()}
    assert got == {i: max(1, (5 * sum(v < x for v in values) + 298) // 299) for i, x in enumerate(values)}


def test_sales_lines_get_more_tasks_as_the_table_grows(spark):
    star = seed_star(spark)
    star.memo["sales_count"] = 100 * ROWS_PER_TASK
    assert sales_lines(star).rdd.getNumPartitions() == 100


def test_joins_and_ranges_get_as_many_tasks_as_asked_for(spark, no_broadcast):
    sales = spark.range(3000).selectExpr("id % 7 as customer_id", "id as order_id")
    joined = joins.salted_join(sales, spark.range(6).toDF("customer_id"), "customer_id", tasks=90)
    assert joined.rdd.getNumPartitions() == 90
    assert joined.count() == sum(i % 7 < 6 for i in range(3000))
    ranged = ranking.in_ranges(sales, F.col("order_id"), tasks=90)
    assert ranged.select("_range").distinct().count() > 60


@pytest.mark.parametrize("report", [rankings.order_sequence, rankings.customer_rankings, history.customer_timeline])
def test_reports_on_orders_are_the_same_over_more_tasks(spark, report):
    few, many = seed_star(spark), seed_star(spark)
    many.memo["sales_count"] = 40 * ROWS_PER_TASK
    assert sorted(map(str, report(many).collect())) == sorted(map(str, report(few).collect()))
