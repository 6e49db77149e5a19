"""Itemsets, rules and cross-sell against brute force; approximate queries within their
stated error bounds. Baskets and exact values come from DuckDB over the same tables."""

import itertools
import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from compare import data_root, duck_rows, sql_text

from retailiq import jobs

AS_OF = "2025-01-01"
SUPPORT = 0.005


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def duck_baskets(folder, sql_name="baskets"):
    _, rows = duck_rows(folder, sql_text(sql_name))
    return [list(r[1]) for r in rows]


def brute_itemsets(baskets, support):
    counts = Counter()
    for items in baskets:
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(sorted(items), k))
    need = math.ceil(Fraction(str(support)) * len(baskets))
    return {s: c for s, c in counts.items() if c >= need}


def brute_rules(sets, n, min_lift=1.0):
    lift = Fraction(str(min_lift))
    rules = {}
    for s, f_s in sets.items():
        if len(s) < 2:
            continue
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                c = tuple(x for x in s if x not in a)
                if f_s * n * lift.denominator >= lift.numerator * sets[a] * sets[c]:
                    rules[(a, c)] = (f_s / sets[a], (f_s / sets[a]) / (sets[c] / n))
    return rules


def test_itemsets_and_rules_equal_brute_force(spark, folder):
    baskets = duck_baskets(folder)
    sets = brute_itemsets(baskets, SUPPORT)
    got = {tuple(r["itemsets"]): r["freq"] for r in jobs.frequent_itemsets(spark, folder, SUPPORT).collect()}
    assert got == sets
    want = brute_rules(sets, len(baskets))
    rules = jobs.association_rules(spark, folder, SUPPORT, 1.0).collect()
    got_rules = {(tuple(r["antecedents"]), tuple(r["consequents"])): (r["confidence"], r["lift"]) for r in rules}
    assert set(got_rules) == set(want)
    for key, (conf, lift) in want.items():
        assert got_rules[key][0] == pytest.approx(conf) and got_rules[key][1] == pytest.approx(lift)


def test_category_rules_equal_brute_force(spark, folder):
    _, rows = duck_rows(folder, sql_text("baskets").replace(
        "SELECT order_id, list_sort(list(DISTINCT product_name)) AS items FROM clean GROUP BY order_id",
        "SELECT c.order_id, list_sort(list(DISTINCT k.category_name) FILTER (WHERE k.category_name IS NOT NULL)) AS items "
        "FROM clean c LEFT JOIN dim_category k ON k.category_id = c.category_id GROUP BY c.order_id",
    ))
    baskets = [list(r[1]) for r in rows]
    want = brute_rules(brute_itemsets(baskets, SUPPORT), len(baskets))
    got = {(tuple(r["antecedents"]), tuple(r["consequents"]))
           for r in jobs.category_association_rules(spark, folder, SUPPORT, 1.0).collect()}
    assert got == set(want)


def test_cross_sell_equals_brute_force(spark, folder):
    baskets = duck_baskets(folder)
    want_rules = brute_rules(brute_itemsets(baskets, SUPPORT), len(baskets))
    _, clean = duck_rows(folder, sql_text("clean_sales"))
    bought = defaultdict(set)
    for r in clean:
        bought[r[1]].add(r[8])
    want = {}
    for cust, items in bought.items():
        for (a, c), (conf, lift) in want_rules.items():
            if set(a) <= items:
                for item in c:
                    if item not in items:
                        n, bc, bl = want.get((cust, item), (0, 0.0, 0.0))
                        want[(cust, item)] = (n + 1, max(bc, float(conf)), max(bl, float(lift)))
    got = {(r["customer_id"], r["item"]): (r["rules"], r["best_confidence"], r["best_lift"])
           for r in jobs.cross_sell_candidates(spark, folder, SUPPORT, 1.0).collect()}
    assert set(got) == set(want)
    for key, (n, conf, lift) in want.items():
        assert got[key][0] == n and got[key][1] == pytest.approx(conf) and got[key][2] == pytest.approx(lift)


def test_basket_matrix_matches_baskets(spark, folder):
    matrix = jobs.basket_matrix(spark, folder)
    items = [c for c in matrix.columns if c != "order_id"]
    assert items == sorted(items)
    baskets = {r["order_id"]: set(r["items"]) for r in jobs.baskets_by_order(spark, folder).collect()}
    for row in matrix.collect():
        assert {c for c in items if row[c]} == baskets[row["order_id"]]


def test_export_rules_round_trip(spark, folder, tmp_path):
    rules = {(", ".join(r["antecedents"]), ", ".join(r["consequents"])): r["lift"]
             for r in jobs.association_rules(spark, folder, SUPPORT, 1.0).collect()}
    back = jobs.export_rules_csv(spark, folder, SUPPORT, 1.0, output_dir=str(tmp_path / "rules"))
    got = {(r["antecedents"], r["consequents"]): r["lift"] for r in back.collect()}
    assert got == rules
    empty = jobs.export_rules_csv(spark, folder, 0.9, 1.0, output_dir=str(tmp_path / "none"))
    assert empty.count() == 0
    lines = [ln for p in (tmp_path / "none").glob("part-*.csv") for ln in p.read_text().splitlines()]
    assert lines and lines[0].startswith("antecedents,consequents,antecedent_support")


def test_approx_rfm_scores_within_bounds(spark, folder):
    exact = {r["customer_id"]: (r["R"], r["F"], r["M"]) for r in jobs.rfm_scores(spark, folder, AS_OF).collect()}
    approx = jobs.approx_rfm_scores(spark, folder, AS_OF).collect()
    assert {r["customer_id"] for r in approx} == set(exact)
    differ = 0
    for r in approx:
        e = exact[r["customer_id"]]
        d = [abs(a - b) for a, b in zip((r["R"], r["F"], r["M"]), e)]
        assert max(d) <= 1
        differ += any(d)
        assert r["RFM_Score"] == f"{r['R']}{r['F']}{r['M']}" and r["RFM_Total"] == r["R"] + r["F"] + r["M"]
    assert differ <= 0.01 * len(exact)


def test_approx_cohort_counts_within_five_percent(spark, folder):
    exact = {(r["cohort_month"], r["months_since_join"]): r["num_customers"]
             for r in jobs.cohort_counts(spark, folder).collect()}
    approx = {(r["cohort_month"], r["months_since_join"]): r["num_customers"]
              for r in jobs.approx_cohort_counts(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_cohort_months_added_one_after_another(spark, folder, scratch_dir):
    exact = {(r["cohort_month"], r["months_since_join"]): r["num_customers"] for r in jobs.cohort_counts(spark, folder).collect()}
    runs = [("1900-01-01", "2023-12-01"), ("2024-01-01", "2024-06-01"), ("2024-07-01", "2024-12-01"), ("2024-07-01", "2024-12-01")]
    for first, last in runs:
        found = {(r["cohort_month"], r["months_since_join"]): r["num_customers"] for r in jobs.cohort_counts_update(spark, folder, first, last, scratch_dir).collect()}
    exact = {cell: n for cell, n in exact.items() if cell[0].year * 12 + cell[0].month + cell[1] <= 2024 * 12 + 12}
    assert set(found) == set(exact)
    assert all(abs(found[cell] - n) <= 0.05 * n for cell, n in exact.items())


def test_approx_percentiles_within_rank_bound(spark, folder):
    _, rows = duck_rows(folder, sql_text("clean_sales").replace(
        "SELECT * FROM enriched", "SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, order_id, "
        "sum(total_amount) AS v FROM enriched").rstrip() + " GROUP BY 1, 2")
    by_month = defaultdict(list)
    for m, _, v in rows:
        by_month[m].append(v)
    for r in jobs.approx_order_value_percentiles(spark, folder).collect():
        values = sorted(by_month[r["month"]])
        n = len(values)
        assert r["orders"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_approx_top_products_within_bounds(spark, folder):
    _, rows = duck_rows(folder, "SELECT product_id, count(*) FROM (SELECT DISTINCT order_id, customer_id, "
                        "product_id, store_id, order_date, quantity, total_amount FROM fact_sales) "
                        "WHERE product_id IS NOT NULL GROUP BY product_id")
    counts = dict(rows)
    total = sum(counts.values())
    got = {r["product_id"]: r["lines"] for r in jobs.approx_top_products(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * total:
            assert pid in got
        if c < 0.005 * total:
            assert pid not in got
    for pid, lines in got.items():
        assert abs(lines - counts[pid]) <= 0.01 * counts[pid]
