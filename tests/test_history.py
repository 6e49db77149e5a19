"""Monthly profiles against the profiles of single dates, and duplicate customers against plain Python."""

import os
import re
import unicodedata
from collections import defaultdict

import pytest
from compare import duck_rows, scale_folder, sql_text
from seed import seed_star

from retailiq import jobs
from retailiq.plans import history, people
from retailiq.plans.dashboard import profiles_before
from retailiq.sources.star import read_star


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_profiles_equal_the_profiles_of_each_date(spark, scratch_dir, scale):
    folder = scale_folder(scale)
    found = jobs.segment_history(spark, folder, "2021-01-01", "2025-01-01", scratch_dir).collect()
    totals = defaultdict(int)
    for r in found:
        totals[str(r["as_of"])] += r["customers"]
    months = sorted(totals)
    assert len(months) >= 47 and months[-1] == "2025-01-01"
    assert [totals[m] for m in months] == sorted(totals.values())
    written = spark.read.parquet(scratch_dir)
    for month in (months[0], "2021-05-01", "2023-02-01", "2025-01-01"):
        want = profiles_before(read_star(spark, folder), month)
        own = written.where(f"as_of = date'{month}'").select(want.columns)
        assert sorted(map(tuple, own.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr), month


def test_a_later_run_replaces_its_months_only(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    all_months = jobs.segment_history(spark, folder, "2023-01-01", "2023-06-01", scratch_dir).collect()
    again = jobs.segment_history(spark, folder, "2023-03-01", "2023-04-01", scratch_dir).collect()
    assert sorted(again) == sorted(r for r in all_months if str(r["as_of"]) in ("2023-03-01", "2023-04-01"))
    empty = jobs.segment_history(spark, folder, "1990-01-01", "1990-02-01", scratch_dir)
    assert empty.count() == 0
    assert {f for f in os.listdir(scratch_dir) if f.startswith("as_of=2023")} == {f"as_of=2023-0{k}-01" for k in range(1, 7)}


def test_months_without_a_purchase_take_no_room(spark):
    months = history.monthly_customers(seed_star(spark), "2024-02-01", "2034-01-01")
    assert months.count() <= 10  # ten orders, however many months follow
    assert history.at_each_month(months).where("as_of = '2034-01-01'").count() == 7


def plain(text):
    kept = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c) != "Mn")
    return re.sub(r"\s+", " ", kept.lower()).strip()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duplicate_customers_equal_plain_python(spark, scale):
    folder = scale_folder(scale)
    star = read_star(spark, folder)
    _, rows = duck_rows(folder, "SELECT customer_id, customer_name, city, state, signup_date FROM dim_customers ORDER BY 1")
    # Second registrations made up for the test: other accents, case and white space, and some with another city.
    changes = [lambda t: f" {t.upper()}\t", lambda t: "".join(c + "\u0301" * (c in "aeiou") for c in t), lambda t: t.replace(" ", " \n ")]
    complete = [r for r in rows if all(map(plain, r[1:4]))]
    for k, row in enumerate(complete[:60]):
        for j in range(1 + k % 3):
            text = [changes[(k + j + i) % 3](t) for i, t in enumerate(row[1:4])]
            rows.append((5_000_000 + 10 * k + j, text[0], text[1] if k % 5 else "Elsewhere", text[2], None))
    rows += [(6_000_000, "\u0301", "x", "y", None), (6_000_001, "", "x", "y", None)]
    star.customers = spark.createDataFrame(rows, star.customers.schema)
    groups = defaultdict(list)
    for row in rows:
        key = tuple(map(plain, row[1:4]))
        if all(key):
            groups[key].append(row)
    _, bought = duck_rows(folder, sql_text("customer_single_view"))
    orders = {r[0]: (r[5], r[6]) for r in bought}
    want = {r[0]: (min(x[0] for x in g), r[0], len(g), *r[1:], *orders.get(r[0], (0, None))) for g in groups.values() if len(g) > 1 for r in g}
    assert len(want) > 100
    assert {r["customer_id"]: tuple(r) for r in people.duplicate_customers(star).collect()} == want


def test_accents_case_and_white_space_tell_no_one_apart():
    assert people.plain_text("  JOSÉ\t\n Núñez ") == people.plain_text("josé nuñez") == "jose nunez"
    assert people.plain_text(" ́ ") == ""
