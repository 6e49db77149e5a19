"""Streaming loads and the incremental upsert: results equal the batch definitions and
do not depend on micro-batch sizes, replays or stops and restarts.

The delivered rows are made up for the tests: repeated deliveries across and
within files, NULL keys and amounts, late and very late arrivals.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from retailiq.sources.star import SALES_SCHEMA
from retailiq.streaming import incremental
from retailiq.streaming import sales as streams

D = dt.date.fromisoformat
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def delivered_rows():
    rows = []
    for i in range(60):
        order_date = D("2024-01-01") + dt.timedelta(days=i % 20)
        line = (1000 + i // 2, None if i % 13 == 0 else 1 + i % 4, 10 + i % 3, None if i % 11 == 0 else 1 + i % 2,
                None if i % 17 == 0 else order_date, 1 + i % 3, None if i % 19 == 0 else Decimal(f"{10 + i}.50"))
        loaded = dt.datetime.combine(order_date or D("2024-01-01"), dt.time(6)) + dt.timedelta(days=1 + (i % 5) * 3)
        rows.append(line + (loaded,))
        if i % 6 == 0:  # delivered again later, equal in all columns but loaded_at
            rows.append(line + (loaded + dt.timedelta(days=200),))
        if i % 9 == 0:  # an identical twin
            rows.append(line + (loaded,))
    return sorted(rows, key=lambda r: r[-1])


def write_files(spark, rows, folder, parts):
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // parts)
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{k:03d}"))


def expected_lines(rows):
    first = {}
    for r in rows:
        key = r[:7]
        first[key] = min(first.get(key, r[7]), r[7])
    return first


def stream_source(base):
    return os.path.join(base, "part*")


@pytest.mark.parametrize("parts,per_trigger", [(1, None), (5, 1), (5, 2)])
def test_ingest_keeps_each_line_once_with_earliest_arrival(spark, scratch_dir, parts, per_trigger):
    rows = delivered_rows()
    src = os.path.join(scratch_dir, "src")
    write_files(spark, rows, src, parts)
    out = os.path.join(scratch_dir, "target")
    stream = streams.sales_stream(spark, stream_source(src), per_trigger)
    streams.ingest_sales_stream(stream, out, os.path.join(scratch_dir, "ck"))
    got = {tuple(r[:7]): r[7] for r in streams.read_ingested(spark, out).collect()}
    assert got == expected_lines(rows)
    assert streams.read_ingested(spark, out).count() == len(got)


def test_ingest_restart_and_replay(spark, scratch_dir):
    rows = delivered_rows()
    src = os.path.join(scratch_dir, "src")
    out, ck = os.path.join(scratch_dir, "target"), os.path.join(scratch_dir, "ck")
    half = len(rows) // 2
    write_files(spark, rows[:half], os.path.join(src, "a"), 2)
    streams.ingest_sales_stream(streams.sales_stream(spark, os.path.join(src, "*", "part*"), 1), out, ck)
    # New files arrive; the restarted query continues from its checkpoint.
    write_files(spark, rows[half:], os.path.join(src, "b"), 3)
    streams.ingest_sales_stream(streams.sales_stream(spark, os.path.join(src, "*", "part*"), 1), out, ck)
    got = {tuple(r[:7]): r[7] for r in streams.read_ingested(spark, out).collect()}
    assert got == expected_lines(rows)
    # Replaying a batch (as after a failure before its commit) rewrites the same rows.
    batch = spark.createDataFrame(rows[half:], SALES_SCHEMA)
    before = sorted(map(tuple, streams.read_ingested(spark, out).collect()), key=repr)
    last = max(r["batch_id"] for r in spark.read.parquet(out).select("batch_id").distinct().collect())
    from retailiq.streaming.ledger import write_batch

    replay = streams._new_lines(batch, out, last)
    write_batch(replay, out, last)
    after = sorted(map(tuple, streams.read_ingested(spark, out).collect()), key=repr)
    assert before == after


def test_daily_store_revenue_and_late_rows(spark, scratch_dir):
    rows = delivered_rows()
    src = os.path.join(scratch_dir, "src")
    write_files(spark, rows, src, 4)
    out = os.path.join(scratch_dir, "daily")
    streams.stream_daily_store_revenue(streams.sales_stream(spark, stream_source(src), 1), out,
                                       os.path.join(scratch_dir, "ck"))
    want, late = {}, 0
    for line, loaded in expected_lines(rows).items():
        order_date = line[4]
        limit = dt.datetime.combine(order_date, dt.time()) + dt.timedelta(days=8) if order_date else None
        if limit is None or loaded >= limit:
            late += 1
            continue
        rev, n = want.get((line[3], order_date), (None, 0))
        amt = line[6]
        rev = amt if rev is None else (rev if amt is None else rev + amt)
        want[(line[3], order_date)] = (rev, n + 1)
    got = {(r["store_id"], r["order_date"]): (r["revenue"], r["lines"])
           for r in streams.read_daily_store_revenue(spark, out).collect()}
    assert got == want
    assert streams.read_late_rows(spark, out).count() == late


def test_customer_totals(spark, scratch_dir):
    rows = delivered_rows()
    src = os.path.join(scratch_dir, "src")
    write_files(spark, rows, src, 6)
    out = os.path.join(scratch_dir, "totals")
    streams.stream_customer_totals(streams.sales_stream(spark, stream_source(src), 2), out,
                                   os.path.join(scratch_dir, "ck"))
    want = {}
    for line in expected_lines(rows):
        orders, spend, last = want.get(line[1], (set(), None, None))
        orders = orders | {line[0]}
        if line[6] is not None:
            spend = line[6] if spend is None else spend + line[6]
        if line[4] is not None:
            last = line[4] if last is None else max(last, line[4])
        want[line[1]] = (orders, spend, last)
    got = {r["customer_id"]: (r["orders"], r["spend"], r["last_order_date"])
           for r in streams.read_customer_totals(spark, out).collect()}
    assert got == {k: (len(o), s, d) for k, (o, s, d) in want.items()}


def latest_per_key(rows):
    def rank(r):
        # loaded_at, then the other columns; NULL lowest.
        return tuple((v is not None, v if v is not None else 0) for v in (r[7], r[1], r[3], r[4], r[5], r[6]))

    best = {}
    for r in rows:
        key = (r[0], r[2])
        if key not in best or rank(r) > rank(best[key]):
            best[key] = r
    return best


@pytest.mark.parametrize("batch_days", [3, 30, 400])
def test_incremental_load_resumes_and_ignores_batch_size(spark, scratch_dir, batch_days):
    rows = delivered_rows()
    delivered = spark.createDataFrame(rows, SALES_SCHEMA)
    target = os.path.join(scratch_dir, "fact")
    # Stop after two batches, then resume until done.
    incremental.load_incrementally(delivered, target, batch_days, max_batches=2)
    while incremental.load_incrementally(delivered, target, batch_days, max_batches=3):
        pass
    got = {(r["order_id"], r["product_id"]): tuple(r) for r in incremental.read_merged(spark, target).collect()}
    assert got == latest_per_key(rows)
    # Merging everything again changes nothing.
    assert incremental.load_incrementally(delivered, target, batch_days) == 0
    again = {(r["order_id"], r["product_id"]): tuple(r) for r in incremental.read_merged(spark, target).collect()}
    assert again == got


def made_up_line(order, loaded, amount="5.00"):
    return (order, 1, 10, 1, D("2024-01-01"), 1, Decimal(amount), loaded)


def test_rows_delivered_into_a_merged_window_are_merged(spark, scratch_dir):
    target = os.path.join(scratch_dir, "fact")
    first = [made_up_line(k, T0 + dt.timedelta(days=20 * k)) for k in (0, 2, 4)]
    later = first + [made_up_line(k, T0 + dt.timedelta(days=20 * k)) for k in (1, 3)]
    for rows in (first, later):
        incremental.load_incrementally(spark.createDataFrame(rows, SALES_SCHEMA), target)
        assert sorted(r["order_id"] for r in spark.read.parquet(f"{target}/table").collect()) == sorted(r[0] for r in rows)


@pytest.mark.parametrize("stop_at", ["_stage", "_publish", "_note"])
def test_load_survives_a_stop_between_writes(spark, scratch_dir, monkeypatch, stop_at):
    target = os.path.join(scratch_dir, "fact")
    rows = delivered_rows()
    delivered = spark.createDataFrame(rows, SALES_SCHEMA)
    incremental.load_incrementally(delivered, target, 30, max_batches=1)

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(incremental, stop_at, stop)
        with pytest.raises(RuntimeError):
            incremental.load_incrementally(delivered, target, 30)
    incremental.load_incrementally(delivered, target, 30)
    assert {(r["order_id"], r["product_id"]): tuple(r) for r in incremental.read_merged(spark, target).collect()} == latest_per_key(rows)


def test_a_window_costs_its_own_rows_only(spark, scratch_dir, monkeypatch):
    published = []
    monkeypatch.setattr(incremental, "_publish", lambda *args, own=incremental._publish: (published.append(1), own(*args)))
    rows = delivered_rows()
    assert incremental.load_incrementally(spark.createDataFrame(rows, SALES_SCHEMA), scratch_dir, 30) > 3
    assert len(published) == 1  # the table is rewritten once, not for each window
    table = spark.read.parquet(f"{scratch_dir}/table").drop("part").collect()
    assert {(r["order_id"], r["product_id"]): tuple(r) for r in table} == latest_per_key(rows) and len(table) == len(latest_per_key(rows))


def test_rows_can_be_read_while_a_load_is_stopped(spark, scratch_dir, monkeypatch):
    rows = delivered_rows()
    with monkeypatch.context() as m:
        m.setattr(incremental, "_stage", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.load_incrementally(spark.createDataFrame(rows, SALES_SCHEMA), scratch_dir, 30)
    assert {(r["order_id"], r["product_id"]): tuple(r) for r in incremental.read_merged(spark, scratch_dir).collect()} == latest_per_key(rows)


def test_a_copy_800_days_late_counts_once(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "totals")
    write_files(spark, [made_up_line(1, T0), made_up_line(1, T0 + dt.timedelta(days=800))], src, 2)
    streams.stream_customer_totals(streams.sales_stream(spark, stream_source(src), 1), out, os.path.join(scratch_dir, "ck"))
    assert [(r["orders"], r["spend"]) for r in streams.read_customer_totals(spark, out).collect()] == [(1, Decimal("5.00"))]
