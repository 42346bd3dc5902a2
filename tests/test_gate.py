"""The distributed lateness gate against a brute-force definition on random arrivals."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shipwatch.operators import faults
from shipwatch.operators.gate import with_gate
from shipwatch.tables import read_table

from .oracle import spark_rows

T0 = dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc)


def brute_force(rows, delay):
    """For each row: M = greatest gate time among rows arriving strictly earlier (null arrival last)."""
    far = dt.datetime.max.replace(tzinfo=dt.timezone.utc)
    out = []
    for rid, p, t in rows:
        arr = p or far
        earlier = [t2 for _, p2, t2 in rows if (p2 or far) < arr and t2 is not None]
        m = max(earlier) if earlier else None
        wm = m - dt.timedelta(seconds=delay) if m is not None else None
        accepted = t is not None and (wm is None or t >= wm)
        out.append((rid, wm, accepted))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_gate_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        # Made-up arrivals for the test: many ties, minute-bucket edges, nulls and late times.
        p = None if rng.random() < 0.05 else T0 + dt.timedelta(seconds=rng.choice([0, 59, 60, 61, 119, 120, 3599,
                                                                                  3600, rng.randint(0, 7200)]))
        t = None if rng.random() < 0.05 else (p or T0) - dt.timedelta(seconds=rng.randint(-600, 1200))
        rows.append((f"r{i}", p, t))
    df = spark.createDataFrame(rows, "id string, p timestamp, t timestamp")
    for delay in (0, 300):
        got = spark_rows(with_gate(df, "t", "p", delay).select("id", "watermark", "accepted"))
        assert got == spark_rows(spark.createDataFrame(brute_force(rows, delay),
                                                       "id string, wm timestamp, ok boolean"))


def test_gate_with_prior_state(spark):
    rows = [("a", T0, T0), ("b", T0 + dt.timedelta(seconds=1), T0 - dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "id string, p timestamp, t timestamp")
    prior = int((T0 + dt.timedelta(hours=2)).timestamp()) * 1_000_000
    got = {r["id"]: r["accepted"] for r in with_gate(df, "t", "p", 300, prior).collect()}
    assert got == {"a": False, "b": False}


def test_fault_transforms_do_not_depend_on_partitioning(spark, small):
    orders = read_table(spark, small, "order_placed")
    one = faults.apply_profile(orders, "order_placed", faults.STANDARD)
    other = faults.apply_profile(orders.repartition(5, "city"), "order_placed", faults.STANDARD)
    assert spark_rows(one) == spark_rows(other)
    assert spark_rows(faults.apply_profile(orders, "order_placed", faults.PRESETS["off"])) == spark_rows(orders)


def test_late_fault_rate_and_bounds(spark, medium):
    orders = read_table(spark, medium, "order_placed").withColumn("_orig", F.col("event_time"))
    late = faults.inject_late(orders, 42, 0.10, 300)
    moved = late.where(F.col("event_time") != F.col("_orig"))
    n, total = moved.count(), orders.count()
    assert 0.05 * total <= n <= 0.15 * total
    shift = moved.select((F.unix_micros("_orig") - F.unix_micros("event_time")).alias("d"))
    lo, hi = shift.agg(F.min("d"), F.max("d")).first()
    assert 1_000_000 <= lo and hi <= 300_000_000
    assert moved.where(F.col("fault_type") != "late_arrival").count() == 0


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_reconcile_matches_python_diff(spark, seed):
    from shipwatch.operators import reconcile
    rng = random.Random(seed)
    sellers, cats = ["s1", "s2", None], ["c1", None]

    def side(n):
        keys = {(T0 + dt.timedelta(minutes=5 * rng.randint(0, 3)), rng.choice(sellers), rng.choice(cats),
                 rng.choice(["SP", None])) for _ in range(n)}
        return {k: rng.randint(0, 3) for k in keys}

    stream, batch, prior = side(12), side(12), side(5)
    schema = "window_start timestamp, seller_id string, product_category string, state_code string, " \
             "within_sla_count long"
    def to_df(d):
        return spark.createDataFrame([(*k, v) for k, v in d.items()], schema)
    got = {(r["window_start"].replace(tzinfo=dt.timezone.utc), r["seller_id"], r["product_category"],
            r["state_code"]): (r["streaming_value"], r["batch_value"], r["status"])
           for r in reconcile.reconcile(to_df(stream), to_df(batch), prior=to_df(prior).drop(
               "within_sla_count")).collect()}
    want = {}
    for k in set(stream) | set(batch):
        s, b = stream.get(k, 0), batch.get(k, 0)
        status = "diverged" if s != b else ("converged" if k in prior else "within_tolerance")
        want[k] = (s, b, status)
    assert got == want


def test_left_out_orders_still_move_the_watermark(spark):
    from shipwatch.operators.chained import chained_reconciliation
    hour = dt.timedelta(hours=1)
    # Made up for the test: a faulty order an hour ahead makes the next order too late for the live view.
    orders = spark.createDataFrame(
        [("o1", T0 + hour, T0 + hour, "null_field", True), ("o2", T0, T0 + 2 * hour, None, False)],
        "order_id string, event_time timestamp, produced_at timestamp, fault_type string, is_injected_fault boolean",
    ).withColumns({"seller_id": F.lit("s"), "product_category": F.lit("c"), "state_code": F.lit("SP"),
                   "sla_deadline_at": F.lit(T0 + 90 * hour)})
    scans = spark.createDataFrame([("o2", T0 + 3 * hour, T0 + 3 * hour, "delivered", True)],
                                  "order_id string, scanned_at timestamp, produced_at timestamp, status string, is_final boolean")
    found = chained_reconciliation(orders, scans).collect()
    assert [(r["streaming_value"], r["batch_value"], r["status"]) for r in found] == [(0, 1, "diverged")]


def test_daily_checks_are_written_out_last(spark, small):
    """Sorting or grouping a row for every key and day would take memory that grows with the log's days."""
    from shipwatch.operators.chained import chained_reconciliation
    from shipwatch.tables import read_table
    checks = chained_reconciliation(*(read_table(spark, small, t) for t in ("order_placed", "delivery_update")))
    plan = checks._jdf.queryExecution().optimizedPlan().toString()
    written_out = plan.index("Generate explode")
    assert all(step not in plan[:written_out] for step in ("Aggregate", "Window", "Sort", "Join"))
