"""Approximate reports within their error bounds, fingerprint laws, and golden SLA cases."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from shipwatch.operators import quality, recompute, reconcile, views
from shipwatch.plans import views as view_jobs
from shipwatch.schemas import DELIVERY_UPDATE, ORDER_PLACED
from shipwatch.tables import read_table


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["order_placed", "delivery_update"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def test_latency_quantiles_are_within_rank_error(spark, folder):
    exact = _duck(folder).execute("""
      WITH o AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                 ORDER BY produced_at, event_id) AS _rn FROM order_placed WHERE order_id IS NOT NULL) WHERE _rn = 1)
      SELECT d.delivery_zone, CAST(d.scanned_at AS DATE) AS day,
             list((epoch_us(d.scanned_at) - epoch_us(o.event_time)) / 3600000000.0) AS hs
      FROM delivery_update d JOIN o USING (order_id)
      WHERE d.is_final AND d.status = 'delivered' AND d.scanned_at IS NOT NULL AND o.event_time IS NOT NULL
      GROUP BY ALL""").fetchall()
    groups = {(z, d): sorted(h) for z, d, h in exact}
    got = view_jobs.delivery_latency_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["delivery_zone"], r["day"])]
        n = len(values)
        assert r["deliveries"] == n
        for q, v in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
            assert ranks, (q, v)
            assert any((q - 0.01) * n <= k <= (q + 0.01) * n + 1 for k in ranks), (q, v, ranks, n)


def test_distinct_customers_within_error(spark, folder):
    exact = dict(((s, d), (o, c)) for s, d, o, c in _duck(folder).execute("""
      SELECT seller_id, CAST(event_time AS DATE), count(DISTINCT order_id), count(DISTINCT customer_id)
      FROM order_placed WHERE seller_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL""").fetchall())
    got = view_jobs.distinct_customers_per_seller(spark, folder).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        orders, customers = exact[(r["seller_id"], r["day"])]
        assert r["orders"] == orders
        err = abs(r["customers_estimate"] - customers) / max(customers, 1)
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(got)


def test_fingerprint_laws(spark, small):
    orders = read_table(spark, small, "order_placed")

    def fp(df):
        return quality.table_fingerprint({"t": df}).first()["fingerprint"]

    base = fp(orders)
    assert fp(orders.repartition(7).orderBy(F.rand(3))) == base
    assert fp(orders.unionByName(orders.limit(1))) != base
    changed = orders.withColumn("city", F.when(F.col("event_id") == orders.first()["event_id"], F.lit("X"))
                                .otherwise(F.col("city")))
    assert fp(changed) != base
    assert fp(orders.exceptAll(orders.limit(1))) != base


W = dt.datetime(2024, 1, 8, 9, 0, tzinfo=dt.timezone.utc)


def _order(spark, rows):
    # Made-up orders for the test: (order_id, event_time, fault_type, is_injected_fault).
    data = [(f"e-{i}", "order_placed", "1.0", t, t, flag, ft, oid, "c", "s", "health_beauty", "boleto", 1,
             None, None, W + dt.timedelta(hours=96), "SP", "x") for i, (oid, t, ft, flag) in enumerate(rows)]
    return spark.createDataFrame(data, ORDER_PLACED)


def _scans(spark, rows):
    # Made-up carrier scans for the test: (order_id, status, is_final, scanned_at).
    data = [(f"d-{i}", "delivery_update", "1.0", t, t, t, False, None, f"u-{i}", "sh", oid, st, "SP", "013", 1, fin)
            for i, (oid, st, fin, t) in enumerate(rows)]
    return spark.createDataFrame(data, DELIVERY_UPDATE)


def _counts(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


CASES = [
    ("delivered at W+48h", [("o1", W, None, False)], [("o1", "delivered", True, W + dt.timedelta(hours=48))],
     [(1, 1, 0, 100.0)], [(1, 1, 0, 100.0)]),
    ("delivered at W+97h", [("o1", W, None, False)], [("o1", "delivered", True, W + dt.timedelta(hours=97))],
     [(1, 0, 1, 0.0)], [(1, 0, 1, 0.0)]),
    ("never delivered", [("o1", W, None, False)], [], [(1, 0, 0, None)], [(1, 0, 0, 0.0)]),
    ("exactly at the deadline", [("o1", W, None, False)],
     [("o1", "delivered", True, W + dt.timedelta(hours=96))], [(1, 1, 0, 100.0)], [(1, 1, 0, 100.0)]),
    ("injected null field dropped", [("o1", W, None, False), ("o2", W, "null_field", True)],
     [("o1", "delivered", True, W + dt.timedelta(hours=24)), ("o2", "delivered", True, W + dt.timedelta(hours=24))],
     [(1, 1, 0, 100.0)], [(1, 1, 0, 100.0)]),
    ("null_field tag with false flag kept", [("o1", W, "null_field", False)],
     [("o1", "delivered", True, W + dt.timedelta(hours=24))], [(1, 1, 0, 100.0)], [(1, 1, 0, 100.0)]),
    ("null_field tag with null flag dropped", [("o1", W, "null_field", None)], [], [], []),
    ("two delivered finals fan out", [("o1", W, None, False)],
     [("o1", "delivered", True, W + dt.timedelta(hours=24)), ("o1", "delivered", True, W + dt.timedelta(hours=36))],
     [(2, 2, 0, 100.0)], [(2, 2, 0, 100.0)]),
    ("returned is not delivered", [("o1", W, None, False)],
     [("o1", "returned", True, W + dt.timedelta(hours=24))], [(1, 0, 0, None)], [(1, 0, 0, 0.0)]),
]


@pytest.mark.parametrize("name,orders,scans,live,batch", CASES, ids=[c[0] for c in CASES])
def test_golden_sla_cases(spark, name, orders, scans, live, batch):
    o, d = _order(spark, orders), _scans(spark, scans)
    cols = ["orders_placed_count", "within_sla_count", "breached_sla_count", "sla_compliance_pct"]
    assert _counts(views.fulfillment_sla(o, d), cols) == live
    assert _counts(recompute.recompute_sla(o, d), cols) == batch


def test_orders_in_two_windows(spark):
    o = _order(spark, [("o1", W + dt.timedelta(seconds=30), None, False),
                       ("o2", W + dt.timedelta(minutes=6), None, False)])
    starts = sorted(r["window_start"] for r in views.fulfillment_sla(o, _scans(spark, [])).collect())
    assert [s.replace(tzinfo=dt.timezone.utc) for s in starts] == [W, W + dt.timedelta(minutes=5)]


def _sla(spark, rows):
    return spark.createDataFrame(
        [(W, "s", "c", "SP", v) for v in rows],
        "window_start timestamp, seller_id string, product_category string, state_code string, "
        "within_sla_count long")


@pytest.mark.parametrize("stream,batch,tol,prior,status,delta", [
    ([5], [5], 0, False, "within_tolerance", 0),
    ([5], [8], 0, False, "diverged", 3),
    ([], [4], 0, False, "diverged", 4),
    ([5], [6], 1, False, "within_tolerance", 1),
    ([5], [5], 0, True, "converged", 0),
    ([0], [], 0, False, "within_tolerance", 0),
])
def test_verdicts(spark, stream, batch, tol, prior, status, delta):
    prior_df = _sla(spark, [0]).select("window_start", "seller_id", "product_category", "state_code") if prior else None
    out = reconcile.reconcile(_sla(spark, stream), _sla(spark, batch), tolerance=tol, prior=prior_df).collect()
    assert [(r["status"], r["abs_delta"]) for r in out] == [(status, delta)]


def test_empty_check_passes(spark):
    empty = _sla(spark, [])
    row = reconcile.check_summary(reconcile.reconcile(empty, empty)).first()
    assert row["passed"] and row["max_abs_delta"] == 0 and row["windows_checked"] == 0


def test_failed_check_raises(spark):
    summary = reconcile.check_summary(reconcile.reconcile(_sla(spark, [5]), _sla(spark, [5 + 999])))
    with pytest.raises(reconcile.ReconciliationFailed):
        reconcile.raise_if_failed(summary)
