"""Live views: equal to the batch views over on-time rows, for any batch split, across restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from shipwatch.operators import reconcile, settled, views
from shipwatch.plans import reconciliation, streams
from shipwatch.schemas import ORDER_PLACED, SELLER_ACTIVITY, SELLER_HEALTH_KEY, SHIPMENT_CREATED
from shipwatch.session import new_work_dir
from shipwatch.sources.replay import replay
from shipwatch.sources.versioned import VersionedTable
from shipwatch.streaming.live import VIEW_COLUMNS, read_view, replay_views, run_views
from shipwatch.streaming.unshipped import replay_unshipped_alerts
from shipwatch.tables import read_event_tables, read_table

from .oracle import assert_same, spark_rows

DAY = 86400


def _settled(t):
    return {
        "fulfillment_sla": settled.settled_fulfillment_sla(t["order_placed"], t["delivery_update"]),
        "seller_health": settled.settled_seller_health(t["seller_activity"]),
        "seller_health_alerts": settled.settled_seller_alerts(t["seller_activity"]),
        "late_shipment_alert": settled.settled_late_shipments(t["order_placed"], t["shipment_created"]),
        "delivery_zone_status": settled.settled_delivery_zones(t["delivery_update"]),
    }


def test_all_live_views_equal_settled_views(spark, small):
    root = streams.run_all_views(spark, small, chunk_seconds=4 * DAY)
    want = _settled(read_event_tables(spark, small))
    report = reconciliation.reconcile_live_views(spark, small, root)
    assert_same(report, small, reconciliation.RECONCILE_LIVE_VIEWS_SQL)
    for name, expected in want.items():
        got = read_view(spark, root, name)
        got_rows = [] if got is None else spark_rows(got)
        assert got_rows == spark_rows(expected), name


def test_result_does_not_depend_on_batch_split(spark, small):
    one_day = spark_rows(streams.live_view(spark, small, "fulfillment_sla", chunk_seconds=DAY))
    one_week = spark_rows(streams.live_view(spark, small, "fulfillment_sla", chunk_seconds=7 * DAY))
    assert one_day == one_week


def test_stop_and_restart_resumes_without_loss(spark, small):
    t = {n: read_table(spark, small, n) for n in ("order_placed", "delivery_update")}
    root = new_work_dir(spark, "restart")
    drains = []

    def drain():
        drains.append(1)
        if len(drains) == 3:
            raise InterruptedError("stopped by the test")
        run_views(spark, f"{root}/input", root, ["fulfillment_sla"])

    with pytest.raises(InterruptedError):
        replay(t, f"{root}/input", drain, 4 * DAY)
    replay_views(spark, t, root, ["fulfillment_sla"], chunk_seconds=4 * DAY)
    replay_views(spark, t, root, ["fulfillment_sla"], chunk_seconds=4 * DAY)
    assert spark_rows(read_view(spark, root, "fulfillment_sla")) == spark_rows(
        settled.settled_fulfillment_sla(t["order_placed"], t["delivery_update"]))


def _ts(day, hour, minute=0):
    return dt.datetime(2024, 2, day, hour, minute, tzinfo=dt.timezone.utc)


def _activity(spark, rows):
    # Made-up seller activity for the test: (event_time, produced_at, score).
    data = [(str(uuid.uuid4()), "seller_activity", "1.0", p, e, False, None, str(uuid.uuid4()), "s-1",
             "review_replied", s, "health_beauty", "SP") for e, p, s in rows]
    return spark.createDataFrame(data, SELLER_ACTIVITY)


def test_alert_is_withdrawn_when_later_rows_lift_the_score(spark):
    first = [(_ts(5, 10, 5), _ts(5, 10, 5), 2.0), (_ts(5, 11, 10), _ts(5, 11, 10), 3.0),
             (_ts(5, 11, 30), _ts(5, 11, 30), 3.0)]
    later = [(_ts(5, 11, 29), _ts(6, 9, 0), 5.0)] * 3
    root = new_work_dir(spark, "alerts")
    replay_views(spark, {"seller_activity": _activity(spark, first)}, root, ["seller_health"])
    alerts = spark_rows(read_view(spark, root, "seller_health_alerts"))
    assert len(alerts) == 1
    replay_views(spark, {"seller_activity": _activity(spark, later)}, root, ["seller_health"])
    assert spark_rows(read_view(spark, root, "seller_health_alerts")) == []


def _orders(spark, rows):
    # Made-up orders for the test: (order_id, event_time, produced_at).
    data = [(str(uuid.uuid4()), "order_placed", "1.0", p, e, False, None, oid, "c-1", "s-1", "health_beauty",
             "boleto", 1, None, None, e, "SP", "Somewhere") for oid, e, p in rows]
    return spark.createDataFrame(data, ORDER_PLACED)


def _shipments(spark, rows):
    # Made-up shipments for the test: (order_id, pickup_at, event_time, produced_at).
    data = [(str(uuid.uuid4()), "shipment_created", "1.0", p, e, False, None, str(uuid.uuid4()), oid, "s-1",
             "JADLOG", None, pickup, 1) for oid, pickup, e, p in rows]
    return spark.createDataFrame(data, SHIPMENT_CREATED)


def test_late_shipment_alert_is_withdrawn_by_a_timely_shipment(spark):
    root = new_work_dir(spark, "late_ship")
    orders = _orders(spark, [("o-1", _ts(5, 10), _ts(5, 10)), ("o-2", _ts(5, 10, 30), _ts(5, 10, 30))])
    replay_views(spark, {"order_placed": orders, "shipment_created": _shipments(spark, [])}, root, ["late_shipment_alert"])
    assert len(spark_rows(read_view(spark, root, "late_shipment_alert"))) == 8
    timely = _shipments(spark, [("o-1", _ts(6, 9), _ts(5, 10, 40), _ts(6, 9))])
    replay_views(spark, {"order_placed": _orders(spark, []), "shipment_created": timely}, root, ["late_shipment_alert"])
    rows = read_view(spark, root, "late_shipment_alert")
    assert sorted(r["order_id"] for r in rows.collect()) == ["o-2"] * 4


def test_one_damaged_live_row_fails_the_run(spark):
    root = new_work_dir(spark, "damage")
    rows = _activity(spark, [(_ts(5, 10, 5), _ts(5, 10, 5), 4.0), (_ts(5, 12, 5), _ts(5, 12, 5), 4.5)])
    replay_views(spark, {"seller_activity": rows}, root, ["seller_health"])
    compare = lambda: reconcile.compare_rows(read_view(spark, root, "seller_health"), views.seller_health(rows), "window_start",
                                             VIEW_COLUMNS["seller_health"]).withColumn("view_name", F.lit("seller_health"))
    reconcile.require_agreement(compare())
    table = VersionedTable(spark, f"{root}/seller_health/views/seller_health", SELLER_HEALTH_KEY, "batch_id", "window_start")
    damaged = table.read_latest().where(F.hour("window_start") == 12).withColumns({"response_rate": F.lit(0.5), "batch_id": F.lit(99).cast("long")})
    table.write(damaged.drop("inserted_at"), write_id="damage")
    with pytest.raises(reconcile.ReconciliationFailed, match="1 windows"):
        reconcile.require_agreement(compare())


def test_windows_converge_after_the_switch_to_a_wider_limit(spark, small):
    path = new_work_dir(spark, "audit")
    found = reconciliation.watermark_switch_recovery(spark, small, audit_path=path)
    assert_same(found, small, reconciliation.WATERMARK_SWITCH_RECOVERY_SQL)
    assert spark.read.parquet(path).select("checked_at").distinct().count() == 2


@pytest.mark.parametrize("days", [7, 3])
def test_unshipped_alerts_match_sql_for_any_batch_split(spark, odd, days):
    assert_same(streams.stream_unshipped_alerts(spark, odd, days * DAY), odd, streams.STREAM_UNSHIPPED_ALERTS_SQL)


def test_time_alone_raises_an_alert_and_a_shipment_clears_it(spark):
    root = new_work_dir(spark, "unshipped")
    first = _orders(spark, [("o-1", _ts(5, 10), _ts(5, 10)), ("o-2", _ts(5, 10), _ts(5, 10))])
    shipped = _shipments(spark, [("o-2", None, _ts(5, 11), _ts(5, 11))])
    assert replay_unshipped_alerts(first, shipped, root, DAY).count() == 0
    other = _orders(spark, [("o-3", _ts(6, 9), _ts(6, 9))])
    assert [r["order_id"] for r in replay_unshipped_alerts(other, _shipments(spark, []), root, DAY).collect()] == ["o-1"]
    late = _shipments(spark, [("o-1", None, _ts(7, 8), _ts(7, 8))])
    alerts = {r["order_id"]: r["cleared_at"] for r in replay_unshipped_alerts(_orders(spark, []), late, root, DAY).collect()}
    assert alerts["o-1"] is not None and alerts["o-3"] is None and "o-2" not in alerts


def test_left_out_orders_still_let_time_pass(spark):
    # Made up for the test: the later order is an injected fault, which can raise no alert itself.
    faulty = F.col("order_id") == "o-2"
    orders = _orders(spark, [("o-1", _ts(5, 10), _ts(5, 10)), ("o-2", _ts(5, 14), _ts(5, 14))]).withColumns(
        {"fault_type": F.when(faulty, "null_field"), "is_injected_fault": faulty})
    alerts = replay_unshipped_alerts(orders, _shipments(spark, []), new_work_dir(spark, "unshipped"), DAY)
    assert [r["order_id"] for r in alerts.collect()] == ["o-1"]
