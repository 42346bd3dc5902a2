"""Nightly folding of late events: counts against reference SQL, tables against the views over the whole log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipwatch.operators import views
from shipwatch.operators.settled import keyed_late_shipments
from shipwatch.plans.backfill import BACKFILL_RUN_SQL, nightly_late_backfill
from shipwatch.plans.sinks import SINKS, SinkStore, sink_rows
from shipwatch.schemas import SLA_SINK_COLUMNS, TOPIC_SCHEMAS
from shipwatch.tables import read_event_tables

from .oracle import duck, normalize


@pytest.mark.parametrize("name", ["small", "odd"])
def test_nights_match_sql_and_end_complete(spark, request, tmp_path, name):
    folder, root = request.getfixturevalue(name), f"{tmp_path}/tables"
    rows = nightly_late_backfill(spark, folder, root).collect()
    con, wanted = duck(folder), []
    first, last = con.execute(f"""SELECT min(p), max(p) FROM ({' UNION ALL '.join(
        f'SELECT produced_at AS p FROM {t}' for t in ('order_placed', 'shipment_created', 'delivery_update', 'seller_activity'))})""").fetchone()
    before = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    run = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    while before < last:
        wanted += con.execute(BACKFILL_RUN_SQL, {"run": run, "before": before}).fetchall()
        before, run = run, run + dt.timedelta(days=1)
    assert any(r.late_rows for r in rows)
    found = normalize([(r.run_at.astimezone(dt.timezone.utc), *tuple(r)[1:]) for r in rows])
    assert found == normalize(wanted)

    t = read_event_tables(spark, folder)
    whole = {"fulfillment_sla": sink_rows(views.fulfillment_sla(t["order_placed"], t["delivery_update"])).select(*SLA_SINK_COLUMNS),
             "seller_health": views.seller_health(t["seller_activity"]),
             "late_shipment_alert": keyed_late_shipments(views.late_shipment_alerts(t["order_placed"], t["shipment_created"])),
             "delivery_zone_status": views.delivery_zone_status(t["delivery_update"])}
    store = SinkStore(spark, root)
    for table, view in whole.items():
        assert tuple(store.table(table).sync(view, SINKS[table].compared)) == (0, 0, 0)

    stored = {n: store.table(n).history().agg(F.count("*")).first()[0] for n in whole}
    assert normalize(nightly_late_backfill(spark, folder, root).collect()) == normalize(rows)  # repeated runs write nothing
    assert {n: store.table(n).history().agg(F.count("*")).first()[0] for n in whole} == stored


def test_nights_that_are_due_together_are_stored_in_one_write(spark, tmp_path):
    """Scans made up for this test: one order, delivered twice over 12 days, the second time too late for the live view."""
    at = lambda day, hour=0: dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    rows = {
        "order_placed": [{"event_id": "o", "order_id": "a", "seller_id": "s", "event_time": at(0, 1), "produced_at": at(0, 1), "sla_deadline_at": at(5)}],
        "delivery_update": [
            {"event_id": "1", "order_id": "a", "status": "delivered", "is_final": True, "scanned_at": at(3), "produced_at": at(3, 1)},
            {"event_id": "2", "order_id": "b", "status": "in_transit", "is_final": False, "scanned_at": at(9), "produced_at": at(9, 1)},
            {"event_id": "3", "order_id": "a", "status": "delivered", "is_final": True, "scanned_at": at(8), "produced_at": at(11, 1)}],
    }
    for topic, schema in TOPIC_SCHEMAS.items():
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows.get(topic, [])], schema).write.parquet(
            f"{tmp_path}/in/{topic}.parquet")
    found = nightly_late_backfill(spark, f"{tmp_path}/in", f"{tmp_path}/out").where("sink_name = 'fulfillment_sla'").collect()
    assert len(found) == 12
    assert [tuple(r)[2:] for r in found if r.late_rows] == [(1, 0, 1, 0)]
    table = SinkStore(spark, f"{tmp_path}/out").table("fulfillment_sla")
    history = table.history().orderBy("inserted_at").collect()
    assert [(r.orders_placed_count, r.within_sla_count, r.breached_sla_count) for r in history] == [(1, 0, 0), (1, 1, 0), (2, 1, 1)]
    assert len({r.write_id for r in history}) == 1
