"""Write-side behaviour: audit retries, dedup choices, incremental sync bounds, ingest quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shipwatch.operators import dedup, reconcile
from shipwatch.plans import sinks
from shipwatch.session import new_work_dir
from shipwatch.sources.audit import AuditTrail
from shipwatch.sources.versioned import VersionedTable
from shipwatch.tables import read_event_tables, read_table

UTC = dt.timezone.utc


def test_audit_append_is_retry_safe_and_keeps_earlier_checks(spark):
    trail = AuditTrail(spark, new_work_dir(spark, "audit_test"))
    verdicts = spark.createDataFrame(
        [(dt.datetime(2024, 2, 5, tzinfo=UTC), "s", "diverged")], "window_start timestamp, seller_id string, status string")
    first = reconcile.with_check_time(verdicts, F.lit(dt.datetime(2024, 2, 6, tzinfo=UTC)))
    second = reconcile.with_check_time(verdicts, F.lit(dt.datetime(2024, 2, 7, tzinfo=UTC)))
    trail.append(first)
    trail.append(first)
    trail.append(second)
    rows = trail.read().groupBy("checked_at").count().collect()
    assert sorted(r["count"] for r in rows) == [1, 1]


def test_dedup_keeps_first_arrival_and_prefers_originals(spark):
    t0 = dt.datetime(2024, 2, 5, tzinfo=UTC)
    # Made-up event rows for the test: (event_id, produced_at, fault_type, marker).
    rows = [("e1", t0, "duplicate", "copy"), ("e1", t0, None, "original"), ("e1", t0 + dt.timedelta(seconds=5),
            None, "later"), ("e2", None, None, "no arrival"), ("e2", t0, "requeue", "requeued")]
    df = spark.createDataFrame(rows, "event_id string, produced_at timestamp, fault_type string, marker string")
    kept = {r["event_id"]: r["marker"] for r in dedup.dedup_events(df).collect()}
    assert kept == {"e1": "original", "e2": "requeued"}
    copies = {r["event_id"]: (r["copies"], r["first_produced_at"]) for r in dedup.event_copies(df, "t").collect()}
    assert copies["e1"][0] == 3 and copies["e2"][0] == 2


def test_new_windows_respects_cursor_and_grace(spark):
    base = dt.datetime(2024, 2, 12, tzinfo=UTC)
    ends = [base, base + dt.timedelta(minutes=5), base + dt.timedelta(days=7) - dt.timedelta(seconds=60),
            base + dt.timedelta(days=7) - dt.timedelta(seconds=30)]
    view = spark.createDataFrame(
        [(e - dt.timedelta(minutes=5), e, "s", "c", "SP", 1, 1, 1, 0, None) for e in ends],
        "window_start timestamp, window_end timestamp, seller_id string, product_category string, state_code string, "
        "orders_placed_count long, delivered_count long, within_sla_count long, breached_sla_count long, "
        "sla_compliance_pct double")
    got = sinks.new_windows(view, base, base + dt.timedelta(days=7), 60)
    kept = sorted(r["window_end"].replace(tzinfo=UTC) for r in got.collect())
    assert kept == [ends[1], ends[2]]
    assert got.first()["sla_compliance_pct"] == 0.0


def test_quarantine_holds_each_flagged_row_once(spark, small):
    from shipwatch.operators import quality
    from shipwatch.plans.quality import quarantine_rows
    scans = read_table(spark, small, "delivery_update")
    violations = quality.contract_violations(scans, "delivery_update")
    out = new_work_dir(spark, "quarantine_test")
    quarantine_rows(scans, "delivery_update", out)
    stored = spark.read.parquet(out)
    flagged = violations.select("event_id", "produced_at").distinct()
    assert stored.select("event_id", "produced_at").distinct().count() == flagged.count()
    assert stored.where(F.size("rules") == 0).count() == 0


def test_quarantine_leaves_out_a_sound_copy(spark, small):
    from shipwatch.plans.quality import quarantine_rows
    scans = read_table(spark, small, "delivery_update")
    # Made up for the test: the same event twice, once with an unknown status.
    sound = scans.where("status = 'in_transit' and not is_final and delivery_zone is not null").limit(1)
    out = new_work_dir(spark, "quarantine_test")
    quarantine_rows(sound.union(sound.withColumn("status", F.lit("lost"))), "delivery_update", out)
    assert [r["status"] for r in spark.read.parquet(out).collect()] == ["lost"]


def test_sync_writes_only_differences_and_withdraws(spark):
    # Made-up view rows for the test: (zone, hour, score, note).
    frame = lambda rows: spark.createDataFrame([(z, dt.datetime(2024, 2, 5, h, tzinfo=UTC), s, n) for z, h, s, n in rows],
                                               "zone string, window_end timestamp, score double, note string")
    table = VersionedTable(spark, new_work_dir(spark, "sync_test"), ["zone"], "window_end")
    first = [("a", 1, 1.0, "x"), (None, 1, None, "x"), ("c", 1, 0.3, "x")]
    second = [("a", 1, 2.0, "x"), (None, 1, None, "y"), ("d", 1, 1.0, "x")]
    assert table.sync(frame(first), ["score"]) == (3, 0, 0)
    assert table.sync(frame(first), ["score"]) == (0, 0, 0)
    assert table.sync(frame([(z, h, s and s + 1e-12, n) for z, h, s, n in first]), ["score"]) == (0, 0, 0)
    assert table.sync(frame(second), ["score"]) == (1, 1, 1)
    assert {(r["zone"], r["score"]) for r in table.read_latest().collect()} == {("a", 2.0), (None, None), ("d", 1.0)}
    assert table.history().count() == 6
    assert table.sync(frame(second), ["score", "note"]) == (0, 1, 0)
    assert table.sync(frame(first), ["score"]) == (1, 1, 1)
    assert table.sync(frame([]), ["score"]) == (0, 0, 3) and table.read_latest().count() == 0


def test_a_repeated_scheduled_run_writes_nothing(spark, small):
    store = sinks.SinkStore(spark, new_work_dir(spark, "schedule_test"))
    views = sinks.live_sink_views(read_event_tables(spark, small))
    assert store.position() is None
    store.sync(views)
    rows = store.table("late_shipment_alert").history().count()
    assert {tuple(r)[1:4] for r in sinks.SinkStore(spark, store.root).sync(views).collect()} == {(0, 0, 0)}
    assert store.table("late_shipment_alert").history().count() == rows and store.position() is not None
