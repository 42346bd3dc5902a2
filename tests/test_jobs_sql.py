"""Every job that has reference SQL, against DuckDB, on three data sets."""

from __future__ import annotations

import pytest

from shipwatch.operators import backlog, gate, recompute, settled, views
from shipwatch.operators import reconcile
from shipwatch.plans import faults as fault_jobs
from shipwatch.plans import quality as quality_jobs
from shipwatch.plans import reconciliation as rec_jobs
from shipwatch.plans import sinks as sink_jobs
from shipwatch.plans import views as view_jobs

from .oracle import assert_same

CASES = [
    (view_jobs.fulfillment_sla, views.FULFILLMENT_SLA_SQL),
    (view_jobs.seller_health, views.SELLER_HEALTH_SQL),
    (view_jobs.seller_health_alerts, views.SELLER_HEALTH_ALERTS_SQL),
    (view_jobs.late_shipment_alerts, views.LATE_SHIPMENT_ALERTS_SQL),
    (view_jobs.delivery_zone_status, views.DELIVERY_ZONE_STATUS_SQL),
    (view_jobs.batch_recompute_sla, recompute.RECOMPUTE_SLA_SQL),
    (quality_jobs.watermark_gate, gate.WATERMARK_GATE_SQL),
    (sink_jobs.read_latest_sla, sink_jobs.READ_LATEST_SLA_SQL),
    (sink_jobs.lookup_sla_windows, sink_jobs.LOOKUP_SLA_WINDOWS_SQL),
    (sink_jobs.first_sla_windows, sink_jobs.FIRST_SLA_WINDOWS_SQL),
    (sink_jobs.table_stats, sink_jobs.TABLE_STATS_SQL),
    (sink_jobs.audit_verdict_counts, sink_jobs.AUDIT_VERDICT_COUNTS_SQL),
    (sink_jobs.latest_audit_rows, sink_jobs.LATEST_AUDIT_ROWS_SQL),
    (sink_jobs.diverged_window_keys, reconcile.DIVERGED_KEYS_SQL),
    (rec_jobs.reconcile_sla_windows, rec_jobs.RECONCILE_SLA_WINDOWS_SQL),
    (rec_jobs.reconciliation_check, rec_jobs.RECONCILIATION_CHECK_SQL),
    (rec_jobs.reconcile_with_audit_history, rec_jobs.RECONCILE_WITH_AUDIT_HISTORY_SQL),
    (rec_jobs.closed_window_reconciliation, rec_jobs.CLOSED_WINDOW_RECONCILIATION_SQL),
    (rec_jobs.append_reconciliation_audit, rec_jobs.APPEND_RECONCILIATION_AUDIT_SQL),
    (rec_jobs.shared_windows, rec_jobs.SHARED_WINDOWS_SQL),
    (rec_jobs.fault_drill_reconciliation, rec_jobs.FAULT_DRILL_RECONCILIATION_SQL),
    (rec_jobs.late_event_attribution, rec_jobs.LATE_EVENT_ATTRIBUTION_SQL),
    (quality_jobs.order_contract_violations, quality_jobs.ORDER_CONTRACT_VIOLATIONS_SQL),
    (quality_jobs.shipment_contract_violations, quality_jobs.SHIPMENT_CONTRACT_VIOLATIONS_SQL),
    (quality_jobs.delivery_contract_violations, quality_jobs.DELIVERY_CONTRACT_VIOLATIONS_SQL),
    (quality_jobs.activity_contract_violations, quality_jobs.ACTIVITY_CONTRACT_VIOLATIONS_SQL),
    (quality_jobs.integrity_violations, quality_jobs.INTEGRITY_VIOLATIONS_SQL),
    (quality_jobs.sla_invariant_violations, quality_jobs.SLA_INVARIANT_VIOLATIONS_SQL),
    (quality_jobs.fault_rates, quality_jobs.FAULT_RATES_SQL),
    (quality_jobs.sla_deadline_check, quality_jobs.SLA_DEADLINE_CHECK_SQL),
    (quality_jobs.dedup_events, quality_jobs.DEDUP_EVENTS_SQL),
    (quality_jobs.duplicate_event_report, quality_jobs.DUPLICATE_EVENT_REPORT_SQL),
    (quality_jobs.lateness_histogram, quality_jobs.LATENESS_HISTOGRAM_SQL),
    (quality_jobs.ingest_rate_per_minute, quality_jobs.INGEST_RATE_PER_MINUTE_SQL),
    (quality_jobs.watermark_drop_report, quality_jobs.WATERMARK_DROP_REPORT_SQL),
    (fault_jobs.inject_late_events, fault_jobs.INJECT_LATE_EVENTS_SQL),
    (fault_jobs.inject_null_fields, fault_jobs.INJECT_NULL_FIELDS_SQL),
    (fault_jobs.inject_duplicate_events, fault_jobs.INJECT_DUPLICATE_EVENTS_SQL),
    (fault_jobs.inject_requeues, fault_jobs.INJECT_REQUEUES_SQL),
    (fault_jobs.zone_blackout, fault_jobs.ZONE_BLACKOUT_SQL),
    (fault_jobs.apply_fault_profile, fault_jobs.APPLY_FAULT_PROFILE_SQL),
    (view_jobs.unshipped_orders, view_jobs.UNSHIPPED_ORDERS_SQL),
    (view_jobs.order_lifecycle, view_jobs.ORDER_LIFECYCLE_SQL),
    (view_jobs.carrier_sla_performance, view_jobs.CARRIER_SLA_PERFORMANCE_SQL),
    (view_jobs.seller_concentration, view_jobs.SELLER_CONCENTRATION_SQL),
    (view_jobs.seller_daily_scorecard, view_jobs.SELLER_DAILY_SCORECARD_SQL),
    (view_jobs.dedup_fulfillment_sla, view_jobs.DEDUP_FULFILLMENT_SLA_SQL),
    (view_jobs.open_sla_breaches, view_jobs.OPEN_SLA_BREACHES_SQL),
    (view_jobs.seller_low_score_streaks, view_jobs.SELLER_LOW_SCORE_STREAKS_SQL),
    (view_jobs.zone_blackout_impact, view_jobs.ZONE_BLACKOUT_IMPACT_SQL),
    (view_jobs.missed_deadline_causes, view_jobs.MISSED_DEADLINE_CAUSES_SQL),
    (view_jobs.zone_backlog, backlog.ZONE_BACKLOG_SQL),
]


@pytest.fixture(scope="module", params=["small", "medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_settled_views(spark, folder):
    from shipwatch.tables import read_event_tables
    t = read_event_tables(spark, folder)
    assert_same(settled.settled_fulfillment_sla(t["order_placed"], t["delivery_update"]), folder,
                settled.SETTLED_FULFILLMENT_SLA_SQL)
    assert_same(settled.settled_seller_alerts(t["seller_activity"]), folder, settled.SETTLED_SELLER_ALERTS_SQL)
    assert_same(settled.settled_late_shipments(t["order_placed"], t["shipment_created"]), folder,
                settled.SETTLED_LATE_SHIPMENTS_SQL)
    assert_same(settled.settled_delivery_zones(t["delivery_update"]), folder, settled.SETTLED_DELIVERY_ZONES_SQL)


SINK_CASES = [
    (sink_jobs.sync_sla_to_sink, sink_jobs.SYNC_SLA_TO_SINK_SQL),
    (sink_jobs.sync_new_windows, sink_jobs.SYNC_NEW_WINDOWS_SQL),
    (sink_jobs.merge_sla_sink, sink_jobs.MERGE_SLA_SINK_SQL),
    (sink_jobs.sync_view_sinks, sink_jobs.SYNC_VIEW_SINKS_SQL),
    (sink_jobs.scheduled_view_sync, sink_jobs.SCHEDULED_VIEW_SYNC_SQL),
    (rec_jobs.run_reconciliation, rec_jobs.RUN_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", SINK_CASES, ids=[c[0].__name__ for c in SINK_CASES])
def test_sink_job_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), folder, sql)


def chained_brute_force_rows(con) -> list:
    """Brute force: one full diff per check time, statuses chained in Python."""
    times = [r[0] for r in con.execute(f"SELECT c FROM {rec_jobs.CHAINED_CHECK_TIMES_SQL} ORDER BY c").fetchall()]
    out, prior = [], set()
    for c in times:
        sql = rec_jobs.CHAINED_CHECK_SQL.replace("$c", f"TIMESTAMP '{c.isoformat(sep=' ')}'")
        now = set()
        for r in con.execute(sql).fetchall():
            key = (r[0], r[2], r[3], r[4])
            status = "diverged" if r[7] > 0 else ("converged" if key in prior else "within_tolerance")
            if status == "diverged":
                now.add(key)
            out.append((c, r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], status))
        prior = now
    return out


def test_chained_reconciliation_matches_brute_force(spark, folder):
    from .oracle import duck, normalize, spark_rows
    got = spark_rows(rec_jobs.chained_reconciliation(spark, folder))
    want = normalize(chained_brute_force_rows(duck(folder)))
    assert len(got) == len(want)
    assert got == want


def test_tolerant_rebuild_matches_sql(spark, small):
    from shipwatch.plans import streams
    assert_same(streams.rebuild_views_tolerant(spark, small), small, settled.TOLERANT_FULFILLMENT_SLA_SQL)
