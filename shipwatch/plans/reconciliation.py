"""Reconciliation jobs: diff the stored streamed SLA results against the batch recompute."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import shift_seconds
from ..operators import chained, faults, reconcile, recompute, settled, views
from ..operators.gate import late_sql as _late_sql
from ..operators.gate import on_time_sql
from ..operators.gate import rejected_rows
from ..operators.reconcile import check_summary_sql, reconcile_sql
from ..operators.recompute import recompute_sla_sql
from ..operators.settled import settled_fulfillment_sla_sql
from ..schemas import SLA_KEY, SLA_SINK_COLUMNS
from ..session import new_work_dir
from ..sources.audit import AuditTrail
from ..sources.versioned import VersionedTable
from ..streaming.live import VIEW_COLUMNS, LateLimits, read_view
from ..tables import read_event_tables, read_table
from . import streams
from .sinks import (_SLA_COLS, SYNC_SLA_TO_SINK_SQL, latest_sla, latest_sla_sql, seeded_sla_table,
                    sink_rows)


def _batch(spark, folder) -> DataFrame:
    return recompute.recompute_sla(read_table(spark, folder, "order_placed"),
                                   read_table(spark, folder, "delivery_update"))


def reconcile_sla_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per window key between the stored streamed results and the batch recompute."""
    return reconcile.reconcile(latest_sla(read_table(spark, folder, "sla_sink_log")), _batch(spark, folder))


def reconciliation_check(spark: SparkSession, folder: str) -> DataFrame:
    """One-row pass/fail summary of the diff (see :func:`reconcile.raise_if_failed` to gate a run)."""
    return reconcile.check_summary(reconcile_sla_windows(spark, folder))


def reconcile_with_audit_history(spark: SparkSession, folder: str) -> DataFrame:
    """The diff with keys that diverged in the last stored check marked 'converged' when they agree."""
    prior = reconcile.diverged_keys(read_table(spark, folder, "audit_history"))
    return reconcile.reconcile(latest_sla(read_table(spark, folder, "sla_sink_log")), _batch(spark, folder),
                               prior=prior)


def diverged_keys_after(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("status") == "diverged").select(*SLA_KEY)


def closed_window_reconciliation(spark: SparkSession, folder: str, delay_seconds: int = 300) -> DataFrame:
    """The diff restricted to windows closed under the order stream's watermark."""
    orders = read_table(spark, folder, "order_placed")
    watermark = shift_seconds(orders.select(F.max("event_time")).scalar(), -delay_seconds)
    return reconcile.closed_windows(reconcile_sla_windows(spark, folder), watermark)


def late_event_attribution(spark: SparkSession, folder: str, delay_seconds: int = 300) -> DataFrame:
    """Windows where live and batch differ, with the too-late events behind each."""
    t = read_event_tables(spark, folder)
    orders, deliveries = t["order_placed"], t["delivery_update"]
    live = settled.settled_fulfillment_sla(orders, deliveries, delay_seconds)
    return reconcile.late_event_attribution(
        live, recompute.recompute_sla(orders, deliveries),
        rejected_rows(orders, "event_time", "produced_at", delay_seconds),
        rejected_rows(deliveries, "scanned_at", "produced_at", delay_seconds), orders)


def chained_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily checks as the log grows, appended to an audit trail; returns the appended verdicts."""
    t = read_event_tables(spark, folder)
    verdicts = chained.chained_reconciliation(t["order_placed"], t["delivery_update"])
    trail = AuditTrail(spark, new_work_dir(spark, "audit_chain"))
    trail.append(verdicts)
    return trail.read().select(*verdicts.columns)


AUDIT_CHECKED_AT = dt.datetime(2024, 2, 27, 12, tzinfo=dt.timezone.utc)


def append_reconciliation_audit(spark: SparkSession, folder: str, checked_at=AUDIT_CHECKED_AT) -> DataFrame:
    """Append one check's verdicts, all stamped with ``checked_at``, to a fresh audit trail."""
    verdicts = reconcile.with_check_time(reconcile_sla_windows(spark, folder), F.lit(checked_at))
    trail = AuditTrail(spark, new_work_dir(spark, "audit"))
    trail.append(verdicts)
    return trail.read().select(*verdicts.columns)


def shared_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Window keys present both in the stored streamed results and the batch recompute."""
    stored = latest_sla(read_table(spark, folder, "sla_sink_log")).select(*SLA_KEY)
    return stored.intersect(_batch(spark, folder).select(*SLA_KEY))


def run_reconciliation(spark: SparkSession, folder: str, checked_at=None) -> DataFrame:
    """Sync the live view, recompute, diff the latest reads of both tables and append the audit.

    The SLA result table starts with the stored sink log; returns one row
    of counts.  Both sides read the same input folder, i.e. the same
    committed snapshot of the log.
    """
    t = read_event_tables(spark, folder)
    orders, deliveries = t["order_placed"], t["delivery_update"]
    sink = seeded_sla_table(spark, folder)
    synced = sink.write(sink_rows(settled.settled_fulfillment_sla(orders, deliveries)), write_id="sync")
    batch_table = VersionedTable(spark, new_work_dir(spark, "sla_batch"), SLA_KEY, "window_end")
    batch_rows = batch_table.write(recompute.recompute_sla(orders, deliveries).select(*SLA_SINK_COLUMNS),
                                   write_id="recompute")
    verdicts = reconcile.reconcile(sink.read_latest(), batch_table.read_latest())
    stamp = F.lit(checked_at) if checked_at is not None else F.current_timestamp()
    trail = AuditTrail(spark, new_work_dir(spark, "audit"))
    trail.append(reconcile.with_check_time(verdicts, stamp))
    written = trail.read()
    summary = written.agg(F.count(F.lit(1)).alias("audit_rows"),
                          F.count_if(F.col("status") == "diverged").alias("diverged_windows"))
    return summary.select(F.lit(synced).cast("long").alias("synced_rows"),
                          F.lit(batch_rows).cast("long").alias("batch_rows"),
                          F.col("audit_rows").cast("long"), F.col("diverged_windows").cast("long"),
                          (F.col("diverged_windows") == 0).alias("passed"))


def fault_drill_reconciliation(spark: SparkSession, folder: str, seed: int = 42, rate: float = 0.10,
                               max_delay: int = 300) -> DataFrame:
    """Inject late orders, then compare the live view with the batch recompute of the faulted log."""
    t = read_event_tables(spark, folder)
    faulted = faults.inject_late(t["order_placed"], seed, rate, max_delay)
    deliveries = t["delivery_update"]
    live = settled.settled_fulfillment_sla(faulted, deliveries)
    return reconcile.check_summary(reconcile.reconcile(live, recompute.recompute_sla(faulted, deliveries)))


def batch_views(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five views over all rows, too-late ones included, each in the shape of its live result table."""
    t = tables
    health = views.seller_health(t["seller_activity"])
    return {
        "fulfillment_sla": views.fulfillment_sla(t["order_placed"], t["delivery_update"]),
        "seller_health": health,
        "seller_health_alerts": views.seller_health_alerts(health),
        "late_shipment_alert": settled.keyed_late_shipments(views.late_shipment_alerts(t["order_placed"], t["shipment_created"])),
        "delivery_zone_status": views.delivery_zone_status(t["delivery_update"]),
    }


def reconcile_live_views(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Compare the result tables of all live views with batch views over the whole log, window by window.

    ``root`` is the folder of running live views; without it the tables are
    replayed first.  Pass the result to :func:`reconcile.require_agreement` to
    fail a scheduled run when a window diverges.
    """
    root = root or streams.run_all_views(spark, folder)
    out = None
    for name, batch in batch_views(read_event_tables(spark, folder)).items():
        window = shift_seconds("alert_window_end", -3600) if name == "seller_health_alerts" else "window_start"
        columns = ["order_id", "pickup_at", "shipment_id", "alert_status"] if name == "late_shipment_alert" else VIEW_COLUMNS[name]
        live = read_view(spark, root, name)
        found = reconcile.compare_rows(batch.limit(0) if live is None else live, batch, window, columns).select(
            F.lit(name).alias("view_name"), "*")
        out = found if out is None else out.unionByName(found)
    return out


TOLERANT_SECONDS = 21600


def watermark_switch_recovery(spark: SparkSession, folder: str, tolerant_seconds: int = TOLERANT_SECONDS,
                              audit_path: str | None = None) -> DataFrame:
    """Check the live SLA view, replay the log under a wider lateness limit, switch to that view and check again.

    The live views of one folder can run under several limits side by side;
    readers are switched once the new view has caught up.  One row per window
    key with both live values, the batch value and both verdicts, which are
    also appended to the audit.
    """
    tables = {n: read_table(spark, folder, n) for n in ("order_placed", "delivery_update")}
    live = LateLimits(spark, new_work_dir(spark, "limits"), ["fulfillment_sla"])
    trail = AuditTrail(spark, audit_path or new_work_dir(spark, "audit"))
    stored = VersionedTable(spark, new_work_dir(spark, "sla_batch"), SLA_KEY, "window_end")
    stored.write(recompute.recompute_sla(tables["order_placed"], tables["delivery_update"]).select(*SLA_SINK_COLUMNS), write_id="recompute")
    batch = stored.read_latest()
    checks, prior = [], None
    for limit in (300, tolerant_seconds):
        live.switch(tables, limit)
        view = live.read("fulfillment_sla")
        verdicts = reconcile.reconcile(batch.limit(0) if view is None else view, batch, prior=prior)
        stamp = dt.datetime.now(dt.timezone.utc)
        trail.append(reconcile.with_check_time(verdicts, F.lit(stamp)))
        checks.append(trail.read().where(F.col("checked_at") == F.lit(stamp)))
        prior = diverged_keys_after(checks[-1])
    first, second = checks
    rows = first.select(*SLA_KEY, F.col("streaming_value").alias("standard_value"), F.lit(None).cast("long").alias("tolerant_value"),
                        "batch_value", F.col("status").alias("first_status"), F.lit(None).cast("string").alias("second_status"))
    rows = rows.unionByName(second.select(
        *SLA_KEY, F.lit(None).cast("long").alias("standard_value"), F.col("streaming_value").alias("tolerant_value"), "batch_value",
        F.lit(None).cast("string").alias("first_status"), F.col("status").alias("second_status")))
    merged = rows.groupBy(*SLA_KEY).agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("standard_value", "tolerant_value", "batch_value")],
                                        *[F.coalesce(F.max(c), F.lit("within_tolerance")).alias(c) for c in ("first_status", "second_status")])
    return merged


# Reference SQL for DuckDB over the same tables.

_BATCH = f"({recompute_sla_sql()})"
RECONCILE_SLA_WINDOWS_SQL = reconcile_sql(latest_sla_sql(), _BATCH)
RECONCILIATION_CHECK_SQL = check_summary_sql(f"({RECONCILE_SLA_WINDOWS_SQL})")
RECONCILE_WITH_AUDIT_HISTORY_SQL = reconcile_sql(latest_sla_sql(), _BATCH, f"""(
  SELECT window_start, seller_id, product_category, state_code FROM audit_history
  WHERE status = 'diverged' AND checked_at = (SELECT max(checked_at) FROM audit_history))""")
CLOSED_WINDOW_RECONCILIATION_SQL = f"""
SELECT * FROM ({RECONCILE_SLA_WINDOWS_SQL})
WHERE window_end <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM order_placed)
"""
APPEND_RECONCILIATION_AUDIT_SQL = f"""
SELECT TIMESTAMPTZ '2024-02-27 12:00:00+00' AS checked_at, * FROM ({RECONCILE_SLA_WINDOWS_SQL})
"""
SHARED_WINDOWS_SQL = f"""
SELECT window_start, seller_id, product_category, state_code FROM {latest_sla_sql()}
INTERSECT
SELECT window_start, seller_id, product_category, state_code FROM {_BATCH}
"""
_FAULTED_ORDERS = """(
  SELECT * EXCLUDE (_sel, _delay) REPLACE (
    CASE WHEN _sel THEN event_time - to_seconds(1 + _delay % 300) ELSE event_time END AS event_time,
    CASE WHEN _sel THEN true ELSE is_injected_fault END AS is_injected_fault,
    CASE WHEN _sel THEN 'late_arrival' ELSE fault_type END AS fault_type)
  FROM (SELECT *, coalesce(('0x' || substr(md5('42:late_arrival:' || event_id), 1, 8))::BIGINT
                           / 4294967296.0 < 0.10, false) AS _sel,
               ('0x' || substr(md5('42:late_delay:' || event_id), 1, 8))::BIGINT AS _delay
        FROM order_placed))"""
def _fault_drill_sql() -> str:
    live = settled_fulfillment_sla_sql(300, "faulted_orders")
    batch = recompute_sla_sql("faulted_orders")
    diff = reconcile_sql(f"({live})", f"({batch})")
    return f"WITH faulted_orders AS {_FAULTED_ORDERS}\n" + check_summary_sql(f"({diff})")


FAULT_DRILL_RECONCILIATION_SQL = _fault_drill_sql()


def _late_attribution_sql() -> str:
    live = settled_fulfillment_sla_sql()
    diff = reconcile_sql(f"({live})", _BATCH)
    late_orders = _late_sql("order_placed", "event_time")
    late_deliveries = _late_sql("delivery_update", "scanned_at")
    eligible = ("NOT coalesce(fault_type = 'null_field' AND is_injected_fault IS DISTINCT FROM false, false)"
                " AND event_time IS NOT NULL")
    ws = "make_timestamp(epoch_us(event_time) - (epoch_us(event_time) % 300000000))"
    return f"""
WITH d AS ({diff}),
ids AS (
  SELECT {ws} AS window_start, seller_id, product_category, state_code, event_id
  FROM {late_orders} WHERE {eligible}
  UNION
  SELECT k.window_start, k.seller_id, k.product_category, k.state_code, f.event_id
  FROM (SELECT DISTINCT {ws} AS window_start, seller_id, product_category, state_code, order_id
        FROM order_placed WHERE {eligible}) k
  JOIN (SELECT order_id, event_id FROM {late_deliveries}
        WHERE is_final AND status = 'delivered' AND order_id IS NOT NULL) f USING (order_id)
)
SELECT d.window_start, d.window_end, d.seller_id, d.product_category, d.state_code, d.streaming_value,
       d.batch_value, d.abs_delta,
       coalesce((SELECT list(i.event_id ORDER BY i.event_id) FROM ids i
                 WHERE i.window_start = d.window_start AND i.seller_id IS NOT DISTINCT FROM d.seller_id
                   AND i.product_category IS NOT DISTINCT FROM d.product_category
                   AND i.state_code IS NOT DISTINCT FROM d.state_code AND i.event_id IS NOT NULL),
                []::VARCHAR[]) AS late_event_ids
FROM d WHERE d.abs_delta > 0
"""


LATE_EVENT_ATTRIBUTION_SQL = _late_attribution_sql()


def _run_reconciliation_sql() -> str:
    sink_log = f"""(SELECT {_SLA_COLS}, inserted_at FROM sla_sink_log
  UNION ALL
  SELECT {_SLA_COLS}, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS inserted_at FROM ({SYNC_SLA_TO_SINK_SQL}))"""
    diff = reconcile_sql(latest_sla_sql(sink_log), _BATCH)
    return f"""
SELECT (SELECT count(*) FROM ({SYNC_SLA_TO_SINK_SQL})) AS synced_rows,
       (SELECT count(*) FROM {_BATCH}) AS batch_rows,
       count(*) AS audit_rows, count(*) FILTER (WHERE status = 'diverged') AS diverged_windows,
       count(*) FILTER (WHERE status = 'diverged') = 0 AS passed
FROM ({diff})
"""


RUN_RECONCILIATION_SQL = _run_reconciliation_sql()


def _chained_sql() -> tuple[str, str]:
    checks = """(SELECT make_timestamp(d * 86400000000) AS c FROM range(
      (SELECT epoch_us(min(produced_at)) // 86400000000 + 1 FROM order_placed),
      (SELECT (greatest((SELECT max(epoch_us(produced_at)) FROM order_placed),
                        (SELECT max(epoch_us(produced_at)) FROM delivery_update)) + 86400000000 - 1)
              // 86400000000 + 1)) t(d))"""
    live_o = f"(SELECT * FROM {on_time_sql('order_placed', 'event_time')} WHERE produced_at <= $c)"
    live_d = f"(SELECT * FROM {on_time_sql('delivery_update', 'scanned_at')} WHERE produced_at <= $c)"
    all_o = "(SELECT * FROM order_placed WHERE produced_at <= $c)"
    all_d = "(SELECT * FROM delivery_update WHERE produced_at <= $c)"
    per_check = reconcile_sql(f"({settled_fulfillment_sla_sql(300, live_o, live_d)})",
                              f"({recompute_sla_sql(all_o, all_d)})")
    return checks, per_check


# The check times, and one check's diff with its time as the parameter $c.
CHAINED_CHECK_TIMES_SQL, CHAINED_CHECK_SQL = _chained_sql()


DRILL_FAULT = faults.FaultProfile(late_rate=0.10, max_delay=7200)


def fault_recovery_drill(spark: SparkSession, folder: str, profile: faults.FaultProfile = DRILL_FAULT,
                         on_after_days: int = 7, on_for_days: int = 3,
                         rebuild_delay_seconds: int = 21600) -> DataFrame:
    """Switch a fault profile on for a span of arrival time and watch the daily checks.

    Order events produced between ``on`` (``on_after_days`` after the first
    order) and ``off`` (``on_for_days`` later) get the profile's faults; the
    rest of the log is untouched.  One row per daily check of the live SLA
    view against the batch recompute (the chained checks): phase
    'before', 'fault_on' or 'fault_off', windows checked, diverged windows, windows
    newly diverged since the previous check, and whether it passed.  Rows
    dropped by the gate never come back by waiting, so a final 'rebuilt'
    row reports the check after replaying the faulted log under a wider
    lateness limit, which is how the views recover.  ``seconds_after_off``
    tells how long after the fault ended each check ran.
    """
    t = read_event_tables(spark, folder)
    orders, deliveries = t["order_placed"], t["delivery_update"]
    first = orders.select(F.min("produced_at")).scalar()
    on = F.timestamp_micros(F.unix_micros(first) + on_after_days * 86400 * 1_000_000)
    off = F.timestamp_micros(F.unix_micros(on) + on_for_days * 86400 * 1_000_000)
    active = (F.col("produced_at") >= on) & (F.col("produced_at") < off)
    faulted = (faults.apply_profile(orders.where(active), "order_placed", profile)
               .unionByName(orders.where(~F.coalesce(active, F.lit(False)))))
    checks = chained.chained_reconciliation(faulted, deliveries)
    per_check = checks.groupBy("checked_at").agg(
        F.count(F.lit(1)).alias("windows_checked"),
        F.count_if(F.col("status") == "diverged").alias("diverged_windows"))
    newly = (checks.where(F.col("status") == "diverged")
             .withColumn("_prev", shift_seconds("checked_at", -86400))
             .alias("c")
             .join(checks.where(F.col("status") == "diverged").alias("p"),
                   [F.col("c._prev") == F.col("p.checked_at")]
                   + [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in SLA_KEY], "left_anti")
             .groupBy("checked_at").agg(F.count(F.lit(1)).alias("new_diverged_windows")))
    daily = (per_check.join(newly, "checked_at", "left")
             .select("checked_at",
                     F.when(F.col("checked_at") <= on, F.lit("before"))
                     .when(F.col("checked_at") <= off, F.lit("fault_on")).otherwise(F.lit("fault_off"))
                     .alias("phase"),
                     F.col("windows_checked").cast("long"), F.col("diverged_windows").cast("long"),
                     F.coalesce(F.col("new_diverged_windows"), F.lit(0)).cast("long").alias("new_diverged_windows"),
                     (F.col("diverged_windows") == 0).alias("passed")))
    rebuilt_live = settled.settled_fulfillment_sla(faulted, deliveries, rebuild_delay_seconds)
    rebuilt = reconcile.check_summary(reconcile.reconcile(rebuilt_live, recompute.recompute_sla(faulted, deliveries)))
    last = checks.select(F.max("checked_at")).scalar()
    rebuilt_row = rebuilt.select(last.alias("checked_at"), F.lit("rebuilt").alias("phase"), "windows_checked",
                                 "diverged_windows", F.lit(None).cast("long").alias("new_diverged_windows"),
                                 "passed")
    out = daily.unionByName(rebuilt_row)
    return out.withColumn("seconds_after_off",
                          (F.unix_micros("checked_at") - F.unix_micros(off)) / F.lit(1_000_000)).withColumn(
        "seconds_after_off", F.col("seconds_after_off").cast("long"))


def _compare_rows_sql(name: str, live: str, batch: str, window: str, columns: list[str]) -> str:
    doubles = {"sla_compliance_pct", "avg_review_score", "response_rate", "current_score", "previous_score", "delivery_success_pct"}
    values = ", ".join(f"round({c}, 6) AS {c}_" if c in doubles else f"{c} AS {c}_" for c in columns)
    return f"""
SELECT '{name}' AS view_name, ws AS window_start, sum(l)::BIGINT AS live_rows, sum(b)::BIGINT AS batch_rows,
       sum(greatest(l - b, 0))::BIGINT AS live_only_rows, sum(greatest(b - l, 0))::BIGINT AS batch_only_rows,
       CASE WHEN sum(abs(l - b)) > 0 THEN 'diverged' ELSE 'within_tolerance' END AS status
FROM (SELECT ws, sum(l) AS l, sum(1 - l) AS b
      FROM (SELECT {window} AS ws, {values}, 1 AS l FROM ({live}) UNION ALL SELECT {window}, {values}, 0 FROM ({batch}))
      GROUP BY {", ".join(["ws", *(f"{c}_" for c in columns)])})
GROUP BY ws"""


def _reconcile_live_views_sql() -> str:
    keyed_batch = settled.keyed_late_shipments_sql(views.LATE_SHIPMENT_ALERTS_SQL)
    sides = {
        "fulfillment_sla": (settled.SETTLED_FULFILLMENT_SLA_SQL, views.FULFILLMENT_SLA_SQL),
        "seller_health": (settled.SETTLED_SELLER_HEALTH_SQL, views.SELLER_HEALTH_SQL),
        "seller_health_alerts": (settled.SETTLED_SELLER_ALERTS_SQL, views.SELLER_HEALTH_ALERTS_SQL),
        "late_shipment_alert": (settled.SETTLED_LATE_SHIPMENTS_SQL, keyed_batch),
        "delivery_zone_status": (settled.SETTLED_DELIVERY_ZONES_SQL, views.DELIVERY_ZONE_STATUS_SQL),
    }
    parts = []
    for name, (live, batch) in sides.items():
        window = "alert_window_end - INTERVAL 1 HOUR" if name == "seller_health_alerts" else "window_start"
        columns = ["order_id", "pickup_at", "shipment_id", "alert_status"] if name == "late_shipment_alert" else VIEW_COLUMNS[name]
        parts.append(_compare_rows_sql(name, live, batch, window, columns))
    return "\nUNION ALL\n".join(parts)


RECONCILE_LIVE_VIEWS_SQL = _reconcile_live_views_sql()

_KEYS = ", ".join(SLA_KEY)
WATERMARK_SWITCH_RECOVERY_SQL = f"""
SELECT {_KEYS}, s AS standard_value, t AS tolerant_value, b AS batch_value,
       CASE WHEN s <> b THEN 'diverged' ELSE 'within_tolerance' END AS first_status,
       CASE WHEN t <> b THEN 'diverged' WHEN s <> b THEN 'converged' ELSE 'within_tolerance' END AS second_status
FROM (SELECT {_KEYS}, sum(s)::BIGINT AS s, sum(t)::BIGINT AS t, sum(b)::BIGINT AS b
      FROM (SELECT {_KEYS}, within_sla_count AS s, 0 AS t, 0 AS b FROM ({settled_fulfillment_sla_sql()})
            UNION ALL SELECT {_KEYS}, 0, within_sla_count, 0 FROM ({settled_fulfillment_sla_sql(TOLERANT_SECONDS)})
            UNION ALL SELECT {_KEYS}, 0, 0, within_sla_count FROM {_BATCH})
      GROUP BY {_KEYS})
"""
