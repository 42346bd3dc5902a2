"""Result-table jobs: latest reads, idempotent merges, syncs and lookups."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import shift_seconds, zero_filled
from ..operators import ordering, recompute, reconcile, reports, settled
from ..operators.recompute import recompute_sla_sql
from ..operators.settled import (settled_delivery_zones_sql, settled_fulfillment_sla_sql,
                                 settled_late_shipments_sql, settled_seller_health_sql)
from ..schemas import (LATE_SHIPMENT_KEY, SELLER_HEALTH_KEY, SLA_KEY, SLA_SINK_COLUMNS, ZONE_KEY)
from ..session import new_work_dir
from ..sources.versioned import VersionedTable, latest_rows
from ..tables import read_event_tables, read_table

SLA_COUNTS = ["orders_placed_count", "within_sla_count", "breached_sla_count"]


def latest_sla(sink_log: DataFrame) -> DataFrame:
    """One row per SLA window key of a sink log: greatest window_end, then latest insert."""
    values = [c for c in SLA_SINK_COLUMNS if c not in SLA_KEY and c != "window_end"]
    return latest_rows(sink_log, SLA_KEY, ["window_end", "inserted_at"], values).select(*SLA_SINK_COLUMNS)


def sink_rows(view: DataFrame, *others: str) -> DataFrame:
    """The SLA view in the sink's shape: no delivered_count, null measures as 0; the ``others`` are kept."""
    return zero_filled(view, SLA_COUNTS, ["sla_compliance_pct"]).select(*SLA_SINK_COLUMNS, *others)


def sla_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SLA_KEY, "window_end")


def seeded_sla_table(spark: SparkSession, folder: str, name: str = "sla_sink") -> VersionedTable:
    """A fresh SLA result table holding every row of ``sla_sink_log`` as its first write."""
    table = sla_table(spark, new_work_dir(spark, name))
    table.write(read_table(spark, folder, "sla_sink_log"), write_id="seed")
    return table


def read_latest_sla(spark: SparkSession, folder: str) -> DataFrame:
    """The SLA result table as one row per window key."""
    return latest_sla(read_table(spark, folder, "sla_sink_log"))


def merge_sla_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batch recompute into the SLA result table as one later write; read back."""
    table = seeded_sla_table(spark, folder)
    batch = recompute.recompute_sla(read_table(spark, folder, "order_placed"),
                                    read_table(spark, folder, "delivery_update"))
    table.write(batch.select(*SLA_SINK_COLUMNS), write_id="batch")
    return table.read_latest().select(*SLA_SINK_COLUMNS)


LOOKUP_SINCE = dt.datetime(2024, 2, 20, tzinfo=dt.timezone.utc)


def busiest_seller(sink_log: DataFrame) -> DataFrame:
    """The seller_id with most rows (ties: smallest by byte order), as a one-row frame."""
    counts = sink_log.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("seller_id").asc()).limit(1).select("seller_id")


def lookup_windows(latest: DataFrame, since=None, **keys) -> DataFrame:
    """Rows of a latest-row read from ``since`` on whose key columns equal the given values exactly."""
    out = latest
    if since is not None:
        out = out.where(F.col("window_start") >= F.lit(since))
    for col, value in keys.items():
        out = out.where(F.col(col) == (value if hasattr(value, "alias") else F.lit(value)))
    return out


def lookup_sla_windows(spark: SparkSession, folder: str, since=LOOKUP_SINCE) -> DataFrame:
    """Latest SLA rows of the busiest seller from ``since`` on (filter after the latest pick)."""
    log = read_table(spark, folder, "sla_sink_log")
    seller = busiest_seller(log).select(F.max("seller_id")).scalar()
    return lookup_windows(latest_sla(log), since, seller_id=seller)


def first_sla_windows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The earliest ``n`` latest SLA rows by full window key, numbered from 1."""
    latest = latest_sla(read_table(spark, folder, "sla_sink_log"))
    order = [F.col(c).asc_nulls_first() for c in SLA_KEY]
    out = ordering.top_rows(latest, order, n)
    return out.withColumn("position", F.col("position").cast("int"))


def sync_sla_to_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the live SLA view into its versioned result table; returns the rows written."""
    t = read_event_tables(spark, folder)
    view = settled.settled_fulfillment_sla(t["order_placed"], t["delivery_update"])
    table = sla_table(spark, new_work_dir(spark, "sla_sink"))
    table.write(sink_rows(view), write_id="sync")
    return table.read_latest().select(*SLA_SINK_COLUMNS)


class Sink(NamedTuple):
    """How a view is stored: its key, its version column, and the columns in which a change counts."""

    keys: list[str]
    compared: list[str] | None = None
    version: str = "window_end"


SINKS = {
    "fulfillment_sla": Sink(SLA_KEY),
    "seller_health": Sink(SELLER_HEALTH_KEY),
    "late_shipment_alert": Sink(LATE_SHIPMENT_KEY, ["pickup_at", "shipment_id", "alert_status"]),
    "delivery_zone_status": Sink(ZONE_KEY),
}


def live_sink_views(tables: dict[str, DataFrame], delay_seconds: int = 300) -> dict[str, DataFrame]:
    """The rows that each sink is to hold: the live views over the given event tables."""
    t = tables
    return {
        "fulfillment_sla": sink_rows(settled.settled_fulfillment_sla(t["order_placed"], t["delivery_update"], delay_seconds)),
        "seller_health": settled.settled_seller_health(t["seller_activity"], delay_seconds),
        "late_shipment_alert": settled.settled_late_shipments(t["order_placed"], t["shipment_created"], delay_seconds),
        "delivery_zone_status": settled.settled_delivery_zones(t["delivery_update"], delay_seconds),
    }


class SinkStore:
    """The result tables that scheduled runs keep in step with the live views, in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}", SINKS[name].keys, SINKS[name].version)

    def position(self) -> dt.datetime | None:
        """Up to which arrival time the completed runs have read; None before the first one."""
        try:
            return self.spark.read.parquet(f"{self.root}/runs").agg(F.max("as_of")).first()[0]
        except AnalysisException:
            return None

    def sync(self, views: dict[str, DataFrame], as_of=None) -> DataFrame:
        """Write what changed in the views since the last run; one row of counts per sink.

        The run's position is stored after all its writes, so a run that
        stopped half-way is simply repeated: what it wrote already counts as
        unchanged.
        """
        counts = []
        for name, view in views.items():
            table = self.table(name)
            written = table.sync(view, SINKS[name].compared)
            latest = table.read_latest()
            counts.append((name, *written, latest.count() if latest is not None else 0))
        self.spark.createDataFrame([(as_of or dt.datetime.now(dt.timezone.utc),)], "as_of timestamp").write.mode("append").parquet(
            f"{self.root}/runs")
        return self.spark.createDataFrame(counts, "sink_name string, inserted_rows long, updated_rows long, "
                                                  "withdrawn_rows long, rows_latest long")


def sync_view_sinks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Sync seller health, late shipments and zone status into their keyed result tables.

    With ``root`` the tables of earlier runs there are brought up to date, and
    alerts that no longer hold are withdrawn.
    """
    views = live_sink_views(read_event_tables(spark, folder))
    del views["fulfillment_sla"]
    return SinkStore(spark, root or new_work_dir(spark, "view_sinks")).sync(views).select("sink_name", "rows_latest")


SCHEDULE = (dt.datetime(2024, 2, 12, tzinfo=dt.timezone.utc), dt.datetime(2024, 2, 19, tzinfo=dt.timezone.utc), None)


def scheduled_view_sync(spark: SparkSession, folder: str, schedule=SCHEDULE, root: str | None = None) -> DataFrame:
    """Scheduled runs over the same result tables; each reads what had arrived by its time (None: everything).

    One row per run and sink with the keys inserted, updated and withdrawn.
    """
    tables = read_event_tables(spark, folder)
    store = SinkStore(spark, root or new_work_dir(spark, "scheduled_sinks"))
    out = None
    for run, as_of in enumerate(schedule, 1):
        arrived = {n: t if as_of is None else t.where(F.col("produced_at") <= F.lit(as_of)) for n, t in tables.items()}
        counts = store.sync(live_sink_views(arrived), as_of).select(F.lit(run).alias("run"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out


SYNC_CURSOR = dt.datetime(2024, 2, 12, tzinfo=dt.timezone.utc)
SYNC_AS_OF = dt.datetime(2024, 2, 19, tzinfo=dt.timezone.utc)


def new_windows(view: DataFrame, cursor, as_of, grace_seconds: int = 60) -> DataFrame:
    """Sink rows of windows that ended after ``cursor`` and at least ``grace`` before ``as_of``."""
    end = F.col("window_end")
    return sink_rows(view.where((end > F.lit(cursor)) & (end <= shift_seconds(F.lit(as_of), -grace_seconds))))


def sync_new_windows(spark: SparkSession, folder: str, cursor=SYNC_CURSOR, as_of=SYNC_AS_OF,
                     grace_seconds: int = 60) -> DataFrame:
    """Incremental sync of closed windows past a stored cursor; the cursor advances after the write."""
    t = read_event_tables(spark, folder)
    produced = F.col("produced_at") <= F.lit(as_of)
    view = settled.settled_fulfillment_sla(t["order_placed"].where(produced), t["delivery_update"].where(produced))
    rows = new_windows(view, cursor, as_of, grace_seconds)
    root = new_work_dir(spark, "sla_incremental")
    table = sla_table(spark, f"{root}/table")
    table.write(rows, write_id="sync")
    written = table.read_latest().select(*SLA_SINK_COLUMNS)
    next_cursor = written.agg(F.coalesce(F.max("window_end"), F.lit(cursor).cast("timestamp")).alias("cursor"))
    next_cursor.write.mode("errorifexists").parquet(f"{root}/cursor")
    return written


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and newest arrival time of every table."""
    arrival = {"order_placed": "produced_at", "shipment_created": "produced_at",
               "delivery_update": "produced_at", "seller_activity": "produced_at",
               "topic_messages": "broker_time", "sla_sink_log": "inserted_at", "audit_history": "checked_at"}
    return reports.table_stats({n: read_table(spark, folder, n) for n in arrival}, arrival)


def audit_verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows per status, over all history and over the latest check."""
    return reports.verdict_counts(read_table(spark, folder, "audit_history"))


def latest_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The latest check's distinct verdicts in window-key order, numbered from 1."""
    latest = reconcile.latest_check(read_table(spark, folder, "audit_history")).distinct()
    order = [F.col(c).asc_nulls_first() for c in SLA_KEY + ["status", "streaming_value", "batch_value"]]
    out = ordering.numbered(latest, order)
    return out.select("position", "checked_at", "window_start", "window_end", "seller_id", "product_category",
                      "state_code", "streaming_value", "batch_value", "abs_delta", "late_event_ids", "status")


def diverged_window_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys the most recent stored check found diverged."""
    return reconcile.diverged_keys(read_table(spark, folder, "audit_history"))


# Reference SQL for DuckDB over the same tables.
_SLA_VALUES = "orders_placed_count, within_sla_count, breached_sla_count, sla_compliance_pct"
_SLA_COLS = "window_start, window_end, seller_id, product_category, state_code, " + _SLA_VALUES


def latest_sla_sql(log: str = "sla_sink_log") -> str:
    return f"""
(SELECT {_SLA_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY window_start, seller_id, product_category, state_code
    ORDER BY window_end DESC, inserted_at DESC, orders_placed_count DESC, within_sla_count DESC,
             breached_sla_count DESC, sla_compliance_pct DESC) AS _rn
  FROM {log}) WHERE _rn = 1)
"""


READ_LATEST_SLA_SQL = f"SELECT * FROM {latest_sla_sql()}"

LOOKUP_SLA_WINDOWS_SQL = f"""
WITH busiest AS (
  SELECT seller_id FROM sla_sink_log GROUP BY seller_id ORDER BY count(*) DESC, seller_id ASC LIMIT 1)
SELECT * FROM {latest_sla_sql()}
WHERE window_start >= TIMESTAMPTZ '2024-02-20 00:00:00+00' AND seller_id = (SELECT seller_id FROM busiest)
"""

FIRST_SLA_WINDOWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY window_start, seller_id NULLS FIRST, product_category NULLS FIRST,
                                    state_code NULLS FIRST))::INTEGER AS position, *
FROM (SELECT * FROM {latest_sla_sql()}
      ORDER BY window_start, seller_id NULLS FIRST, product_category NULLS FIRST, state_code NULLS FIRST
      LIMIT 20)
"""

TABLE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, max({c}) AS newest FROM {t}"
    for t, c in [("order_placed", "produced_at"), ("shipment_created", "produced_at"),
                 ("delivery_update", "produced_at"), ("seller_activity", "produced_at"),
                 ("topic_messages", "broker_time"), ("sla_sink_log", "inserted_at"),
                 ("audit_history", "checked_at")])

AUDIT_VERDICT_COUNTS_SQL = """
SELECT 'all' AS scope, status, count(*) AS rows FROM audit_history GROUP BY status
UNION ALL
SELECT 'latest' AS scope, status, count(*) AS rows FROM audit_history
WHERE checked_at = (SELECT max(checked_at) FROM audit_history) GROUP BY status
"""

LATEST_AUDIT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY window_start NULLS FIRST, seller_id NULLS FIRST,
                                   product_category NULLS FIRST, state_code NULLS FIRST, status NULLS FIRST,
                                   streaming_value NULLS FIRST, batch_value NULLS FIRST) AS position, *
FROM (SELECT DISTINCT checked_at, window_start, window_end, seller_id, product_category, state_code,
                      streaming_value, batch_value, abs_delta, late_event_ids, status
      FROM audit_history WHERE checked_at = (SELECT max(checked_at) FROM audit_history))
"""


def _settled_sla(orders: str = "order_placed", deliveries: str = "delivery_update") -> str:
    return settled_fulfillment_sla_sql(300, orders, deliveries)


def sink_rows_sql(view: str) -> str:
    return f"""
SELECT window_start, window_end, seller_id, product_category, state_code,
       coalesce(orders_placed_count, 0) AS orders_placed_count, coalesce(within_sla_count, 0) AS within_sla_count,
       coalesce(breached_sla_count, 0) AS breached_sla_count,
       coalesce(sla_compliance_pct, 0.0) AS sla_compliance_pct
FROM ({view})"""


SYNC_SLA_TO_SINK_SQL = sink_rows_sql(_settled_sla())

SYNC_NEW_WINDOWS_SQL = sink_rows_sql(_settled_sla(
    "(SELECT * FROM order_placed WHERE produced_at <= TIMESTAMPTZ '2024-02-19 00:00:00+00')",
    "(SELECT * FROM delivery_update WHERE produced_at <= TIMESTAMPTZ '2024-02-19 00:00:00+00')")) + """
WHERE window_end > TIMESTAMPTZ '2024-02-12 00:00:00+00'
  AND window_end <= TIMESTAMPTZ '2024-02-19 00:00:00+00' - INTERVAL 60 SECOND
"""


def _merge_sql() -> str:
    log = f"""(SELECT {_SLA_COLS}, inserted_at FROM sla_sink_log
  UNION ALL
  SELECT {_SLA_COLS}, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS inserted_at FROM ({recompute_sla_sql()}))"""
    return f"SELECT * FROM {latest_sla_sql(log)}"


MERGE_SLA_SINK_SQL = _merge_sql()


def _sync_view_sinks_sql() -> str:
    return f"""
SELECT 'seller_health' AS sink_name, count(*) AS rows_latest FROM ({settled_seller_health_sql()})
UNION ALL
SELECT 'late_shipment_alert', count(*) FROM ({settled_late_shipments_sql()})
UNION ALL
SELECT 'delivery_zone_status', count(*) FROM ({settled_delivery_zones_sql()})
"""


SYNC_VIEW_SINKS_SQL = _sync_view_sinks_sql()


_COMPARED_SQL = {
    "fulfillment_sla": ["orders_placed_count", "within_sla_count", "breached_sla_count", "sla_compliance_pct"],
    "seller_health": ["activity_event_count", "listings_created_count", "responses_sent_count", "reviews_replied_count",
                      "avg_review_score", "response_rate"],
    "late_shipment_alert": SINKS["late_shipment_alert"].compared,
    "delivery_zone_status": ["deliveries_finalized_count", "delivered_count", "failed_attempt_count", "returned_count",
                             "delivery_success_pct"],
}
_DOUBLES_SQL = {"sla_compliance_pct", "avg_review_score", "response_rate", "delivery_success_pct"}


def view_at_sql(view: str, **tables: str) -> str:
    """A view over the given rows of each event table, marked as there."""
    arrived = ", ".join(f"{t} AS ({rows})" for t, rows in tables.items())
    return f"(WITH {arrived} SELECT *, true AS there FROM ({view}))"


def sink_changes_sql(name: str, new: str, old: str) -> str:
    """How many keys a sync of ``name`` inserts, updates and withdraws from one state of its view to the next."""
    same = " AND ".join(f"(n.{c} IS NOT DISTINCT FROM o.{c}" + (
        f" OR coalesce(abs(n.{c} - o.{c}) <= 1e-9 * greatest(abs(n.{c}), abs(o.{c})), false))" if c in _DOUBLES_SQL else ")")
        for c in _COMPARED_SQL[name])
    keys = " AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in SINKS[name].keys)
    return f"""
SELECT '{name}' AS sink_name, count(*) FILTER (WHERE o.there IS NULL) AS inserted_rows,
       count(*) FILTER (WHERE n.there AND o.there AND NOT ({same})) AS updated_rows,
       count(*) FILTER (WHERE n.there IS NULL) AS withdrawn_rows, count(n.there) AS rows_latest
FROM {new} n FULL OUTER JOIN {old} o ON {keys}"""


def _scheduled_view_sync_sql() -> str:
    """What each run finds, by comparing the views at its time with those at the time of the run before."""
    views = {"fulfillment_sla": SYNC_SLA_TO_SINK_SQL, "seller_health": settled_seller_health_sql(),
             "late_shipment_alert": settled_late_shipments_sql(), "delivery_zone_status": settled_delivery_zones_sql()}
    tables = ("order_placed", "shipment_created", "delivery_update", "seller_activity")
    times = ["false"] + [f"produced_at <= TIMESTAMPTZ '{t:%Y-%m-%d %H:%M:%S}+00'" if t else "true" for t in SCHEDULE]
    states = [{name: view_at_sql(view, **{t: f"SELECT * FROM main.{t} WHERE {time}" for t in tables}) for name, view in views.items()} for time in times]
    return "\nUNION ALL\n".join(f"SELECT {run} AS run, * FROM ({sink_changes_sql(name, states[run][name], states[run - 1][name])})"
                                for run in range(1, len(times)) for name in views)


SCHEDULED_VIEW_SYNC_SQL = _scheduled_view_sync_sql()
