"""Live-view jobs: replay the event tables as streams and keep the views current.

Each job replays the tables it reads, chunk by chunk in arrival order, into
a fresh folder, drains the live view(s) after every chunk (``availableNow``)
and returns the view's result table.  Running a view again over the same
folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import views
from ..operators.dedup import event_copies
from ..operators.settled import on_time
from ..session import new_work_dir
from ..streaming.dedup import replay_dedup
from ..streaming.live import LIVE_VIEWS, VIEW_COLUMNS, read_view, replay_views
from ..streaming.unshipped import replay_unshipped_alerts
from ..tables import read_event_tables, read_table

REPLAY_CHUNK_SECONDS = 7 * 86400


def _empty_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    t = {k: v.limit(0) for k, v in read_event_tables(spark, folder).items()}
    empty = {
        "fulfillment_sla": lambda: views.fulfillment_sla(t["order_placed"], t["delivery_update"]),
        "seller_health": lambda: views.seller_health(t["seller_activity"]),
        "seller_health_alerts": lambda: views.seller_health_alerts(
            views.seller_health(t["seller_activity"])),
        "late_shipment_alert": lambda: views.late_shipment_alerts(t["order_placed"],
                                                                          t["shipment_created"]),
        "delivery_zone_status": lambda: views.delivery_zone_status(t["delivery_update"]),
    }[name]()
    return empty.select(*VIEW_COLUMNS[name])


def live_view(spark: SparkSession, folder: str, name: str, delay_seconds: int = 300,
              chunk_seconds: int = REPLAY_CHUNK_SECONDS) -> DataFrame:
    """Replay the view's topics, run it to the end of the input and return its result."""
    owner = "seller_health" if name == "seller_health_alerts" else name
    root = new_work_dir(spark, "live")
    replay_views(spark, {t: read_table(spark, folder, t) for t in LIVE_VIEWS[owner][0]}, root, [owner],
                 delay_seconds, chunk_seconds)
    out = read_view(spark, root, name)
    return out if out is not None else _empty_view(spark, folder, name)


def stream_fulfillment_sla(spark: SparkSession, folder: str) -> DataFrame:
    return live_view(spark, folder, "fulfillment_sla")


def stream_seller_health(spark: SparkSession, folder: str) -> DataFrame:
    return live_view(spark, folder, "seller_health")


def stream_seller_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return live_view(spark, folder, "seller_health_alerts")


def stream_late_shipment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return live_view(spark, folder, "late_shipment_alert")


def stream_delivery_zone_status(spark: SparkSession, folder: str) -> DataFrame:
    return live_view(spark, folder, "delivery_zone_status")


ALL_VIEWS = ["fulfillment_sla", "seller_health", "seller_health_alerts", "late_shipment_alert",
             "delivery_zone_status"]


def run_all_views(spark: SparkSession, folder: str, delay_seconds: int = 300,
                  chunk_seconds: int = REPLAY_CHUNK_SECONDS, name: str = "live") -> str:
    """Replay all four topics once through every live view; returns the job root."""
    root = new_work_dir(spark, name)
    replay_views(spark, read_event_tables(spark, folder), root, list(LIVE_VIEWS), delay_seconds, chunk_seconds)
    return root


def view_counts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """One row per view: its name and the number of rows in its result table."""
    out = None
    for name in ALL_VIEWS:
        view = read_view(spark, root, name)
        if view is None:
            view = _empty_view(spark, folder, name)
        row = view.agg(F.count(F.lit(1)).cast("long").alias("result_rows")).select(
            F.lit(name).alias("view_name"), "result_rows")
        out = row if out is None else out.unionByName(row)
    return out


def live_views_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Start the four topic readers and all five live views; row counts once the input drains."""
    return view_counts(spark, folder, run_all_views(spark, folder))


def rebuild_views_tolerant(spark: SparkSession, folder: str, delay_seconds: int = 21600) -> DataFrame:
    """Replay the whole log from the start under a 6-hour limit into fresh views; returns the SLA view."""
    root = run_all_views(spark, folder, delay_seconds, name="rebuild")
    out = read_view(spark, root, "fulfillment_sla")
    return out if out is not None else _empty_view(spark, folder, "fulfillment_sla")


def stream_dedup_events(spark: SparkSession, folder: str, delay_seconds: int = 300,
                        chunk_seconds: int = REPLAY_CHUNK_SECONDS) -> DataFrame:
    """Deduplicate the four event streams, and compare with a batch deduplication of their on-time rows.

    One row per table and event id with on-time rows: when it first arrived,
    its copies, and how many of them the stream keeps.  ``matches_batch`` is
    false where a copy came so late that the stream had forgotten the id.
    """
    tables = read_event_tables(spark, folder)
    found = replay_dedup(tables, new_work_dir(spark, "dedup"), delay_seconds, chunk_seconds)
    out = None
    for topic, table in found.items():
        copies = event_copies(on_time(tables[topic], topic, delay_seconds), topic)
        kept = table.read().groupBy(F.col("event_id").alias("kept_id")).agg(F.count(F.lit(1)).alias("kept_rows"))
        joined = copies.join(kept, F.col("event_id").eqNullSafe(F.col("kept_id")), "left").drop("kept_id")
        out = joined if out is None else out.unionByName(joined)
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long")
    return out.withColumns({"kept_rows": kept_rows, "matches_batch": kept_rows == 1})


def stream_unshipped_alerts(spark: SparkSession, folder: str, chunk_seconds: int = REPLAY_CHUNK_SECONDS) -> DataFrame:
    """Every order that waited two hours without a shipment, when it alerted, and when a shipment cleared the alert."""
    return replay_unshipped_alerts(read_table(spark, folder, "order_placed"), read_table(spark, folder, "shipment_created"),
                                   new_work_dir(spark, "unshipped"), chunk_seconds)


# Reference SQL for DuckDB over the same tables.
STREAM_UNSHIPPED_ALERTS_SQL = """
WITH o AS (SELECT order_id, seller_id, event_time AS placed_at, greatest(event_time + INTERVAL 2 HOUR, produced_at) AS raised_at FROM (
             SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY produced_at, event_time, seller_id NULLS LAST) AS _rn
             FROM order_placed WHERE order_id IS NOT NULL
               AND NOT coalesce(fault_type = 'null_field' AND is_injected_fault IS DISTINCT FROM false, false)) WHERE _rn = 1),
s AS (SELECT order_id, min(produced_at) AS cleared_at FROM shipment_created GROUP BY order_id),
now AS (SELECT greatest((SELECT max(produced_at) FROM order_placed), (SELECT max(produced_at) FROM shipment_created)) AS t)
SELECT o.order_id, o.seller_id, o.placed_at, o.raised_at, s.cleared_at
FROM o LEFT JOIN s USING (order_id), now
WHERE o.raised_at <= now.t AND (s.cleared_at IS NULL OR s.cleared_at > o.raised_at)
"""
