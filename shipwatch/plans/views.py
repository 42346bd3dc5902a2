"""Batch views and analytic summaries over the event tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import backlog, breach_risk, dedup, recompute, reports, views
from ..schemas import ORDER_PLACED, SHIPMENT_CREATED, SLA_KEY
from ..session import new_work_dir
from ..sources.versioned import VersionedTable
from ..tables import read_table
from .faults import ZONE_BLACKOUT_SQL


def fulfillment_sla(spark: SparkSession, folder: str) -> DataFrame:
    """SLA counts and compliance per 5-minute order window, seller, category and state."""
    return views.fulfillment_sla(read_table(spark, folder, "order_placed"),
                                 read_table(spark, folder, "delivery_update"))


def seller_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly seller activity, mean review score and response rate."""
    return views.seller_health(read_table(spark, folder, "seller_activity"))


def seller_health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers below a 3.5 mean review score in two consecutive hours."""
    return views.seller_health_alerts(views.seller_health(read_table(spark, folder, "seller_activity")))


def late_shipment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Unshipped or late-picked-up orders in 1-hour windows sliding by 15 minutes."""
    return views.late_shipment_alerts(read_table(spark, folder, "order_placed"),
                                      read_table(spark, folder, "shipment_created"))


def delivery_zone_status(spark: SparkSession, folder: str) -> DataFrame:
    """Final delivery outcomes and success rate per 5-minute scan window and zone."""
    return views.delivery_zone_status(read_table(spark, folder, "delivery_update"))


def batch_recompute_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Independent recompute of the SLA view, written to its own versioned result table.

    Returns the rows of that write (an empty recompute writes nothing).
    """
    rows = recompute.recompute_sla(read_table(spark, folder, "order_placed"),
                                   read_table(spark, folder, "delivery_update"))
    table = VersionedTable(spark, new_work_dir(spark, "sla_batch"), SLA_KEY, "window_end")
    table.write(rows, write_id="recompute")
    return table.read_latest().select(*rows.columns)


def dedup_fulfillment_sla(spark: SparkSession, folder: str) -> DataFrame:
    """The SLA view over one row per event id on both inputs."""
    return views.fulfillment_sla(dedup.dedup_events(read_table(spark, folder, "order_placed")),
                                 dedup.dedup_events(read_table(spark, folder, "delivery_update")))


def unshipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without a shipment two hours after placement, as of the last order produced."""
    return reports.unshipped_orders(read_table(spark, folder, "order_placed"),
                                    read_table(spark, folder, "shipment_created"))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """One fulfilment record per order."""
    return reports.order_lifecycle(read_table(spark, folder, "order_placed"),
                                   read_table(spark, folder, "shipment_created"),
                                   read_table(spark, folder, "delivery_update"))


RISK_AS_OF = dt.datetime(2024, 2, 19, tzinfo=dt.timezone.utc)


def sla_breach_risk(spark: SparkSession, folder: str, as_of=RISK_AS_OF) -> DataFrame:
    """The chance of every open order to miss its SLA deadline, from what had arrived by ``as_of``."""
    return breach_risk.breach_risk(read_table(spark, folder, "order_placed"), read_table(spark, folder, "shipment_created"),
                                   read_table(spark, folder, "delivery_update"), as_of)


def missed_deadline_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Why, and by how much, orders missed their SLA deadline, per seller and carrier."""
    return reports.missed_deadline_causes(read_table(spark, folder, "order_placed"), read_table(spark, folder, "shipment_created"),
                                          read_table(spark, folder, "delivery_update"))


def carrier_sla_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily delivered volume and SLA outcomes per carrier."""
    return reports.carrier_sla_performance(read_table(spark, folder, "order_placed"),
                                           read_table(spark, folder, "shipment_created"),
                                           read_table(spark, folder, "delivery_update"))


def seller_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and day: orders, SLA outcomes, reviews and alerts."""
    orders = read_table(spark, folder, "order_placed")
    deliveries = read_table(spark, folder, "delivery_update")
    activity = read_table(spark, folder, "seller_activity")
    health = views.seller_health(activity)
    return reports.seller_daily_scorecard(views.fulfillment_sla(orders, deliveries), health,
                                          views.seller_health_alerts(health), activity)


def delivery_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 order-to-delivery hours per zone and day."""
    return reports.delivery_latency_quantiles(read_table(spark, folder, "order_placed"),
                                              read_table(spark, folder, "delivery_update"))


def distinct_customers_per_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Exact orders and approximate distinct customers per seller and day."""
    return reports.distinct_customers_per_seller(read_table(spark, folder, "order_placed"))


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders held by the top tenth of sellers."""
    return reports.seller_concentration(read_table(spark, folder, "order_placed"))



# Reference SQL for DuckDB over the same tables.
def _then_rest(schema, skip) -> str:
    """Remaining columns in table order, ascending with nulls first, as final tie-breakers."""
    return ", ".join(f"{f.name} ASC NULLS FIRST" for f in schema.fields if f.name not in skip)


_ORDER_TIES = _then_rest(ORDER_PLACED, {"order_id", "produced_at"})
_FIRST_ORDER = f"""(SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY produced_at, {_ORDER_TIES}) AS _rn
  FROM order_placed WHERE order_id IS NOT NULL) WHERE _rn = 1)"""

UNSHIPPED_ORDERS_SQL = f"""
WITH p AS (SELECT max(produced_at) AS as_of FROM order_placed),
e AS (SELECT * FROM order_placed
      WHERE order_id IS NOT NULL
        AND NOT coalesce(fault_type = 'null_field' AND is_injected_fault IS DISTINCT FROM false, false)),
f AS (SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY produced_at, {_ORDER_TIES}) AS _rn FROM e)
      WHERE _rn = 1)
SELECT f.order_id, f.seller_id, f.state_code, f.product_category, f.event_time AS order_placed_at,
       (epoch_us((SELECT as_of FROM p)) - epoch_us(f.event_time)) // 3600000000 AS hours_waiting
FROM f
WHERE (SELECT min(event_time) FROM e WHERE e.order_id = f.order_id) <= (SELECT as_of FROM p) - INTERVAL 2 HOUR
  AND NOT EXISTS (SELECT 1 FROM shipment_created s
                  WHERE s.order_id = f.order_id AND s.produced_at <= (SELECT as_of FROM p))
"""

ORDER_LIFECYCLE_SQL = f"""
WITH o AS {_FIRST_ORDER},
s AS (SELECT order_id, count(DISTINCT shipment_id) AS shipment_count, min(actual_pickup_at) AS first_pickup_at
      FROM shipment_created WHERE order_id IS NOT NULL GROUP BY order_id),
ff AS (SELECT order_id, scanned_at AS first_final_at, status AS first_final_status FROM (
         SELECT *, row_number() OVER (PARTITION BY order_id
                                      ORDER BY scanned_at, (status = 'delivered') DESC NULLS LAST,
                                               update_id NULLS FIRST) AS _rn
         FROM delivery_update WHERE is_final AND order_id IS NOT NULL AND scanned_at IS NOT NULL)
       WHERE _rn = 1),
fd AS (SELECT order_id, min(scanned_at) AS first_delivered_at FROM delivery_update
       WHERE is_final AND status = 'delivered' AND order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.seller_id, o.product_category, o.state_code, o.event_time AS placed_at, o.sla_deadline_at,
       coalesce(s.shipment_count, 0) AS shipment_count, s.first_pickup_at, ff.first_final_at, ff.first_final_status,
       fd.first_delivered_at,
       CASE WHEN fd.first_delivered_at <= o.sla_deadline_at THEN 'within'
            WHEN fd.first_delivered_at > o.sla_deadline_at THEN 'breached' END AS sla_outcome
FROM o LEFT JOIN s USING (order_id) LEFT JOIN ff USING (order_id) LEFT JOIN fd USING (order_id)
"""

MISSED_DEADLINE_CAUSES_SQL = f"""
WITH now AS (SELECT max(produced_at) AS as_of FROM delivery_update),
carrier AS (SELECT order_id, carrier_code FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY actual_pickup_at NULLS LAST, shipment_id NULLS LAST,
                                                              carrier_code NULLS LAST) AS _rn
  FROM shipment_created WHERE order_id IS NOT NULL) WHERE _rn = 1)
SELECT seller_id, carrier_code,
       CASE WHEN shipment_count = 0 THEN 'no_shipment_created'
            WHEN first_pickup_at > placed_at + INTERVAL 48 HOUR THEN 'late_pickup'
            WHEN first_delivered_at IS NULL THEN 'not_delivered' ELSE 'slow_delivery' END AS cause,
       count(*) AS missed_orders,
       avg((epoch_us(coalesce(first_delivered_at, as_of)) - epoch_us(sla_deadline_at)) / 3600000000.0) AS mean_hours_late
FROM ({ORDER_LIFECYCLE_SQL}) LEFT JOIN carrier USING (order_id), now
WHERE coalesce(first_delivered_at > sla_deadline_at, first_delivered_at IS NULL AND sla_deadline_at < as_of)
GROUP BY 1, 2, 3
"""

_SHIP_TIES = _then_rest(SHIPMENT_CREATED, {"shipment_id", "produced_at"})
CARRIER_SLA_PERFORMANCE_SQL = f"""
WITH o AS {_FIRST_ORDER},
s AS (SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY produced_at, {_SHIP_TIES}) AS _rn
        FROM shipment_created WHERE shipment_id IS NOT NULL) WHERE _rn = 1),
d AS (SELECT shipment_id, min(scanned_at) AS delivered_at FROM delivery_update
      WHERE is_final AND status = 'delivered' AND shipment_id IS NOT NULL GROUP BY shipment_id)
SELECT s.carrier_code, CAST(d.delivered_at AS DATE) AS day, count(*) AS delivered_shipments,
       count(*) FILTER (WHERE d.delivered_at <= o.sla_deadline_at) AS within_sla,
       count(*) FILTER (WHERE d.delivered_at > o.sla_deadline_at) AS breached,
       avg((epoch_us(d.delivered_at) - epoch_us(o.event_time)) / 3600000000.0) AS mean_hours_to_deliver
FROM s JOIN d USING (shipment_id) JOIN o ON o.order_id = s.order_id
WHERE d.delivered_at IS NOT NULL
GROUP BY 1, 2
"""

SELLER_CONCENTRATION_SQL = """
WITH per AS (SELECT seller_id, count(DISTINCT order_id) AS orders FROM order_placed
             WHERE seller_id IS NOT NULL AND order_id IS NOT NULL GROUP BY seller_id),
n AS (SELECT count(*) AS sellers, greatest(1, count(*) // 10) AS top_n FROM per),
ranked AS (SELECT orders, row_number() OVER (ORDER BY orders DESC) AS r FROM per)
SELECT n.sellers, CASE WHEN n.sellers > 0 THEN n.top_n ELSE 0 END AS top_n,
       coalesce((SELECT sum(orders) FROM ranked WHERE r <= n.top_n), 0) AS top_orders,
       coalesce((SELECT sum(orders) FROM per), 0) AS total_orders,
       (SELECT sum(orders) FROM ranked WHERE r <= n.top_n) / (SELECT sum(orders) FROM per) AS share
FROM n
"""


def _scorecard_sql() -> str:
    return f"""
WITH parts AS (
  SELECT seller_id, CAST(window_start AS DATE) AS day, orders_placed_count AS orders_placed,
         within_sla_count AS within_sla, breached_sla_count AS breached, 0 AS review_rows, 0 AS alerts
  FROM ({views.fulfillment_sla_sql()})
  UNION ALL
  SELECT seller_id, CAST(window_start AS DATE), 0, 0, 0, reviews_replied_count, 0 FROM ({views.seller_health_sql()})
  UNION ALL
  SELECT seller_id, CAST(alert_window_end - INTERVAL 1 HOUR AS DATE), 0, 0, 0, 0, 1
  FROM ({views.seller_health_alerts_sql()})
), scores AS (
  SELECT seller_id, CAST(event_time AS DATE) AS day, avg(review_score) AS avg_review_score
  FROM seller_activity WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT p.seller_id, p.day, sum(orders_placed) AS orders_placed, sum(within_sla) AS within_sla,
       sum(breached) AS breached, sum(review_rows) AS review_rows, any_value(s.avg_review_score) AS avg_review_score,
       sum(alerts) AS alerts
FROM parts p LEFT JOIN scores s ON s.seller_id = p.seller_id AND s.day = p.day
WHERE p.seller_id IS NOT NULL
GROUP BY p.seller_id, p.day
"""


SELLER_DAILY_SCORECARD_SQL = _scorecard_sql()

_DEDUP = """(SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY produced_at NULLS LAST,
           coalesce(fault_type IN ('duplicate', 'requeue'), false)) AS _rn FROM {t}) WHERE _rn = 1)"""
DEDUP_FULFILLMENT_SLA_SQL = views.fulfillment_sla_sql(_DEDUP.format(t="order_placed"),
                                                      _DEDUP.format(t="delivery_update"))


def open_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue, still undelivered orders as of the latest scan arrival."""
    return reports.open_sla_breaches(read_table(spark, folder, "order_placed"),
                                     read_table(spark, folder, "delivery_update"))


def seller_low_score_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of two or more consecutive hours with a mean review score below 3.5, per seller and state."""
    return reports.low_score_streaks(views.seller_health(read_table(spark, folder, "seller_activity")))


OPEN_SLA_BREACHES_SQL = f"""
WITH a AS (SELECT max(produced_at) AS as_of FROM delivery_update),
e AS (SELECT * FROM order_placed
      WHERE order_id IS NOT NULL
        AND NOT coalesce(fault_type = 'null_field' AND is_injected_fault IS DISTINCT FROM false, false)),
f AS (SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY produced_at, {_ORDER_TIES}) AS _rn FROM e)
      WHERE _rn = 1)
SELECT order_id, seller_id, product_category, state_code, sla_deadline_at,
       (epoch_us((SELECT as_of FROM a)) - epoch_us(sla_deadline_at)) // 3600000000 AS hours_overdue
FROM f
WHERE sla_deadline_at < (SELECT as_of FROM a)
  AND NOT EXISTS (SELECT 1 FROM delivery_update d
                  WHERE d.order_id = f.order_id AND d.is_final AND d.status = 'delivered'
                    AND d.produced_at <= (SELECT as_of FROM a))
"""

SELLER_LOW_SCORE_STREAKS_SQL = f"""
WITH low AS (SELECT * FROM ({views.SELLER_HEALTH_SQL}) WHERE seller_id IS NOT NULL AND avg_review_score < 3.5),
i AS (SELECT *, epoch_us(window_start) - row_number() OVER (PARTITION BY seller_id, state_code
                                                            ORDER BY window_start) * 3600000000 AS island
      FROM low)
SELECT seller_id, state_code, min(window_start) AS streak_start, max(window_end) AS streak_end,
       count(*) AS windows, min(avg_review_score) AS lowest_score, avg(avg_review_score) AS mean_score
FROM i GROUP BY seller_id, state_code, island HAVING count(*) >= 2
"""


def zone_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Shipments waiting in each delivery zone hour by hour, and how long the zone then stays silent."""
    return backlog.zone_backlog(read_table(spark, folder, "delivery_update"))


def zone_blackout_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Zone windows whose outcome counts change when zones starting '450' black out for two hours."""
    return reports.zone_blackout_impact(read_table(spark, folder, "delivery_update"))


def _blackout_impact_sql() -> str:
    before = views.delivery_zone_status_sql()
    after = views.delivery_zone_status_sql(f"({ZONE_BLACKOUT_SQL})")
    return f"""
WITH b AS ({before}), a AS ({after}),
j AS (
  SELECT coalesce(b.window_start, a.window_start) AS window_start,
         coalesce(b.delivery_zone, a.delivery_zone) AS delivery_zone,
         coalesce(b.deliveries_finalized_count, 0) AS finalized_before,
         coalesce(a.deliveries_finalized_count, 0) AS finalized_after,
         coalesce(b.delivered_count, 0) AS delivered_before, coalesce(a.delivered_count, 0) AS delivered_after
  FROM b FULL OUTER JOIN a ON b.window_start = a.window_start AND b.delivery_zone IS NOT DISTINCT FROM a.delivery_zone)
SELECT * FROM j WHERE finalized_before <> finalized_after OR delivered_before <> delivered_after
"""


ZONE_BLACKOUT_IMPACT_SQL = _blackout_impact_sql()
