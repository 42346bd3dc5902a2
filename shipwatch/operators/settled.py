"""What the live views hold once their input has drained.

A live view keeps only rows the lateness gate accepts, so its settled
content is the batch view over the on-time rows of each input topic.  This
is what replays, drills and reconciliations compare against; the streaming
jobs in :mod:`shipwatch.streaming` maintain the same content incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..schemas import GATE_TIME
from . import views
from ..sources.versioned import latest_rows
from .gate import accepted_rows, on_time_sql


def on_time(df: DataFrame, topic: str, delay_seconds: int = 300) -> DataFrame:
    """Rows of ``topic`` that arrive within the lateness limit."""
    return accepted_rows(df, GATE_TIME[topic], "produced_at", delay_seconds)


def settled_fulfillment_sla(orders: DataFrame, deliveries: DataFrame, delay_seconds: int = 300) -> DataFrame:
    return views.fulfillment_sla(on_time(orders, "order_placed", delay_seconds),
                                 on_time(deliveries, "delivery_update", delay_seconds))


def settled_seller_health(activity: DataFrame, delay_seconds: int = 300) -> DataFrame:
    return views.seller_health(on_time(activity, "seller_activity", delay_seconds))


def settled_seller_alerts(activity: DataFrame, delay_seconds: int = 300) -> DataFrame:
    return views.seller_health_alerts(settled_seller_health(activity, delay_seconds))


def settled_late_shipments(orders: DataFrame, shipments: DataFrame, delay_seconds: int = 300) -> DataFrame:
    """Late-shipment alerts keyed by (window_start, order_id): latest pickup, then shipment id wins."""
    alerts = views.late_shipment_alerts(on_time(orders, "order_placed", delay_seconds),
                                        on_time(shipments, "shipment_created", delay_seconds))
    return keyed_late_shipments(alerts)


def keyed_late_shipments(alerts: DataFrame) -> DataFrame:
    """One alert per (window_start, order_id): greatest pickup_at (null lowest), then shipment_id."""
    cols = alerts.columns
    out = latest_rows(alerts, ["window_start", "order_id"], ["pickup_at", "shipment_id"])
    return out.select(*cols)


def settled_delivery_zones(deliveries: DataFrame, delay_seconds: int = 300) -> DataFrame:
    return views.delivery_zone_status(on_time(deliveries, "delivery_update", delay_seconds))


# Reference SQL for DuckDB: the settled views over on-time rows.
def _on_time(table: str, delay_seconds: int) -> str:
    return on_time_sql(table, GATE_TIME[table], delay_seconds)


def settled_fulfillment_sla_sql(delay_seconds: int = 300, orders: str = "order_placed",
                                deliveries: str = "delivery_update") -> str:
    return views.fulfillment_sla_sql(on_time_sql(orders, "event_time", delay_seconds),
                                     on_time_sql(deliveries, "scanned_at", delay_seconds))


def settled_seller_health_sql(delay_seconds: int = 300) -> str:
    return views.seller_health_sql(_on_time("seller_activity", delay_seconds))


def settled_seller_alerts_sql(delay_seconds: int = 300) -> str:
    return views.seller_health_alerts_sql(_on_time("seller_activity", delay_seconds))


def keyed_late_shipments_sql(alerts: str) -> str:
    """One alert per window and order, as :func:`keyed_late_shipments` picks it."""
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start, order_id
                               ORDER BY pickup_at DESC NULLS LAST, shipment_id DESC NULLS LAST,
                                        window_end DESC, seller_id DESC NULLS LAST,
                                        state_code DESC NULLS LAST, product_category DESC NULLS LAST,
                                        order_placed_at DESC, alert_status DESC) AS _rn
  FROM ({alerts})) WHERE _rn = 1
"""


def settled_late_shipments_sql(delay_seconds: int = 300) -> str:
    return keyed_late_shipments_sql(views.late_shipment_alerts_sql(_on_time("order_placed", delay_seconds),
                                                                  _on_time("shipment_created", delay_seconds)))


def settled_delivery_zones_sql(delay_seconds: int = 300) -> str:
    return views.delivery_zone_status_sql(_on_time("delivery_update", delay_seconds))


SETTLED_FULFILLMENT_SLA_SQL = settled_fulfillment_sla_sql()
SETTLED_SELLER_HEALTH_SQL = settled_seller_health_sql()
SETTLED_SELLER_ALERTS_SQL = settled_seller_alerts_sql()
SETTLED_LATE_SHIPMENTS_SQL = settled_late_shipments_sql()
SETTLED_DELIVERY_ZONES_SQL = settled_delivery_zones_sql()
TOLERANT_FULFILLMENT_SLA_SQL = settled_fulfillment_sla_sql(21600)
