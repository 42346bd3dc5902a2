"""Where deliveries queue up: shipments waiting in each delivery zone, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import window_floor

HOUR = 3600


def zone_backlog(deliveries: DataFrame) -> DataFrame:
    """Scans, waiting shipments and the silence that follows, per delivery zone and hour with a scan.

    A shipment waits in the zone of its latest scan until it is scanned
    elsewhere or finally.  Of scans at the same time, a final one counts as
    the latest, then the one with the greatest update_id.

    Only a shipment's last scan of each hour matters for the state at the
    hour's end.  Each such state adds one to its zone in its own hour and takes
    it back in the hour of the next, so a running sum per zone counts the
    waiting shipments.  The windows hold one row per hour, whatever the number
    of scans.
    """
    scans = deliveries.select("delivery_zone", "shipment_id", "scanned_at", "update_id",
                              F.coalesce("is_final", F.lit(False)).alias("final"),
                              window_floor("scanned_at", HOUR).alias("hour_start"))
    states = scans.groupBy("shipment_id", "hour_start").agg(
        F.max(F.struct("scanned_at", "final", "update_id", "delivery_zone")).alias("last"))
    following = F.lead("hour_start").over(Window.partitionBy("shipment_id").orderBy("hour_start"))
    waits = states.withColumn("until", following).where(~F.col("last.final"))
    changes = waits.select(F.col("last.delivery_zone").alias("delivery_zone"), F.explode(F.array(
        F.struct(F.col("hour_start"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("hour_start"), F.lit(-1).alias("change")))).alias("at"))
    changes = changes.select("delivery_zone", "at.*", F.lit(0).alias("scans")).where("hour_start is not null")
    hours = (scans.select("delivery_zone", "hour_start", F.lit(0).alias("change"), F.lit(1).alias("scans")).union(changes)
             .groupBy("delivery_zone", "hour_start").agg(F.sum("scans").alias("scans"), F.sum("change").alias("change")))
    in_order = Window.partitionBy("delivery_zone").orderBy("hour_start")
    waiting = hours.withColumn("waiting_shipments", F.sum("change").over(in_order)).where("scans > 0")
    end = F.timestamp_seconds(F.unix_seconds(deliveries.agg(window_floor(F.max("scanned_at"), HOUR)).scalar()) + HOUR)
    next_scan = F.coalesce(F.lead("hour_start").over(in_order), end)
    silent = ((F.unix_seconds(next_scan) - F.unix_seconds("hour_start")) / HOUR).cast("long") - 1
    return waiting.select("delivery_zone", "hour_start", "scans", "waiting_shipments", silent.alias("silent_hours"))


# Reference SQL for DuckDB: every hour's end is compared with all earlier scans.
ZONE_BACKLOG_SQL = """
WITH hours AS (
  SELECT delivery_zone, date_trunc('hour', scanned_at) AS hour_start, count(*) AS scans
  FROM delivery_update GROUP BY ALL),
ends AS (SELECT DISTINCT hour_start FROM hours),
latest AS (
  SELECT e.hour_start, d.shipment_id, d.delivery_zone, d.is_final
  FROM ends e JOIN delivery_update d ON d.scanned_at < e.hour_start + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY e.hour_start, d.shipment_id
    ORDER BY d.scanned_at DESC, coalesce(d.is_final, false) DESC, d.update_id DESC, d.delivery_zone DESC NULLS LAST) = 1),
waiting AS (
  SELECT hour_start, delivery_zone, count(*) AS n FROM latest WHERE is_final IS NOT TRUE GROUP BY ALL)
SELECT h.delivery_zone, h.hour_start, h.scans, coalesce(w.n, 0) AS waiting_shipments,
  date_diff('hour', h.hour_start, coalesce(
    lead(h.hour_start) OVER (PARTITION BY h.delivery_zone ORDER BY h.hour_start),
    (SELECT max(hour_start) FROM hours) + INTERVAL 1 HOUR)) - 1 AS silent_hours
FROM hours h LEFT JOIN waiting w ON w.hour_start = h.hour_start AND w.delivery_zone IS NOT DISTINCT FROM h.delivery_zone
"""
