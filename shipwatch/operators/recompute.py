"""Independent batch recompute of the fulfilment SLA view.

It deliberately shares no code path with :func:`views.fulfillment_sla`:
delivered finals are first collapsed to (order, delivery time, copies), the
window is computed arithmetically instead of with ``window()``, and counts
are weighted sums.  It gives the same counts, so a difference between the
two is a real divergence in the streamed result, not a shared bug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import half_up_percent, shift_seconds, window_floor


def recompute_sla(orders: DataFrame, deliveries: DataFrame, size_seconds: int = 300) -> DataFrame:
    """SLA rows in the sink's shape: no ``delivered_count``, percentage of resolved orders.

    ``sla_compliance_pct`` is 100 * within / (within + breached), half-up to
    two places, 0.0 when nothing was resolved.
    """
    flagged_null = F.coalesce((F.col("fault_type") == "null_field")
                              & F.coalesce(F.col("is_injected_fault"), F.lit(True)), F.lit(False))
    kept = (orders.where(~flagged_null & F.col("event_time").isNotNull())
            .select(window_floor("event_time", size_seconds).alias("window_start"), "seller_id",
                    "product_category", "state_code", "order_id",
                    F.col("sla_deadline_at").alias("deadline")))
    delivered = (deliveries
                 .where((F.col("status") == "delivered") & (F.col("is_final") == F.lit(True))
                        & F.col("order_id").isNotNull())
                 .groupBy("order_id", "scanned_at").agg(F.count(F.lit(1)).alias("copies")))
    rows = kept.join(delivered, "order_id", "left_outer")
    weight = F.coalesce(F.col("copies"), F.lit(1))
    within = F.when(F.col("scanned_at") <= F.col("deadline"), F.col("copies")).otherwise(0)
    breached = F.when(F.col("scanned_at") > F.col("deadline"), F.col("copies")).otherwise(0)
    agg = rows.groupBy("window_start", "seller_id", "product_category", "state_code").agg(
        F.sum(weight).cast("long").alias("orders_placed_count"),
        F.sum(within).cast("long").alias("within_sla_count"),
        F.sum(breached).cast("long").alias("breached_sla_count"))
    return agg.select(
        "window_start", shift_seconds("window_start", size_seconds).alias("window_end"),
        "seller_id", "product_category", "state_code", "orders_placed_count", "within_sla_count",
        "breached_sla_count",
        half_up_percent(F.col("within_sla_count"),
                        F.col("within_sla_count") + F.col("breached_sla_count"),
                        when_zero=0.0).alias("sla_compliance_pct"))


# Reference SQL for DuckDB over the same tables.
def recompute_sla_sql(orders: str = "order_placed", deliveries: str = "delivery_update") -> str:
    return f"""
WITH o AS (
  SELECT make_timestamp(epoch_us(event_time) - (epoch_us(event_time) % 300000000)) AS window_start,
         seller_id, product_category, state_code, order_id, sla_deadline_at
  FROM {orders}
  WHERE event_time IS NOT NULL
    AND NOT coalesce(fault_type = 'null_field' AND is_injected_fault IS DISTINCT FROM false, false)
), f AS (
  SELECT order_id, scanned_at FROM {deliveries}
  WHERE is_final AND status = 'delivered' AND order_id IS NOT NULL
), g AS (
  SELECT window_start, seller_id, product_category, state_code, count(*) AS orders_placed_count,
         count(*) FILTER (WHERE scanned_at <= sla_deadline_at) AS within_sla_count,
         count(*) FILTER (WHERE scanned_at > sla_deadline_at) AS breached_sla_count
  FROM o LEFT JOIN f USING (order_id) GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, seller_id, product_category,
       state_code, orders_placed_count, within_sla_count, breached_sla_count,
       CASE WHEN within_sla_count + breached_sla_count > 0
            THEN ((20000 * within_sla_count + within_sla_count + breached_sla_count)
                  // (2 * (within_sla_count + breached_sla_count))) / 100.0 ELSE 0.0 END
         AS sla_compliance_pct
FROM g
"""


RECOMPUTE_SLA_SQL = recompute_sla_sql()
