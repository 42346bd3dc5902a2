"""The five event-time views, as pure functions from DataFrames to a DataFrame.

Each view is a plain aggregation (or join) that Catalyst plans with partial
(map-side) aggregation, so a hot seller, zone or window is combined before
the shuffle.  Window sizes, thresholds and limits are parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import half_up_percent, hop_starts, safe_ratio, shift_seconds
from ..schemas import SLA_KEY
from .filters import delivered_finals, eligible_orders, final_updates, shipment_status


def _tumble(df: DataFrame, time_col: str, size_seconds: int) -> DataFrame:
    """Add ``window_start`` of the epoch-aligned tumbling window holding ``time_col``."""
    w = F.window(F.col(time_col), f"{size_seconds} seconds")
    return df.where(F.col(time_col).isNotNull()).withColumn("window_start", w.start)


def fulfillment_sla(orders: DataFrame, deliveries: DataFrame, size_seconds: int = 300) -> DataFrame:
    """SLA counts and compliance per order window, seller, category and state.

    Orders (injected ``null_field`` rows removed) are left-joined to their
    delivered final scans on ``order_id`` with no time bound, so an order
    with n delivered finals contributes n rows and one without contributes a
    single row with no delivery.  The window comes from the order's
    ``event_time``.  ``sla_compliance_pct`` is 100 * within / delivered,
    half-up to two places, null when nothing was delivered.
    """
    o = (_tumble(eligible_orders(orders), "event_time", size_seconds)
         .select("window_start", "seller_id", "product_category", "state_code", "order_id",
                 "sla_deadline_at"))
    joined = o.join(delivered_finals(deliveries), "order_id", "left")
    agg = joined.groupBy("window_start", "seller_id", "product_category", "state_code").agg(
        F.count(F.lit(1)).alias("orders_placed_count"),
        F.count("delivered_at").alias("delivered_count"),
        F.count_if(F.col("delivered_at") <= F.col("sla_deadline_at")).alias("within_sla_count"),
        F.count_if(F.col("delivered_at") > F.col("sla_deadline_at")).alias("breached_sla_count"),
    )
    return fulfillment_sla_of(agg, size_seconds)


def fulfillment_sla_of(sums: DataFrame, size_seconds: int = 300, keep: Sequence[str] = ()) -> DataFrame:
    """The SLA view from its counts; the columns in ``keep`` are carried along."""
    return sums.select(
        "window_start", shift_seconds("window_start", size_seconds).alias("window_end"),
        "seller_id", "product_category", "state_code", "orders_placed_count", "delivered_count",
        "within_sla_count", "breached_sla_count",
        half_up_percent("within_sla_count", "delivered_count").alias("sla_compliance_pct"), *keep)


def fulfillment_sla_sums(orders: DataFrame, deliveries: DataFrame, size_seconds: int = 300) -> DataFrame:
    """What every ``step`` adds to the counts of the SLA view.

    Both inputs have a ``step`` (long) at which each row joined them.  The
    counts of a step and all earlier ones add up to the view over the rows up
    to that step.  An order counts once alone; each delivered final counts it
    again, but for the first one, whose marker takes the order alone back.
    """
    o = _tumble(eligible_orders(orders), "event_time", size_seconds).select(
        *SLA_KEY, "order_id", "sla_deadline_at", F.col("step").alias("order_step"))
    finals = delivered_finals(deliveries, "step").withColumn("placed", F.lit(1))
    firsts = finals.groupBy("order_id").agg(F.min("step").alias("step")).withColumn("placed", F.lit(-1))
    pairs = o.join(finals.unionByName(firsts, allowMissingColumns=True), "order_id").withColumn("step", F.greatest("order_step", "step"))
    alone = o.withColumns({"step": F.col("order_step"), "placed": F.lit(1), "delivered_at": F.lit(None).cast("timestamp")})
    columns = [*SLA_KEY, "step", "placed", "delivered_at", "sla_deadline_at"]
    return pairs.select(*columns).unionByName(alone.select(*columns)).groupBy(*SLA_KEY, "step").agg(
        F.sum("placed").alias("orders_placed_count"),
        F.count("delivered_at").alias("delivered_count"),
        F.count_if(F.col("delivered_at") <= F.col("sla_deadline_at")).alias("within_sla_count"),
        F.count_if(F.col("delivered_at") > F.col("sla_deadline_at")).alias("breached_sla_count"))


def seller_activity_sums(activity: DataFrame, size_seconds: int = 3600, by: Sequence[str] = ()) -> DataFrame:
    """What the seller health view counts and adds up, per hour, seller, state and the columns in ``by``.

    Sums of parts can be added up again.
    """
    t = F.col("activity_type")
    return (_tumble(activity, "event_time", size_seconds)
            .groupBy("window_start", "seller_id", "state_code", *by).agg(
                F.count(F.lit(1)).alias("activity_event_count"),
                F.count_if(t == "listing_created").alias("listings_created_count"),
                F.count_if(t == "response_sent").alias("responses_sent_count"),
                F.count_if(t == "review_replied").alias("reviews_replied_count"),
                F.count_if(t.isin("listing_created", "listing_updated")).alias("listings_count"),
                F.count("review_score").alias("score_count"),
                F.coalesce(F.sum("review_score"), F.lit(0.0)).alias("score_sum")))


def seller_health_of(sums: DataFrame, size_seconds: int = 3600, keep_sums: Sequence[str] = ()) -> DataFrame:
    """The seller health view from its sums; ``keep_sums`` are carried along."""
    return sums.select(
        "window_start", shift_seconds("window_start", size_seconds).alias("window_end"),
        "seller_id", "state_code", "activity_event_count", "listings_created_count",
        "responses_sent_count", "reviews_replied_count",
        F.try_divide("score_sum", "score_count").alias("avg_review_score"),
        safe_ratio("responses_sent_count", "listings_count").alias("response_rate"), *keep_sums)


def seller_health(activity: DataFrame, size_seconds: int = 3600) -> DataFrame:
    """Hourly activity counts, mean review score and response rate per seller and state.

    ``response_rate`` is responses / (listings created + updated), unrounded,
    null when there were no listings.  The mean covers every non-null
    ``review_score`` in the group, whatever the activity type.
    """
    return seller_health_of(seller_activity_sums(activity, size_seconds), size_seconds)


def seller_health_alerts(health: DataFrame, threshold: float = 3.5, step_seconds: int = 3600,
                         keep_previous_state: bool = False) -> DataFrame:
    """Sellers whose mean review score is below ``threshold`` in two adjacent windows.

    Each low row is paired with every low row of the same seller exactly one
    step earlier, whatever the two states are, so m low states now and n
    before give m * n alerts.  A null score or a missing window breaks the
    chain.  This is a self equi-join on (seller, shifted start) rather than a
    ``lag``, because a seller may have several rows per window.
    """
    low = health.where(F.col("seller_id").isNotNull() & (F.col("avg_review_score") < threshold))
    curr = low.select("window_start", "window_end", "seller_id", "state_code",
                      F.col("avg_review_score").alias("current_score"))
    prev = low.select(shift_seconds("window_start", step_seconds).alias("window_start"), "seller_id",
                      F.col("state_code").alias("previous_state_code"),
                      F.col("avg_review_score").alias("previous_score"))
    pairs = curr.join(prev, ["seller_id", "window_start"], "inner")
    cols = [F.col("window_end").alias("alert_window_end"), "seller_id", "state_code",
            "current_score", "previous_score"]
    if keep_previous_state:
        cols.append("previous_state_code")
    return pairs.select(*cols)


def late_shipment_alerts(orders: DataFrame, shipments: DataFrame, limit_seconds: int = 48 * 3600,
                         size_seconds: int = 3600, slide_seconds: int = 900) -> DataFrame:
    """Orders with no shipment, or a pickup later than the limit, in each sliding window.

    Orders are left-joined to shipments on ``order_id``; the status filter
    runs before the hop expansion so only alerting rows are multiplied by
    the ``size / slide`` windows.
    """
    o = orders.where(F.col("event_time").isNotNull()).select(
        "order_id", "seller_id", "state_code", "product_category",
        F.col("event_time").alias("order_placed_at"))
    s = shipments.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("actual_pickup_at").alias("pickup_at"), "shipment_id",
        F.lit(True).alias("_matched"))
    status = shipment_status(F.col("_matched"), F.col("order_placed_at"), F.col("pickup_at"), limit_seconds)
    alerts = o.join(s, "order_id", "left").withColumn("alert_status", status).where(
        F.col("alert_status").isNotNull())
    hopped = alerts.withColumn("window_start", F.explode(hop_starts("order_placed_at", size_seconds,
                                                                    slide_seconds)))
    return hopped.select(
        "window_start", shift_seconds("window_start", size_seconds).alias("window_end"),
        "order_id", "seller_id", "state_code", "product_category", "order_placed_at", "pickup_at",
        "shipment_id", "alert_status")


def delivery_zone_sums(deliveries: DataFrame, size_seconds: int = 300, by: Sequence[str] = ()) -> DataFrame:
    """Final scans by outcome per scan window, delivery zone and the columns in ``by``; sums of parts can be added up again."""
    s = F.col("status")
    return (_tumble(final_updates(deliveries), "scanned_at", size_seconds)
            .groupBy("window_start", "delivery_zone", *by).agg(
                F.count(F.lit(1)).alias("deliveries_finalized_count"),
                F.count_if(s == "delivered").alias("delivered_count"),
                F.count_if(s == "failed_attempt").alias("failed_attempt_count"),
                F.count_if(s == "returned").alias("returned_count")))


def delivery_zone_status_of(sums: DataFrame, size_seconds: int = 300, keep: Sequence[str] = ()) -> DataFrame:
    """The zone view from its sums; the columns in ``keep`` are carried along."""
    return sums.select(
        "window_start", shift_seconds("window_start", size_seconds).alias("window_end"),
        "delivery_zone", "deliveries_finalized_count", "delivered_count", "failed_attempt_count",
        "returned_count",
        half_up_percent("delivered_count", "deliveries_finalized_count").alias("delivery_success_pct"), *keep)


def delivery_zone_status(deliveries: DataFrame, size_seconds: int = 300) -> DataFrame:
    """Final outcomes and success rate per scan window and delivery zone.

    Every final scan counts, whatever its status; ``delivery_success_pct`` is
    100 * delivered / finalized, half-up to two places.
    """
    return delivery_zone_status_of(delivery_zone_sums(deliveries, size_seconds), size_seconds)


# Reference SQL for DuckDB over the same tables (each registered as a view
# under its table name).  The builders take the input relations so the same
# text also describes the views over on-time or deduplicated rows.
def _floor_sql(col: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"make_timestamp(epoch_us({col}) - (epoch_us({col}) % {us}))"


def fulfillment_sla_sql(orders: str = "order_placed", deliveries: str = "delivery_update") -> str:
    return f"""
WITH o AS (
  SELECT {_floor_sql('event_time', 300)} AS window_start, seller_id, product_category,
         state_code, order_id, sla_deadline_at
  FROM {orders}
  WHERE event_time IS NOT NULL
    AND NOT coalesce(fault_type = 'null_field' AND is_injected_fault IS DISTINCT FROM false, false)
), f AS (
  SELECT order_id, scanned_at AS delivered_at FROM {deliveries}
  WHERE is_final AND status = 'delivered' AND order_id IS NOT NULL
), g AS (
  SELECT window_start, seller_id, product_category, state_code,
         count(*) AS orders_placed_count, count(delivered_at) AS delivered_count,
         count(*) FILTER (WHERE delivered_at <= sla_deadline_at) AS within_sla_count,
         count(*) FILTER (WHERE delivered_at > sla_deadline_at) AS breached_sla_count
  FROM o LEFT JOIN f USING (order_id)
  GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, seller_id, product_category,
       state_code, orders_placed_count, delivered_count, within_sla_count, breached_sla_count,
       CASE WHEN delivered_count > 0
            THEN ((20000 * within_sla_count + delivered_count) // (2 * delivered_count)) / 100.0 END
         AS sla_compliance_pct
FROM g
"""


def seller_health_sql(activity: str = "seller_activity") -> str:
    ws = _floor_sql("event_time", 3600)
    return f"""
SELECT {ws} AS window_start, {ws} + INTERVAL 1 HOUR AS window_end, seller_id, state_code,
       count(*) AS activity_event_count,
       count(*) FILTER (WHERE activity_type = 'listing_created') AS listings_created_count,
       count(*) FILTER (WHERE activity_type = 'response_sent') AS responses_sent_count,
       count(*) FILTER (WHERE activity_type = 'review_replied') AS reviews_replied_count,
       avg(review_score) AS avg_review_score,
       count(*) FILTER (WHERE activity_type = 'response_sent')::DOUBLE
         / nullif(count(*) FILTER (WHERE activity_type IN ('listing_created', 'listing_updated')), 0)
         AS response_rate
FROM {activity} WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def seller_health_alerts_sql(activity: str = "seller_activity") -> str:
    return f"""
WITH h AS ({seller_health_sql(activity)})
SELECT c.window_end AS alert_window_end, c.seller_id, c.state_code,
       c.avg_review_score AS current_score, p.avg_review_score AS previous_score
FROM h c JOIN h p ON c.seller_id = p.seller_id AND p.window_start = c.window_start - INTERVAL 1 HOUR
WHERE c.avg_review_score < 3.5 AND p.avg_review_score < 3.5
"""


def late_shipment_alerts_sql(orders: str = "order_placed", shipments: str = "shipment_created") -> str:
    ws = _floor_sql("order_placed_at", 900)
    return f"""
WITH j AS (
  SELECT o.order_id, o.seller_id, o.state_code, o.product_category, o.event_time AS order_placed_at,
         s.actual_pickup_at AS pickup_at, s.shipment_id, s.order_id IS NOT NULL AS matched
  FROM {orders} o LEFT JOIN {shipments} s ON o.order_id = s.order_id
  WHERE o.event_time IS NOT NULL
), a AS (
  SELECT *, CASE WHEN NOT matched THEN 'no_shipment_created'
                 WHEN pickup_at > order_placed_at + INTERVAL 48 HOUR THEN 'late_pickup' END AS alert_status
  FROM j
), w AS (SELECT unnest([0, 1, 2, 3]) AS k)
SELECT {ws} - k * INTERVAL 15 MINUTE AS window_start,
       {ws} - k * INTERVAL 15 MINUTE + INTERVAL 1 HOUR AS window_end,
       order_id, seller_id, state_code, product_category, order_placed_at, pickup_at, shipment_id,
       alert_status
FROM a, w WHERE alert_status IS NOT NULL
"""


def delivery_zone_status_sql(deliveries: str = "delivery_update") -> str:
    return f"""
WITH g AS (
  SELECT {_floor_sql('scanned_at', 300)} AS window_start, delivery_zone,
         count(*) AS deliveries_finalized_count,
         count(*) FILTER (WHERE status = 'delivered') AS delivered_count,
         count(*) FILTER (WHERE status = 'failed_attempt') AS failed_attempt_count,
         count(*) FILTER (WHERE status = 'returned') AS returned_count
  FROM {deliveries} WHERE is_final AND scanned_at IS NOT NULL
  GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, delivery_zone,
       deliveries_finalized_count, delivered_count, failed_attempt_count, returned_count,
       ((20000 * delivered_count + deliveries_finalized_count) // (2 * deliveries_finalized_count)) / 100.0
         AS delivery_success_pct
FROM g
"""


FULFILLMENT_SLA_SQL = fulfillment_sla_sql()
SELLER_HEALTH_SQL = seller_health_sql()
SELLER_HEALTH_ALERTS_SQL = seller_health_alerts_sql()
LATE_SHIPMENT_ALERTS_SQL = late_shipment_alerts_sql()
DELIVERY_ZONE_STATUS_SQL = delivery_zone_status_sql()
