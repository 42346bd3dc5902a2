"""Row filters and per-row classifications used by the views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import shift_seconds


def is_eligible() -> Column:
    """Whether an order row is no injected ``null_field`` order.

    Those have ``null_field`` as ``fault_type`` and an ``is_injected_fault``
    that is not false (true or null); the tag with a false flag counts as real.
    """
    injected_null = (F.col("fault_type") == "null_field") & ~F.col("is_injected_fault").eqNullSafe(False)
    return ~F.coalesce(injected_null, F.lit(False))


def eligible_orders(orders: DataFrame) -> DataFrame:
    """Drop injected ``null_field`` orders."""
    return orders.where(is_eligible())


def delivered_finals(deliveries: DataFrame, *others: str) -> DataFrame:
    """Final scans with status ``delivered``: ``order_id``, ``delivered_at`` and the ``others``."""
    return (deliveries
            .where(F.col("is_final") & (F.col("status") == "delivered") & F.col("order_id").isNotNull())
            .select("order_id", F.col("scanned_at").alias("delivered_at"), *others))


def final_updates(deliveries: DataFrame) -> DataFrame:
    """All final scans (``is_final`` true), whatever their status."""
    return deliveries.where(F.col("is_final"))


def sla_outcome(delivered_at: Column, deadline: Column) -> Column:
    """'within' at or before the deadline, 'breached' after, null otherwise."""
    return (F.when(delivered_at <= deadline, F.lit("within"))
            .when(delivered_at > deadline, F.lit("breached")))


def shipment_status(matched: Column, placed_at: Column, pickup_at: Column,
                    limit_seconds: int = 48 * 3600) -> Column:
    """'no_shipment_created', 'late_pickup' (strictly over the limit) or null.

    A pickup exactly at the limit, or a null pickup time, gives null.
    """
    return (F.when(~F.coalesce(matched, F.lit(False)), F.lit("no_shipment_created"))
            .when(pickup_at > shift_seconds(placed_at, limit_seconds), F.lit("late_pickup")))


# SLA allowance in hours per product category.
SLA_HOURS = {
    "bed_bath_table": 168,
    "health_beauty": 120,
    "sports_leisure": 144,
    "computers_accessories": 96,
    "furniture_decor": 192,
}


def sla_allowance_hours(category: Column, hours: dict[str, int] | None = None) -> Column:
    """Hours allowed for a product category (exact text), null for any other."""
    table = hours or SLA_HOURS
    allowance = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(allowance, category)


def with_sla_deadline(orders: DataFrame, hours: dict[str, int] | None = None,
                      column: str = "sla_deadline_at") -> DataFrame:
    """Set the deadline to the order time plus the category's allowance."""
    h = sla_allowance_hours(F.col("product_category"), hours)
    return orders.withColumn(column, F.when(h.isNotNull(), shift_seconds("event_time", h * 3600)))


def with_final_flag(deliveries: DataFrame) -> DataFrame:
    """Set ``is_final``: true exactly for 'delivered' and 'returned' scans."""
    return deliveries.withColumn("is_final", F.coalesce(F.col("status").isin("delivered", "returned"),
                                                        F.lit(False)))
