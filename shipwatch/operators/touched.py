"""How the rows of each view change, step by step, as event rows join the log.

Each function takes event tables by name with a ``step`` (long) at which each
row joined the log.  It returns a row for every key of the view and every step
whose new rows touch it: the key, ``step``, and ``row``, the view's other
columns as they are after that step (null if the view has no such row then).
All steps are computed in one pass, so the work grows with the log and not with
the number of steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LATE_SHIPMENT_KEY, SELLER_HEALTH_KEY, SLA_KEY, ZONE_KEY
from . import views
from .settled import keyed_late_shipments

Tables = dict[str, DataFrame]


def as_rows(view: DataFrame, keys: list[str]) -> DataFrame:
    """View rows with a ``step`` as keys, step and ``row``."""
    return view.select(*keys, "step", F.struct(*[c for c in view.columns if c not in (*keys, "step")]).alias("row"))


def _running(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of every step with those of all earlier steps of the same key."""
    so_far = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select(*keys, "step", *[F.sum(c).over(so_far).alias(c) for c in sums.columns if c not in (*keys, "step")])


def touched_sla(log: Tables) -> DataFrame:
    """SLA windows of new orders, and of the orders that new final scans deliver."""
    sums = _running(views.fulfillment_sla_sums(log["order_placed"], log["delivery_update"]), SLA_KEY)
    return as_rows(views.fulfillment_sla_of(sums, keep=["step"]), SLA_KEY)


def touched_seller_health(log: Tables) -> DataFrame:
    """Hours, sellers and states of new activity."""
    sums = _running(views.seller_activity_sums(log["seller_activity"], by=["step"]), SELLER_HEALTH_KEY)
    return as_rows(views.seller_health_of(sums, keep_sums=["step"]), SELLER_HEALTH_KEY)


def touched_delivery_zones(log: Tables) -> DataFrame:
    """Windows and zones of new final scans."""
    sums = _running(views.delivery_zone_sums(log["delivery_update"], by=["step"]), ZONE_KEY)
    return as_rows(views.delivery_zone_status_of(sums, keep=["step"]), ZONE_KEY)


def touched_late_shipments(log: Tables) -> DataFrame:
    """Orders that are new or have a new shipment.

    An alert can end, so every such order is looked at as it stands after each
    of its steps; an order with its step takes the place of the order id.
    """
    orders, shipments = log["order_placed"], log["shipment_created"].where(F.col("order_id").isNotNull())
    steps = orders.select("order_id", "step").unionByName(shipments.select("order_id", "step")).distinct().select(
        F.col("order_id").alias("_id"), F.col("step").alias("_at"))

    def standing(rows: DataFrame) -> DataFrame:
        joined = rows.join(steps, F.col("order_id").eqNullSafe(F.col("_id")) & (F.col("step") <= F.col("_at")))
        return joined.withColumn("order_id", F.struct("_id", "_at")).drop("_id", "_at", "step")

    alerts = keyed_late_shipments(views.late_shipment_alerts(standing(orders), standing(shipments)))
    found = as_rows(alerts.withColumns({"step": F.col("order_id._at"), "order_id": F.col("order_id._id")}), LATE_SHIPMENT_KEY)
    keys = found.select(*LATE_SHIPMENT_KEY).distinct()
    ended = keys.join(steps, F.col("order_id").eqNullSafe(F.col("_id"))).select(*LATE_SHIPMENT_KEY, F.col("_at").alias("step"))
    return found.unionByName(ended, allowMissingColumns=True).groupBy(*LATE_SHIPMENT_KEY, "step").agg(
        F.first("row", ignorenulls=True).alias("row"))


def with_change(touched: DataFrame, keys: list[str], same: Column) -> DataFrame:
    """Only the steps that change a key, with ``change`` (inserted, updated or withdrawn) and the row before as ``old``.

    ``same`` tells from ``row`` and ``old`` whether two rows count as equal.
    """
    before = F.lag("row").over(Window.partitionBy(*keys).orderBy("step"))
    change = (F.when(F.col("row").isNull() & F.col("old").isNull(), F.lit(None)).when(F.col("old").isNull(), "inserted")
              .when(F.col("row").isNull(), "withdrawn").when(~same, "updated"))
    return touched.withColumn("old", before).withColumn("change", change).where(F.col("change").isNotNull())
