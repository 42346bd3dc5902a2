"""How likely each open order is to miss its SLA deadline, learned from how past orders went on.

The log is looked back on at daily snapshots.  An order that was open at a
snapshot is in one step of its way (placed, picked up, scanned, out for
delivery) for some days, and was delivered after so many half-days, or is
still open.  Counting these gives a survival curve per step and days in it;
an open order's risk is what its curve leaves undelivered at its deadline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import floor_div
from .reports import order_lifecycle

DAY = 86400 * 1_000_000
SPAN = DAY // 2  # a curve has one point for each half-day
STEPS = ["placed_at", "first_pickup_at", "first_scan_at", "out_for_delivery_at"]


def _micros(column: str) -> Column:
    return F.unix_micros(column)


def _with_step(orders: DataFrame, at: Column) -> DataFrame:
    """Add the furthest step an order had reached ``at`` a time (microseconds), and full days in it, up to two."""
    since = F.coalesce(*[F.when(_micros(c) <= at, _micros(c)) for c in reversed(STEPS)], at)
    step = F.coalesce(*[F.when(_micros(c) <= at, F.lit(i)) for i, c in reversed(list(enumerate(STEPS)))], F.lit(0))
    return orders.withColumns({"step": step, "days": F.least(floor_div(at - since, DAY), F.lit(2)).cast("int")})


def _snapshots(orders: DataFrame, as_of: Column, followed_days: int) -> DataFrame:
    """A row for each day before ``as_of`` on which an order was open, up to ``followed_days`` after its placement."""
    age = floor_div(as_of - _micros("placed_at"), DAY)
    first = F.greatest(F.lit(1), age - followed_days)
    rows = orders.where(age >= first).withColumn("at", F.explode(F.sequence(first, age))).withColumn("at", as_of - F.col("at") * DAY)
    return rows.where(F.col("first_delivered_at").isNull() | (_micros("first_delivered_at") > F.col("at")))


def _curves(snapshots: DataFrame, as_of: Column, keys: list[str]) -> DataFrame:
    """Per ``keys``, the log of the share that stays undelivered through each half-day (Kaplan-Meier)."""
    delivered = F.col("first_delivered_at").isNotNull()
    span = floor_div(F.coalesce(_micros("first_delivered_at"), as_of) - F.col("at"), SPAN)
    counts = snapshots.groupBy(*keys, span.alias("span")).agg(
        F.count_if(delivered).alias("delivered"), F.count_if(~delivered).alias("left"))
    later = Window.partitionBy(*keys).orderBy(F.col("span").desc())
    at_risk = F.sum(F.col("delivered") + F.col("left")).over(later) - F.col("left")
    stays = F.log1p(-F.col("delivered") / (at_risk + 1))  # one more that stays, so that no share is zero
    return counts.select(*keys, F.struct("span", stays.alias("stays")).alias("point")).groupBy(*keys).agg(
        F.sort_array(F.collect_list("point")).alias("curve"))


def breach_risk(orders: DataFrame, shipments: DataFrame, deliveries: DataFrame, as_of, followed_days: int = 30) -> DataFrame:
    """Every order that is undelivered at ``as_of`` and due later, with the chance that it misses its deadline.

    Only rows produced by ``as_of`` are used.  Orders teach for
    ``followed_days`` after their placement; a curve has at most two points
    for each day of the log.  Where no past order was in the same step for
    as long, the curve of all orders stands in; without past orders the
    chance is a half.
    """
    arrived = F.col("produced_at") <= F.lit(as_of)
    now = F.unix_micros(F.lit(as_of).cast("timestamp"))
    scans = deliveries.where(arrived)
    steps = scans.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("scanned_at").alias("first_scan_at"),
        F.min(F.when(F.col("status") == "out_for_delivery", F.col("scanned_at"))).alias("out_for_delivery_at"))
    known = order_lifecycle(orders.where(arrived), shipments.where(arrived), scans).join(steps, "order_id", "left").select(
        "order_id", "seller_id", "sla_deadline_at", "first_delivered_at", *STEPS)
    past = _with_step(_snapshots(known, now, followed_days), F.col("at"))
    curves = _curves(past, now, ["step", "days"])
    overall = _curves(past.withColumn("all", F.lit(0)), now, ["all"]).select(F.first("curve")).scalar()
    waiting = _with_step(known.where(F.col("first_delivered_at").isNull() & (F.col("sla_deadline_at") > F.lit(as_of))), now)
    spans = (_micros("sla_deadline_at") - now) / SPAN
    stays = F.aggregate("curve", F.lit(0.0), lambda total, point: total + point["stays"] * F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), spans - point["span"])))
    return waiting.join(curves, ["step", "days"], "left").withColumn("curve", F.coalesce("curve", overall)).select(
        "order_id", "seller_id", "sla_deadline_at", F.coalesce(F.exp(stays), F.lit(0.5)).alias("breach_probability"))
