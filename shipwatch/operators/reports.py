"""Status reports and analytic summaries over the event and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import floor_div, shift_seconds, utc_day, window_floor
from ..schemas import GATE_TIME
from .dedup import first_per_key
from .filters import eligible_orders
from .gate import arrival_maxima, earlier_maximum

MICROS = 1_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_stats(tables: dict[str, DataFrame], arrival_cols: dict[str, str]) -> DataFrame:
    """Per table: row count and greatest non-null arrival timestamp."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"), F.max(arrival_cols[name]).alias("newest"))
                   .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"), "newest")
                   for name, df in tables.items()])


def verdict_counts(audit: DataFrame) -> DataFrame:
    """Audit rows per status over all history ('all') and the latest check ('latest')."""
    latest = audit.where(F.col("checked_at") == audit.select(F.max("checked_at")).scalar())
    return _union([
        d.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(scope).alias("scope"), "status", F.col("rows").cast("long"))
        for scope, d in (("all", audit), ("latest", latest))])


def seller_concentration(orders: DataFrame, fraction_divisor: int = 10) -> DataFrame:
    """Share of distinct orders held by the top ``max(1, sellers // divisor)`` sellers.

    Per-seller distinct counts are reduced to a histogram (count value ->
    number of sellers), whose size is bounded by the number of distinct
    count values, and the top-n sum is a running sum over that histogram.
    """
    per_seller = (orders.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
                  .select("seller_id", "order_id").distinct()
                  .groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders")))
    hist = per_seller.groupBy("orders").agg(F.count(F.lit(1)).alias("sellers_with"))
    desc = Window.orderBy(F.col("orders").desc())
    before = desc.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    staged = hist.select(
        "orders", "sellers_with",
        F.coalesce(F.sum("sellers_with").over(before), F.lit(0)).alias("above"),
        F.sum("sellers_with").over(everything).alias("sellers"))
    staged = staged.withColumn("top_n", F.greatest(F.lit(1), floor_div("sellers", fraction_divisor)))
    taken = F.least(F.col("sellers_with"), F.greatest(F.lit(0), F.col("top_n") - F.col("above")))
    summary = staged.agg(
        F.coalesce(F.max("sellers"), F.lit(0)).cast("long").alias("sellers"),
        F.coalesce(F.max("top_n"), F.lit(0)).cast("long").alias("top_n_raw"),
        F.coalesce(F.sum(taken * F.col("orders")), F.lit(0)).cast("long").alias("top_orders"),
        F.coalesce(F.sum(F.col("sellers_with") * F.col("orders")), F.lit(0)).cast("long").alias("total_orders"))
    return summary.select(
        "sellers",
        F.when(F.col("sellers") > 0, F.col("top_n_raw")).otherwise(F.lit(0)).cast("long").alias("top_n"),
        "top_orders", "total_orders",
        F.when(F.col("total_orders") > 0, F.col("top_orders") / F.col("total_orders")).cast("double")
        .alias("share"))


def ingest_rate(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: busy minutes, events, mean events per second and the peak minute."""
    parts = []
    for name, df in tables.items():
        per_minute = (df.where(F.col("produced_at").isNotNull())
                      .groupBy(window_floor("produced_at", 60).alias("minute"))
                      .agg(F.count(F.lit(1)).alias("n")))
        peak = F.max_by(F.col("minute"), F.struct(F.col("n"), -F.unix_micros("minute")))
        parts.append(per_minute.agg(
            F.count(F.lit(1)).alias("minutes"), F.coalesce(F.sum("n"), F.lit(0)).alias("events"),
            peak.alias("peak_minute"), F.max("n").alias("peak_events"))
            .select(F.lit(name).alias("table_name"), F.col("minutes").cast("long"),
                    F.col("events").cast("long"),
                    F.when(F.col("minutes") > 0, F.col("events") / (F.col("minutes") * 60.0))
                    .alias("mean_per_second"), "peak_minute",
                    F.col("peak_events").cast("long")))
    return _union(parts)


LATENESS_BUCKETS = [(None, 0, "<0"), (0, 60, "0-59"), (60, 300, "60-299"), (300, 3600, "300-3599"),
                    (3600, 21600, "3600-21599"), (21600, None, ">=21600")]


def lateness_histogram(tables: dict[str, DataFrame]) -> DataFrame:
    """Production delay (produced_at minus business time) per table in fixed buckets."""
    parts = []
    for name, df in tables.items():
        t = F.col(GATE_TIME[name])
        lag = floor_div(F.unix_micros("produced_at") - F.unix_micros(t), MICROS)
        bucket = F.when(lag.isNull(), F.lit("null"))
        for lo, hi, label in LATENESS_BUCKETS:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (lag >= lo)
            if hi is not None:
                cond = cond & (lag < hi)
            bucket = bucket.when(cond, F.lit(label))
        parts.append(df.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("table_name", F.lit(name)))
    counts = _union(parts)
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return counts.select("table_name", "bucket", F.col("rows").cast("long"),
                         (F.col("rows") / total).cast("double").alias("share"))


def watermark_drop_report(tables: dict[str, DataFrame], delays=(300, 21600)) -> DataFrame:
    """Per table and lateness limit: rows, rows dropped, null gate times, worst lateness.

    The running maximum does not depend on the limit, so it is computed once
    per table and every limit is evaluated in the same aggregation.
    """
    parts = []
    for name, df in tables.items():
        time_col = GATE_TIME[name]
        m = earlier_maximum(arrival_maxima(df, time_col, "produced_at"))
        keyed = df.select(F.coalesce(F.unix_micros("produced_at"), F.lit(253402300799 * MICROS)).alias("_arr"),
                          F.unix_micros(time_col).alias("_t"))
        rows = keyed.join(m, "_arr", "left")
        aggs = [F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("_t").isNull()).alias("null_time_rows")]
        for d in delays:
            late = F.col("_t") < F.col("_m") - d * MICROS
            aggs.append(F.count_if(F.col("_t").isNull() | F.coalesce(late, F.lit(False))).alias(f"dropped_{d}"))
            aggs.append(F.max(F.when(late, floor_div(F.col("_m") - F.col("_t"), MICROS))).alias(f"worst_{d}"))
        summary = rows.agg(*aggs)
        for d in delays:
            parts.append(summary.select(
                F.lit(name).alias("table_name"), F.lit(d).cast("long").alias("delay_seconds"),
                F.col("total_rows").cast("long"), F.col(f"dropped_{d}").cast("long").alias("dropped_rows"),
                F.col("null_time_rows").cast("long"),
                F.col(f"worst_{d}").cast("long").alias("max_lateness_seconds")))
    return _union(parts)


def unshipped_orders(orders: DataFrame, shipments: DataFrame, as_of=None, age_seconds: int = 7200) -> DataFrame:
    """Orders still without a shipment ``age_seconds`` after placement, as of ``as_of``.

    ``as_of`` defaults to the greatest ``produced_at`` of the orders.
    """
    if as_of is None:
        as_of = orders.select(F.max("produced_at")).scalar()
    elif not hasattr(as_of, "alias"):
        as_of = F.lit(as_of).cast("timestamp")
    kept = eligible_orders(orders).where(F.col("order_id").isNotNull())
    earliest = kept.groupBy("order_id").agg(F.min("event_time").alias("_first_time"))
    first = first_per_key(kept, "order_id", ["seller_id", "state_code", "product_category", "event_time"])
    shipped = (shipments.where(F.col("order_id").isNotNull() & (F.col("produced_at") <= as_of))
               .select("order_id").distinct())
    waiting = (earliest.where(F.col("_first_time") <= shift_seconds(as_of, -age_seconds))
               .join(shipped, "order_id", "left_anti")
               .join(first, "order_id"))
    hours = floor_div(F.unix_micros(as_of) - F.unix_micros("event_time"), 3600 * MICROS)
    return waiting.select("order_id", "seller_id", "state_code", "product_category",
                          F.col("event_time").alias("order_placed_at"), hours.cast("long").alias("hours_waiting"))


def order_lifecycle(orders: DataFrame, shipments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One record per order: placement, first shipment and pickup, first final scan, SLA outcome.

    Three independent aggregations keyed by ``order_id`` joined one-to-one.
    """
    first = first_per_key(orders, "order_id", ["seller_id", "product_category", "state_code", "event_time", "sla_deadline_at"]).select(
        "order_id", "seller_id", "product_category", "state_code", F.col("event_time").alias("placed_at"),
        "sla_deadline_at")
    ships = (shipments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_distinct("shipment_id").alias("shipment_count"),
        F.min("actual_pickup_at").alias("first_pickup_at")))
    finals = deliveries.where(F.col("is_final") & F.col("order_id").isNotNull() & F.col("scanned_at").isNotNull())
    delivered = F.col("status") == "delivered"
    first_final = F.min(F.struct(F.col("scanned_at"), F.when(delivered, 0).otherwise(1),
                                 F.col("update_id"), F.col("status").alias("status")))
    scans = finals.groupBy("order_id").agg(
        first_final.alias("_ff"), F.min(F.when(delivered, F.col("scanned_at"))).alias("first_delivered_at"))
    out = first.join(ships, "order_id", "left").join(scans, "order_id", "left")
    outcome = (F.when(F.col("first_delivered_at") <= F.col("sla_deadline_at"), F.lit("within"))
               .when(F.col("first_delivered_at") > F.col("sla_deadline_at"), F.lit("breached")))
    return out.select(
        "order_id", "seller_id", "product_category", "state_code", "placed_at", "sla_deadline_at",
        F.coalesce(F.col("shipment_count"), F.lit(0)).cast("long").alias("shipment_count"),
        "first_pickup_at", F.col("_ff.scanned_at").alias("first_final_at"),
        F.col("_ff.status").alias("first_final_status"), "first_delivered_at", outcome.alias("sla_outcome"))


def missed_deadline_causes(orders: DataFrame, shipments: DataFrame, deliveries: DataFrame, late_pickup_seconds: int = 48 * 3600) -> DataFrame:
    """Orders that missed their SLA deadline, per seller, carrier and cause, with the mean hours by which they did.

    An undelivered order is late as of the last scan's arrival.  Its cause is
    the first step that went wrong: no shipment, a late pickup, no delivery,
    or else a slow delivery.  The carrier is that of the earliest pickup.
    """
    as_of = deliveries.select(F.max("produced_at")).scalar()
    carrier = (shipments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min(F.struct(
        F.col("actual_pickup_at").isNull().alias("a"), F.col("actual_pickup_at").alias("b"), F.col("shipment_id").isNull().alias("c"),
        F.col("shipment_id").alias("d"), F.col("carrier_code").isNull().alias("e"), "carrier_code")).alias("first"))
               .select("order_id", "first.carrier_code"))
    ended = F.coalesce(F.col("first_delivered_at"), as_of)
    missed = order_lifecycle(orders, shipments, deliveries).where(
        F.when(F.col("first_delivered_at").isNull(), F.col("sla_deadline_at") < as_of).otherwise(F.col("first_delivered_at") > F.col("sla_deadline_at")))
    cause = (F.when(F.col("shipment_count") == 0, "no_shipment_created")
             .when(F.col("first_pickup_at") > shift_seconds("placed_at", late_pickup_seconds), "late_pickup")
             .when(F.col("first_delivered_at").isNull(), "not_delivered").otherwise("slow_delivery"))
    hours = (F.unix_micros(ended) - F.unix_micros("sla_deadline_at")) / (3600.0 * MICROS)
    return missed.join(carrier, "order_id", "left").groupBy("seller_id", "carrier_code", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("missed_orders"), F.avg(hours).alias("mean_hours_late"))


def carrier_sla_performance(orders: DataFrame, shipments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Daily delivered shipments and SLA outcomes per carrier."""
    o = first_per_key(orders, "order_id", ["event_time", "sla_deadline_at"]).withColumnRenamed("event_time", "placed_at")
    s = first_per_key(shipments, "shipment_id", ["order_id", "carrier_code"])
    d = (deliveries.where(F.col("is_final") & (F.col("status") == "delivered") & F.col("shipment_id").isNotNull())
         .groupBy("shipment_id").agg(F.min("scanned_at").alias("delivered_at"))
         .where(F.col("delivered_at").isNotNull()))
    rows = s.join(d, "shipment_id").join(o, "order_id")
    hours = (F.unix_micros("delivered_at") - F.unix_micros("placed_at")) / (3600.0 * MICROS)
    return rows.groupBy("carrier_code", utc_day("delivered_at").alias("day")).agg(
        F.count(F.lit(1)).alias("delivered_shipments"),
        F.count_if(F.col("delivered_at") <= F.col("sla_deadline_at")).alias("within_sla"),
        F.count_if(F.col("delivered_at") > F.col("sla_deadline_at")).alias("breached"),
        F.avg(hours).alias("mean_hours_to_deliver"))


def seller_daily_scorecard(sla: DataFrame, health: DataFrame, alerts: DataFrame,
                           activity: DataFrame) -> DataFrame:
    """Per seller and day: orders, SLA outcomes, review rows, mean review score and alerts.

    The four inputs are reduced to (seller, day) partial rows and merged by a
    single union and aggregation; a missing measure is 0, the mean stays null.
    """
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("double")
    parts = [
        sla.select("seller_id", utc_day("window_start").alias("day"),
                   F.col("orders_placed_count").alias("orders_placed"), F.col("within_sla_count").alias("within_sla"),
                   F.col("breached_sla_count").alias("breached"), zero.alias("review_rows"),
                   none.alias("_score"), zero.alias("_scored"), zero.alias("alerts"), F.lit(True).alias("_row")),
        health.select("seller_id", utc_day("window_start").alias("day"), zero.alias("orders_placed"),
                      zero.alias("within_sla"), zero.alias("breached"),
                      F.col("reviews_replied_count").alias("review_rows"), none.alias("_score"),
                      zero.alias("_scored"), zero.alias("alerts"), F.lit(True).alias("_row")),
        alerts.select("seller_id", utc_day(shift_seconds("alert_window_end", -3600)).alias("day"),
                      zero.alias("orders_placed"), zero.alias("within_sla"), zero.alias("breached"),
                      zero.alias("review_rows"), none.alias("_score"), zero.alias("_scored"),
                      F.lit(1).cast("long").alias("alerts"), F.lit(True).alias("_row")),
        activity.where(F.col("review_score").isNotNull() & F.col("event_time").isNotNull())
        .select("seller_id", utc_day("event_time").alias("day"), zero.alias("orders_placed"),
                zero.alias("within_sla"), zero.alias("breached"), zero.alias("review_rows"),
                F.col("review_score").alias("_score"), F.lit(1).cast("long").alias("_scored"),
                zero.alias("alerts"), F.lit(False).alias("_row")),
    ]
    merged = _union(parts).where(F.col("seller_id").isNotNull()).groupBy("seller_id", "day").agg(
        F.sum("orders_placed").alias("orders_placed"), F.sum("within_sla").alias("within_sla"),
        F.sum("breached").alias("breached"), F.sum("review_rows").alias("review_rows"),
        F.avg("_score").alias("avg_review_score"), F.sum("alerts").alias("alerts"), F.max("_row").alias("_row"))
    return merged.where(F.col("_row")).select(
        "seller_id", "day", F.col("orders_placed").cast("long"), F.col("within_sla").cast("long"),
        F.col("breached").cast("long"), F.col("review_rows").cast("long"), "avg_review_score",
        F.col("alerts").cast("long"))


def delivery_latency_quantiles(orders: DataFrame, deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of order-to-delivery hours per zone and day.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), merged map-side, so a hot zone costs no more memory
    than a cold one.
    """
    o = first_per_key(orders, "order_id", ["event_time"]).withColumnRenamed("event_time", "placed_at")
    d = deliveries.where(F.col("is_final") & (F.col("status") == "delivered") & F.col("order_id").isNotNull())
    rows = d.join(o, "order_id").select(
        "delivery_zone", "scanned_at",
        ((F.unix_micros("scanned_at") - F.unix_micros("placed_at")) / (3600.0 * MICROS)).alias("h"))
    rows = rows.where(F.col("h").isNotNull())
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("delivery_zone", utc_day("scanned_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
    return agg.select("delivery_zone", "day", F.col("deliveries").cast("long"),
                      F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                      F.col("_q")[2].alias("p99_hours"))


def distinct_customers_per_seller(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct orders and approximate distinct customers per seller and day.

    Customers use HyperLogLog++ (``approx_count_distinct``), whose fixed-size
    registers merge map-side; orders are exact.  The two are counted apart,
    since together every single order would carry a customer sketch through
    the shuffle.
    """
    rows = orders.where(F.col("seller_id").isNotNull() & F.col("event_time").isNotNull())
    per_day = rows.groupBy("seller_id", utc_day("event_time").alias("day"))
    return per_day.agg(F.count_distinct("order_id").alias("orders")).join(
        per_day.agg(F.approx_count_distinct("customer_id", rsd).alias("customers_estimate")), ["seller_id", "day"])


def open_sla_breaches(orders: DataFrame, deliveries: DataFrame, as_of=None) -> DataFrame:
    """Orders past their SLA deadline with no delivered final scan yet, as of ``as_of``.

    The SLA view only counts an order as breached once it is delivered late;
    an order that is overdue and still undelivered shows nowhere.  This lists
    them: one row per eligible order (injected null-field rows removed; the
    first row by arrival stands for the order) whose deadline is before
    ``as_of`` and which has no final 'delivered' scan produced by then.
    ``as_of`` defaults to the latest scan arrival (``produced_at``).
    """
    if as_of is None:
        as_of = deliveries.select(F.max("produced_at")).scalar()
    elif not hasattr(as_of, "alias"):
        as_of = F.lit(as_of).cast("timestamp")
    first = first_per_key(eligible_orders(orders), "order_id", ["seller_id", "product_category", "state_code", "sla_deadline_at"])
    delivered = (deliveries.where(F.col("is_final") & (F.col("status") == "delivered")
                                  & F.col("order_id").isNotNull() & (F.col("produced_at") <= as_of))
                 .select("order_id").distinct())
    overdue = first.where(F.col("sla_deadline_at") < as_of).join(delivered, "order_id", "left_anti")
    hours = floor_div(F.unix_micros(as_of) - F.unix_micros("sla_deadline_at"), 3600 * MICROS)
    return overdue.select("order_id", "seller_id", "product_category", "state_code", "sla_deadline_at",
                          hours.alias("hours_overdue"))


def low_score_streaks(health: DataFrame, threshold: float = 3.5, step_seconds: int = 3600,
                      min_windows: int = 2) -> DataFrame:
    """Runs of consecutive hourly windows with a mean review score below ``threshold``.

    Per seller and state, low windows are numbered in time order; windows of
    one run share ``start - position * step`` (gaps and islands).  The window
    partitions hold one row per low hour of one seller and state, a size
    bounded by the time span.  Runs shorter than ``min_windows`` are left out.
    """
    from pyspark.sql import Window
    low = health.where(F.col("seller_id").isNotNull() & (F.col("avg_review_score") < threshold))
    order = Window.partitionBy("seller_id", "state_code").orderBy("window_start")
    island = F.unix_micros("window_start") - F.row_number().over(order) * (step_seconds * MICROS)
    runs = low.withColumn("_island", island).groupBy("seller_id", "state_code", "_island").agg(
        F.min("window_start").alias("streak_start"), F.max("window_end").alias("streak_end"),
        F.count(F.lit(1)).alias("windows"), F.min("avg_review_score").alias("lowest_score"),
        F.avg("avg_review_score").alias("mean_score"))
    return runs.where(F.col("windows") >= min_windows).select(
        "seller_id", "state_code", "streak_start", "streak_end", F.col("windows").cast("long"), "lowest_score",
        "mean_score")


def zone_blackout_impact(deliveries: DataFrame, prefix: str = "450", duration_seconds: int = 7200) -> DataFrame:
    """Delivery-zone windows whose outcome counts change under a zone blackout.

    Compares ``delivery_zone_status`` of the scans as stored with the same
    view after :func:`faults.blackout_zone`; one row per (window, zone) whose
    finalized or delivered count differs, with both sides (0 when absent).
    Written as a union and one aggregation on the key, so zones with null
    names match and nothing is joined row by row.
    """
    from .faults import blackout_zone
    from .views import delivery_zone_status
    before = delivery_zone_status(deliveries)
    after = delivery_zone_status(blackout_zone(deliveries, prefix, duration_seconds))
    zero = F.lit(0).cast("long")
    sides = (before.select("window_start", "delivery_zone", F.col("deliveries_finalized_count").alias("fb"),
                           F.col("delivered_count").alias("db"), zero.alias("fa"), zero.alias("da"))
             .unionByName(after.select("window_start", "delivery_zone", zero.alias("fb"), zero.alias("db"),
                                       F.col("deliveries_finalized_count").alias("fa"),
                                       F.col("delivered_count").alias("da"))))
    merged = sides.groupBy("window_start", "delivery_zone").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("fb", "db", "fa", "da")])
    return merged.where((F.col("fb") != F.col("fa")) | (F.col("db") != F.col("da"))).select(
        "window_start", "delivery_zone", F.col("fb").alias("finalized_before"), F.col("fa").alias("finalized_after"),
        F.col("db").alias("delivered_before"), F.col("da").alias("delivered_after"))
