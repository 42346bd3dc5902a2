"""Data-quality checks that return violations as DataFrames.

Each check is a projection or an anti/semi join, so it runs at the speed of
a scan and its output can be written to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import floor_div, shift_seconds
from .filters import SLA_HOURS, sla_allowance_hours

# Allowed values of the enumerated fields.
FAULT_TYPES = ["null_field", "late_arrival", "duplicate", "requeue"]
CATEGORIES = ["bed_bath_table", "health_beauty", "sports_leisure", "computers_accessories",
              "furniture_decor"]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card"]
CARRIERS = ["CORREIOS", "JADLOG", "TOTAL", "AZUL_CARGO"]
DELIVERY_STATUSES = ["in_transit", "out_for_delivery", "delivered", "failed_attempt", "returned"]
FINAL_STATUSES = ["delivered", "returned"]
ACTIVITY_TYPES = ["listing_created", "listing_updated", "response_sent", "review_replied"]

def _not_in(col: str, allowed: list[str]) -> Column:
    """True when the value is not exactly one of ``allowed``; null breaks the rule."""
    return ~F.coalesce(F.col(col).isin(*allowed), F.lit(False))


def _envelope_rules(topic: str) -> list[tuple[str, Column]]:
    return [
        ("event_id_missing", F.col("event_id").isNull()),
        ("event_type_mismatch", ~F.coalesce(F.col("event_type") == topic, F.lit(False))),
        ("event_version", ~F.coalesce(F.col("event_version") == "1.0", F.lit(False))),
        ("produced_at_missing", F.col("produced_at").isNull()),
        ("event_time_missing", F.col("event_time").isNull()),
        ("fault_flag_missing", F.col("is_injected_fault").isNull()),
        ("fault_type_unknown", F.col("fault_type").isNotNull() & ~F.col("fault_type").isin(*FAULT_TYPES)),
    ]


def _topic_rules(topic: str) -> list[tuple[str, Column]]:
    if topic == "order_placed":
        return [
            ("category_unknown", _not_in("product_category", CATEGORIES)),
            ("payment_type_unknown", _not_in("payment_type", PAYMENT_TYPES)),
            ("item_count_below_1", F.col("order_item_count") < 1),
            ("payment_not_positive", F.col("payment_value_brl") <= 0),
            ("state_code_length", F.char_length("state_code") != 2),
        ]
    if topic == "shipment_created":
        return [
            ("carrier_unknown", _not_in("carrier_code", CARRIERS)),
            ("eta_not_after_pickup", F.col("estimated_delivery_at") <= F.col("actual_pickup_at")),
            ("days_to_pickup_negative", F.col("days_to_pickup") < 0),
        ]
    if topic == "delivery_update":
        expected_final = F.coalesce(F.col("status").isin(*FINAL_STATUSES), F.lit(False))
        zone = F.col("delivery_zone")
        return [
            ("scanned_at_missing", F.col("scanned_at").isNull()),
            ("status_unknown", _not_in("status", DELIVERY_STATUSES)),
            ("zone_format", ~F.coalesce(zone.rlike("^[0-9]{3}$") & (F.length(zone) == 3), F.lit(False))),
            ("final_flag_mismatch", F.col("is_final").isNull() | (F.col("is_final") != expected_final)),
        ]
    if topic == "seller_activity":
        score = F.col("review_score")
        is_review = F.col("activity_type") == "review_replied"
        return [
            ("activity_type_unknown", _not_in("activity_type", ACTIVITY_TYPES)),
            ("review_score_range", is_review & (score.isNull() | (score < 1) | (score > 5))),
            ("review_score_unexpected", ~is_review & score.isNotNull()),
        ]
    raise ValueError(f"unknown topic {topic!r}")


def broken_rules(topic: str) -> Column:
    """Names of the rules that a row of ``topic`` breaks, as an array."""
    rules = _envelope_rules(topic) + _topic_rules(topic)
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def contract_violations(df: DataFrame, topic: str) -> DataFrame:
    """One row per input row and broken rule: event_id, produced_at, rule.

    Rules are evaluated as one array of labels per row and exploded, so the
    check is a single narrow pass over the table.
    """
    return df.select("event_id", "produced_at", F.explode(broken_rules(topic)).alias("rule"))


def integrity_violations(orders: DataFrame, shipments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orphan shipments and scans, and children whose seller or order disagrees with the parent.

    Anti and semi joins against distinct parent keys; nulls never match.
    """
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    order_sellers = (orders.select("order_id", "seller_id")
                     .where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull()).distinct())
    ship_ids = shipments.select("shipment_id").where(F.col("shipment_id").isNotNull()).distinct()
    ship_orders = (shipments.select("shipment_id", "order_id")
                   .where(F.col("shipment_id").isNotNull() & F.col("order_id").isNotNull()).distinct())

    s = shipments.select("event_id", "order_id", "seller_id")
    d = deliveries.select("event_id", "shipment_id", "order_id")
    parts = [
        s.join(order_ids, "order_id", "left_anti").select(
            F.lit("shipment_created").alias("table_name"), "event_id", F.lit("shipment_orphan_order").alias("rule")),
        s.join(order_ids, "order_id", "left_semi").join(order_sellers, ["order_id", "seller_id"], "left_anti")
        .select(F.lit("shipment_created").alias("table_name"), "event_id",
                F.lit("shipment_seller_mismatch").alias("rule")),
        d.join(ship_ids, "shipment_id", "left_anti").select(
            F.lit("delivery_update").alias("table_name"), "event_id",
            F.lit("delivery_orphan_shipment").alias("rule")),
        d.join(ship_ids, "shipment_id", "left_semi").join(ship_orders, ["shipment_id", "order_id"], "left_anti")
        .select(F.lit("delivery_update").alias("table_name"), "event_id",
                F.lit("delivery_order_mismatch").alias("rule")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sla_invariant_violations(sla_rows: DataFrame) -> DataFrame:
    """Rows whose within + breached exceed placed, or whose percentage is outside 0..100."""
    rules = [
        ("counts_exceed_placed",
         F.col("within_sla_count") + F.col("breached_sla_count") > F.col("orders_placed_count")),
        ("pct_out_of_range", (F.col("sla_compliance_pct") < 0) | (F.col("sla_compliance_pct") > 100)),
    ]
    labels = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return sla_rows.select("window_start", "window_end", "seller_id", "product_category", "state_code",
                           "inserted_at", F.explode(labels).alias("rule"))


def fault_rates(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and fault tag (null included): rows, table total and share."""
    out = None
    for name, df in tables.items():
        counts = df.groupBy("fault_type").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "table_name", F.lit(name))
        out = counts if out is None else out.unionByName(counts)
    from pyspark.sql import Window
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return out.select("table_name", "fault_type", F.col("rows").cast("long").alias("rows"),
                      total.cast("long").alias("total"),
                      (F.col("rows") / total).cast("double").alias("rate"))


def _canonical(df: DataFrame) -> Column:
    """A text form of a whole row that does not depend on the session time zone."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def table_fingerprint(tables: dict[str, DataFrame]) -> DataFrame:
    """Order-independent content fingerprint per table.

    Each row is hashed (SHA-256 of its canonical JSON) and the hashes are
    summed as exact decimals, together with an independent 64-bit hash sum
    and the row count.  Sums commute, so row order and layout do not matter,
    while repeated rows count with their multiplicity.
    """
    out = None
    for name, df in tables.items():
        text = _canonical(df)
        h1 = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("decimal(20,0)")
        h2 = F.xxhash64(text).cast("decimal(20,0)")
        agg = df.select(h1.alias("h1"), h2.alias("h2")).agg(
            F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("h1"), F.lit(0)).alias("s1"),
            F.coalesce(F.sum("h2"), F.lit(0)).alias("s2"))
        fp = F.sha2(F.concat_ws(":", F.col("row_count").cast("string"), F.col("s1").cast("string"),
                                F.col("s2").cast("string")), 256)
        row = agg.select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"), fp.alias("fingerprint"))
        out = row if out is None else out.unionByName(row)
    return out


def sla_deadline_check(orders: DataFrame, hours: dict[str, int] = SLA_HOURS) -> DataFrame:
    """Order rows whose deadline is not the order time plus the category's allowance."""
    h = sla_allowance_hours(F.col("product_category"), hours)
    expected = F.when(h.isNotNull(), shift_seconds("event_time", h * 3600))
    diff = floor_div(F.unix_micros("sla_deadline_at") - F.unix_micros("expected_deadline"), 1_000_000)
    staged = orders.select("event_id", "order_id", "product_category", "fault_type", "sla_deadline_at",
                           expected.alias("expected_deadline"))
    return (staged.where(F.col("sla_deadline_at").isNull() | F.col("expected_deadline").isNull()
                         | (F.col("sla_deadline_at") != F.col("expected_deadline")))
            .withColumn("diff_seconds", diff.cast("long")))
