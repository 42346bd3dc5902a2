"""Fixed schemas of the four event topics and the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

ENVELOPE = [
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_version", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
]
FAULT_FIELDS = [
    T.StructField("is_injected_fault", T.BooleanType()),
    T.StructField("fault_type", T.StringType()),
]

ORDER_PLACED = T.StructType(ENVELOPE + FAULT_FIELDS + [
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("order_item_count", T.IntegerType()),
    T.StructField("freight_value_brl", T.DecimalType(18, 2)),
    T.StructField("payment_value_brl", T.DecimalType(18, 2)),
    T.StructField("sla_deadline_at", T.TimestampType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("city", T.StringType()),
])

SHIPMENT_CREATED = T.StructType(ENVELOPE + FAULT_FIELDS + [
    T.StructField("shipment_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("carrier_code", T.StringType()),
    T.StructField("estimated_delivery_at", T.TimestampType()),
    T.StructField("actual_pickup_at", T.TimestampType()),
    T.StructField("days_to_pickup", T.IntegerType()),
])

DELIVERY_UPDATE = T.StructType(ENVELOPE + [T.StructField("scanned_at", T.TimestampType())] + FAULT_FIELDS + [
    T.StructField("update_id", T.StringType()),
    T.StructField("shipment_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("location_state", T.StringType()),
    T.StructField("delivery_zone", T.StringType()),
    T.StructField("sequence_number", T.IntegerType()),
    T.StructField("is_final", T.BooleanType()),
])

SELLER_ACTIVITY = T.StructType(ENVELOPE + FAULT_FIELDS + [
    T.StructField("activity_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("review_score", T.DoubleType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("state_code", T.StringType()),
])

TOPIC_SCHEMAS = {
    "order_placed": ORDER_PLACED,
    "shipment_created": SHIPMENT_CREATED,
    "delivery_update": DELIVERY_UPDATE,
    "seller_activity": SELLER_ACTIVITY,
}
EVENT_TABLES = tuple(TOPIC_SCHEMAS)

# Column that drives each topic's watermark ("gate time").
GATE_TIME = {
    "order_placed": "event_time",
    "shipment_created": "event_time",
    "delivery_update": "scanned_at",
    "seller_activity": "event_time",
}

SLA_KEY = ["window_start", "seller_id", "product_category", "state_code"]
SLA_SINK_COLUMNS = SLA_KEY[:1] + ["window_end"] + SLA_KEY[1:] + [
    "orders_placed_count", "within_sla_count", "breached_sla_count", "sla_compliance_pct"]
SELLER_HEALTH_KEY = ["window_start", "seller_id", "state_code"]
LATE_SHIPMENT_KEY = ["window_start", "order_id"]
ZONE_KEY = ["window_start", "delivery_zone"]

AUDIT_COLUMNS = ["checked_at", "window_start", "window_end", "seller_id", "product_category",
                 "state_code", "streaming_value", "batch_value", "abs_delta", "late_event_ids",
                 "status"]
