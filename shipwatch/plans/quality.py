"""Data-quality, duplicate and lateness reports over the event and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup, quality, reports
from ..operators.gate import gated_sql, with_gate
from ..schemas import EVENT_TABLES, GATE_TIME
from ..session import new_work_dir
from ..tables import read_event_tables, read_table


def _violations(spark, folder, topic) -> DataFrame:
    """Rule violations of one topic; the violating rows go to a quarantine table as well."""
    df = read_table(spark, folder, topic)
    quarantine_rows(df, topic, new_work_dir(spark, f"quarantine_{topic}"))
    return quality.contract_violations(df, topic)


def quarantine_rows(df: DataFrame, topic: str, out_dir: str) -> None:
    """Write every row that breaks a rule, once per row, with the sorted list of its rules.

    Each row is judged by itself: a sound copy of a broken event stays out.
    """
    (df.withColumn("rules", F.sort_array(quality.broken_rules(topic))).where(F.size("rules") > 0)
     .write.mode("errorifexists").parquet(out_dir))


def order_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "order_placed")


def shipment_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "shipment_created")


def delivery_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "delivery_update")


def activity_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _violations(spark, folder, "seller_activity")


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = read_event_tables(spark, folder)
    return quality.integrity_violations(t["order_placed"], t["shipment_created"], t["delivery_update"])


def sla_invariant_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sla_invariant_violations(read_table(spark, folder, "sla_sink_log"))


def fault_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.fault_rates(read_event_tables(spark, folder))


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_fingerprint(read_event_tables(spark, folder))


def sla_deadline_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sla_deadline_check(read_table(spark, folder, "order_placed"))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write one deduplicated copy per event table; report first arrival and copies per event id."""
    out_dir = new_work_dir(spark, "dedup")
    parts = None
    for name, df in read_event_tables(spark, folder).items():
        dedup.dedup_events(df).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        part = dedup.event_copies(df, name)
        parts = part if parts is None else parts.unionByName(part)
    return parts


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    parts = [dedup.duplicate_report(df, name) for name, df in read_event_tables(spark, folder).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def watermark_gate(spark: SparkSession, folder: str, delay_seconds: int = 300) -> DataFrame:
    """Every event row marked on time or too late under the lateness limit, per topic.

    The gated rows are written once per topic, split by ``accepted`` (too-late
    rows keep their watermark, so they can be set aside or replayed); the
    result is read back from that write.
    """
    out_dir = new_work_dir(spark, "gate")
    out = None
    for name in EVENT_TABLES:
        gated = with_gate(read_table(spark, folder, name), GATE_TIME[name], "produced_at", delay_seconds)
        gated.write.mode("errorifexists").partitionBy("accepted").parquet(f"{out_dir}/{name}")
        part = spark.read.schema(gated.schema).parquet(f"{out_dir}/{name}").select(
            F.lit(name).alias("table_name"), "event_id", "produced_at", "gate_time", "watermark",
            F.col("accepted").cast("boolean").alias("accepted"))
        out = part if out is None else out.unionByName(part)
    return out


def watermark_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.watermark_drop_report(read_event_tables(spark, folder))


def lateness_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lateness_histogram(read_event_tables(spark, folder))


def ingest_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ingest_rate(read_event_tables(spark, folder))


# Reference SQL for DuckDB over the same tables.
def _rules_sql(topic: str) -> str:
    env = [
        ("event_id_missing", "event_id IS NULL"),
        ("event_type_mismatch", f"event_type IS DISTINCT FROM '{topic}'"),
        ("event_version", "event_version IS DISTINCT FROM '1.0'"),
        ("produced_at_missing", "produced_at IS NULL"),
        ("event_time_missing", "event_time IS NULL"),
        ("fault_flag_missing", "is_injected_fault IS NULL"),
        ("fault_type_unknown",
         "fault_type IS NOT NULL AND fault_type NOT IN ('null_field', 'late_arrival', 'duplicate', 'requeue')"),
    ]
    per_topic = {
        "order_placed": [
            ("category_unknown", "coalesce(product_category NOT IN ('bed_bath_table', 'health_beauty', "
                                 "'sports_leisure', 'computers_accessories', 'furniture_decor'), true)"),
            ("payment_type_unknown",
             "coalesce(payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card'), true)"),
            ("item_count_below_1", "order_item_count < 1"),
            ("payment_not_positive", "payment_value_brl <= 0"),
            ("state_code_length", "length(state_code) <> 2"),
        ],
        "shipment_created": [
            ("carrier_unknown", "coalesce(carrier_code NOT IN ('CORREIOS', 'JADLOG', 'TOTAL', 'AZUL_CARGO'), true)"),
            ("eta_not_after_pickup", "estimated_delivery_at <= actual_pickup_at"),
            ("days_to_pickup_negative", "days_to_pickup < 0"),
        ],
        "delivery_update": [
            ("scanned_at_missing", "scanned_at IS NULL"),
            ("status_unknown", "coalesce(status NOT IN ('in_transit', 'out_for_delivery', 'delivered', "
                               "'failed_attempt', 'returned'), true)"),
            ("zone_format", "NOT coalesce(regexp_full_match(delivery_zone, '[0-9]{3}'), false)"),
            ("final_flag_mismatch",
             "is_final IS NULL OR is_final <> coalesce(status IN ('delivered', 'returned'), false)"),
        ],
        "seller_activity": [
            ("activity_type_unknown", "coalesce(activity_type NOT IN ('listing_created', 'listing_updated', "
                                      "'response_sent', 'review_replied'), true)"),
            ("review_score_range",
             "activity_type = 'review_replied' AND (review_score IS NULL OR review_score < 1 OR review_score > 5)"),
            ("review_score_unexpected", "activity_type <> 'review_replied' AND review_score IS NOT NULL"),
        ],
    }
    return "\nUNION ALL\n".join(
        f"SELECT event_id, produced_at, '{name}' AS rule FROM {topic} WHERE coalesce({cond}, false)"
        for name, cond in env + per_topic[topic])


ORDER_CONTRACT_VIOLATIONS_SQL = _rules_sql("order_placed")
SHIPMENT_CONTRACT_VIOLATIONS_SQL = _rules_sql("shipment_created")
DELIVERY_CONTRACT_VIOLATIONS_SQL = _rules_sql("delivery_update")
ACTIVITY_CONTRACT_VIOLATIONS_SQL = _rules_sql("seller_activity")

INTEGRITY_VIOLATIONS_SQL = """
SELECT 'shipment_created' AS table_name, s.event_id, 'shipment_orphan_order' AS rule FROM shipment_created s
WHERE NOT EXISTS (SELECT 1 FROM order_placed o WHERE o.order_id = s.order_id)
UNION ALL
SELECT 'shipment_created', s.event_id, 'shipment_seller_mismatch' FROM shipment_created s
WHERE EXISTS (SELECT 1 FROM order_placed o WHERE o.order_id = s.order_id)
  AND NOT EXISTS (SELECT 1 FROM order_placed o WHERE o.order_id = s.order_id AND o.seller_id = s.seller_id)
UNION ALL
SELECT 'delivery_update', d.event_id, 'delivery_orphan_shipment' FROM delivery_update d
WHERE NOT EXISTS (SELECT 1 FROM shipment_created s WHERE s.shipment_id = d.shipment_id)
UNION ALL
SELECT 'delivery_update', d.event_id, 'delivery_order_mismatch' FROM delivery_update d
WHERE EXISTS (SELECT 1 FROM shipment_created s WHERE s.shipment_id = d.shipment_id)
  AND NOT EXISTS (SELECT 1 FROM shipment_created s WHERE s.shipment_id = d.shipment_id AND s.order_id = d.order_id)
"""

SLA_INVARIANT_VIOLATIONS_SQL = """
SELECT window_start, window_end, seller_id, product_category, state_code, inserted_at,
       'counts_exceed_placed' AS rule FROM sla_sink_log
WHERE within_sla_count + breached_sla_count > orders_placed_count
UNION ALL
SELECT window_start, window_end, seller_id, product_category, state_code, inserted_at, 'pct_out_of_range'
FROM sla_sink_log WHERE sla_compliance_pct < 0 OR sla_compliance_pct > 100
"""

_EVENT_TABLES = ["order_placed", "shipment_created", "delivery_update", "seller_activity"]

FAULT_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, fault_type, count(*) AS rows, (SELECT count(*) FROM {t}) AS total, "
    f"count(*) / (SELECT count(*) FROM {t}) AS rate FROM {t} GROUP BY fault_type" for t in _EVENT_TABLES)

SLA_DEADLINE_CHECK_SQL = """
SELECT *, (epoch_us(sla_deadline_at) - epoch_us(expected_deadline)) // 1000000 AS diff_seconds
FROM (
  SELECT event_id, order_id, product_category, fault_type, sla_deadline_at,
         event_time + to_hours(CASE product_category WHEN 'bed_bath_table' THEN 168 WHEN 'health_beauty' THEN 120
                                 WHEN 'sports_leisure' THEN 144 WHEN 'computers_accessories' THEN 96
                                 WHEN 'furniture_decor' THEN 192 END) AS expected_deadline
  FROM order_placed)
WHERE sla_deadline_at IS NULL OR expected_deadline IS NULL OR sla_deadline_at <> expected_deadline
"""

DEDUP_EVENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, event_id, min(produced_at) AS first_produced_at, count(*) AS copies "
    f"FROM {t} GROUP BY event_id" for t in _EVENT_TABLES)

DUPLICATE_EVENT_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS total_rows, count(DISTINCT event_id) AS distinct_event_ids,
       (SELECT count(*) FROM (SELECT event_id FROM {t} GROUP BY event_id HAVING count(*) > 1)) AS repeated_ids,
       count(*) - count(DISTINCT event_id) AS extra_rows,
       count(*) FILTER (WHERE fault_type = 'duplicate') AS tagged_duplicate,
       count(*) FILTER (WHERE fault_type = 'requeue') AS tagged_requeue,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS identical_rows
FROM {t}""" for t in _EVENT_TABLES)

_GATE_TIMES = {"order_placed": "event_time", "shipment_created": "event_time",
               "delivery_update": "scanned_at", "seller_activity": "event_time"}

LATENESS_HISTOGRAM_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, bucket, count(*) AS rows, count(*) / (SELECT count(*) FROM {t}) AS share
FROM (SELECT CASE WHEN lag IS NULL THEN 'null' WHEN lag < 0 THEN '<0' WHEN lag < 60 THEN '0-59'
                  WHEN lag < 300 THEN '60-299' WHEN lag < 3600 THEN '300-3599'
                  WHEN lag < 21600 THEN '3600-21599' ELSE '>=21600' END AS bucket
      FROM (SELECT (epoch_us(produced_at) - epoch_us({c})) // 1000000 AS lag FROM {t}))
GROUP BY bucket""" for t, c in _GATE_TIMES.items())

INGEST_RATE_PER_MINUTE_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS minutes, sum(n) AS events, sum(n) / (60.0 * count(*)) AS mean_per_second,
       arg_max(minute, (n, -epoch_us(minute))) AS peak_minute, max(n) AS peak_events
FROM (SELECT make_timestamp(epoch_us(produced_at) - epoch_us(produced_at) % 60000000) AS minute, count(*) AS n
      FROM {t} WHERE produced_at IS NOT NULL GROUP BY 1)""" for t in _EVENT_TABLES)


def _drop_report_sql() -> str:
    parts = []
    for t, c in _GATE_TIMES.items():
        for d in (300, 21600):
            parts.append(f"""
SELECT '{t}' AS table_name, {d}::BIGINT AS delay_seconds, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT accepted) AS dropped_rows, count(*) FILTER (WHERE gate_time IS NULL) AS null_time_rows,
       max((epoch_us(watermark) + {d}::BIGINT * 1000000 - epoch_us(gate_time)) // 1000000)
         FILTER (WHERE NOT accepted AND gate_time IS NOT NULL) AS max_lateness_seconds
FROM ({gated_sql(t, c, d)})""")
    return "\nUNION ALL\n".join(parts)


WATERMARK_DROP_REPORT_SQL = _drop_report_sql()
