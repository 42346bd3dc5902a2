"""Fault-transform jobs over the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import faults
from ..tables import read_table


def inject_late_events(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_late(read_table(spark, folder, "order_placed"), 42, 0.03, 300)


def inject_null_fields(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_nulls(read_table(spark, folder, "order_placed"), "order_placed", 42, 0.02)


def inject_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_duplicates(read_table(spark, folder, "delivery_update"), 42, 0.01)


def inject_requeues(spark: SparkSession, folder: str) -> DataFrame:
    return faults.inject_requeues(read_table(spark, folder, "seller_activity"), 42, 0.005)


def zone_blackout(spark: SparkSession, folder: str) -> DataFrame:
    return faults.blackout_zone(read_table(spark, folder, "delivery_update"), "450", 7200)


def apply_fault_profile(spark: SparkSession, folder: str) -> DataFrame:
    return faults.apply_profile(read_table(spark, folder, "order_placed"), "order_placed", faults.STANDARD)


# Reference SQL for DuckDB over the same tables.
def _draw(name: str) -> str:
    return f"('0x' || substr(md5('42:{name}:' || event_id), 1, 8))::BIGINT"


INJECT_LATE_EVENTS_SQL = f"""
SELECT * EXCLUDE (_sel) REPLACE (
  CASE WHEN _sel THEN event_time - to_seconds(1 + {_draw('late_delay')} % 300) ELSE event_time END AS event_time,
  CASE WHEN _sel THEN true ELSE is_injected_fault END AS is_injected_fault,
  CASE WHEN _sel THEN 'late_arrival' ELSE fault_type END AS fault_type)
FROM (SELECT *, coalesce({_draw('late_arrival')} / 4294967296.0 < 0.03, false) AS _sel FROM order_placed)
"""

INJECT_NULL_FIELDS_SQL = f"""
SELECT * EXCLUDE (_sel) REPLACE (
  CASE WHEN _sel THEN true ELSE is_injected_fault END AS is_injected_fault,
  CASE WHEN _sel THEN 'null_field' ELSE fault_type END AS fault_type,
  CASE WHEN _sel THEN NULL ELSE freight_value_brl END AS freight_value_brl)
FROM (SELECT *, coalesce({_draw('null_field')} / 4294967296.0 < 0.02, false) AS _sel FROM order_placed)
"""


def _copies_sql(table: str, name: str, rate: float) -> str:
    return f"""
SELECT * FROM {table}
UNION ALL
SELECT * REPLACE (true AS is_injected_fault, '{name}' AS fault_type) FROM {table}
WHERE coalesce({_draw(name)} / 4294967296.0 < {rate}, false)
"""


INJECT_DUPLICATE_EVENTS_SQL = _copies_sql("delivery_update", "duplicate", 0.01)
INJECT_REQUEUES_SQL = _copies_sql("seller_activity", "requeue", 0.005)

ZONE_BLACKOUT_SQL = """
SELECT * REPLACE (
  CASE WHEN starts_with(delivery_zone, '450')
        AND event_time >= (SELECT min(event_time) FROM delivery_update WHERE starts_with(delivery_zone, '450'))
        AND event_time < (SELECT min(event_time) FROM delivery_update WHERE starts_with(delivery_zone, '450'))
                         + INTERVAL 7200 SECOND
       THEN '000' ELSE delivery_zone END AS delivery_zone)
FROM delivery_update
"""

APPLY_FAULT_PROFILE_SQL = (
    "WITH n AS (" + INJECT_NULL_FIELDS_SQL + "),\n"
    "l AS (" + INJECT_LATE_EVENTS_SQL.replace("FROM order_placed", "FROM n") + "),\n"
    "d AS (" + _copies_sql("l", "duplicate", 0.01) + ")\n" + _copies_sql("d", "requeue", 0.005))
