"""The lateness gate: which rows a streaming watermark would accept.

Rows of one topic arrive in order of an arrival column (``produced_at``);
rows with equal arrival arrive together and rows with a null arrival arrive
last, all together.  For a row, M is the greatest gate time among rows that
arrived strictly earlier; its watermark is M minus the delay, and it is too
late when its gate time is null or before the watermark.

M is a running maximum over the arrival order.  Computing it with one
unpartitioned window would pull the whole table into one task, so it is
done in three distributed steps:

1. aggregate the greatest gate time per distinct arrival instant (partial
   aggregation, so a hot instant is combined map-side);
2. running maximum per minute bucket over those instants, plus a running
   maximum across buckets over the per-bucket maxima (one row per minute
   of arrival time, a size bounded by the time span, not the data);
3. join M back to the rows on the arrival instant (AQE broadcasts the
   instant table when it is small and splits a skewed instant otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import floor_div

MICROS = 1_000_000
# Arrival key for rows without an arrival time: after every real instant.
_LAST_ARRIVAL = 253402300799 * MICROS  # 9999-12-31 23:59:59 UTC
_BUCKET = 60 * MICROS


def arrival_maxima(df: DataFrame, time_col: str, arrival_col: str) -> DataFrame:
    """Greatest gate time per arrival instant: columns ``_arr`` and ``_mt`` (micros)."""
    return (df.select(F.coalesce(F.unix_micros(F.col(arrival_col)), F.lit(_LAST_ARRIVAL)).alias("_arr"),
                      F.unix_micros(F.col(time_col)).alias("_t"))
            .groupBy("_arr").agg(F.max("_t").alias("_mt")))


def earlier_maximum(per_arrival: DataFrame, prior_max_micros: int | None = None) -> DataFrame:
    """For each arrival instant, the greatest gate time of strictly earlier instants.

    ``prior_max_micros`` seeds the maximum with state from earlier input (a
    previous micro-batch).  Returns ``_arr`` and ``_m`` (micros, may be null).
    """
    buckets = per_arrival.withColumn("_b", floor_div("_arr", _BUCKET))
    per_bucket = buckets.groupBy("_b").agg(F.max("_mt").alias("_bmax"))
    across = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("_b", F.max("_bmax").over(across).alias("_before"))
    within = Window.partitionBy("_b").orderBy("_arr").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_in", F.max("_mt").over(within))
    parts = [F.col("_before"), F.col("_in")]
    if prior_max_micros is not None:
        parts.append(F.lit(int(prior_max_micros)))
    return buckets.join(per_bucket, "_b").select("_arr", F.greatest(*parts).alias("_m"))


def with_gate(df: DataFrame, time_col: str, arrival_col: str = "produced_at",
              delay_seconds: int = 300, prior_max_micros: int | None = None) -> DataFrame:
    """Add ``gate_time``, ``watermark`` and ``accepted`` to every row of ``df``.

    ``df`` is one topic.  No row is dropped; filter on ``accepted`` to keep
    the on-time rows.
    """
    m = earlier_maximum(arrival_maxima(df, time_col, arrival_col), prior_max_micros)
    keyed = df.withColumn("_arr", F.coalesce(F.unix_micros(F.col(arrival_col)), F.lit(_LAST_ARRIVAL)))
    wm_micros = F.col("_m") - F.lit(delay_seconds * MICROS)
    gate_time = F.col(time_col)
    watermark = F.timestamp_micros(wm_micros)
    accepted = gate_time.isNotNull() & (wm_micros.isNull() | (F.unix_micros(gate_time) >= wm_micros))
    return (keyed.join(m, "_arr", "left")
            .withColumns({"gate_time": gate_time, "watermark": watermark, "accepted": accepted})
            .drop("_arr", "_m"))


def accepted_rows(df: DataFrame, time_col: str, arrival_col: str = "produced_at",
                  delay_seconds: int = 300) -> DataFrame:
    """Only the rows the gate accepts, with the input's columns."""
    return (with_gate(df, time_col, arrival_col, delay_seconds)
            .where(F.col("accepted")).select(*df.columns))


def rejected_rows(df: DataFrame, time_col: str, arrival_col: str = "produced_at",
                  delay_seconds: int = 300) -> DataFrame:
    """Only the rows the gate rejects, with their watermark."""
    return (with_gate(df, time_col, arrival_col, delay_seconds)
            .where(~F.col("accepted")).select(*df.columns, "watermark"))


# Reference SQL for DuckDB: every row of one table with its gate columns.
def gated_sql(table: str, time_col: str, delay_seconds: int = 300) -> str:
    return f"""
SELECT r.* EXCLUDE (_arr), r.{time_col} AS gate_time,
       m._m - INTERVAL {delay_seconds} SECOND AS watermark,
       r.{time_col} IS NOT NULL
         AND (m._m IS NULL OR r.{time_col} >= m._m - INTERVAL {delay_seconds} SECOND) AS accepted
FROM (SELECT *, coalesce(produced_at, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS _arr FROM {table}) r
JOIN (SELECT _arr, max(_mt) OVER (ORDER BY _arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _m
      FROM (SELECT coalesce(produced_at, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS _arr,
                   max({time_col}) AS _mt
            FROM {table} GROUP BY 1)) m USING (_arr)
"""


def on_time_sql(table: str, time_col: str, delay_seconds: int = 300) -> str:
    """The accepted rows of ``table`` with its own columns, as a parenthesised relation."""
    return (f"(SELECT * EXCLUDE (gate_time, watermark, accepted) FROM ({gated_sql(table, time_col, delay_seconds)})"
            f" WHERE accepted)")


def late_sql(table: str, time_col: str, delay_seconds: int = 300) -> str:
    """The rejected rows of ``table`` with its own columns, as a parenthesised relation."""
    return (f"(SELECT * EXCLUDE (gate_time, watermark, accepted) FROM ({gated_sql(table, time_col, delay_seconds)})"
            f" WHERE NOT accepted)")


_GATED_TABLES = [("order_placed", "event_time"), ("shipment_created", "event_time"),
                 ("delivery_update", "scanned_at"), ("seller_activity", "event_time")]

WATERMARK_GATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, event_id, produced_at, gate_time, watermark, accepted "
    f"FROM ({gated_sql(t, c)})" for t, c in _GATED_TABLES)
