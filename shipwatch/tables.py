"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import EVENT_TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_event_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four event tables keyed by topic name."""
    return {name: read_table(spark, folder, name) for name in EVENT_TABLES}


# Columns of the bounded raw-log reads used by the batch recompute.
RAW_ORDER_COLUMNS = ["order_id", "seller_id", "product_category", "state_code", "event_time", "sla_deadline_at",
                     "is_injected_fault", "fault_type"]
RAW_SCAN_COLUMNS = ["order_id", "status", "is_final", "scanned_at"]


def scan_raw_log(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Bounded read of a topic's stored log with no lateness gate.

    Orders keep the eight columns the SLA recompute needs; carrier scans keep
    four columns of their final scans.  The projection and filter reach the
    Parquet scan, so only those columns (and row groups) are read.
    """
    from pyspark.sql import functions as F
    df = read_table(spark, folder, topic)
    if topic == "order_placed":
        return df.select(*RAW_ORDER_COLUMNS)
    if topic == "delivery_update":
        return df.where(F.col("is_final")).select(*RAW_SCAN_COLUMNS)
    raise ValueError(f"no raw-log projection for {topic!r}")
