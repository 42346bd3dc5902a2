"""Sorting and numbering without pulling a table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: list[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` is planned as a per-partition top-n followed by a
    merge of at most n rows per partition; numbering then touches only n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)


def numbered(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Every row numbered 1..N in ``order`` with a distributed, two-pass numbering.

    The rows are range-partitioned and sorted once and pinned with
    ``checkpoint()`` (so both passes see the same partitions); per-partition
    counts (one row per partition) give each partition's offset, and rows are
    numbered within their partition.  No task ever holds more than its own
    range.
    """
    spark = df.sparkSession
    from ..session import checkpoint_root
    checkpoint_root(spark)
    ordered = df.orderBy(*order).withColumns({
        "_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}).checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - (F.col("_pid").cast("long") * F.lit(1 << 33))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .select((F.col("_off") + local + 1).cast("long").alias(position), *df.columns))
