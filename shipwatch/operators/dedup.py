"""Opt-in deduplication of event tables by ``event_id``.

The views count copies on purpose; this is for consumers that want one row
per event.  The kept row is chosen by one ``min`` over a struct that starts
with the ordering keys, so a heavily repeated id is reduced by partial
aggregation and never collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _latest() -> Column:
    """A timestamp after every real one, so null arrival times sort last."""
    return F.timestamp_micros(F.lit(253402300799 * 1_000_000))


def _copy_rank() -> Column:
    """0 for an original row, 1 for a tagged duplicate or requeue copy."""
    return F.when(F.coalesce(F.col("fault_type").isin("duplicate", "requeue"), F.lit(False)), 1).otherwise(0)


def first_by(df: DataFrame, key: str, order: list[Column], values: list[str] | None = None) -> DataFrame:
    """One row per ``key`` value: the least ``order`` tuple, ties broken by the row values.

    With ``values`` only these columns are kept, read and shuffled.
    """
    others = [c for c in df.columns if c != key and (values is None or c in values)]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *(df.columns if values is None else [key, *others]))


def dedup_events(df: DataFrame) -> DataFrame:
    """One row per ``event_id``: least ``produced_at``, preferring an original over a copy."""
    return first_by(df, "event_id", [F.coalesce(F.col("produced_at"), _latest()), _copy_rank()])


def event_copies(df: DataFrame, table_name: str) -> DataFrame:
    """Per event id: first_produced_at and the number of rows carrying it."""
    return df.groupBy("event_id").agg(F.min("produced_at").alias("first_produced_at"),
                                      F.count(F.lit(1)).alias("copies")).select(
        F.lit(table_name).alias("table_name"), "event_id", "first_produced_at", "copies")


def first_per_key(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The ``values`` of one row per non-null ``key``: earliest ``produced_at``, then smallest ``event_id``.

    Of copies with the same id and time, the earlier event and then the one
    without an injected fault comes first.
    """
    return first_by(df.where(F.col(key).isNotNull()), key, [
        F.coalesce(F.col("produced_at"), _latest()), *map(F.col, ("event_id", "event_time", "is_injected_fault", "fault_type"))], values)


def duplicate_report(df: DataFrame, table_name: str) -> DataFrame:
    """Totals of repeated events in one table, by fault tag and by whole-row identity.

    A chain of three aggregations (whole rows, then event ids, then the
    table), each combined map-side, so no join and no hot group.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = rows.groupBy("event_id").agg(
        F.sum("_c").alias("n"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("fault_type") == "duplicate", F.col("_c")).otherwise(0)).alias("dup"),
        F.sum(F.when(F.col("fault_type") == "requeue", F.col("_c")).otherwise(0)).alias("rq"))
    totals = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_event_ids"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.coalesce(F.sum("dup"), F.lit(0)).alias("tagged_duplicate"),
        F.coalesce(F.sum("rq"), F.lit(0)).alias("tagged_requeue"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).alias("distinct_rows"))
    return totals.select(
        F.lit(table_name).alias("table_name"), F.col("total_rows").cast("long"),
        F.col("distinct_event_ids").cast("long"), F.col("repeated_ids").cast("long"),
        (F.col("total_rows") - F.col("distinct_event_ids")).cast("long").alias("extra_rows"),
        F.col("tagged_duplicate").cast("long"), F.col("tagged_requeue").cast("long"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("identical_rows"))
