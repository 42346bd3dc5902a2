"""Repeatable fault transforms over existing event tables.

Every decision is drawn from a hash of (seed, fault name, event_id), so a
transform gives the same rows on every run, after any repartitioning and
on task retries, and copies sharing an event id are treated alike.  Copies
are produced with ``explode`` of a one- or two-element array, so a table is
read once and never unioned with itself.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fault_draw, fault_hash, shift_seconds

# Column each topic loses under the null fault; other topics have none.
NULL_TARGETS = {"order_placed": "freight_value_brl", "shipment_created": "days_to_pickup"}


def _tag(df: DataFrame, selected, fault_type: str, extra: dict | None = None) -> DataFrame:
    cols = {
        "is_injected_fault": F.when(selected, F.lit(True)).otherwise(F.col("is_injected_fault")),
        "fault_type": F.when(selected, F.lit(fault_type)).otherwise(F.col("fault_type")),
    }
    for name, value in (extra or {}).items():
        cols[name] = F.when(selected, value).otherwise(F.col(name))
    return df.withColumns(cols).select(*df.columns)


def _selected(seed: int, name: str, rate: float):
    return F.coalesce(fault_draw(seed, name) < F.lit(float(rate)), F.lit(False))


def inject_late(df: DataFrame, seed: int = 42, rate: float = 0.03, max_delay: int = 300) -> DataFrame:
    """Move a share of rows back 1..max_delay seconds in ``event_time`` and tag them.

    Other timestamps (``produced_at``, ``scanned_at``, deadlines) stay put.
    """
    sel = _selected(seed, "late_arrival", rate)
    delay = F.lit(1) + F.pmod(fault_hash(seed, "late_delay"), F.lit(int(max_delay)))
    return _tag(df, sel, "late_arrival", {"event_time": shift_seconds("event_time", -delay)})


def inject_nulls(df: DataFrame, topic: str, seed: int = 42, rate: float = 0.02,
                 target: str | None = None) -> DataFrame:
    """Null the topic's target column in a share of rows and tag them ``null_field``.

    A table without a target column is returned unchanged.
    """
    target = target or NULL_TARGETS.get(topic)
    if target is None or target not in df.columns:
        return df
    sel = _selected(seed, "null_field", rate)
    dtype = df.schema[target].dataType
    return _tag(df, sel, "null_field", {target: F.lit(None).cast(dtype)})


def _with_copies(df: DataFrame, seed: int, name: str, rate: float) -> DataFrame:
    sel = _selected(seed, name, rate)
    copies = F.explode(F.when(sel, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    staged = df.select("*", copies.alias("_copy"))
    return _tag(staged, F.col("_copy"), name).select(*df.columns)


def inject_duplicates(df: DataFrame, seed: int = 42, rate: float = 0.01) -> DataFrame:
    """Every row, plus a tagged ``duplicate`` copy of a share of rows (same event id)."""
    return _with_copies(df, seed, "duplicate", rate)


def inject_requeues(df: DataFrame, seed: int = 42, rate: float = 0.005) -> DataFrame:
    """Every row, plus a tagged ``requeue`` copy of a share of rows, timestamps unchanged."""
    return _with_copies(df, seed, "requeue", rate)


def blackout_zone(df: DataFrame, prefix: str = "450", duration_seconds: int = 7200,
                  start=None) -> DataFrame:
    """Relabel zones starting with ``prefix`` as '000' during one span of event time.

    The span is ``[start, start + duration)``; ``start`` defaults to the
    least ``event_time`` among matching rows (a scalar subquery).  Rows are
    neither tagged nor removed.
    """
    matches = F.coalesce(F.col("delivery_zone").startswith(prefix), F.lit(False))
    if start is None:
        start = df.where(matches).select(F.min("event_time")).scalar()
    elif not hasattr(start, "alias"):
        start = F.lit(start).cast("timestamp")
    inside = matches & (F.col("event_time") >= start) & (
        F.col("event_time") < shift_seconds(start, duration_seconds))
    return df.withColumn("delivery_zone",
                         F.when(F.coalesce(inside, F.lit(False)), F.lit("000")).otherwise(F.col("delivery_zone")))


@dataclass(frozen=True)
class FaultProfile:
    """Rates and durations of the faults applied by :func:`apply_profile`."""

    seed: int = 42
    null_rate: float = 0.0
    null_target: str | None = None
    late_rate: float = 0.0
    max_delay: int = 300
    duplicate_rate: float = 0.0
    requeue_rate: float = 0.0
    blackout_prefix: str | None = None
    blackout_seconds: int = 7200

    @property
    def active(self) -> bool:
        return bool(self.null_rate or self.late_rate or self.duplicate_rate or self.requeue_rate
                    or self.blackout_prefix)


# Named presets.  "default" carries the standard rates but is switched off.
STANDARD = FaultProfile(null_rate=0.02, late_rate=0.03, duplicate_rate=0.01, requeue_rate=0.005)
PRESETS = {
    "off": FaultProfile(),
    "default": FaultProfile(),
    "standard": STANDARD,
    "late_arrival": FaultProfile(late_rate=0.10),
    "duplicate": FaultProfile(duplicate_rate=0.05),
    "null_field": FaultProfile(null_rate=0.10),
    "zone_blackout": FaultProfile(blackout_prefix="450", blackout_seconds=7200),
}


def apply_profile(df: DataFrame, topic: str, profile: FaultProfile) -> DataFrame:
    """Nulls, lateness, duplicates and requeues, in that order, each on the previous output.

    A later fault overwrites ``fault_type``; copies carry earlier changes and
    requeue draws apply to duplicate copies too.  An inactive profile
    returns the input unchanged.
    """
    if not profile.active:
        return df
    out = df
    if profile.null_rate:
        out = inject_nulls(out, topic, profile.seed, profile.null_rate, profile.null_target)
    if profile.late_rate:
        out = inject_late(out, profile.seed, profile.late_rate, profile.max_delay)
    if profile.duplicate_rate:
        out = inject_duplicates(out, profile.seed, profile.duplicate_rate)
    if profile.requeue_rate:
        out = inject_requeues(out, profile.seed, profile.requeue_rate)
    if profile.blackout_prefix and "delivery_zone" in out.columns:
        out = blackout_zone(out, profile.blackout_prefix, profile.blackout_seconds)
    return out


def with_rates(profile: FaultProfile, **changes) -> FaultProfile:
    """A copy of ``profile`` with some fields changed."""
    return replace(profile, **changes)
