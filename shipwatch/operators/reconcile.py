"""Stream-versus-batch reconciliation of the SLA view.

Both sides are reduced to one row per window key beforehand (a latest-row
read or a view), so a diff is a single null-safe full outer match.  It is
written as a union followed by one aggregation on the key: grouping treats
nulls as equal, a missing side simply contributes nothing, and partial
aggregation keeps a hot key cheap.  Only the one-row summary of
:func:`check_summary` is meant to reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import shift_seconds, window_floor
from ..schemas import SLA_KEY
from .filters import eligible_orders

METRIC = "within_sla_count"
VERDICT_COLUMNS = ["window_start", "window_end", "seller_id", "product_category", "state_code",
                   "streaming_value", "batch_value", "abs_delta", "late_event_ids", "status"]


class ReconciliationFailed(RuntimeError):
    """Raised when a check finds diverged windows."""


def _side(df: DataFrame, keys, metric, name) -> DataFrame:
    return df.select(*keys, F.col(metric).cast("long").alias(name))


def classify_delta(streaming_value, batch_value, tolerance: int = 0, was_diverged=None) -> F.Column:
    """'diverged' above the tolerance; else 'converged' if it diverged before, else 'within_tolerance'."""
    delta = F.abs(streaming_value - batch_value)
    prior = F.coalesce(was_diverged, F.lit(False)) if was_diverged is not None else F.lit(False)
    return (F.when(delta > tolerance, F.lit("diverged"))
            .when(prior, F.lit("converged")).otherwise(F.lit("within_tolerance")))


def reconcile(stream: DataFrame, batch: DataFrame, keys: list[str] = SLA_KEY, metric: str = METRIC,
              tolerance: int = 0, prior: DataFrame | None = None, window_seconds: int = 300) -> DataFrame:
    """One verdict per key present on either side.

    ``streaming_value``/``batch_value`` are the metric on each side, 0 when
    the key is absent there.  ``status`` is 'diverged' when the absolute
    difference exceeds ``tolerance``; otherwise 'converged' when the key is
    in ``prior`` (keys that diverged in the previous check; all key parts
    must match, nulls matching nulls), else 'within_tolerance'.  A prior key
    absent on both sides gives no row.
    """
    parts = [
        _side(stream, keys, metric, "_s").withColumns({"_b": F.lit(None).cast("long"), "_p": F.lit(False)}),
        _side(batch, keys, metric, "_b").withColumns({"_s": F.lit(None).cast("long"), "_p": F.lit(False)}),
    ]
    if prior is not None:
        parts.append(prior.select(*keys).withColumns(
            {"_s": F.lit(None).cast("long"), "_b": F.lit(None).cast("long"), "_p": F.lit(True)}))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    merged = unioned.groupBy(*keys).agg(
        F.max("_s").alias("_s"), F.max("_b").alias("_b"), F.max("_p").alias("_p"),
        F.count("_s").alias("_ns"), F.count("_b").alias("_nb"))
    merged = merged.where((F.col("_ns") > 0) | (F.col("_nb") > 0))
    sv = F.coalesce(F.col("_s"), F.lit(0)).cast("long")
    bv = F.coalesce(F.col("_b"), F.lit(0)).cast("long")
    delta = F.abs(sv - bv)
    status = classify_delta(sv, bv, tolerance, F.col("_p"))
    return merged.select(
        *keys[:1], shift_seconds(keys[0], window_seconds).alias("window_end"), *keys[1:],
        sv.alias("streaming_value"), bv.alias("batch_value"), delta.alias("abs_delta"),
        F.array().cast("array<string>").alias("late_event_ids"), status.alias("status"))


def check_summary(verdicts: DataFrame, tolerance: int = 0) -> DataFrame:
    """Exactly one row: passed, windows_checked, diverged_windows, max_abs_delta, tolerance, severity."""
    return verdicts.agg(
        (F.count_if(F.col("abs_delta") > tolerance) == 0).alias("passed"),
        F.count(F.lit(1)).alias("windows_checked"),
        F.count_if(F.col("status") == "diverged").alias("diverged_windows"),
        F.coalesce(F.max("abs_delta"), F.lit(0)).cast("long").alias("max_abs_delta"),
        F.lit(tolerance).cast("long").alias("tolerance"),
        F.lit("ERROR").alias("severity"))


def raise_if_failed(summary: DataFrame) -> dict:
    """Collect the one-row summary and raise :class:`ReconciliationFailed` when it did not pass."""
    row = summary.first().asDict()
    if not row["passed"]:
        raise ReconciliationFailed(
            f"{row['diverged_windows']} of {row['windows_checked']} windows diverged "
            f"(max delta {row['max_abs_delta']}, tolerance {row['tolerance']})")
    return row


def compare_rows(live: DataFrame, batch: DataFrame, window: Column | str, columns: list[str]) -> DataFrame:
    """Compare two versions of a view row by row, with multiplicity, and report per window.

    Rows are equal when all ``columns`` are: nulls are ordinary values and
    doubles are rounded to 6 places.  ``window`` names or computes the window
    start.  One row per window on either side, with its rows on each side and
    those without an equal partner on the other; a changed row counts in both.
    """
    doubles = {f.name for f in live.schema.fields if isinstance(f.dataType, T.DoubleType)}
    values = [(F.round(c, 6) if c in doubles else F.col(c)).alias(f"_{i}") for i, c in enumerate(columns)]

    def side(df: DataFrame, is_live: int) -> DataFrame:
        start = F.col(window) if isinstance(window, str) else window
        return df.select(start.alias("window_start"), *values, F.lit(is_live).alias("_live"))

    equal_rows = side(live, 1).unionByName(side(batch, 0)).groupBy("window_start", *[f"_{i}" for i in range(len(columns))]).agg(
        F.sum("_live").alias("_l"), F.sum(1 - F.col("_live")).alias("_b"))
    zero = F.lit(0)
    out = equal_rows.groupBy("window_start").agg(
        F.sum("_l").alias("live_rows"), F.sum("_b").alias("batch_rows"),
        F.sum(F.greatest(F.col("_l") - F.col("_b"), zero)).alias("live_only_rows"),
        F.sum(F.greatest(F.col("_b") - F.col("_l"), zero)).alias("batch_only_rows"))
    differs = (F.col("live_only_rows") > 0) | (F.col("batch_only_rows") > 0)
    return out.withColumn("status", F.when(differs, F.lit("diverged")).otherwise(F.lit("within_tolerance")))


def require_agreement(windows: DataFrame) -> None:
    """Fail the run, naming some windows, when any compared window diverges."""
    diverged = windows.where(F.col("status") == "diverged")
    count = diverged.count()
    if count:
        some = ", ".join(f"{r['view_name']} {r['window_start']}" for r in diverged.orderBy("view_name", "window_start").limit(5).collect())
        raise ReconciliationFailed(f"{count} windows of live views diverged from the batch views, the first being {some}")


def latest_check(audit: DataFrame) -> DataFrame:
    """Audit rows of the most recent check (greatest ``checked_at``)."""
    return audit.where(F.col("checked_at") == audit.select(F.max("checked_at")).scalar())


def diverged_keys(audit: DataFrame, keys: list[str] = SLA_KEY) -> DataFrame:
    """Distinct keys the most recent check found diverged."""
    return latest_check(audit).where(F.col("status") == "diverged").select(*keys).distinct()


def closed_windows(verdicts: DataFrame, watermark_col) -> DataFrame:
    """Verdicts of windows that ended at or before the watermark."""
    return verdicts.where(F.col("window_end") <= watermark_col)


def with_check_time(verdicts: DataFrame, checked_at) -> DataFrame:
    """Stamp every verdict with one check time (first column)."""
    stamp = checked_at if not isinstance(checked_at, str) else F.lit(checked_at).cast("timestamp")
    return verdicts.select(stamp.cast("timestamp").alias("checked_at"), *verdicts.columns)


def late_event_attribution(stream: DataFrame, batch: DataFrame, late_orders: DataFrame,
                           late_deliveries: DataFrame, orders: DataFrame,
                           keys: list[str] = SLA_KEY, window_seconds: int = 300) -> DataFrame:
    """Diverged keys with the sorted, distinct ids of the too-late events behind them.

    A rejected order that passes the null-field filter is attributed to its
    own window key; a rejected delivered final is attributed to every key
    holding an eligible order row with its ``order_id``.
    """
    diff = reconcile(stream, batch, keys, METRIC, 0, None, window_seconds).drop("late_event_ids", "status")
    key_cols = [window_floor("event_time", window_seconds).alias("window_start"),
                "seller_id", "product_category", "state_code"]
    own = eligible_orders(late_orders).where(F.col("event_time").isNotNull()).select(*key_cols, "event_id")
    order_keys = (eligible_orders(orders).where(F.col("event_time").isNotNull()
                                                & F.col("order_id").isNotNull())
                  .select(*key_cols, "order_id").distinct())
    finals = (late_deliveries.where(F.col("is_final") & (F.col("status") == "delivered")
                                    & F.col("order_id").isNotNull())
              .select("order_id", "event_id"))
    via_order = order_keys.join(finals, "order_id").select(*keys, "event_id")
    ids = own.unionByName(via_order).where(F.col("event_id").isNotNull()).distinct()
    marker = {c: F.lit(None).cast("long") for c in ["streaming_value", "batch_value", "abs_delta"]}
    rows = (diff.drop("window_end").withColumn("event_id", F.lit(None).cast("string"))
            .unionByName(ids.withColumns(marker)))
    merged = rows.groupBy(*keys).agg(
        F.max("streaming_value").alias("streaming_value"), F.max("batch_value").alias("batch_value"),
        F.max("abs_delta").alias("abs_delta"),
        F.sort_array(F.collect_list("event_id")).alias("late_event_ids"))
    return merged.where(F.col("abs_delta") > 0).select(
        keys[0], shift_seconds(keys[0], window_seconds).alias("window_end"), *keys[1:],
        "streaming_value", "batch_value", "abs_delta", "late_event_ids")


# Reference SQL for DuckDB: the diff of two relations with unique SLA keys.
def reconcile_sql(stream: str, batch: str, prior: str | None = None) -> str:
    keys = ["window_start", "seller_id", "product_category", "state_code"]
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    key_cols = ", ".join(f"coalesce(s.{k}, b.{k}) AS {k}" for k in keys)
    prior_join = ""
    prior_flag = "false"
    if prior is not None:
        prior_on = " AND ".join(f"d.{k} IS NOT DISTINCT FROM p.{k}" for k in keys)
        prior_join = f"LEFT JOIN (SELECT DISTINCT {', '.join(keys)}, true AS _p FROM {prior}) p ON {prior_on}"
        prior_flag = "coalesce(p._p, false)"
    return f"""
WITH d AS (
  SELECT {key_cols}, coalesce(s.within_sla_count, 0)::BIGINT AS streaming_value,
         coalesce(b.within_sla_count, 0)::BIGINT AS batch_value
  FROM {stream} s FULL OUTER JOIN {batch} b ON {on}
)
SELECT d.window_start, d.window_start + INTERVAL 5 MINUTE AS window_end, d.seller_id, d.product_category,
       d.state_code, streaming_value, batch_value, abs(streaming_value - batch_value) AS abs_delta,
       []::VARCHAR[] AS late_event_ids,
       CASE WHEN abs(streaming_value - batch_value) > 0 THEN 'diverged'
            WHEN {prior_flag} THEN 'converged' ELSE 'within_tolerance' END AS status
FROM d {prior_join}
"""


def check_summary_sql(verdicts: str) -> str:
    return f"""
SELECT count(*) FILTER (WHERE abs_delta > 0) = 0 AS passed, count(*) AS windows_checked,
       count(*) FILTER (WHERE status = 'diverged') AS diverged_windows,
       coalesce(max(abs_delta), 0) AS max_abs_delta, 0::BIGINT AS tolerance, 'ERROR' AS severity
FROM {verdicts}
"""


DIVERGED_KEYS_SQL = """
SELECT DISTINCT window_start, seller_id, product_category, state_code FROM audit_history
WHERE checked_at = (SELECT max(checked_at) FROM audit_history) AND status = 'diverged'
"""
