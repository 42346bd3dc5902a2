"""A daily sequence of reconciliation checks over a growing log, in one pass.

At each UTC midnight c_k the live SLA view (on-time rows only) and the batch
recompute (all rows) are compared over the rows produced by c_k, and a key
that diverged at c_(k-1) and agrees now is 'converged'.

Re-running both views for every check would scan the log once per day.
Instead every contribution is dated once: an order row counts from the
first check at or after its ``produced_at``, a joined (order, delivered
final) pair from the first check at or after the later of the two.  The
gate decision of a row depends only on earlier arrivals, so it is the same
in every prefix.  Per key, running sums over the days on which something
changes give the counts from each such day to the next; only then is every
step written out as one row per check, so that nothing but the result itself
has a row for every key and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ceil_div, shift_seconds, window_floor
from ..schemas import SLA_KEY
from .filters import eligible_orders
from .gate import with_gate

DAY_US = 86400 * 1_000_000
# Verdicts that one task writes out, at most, if every order has a key of its own.
TASK_VERDICTS = 2_000_000


def _check_day(ts_col, first_day: int) -> F.Column:
    """Index (days since epoch) of the first check at or after ``ts_col``."""
    return F.greatest(ceil_div(F.unix_micros(ts_col), DAY_US), F.lit(first_day))


def chained_reconciliation(orders: DataFrame, deliveries: DataFrame, delay_seconds: int = 300,
                           window_seconds: int = 300) -> DataFrame:
    """Verdicts of every daily check: checked_at plus the verdict columns."""
    arrival = F.unix_micros("produced_at")
    rows, first, last = orders.agg(F.count(F.lit(1)), F.min(arrival), F.max(arrival)).first()
    last = max((m for m in (last, deliveries.agg(F.max(arrival)).first()[0]) if m is not None), default=0)
    first_day, last_day = (first or 0) // DAY_US + 1, -(-last // DAY_US)
    tasks = 1 + rows * max(last_day - first_day + 1, 0) // TASK_VERDICTS

    # Every order moves the watermark, also those that the view then leaves out.
    o = (eligible_orders(with_gate(orders, "event_time", "produced_at", delay_seconds))
         .where(F.col("event_time").isNotNull() & F.col("produced_at").isNotNull())
         .select(window_floor("event_time", window_seconds).alias("window_start"), "seller_id",
                 "product_category", "state_code", "order_id", "sla_deadline_at",
                 F.col("produced_at").alias("p_o"), F.col("accepted").alias("a_o")))
    f = (with_gate(deliveries, "scanned_at", "produced_at", delay_seconds)
         .where(F.col("is_final") & (F.col("status") == "delivered") & F.col("order_id").isNotNull()
                & F.col("produced_at").isNotNull())
         .select("order_id", F.col("scanned_at").alias("delivered_at"),
                 F.col("produced_at").alias("p_f"), F.col("accepted").alias("a_f")))

    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    order_events = o.select(*SLA_KEY, _check_day(F.col("p_o"), first_day).alias("day"), zero.alias("dwb"), zero.alias("dws"))
    pairs = (o.join(f, "order_id")
             .where(F.col("delivered_at") <= F.col("sla_deadline_at"))
             .select(*SLA_KEY, _check_day(F.greatest("p_o", "p_f"), first_day).alias("day"), one.alias("dwb"),
                     F.when(F.col("a_o") & F.col("a_f"), one).otherwise(zero).alias("dws")))
    per_day = (order_events.unionByName(pairs).groupBy(*SLA_KEY, "day").agg(F.sum("dwb").alias("dwb"), F.sum("dws").alias("dws"))
               .repartition(tasks, *SLA_KEY))

    by_key = Window.partitionBy(*SLA_KEY).orderBy("day")
    running = by_key.rowsBetween(Window.unboundedPreceding, 0)
    steps = per_day.select(*SLA_KEY, F.col("day").alias("since"), "dws", "dwb", F.sum("dws").over(running).alias("streaming_value"),
                           F.sum("dwb").over(running).alias("batch_value"),
                           F.coalesce(F.lead("day").over(by_key) - 1, F.lit(last_day)).alias("until"))
    delta = F.col("streaming_value") - F.col("batch_value")
    diverged_before = delta != F.col("dws") - F.col("dwb")  # at the check before this step
    staged = steps.select(*SLA_KEY, "since", "streaming_value", "batch_value", F.abs(delta).alias("abs_delta"),
                          diverged_before.alias("diverged_before"), F.explode(F.sequence("since", "until")).alias("day"))
    status = (F.when(F.col("abs_delta") > 0, F.lit("diverged"))
              .when(F.col("diverged_before") & (F.col("day") == F.col("since")), F.lit("converged"))
              .otherwise(F.lit("within_tolerance")))
    return staged.select(
        F.timestamp_micros(F.col("day") * DAY_US).alias("checked_at"), "window_start",
        shift_seconds("window_start", window_seconds).alias("window_end"), "seller_id",
        "product_category", "state_code", F.col("streaming_value").cast("long").alias("streaming_value"),
        F.col("batch_value").cast("long").alias("batch_value"),
        F.col("abs_delta").cast("long").alias("abs_delta"), status.alias("status"))
