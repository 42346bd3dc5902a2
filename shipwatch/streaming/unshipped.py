"""Live alerts for orders that wait too long for a shipment.

A streaming aggregation keeps each order's first row and first shipment.
Every micro-batch hands on the orders it touched; those that are not due yet
wait in a small table of their own, which each batch writes anew.  The passing
of time alone, told by the arrivals of all events, raises their alerts, unless
a shipment came first.  A shipment that comes later clears the alert.  The
input must arrive in ``produced_at`` order, rows with equal times together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import MICROS
from ..operators.filters import is_eligible
from ..schemas import ORDER_PLACED, SHIPMENT_CREATED
from ..sources.replay import replay, replay_stream
from ..sources.versioned import VersionedTable

WAIT_SECONDS = 7200
ALERTS = "order_id string, seller_id string, placed_at timestamp, raised_at timestamp, cleared_at timestamp"
# An order with the times, in microseconds, when it was placed, alerts unless it is shipped, and was shipped.
ORDER = "order_id string, seller_id string, placed long, raised long, shipped long"


def order_progress(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """A stream of the touched orders from streams of both topics: first row, first shipment and latest arrival.

    Rows that no alert can come from are kept without an order, so that their times still count.
    """
    arrived = F.unix_micros("produced_at")
    first = F.struct(arrived.isNull().alias("no_arrival"), arrived.alias("arrived"), F.unix_micros("event_time").alias("placed"),
                     F.col("seller_id").isNull().alias("no_seller"), "seller_id")
    order_rows = orders.select(F.when(F.col("event_time").isNotNull() & is_eligible(), F.col("order_id")).alias("order_id"),
                               first.alias("first"), F.lit(None).cast("long").alias("shipped"), arrived.alias("arrived"))
    shipment_rows = shipments.select("order_id", F.lit(None).cast(order_rows.schema["first"].dataType).alias("first"),
                                     arrived.alias("shipped"), arrived.alias("arrived"))
    return order_rows.unionByName(shipment_rows).groupBy("order_id").agg(
        F.min("first").alias("first"), F.min("shipped").alias("shipped"), F.max("arrived").alias("latest"))


class UnshippedAlerts:
    """The alert table under ``root``, and the orders that are not due yet."""

    def __init__(self, spark: SparkSession, root: str, wait_seconds: int = WAIT_SECONDS):
        self.spark, self.root, self.wait = spark, root, wait_seconds

    def _state(self, name: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{batch_id}")

    def add(self, touched: DataFrame, batch_id: int) -> None:
        """Raise and clear alerts by one micro-batch; micro-batches are numbered from 0 without gaps."""
        touched = touched.persist()
        try:
            before = self._state("clock", batch_id - 1, "now long").agg(F.max("now")).first()[0]
            now = max((m for m in (before, touched.agg(F.max("latest")).first()[0]) if m is not None), default=None)
            orders = touched.where(F.col("order_id").isNotNull() & F.col("first").isNotNull()).select(
                "order_id", "first.seller_id", "first.placed",
                F.greatest(F.col("first.placed") + self.wait * MICROS, "first.arrived").alias("raised"), "shipped")
            waited = self._state("waiting", batch_id - 1, ORDER).join(touched.select("order_id"), "order_id", "left_anti")
            late = orders.unionByName(waited).where(F.col("shipped").isNull() | (F.col("shipped") > F.col("raised")))
            due = F.coalesce(F.col("raised") <= F.lit(now).cast("long"), F.lit(False))
            late.where(~due).write.mode("overwrite").parquet(f"{self.root}/waiting/{batch_id}")
            at = lambda c, name: F.timestamp_micros(c).alias(name)
            alerts = late.where(due).select("order_id", "seller_id", at("placed", "placed_at"), at("raised", "raised_at"),
                                            at("shipped", "cleared_at"), F.lit(batch_id).cast("long").alias("batch_id"))
            alert_table(self.spark, self.root).write(alerts, write_id=f"b{batch_id:012d}", stamp_micros=batch_id)
            self.spark.createDataFrame([(now,)], "now long").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/clock/{batch_id}")
        finally:
            touched.unpersist()


def alert_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/alerts", ["order_id"], "batch_id")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert ever raised, with the time it was cleared."""
    found = alert_table(spark, root).read_latest()
    if found is None:
        found = spark.createDataFrame([], ALERTS)
    return found.select(*[c.split()[0] for c in ALERTS.split(", ")])


def start_unshipped_alerts(spark: SparkSession, orders: DataFrame, shipments: DataFrame, root: str, available_now: bool = True):
    """Keep the alert table under ``root`` current; returns the running ``StreamingQuery``."""
    writer = (order_progress(orders, shipments).writeStream.outputMode("update").foreachBatch(UnshippedAlerts(spark, root).add)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def replay_unshipped_alerts(orders: DataFrame, shipments: DataFrame, root: str, chunk_seconds: int = 7 * 86400) -> DataFrame:
    """Replay stored tables through the live alerts and read the alert table; called again it goes on where it stopped."""
    spark = orders.sparkSession

    def drain() -> None:
        streams = [replay_stream(spark, f"{root}/input", n, s) for n, s in (("order_placed", ORDER_PLACED), ("shipment_created", SHIPMENT_CREATED))]
        start_unshipped_alerts(spark, *streams, root).awaitTermination()

    replay({"order_placed": orders, "shipment_created": shipments}, f"{root}/input", drain, chunk_seconds)
    return read_alerts(spark, root)
