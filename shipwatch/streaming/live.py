"""Live views maintained with Structured Streaming and ``foreachBatch``.

The views are updating tables: their joins have no time bound (a scan can
arrive days after its order, or before it) and open windows are reported
before they close.  Spark's stream-stream joins need a time bound, and the
built-in watermark does not drop the same rows as a lateness gate at the
source, so each micro-batch is processed explicitly:

1. **Gate.**  Each topic's rows are marked on time or too late against the
   greatest gate time of all earlier arrivals (kept as one small state row
   per batch), using the same distributed gate as batch jobs.
2. **Log.**  All rows are appended to the topic's raw log under the batch
   id, too-late rows marked, so nothing is lost and a retried batch simply
   replaces its own partition.
3. **Update touched keys** in versioned result tables, with the batch id as
   version.  Seller health and delivery zones are sums: a batch adds its own
   to those stored for the windows it touches, and reads no log.  The views
   that join orders recompute the touched keys from the on-time log with the
   same pure view functions as the batch jobs.  Keys that stop qualifying get
   delete markers.

So the settled result equals the batch view over on-time rows, whatever
the batch split, partitioning or restarts.  Offsets are committed by the
checkpoint only after ``foreachBatch`` returns, and every write is keyed by
batch id, so a restart neither loses nor double counts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import window_floor
from ..operators import views
from ..operators.filters import eligible_orders
from ..operators.gate import with_gate
from ..schemas import (GATE_TIME, LATE_SHIPMENT_KEY, SELLER_HEALTH_KEY, SLA_KEY, TOPIC_SCHEMAS,
                       ZONE_KEY)
from ..sources.replay import TOPIC_COL, replay, replay_stream, union_streams
from ..sources.versioned import DAY, VersionedTable, day_number, latest_rows, rows_with_keys

MICROS = 1_000_000
BATCH = "batch_id"
ALERT_KEY = ["alert_window_end", "seller_id", "state_code", "previous_state_code"]


class LiveState:
    """Folders of one live job: raw logs, gate state and view result tables."""

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = 300):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay_seconds = delay_seconds
        # topic -> (batch id, greatest gate time through that batch); the
        # state table stays the source of truth after a restart or retry.
        self._max_after: dict[str, tuple[int, int | None]] = {}

    def log_path(self, topic: str) -> str:
        return f"{self.root}/log/{topic}"

    def view(self, name: str, keys: list[str], day_of: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/views/{name}", keys, BATCH, day_of)

    def add_sums(self, name: str, keys: list[str], sums: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        """Add a batch's sums to those stored for the same keys; returns the totals and the days they lie on.

        Only the days that the batch touches are read, and only what earlier
        batches wrote, so a repeated batch is not counted twice.
        """
        days = _days_of(sums)
        values = [c for c in sums.columns if c not in keys]
        new = sums.withColumn("_new", F.lit(True))
        stored = self.view(name, keys, "window_start").read_latest(days=days, below=batch_id)
        if stored is not None:
            new = new.unionByName(stored.select(*keys, *values, F.lit(False).alias("_new")))
        totals = new.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values], F.max("_new").alias("_new"))
        return totals.where("_new").drop("_new"), days

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def prior_max(self, topic: str, batch_id: int) -> int | None:
        """Greatest gate time (micros) over all batches before ``batch_id``.

        Normally carried over from the previous batch in memory; after a
        restart or a retried batch it is rebuilt from the raw log, which
        holds every row (late ones too), so the gate state is as durable as
        the log itself.
        """
        cached = self._max_after.get(topic)
        if cached is not None and cached[0] == batch_id - 1:
            return cached[1]
        logged = self._read(self.log_path(topic))
        if logged is None:
            return None
        row = (logged.where(F.col(BATCH) < batch_id)
               .agg(F.max(F.unix_micros(GATE_TIME[topic])).alias("m")).first())
        return None if row is None else row["m"]

    def gate_and_log(self, rows: DataFrame, topic: str, batch_id: int, day_of: str | None = None) -> DataFrame:
        """Gate this batch's rows of ``topic``, append them to the raw log and advance the state.

        Returns the batch's rows as logged, with ``accepted`` and ``watermark``.
        The batch's greatest gate time is observed during the log write, so
        advancing the state costs no extra pass.  With ``day_of`` the log is
        also partitioned by the UTC day of that column (``_day``), so later
        lookups of a few windows read only their days.
        """
        time_col = GATE_TIME[topic]
        prior = self.prior_max(topic, batch_id)
        gated = with_gate(rows, time_col, "produced_at", self.delay_seconds, prior).drop("gate_time")
        obs = Observation(f"gate_{topic}_{batch_id}_{uuid.uuid4().hex[:12]}")
        gated = gated.observe(obs, F.max(F.unix_micros(time_col)).alias("newest"))
        parts = [BATCH]
        if day_of is not None:
            gated = gated.withColumn(DAY, day_number(day_of))
            parts = [DAY, BATCH]
        (gated.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(self.log_path(topic)))
        newest = obs.get.get("newest")
        best = max([m for m in (prior, newest) if m is not None], default=None)
        self._max_after[topic] = (batch_id, best)
        logged = self._read(self.log_path(topic))
        if logged is None:
            return gated.limit(0)
        return logged.where(F.col(BATCH) == batch_id)

    def on_time_log(self, topic: str, batch_id: int, days: list[int] | None = None) -> DataFrame | None:
        """All on-time rows of ``topic`` up to and including ``batch_id``, with the topic's columns.

        ``days`` restricts the read to those ``_day`` partitions of a
        day-partitioned log (partition pruning).
        """
        logged = self._read(self.log_path(topic))
        if logged is None:
            return None
        cols = [f.name for f in TOPIC_SCHEMAS[topic].fields]
        cond = (F.col(BATCH) <= batch_id) & F.col("accepted")
        if days is not None:
            cond = cond & F.col(DAY).isin(*days)
        return logged.where(cond).select(*cols)


def _days_of(keys: DataFrame, col: str = "window_start") -> list[int]:
    """Distinct UTC days of a key column; bounded by the days one micro-batch spans."""
    return [r[0] for r in keys.select(day_number(col).alias("d")).where(F.col("d").isNotNull()).distinct().collect()]


def _topic_rows(batch: DataFrame, topic: str) -> DataFrame:
    return batch.where(F.col(TOPIC_COL) == topic).select(*[f.name for f in TOPIC_SCHEMAS[topic].fields])


def _new_on_time(logged: DataFrame, topic: str) -> DataFrame:
    return logged.where(F.col("accepted")).select(*[f.name for f in TOPIC_SCHEMAS[topic].fields])


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_id).cast("long"))


def _write(table: VersionedTable, df: DataFrame, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id (a retry replaces them)."""
    table.write(_with_batch(df, batch_id), write_id=f"b{batch_id:012d}", stamp_micros=int(time.time() * MICROS))


# ---------------------------------------------------------------- per-view batch logic

def update_fulfillment_sla(state: LiveState, batch: DataFrame, batch_id: int) -> None:
    """Recompute the SLA rows of every window key touched by this batch's on-time rows."""
    new_orders = _new_on_time(state.gate_and_log(_topic_rows(batch, "order_placed"), "order_placed", batch_id,
                                                 day_of="event_time"), "order_placed")
    new_scans = _new_on_time(state.gate_and_log(_topic_rows(batch, "delivery_update"), "delivery_update",
                                                batch_id), "delivery_update")
    all_orders = state.on_time_log("order_placed", batch_id)
    scans = state.on_time_log("delivery_update", batch_id)
    if all_orders is None:
        return
    if scans is None:
        scans = new_scans.limit(0)
    key_cols = [window_floor("event_time", 300).alias("window_start"), "seller_id", "product_category",
                "state_code"]
    touched_ids = (new_orders.select("order_id")
                   .unionByName(new_scans.where(F.col("is_final") & (F.col("status") == "delivered"))
                                .select("order_id"))
                   .where(F.col("order_id").isNotNull()).distinct())
    eligible = eligible_orders(all_orders).where(F.col("event_time").isNotNull())
    touched_keys = (eligible.join(touched_ids, "order_id", "left_semi").select(*key_cols)
                    .unionByName(eligible_orders(new_orders).where(F.col("event_time").isNotNull())
                                 .select(*key_cols))).distinct().persist()
    try:
        days = _days_of(touched_keys)
        in_days = eligible_orders(state.on_time_log("order_placed", batch_id, days)).where(
            F.col("event_time").isNotNull())
        affected = rows_with_keys(in_days.withColumn("window_start", window_floor("event_time", 300)),
                                  touched_keys, SLA_KEY).drop("window_start")
        _write(state.view("fulfillment_sla", SLA_KEY), views.fulfillment_sla(affected, scans), batch_id)
    finally:
        touched_keys.unpersist()


def update_seller_health(state: LiveState, batch: DataFrame, batch_id: int) -> None:
    """Add this batch to the hourly health rows it touches, then redo the alerts of the touched seller-hours."""
    new_rows = _new_on_time(state.gate_and_log(_topic_rows(batch, "seller_activity"), "seller_activity", batch_id),
                            "seller_activity")
    touched = views.seller_activity_sums(new_rows).persist()
    try:
        totals, days = state.add_sums("seller_health", SELLER_HEALTH_KEY, touched, batch_id)
        health_table = state.view("seller_health", SELLER_HEALTH_KEY, "window_start")
        sums = ["listings_count", "score_count", "score_sum"]
        health = views.seller_health_of(totals, keep_sums=sums)
        _write(health_table, health, batch_id)
        _update_seller_alerts(state, touched, health_table, sorted({d + i for d in days for i in (-1, 0, 1)}), batch_id)
    finally:
        touched.unpersist()


def _update_seller_alerts(state: LiveState, touched: DataFrame, health_table: VersionedTable, days: list[int], batch_id: int) -> None:
    # Alerts: the current hour of a touched (seller, hour) and the hour after it can change.
    hours = touched.where(F.col("seller_id").isNotNull()).select("seller_id", "window_start")
    shifted = F.timestamp_micros(F.unix_micros("window_start") + 3600 * MICROS)
    current = hours.unionByName(hours.select("seller_id", shifted.alias("window_start"))).distinct()
    previous = current.select("seller_id",
                              F.timestamp_micros(F.unix_micros("window_start") - 3600 * MICROS).alias("window_start"))
    health = health_table.read_latest(days=days)
    if health is None:
        return
    nearby = health.join(current.unionByName(previous).distinct(), ["seller_id", "window_start"], "left_semi")
    alerts = views.seller_health_alerts(nearby, keep_previous_state=True)
    alert_ends = current.select("seller_id", F.timestamp_micros(F.unix_micros("window_start") + 3600 * MICROS)
                                .alias("alert_window_end"))
    alerts = alerts.join(alert_ends, ["seller_id", "alert_window_end"], "left_semi")
    alert_table = state.view("seller_health_alerts", ALERT_KEY, "alert_window_end")
    stored = alert_table.read_latest(days=days)
    withdrawn = None
    if stored is not None:
        in_scope = stored.join(alert_ends, ["seller_id", "alert_window_end"], "left_semi")
        withdrawn = _anti_null_safe(in_scope, alerts, ALERT_KEY)
    out = alerts.withColumn("_deleted", F.lit(False))
    if withdrawn is not None:
        out = out.unionByName(withdrawn.select(*alerts.columns).withColumn("_deleted", F.lit(True)))
    _write(alert_table, out, batch_id)


def _anti_null_safe(df: DataFrame, other: DataFrame, cols: list[str]) -> DataFrame:
    k = other.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    return df.join(k, [df[c].eqNullSafe(k[f"_k_{c}"]) for c in cols], "left_anti")


def update_late_shipments(state: LiveState, batch: DataFrame, batch_id: int) -> None:
    """Recompute the alerts of every order touched by this batch; withdraw those that stopped."""
    new_orders = _new_on_time(state.gate_and_log(_topic_rows(batch, "order_placed"), "order_placed", batch_id),
                              "order_placed")
    new_ships = _new_on_time(state.gate_and_log(_topic_rows(batch, "shipment_created"), "shipment_created",
                                                batch_id), "shipment_created")
    orders = state.on_time_log("order_placed", batch_id)
    ships = state.on_time_log("shipment_created", batch_id)
    if orders is None:
        return
    if ships is None:
        ships = new_ships.limit(0)
    ids = (new_orders.select("order_id").unionByName(new_ships.select("order_id"))
           .where(F.col("order_id").isNotNull()).distinct())
    alerts = views.late_shipment_alerts(orders.join(ids, "order_id", "left_semi"),
                                        ships.join(ids, "order_id", "left_semi"))
    unkeyed = views.late_shipment_alerts(new_orders.where(F.col("order_id").isNull()), ships.limit(0))
    current = latest_rows(alerts.unionByName(unkeyed), LATE_SHIPMENT_KEY, ["pickup_at", "shipment_id"]).select(
        *alerts.columns)
    table = state.view("late_shipment_alert", LATE_SHIPMENT_KEY)
    out = current.withColumn("_deleted", F.lit(False))
    stored = table.read_latest()
    if stored is not None:
        gone = stored.join(ids, "order_id", "left_semi").join(current.select(*LATE_SHIPMENT_KEY),
                                                              LATE_SHIPMENT_KEY, "left_anti")
        out = out.unionByName(gone.select(*alerts.columns).withColumn("_deleted", F.lit(True)))
    _write(table, out, batch_id)


def update_delivery_zones(state: LiveState, batch: DataFrame, batch_id: int) -> None:
    """Add this batch's on-time final scans to the zone rows they touch."""
    new_scans = _new_on_time(state.gate_and_log(_topic_rows(batch, "delivery_update"), "delivery_update", batch_id),
                             "delivery_update")
    totals, _ = state.add_sums("delivery_zone_status", ZONE_KEY, views.delivery_zone_sums(new_scans), batch_id)
    _write(state.view("delivery_zone_status", ZONE_KEY, "window_start"), views.delivery_zone_status_of(totals), batch_id)


# ---------------------------------------------------------------- running the views

LIVE_VIEWS = {
    # name: (topics read, batch function)
    "fulfillment_sla": (("order_placed", "delivery_update"), update_fulfillment_sla),
    "seller_health": (("seller_activity",), update_seller_health),
    "late_shipment_alert": (("order_placed", "shipment_created"), update_late_shipments),
    "delivery_zone_status": (("delivery_update",), update_delivery_zones),
}


def start_view(spark: SparkSession, name: str, source: DataFrame, root: str, delay_seconds: int = 300,
               available_now: bool = True):
    """Start one live view over a streaming DataFrame carrying its topics (``_topic`` column).

    State, logs and results live under ``root/<name>``; the checkpoint under
    ``root/<name>/checkpoint``.  Returns the running ``StreamingQuery``.
    """
    _, fn = LIVE_VIEWS[name]
    state = LiveState(spark, f"{root}/{name}", delay_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(state, batch, batch_id)
        finally:
            batch.unpersist()

    writer = (source.writeStream.queryName(f"live_{name}_{abs(hash(root)) % 10**8}")
              .foreachBatch(process).option("checkpointLocation", f"{root}/{name}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def replay_source(spark: SparkSession, staged_dir: str, topics) -> DataFrame:
    """A streaming source over staged topic tables (see :func:`sources.replay.replay`)."""
    return union_streams([replay_stream(spark, staged_dir, t, TOPIC_SCHEMAS[t]) for t in topics])


def run_views(spark: SparkSession, staged_dir: str, root: str, names=tuple(LIVE_VIEWS),
              delay_seconds: int = 300) -> None:
    """Run the given live views over a staged replay until the input is drained."""
    queries = [start_view(spark, n, replay_source(spark, staged_dir, LIVE_VIEWS[n][0]), root, delay_seconds)
               for n in names]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def replay_views(spark: SparkSession, tables: dict[str, DataFrame], root: str, names=tuple(LIVE_VIEWS),
                 delay_seconds: int = 300, chunk_seconds: int = 86400) -> None:
    """Replay stored topic tables through the live views, one arrival chunk at a time.

    The views are drained with ``availableNow`` after every chunk, so every
    chunk is one micro-batch in arrival order and every chunk boundary is a
    stop and restart from the checkpoint.  Called again with the same
    ``root``, a stopped replay goes on where it was.
    """
    staged = f"{root}/input"
    replay(tables, staged, lambda: run_views(spark, staged, root, names, delay_seconds), chunk_seconds)


VIEW_COLUMNS = {
    "fulfillment_sla": ["window_start", "window_end", "seller_id", "product_category", "state_code",
                        "orders_placed_count", "delivered_count", "within_sla_count", "breached_sla_count",
                        "sla_compliance_pct"],
    "seller_health": ["window_start", "window_end", "seller_id", "state_code", "activity_event_count",
                      "listings_created_count", "responses_sent_count", "reviews_replied_count",
                      "avg_review_score", "response_rate"],
    "seller_health_alerts": ["alert_window_end", "seller_id", "state_code", "current_score", "previous_score"],
    "late_shipment_alert": ["window_start", "window_end", "order_id", "seller_id", "state_code",
                            "product_category", "order_placed_at", "pickup_at", "shipment_id", "alert_status"],
    "delivery_zone_status": ["window_start", "window_end", "delivery_zone", "deliveries_finalized_count",
                             "delivered_count", "failed_attempt_count", "returned_count", "delivery_success_pct"],
}
VIEW_KEYS = {"fulfillment_sla": SLA_KEY, "seller_health": SELLER_HEALTH_KEY, "seller_health_alerts": ALERT_KEY,
             "late_shipment_alert": LATE_SHIPMENT_KEY, "delivery_zone_status": ZONE_KEY}
_OWNER = {"seller_health_alerts": "seller_health"}


def read_view(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Current content of a live view's result table (latest row per key, withdrawn keys dropped)."""
    owner = _OWNER.get(name, name)
    table = VersionedTable(spark, f"{root}/{owner}/views/{name}", VIEW_KEYS[name], BATCH)
    latest = table.read_latest()
    return None if latest is None else latest.select(*VIEW_COLUMNS[name])


class LateLimits:
    """The same live views under several lateness limits, each with its own state, and the one that readers use."""

    def __init__(self, spark: SparkSession, root: str, names: list[str]):
        self.spark, self.root, self.names = spark, root.rstrip("/"), names

    def limit_root(self, delay_seconds: int) -> str:
        return f"{self.root}/limit-{delay_seconds}"

    def switch(self, tables: dict[str, DataFrame], delay_seconds: int, chunk_seconds: int = 7 * 86400) -> None:
        """Replay the log under this limit, from its start if the limit is new, then turn readers to the result."""
        replay_views(self.spark, tables, self.limit_root(delay_seconds), self.names, delay_seconds, chunk_seconds)
        now = int(time.time() * MICROS)
        self.spark.createDataFrame([(now, delay_seconds)], "since long, delay_seconds int").write.mode("append").parquet(
            f"{self.root}/current")

    def current(self) -> int:
        """The limit, in seconds, that readers use now."""
        return self.spark.read.parquet(f"{self.root}/current").agg(F.max_by("delay_seconds", "since")).first()[0]

    def read(self, name: str) -> DataFrame | None:
        """A view's content under the current limit."""
        return read_view(self.spark, self.limit_root(self.current()), name)
