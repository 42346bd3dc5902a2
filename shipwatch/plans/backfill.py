"""Nightly runs that fold late events into the stored result tables of the live views."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import floor_div
from ..operators import touched, views
from ..operators.gate import gated_sql, with_gate
from ..operators.settled import keyed_late_shipments_sql
from ..schemas import GATE_TIME
from ..session import new_work_dir
from ..sources.versioned import DELETED, INSERTED_AT, SyncCounts, same_rows
from ..tables import read_event_tables
from .sinks import SINKS, SinkStore, sink_rows_sql, sink_changes_sql, sink_rows, view_at_sql

DAY = 86400 * 1_000_000


class Source(NamedTuple):
    """The event tables behind a result table, and how their rows change it."""

    topics: tuple[str, ...]
    touched: Callable[[dict], DataFrame]


SOURCES = {
    "fulfillment_sla": Source(("order_placed", "delivery_update"), touched.touched_sla),
    "seller_health": Source(("seller_activity",), touched.touched_seller_health),
    "late_shipment_alert": Source(("order_placed", "shipment_created"), touched.touched_late_shipments),
    "delivery_zone_status": Source(("delivery_update",), touched.touched_delivery_zones),
}
_RUN = "run long, inserted_rows long, updated_rows long, withdrawn_rows long"


class Backfill:
    """Result tables in one folder that follow an event log: on-time rows by day, late rows each night.

    ``log`` has the event tables with the gate's ``accepted`` and the ``run``
    that each row belongs to.  A run is the number of the UTC day that begins
    at it.  It has two steps: the live view takes in the day's on-time rows,
    then the night corrects the keys that late rows change.  All runs that are
    due are computed in one pass and stored in one write, each row stamped with
    its run; a write that is repeated replaces itself, so no row counts twice.
    """

    def __init__(self, spark: SparkSession, root: str, log: dict[str, DataFrame]):
        self.spark, self.root, self.store = spark, root.rstrip("/"), SinkStore(spark, root)
        step = F.col("run") * 2 + F.when(F.col("accepted"), 0).otherwise(1)
        self.log = {t: rows.withColumn("step", step).where(F.col("step").isNotNull()).drop("run", "accepted") for t, rows in log.items()}

    def finished(self, name: str) -> dict[int, tuple]:
        """Counts of the runs that were stored for a result table."""
        try:
            return {r.run: tuple(r)[1:] for r in self.spark.read.schema(_RUN).parquet(f"{self.root}/folded/{name}").collect()}
        except AnalysisException:
            return {}

    def changes(self, name: str) -> DataFrame:
        """Every change of a result table's keys, with its step."""
        source, sink = SOURCES[name], SINKS[name]
        rows = source.touched({t: self.log[t] for t in source.topics})
        if name == "fulfillment_sla":
            rows = touched.as_rows(sink_rows(rows.select(*sink.keys, "step", "row.*"), "step"), sink.keys)
        fields = [f for f in rows.schema["row"].dataType.fields if sink.compared is None or f.name in sink.compared]
        return touched.with_change(rows, sink.keys, same_rows("row", "old", fields))

    def catch_up(self, name: str, runs: list[int]) -> dict[int, tuple]:
        """Do the runs that are not finished; returns the counts of each night."""
        done = self.finished(name)
        since = max(done, default=runs[0] - 1)
        if since >= runs[-1]:
            return done
        due = self.changes(name).where((F.col("step") > 2 * since + 1) & (F.col("step") <= 2 * runs[-1] + 1)).persist()
        try:
            row, names = F.coalesce("row", "old"), due.schema["row"].dataType.names
            stamp = F.timestamp_micros(F.expr("step div 2") * DAY + F.col("step") % 2)
            self.store.table(name).write(due.select(
                *SINKS[name].keys, *[row[c].alias(c) for c in names], (F.col("change") == "withdrawn").alias(DELETED),
                stamp.alias(INSERTED_AT)), write_id=f"runs-after-{since}")
            nights = due.where(F.col("step") % 2 == 1).groupBy(F.expr("step div 2").alias("run")).agg(
                *[F.count_if(F.col("change") == n).alias(n) for n in SyncCounts._fields]).collect()
        finally:
            due.unpersist()
        counts = {r.run: tuple(r)[1:] for r in nights}
        new = {run: counts.get(run, (0, 0, 0)) for run in runs if run > since}
        self.spark.createDataFrame([(run, *found) for run, found in new.items()], _RUN).coalesce(1).write.mode("append").parquet(
            f"{self.root}/folded/{name}")
        return done | new


def _gated_log(spark: SparkSession, folder: str, delay_seconds: int) -> tuple[dict[str, DataFrame], dict[str, dict[int, int]], list[int]]:
    """The event tables with ``accepted`` and ``run``, late rows per table and run, and all runs.

    Runs are the midnights after the first arrival, up to the first one that
    is not before the last arrival; a row belongs to the first run that is
    not before its arrival.
    """
    tables, arrival = read_event_tables(spark, folder), F.unix_micros("produced_at")
    spans = [t.agg(F.min(arrival), F.max(arrival)).first() for t in tables.values()]
    first = min((s[0] // DAY + 1 for s in spans if s[0] is not None), default=0)
    last = max((-(-s[1] // DAY) for s in spans if s[1] is not None), default=-1)
    staged, log, late = new_work_dir(spark, "gated_log"), {}, {}
    for topic, rows in tables.items():
        run = F.greatest(-floor_div(-arrival, DAY), F.when(arrival.isNotNull(), first))
        (with_gate(rows, GATE_TIME[topic], "produced_at", delay_seconds).drop("gate_time", "watermark").withColumn("run", run)
         .write.parquet(f"{staged}/{topic}"))
        log[topic] = spark.read.parquet(f"{staged}/{topic}")
        counts = log[topic].where(~F.col("accepted") & F.col("run").isNotNull()).groupBy("run").agg(F.count(F.lit(1)).alias("rows")).collect()
        late[topic] = {r.run: r.rows for r in counts}
    return log, late, list(range(first, last + 1))


def nightly_late_backfill(spark: SparkSession, folder: str, root: str | None = None, delay_seconds: int = 300) -> DataFrame:
    """Every night's correction of the stored live results by the events that came too late for them.

    One row per run and result table with the late rows of that night and the
    keys inserted, updated and withdrawn.  After the last run each table
    equals the view over the whole log.  With ``root``, the tables of earlier
    runs there are continued.
    """
    log, late, runs = _gated_log(spark, folder, delay_seconds)
    nights = Backfill(spark, root or new_work_dir(spark, "backfill"), log)

    def catch_up(name: str) -> list[tuple]:
        done = nights.catch_up(name, runs) if runs else {}
        return [(run, name, sum(late[t].get(run, 0) for t in SOURCES[name].topics), *done.get(run, (0, 0, 0))) for run in runs]

    with ThreadPoolExecutor(len(SOURCES)) as pool:  # the tables do not depend on each other
        rows = [row for part in pool.map(catch_up, SOURCES) for row in part]
    out = spark.createDataFrame(rows, "run long, sink_name string, late_rows long, inserted_rows long, updated_rows long, withdrawn_rows long")
    return out.select(F.timestamp_micros(F.col("run") * DAY).alias("run_at"), *out.columns[1:])


# Reference SQL for DuckDB over the same tables: the changes of one run, at $run and with the run before it at $before.
def _backfill_run_sql() -> str:
    plain = {"fulfillment_sla": sink_rows_sql(views.fulfillment_sla_sql("order_placed", "delivery_update")),
             "seller_health": views.seller_health_sql("seller_activity"),
             "late_shipment_alert": keyed_late_shipments_sql(views.late_shipment_alerts_sql("order_placed", "shipment_created")),
             "delivery_zone_status": views.delivery_zone_status_sql("delivery_update")}
    parts = []
    for name, view in plain.items():
        gated = {t: f"({gated_sql(f'main.{t}', GATE_TIME[t])})" for t in SOURCES[name].topics}
        seen = {t: f"SELECT * FROM {rows} WHERE produced_at <= $run" for t, rows in gated.items()}
        before = {t: f"{rows} AND (produced_at <= $before OR accepted)" for t, rows in seen.items()}
        count = " + ".join(f"(SELECT count(*) FROM ({rows}) WHERE produced_at > $before AND NOT accepted)" for rows in seen.values())
        parts.append(f"SELECT $run AS run_at, sink_name, {count} AS late_rows, inserted_rows, updated_rows, withdrawn_rows "
                     f"FROM ({sink_changes_sql(name, view_at_sql(view, **seen), view_at_sql(view, **before))})")
    return "\nUNION ALL\n".join(parts)


BACKFILL_RUN_SQL = _backfill_run_sql()
