"""Streaming deduplication by event id within the lateness limit.

A row is kept unless its event id is remembered.  Keeping a row remembers the
id until the watermark has passed the row's gate time by the lateness limit;
after that the id counts as new.  The watermark is the lateness gate's own,
which moves with every arrival, where Spark's ``dropDuplicatesWithinWatermark``
moves its watermark only between micro-batches, so that its result depends on
how the input is split.

What is remembered is small: the ids of about two lateness limits of event
time.  Every micro-batch writes it anew beside the kept rows, together with
the gate's position, and reads only what the batch before it wrote, so the
work for a batch does not grow with the stream.  A repeated batch replaces its
own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefn import MICROS
from ..operators.gate import with_gate
from ..schemas import GATE_TIME, TOPIC_SCHEMAS
from ..sources.replay import replay, replay_stream

BATCH = "batch_id"


def first_uses(rows: DataFrame, remembered: DataFrame, time_col: str, delay_seconds: int) -> DataFrame:
    """The gated rows that are kept, with ``until``: the watermark (micros) from which their id counts as new.

    ``rows`` has the gate's ``watermark``; ``remembered`` has event_id and
    ``until`` from earlier input.  Of rows with one id and one watermark only
    the earliest can be kept, so these are combined before the shuffle, and at
    most one row per id and watermark is looked at in order of arrival.  Rows
    that arrive at once count as the one with the greatest gate time.
    """
    columns = [c for c in rows.columns if c != "watermark"]
    arrival = F.coalesce(F.unix_micros("produced_at"), F.lit(2**62))
    gate = F.unix_micros(time_col)
    first = rows.groupBy("event_id", F.unix_micros("watermark").alias("at")).agg(F.min(F.struct(
        arrival.alias("arrival"), (-gate).alias("gate"), F.struct(*columns).alias("row"))).alias("first"))
    events = first.select("event_id", F.struct("at", (F.lit(delay_seconds * MICROS) - F.col("first.gate")).alias("until"),
                                               F.col("first.row").alias("row")).alias("event"), F.lit(None).cast("long").alias("until"))
    known = remembered.select("event_id", F.lit(None).cast(events.schema["event"].dataType).alias("event"), "until")
    grouped = events.unionByName(known).groupBy("event_id").agg(
        F.array_sort(F.collect_list("event")).alias("events"), F.max("until").alias("until"))
    state = F.struct(F.col("until").alias("until"), F.slice("events", 1, 0).alias("kept"))
    is_new = lambda state, e: state["until"].isNull() | F.coalesce(e["at"] >= state["until"], F.lit(False))
    kept = F.aggregate("events", state, lambda s, e: F.when(is_new(s, e), F.struct(
        e["until"].alias("until"), F.concat(s["kept"], F.array(e)).alias("kept"))).otherwise(s))
    return (grouped.select(F.explode(kept["kept"]).alias("event")).select("event.until", "event.row.*")
            .select(*columns, "until"))


class DedupTable:
    """One topic's deduplicated table under ``root``, with what its stream remembers."""

    def __init__(self, spark: SparkSession, root: str, topic: str, delay_seconds: int = 300):
        self.spark, self.root, self.topic = spark, f"{root.rstrip('/')}/{topic}", topic
        self.delay_seconds = delay_seconds

    def _state(self, name: str, batch_id: int, schema: str) -> DataFrame:
        if batch_id < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{batch_id}")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Keep the new events of one micro-batch; micro-batches are numbered from 0 without gaps."""
        time_col = GATE_TIME[self.topic]
        before = self._state("gate", batch_id - 1, "newest long").agg(F.max("newest")).first()[0]
        batch = batch.select(*TOPIC_SCHEMAS[self.topic].fieldNames()).persist()
        try:
            newest = batch.agg(F.max(F.unix_micros(time_col))).first()[0]
            newest = max((m for m in (before, newest) if m is not None), default=None)
            gated = with_gate(batch, time_col, "produced_at", self.delay_seconds, before).where("accepted")
            remembered = self._state("remembered", batch_id - 1, "event_id string, until long")
            kept = first_uses(gated.select(*batch.columns, "watermark"), remembered, time_col, self.delay_seconds)
            (kept.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH).parquet(f"{self.root}/rows"))
            # No later row has a watermark below this one, so ids due by then can be forgotten.
            watermark = F.lit(newest).cast("long") - self.delay_seconds * MICROS
            uses = remembered.unionByName(self.stored().where(F.col(BATCH) == batch_id).select("event_id", "until"))
            (uses.groupBy("event_id").agg(F.max("until").alias("until")).where(F.col("until") > watermark)
             .write.mode("overwrite").parquet(f"{self.root}/remembered/{batch_id}"))
            self.spark.createDataFrame([(newest,)], "newest long").write.mode("overwrite").parquet(f"{self.root}/gate/{batch_id}")
        finally:
            batch.unpersist()

    def stored(self) -> DataFrame:
        """All kept rows with their batch and until; empty before the first one."""
        try:
            return self.spark.read.parquet(f"{self.root}/rows")
        except AnalysisException:
            empty = self.spark.createDataFrame([], TOPIC_SCHEMAS[self.topic])
            return empty.withColumns({"until": F.lit(None).cast("long"), BATCH: F.lit(0)})

    def read(self) -> DataFrame:
        """The deduplicated table."""
        return self.stored().select(*TOPIC_SCHEMAS[self.topic].fieldNames())


def start_dedup(source: DataFrame, table: DedupTable, available_now: bool = True):
    """Deduplicate a stream of one topic's rows into ``table``; returns the running ``StreamingQuery``."""
    writer = source.writeStream.foreachBatch(table.add).option("checkpointLocation", f"{table.root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def replay_dedup(tables: dict[str, DataFrame], root: str, delay_seconds: int = 300,
                 chunk_seconds: int = 7 * 86400) -> dict[str, DedupTable]:
    """Replay stored topic tables as streams and deduplicate each; called again it goes on where it stopped."""
    spark = next(iter(tables.values())).sparkSession
    out = {topic: DedupTable(spark, f"{root}/dedup", topic, delay_seconds) for topic in tables}

    def drain() -> None:
        queries = [start_dedup(replay_stream(spark, f"{root}/input", topic, TOPIC_SCHEMAS[topic]), table) for topic, table in out.items()]
        for query in queries:
            query.awaitTermination()

    replay(tables, f"{root}/input", drain, chunk_seconds)
    return out
