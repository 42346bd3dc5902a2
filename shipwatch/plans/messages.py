"""Topic-message jobs: ingest with quarantine, per-topic decoding, publishing, loss checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources import messages
from ..tables import read_event_tables, read_table


def ingest_event_topics(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the topic messages from the earliest offset into typed tables plus a quarantine.

    The stored messages are read in place by the file source, many files to a
    micro-batch; the result is one status per message, read back from what
    the stream wrote.
    """
    root = new_work_dir(spark, "ingest")
    source = (spark.readStream.schema(messages.MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(f"{folder.rstrip('/')}/topic_messages.parque[t]"))  # a pattern may name a file, a plain path only a folder
    messages.ingest_stream(source, f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return messages.ingested_statuses(spark, f"{root}/out")


def decode_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_topic(read_table(spark, folder, "topic_messages"), "order_placed")


def decode_shipment_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_topic(read_table(spark, folder, "topic_messages"), "shipment_created")


def decode_delivery_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_topic(read_table(spark, folder, "topic_messages"), "delivery_update")


def decode_activity_messages(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_topic(read_table(spark, folder, "topic_messages"), "seller_activity")


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed JSON messages for every row of the four event tables, written one folder per topic."""
    out_dir = new_work_dir(spark, "published")
    published = messages.publish_events(read_event_tables(spark, folder), out_dir)
    return spark.read.schema(published.schema).parquet(out_dir).select("topic", "message_key", "message_value")


def missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Order event ids in the producer's table that never arrived as a readable order message."""
    sent = read_table(spark, folder, "order_placed").select("event_id").where(F.col("event_id").isNotNull())
    received = (messages.decode_topic(read_table(spark, folder, "topic_messages"), "order_placed")
                .select("event_id").where(F.col("event_id").isNotNull()))
    return sent.distinct().join(received.distinct(), "event_id", "left_anti")
