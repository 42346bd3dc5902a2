"""Replaying stored event tables as arrival-ordered streams.

A topic's rows arrive in ``produced_at`` order.  A replay cuts the stored
tables into consecutive ``produced_at`` chunks (rows with equal
``produced_at`` always share a chunk; rows without one arrive last, in a
chunk of their own).  :func:`replay` writes one chunk of every table into the
stream's input folders, in parallel and with as many files as the data needs,
and has the streaming queries drained (``availableNow``) before it stages the
next chunk, so arrival order never depends on file modification times.  It
notes every staged chunk, so a stopped replay goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import floor_div

MICROS = 1_000_000
TOPIC_COL = "_topic"
_NO_ARRIVAL = 2 ** 62


def arrival_chunk(chunk_seconds: int):
    """Chunk index of a row: ``floor(produced_at / chunk)``; null arrivals last."""
    return F.coalesce(floor_div(F.unix_micros("produced_at"), chunk_seconds * MICROS),
                      F.lit(_NO_ARRIVAL)).cast("long")


def chunk_ids(chunked: dict[str, DataFrame]) -> list[int]:
    """Sorted chunk indexes present in any table (one per chunk of arrival time, bounded by the span)."""
    present = None
    for df in chunked.values():
        ids = df.select("_chunk").distinct()
        present = ids if present is None else present.union(ids)
    return sorted(r[0] for r in present.distinct().collect())


def with_chunks(tables: dict[str, DataFrame], chunk_seconds: int) -> dict[str, DataFrame]:
    """The tables with their arrival chunk index (``_chunk``), cached for repeated chunk reads."""
    return {name: df.withColumn("_chunk", arrival_chunk(chunk_seconds)).persist() for name, df in tables.items()}


def stage_chunk(chunked: dict[str, DataFrame], out_dir: str, chunk: int) -> None:
    """Write one arrival chunk of every table to its own folder ``out_dir/<name>/chunk-<chunk>``.

    A chunk that a stopped run left unfinished is written anew: no stream has read it yet.
    """
    for name, df in chunked.items():
        df.where(F.col("_chunk") == chunk).drop("_chunk").write.mode("overwrite").parquet(f"{out_dir}/{name}/chunk-{chunk}")


def stage_empty(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Create each input folder with the table's schema so a stream can start before any chunk."""
    for name, df in tables.items():
        df.limit(0).write.mode("ignore").parquet(f"{out_dir}/{name}/none")


def staged_chunks(spark: SparkSession, out_dir: str) -> list[int]:
    """The chunks that were staged completely, in order."""
    try:
        return sorted(r["chunk"] for r in spark.read.parquet(f"{out_dir}/staged").collect())
    except AnalysisException:
        return []


def replay(tables: dict[str, DataFrame], out_dir: str, drain: Callable[[], None], chunk_seconds: int = 86400) -> None:
    """Stage the tables chunk by chunk and call ``drain`` after each, to run the streams to the end of their input.

    Called again with the same folder and tables, it drains the last staged
    chunk and goes on with those that are missing.
    """
    chunked = with_chunks(tables, chunk_seconds)
    try:
        spark = next(iter(tables.values())).sparkSession
        stage_empty(tables, out_dir)
        done = staged_chunks(spark, out_dir)
        if done:
            drain()
        for chunk in sorted(set(chunk_ids(chunked)) - set(done)):
            stage_chunk(chunked, out_dir, chunk)
            spark.createDataFrame([(chunk,)], "chunk long").write.mode("append").parquet(f"{out_dir}/staged")
            drain()
    finally:
        for df in chunked.values():
            df.unpersist()


def replay_stream(spark: SparkSession, staged_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A streaming DataFrame over one staged table, tagged with its topic."""
    return spark.readStream.schema(schema).parquet(f"{staged_dir}/{name}/*").withColumn(TOPIC_COL, F.lit(name))


def union_streams(streams: list[DataFrame]) -> DataFrame:
    """One stream carrying several topics; missing columns are null, ``_topic`` tells them apart."""
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out
