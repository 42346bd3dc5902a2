"""Streaming deduplication against a row-by-row version, for several batch splits and across a stop."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest

from shipwatch.plans import streams
from shipwatch.schemas import GATE_TIME, SELLER_ACTIVITY, TOPIC_SCHEMAS
from shipwatch.session import new_work_dir
from shipwatch.sources.replay import replay, replay_stream
from shipwatch.streaming.dedup import DedupTable, replay_dedup, start_dedup

from .oracle import normalize, spark_rows

LIMIT = dt.timedelta(minutes=5)


def kept_copies(rows) -> dict:
    """event_id -> [first arrival, copies, kept rows] of (event_id, produced_at, gate time) rows, in arrival order."""
    arrivals, out, until, newest = collections.defaultdict(list), {}, {}, None
    for event, produced, gate in rows:
        arrivals[produced].append((event, gate))
    for produced in sorted(arrivals):
        accepted = [(e, g) for e, g in arrivals[produced] if g is not None and (newest is None or g >= newest - LIMIT)]
        greatest = {}
        for event, gate in accepted:
            greatest[event] = max(gate, greatest.get(event, gate))
            out.setdefault(event, [produced, 0, 0])[1] += 1
        for event, gate in greatest.items():
            if event not in until or (newest is not None and newest - LIMIT >= until[event]):
                until[event] = gate + LIMIT
                out[event][2] += 1
        newest = max([g for _, g in arrivals[produced] if g is not None] + [newest] * (newest is not None), default=None)
    return out


@pytest.mark.parametrize("name, days", [("small", 7), ("odd", 3)])
def test_stream_keeps_what_a_row_by_row_version_keeps(spark, request, name, days):
    folder, want = request.getfixturevalue(name), []
    for topic in TOPIC_SCHEMAS:
        path = os.path.join(folder, f"{topic}.parquet")
        rows = duckdb.connect().execute(f"SELECT event_id, epoch_us(produced_at), epoch_us({GATE_TIME[topic]}) FROM '{path}'").fetchall()
        at = lambda us: None if us is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
        want += [(topic, e, first, n, kept, kept == 1) for e, (first, n, kept) in kept_copies([(e, at(p), at(g)) for e, p, g in rows]).items()]
    got = streams.stream_dedup_events(spark, folder, chunk_seconds=days * 86400)
    assert spark_rows(got) == normalize(want)


def activity(spark, rows):
    """Seller activity made up for the test: (event id, minute of arrival, minute of the event)."""
    at = lambda minute: dt.datetime(2024, 2, 5, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return spark.createDataFrame([(e, "seller_activity", "1.0", at(p), at(t), False, None, f"a{i}", "s", "review_replied", 3.0, "c", "SP")
                                  for i, (e, p, t) in enumerate(rows)], SELLER_ACTIVITY)


ROWS = [("x", 0, 0), ("y", 1, 1), ("x", 4, 4), ("x", 9, 9), ("z", 12, 12), ("x", 13, 8), ("x", 13, 13), ("z", 12, 11), ("z", 30, 30),
        ("x", 31, 29), ("y", 32, 1)]


@pytest.mark.parametrize("minutes", [5, 60])
def test_an_id_is_new_again_once_the_watermark_has_passed_it(spark, minutes):
    table = replay_dedup({"seller_activity": activity(spark, ROWS)}, new_work_dir(spark, "dedup"), chunk_seconds=60 * minutes)["seller_activity"]
    got = sorted((r["event_id"], r["produced_at"].minute) for r in table.read().collect())
    assert got == [("x", 0), ("x", 13), ("x", 31), ("y", 1), ("z", 12)]


def test_a_stopped_stream_goes_on_without_loss_or_repeats(spark):
    root, rows = new_work_dir(spark, "dedup"), activity(spark, ROWS)
    table, drains = DedupTable(spark, f"{root}/dedup", "seller_activity"), []

    def fail_once(batch, batch_id):
        table.add(batch, batch_id)
        raise InterruptedError("stopped by the test after writing, before the stream took note")

    def drain():
        drains.append(1)
        source = replay_stream(spark, f"{root}/input", "seller_activity", SELLER_ACTIVITY)
        if len(drains) == 3:
            source.writeStream.foreachBatch(fail_once).option("checkpointLocation", f"{table.root}/checkpoint").trigger(
                availableNow=True).start().awaitTermination()
        start_dedup(source, table).awaitTermination()

    with pytest.raises(Exception, match="stopped by the test"):
        replay({"seller_activity": rows}, f"{root}/input", drain, 600)
    replay_dedup({"seller_activity": rows}, root, chunk_seconds=600)
    assert table.read().count() == 5
