"""Jobs that write and read back their result also run on tables without rows."""

from __future__ import annotations

import os

import pytest

from shipwatch.plans import messages, quality, reconciliation, sinks, views
from shipwatch.schemas import EVENT_TABLES

JOBS = [views.batch_recompute_sla, sinks.merge_sla_sink, sinks.sync_sla_to_sink, sinks.sync_new_windows,
        reconciliation.chained_reconciliation, reconciliation.append_reconciliation_audit,
        messages.ingest_event_topics, messages.publish_events, quality.watermark_gate]


@pytest.fixture(scope="module")
def no_rows(spark, small, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("no-rows"))
    for name in (*EVENT_TABLES, "topic_messages", "sla_sink_log", "audit_history"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_an_empty_result(spark, no_rows, small, job):
    found = job(spark, no_rows)
    assert found.collect() == []
    assert found.columns == job(spark, small).columns


def test_sync_of_empty_views_counts_no_rows(spark, no_rows):
    assert {r["rows_latest"] for r in sinks.sync_view_sinks(spark, no_rows).collect()} == {0}
