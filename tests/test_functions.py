"""Column functions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipwatch.functions import hop, iso_seconds, normalize_timestamps, tumble, window_floor
from shipwatch.operators import filters, quality
from shipwatch.tables import RAW_ORDER_COLUMNS, read_table, scan_raw_log

UTC = dt.timezone.utc


def test_window_floor_cases(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 8, 9, 3, 47, tzinfo=UTC),),
                                (dt.datetime(2024, 1, 8, 9, 5, 0, tzinfo=UTC),),
                                (dt.datetime(2024, 1, 8, 9, 7, 0, tzinfo=UTC),), (None,)], "t timestamp")
    got = [r[0] for r in df.select(window_floor("t", 300)).collect()]
    assert [g.minute if g else None for g in got] == [0, 5, 5, None]


def test_normalize_timestamps_strict_and_lenient(spark):
    # Made-up timestamp texts for the test, one of them unreadable.
    df = spark.createDataFrame([("2024-01-08T09:00:00Z",), ("2024-01-08 09:00:00+02:00",),
                                ("2024-01-08T09:00:00",), (None,)], "t string")
    got = [r[0] for r in normalize_timestamps(df, ["t"]).select(F.unix_micros("t")).collect()]
    base = int(dt.datetime(2024, 1, 8, 9, tzinfo=UTC).timestamp()) * 1_000_000
    assert got == [base, base - 2 * 3600 * 1_000_000, base, None]
    bad = spark.createDataFrame([("12345",)], "t string")
    assert normalize_timestamps(bad, ["t"], strict=False).first()[0] is None
    with pytest.raises(Exception):
        normalize_timestamps(bad, ["t"], strict=True).collect()
    with pytest.raises(TypeError):
        normalize_timestamps(spark.createDataFrame([(1,)], "t int"), ["t"])


def test_iso_seconds_drops_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 8, 9, 0, 30, 900000, tzinfo=UTC),)], "t timestamp")
    assert df.select(iso_seconds("t")).first()[0] == "2024-01-08T09:00:30Z"


def test_tumble_and_hop(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 8, 9, 20, tzinfo=UTC),)], "t timestamp")
    assert tumble(df, "t", 3600).first()["window_start"].hour == 9
    starts = sorted((r["window_start"].hour, r["window_start"].minute) for r in hop(df, "t", 3600, 900).collect())
    assert starts == [(8, 30), (8, 45), (9, 0), (9, 15)]


def test_deadline_and_final_flag_agree_with_checks(spark, small):
    orders = read_table(spark, small, "order_placed")
    rebuilt = filters.with_sla_deadline(orders)
    assert quality.sla_deadline_check(rebuilt).where(F.col("expected_deadline").isNotNull()).count() == 0
    scans = filters.with_final_flag(read_table(spark, small, "delivery_update"))
    rules = quality.contract_violations(scans, "delivery_update")
    assert rules.where(F.col("rule") == "final_flag_mismatch").count() == 0


def test_raw_log_scan_reads_only_its_columns(spark, small):
    orders = scan_raw_log(spark, small, "order_placed")
    assert orders.columns == RAW_ORDER_COLUMNS
    plan = scan_raw_log(spark, small, "delivery_update")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_final), EqualTo(is_final,true)]" in plan
    assert "city" not in orders._jdf.queryExecution().executedPlan().toString()


def test_versioned_table_latest_retry_and_compaction(spark):
    from shipwatch.session import new_work_dir
    from shipwatch.sources.versioned import VersionedTable
    keys = ["k"]
    table = VersionedTable(spark, new_work_dir(spark, "vt"), keys, "v")
    rows = spark.createDataFrame([("a", 1, 10), ("b", 1, 20), (None, 1, 30)], "k string, v long, x long")
    assert table.write(rows, write_id="w1") == 3
    table.write(spark.createDataFrame([("a", 2, 11), ("b", 0, 99)], "k string, v long, x long"), write_id="w2")
    table.write(spark.createDataFrame([("a", 2, 12)], "k string, v long, x long"), write_id="w3")
    table.write(spark.createDataFrame([("a", 2, 12)], "k string, v long, x long"), write_id="w3")
    table.delete(spark.createDataFrame([(None, 5, None)], "k string, v long, x long"), write_id="w4")
    want = [("a", 12), ("b", 20)]
    assert sorted((r["k"], r["x"]) for r in table.read_latest().collect()) == want
    assert table.write(spark.createDataFrame([], "k string, v long, x long"), write_id="w5") == 0
    compacted = table.compact_to(new_work_dir(spark, "vt_compact"))
    assert sorted((r["k"], r["x"]) for r in compacted.read_latest().collect()) == want
