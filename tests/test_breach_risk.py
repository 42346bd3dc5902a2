"""Breach risks: better than a constant, blind to later rows, defined without a past."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipwatch.operators.breach_risk import breach_risk
from shipwatch.operators.reports import order_lifecycle
from shipwatch.plans.views import RISK_AS_OF, sla_breach_risk
from shipwatch.schemas import DELIVERY_UPDATE, ORDER_PLACED, SHIPMENT_CREATED
from shipwatch.tables import read_table


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _tables(spark, folder):
    return [read_table(spark, folder, t) for t in ("order_placed", "shipment_created", "delivery_update")]


def test_risks_tell_orders_apart(spark, folder):
    outcome = F.when(F.col("sla_outcome") == "within", 0.0).otherwise(1.0)
    real = order_lifecycle(*_tables(spark, folder)).select("order_id", outcome.alias("outcome"))
    rows = sla_breach_risk(spark, folder).join(real, "order_id").collect()
    mean = sum(r.outcome for r in rows) / len(rows)
    error = sum((r.breach_probability - r.outcome) ** 2 for r in rows) / len(rows)
    assert len(rows) >= 300 and all(0 <= r.breach_probability <= 1 for r in rows)
    assert error <= 0.8 * mean * (1 - mean)


def test_rows_are_the_open_orders_and_later_rows_change_nothing(spark, folder):
    past = [t.where(F.col("produced_at") <= F.lit(RISK_AS_OF)) for t in _tables(spark, folder)]
    is_open = F.col("first_delivered_at").isNull() & (F.col("sla_deadline_at") > F.lit(RISK_AS_OF))
    wanted = order_lifecycle(*past).where(is_open).select("order_id", "seller_id", "sla_deadline_at").collect()
    found = sla_breach_risk(spark, folder).collect()
    assert sorted(map(str, wanted)) == sorted(str(r) for r in breach_risk(*past, RISK_AS_OF).drop("breach_probability").collect())
    assert sorted(found) == sorted(breach_risk(*past, RISK_AS_OF).collect())


def _at(days: float) -> dt.datetime:
    return RISK_AS_OF + dt.timedelta(days=days)


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_small_logs(spark):
    """Made-up orders: the first has no past to learn from; later, half of the past orders arrived within a day."""
    def order(name, placed, due):
        return {"event_id": name, "order_id": name, "event_time": _at(placed), "produced_at": _at(placed), "sla_deadline_at": _at(due)}

    ships, scans = _frame(spark, SHIPMENT_CREATED, []), _frame(spark, DELIVERY_UPDATE, [])
    alone = _frame(spark, ORDER_PLACED, [order("a", -0.1, 2)])
    assert [r.breach_probability for r in breach_risk(alone, ships, scans, RISK_AS_OF).collect()] == [0.5]
    assert breach_risk(alone.limit(0), ships, scans, RISK_AS_OF).count() == 0
    past = [order(f"p{i}", -1.2, 0) for i in range(200)]
    done = [{"event_id": o["order_id"], "order_id": o["order_id"], "scanned_at": _at(-0.8), "produced_at": _at(-0.8), "is_final": True,
             "status": "delivered"} for o in past[:100]]
    orders = _frame(spark, ORDER_PLACED, past + [order("soon", -0.2, 0.25), order("later", -0.2, 0.5)])
    risks = {r.order_id: r.breach_probability for r in breach_risk(orders, ships, _frame(spark, DELIVERY_UPDATE, done), RISK_AS_OF).collect()}
    assert risks["later"] == pytest.approx(0.5, abs=0.01) and risks["soon"] == pytest.approx(0.5 ** 0.5, abs=0.01)
    assert set(risks) == {"soon", "later"}
