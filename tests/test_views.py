"""The five views and the batch recompute against DuckDB reference SQL."""

from __future__ import annotations

import pytest

from shipwatch.operators import recompute, views
from shipwatch.tables import read_event_tables

from .oracle import assert_same


@pytest.fixture(scope="module", params=["small", "medium"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fulfillment_sla(spark, folder):
    t = read_event_tables(spark, folder)
    assert_same(views.fulfillment_sla(t["order_placed"], t["delivery_update"]), folder,
                views.FULFILLMENT_SLA_SQL)


def test_seller_health(spark, folder):
    t = read_event_tables(spark, folder)
    assert_same(views.seller_health(t["seller_activity"]), folder, views.SELLER_HEALTH_SQL)


def test_seller_health_alerts(spark, folder):
    t = read_event_tables(spark, folder)
    assert_same(views.seller_health_alerts(views.seller_health(t["seller_activity"])), folder,
                views.SELLER_HEALTH_ALERTS_SQL)


def test_late_shipment_alerts(spark, folder):
    t = read_event_tables(spark, folder)
    assert_same(views.late_shipment_alerts(t["order_placed"], t["shipment_created"]), folder,
                views.LATE_SHIPMENT_ALERTS_SQL)


def test_delivery_zone_status(spark, folder):
    t = read_event_tables(spark, folder)
    assert_same(views.delivery_zone_status(t["delivery_update"]), folder, views.DELIVERY_ZONE_STATUS_SQL)


def test_recompute_sla(spark, folder):
    t = read_event_tables(spark, folder)
    assert_same(recompute.recompute_sla(t["order_placed"], t["delivery_update"]), folder,
                recompute.RECOMPUTE_SLA_SQL)
