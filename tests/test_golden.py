"""The hand-worked shop of tests.golden through every model and report."""

import datetime as dt

import pytest

from tests import golden
from tidewater.models import dimensions, facts, marts, ods
from tidewater.reports import analyst

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact_order_amounts_and_revenue(t):
    f = facts.fact_order(t["shop_orders"])
    assert rows(f, "order_id", "order_date", "net_revenue", "shipping_fee") == [
        ("o1", D(2024, 1, 1), 95.0, 5.0), ("o2", D(2024, 1, 2), 200.0, 0.0),
        ("o3", D(2024, 1, 2), 0.0, 5.0), ("o4", D(2024, 1, 3), None, 5.0)]


def test_dim_subscription_status_and_end(t):
    d = dimensions.dim_subscription(t["subscriptions"])
    assert rows(d, "subscription_id", "status", "start_date", "end_date") == [
        ("s1", "active", D(2024, 1, 1), None), ("s2", "skipped", D(2024, 1, 2), None),
        ("s3", "inactive", D(2024, 1, 2), D(2024, 1, 4)), ("s4", "inactive", D(2024, 1, 4), D(2024, 1, 4)),
        ("s5", "active", D(2024, 1, 3), None), ("s6", "unknown", D(2024, 1, 5), None)]


def test_shipments(t):
    f = facts.fact_shipment(t["shipments"])
    assert rows(f, "shipment_id", "latest_status", "delivered_at", "carrier") == [
        ("h1", "delivered", dt.datetime(2024, 1, 3, 14, 5), "swiftpost"),
        ("h2", "in_transit", None, "parcelrun"), ("h3", "processing", None, "parcelrun"),
        ("h4", "processing", None, None)]
    o = ods.ods_shipments(t["shipments"]).filter("shipment_id = 'h1'").first()
    assert o["collect_datetime"] == dt.datetime(2024, 1, 2, 9, 30)


def test_dim_customer(t):
    args = [t[n] for n in ("users", "shop_orders", "subscriptions", "addresses", "cities",
                           "states", "countries", "neighborhoods")]
    for build in (dimensions.dim_customer, dimensions.dim_customer_current):
        d = build(*args)
        assert rows(d, "customer_id", "city_name", "first_order_date", "last_order_date",
                    "total_orders", "is_active_subscriber") == [
            ("u1", "Buca", D(2024, 1, 1), D(2024, 1, 2), 2, True),
            ("u2", "Konak", D(2024, 1, 2), D(2024, 1, 3), 2, False),
            ("u3", None, None, None, 0, True)]


def test_revenue_daily_and_recent(t):
    daily = marts.mart_revenue_daily(facts.fact_order(t["shop_orders"]))
    expected = [(D(2024, 1, 1), 95.0, 0), (D(2024, 1, 2), 200.0, 1), (D(2024, 1, 3), 0.0, 0)]
    assert rows(daily, "date", "daily_net_revenue_try", "delivered_orders_count") == expected
    recent = analyst.recent_revenue(daily, golden.AS_OF)
    assert [tuple(r) for r in recent.collect()] == list(reversed(expected))


@pytest.mark.parametrize("true_cancellations", [False, True])
def test_subscriptions_daily(t, true_cancellations):
    d = dimensions.dim_subscription(t["subscriptions"])
    daily = marts.mart_subscriptions_daily(d, golden.AS_OF, count_cancellations=true_cancellations)
    assert [tuple(r) for r in daily.orderBy("date").collect()] == [
        (D(2024, 1, 1), 1, 1, 0), (D(2024, 1, 2), 3, 2, 0), (D(2024, 1, 3), 4, 1, 0),
        (D(2024, 1, 4), 3, 0, 1 if true_cancellations else 0), (D(2024, 1, 5), 4, 1, 0)]


def test_acquisition_and_kpis(t):
    d = dimensions.dim_subscription(t["subscriptions"])
    daily = marts.mart_subscriptions_daily(d, golden.AS_OF)
    spend = ods.ods_marketing_spend(t["marketing_spend"])
    acq = marts.mart_acquisition_efficiency(spend, daily)
    assert rows(acq, "date", "daily_marketing_spend_try", "daily_new_subscribers", "daily_cac_try") == [
        (D(2024, 1, 2), 3000.0, 2, 1500.0), (D(2024, 1, 4), 4500.0, 0, None)]
    kpi = marts.mart_kpis_latest(d, daily, acq, golden.AS_OF).collect()
    assert [tuple(r) for r in kpi] == [(D(2024, 1, 5), 2, 600, 0.0, 3750.0, 12.5)]


def test_kpis_without_days_has_no_row(t):
    d = dimensions.dim_subscription(t["subscriptions"]).limit(0)
    daily = marts.mart_subscriptions_daily(d, golden.AS_OF)
    acq = marts.mart_acquisition_efficiency(ods.ods_marketing_spend(t["marketing_spend"]), daily)
    assert marts.mart_kpis_latest(d, daily, acq, golden.AS_OF).count() == 0


def test_active_subscribers_by_city(t):
    d = dimensions.dim_subscription(t["subscriptions"])
    c = dimensions.dim_customer_current(*[t[n] for n in (
        "users", "shop_orders", "subscriptions", "addresses", "cities", "states", "countries",
        "neighborhoods")])
    got = analyst.active_subscribers_by_city(d, c, golden.AS_OF)
    assert [tuple(r) for r in got.collect()] == [("Buca", 1), (None, 1)]


def test_marketing_kpis(t):
    d = dimensions.dim_subscription(t["subscriptions"])
    got = analyst.marketing_kpis(ods.ods_marketing_spend(t["marketing_spend"]), d, golden.AS_OF)
    assert [tuple(r) for r in got.collect()] == [
        (D(2024, 1, 4), "search", 3000.0, 1, 3000.0, 10.0),
        (D(2024, 1, 4), "social", 1500.0, 1, 1500.0, 5.0),
        (D(2024, 1, 2), "search", 1800.0, 2, 900.0, 3.0),
        (D(2024, 1, 2), "social", 1200.0, 2, 600.0, 2.0)]
