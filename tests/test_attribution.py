"""Orders divided by subscription and subscriptions credited to channels, from rows made up for the test."""

import datetime as dt

import pytest

from tests import golden
from tidewater.models import dimensions, order_shares
from tidewater.reports import attribution

D = dt.date
LOAD, LATER = D(2024, 1, 4), D(2024, 1, 6)
ITEMS = "_id string, _order string, _subscription string, _product string, quantity bigint, grossAmount double, ingest_date date"
CLICKS = "_id string, _user string, channel string, clickedAt string, ingest_date date"


@pytest.fixture(scope="module")
def shop(spark):
    t = golden.tables(spark)
    t["order_items"] = spark.createDataFrame([
        ("i1", "o1", "s1", "p", 1, 90.0, LOAD), ("i1", "o1", "s1", "p", 1, 30.0, LATER), ("i1", "o1", "s1", "p", 1, 30.0, LATER),
        ("i2", "o1", "s2", "p", 1, 10.0, LOAD), ("i3", "o1", None, "p", 1, float("nan"), LOAD),
        ("i4", "o2", "s1", "p", 1, None, LOAD), ("i5", "o2", "s2", "p", 1, float("inf"), LOAD),
        ("i6", "unknown", "s1", "p", 1, 5.0, LOAD), ("i7", None, "s1", "p", 1, 5.0, LOAD)], ITEMS)
    t["ad_clicks"] = spark.createDataFrame([
        ("k1", None, "social ", "2023-12-02T10:00:00Z", LOAD), ("k1", "u1", "social ", "2023-12-02T10:00:00Z", LATER),
        ("k2", "u2", "search", "2024-01-02T23:00:00Z", LOAD), ("k3", "u2", "social", "2024-01-03T01:00:00+02:00", LOAD),
        ("k4", "u3", None, "2024-01-03T12:00:00Z", LOAD), ("k5", "u3", "search", "2024-01-02T12:00:00Z", LOAD),
        ("k6", "u1", "search", "not a time", LOAD)], CLICKS)
    return t


def test_orders_divide_by_amount_or_equally(shop):
    rows = order_shares.fact_order_by_subscription(shop["shop_orders"], shop["order_items"]).collect()
    assert {(r.order_id, r.subscription_id): (r.items_total, r.net_revenue) for r in rows} == {
        ("o1", "s1"): (75.0, 71.25), ("o1", "s2"): (25.0, 23.75), ("o1", None): (0.0, 0.0),
        ("o2", "s1"): (100.0, 100.0), ("o2", "s2"): (100.0, 100.0), ("o3", None): (50.0, 0.0), ("o4", None): (80.0, None)}
    assert len(rows) == 7


def _credited(shop):
    clicks = attribution.readable_clicks(shop["ad_clicks"])
    return clicks, attribution.attributed_subscriptions(dimensions.dim_subscription(shop["subscriptions"]), clicks)


def test_last_click_within_thirty_days_is_credited(shop):
    _, credited = _credited(shop)
    # s1 starts 30 days after the click and s2 31; the clicks of u2 fall on one instant; the last one of u3 names no channel.
    assert {r.subscription_id: r.channel for r in credited.collect()} == {
        "s1": "social", "s2": None, "s3": "social", "s4": "social", "s5": None, "s6": None}


def test_months_and_payback(spark, shop):
    clicks, credited = _credited(shop)
    sheet = spark.createDataFrame([("social", "50", None, LOAD), ("social", "40", None, LATER), ("social ", "20", "7", LATER),
                                   ("social ", "20", "7", LATER), ("search", "9", "0", LATER)],
                                  "Channel string, _2024_01_02 string, _2024_02_01 string, ingest_date date")
    months = attribution.channel_acquisition_monthly(credited, clicks, attribution.channel_spend_daily(sheet))
    jan, feb, dec = D(2024, 1, 1), D(2024, 2, 1), D(2023, 12, 1)
    assert {tuple(r) for r in months.collect()} == {
        (dec, "social", 1, 0, None, None), (jan, "social", 1, 3, 60.0, 20.0), (jan, "search", 2, 0, 9.0, None),
        (jan, None, 1, 3, None, None), (feb, "social", 0, 0, 7.0, None), (feb, "search", 0, 0, 0.0, None)}
    parts = order_shares.fact_order_by_subscription(shop["shop_orders"], shop["order_items"])
    payback = attribution.channel_payback(months, credited, parts, "2024-01-31").collect()
    assert {tuple(r) for r in payback} == {(jan, "social", 3, 60.0, 171.25, 171.25 / 60, 0), (jan, "search", 0, 9.0, 0.0, 0.0, None)}
