"""Erasing customers from a few hand-worked rows, made up for the test."""

import datetime as dt

import pytest

from tests import golden
from tidewater.plans import erasure

D1, D2 = dt.date(2024, 1, 4), dt.date(2024, 1, 5)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """The made-up shop; u2's order went to an address of u1, and some versions name no customer."""
    root = str(tmp_path_factory.mktemp("stage"))
    tables = golden.tables(spark)
    later = {"addresses": [("a2", None, "b", "s1", "c1", "n2", "corporate", D2)],
             "shop_orders": [("o4", "u2", "a1", "a3", "2024-01-03T08:00:00Z", "True", "DELIVERED", None, "[]", D2),
                             ("o5", None, "a1", "a2", "2024-01-05T08:00:00Z", "True", "paid", None, "[]", D2)] * 2,
             "shipments": [("h1", None, None, "{}", None, D2), ("h9", "o1", None, "{}", None, D2)]}
    for name in erasure.ERASED_TABLES:
        rows = tables[name]
        if name in later:
            rows = rows.unionByName(spark.createDataFrame(later[name], rows.schema))
        rows.write.parquet(f"{root}/{name}.parquet")
    return root


def test_all_versions_go_and_references_are_cleared(spark, shop, tmp_path):
    requests = spark.createDataFrame([("u1",), ("u1",), ("nobody",), (None,)], "_id string")
    report = erasure.erase_customers(spark, shop, requests, str(tmp_path / "one"))
    assert {tuple(r) for r in report.collect()} == {
        ("users", D1, 1, 2, 0), ("addresses", D1, 2, 1, 0), ("addresses", D2, 1, 0, 0), ("subscriptions", D1, 2, 4, 0),
        ("shop_orders", D1, 2, 2, 0), ("shop_orders", D2, 0, 4, 6), ("shipments", D1, 2, 2, 0), ("shipments", D2, 2, 0, 0)}
    orders = spark.read.parquet(str(tmp_path / "one" / "shop_orders.parquet")).filter("_id IN ('o4', 'o5')")
    assert {(r._id, str(r.ingest_date), r._deliveryAddress, r._invoiceAddress) for r in orders.collect()} == {
        ("o4", "2024-01-04", "a3", "a3"), ("o4", "2024-01-05", None, "a3"), ("o5", "2024-01-05", None, None)}
    again = erasure.erase_customers(spark, str(tmp_path / "one"), requests, str(tmp_path / "two"))
    assert {(r.rows_removed, r.references_cleared) for r in again.collect()} == {(0, 0)}


def test_no_requests_change_nothing(spark, shop, tmp_path):
    report = erasure.erase_customers(spark, shop, spark.createDataFrame([], "_id string"), str(tmp_path)).collect()
    assert sum(r.rows_removed + r.references_cleared for r in report) == 0
    for name in erasure.ERASED_TABLES:
        before, after = (spark.read.parquet(f"{root}/{name}.parquet") for root in (shop, tmp_path))
        assert before.exceptAll(after.select(*before.columns)).isEmpty() and before.count() == after.count()
