"""Reports over the versions of subscriptions, on hand-worked rows made up for the tests."""

import datetime as dt

import pytest

from tidewater.reports import baskets, history, renewals
from tidewater.sources.sinks import clustered_write, file_layout

D = dt.date


def subscriptions(spark, rows):
    """Rows of (id, user, active, skipped, start, next order, products, load day), all twice."""
    df = spark.createDataFrame(rows * 2, "_id string, _user string, isActive boolean, isSkip boolean, startDate string, "
                                         "nextOrderDate string, products string, ingest_date date")
    return df.selectExpr("*", "startDate AS createdAt", "CAST(1 AS BIGINT) AS totalQuantity")


def listing(**units):
    return "[" + ", ".join(f"{{'_product': ObjectId('{p}'), 'quantity': {n}}}" for p, n in units.items()) + "]"


@pytest.fixture(scope="module")
def versions(spark):
    return subscriptions(spark, [
        ("s1", "u1", True, False, "2024-01-01T08:00:00Z", "2024-01-20", listing(p=2, q=1), D(2024, 1, 1)),
        ("s1", "u1", False, False, "2024-01-01T08:00:00Z", None, None, D(2024, 1, 4)),
        ("s1", "u1", True, None, "2024-01-01T08:00:00Z", "2024-03-05T23:30:00-03:00", listing(q=3, r=0), D(2024, 3, 2)),
        ("s2", "u1", True, False, "2024-01-03", "2024-02-02", listing(p=1), D(2024, 1, 3)),
        ("s2", "u1", True, True, "2024-01-03", "2024-03-02", listing(p=1), D(2024, 2, 10)),
        ("s3", None, True, False, None, "2024-01-09", "[{'quantity': 4}, broken", D(2024, 1, 3)),
        ("s4", "u2", True, False, "2024-03-09", "2024-03-01", listing(q=1, p=1), D(2024, 2, 1))])


def test_each_day_shows_what_was_known_then(spark, versions):
    sheet = spark.createDataFrame([("a", "100", None, None, D(2024, 1, 2)), ("a", "150", "50", None, D(2024, 1, 4)),
                                   ("b", None, None, "1,000", D(2024, 2, 3))],
                                  "Channel string, _2024_01_01 string, _2024_01_03 string, _2024_02_02 string, ingest_date date")
    rows = {str(r[0]): tuple(r[1:]) for r in history.kpi_history_daily(versions, sheet, "2024-02-03").collect()}
    assert len(rows) == 34
    assert rows["2024-01-01"] == (1, 300, 0.0, None, None)
    assert rows["2024-01-02"] == (1, 300, 0.0, 100.0, 100 / 300)
    assert rows["2024-01-03"] == (3, 900, 0.0, 100.0, 100 / 300)  # spend for that day is not reported yet
    assert rows["2024-01-04"] == (2, 600, 50.0, 100.0, 100 / 300)
    assert rows["2024-01-31"] == (2, 600, 0.0, 100.0, 100 / 300)
    assert rows["2024-02-01"] == (3, 900, 0.0, 50.0, 50 / 300)  # the first of January is out of range
    assert rows["2024-02-03"] == (3, 900, 0.0, None, None)


def test_revenue_movements(versions):
    rows = [tuple(r) for r in history.recurring_revenue_movements_monthly(versions, "2024-04-30").sort("month").collect()]
    assert rows == [(D(2024, 1, 1), 0, 300, 0, 0, 0, 0, 300), (D(2024, 2, 1), 300, 300, 0, 0, 0, -300, 300),
                    (D(2024, 3, 1), 300, 0, 300, 0, 0, 0, 600), (D(2024, 4, 1), 600, 0, 0, 0, 0, 0, 600)]


def test_product_mix(versions):
    rows = sorted(tuple(r) for r in history.subscription_product_mix_monthly(versions, "2024-04-30").collect())
    march = [("p", 1, 1, 0.2), ("q", 2, 4, 0.8), ("r", 1, 0, 0.0)]
    assert rows == [(D(2024, 1, 1), "p", 1, 1, 1.0), (D(2024, 2, 1), "p", 1, 1, 0.5), (D(2024, 2, 1), "q", 1, 1, 0.5),
                    *[(D(2024, month, 1), *row) for month in (3, 4) for row in march]]


def test_product_pairs(versions):
    rows = sorted(tuple(r) for r in baskets.subscribed_product_pairs(versions).collect())
    assert rows == [("p", "q", 1, 0.5, 1.0), ("q", "r", 1, 0.5, 1.0)]


def test_overdue_renewals(spark, versions):
    orders = spark.createDataFrame(
        [("o1", "2024-02-02T10:00:00Z", "[ObjectId('s2'), ObjectId('s2')]", D(2024, 2, 2)),
         ("o2", "2024-03-08 10:00:00", "[ObjectId('s1')]", D(2024, 3, 8)), ("o3", "2024-03-04", "[ObjectId('s1')]", D(2024, 3, 8)),
         ("o4", None, "[ObjectId('s3')]", D(2024, 3, 8)), ("o5", "2024-03-08", "broken", D(2024, 3, 8))],
        "_id string, createdAt string, subscriptions string, ingest_date date")
    rows = sorted(tuple(r) for r in renewals.overdue_renewals(versions, orders, "2024-12-31").collect())
    # s1's first renewal was cancelled before its day, s2 came on its day and then skipped.
    assert rows == [("s1", "u1", D(2024, 3, 6), D(2024, 3, 8), 2), ("s3", None, D(2024, 1, 9), None, None),
                    ("s4", "u2", D(2024, 3, 1), None, None)]


def test_reports_of_an_empty_table(spark, versions):
    none = versions.limit(0)
    orders = spark.createDataFrame([], "_id string, createdAt string, subscriptions string, ingest_date date")
    assert history.recurring_revenue_movements_monthly(none, "2024-04-30").count() == 0
    assert history.subscription_product_mix_monthly(none, "2024-04-30").count() == 0
    assert baskets.subscribed_product_pairs(none).count() == renewals.overdue_renewals(none, orders, "2024-12-31").count() == 0


def test_file_layout_counts_overlaps(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 100 AS k", "id AS v")
    rows.repartition(3).write.parquet(str(tmp_path / "mixed"))
    clustered_write(rows, str(tmp_path / "arranged"), ["k", "v"])
    assert tuple(file_layout(spark.read.parquet(str(tmp_path / "mixed")), "k").first()) == (1000, 3, 3)
    arranged = file_layout(spark.read.parquet(str(tmp_path / "arranged")), "k").first()
    assert (arranged.row_count, arranged.overlapping_files) == (1000, 0)
    assert tuple(file_layout(spark.read.parquet(str(tmp_path / "mixed")).limit(0), "k").first()) == (0, 0, 0)
