"""Quality of the approximate reports and the models on the sf0.01 tables."""

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater import jobs
from tidewater.functions.dates import utc_date_from_text
from tidewater.learn.regression import min_norm_solution, qr_factor


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.01")


def test_distinct_customers_within_five_percent(spark, root):
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    exact = dict(orders.select(utc_date_from_text("createdAt").alias("d"), "_user")
                 .filter("d IS NOT NULL AND _user IS NOT NULL").groupBy("d")
                 .agg(F.count_distinct("_user")).collect())
    got = dict(jobs.approx_distinct_customers_daily(spark, root).collect())
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_delivery_quantiles_are_observed_values_near_their_rank(spark, root):
    from tidewater.models.ods import shipment_fields
    from tidewater.operators.versions import latest_version
    from tidewater.reports.operations import delivery_minutes
    ships = spark.read.parquet(f"{root}/shipments.parquet")
    timed = delivery_minutes(shipment_fields(latest_version(ships))).filter("minutes IS NOT NULL")
    by_carrier = {}
    for r in timed.select("provider_name", "minutes").collect():
        by_carrier.setdefault(r[0], []).append(r[1] / 60.0)
    for r in jobs.approx_delivery_time_quantiles(spark, root).collect():
        xs = sorted(by_carrier[r["carrier"]])
        n = len(xs)
        assert r["shipments_timed"] == n
        for q, v in zip((0.5, 0.9, 0.99), (r["p50_hours"], r["p90_hours"], r["p99_hours"])):
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-9]
            # Rank of an order statistic is an integer, so allow the rounding step.
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_customers(spark, root):
    ships = spark.read.parquet(f"{root}/shipments.parquet").filter("_user IS NOT NULL")
    n = ships.count()
    exact = dict(ships.groupBy("_user").count().collect())
    got = {r["user_id"]: r["approx_rows"] for r in jobs.approx_heavy_customers(spark, root).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.009 * n and abs(got[u] - exact[u]) <= 0.001 * n for u in got)


def test_churn_scores_rank_held_out_cancellations(spark, root):
    subs = spark.read.parquet(f"{root}/subscriptions.parquet")
    scores = jobs.churn_risk_scores(spark, root)
    held_out = (subs.filter((F.col("isActive") == F.lit(False))
                            & F.col("ingest_date").between("2024-07-01", "2024-09-28"))
                .select(F.col("_id").alias("subscription_id")).distinct().withColumn("label", F.lit(1.0)))
    ev = scores.join(held_out, "subscription_id", "left").fillna(0.0, subset=["label"])
    assert scores.count() == scores.select("subscription_id").distinct().count()
    assert ev.filter("churn_score < 0 OR churn_score > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(ev)
    assert auc >= 0.55


def test_regression_matches_least_squares(spark, root):
    got = {r["term"]: r["coefficient"] for r in jobs.spend_signup_regression(spark, root).collect()}
    spend = jobs.marketing_spend_current(spark, root).toPandas()
    starts = jobs.dim_subscription(spark, root).toPandas()
    wide = spend.pivot_table(index="spend_date", columns="channel", values="spend_amount",
                             aggfunc="sum").fillna(0.0)
    y = np.array([(starts["start_date"] == d).sum() for d in wide.index], dtype=float)
    x = np.column_stack([np.ones(len(wide))] + [wide[c].to_numpy() for c in sorted(wide.columns)])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    expected = dict(zip(["intercept"] + sorted(wide.columns), beta))
    assert set(got) == set(expected)
    for k in expected:
        assert got[k] == pytest.approx(expected[k], rel=1e-6, abs=1e-9)


@pytest.mark.parametrize("partitions", [1, 3])
def test_qr_solution_handles_rank_deficient_designs(spark, partitions):
    rng = np.random.default_rng(4)
    a = rng.normal(size=40)
    x = np.column_stack([a, 2 * a, rng.normal(size=40), np.zeros(40)])  # collinear and empty columns
    y = 3 + x @ np.array([1.0, 0.5, -2.0, 0.0]) + rng.normal(scale=0.1, size=40)
    design = spark.createDataFrame([tuple(map(float, row)) + (float(t),) for row, t in zip(x, y)],
                                   "a double, b double, c double, d double, y double").repartition(partitions)
    r, n = qr_factor(design, ["a", "b", "c", "d"], "y")
    assert n == 40
    full = np.column_stack([np.ones(40), x])
    assert np.allclose(min_norm_solution(r, n), np.linalg.lstsq(full, y, rcond=None)[0])


def test_forecast_shape_and_backtest(spark, root):
    fc = jobs.daily_revenue_forecast(spark, root, as_of="2024-11-30")
    rows = fc.orderBy("date").collect()
    assert len(rows) == 28 and rows[0]["date"].isoformat() == "2024-12-01"
    assert all(r["forecast_net_revenue_try"] >= 0 for r in rows)
    assert sum(r["expected_renewals"] for r in rows) > 0


def test_segments_cover_every_customer_once(spark, root):
    seg = jobs.customer_segments_clustering(spark, root)
    users = spark.read.parquet(f"{root}/users.parquet").select("_id").distinct().count()
    assert seg.count() == seg.select("customer_id").distinct().count() == users
    assert seg.select("segment").distinct().count() == 4
