"""Churn risk of active subscriptions, learned from the history before a cutoff.

A logistic regression is fitted on subscriptions active at ``cutoff - horizon``, with
features built only from rows loaded by then and labels from the following
``horizon`` days (all on or before the cutoff). The fitted model then scores the
subscriptions active at the cutoff from features as of the cutoff. Nothing after the
cutoff is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_date_from_text
from tidewater.operators.versions import distinct_versions, latest_version

HORIZON_DAYS = 90
FEATURES = ("tenure_days", "versions", "skip_versions", "is_skipping", "days_since_change",
            "total_quantity", "customer_orders_90d", "customer_cancelled_orders", "customer_subscriptions")


def features_as_of(subscriptions: DataFrame, orders: DataFrame, cutoff: str) -> DataFrame:
    """One row per subscription whose newest version loaded by ``cutoff`` is active."""
    day = F.lit(cutoff).cast("date")
    known = subscriptions.filter(F.col("ingest_date") <= day)
    versions = distinct_versions(known).groupBy("_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.coalesce(F.col("isSkip"), F.lit(False))).alias("skip_versions"))
    newest = latest_version(known, columns=["_user", "isActive", "isSkip", "startDate", "totalQuantity"])
    current = newest.filter(F.col("isActive") == F.lit(True))
    per_customer_subs = newest.groupBy("_user").agg(
        F.count(F.lit(1)).alias("customer_subscriptions"))
    recent = orders.filter((F.col("ingest_date") <= day)
                           & (F.col("ingest_date") > F.date_sub(day, HORIZON_DAYS)))
    order_stats = (latest_version(recent, columns=["_user", "status"]).groupBy("_user").agg(
        F.count(F.lit(1)).alias("customer_orders_90d"),
        F.count_if(F.col("status") == F.lit("cancelled")).alias("customer_cancelled_orders")))
    start = utc_date_from_text("startDate")
    base = current.select(
        "_id", "_user",
        F.coalesce(F.datediff(day, start), F.lit(0)).cast("double").alias("tenure_days"),
        F.coalesce(F.col("isSkip"), F.lit(False)).cast("double").alias("is_skipping"),
        F.datediff(day, F.col("ingest_date")).cast("double").alias("days_since_change"),
        F.coalesce(F.col("totalQuantity"), F.lit(0)).cast("double").alias("total_quantity"))
    return (base.join(versions, "_id", "left")
            .join(per_customer_subs, "_user", "left")
            .join(order_stats, "_user", "left")
            .fillna(0, subset=list(FEATURES))
            .select("_id", *[F.col(c).cast("double").alias(c) for c in FEATURES]))


def cancelled_within(subscriptions: DataFrame, start: str, days: int) -> DataFrame:
    """Ids with a version having isActive false loaded in (start, start + days]."""
    lo = F.lit(start).cast("date")
    return (subscriptions.filter((F.col("isActive") == F.lit(False)) & (F.col("ingest_date") > lo)
                                 & (F.col("ingest_date") <= F.date_add(lo, days)))
            .select("_id").distinct().withColumn("label", F.lit(1.0)))


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=days)).isoformat()


def churn_risk_scores(subscriptions: DataFrame, orders: DataFrame, cutoff: str,
                      horizon: int = HORIZON_DAYS) -> DataFrame:
    """``(subscription_id, churn_score)`` for subscriptions active at ``cutoff``."""
    train_at = _shift(cutoff, horizon)
    train = (features_as_of(subscriptions, orders, train_at)
             .join(cancelled_within(subscriptions.filter(F.col("ingest_date") <= F.lit(cutoff).cast("date")),
                                    train_at, horizon), "_id", "left")
             .fillna(0.0, subset=["label"]))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(train)
    scored = model.transform(features_as_of(subscriptions, orders, cutoff))
    return scored.select(F.col("_id").alias("subscription_id"),
                         vector_to_array("probability")[1].alias("churn_score"))
