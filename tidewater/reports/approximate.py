"""Approximate statistics that stay cheap on very large or skewed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_date_from_text
from tidewater.models.ods import shipment_fields
from tidewater.operators.sketches import heavy_hitters
from tidewater.operators.versions import latest_version
from tidewater.reports.operations import delivery_minutes

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_daily(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering users per order date, over every export row."""
    dated = orders.select(utc_date_from_text("createdAt").alias("date"), "_user").filter(
        F.col("_user").isNotNull() & F.col("date").isNotNull())
    return dated.groupBy("date").agg(
        F.approx_count_distinct("_user", rsd).cast("double").alias("approx_customers"))


def approx_delivery_time_quantiles(shipments: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 collect-to-delivery hours per carrier."""
    timed = delivery_minutes(shipment_fields(latest_version(shipments, columns=["details", "label"]))).filter(
        F.col("minutes").isNotNull())
    q = F.percentile_approx(F.col("minutes") / 60.0, list(QUANTILES), accuracy)
    return (timed.groupBy(F.col("provider_name").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("shipments_timed"), q.alias("_q"))
            .select("carrier", "shipments_timed", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours")))


def approx_heavy_customers(shipments: DataFrame, share: float = 0.01,
                           error: float = 0.001) -> DataFrame:
    """Users holding at least ``share`` of shipment rows, with approximate row counts."""
    found = heavy_hitters(shipments, "_user", share, error)
    return found.select(F.col("value").alias("user_id"), F.col("estimate").alias("approx_rows"),
                        "share")
