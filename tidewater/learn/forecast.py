"""Daily net revenue forecast from subscription renewals and recent one-time buying.

Renewal orders are projected from every active subscription's next order date,
repeating every ``renewal_days``; each expected renewal is valued at the mean net
revenue of recent paid renewal orders. One-time purchases add the recent mean revenue
of one-time orders for the same weekday. Everything is computed per subscription or
per order in Spark; only the two scalar means enter as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_date_from_text
from tidewater.functions.money import CENTS
from tidewater.models.facts import ORDER_FACT_COLUMNS, fact_order
from tidewater.operators.versions import latest_version
from tidewater.reports.subscriptions import is_active_status

RENEWAL_DAYS = 30
HORIZON_DAYS = 28
LOOKBACK_DAYS = 56


def daily_revenue_forecast(orders: DataFrame, subscriptions: DataFrame, as_of: str,
                           horizon: int = HORIZON_DAYS, lookback: int = LOOKBACK_DAYS,
                           renewal_days: int = RENEWAL_DAYS) -> DataFrame:
    """Per day after ``as_of`` for ``horizon`` days: expected renewals and revenue."""
    day0 = F.lit(as_of).cast("date")
    current_orders = latest_version(orders.filter(F.col("ingest_date") <= day0),
                                    columns=[*ORDER_FACT_COLUMNS, "oneTimePurchase"])
    facts = fact_order(current_orders).join(
        current_orders.select(F.col("_id").alias("order_id"), "oneTimePurchase"), "order_id")
    recent = facts.filter((F.col("order_date") > F.date_sub(day0, lookback))
                          & (F.col("order_date") <= day0)
                          & (F.col("payment_status") == F.lit("paid")))
    renewal_value = (recent.filter(F.col("oneTimePurchase") != F.lit("True"))
                     .agg(F.avg(F.col("net_revenue").cast(CENTS)).cast("double")).scalar())
    one_time = (recent.filter(F.col("oneTimePurchase") == F.lit("True"))
                .groupBy(F.dayofweek("order_date").alias("weekday"))
                .agg((F.coalesce(F.sum(F.col("net_revenue").cast(CENTS)), F.lit(0)).cast("double")
                      / F.lit(lookback / 7.0)).alias("one_time_revenue_try")))

    active = latest_version(subscriptions.filter(F.col("ingest_date") <= day0),
                            columns=["isActive", "isSkip", "nextOrderDate"]).filter(
        is_active_status() & F.col("nextOrderDate").isNotNull())
    next_day = utc_date_from_text("nextOrderDate")
    # Renewal k of a subscription falls on next_day + k * renewal_days; only those inside
    # the horizon are generated (at most horizon / renewal_days + 1 per subscription).
    last = F.date_add(day0, horizon)
    first_k = F.greatest(F.lit(0), F.ceil(F.datediff(F.date_add(day0, 1), "_next") / renewal_days))
    last_k = F.floor(F.datediff(last, "_next") / renewal_days)
    renewals = (active.select(next_day.alias("_next"))
                .filter(F.col("_next").isNotNull())
                .withColumn("_k", F.explode(F.when(
                    first_k.cast("int") <= last_k.cast("int"),
                    F.sequence(first_k.cast("int"), last_k.cast("int")))))
                .select(F.date_add("_next", F.col("_k") * renewal_days).alias("date"))
                .groupBy("date").agg(F.count(F.lit(1)).alias("expected_renewals")))
    calendar = (orders.sparkSession.range(1, horizon + 1)
                .select(F.date_add(day0, F.col("id").cast("int")).alias("date")))
    return (calendar.join(renewals, "date", "left")
            .withColumn("weekday", F.dayofweek("date"))
            .join(one_time, "weekday", "left")
            .select("date",
                    F.coalesce("expected_renewals", F.lit(0)).cast("bigint").alias("expected_renewals"),
                    (F.coalesce("expected_renewals", F.lit(0)) * F.coalesce(renewal_value, F.lit(0.0)))
                    .alias("renewal_revenue_try"),
                    F.coalesce("one_time_revenue_try", F.lit(0.0)).alias("one_time_revenue_try"))
            .withColumn("forecast_net_revenue_try",
                        F.col("renewal_revenue_try") + F.col("one_time_revenue_try")))
