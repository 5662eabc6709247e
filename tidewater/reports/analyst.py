"""The three analyst queries: top cities, recent revenue and marketing KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import days_before
from tidewater.functions.money import money_sum
from tidewater.models.marts import DEFAULT_PRICE


def active_subscribers_by_city(dim_subscription: DataFrame, dim_customer: DataFrame,
                               as_of: str, days: int = 30, k: int = 10) -> DataFrame:
    """Top ``k`` cities by active, open-ended subscriptions started in the last ``days``.

    Counts subscriptions, not people. The per-customer count is taken before the join
    so a customer with many subscriptions is one row; ties order by city name with
    NULL last, and ``orderBy().limit()`` runs as a distributed top-k.
    """
    recent = (dim_subscription
              .filter((F.col("status") == F.lit("active"))
                      & (F.col("start_date") >= days_before(as_of, days))
                      & F.col("end_date").isNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_subs")))
    cities = dim_customer.select("customer_id", "city_name")
    return (recent.join(cities, "customer_id", "inner")
            .groupBy("city_name").agg(F.sum("_subs").cast("bigint").alias("active_subscriber_count"))
            .orderBy(F.col("active_subscriber_count").desc(), F.col("city_name").asc_nulls_last())
            .limit(k))


def recent_revenue(revenue_daily: DataFrame, as_of: str, days: int = 5) -> DataFrame:
    """Rows of the daily revenue mart from ``as_of - days`` on, newest first."""
    return (revenue_daily.filter(F.col("date") >= days_before(as_of, days))
            .orderBy(F.col("date").desc()))


def marketing_kpis(spend: DataFrame, dim_subscription: DataFrame, as_of: str,
                   days: int = 5, price: int = DEFAULT_PRICE) -> DataFrame:
    """Per recent spend day and channel: spend, the day's new subscribers, CAC, payback.

    Every channel is divided by the whole day's new subscriptions (no attribution).
    """
    daily = (spend.filter(F.col("spend_date") >= days_before(as_of, days))
             .groupBy(F.col("spend_date").alias("date"), "channel")
             .agg(money_sum("spend_amount").alias("daily_spend_try")))
    new = (dim_subscription.filter(F.col("start_date").isNotNull())
           .groupBy(F.col("start_date").alias("date"))
           .agg(F.count(F.lit(1)).alias("_new")))
    cac = F.try_divide(F.col("daily_spend_try"),
                       F.when(F.col("daily_new_subscribers") > 0,
                              F.col("daily_new_subscribers").cast("double")))
    return (daily.join(new, "date", "left")
            .withColumn("daily_new_subscribers", F.coalesce("_new", F.lit(0)).cast("bigint"))
            .withColumn("daily_cac_try", cac)
            .select("date", "channel", "daily_spend_try", "daily_new_subscribers",
                    "daily_cac_try",
                    F.try_divide(F.col("daily_cac_try"), F.lit(float(price)))
                    .alias("cac_payback_months"))
            .orderBy(F.col("date").desc(), F.col("daily_cac_try").desc_nulls_last(),
                     F.col("channel").asc()))
