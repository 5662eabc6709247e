"""Daily marts and the one-row KPI view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import days_before
from tidewater.functions.money import money_sum, money_total
from tidewater.models.facts import DELIVERED_STATUS
from tidewater.operators.intervals import coverage_deltas, daily_coverage, date_spine

# Assumed monthly price of one subscription, in lira, for recurring revenue and payback.
DEFAULT_PRICE = 300


def mart_revenue_daily(fact: DataFrame) -> DataFrame:
    """Per non-NULL order date: net revenue (0 when all NULL) and delivered rows."""
    return (fact.filter(F.col("order_date").isNotNull())
            .groupBy(F.col("order_date").alias("date"))
            .agg(money_total("net_revenue").alias("daily_net_revenue_try"),
                 F.count_if(F.col("payment_status") == F.lit(DELIVERED_STATUS))
                 .cast("bigint").alias("delivered_orders_count")))


def subscription_calendar(dim: DataFrame, as_of: str) -> DataFrame:
    """Days from the earliest start_date over all rows to ``as_of``, both included."""
    spark = dim.sparkSession
    first = dim.agg(F.min("start_date")).scalar()
    return date_spine(spark, first, F.lit(as_of).cast("date"))


def mart_subscriptions_daily(dim: DataFrame, as_of: str,
                             count_cancellations: bool = False) -> DataFrame:
    """Daily active, new and cancelled subscriptions over the subscription calendar.

    A subscription covers day d when ``start_date <= d`` and (``end_date`` is NULL or
    ``d < end_date``). ``new_subscribers`` counts covering subscriptions starting on d.
    With ``count_cancellations=False`` cancellations are counted among the covering
    subscriptions, which can never end on a day they cover, so the column is always 0
    under the published definition; ``True`` counts non-empty intervals ending on d.
    """
    deltas = coverage_deltas(dim, "start_date", "end_date")
    cov = daily_coverage(subscription_calendar(dim, as_of), deltas, "date")
    cancels = (F.coalesce(F.col("ends"), F.lit(0)) if count_cancellations else F.lit(0))
    return cov.select("date", F.col("covering").cast("bigint").alias("active_subscribers"),
                      F.col("starting").cast("bigint").alias("new_subscribers"),
                      cancels.cast("bigint").alias("cancellations"))


def daily_spend(spend: DataFrame) -> DataFrame:
    """Total spend per day over all channels and rows given."""
    return (spend.groupBy(F.col("spend_date").alias("date"))
            .agg(money_sum("spend_amount").alias("daily_marketing_spend_try")))


def mart_acquisition_efficiency(spend: DataFrame, subs_daily: DataFrame) -> DataFrame:
    """Per spend day: spend, new subscribers (0 when none) and cost per new subscriber."""
    new = subs_daily.select("date", F.col("new_subscribers").alias("_new"))
    joined = daily_spend(spend).join(new, "date", "left")
    new_count = F.when(F.col("_new") > 0, F.col("_new")).otherwise(F.lit(0)).cast("bigint")
    return joined.select(
        "date", "daily_marketing_spend_try", new_count.alias("daily_new_subscribers"),
        F.try_divide(F.col("daily_marketing_spend_try"),
                     F.when(F.col("_new") > 0, F.col("_new").cast("double")))
        .alias("daily_cac_try"))


def mart_kpis_latest(dim: DataFrame, subs_daily: DataFrame, acquisition: DataFrame,
                     as_of: str, price: int = DEFAULT_PRICE) -> DataFrame:
    """One KPI row from the newest daily-subscriptions row; no row when that mart is empty.

    Active subscribers and trailing 30-day spend and sign-ups are scalar aggregates
    attached to the newest row, so no join is planned.
    """
    active = dim.filter(F.col("status") == F.lit("active")).agg(F.count(F.lit(1))).scalar()
    recent = acquisition.filter(F.col("date") >= days_before(as_of, 30))
    trailing = recent.agg(F.struct(money_sum("daily_marketing_spend_try").alias("spend"),
                                   F.sum("daily_new_subscribers").alias("new"))).scalar()
    spend_30d, new_30d = trailing["spend"], trailing["new"]
    latest = subs_daily.orderBy(F.col("date").desc()).limit(1)
    cac = F.try_divide(spend_30d, new_30d.cast("double"))
    return latest.select(
        F.col("date").alias("reporting_date"),
        active.cast("bigint").alias("active_subscribers"),
        (active * F.lit(price)).cast("bigint").alias("monthly_recurring_revenue_try"),
        (F.try_divide(F.col("cancellations").cast("double"),
                      (F.col("active_subscribers") + F.col("cancellations")).cast("double"))
         * F.lit(100.0)).alias("daily_churn_rate_pct"),
        cac.alias("average_30d_cac_try"),
        F.try_divide(cac, F.lit(float(price))).alias("cac_payback_months"))
