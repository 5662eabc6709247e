"""What each marketing channel's advertisements brought in, and what they cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import instant_from_text, month_start, utc_date
from tidewater.functions.money import money_sum
from tidewater.models.facts import PAID_STATUSES
from tidewater.models.ods import spend_cells
from tidewater.operators.versions import latest_version

#: Days before a subscription's start in which a click can have led to it.
CLICK_WINDOW_DAYS = 30
# Parts of an order's amounts are fractions of a cent; summed as decimals, totals don't depend on order.
PART_OF_AMOUNT = "decimal(28,8)"


def readable_clicks(clicks: DataFrame) -> DataFrame:
    """Each click once, in its latest version, with ``clicked`` and its UTC ``day``; unreadable times are left out."""
    return (latest_version(clicks, columns=["_user", "channel", "clickedAt"])
            .select("_id", "_user", F.trim("channel").alias("channel"), instant_from_text("clickedAt").alias("clicked"))
            .filter(F.col("clicked").isNotNull()).withColumn("day", utc_date("clicked")))


def attributed_subscriptions(dim: DataFrame, clicks: DataFrame, days: int = CLICK_WINDOW_DAYS) -> DataFrame:
    """``subscription_id``, first day of its start ``month`` and the ``channel`` credited with it.

    That is the channel of the customer's last click in the ``days`` before the start or on its
    day; the greatest click id decides ties. The channel depends on customer and start day alone,
    so clicks and starts are first reduced to one row per customer and day. No customer, however
    many subscriptions or clicks they have, then brings more rows to the window than the calendar
    has days. ``clicks`` come from :func:`readable_clicks`.
    """
    started = dim.filter(F.col("start_date").isNotNull()).select("subscription_id", "customer_id", "start_date")
    click = F.struct("clicked", "_id", "channel")
    seen = clicks.select(F.col("_user").alias("customer_id"), F.col("day").alias("start_date"), click.alias("_click"))
    starts = started.select("customer_id", "start_date", F.lit(None).cast(seen.schema["_click"].dataType).alias("_click"))
    by_day = (seen.withColumn("_starts", F.lit(False)).unionByName(starts.withColumn("_starts", F.lit(True)))
              .filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "start_date")
              .agg(F.max("_click").alias("_click"), F.bool_or("_starts").alias("_starts")))
    recent = Window.partitionBy("customer_id").orderBy(F.unix_date("start_date")).rangeBetween(-days, 0)
    credited = (by_day.withColumn("_last", F.max("_click").over(recent)).filter("_starts")
                .select("customer_id", "start_date", F.col("_last.channel").alias("channel")))
    return (started.join(credited, ["customer_id", "start_date"], "left")
            .select("subscription_id", month_start("start_date").alias("month"), "channel"))


def channel_spend_daily(sheet: DataFrame) -> DataFrame:
    """Spend per channel and day from the newest load reporting it; spellings that differ in outer spaces are summed."""
    newest = (spend_cells(sheet).groupBy("channel", "spend_date")
              .agg(F.max(F.struct("load_date", "spend_amount")).alias("_v")))
    loads = (newest.groupBy(F.trim("channel").alias("channel"), "spend_date", F.col("_v.load_date").alias("_load"))
             .agg(money_sum("_v.spend_amount").alias("_amount")))
    return (loads.groupBy("channel", "spend_date").agg(F.max_by("_amount", "_load").alias("spend_amount")))


def channel_acquisition_monthly(attributed: DataFrame, clicks: DataFrame, spend: DataFrame) -> DataFrame:
    """Clicks, credited new subscriptions, spend and cost per subscription, by month and channel.

    Each input is counted by month and channel before they meet. Subscriptions without a click
    stand under a NULL channel, so they add up to all subscriptions with a start date.
    """
    def counted(rows: DataFrame, month: Column, **measures: Column) -> DataFrame:
        return rows.groupBy(month.alias("month"), "channel").agg(*[c.alias(n) for n, c in measures.items()])

    parts = (counted(clicks, month_start("day"), clicks=F.count(F.lit(1)))
             .unionByName(counted(attributed, F.col("month"), new_subscriptions=F.count(F.lit(1))), allowMissingColumns=True)
             .unionByName(counted(spend, month_start("spend_date"), spend_try=money_sum("spend_amount")), allowMissingColumns=True))
    merged = parts.groupBy("month", "channel").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.coalesce(F.sum("new_subscriptions"), F.lit(0)).alias("new_subscriptions"), F.max("spend_try").alias("spend_try"))
    return merged.withColumn("cac_try", F.when(F.col("new_subscriptions") > 0, F.col("spend_try") / F.col("new_subscriptions")))


def channel_payback(acquisition: DataFrame, attributed: DataFrame, order_parts: DataFrame, as_of: str) -> DataFrame:
    """Per month and channel with spend: revenue of the subscriptions it brought, and when that repaid the spend.

    ``order_parts`` are orders divided by subscription. Revenue is summed per month after the
    start month before it is accumulated; revenue dated earlier counts in the start month.
    """
    until = F.lit(as_of).cast("date")
    amount = (F.col("items_total") - F.col("discount_total") + F.col("shipping_fee")).try_cast(PART_OF_AMOUNT)
    earned = (order_parts.filter(F.col("payment_status").isin(*PAID_STATUSES) & (F.col("order_date") <= until))
              .select("subscription_id", month_start("order_date").alias("_earned"), amount.alias("_amount")))
    later = F.greatest(F.months_between("_earned", "month").cast("int"), F.lit(0))
    monthly = (earned.join(attributed.filter(F.col("channel").isNotNull()), "subscription_id")
               .groupBy("month", "channel", later.alias("_k")).agg(F.sum("_amount").alias("_amount")))
    so_far = F.sum("_amount").over(Window.partitionBy("month", "channel").orderBy("_k")).cast("double")
    spent = (acquisition.filter((F.col("spend_try") > 0) & (F.col("month") <= until))
             .select("month", "channel", "new_subscriptions", "spend_try"))
    repaid = F.min(F.when(F.col("_so_far") >= F.col("spend_try"), F.col("_k")))
    revenue = F.coalesce(F.max_by("_so_far", "_k"), F.lit(0.0))
    return (spent.join(monthly.withColumn("_so_far", so_far), ["month", "channel"], "left")
            .groupBy("month", "channel", "new_subscriptions", "spend_try")
            .agg(revenue.alias("revenue_try"), repaid.alias("payback_months"))
            .select("month", "channel", "new_subscriptions", "spend_try", "revenue_try",
                    (F.col("revenue_try") / F.col("spend_try")).alias("recovered_share"), "payback_months"))
