"""Orders divided among the subscriptions they served."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.models.facts import fact_order_current
from tidewater.operators.versions import latest_version

SHARED_AMOUNTS = ("items_total", "discount_total", "shipping_fee", "net_revenue")


def _counted_amount() -> Column:
    """``grossAmount`` if it is a finite number above 0, else NULL (NaN sorts above infinity)."""
    amount = F.col("grossAmount")
    return F.when((amount > 0) & (amount < F.lit(float("inf"))), amount)


def subscription_shares(items: DataFrame) -> DataFrame:
    """Per order and subscription among its lines: ``share``, its part of the order's amounts.

    Lines bought once have no subscription and form one row per order. If no line of an order has
    a usable amount, its rows get equal shares. The lines are shuffled by order once; grouping,
    totals and a following join by order keep that partitioning.
    """
    lines = (latest_version(items, columns=["_order", "_subscription", "grossAmount"])
             .filter(F.col("_order").isNotNull()).repartition("_order"))
    served = (lines.groupBy("_order", "_subscription")
              .agg(F.coalesce(F.sum(_counted_amount()), F.lit(0.0)).alias("_amount")))
    order = Window.partitionBy("_order")
    total = F.sum("_amount").over(order)
    return served.select(
        F.col("_order").alias("order_id"), F.col("_subscription").alias("subscription_id"),
        F.when(total > 0, F.col("_amount") / total).otherwise(1 / F.count(F.lit(1)).over(order)).alias("share"))


def fact_order_by_subscription(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The current order fact, one row per order and subscription it served, amounts divided by share.

    An order without lines keeps one row with its whole amounts and no subscription. Lines of
    unknown orders are left out. The rows of an order add up to its row in the order fact.
    """
    fact = fact_order_current(orders).drop("subscription_id", "ingest_date")
    share = F.coalesce("share", F.lit(1.0))
    return (fact.join(subscription_shares(items), "order_id", "left")
            .select("order_id", "customer_id", "subscription_id", "order_date",
                    *[(F.col(c) * share).alias(c) for c in SHARED_AMOUNTS], "payment_status"))
