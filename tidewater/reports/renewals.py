"""Renewal orders that were announced but did not come on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_date_from_text
from tidewater.functions.documents import json_list, repair_document
from tidewater.operators.versions import latest_version, versions_in_force
from tidewater.reports.subscriptions import is_active_status


def order_days(orders: DataFrame) -> DataFrame:
    """``subscription_id`` and ``day`` for each day on which an order served a subscription."""
    current = latest_version(orders, columns=["createdAt", "subscriptions"])
    return current.select(
        utc_date_from_text("createdAt").alias("day"),
        F.explode(json_list(repair_document("subscriptions"))).alias("subscription_id"),
    ).filter("day IS NOT NULL AND subscription_id IS NOT NULL").distinct()


def overdue_renewals(subscriptions: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """Due renewals without an order that day, and the subscription's next order, if any.

    A renewal is due on a version's next order date if that version is still in force then. The
    days due and the days with orders of a subscription are ordered together; the first day with
    an order from each due day on tells whether and when the order came, without a range join.
    """
    due_date = utc_date_from_text("nextOrderDate")
    due = (versions_in_force(subscriptions, ["_user", "isActive", "isSkip", "nextOrderDate"])
           .filter(is_active_status()).withColumn("day", due_date)
           .filter((F.col("day") <= F.lit(as_of).cast("date")) & (F.col("ingest_date") <= F.col("day"))
                   & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))))
           .select(F.col("_id").alias("subscription_id"), "day", F.struct(F.col("_user").alias("customer_id")).alias("due")))
    both = due.withColumn("ordered", F.lit(None).cast("date")).unionByName(
        order_days(orders).withColumn("ordered", F.col("day")), allowMissingColumns=True)
    from_here = Window.partitionBy("subscription_id").orderBy("day").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return (both.withColumn("next_order_date", F.min("ordered").over(from_here))
            .filter(F.col("due").isNotNull() & ~F.col("day").eqNullSafe(F.col("next_order_date")))
            .select("subscription_id", "due.customer_id", F.col("day").alias("due_date"), "next_order_date",
                    F.datediff("next_order_date", "day").alias("days_late")))
