"""Order, shipment and marketing-spend facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_date_from_text
from tidewater.functions.documents import double_quotes, json_text_fields
from tidewater.models.ods import shipment_fields, spend_cells
from tidewater.operators.versions import latest_version

# Status that earns revenue; compared case-sensitively, so 'Paid' earns nothing.
REVENUE_STATUS = "paid"
# Statuses of an order that was paid for (still paid, or paid and delivered).
PAID_STATUSES = ("paid", "DELIVERED")
DELIVERED_STATUS = "DELIVERED"
# Order export columns the order fact reads.
ORDER_FACT_COLUMNS = ("_user", "createdAt", "status", "price")


def price_document(price: Column | str) -> Column:
    """The price document's amounts as text; quotes swapped, parsed once."""
    return json_text_fields(double_quotes(price), "grossOriginalAmount", "grossPromoDiscountAmount", "grossShippingAmount")


def order_amounts(document: Column) -> dict[str, Column]:
    """Items, discount and shipping from :func:`price_document`.

    A missing or null key, a NULL price or text that is not a valid JSON object gives
    NULL amounts, except shipping, which defaults to 0.
    """
    return {
        "items_total": document["grossOriginalAmount"].try_cast("double"),
        "discount_total": document["grossPromoDiscountAmount"].try_cast("double"),
        "shipping_fee": F.coalesce(document["grossShippingAmount"].try_cast("double"), F.lit(0.0)),
    }


def fact_order(orders: DataFrame) -> DataFrame:
    """One row per order export row, with amounts and net revenue for paid orders."""
    amounts = order_amounts(F.col("_price"))
    net = (F.when(F.col("status") == F.lit(REVENUE_STATUS),
                  F.col("items_total") - F.col("discount_total") + F.col("shipping_fee"))
           .otherwise(F.lit(0.0)))
    return (orders.withColumn("_price", price_document("price"))
            .select(F.col("_id").alias("order_id"), F.col("_user").alias("customer_id"),
                    F.lit(None).cast("string").alias("subscription_id"),
                    utc_date_from_text("createdAt").alias("order_date"),
                    *[c.alias(n) for n, c in amounts.items()],
                    "status", "ingest_date")
            .select("order_id", "customer_id", "subscription_id", "order_date",
                    "items_total", "discount_total", "shipping_fee",
                    net.alias("net_revenue"), F.col("status").alias("payment_status"),
                    "ingest_date"))


def fact_order_current(orders: DataFrame) -> DataFrame:
    """The order fact computed from each order's latest export only (key order_id)."""
    return fact_order(latest_version(orders, columns=ORDER_FACT_COLUMNS))


def paid_orders(fact: DataFrame) -> DataFrame:
    """Orders that were paid for, with a customer and an order date."""
    return fact.filter(F.col("payment_status").isin(*PAID_STATUSES)
                       & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def shipment_status(delivery: Column | str = "delivery_datetime",
                    collect: Column | str = "collect_datetime") -> Column:
    delivery = F.col(delivery) if isinstance(delivery, str) else delivery
    collect = F.col(collect) if isinstance(collect, str) else collect
    return (F.when(delivery.isNotNull(), F.lit("delivered"))
            .when(collect.isNotNull(), F.lit("in_transit"))
            .otherwise(F.lit("processing")))


def fact_shipment(shipments: DataFrame) -> DataFrame:
    """One row per shipment export row with its derived status, delivery time, carrier."""
    return fact_shipment_from_ods(
        shipment_fields(shipments).withColumnsRenamed({"_id": "shipment_id", "_order": "order_id"}))


def fact_shipment_from_ods(shipments: DataFrame) -> DataFrame:
    """:func:`fact_shipment` from cleansed shipments, whose documents are parsed already."""
    return shipments.select(
        "shipment_id", "order_id", shipment_status().alias("latest_status"),
        F.col("delivery_datetime").alias("delivered_at"),
        F.col("provider_name").alias("carrier"), "ingest_date")


def fact_shipment_current(shipments: DataFrame) -> DataFrame:
    return fact_shipment(latest_version(shipments, columns=["_order", "details", "label"]))


def fact_marketing_spend(sheet: DataFrame) -> DataFrame:
    """One row per reported sheet cell, with a placeholder ``clicks`` column."""
    return fact_marketing_spend_from_ods(spend_cells(sheet))


def fact_marketing_spend_from_ods(cells: DataFrame) -> DataFrame:
    """:func:`fact_marketing_spend` from the cleansed sheet cells."""
    return cells.select(F.col("spend_date").alias("date"), "channel",
                        F.col("spend_amount").alias("spend_try"),
                        F.lit(None).cast("bigint").alias("clicks"))


def marketing_spend_current(sheet: DataFrame) -> DataFrame:
    """Final spend per channel and day: the amount from the newest load reporting it."""
    cells = spend_cells(sheet)
    newest = F.max(F.struct("load_date", "spend_amount")).alias("_v")
    return (cells.groupBy("channel", "spend_date").agg(newest)
            .select("channel", "spend_date", F.col("_v.spend_amount").alias("spend_amount"),
                    F.col("_v.load_date").alias("load_date")))
