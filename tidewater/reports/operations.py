"""Operations and marketing analytics: carriers, shipment states, orders, spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import month_start, week_start
from tidewater.functions.money import CENTS
from tidewater.models.facts import PAID_STATUSES, shipment_status
from tidewater.models.ods import shipment_fields
from tidewater.operators.versions import distinct_versions, latest_version

# Deliveries within this many hours of collection count as on time.
ON_TIME_HOURS = 72
SHIPMENT_STATES = ("processing", "in_transit", "delivered")


def delivery_minutes(parsed: DataFrame) -> DataFrame:
    """Parsed shipments with ``minutes`` from collection to delivery (NULL unless both)."""
    return parsed.withColumn("minutes", F.timestamp_diff("MINUTE", F.col("collect_datetime"),
                                                         F.col("delivery_datetime")))


def carrier_delivery_performance(shipments: DataFrame) -> DataFrame:
    """Per carrier: shipments, deliveries, mean delivery hours and share within 72 hours.

    Means are taken over whole minutes, so they do not depend on summation order.
    """
    timed = delivery_minutes(shipment_fields(latest_version(shipments, columns=["details", "label"])))
    return (timed.groupBy(F.col("provider_name").alias("carrier"))
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count("delivery_datetime").alias("delivered"),
                 F.try_divide(F.sum("minutes") / 60.0, F.count("minutes")).alias("avg_delivery_hours"),
                 F.try_divide(F.count_if(F.col("minutes") <= ON_TIME_HOURS * 60), F.count("minutes"))
                 .alias("share_within_72h")))


def carrier_delay_by_city(shipments: DataFrame, orders: DataFrame, addresses: DataFrame,
                          cities: DataFrame) -> DataFrame:
    """Delivery hours per carrier and the city that the order was delivered to.

    Durations are summed per carrier and address before the addresses are joined, so an
    address that receives many parcels is one row per carrier by then.
    """
    timed = (delivery_minutes(shipment_fields(latest_version(shipments, columns=["_order", "details", "label"])))
             .filter(F.col("minutes").isNotNull())
             .select(F.col("provider_name").alias("carrier"), "_order", "minutes"))
    delivered_to = latest_version(orders, columns=["_deliveryAddress"]).select(
        F.col("_id").alias("_order"), F.col("_deliveryAddress").alias("_address"))
    per_address = (timed.join(delivered_to, "_order", "left").groupBy("carrier", "_address")
                   .agg(F.count(F.lit(1)).alias("_n"), F.sum("minutes").alias("_minutes"),
                        F.count_if(F.col("minutes") <= ON_TIME_HOURS * 60).alias("_on_time")))
    located = latest_version(addresses, columns=["_city"]).select(F.col("_id").alias("_address"), "_city")
    named = latest_version(cities, columns=["name"]).select(
        F.col("_id").alias("_city"), F.col("_id").alias("city_id"), F.col("name").alias("city_name"))
    return (per_address.join(located, "_address", "left").join(named, "_city", "left")
            .groupBy("carrier", "city_id", "city_name")
            .agg(F.sum("_n").alias("shipments_timed"),
                 (F.sum("_minutes") / 60.0 / F.sum("_n")).alias("avg_delivery_hours"),
                 (F.sum("_on_time") / F.sum("_n")).alias("share_within_72h")))


def discount_usage_monthly(fact_current: DataFrame) -> DataFrame:
    """Per month of paid orders: orders, discounted orders, discount total and share."""
    paid = fact_current.filter(F.col("payment_status").isin(*PAID_STATUSES)
                               & F.col("order_date").isNotNull())
    return (paid.groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("discount_total") > 0).cast("bigint").alias("discounted_orders"),
                 F.coalesce(F.sum(F.col("discount_total").cast(CENTS)).cast("double"), F.lit(0.0))
                 .alias("discount_total_try"))
            .withColumn("discounted_share", F.col("discounted_orders") / F.col("orders")))


def order_status_transitions(orders: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive distinct versions of each order."""
    versions = distinct_versions(orders).select("_id", "ingest_date", "status")
    w = Window.partitionBy("_id").orderBy("ingest_date")
    steps = (versions.withColumn("_n", F.row_number().over(w))
             .withColumn("from_status", F.lag("status").over(w))
             .filter((F.col("_n") == 1) | ~F.col("from_status").eqNullSafe(F.col("status"))))
    return (steps.groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def shipment_status_daily(shipments: DataFrame, as_of: str) -> DataFrame:
    """Shipments per status at the end of every load day, each in its latest version.

    Every version holds its status from its load day until the next version's day:
    +1 and -1 per version, summed per day and status and accumulated over the calendar.
    """
    versions = distinct_versions(shipment_fields(shipments))
    w = Window.partitionBy("_id").orderBy("ingest_date")
    spans = versions.select(shipment_status().alias("latest_status"),
                            F.col("ingest_date").alias("_from"),
                            F.lead("ingest_date").over(w).alias("_to"))
    deltas = spans.select("latest_status", F.explode(F.array(
        F.struct(F.col("_from").alias("date"), F.lit(1).alias("d")),
        F.struct(F.col("_to").alias("date"), F.lit(-1).alias("d")))).alias("e")) \
        .select("latest_status", "e.*").filter(F.col("date").isNotNull()) \
        .groupBy("date", "latest_status").agg(F.sum("d").alias("d"))
    first = shipments.agg(F.min("ingest_date")).scalar()
    days = F.when(first <= F.lit(as_of).cast("date"),
                  F.sequence(first, F.lit(as_of).cast("date"), F.expr("INTERVAL 1 DAY")))
    calendar = (shipments.sparkSession.range(1).select(F.explode(days).alias("date"))
                .withColumn("latest_status", F.explode(F.array(*[F.lit(s) for s in SHIPMENT_STATES]))))
    running = (Window.partitionBy("latest_status").orderBy("date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (calendar.join(deltas, ["date", "latest_status"], "left")
            .withColumn("shipments", F.sum(F.coalesce("d", F.lit(0))).over(running).cast("bigint"))
            .filter(F.col("shipments") > 0)
            .select("date", "latest_status", "shipments"))


def channel_spend_weekly(spend_current: DataFrame) -> DataFrame:
    """Weekly spend per channel and its share of the week's total over all channels."""
    weekly = (spend_current.groupBy(week_start("spend_date").alias("week_start"), "channel")
              .agg(F.sum(F.col("spend_amount").cast(CENTS)).alias("_spend")))
    total = F.sum("_spend").over(Window.partitionBy("week_start"))
    return weekly.select("week_start", "channel", F.col("_spend").cast("double").alias("spend_try"),
                         F.when(total != 0, F.col("_spend").cast("double") / total.cast("double"))
                         .alias("share_of_week"))


def spend_restatements(cells: DataFrame) -> DataFrame:
    """Sheet cells that a later load reported with a different amount."""
    loads = cells.select("channel", "spend_date", "load_date", "spend_amount").distinct()
    grouped = (loads.groupBy("channel", "spend_date")
               .agg(F.count_distinct("load_date").alias("loads"),
                    F.count_distinct("spend_amount").alias("_amounts"),
                    F.min(F.struct("load_date", "spend_amount")).alias("_first"),
                    F.max(F.struct("load_date", "spend_amount")).alias("_last")))
    return (grouped.filter((F.col("loads") >= 2) & (F.col("_amounts") > 1))
            .select("channel", "spend_date", "loads",
                    F.col("_first.spend_amount").alias("first_amount"),
                    F.col("_last.spend_amount").alias("last_amount"),
                    (F.col("_last.spend_amount") - F.col("_first.spend_amount")).alias("change")))


def order_outcomes_monthly(fact_current: DataFrame) -> DataFrame:
    """Per order month: orders by their current status, and the share that was paid for.

    Statuses compare exactly as exported, so a 'Paid' spelling counts as other.
    """
    status = F.col("payment_status")
    return (fact_current.filter(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(status == F.lit("paid")).cast("bigint").alias("paid"),
                 F.count_if(status == F.lit("DELIVERED")).cast("bigint").alias("delivered"),
                 F.count_if(status == F.lit("pending")).cast("bigint").alias("pending"),
                 F.count_if(status == F.lit("cancelled")).cast("bigint").alias("cancelled"),
                 F.count_if(status == F.lit("refunded")).cast("bigint").alias("refunded"),
                 F.count_if(status.isNull() | ~status.isin("paid", "DELIVERED", "pending", "cancelled",
                                                            "refunded")).cast("bigint").alias("other"))
            .withColumn("paid_share", (F.col("paid") + F.col("delivered")) / F.col("orders")))
