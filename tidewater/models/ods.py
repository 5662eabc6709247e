"""Operational data store: renamed, repaired copies of the stage tables.

ODS tables keep one row per stage row (repeats and versions included) and add
``ingest_date``; nothing is deduplicated here, that is the job of the models that
need current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import datetime_from_parts
from tidewater.functions.documents import (double_quotes, json_text_fields,
                                           repair_document, unwrap_datetimes)
from tidewater.operators.sheet import cell_amount, unpivot_days


def _rename(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def ods_users(users: DataFrame) -> DataFrame:
    return _rename(users, [("_id", "user_id"), ("createdAt", "created_at_timestamp"),
                           ("ingest_date", "ingest_date")])


def ods_addresses(addresses: DataFrame) -> DataFrame:
    return _rename(addresses, [
        ("_id", "address_id"), ("_user", "user_id"), ("_city", "city_id"),
        ("_state", "state_id"), ("_country", "country_id"),
        ("_neighborhood", "neighborhood_id"), ("invoiceType", "invoice_type"),
        ("ingest_date", "ingest_date")])


def ods_countries(countries: DataFrame) -> DataFrame:
    return _rename(countries, [("_id", "country_id"), ("name", "country_name"),
                               ("ingest_date", "ingest_date")])


def ods_states(states: DataFrame) -> DataFrame:
    return _rename(states, [("_id", "state_id"), ("name", "state_name"),
                            ("_country", "country_id"), ("ingest_date", "ingest_date")])


def ods_cities(cities: DataFrame) -> DataFrame:
    return _rename(cities, [("_id", "city_id"), ("name", "city_name"), ("_state", "state_id"),
                            ("_country", "country_id"), ("ingest_date", "ingest_date")])


def ods_neighborhoods(neighborhoods: DataFrame) -> DataFrame:
    return _rename(neighborhoods, [
        ("_id", "neighborhood_id"), ("name", "neighborhood_name"), ("_city", "city_id"),
        ("_country", "country_id"), ("postalCode", "postal_code"), ("ingest_date", "ingest_date")])


def ods_orders(orders: DataFrame) -> DataFrame:
    """Orders renamed; price gets its quotes swapped, subscriptions its ids unwrapped too."""
    return orders.select(
        F.col("_id").alias("order_id"), F.col("_user").alias("user_id"),
        F.col("_deliveryAddress").alias("delivery_address_id"),
        F.col("_invoiceAddress").alias("invoice_address_id"),
        F.col("createdAt").alias("created_at_timestamp"),
        F.col("oneTimePurchase").alias("is_one_time_purchase"),
        "status", "ingest_date",
        double_quotes("price").alias("price_json_string"),
        repair_document("subscriptions", datetimes=False).alias("subscriptions_json_string"))


def ods_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Raw column names kept; the products document repaired into JSON text."""
    return subscriptions.select(
        "_id", "_user", "createdAt", "isActive", "isSkip", "nextOrderDate", "startDate",
        "totalQuantity", "ingest_date",
        repair_document("products", datetimes=False).alias("products_json_string"))


def shipment_fields(shipments: DataFrame) -> DataFrame:
    """Shipments with ``provider_name``, ``collect_datetime`` and ``delivery_datetime``.

    Details get their ``datetime.datetime(…)`` calls unwrapped and quotes swapped, the
    label its quotes swapped; each is parsed once with ``from_json``. A document that is
    not valid JSON after repair yields NULL fields.
    """
    details = json_text_fields(double_quotes(unwrap_datetimes("details")),
                               "collectDate", "deliveryDate")
    label = json_text_fields(double_quotes("label"), "provider")
    return (shipments
            .withColumn("_details", details)
            .withColumn("_label", label)
            .withColumn("provider_name", F.col("_label.provider"))
            .withColumn("collect_datetime", datetime_from_parts("_details.collectDate"))
            .withColumn("delivery_datetime", datetime_from_parts("_details.deliveryDate"))
            .drop("_details", "_label"))


def ods_shipments(shipments: DataFrame) -> DataFrame:
    parsed = shipment_fields(shipments)
    return parsed.select(
        F.col("_id").alias("shipment_id"), F.col("_order").alias("order_id"),
        F.col("_user").alias("user_id"), "provider_name", "collect_datetime",
        "delivery_datetime", "ingest_date")


def spend_cells(sheet: DataFrame) -> DataFrame:
    """Every non-NULL sheet cell: channel, spend_date, spend_amount and its load date."""
    cells = unpivot_days(sheet)
    return cells.select(F.col("Channel").alias("channel"), F.col("day").alias("spend_date"),
                        cell_amount("cell").alias("spend_amount"),
                        F.col("ingest_date").alias("load_date"))


def ods_marketing_spend(sheet: DataFrame) -> DataFrame:
    """Wide sheet to ``(channel, spend_date, spend_amount)``, every load's cells kept."""
    return spend_cells(sheet).drop("load_date")
