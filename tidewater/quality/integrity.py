"""Referential and document integrity reports over the export histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import datetime_from_parts
from tidewater.functions.documents import is_valid_json, repair_document
from tidewater.models.facts import PAID_STATUSES
from tidewater.operators.versions import latest_version

DATE_KEYS_PATTERN = r"'(collectDate|deliveryDate)': datetime\.datetime\(([^)]*)\)"


def invalid_shipment_datetimes(shipments: DataFrame) -> DataFrame:
    """Collect or delivery date-times whose parts form no valid date-time."""
    calls = F.arrays_zip(F.regexp_extract_all("details", F.lit(DATE_KEYS_PATTERN), 1).alias("field"),
                         F.regexp_extract_all("details", F.lit(DATE_KEYS_PATTERN), 2).alias("args"))
    found = shipments.select(F.col("_id").alias("shipment_id"), "ingest_date",
                             F.explode(calls).alias("_c"))
    return (found.select("shipment_id", "ingest_date", F.col("_c.field").alias("field"),
                         F.col("_c.args").alias("args"))
            .filter(datetime_from_parts("args").isNull())
            .dropDuplicates(["shipment_id", "ingest_date", "field"]))


def orphan_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments naming an order id that no order export carries."""
    per_shipment = shipments.groupBy(F.col("_id").alias("shipment_id")).agg(
        F.max("_order").alias("order_id"), F.min("ingest_date").alias("first_ingest_date"))
    known = orders.select(F.col("_id").alias("_oid")).distinct()
    return (per_shipment.filter(F.col("order_id").isNotNull())
            .join(known, F.col("order_id") == F.col("_oid"), "left_anti"))


def orders_without_shipment(fact_current: DataFrame, shipments: DataFrame) -> DataFrame:
    """Paid or delivered orders (latest state) for which no shipment was ever exported."""
    shipped = shipments.select(F.col("_order").alias("_oid")).filter(F.col("_oid").isNotNull()).distinct()
    paid = fact_current.filter(F.col("payment_status").isin(*PAID_STATUSES))
    return (paid.join(shipped, F.col("order_id") == F.col("_oid"), "left_anti")
            .select("order_id", "customer_id", "payment_status", "order_date",
                    F.col("ingest_date").alias("last_ingest_date")))


def address_geo_integrity(addresses: DataFrame, neighborhoods: DataFrame, cities: DataFrame) -> DataFrame:
    """(address_id, user_id, problem) for missing, unknown or inconsistent geography."""
    addr = latest_version(addresses, columns=["_user", "_neighborhood", "_city", "_state", "_country"])
    nbhd = latest_version(neighborhoods, columns=["_city"]).select(F.col("_id").alias("_nid"), F.col("_city").alias("_ncity"))
    city = latest_version(cities, columns=["_state", "_country"]).select(F.col("_id").alias("_cid"), F.col("_state").alias("_cstate"),
                                         F.col("_country").alias("_ccountry"))
    joined = (addr.join(nbhd, addr["_neighborhood"] == nbhd["_nid"], "left")
              .join(city, addr["_city"] == city["_cid"], "left"))
    known_n, known_c = F.col("_nid").isNotNull(), F.col("_cid").isNotNull()
    problems = F.array(
        F.when(F.col("_neighborhood").isNull(), F.lit("no_neighborhood")),
        F.when(F.col("_neighborhood").isNotNull() & ~known_n, F.lit("unknown_neighborhood")),
        F.when(~known_c, F.lit("unknown_city")),
        F.when(known_n & ~F.col("_ncity").eqNullSafe(F.col("_city")), F.lit("city_mismatch")),
        F.when(known_c & ~F.col("_cstate").eqNullSafe(F.col("_state")), F.lit("state_mismatch")),
        F.when(known_c & ~F.col("_ccountry").eqNullSafe(F.col("_country")), F.lit("country_mismatch")))
    return (joined.select(F.col("_id").alias("address_id"), F.col("_user").alias("user_id"),
                          F.explode(F.array_compact(problems)).alias("problem")))


def cross_user_delivery_orders(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders (latest state) delivered to an address whose latest owner is another user."""
    current = latest_version(orders, columns=["_user", "_deliveryAddress"]).filter(F.col("_deliveryAddress").isNotNull())
    owners = latest_version(addresses, columns=["_user"]).select(F.col("_id").alias("address_id"),
                                              F.col("_user").alias("address_user_id"))
    return (current.join(owners, current["_deliveryAddress"] == owners["address_id"])
            .filter(F.col("_user").isNotNull() & F.col("address_user_id").isNotNull()
                    & (F.col("_user") != F.col("address_user_id")))
            .select(F.col("_id").alias("order_id"), F.col("_user").alias("order_user_id"),
                    "address_id", "address_user_id"))


# Document columns checked per table.
DOCUMENT_COLUMNS = {
    "shop_orders": ("price", "subscriptions"),
    "subscriptions": ("products",),
    "shipments": ("details", "label"),
}


def malformed_documents(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with a non-NULL document that is not valid JSON after repair."""
    parts = [df.filter(F.col(c).isNotNull() & ~is_valid_json(repair_document(c)))
             .select(F.lit(table).alias("source_table"), F.col("_id").alias("record_id"),
                     "ingest_date", F.lit(c).alias("document_column"), F.col(c).alias("raw_text"))
             for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["source_table", "record_id", "ingest_date", "document_column"])


def split_malformed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose checked documents are all NULL or valid, unchanged."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & (F.col(c).isNull() | is_valid_json(repair_document(c)))
    return df.filter(ok)


def quarantine_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [malformed_documents(tables[t], t, cols) for t, cols in DOCUMENT_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
