"""Customer and subscription dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import instant_from_text, utc_date, utc_date_from_text
from tidewater.operators.versions import latest_row_per_group, latest_version


def subscription_status() -> Column:
    """'inactive' when isActive is false, else 'skipped' when isSkip is true, else
    'active' when isActive is true, else 'unknown'; NULL flags fall through."""
    return (F.when(F.col("isActive") == F.lit(False), F.lit("inactive"))
            .when(F.col("isSkip") == F.lit(True), F.lit("skipped"))
            .when(F.col("isActive") == F.lit(True), F.lit("active"))
            .otherwise(F.lit("unknown")))


def subscription_rows(subscriptions: DataFrame) -> DataFrame:
    """Dimension columns for each subscription export row (no deduplication)."""
    return subscriptions.select(
        F.col("_id").alias("subscription_id"), F.col("_user").alias("customer_id"),
        subscription_status().alias("status"),
        utc_date_from_text("startDate").alias("start_date"),
        F.when(F.col("isActive") == F.lit(False), F.col("ingest_date")).alias("end_date"),
        "ingest_date")


def dim_subscription(subscriptions: DataFrame) -> DataFrame:
    """Current subscription dimension: each id from its latest load (key subscription_id).

    Equals merging every load day's batch by id in load order, which
    :func:`tidewater.sources.sinks.merge_upsert` does incrementally.
    """
    return subscription_rows(latest_version(
        subscriptions, columns=["_user", "isActive", "isSkip", "startDate"]))


def _latest_address(addresses: DataFrame) -> DataFrame:
    """Per user, the address with the greatest ingest_date, then the greatest _id."""
    return latest_row_per_group(
        addresses.filter(F.col("_user").isNotNull()), ["_user"],
        [F.col("ingest_date").desc(), F.col("_id").desc()])


def _order_span(orders: DataFrame) -> DataFrame:
    """Per user: earliest and latest order instants and the number of order rows.

    Aggregated before any join, so a user with a huge share of orders is reduced
    map-side to one row and never skews a join.
    """
    instant = instant_from_text("createdAt")
    return (orders.filter(F.col("_user").isNotNull())
            .groupBy(F.col("_user").alias("_cust"))
            .agg(F.min(instant).alias("_first"), F.max(instant).alias("_last"),
                 F.count(F.lit(1)).alias("_orders")))


def _subscriber_flag(subscriptions: DataFrame) -> DataFrame:
    return (subscriptions.filter(F.col("_user").isNotNull())
            .groupBy(F.col("_user").alias("_subuser"))
            .agg(F.bool_or("isActive").alias("_any_active")))


def _customer_dimension(users: DataFrame, orders: DataFrame, subscriptions: DataFrame,
                        addresses: DataFrame, cities: DataFrame, states: DataFrame,
                        countries: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    addr = _latest_address(addresses).select(
        F.col("_user").alias("_auser"), F.col("_city").alias("_acity"),
        F.col("_state").alias("_astate"), F.col("_country").alias("_acountry"),
        F.col("_neighborhood").alias("_anbhd"))

    def names(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(F.col("_id").alias(key), F.col("name").alias(name))

    # Joins on the customer key come first and share one partitioning; the geography
    # lookups follow, the small ones broadcast once adaptive execution sees their size.
    joined = (users.select(F.col("_id").alias("customer_id"),
                           utc_date_from_text("createdAt").alias("created_at_date"))
              .join(addr, F.col("customer_id") == F.col("_auser"), "left")
              .join(_order_span(orders), F.col("customer_id") == F.col("_cust"), "left")
              .join(_subscriber_flag(subscriptions), F.col("customer_id") == F.col("_subuser"), "left")
              .join(names(cities, "_cid", "city_name"), F.col("_acity") == F.col("_cid"), "left")
              .join(names(states, "_sid", "state_name"), F.col("_astate") == F.col("_sid"), "left")
              .join(names(countries, "_kid", "country_name"),
                    F.col("_acountry") == F.col("_kid"), "left")
              .join(names(neighborhoods, "_nid", "neighborhood_name"),
                    F.col("_anbhd") == F.col("_nid"), "left"))
    return joined.select(
        "customer_id", "created_at_date", "city_name", "state_name", "country_name",
        "neighborhood_name", utc_date("_first").alias("first_order_date"),
        utc_date("_last").alias("last_order_date"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("_any_active", F.lit(False)).alias("is_active_subscriber"))


def dim_customer(users: DataFrame, orders: DataFrame, subscriptions: DataFrame,
                 addresses: DataFrame, cities: DataFrame, states: DataFrame,
                 countries: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Customer dimension over every landed row, snapshots not deduplicated.

    Repeated user rows repeat, and several geography versions of one id multiply the
    customer's row, as the published model defines it; ``total_orders`` counts every
    order version. Use :func:`dim_customer_current` for one row per customer.
    """
    return _customer_dimension(users, orders, subscriptions, addresses, cities, states,
                               countries, neighborhoods)


def dim_customer_row_counts(users: DataFrame, addresses: DataFrame, cities: DataFrame, states: DataFrame,
                            countries: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """``customer_id`` and the ``occurrences`` it has in :func:`dim_customer`.

    Geography rows are counted per id and the counts multiplied, so the repeated rows of the
    dimension are never built.
    """
    counted = (users.filter(F.col("_id").isNotNull()).groupBy(F.col("_id").alias("customer_id"))
               .agg(F.count(F.lit(1)).alias("occurrences"))
               .join(_latest_address(addresses).select("_user", "_city", "_state", "_country", "_neighborhood"),
                     F.col("customer_id") == F.col("_user"), "left"))
    for column, places in (("_city", cities), ("_state", states), ("_country", countries),
                           ("_neighborhood", neighborhoods)):
        versions = places.groupBy(F.col("_id").alias(column)).agg(F.count(F.lit(1)).alias("_versions"))
        counted = (counted.join(versions, column, "left")
                   .withColumn("occurrences", F.col("occurrences") * F.coalesce("_versions", F.lit(1)))
                   .drop("_versions"))
    return counted.select("customer_id", "occurrences")


def dim_customer_current(users: DataFrame, orders: DataFrame, subscriptions: DataFrame,
                         addresses: DataFrame, cities: DataFrame, states: DataFrame,
                         countries: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Customer dimension from the latest version of every record (key customer_id).

    After reduction every order id appears once, so ``total_orders`` counts distinct
    orders of the user.
    """
    return _customer_dimension(
        latest_version(users, columns=["createdAt"]),
        latest_version(orders, columns=["_user", "createdAt"]),
        latest_version(subscriptions, columns=["_user", "isActive"]),
        latest_version(addresses, columns=["_user", "_city", "_state", "_country", "_neighborhood"]),
        *[latest_version(g, columns=["name"]) for g in (cities, states, countries, neighborhoods)])
