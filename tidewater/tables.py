"""Names, schemas and readers of the stage tables.

A stage table is stored at ``<root>/<table>.parquet``: either one Parquet file that
already carries ``ingest_date`` or a folder partitioned by ``ingest_date=YYYY-MM-DD``
as written by :mod:`tidewater.sources.landing`. ``spark.read.parquet`` reads both, so
every job takes the stage root folder as its argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten sources exported by the shop, in dependency order (geography first).
STAGE_TABLES = (
    "countries", "states", "cities", "neighborhoods", "users",
    "addresses", "subscriptions", "shop_orders", "shipments", "marketing_spend",
)

# Column schemas of the exports as landed, without ``ingest_date``. Everything is text
# except the subscription flags and quantity. The spend sheet is wide: ``Channel`` and
# one text column per day, so its schema comes from each file's header.
STAGE_SCHEMAS = {
    "countries": "_id string, name string",
    "states": "_country string, _id string, name string",
    "cities": "_id string, name string, _state string, _country string",
    "neighborhoods": "_id string, name string, _city string, _country string, postalCode string",
    "users": "_id string, createdAt string",
    "addresses": ("_id string, _user string, _city string, _state string, _country string, "
                  "_neighborhood string, invoiceType string"),
    "subscriptions": ("_id string, _user string, createdAt string, isActive boolean, "
                      "isSkip boolean, nextOrderDate string, startDate string, "
                      "totalQuantity bigint, products string"),
    "shop_orders": ("_id string, _user string, _deliveryAddress string, _invoiceAddress string, "
                    "createdAt string, oneTimePurchase string, status string, price string, "
                    "subscriptions string"),
    "shipments": "_id string, _order string, _user string, details string, label string",
    "marketing_spend": None,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stage table (or any table stored by the library) from ``root``.

    The spend sheet gains day columns from load to load, so its files' schemas are merged;
    all other tables have one schema, which a single footer gives.
    """
    merged = str(name == "marketing_spend").lower()
    return spark.read.option("mergeSchema", merged).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
