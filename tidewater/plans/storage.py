"""All warehouse tables stored for fast lookups, with a report of how their files are laid out.

The operational tables are written first and everything else is built from them as stored. Each
table's rows are arranged by the columns that it is looked up by, so a selective read skips the
files whose value range lies elsewhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.models import dimensions, facts, marts, ods
from tidewater.plans.warehouse import ODS_TABLES, load_sources, run_together
from tidewater.sources.sinks import DAY, clustered_write, file_layout

#: Columns that each table is arranged by, the lookup column first; a day partition precedes them
#: in the tables that have one.
LAYOUT = {
    **{name: (columns, DAY) for name, (_, _, columns) in ODS_TABLES.items()},
    "ods_marketing_spend": (("spend_date", "channel"), None),
    "dim_customer": (("customer_id", "city_name", "state_name"), None),
    "dim_subscription": (("subscription_id", "customer_id"), None),
    "fact_order": (("order_date", "order_id", "customer_id"), DAY),
    "fact_shipment": (("shipment_id", "order_id", "latest_status"), DAY),
    "fact_marketing_spend": (("date", "channel"), None),
    "mart_revenue_daily": (("date",), None),
    "mart_subscriptions_daily": (("date",), None),
    "mart_acquisition_efficiency": (("date",), None),
}

# Tables whose rows are parsed from documents or unpivoted, which takes longer than storing them.
_COMPUTED_ONCE = ("ods_shipments", "ods_marketing_spend", "fact_order")

# Names that the dimensions read, by those of the operational tables, in the order of the
# customer dimension's inputs.
_STAGE_NAMES = {
    "ods_users": {"user_id": "_id", "created_at_timestamp": "createdAt"},
    "ods_orders": {"order_id": "_id", "user_id": "_user", "created_at_timestamp": "createdAt", "price_json_string": "price"},
    "ods_subscriptions": {},
    "ods_addresses": {"address_id": "_id", "user_id": "_user", "city_id": "_city", "state_id": "_state",
                      "country_id": "_country", "neighborhood_id": "_neighborhood"},
    "ods_cities": {"city_id": "_id", "city_name": "name"},
    "ods_states": {"state_id": "_id", "state_name": "name"},
    "ods_countries": {"country_id": "_id", "country_name": "name"},
    "ods_neighborhoods": {"neighborhood_id": "_id", "neighborhood_name": "name"},
}


def store_models(spark: SparkSession, stage_root: str, target: str, as_of: str) -> DataFrame:
    """Write all tables below ``target`` and return one row of layout figures per table.

    A table without rows is stored and reported, too. ``overlapping_files`` counts files that a
    lookup of one value may have to read besides another one.
    """
    target = target.rstrip("/")
    source = load_sources(spark, stage_root)
    stored: dict[str, DataFrame] = {}

    def store(tables: dict[str, DataFrame]) -> None:
        def write(name: str, table: DataFrame) -> DataFrame:
            columns, partition = LAYOUT[name]
            clustered_write(table, f"{target}/{name}", columns, partition, compute_once=name in _COMPUTED_ONCE)
            return spark.read.schema(table.schema).parquet(f"{target}/{name}")
        stored.update(run_together({name: lambda name=name, table=table: write(name, table) for name, table in tables.items()}))

    store({name: build(source[stage]) for name, (stage, build, _) in ODS_TABLES.items()}
          | {"ods_marketing_spend": ods.ods_marketing_spend(source["marketing_spend"])})
    staged = {name: stored[name].withColumnsRenamed(names) for name, names in _STAGE_NAMES.items()}
    store({"dim_customer": dimensions.dim_customer(*staged.values()),
           "dim_subscription": dimensions.dim_subscription(staged["ods_subscriptions"]),
           "fact_order": facts.fact_order(staged["ods_orders"]),
           "fact_shipment": facts.fact_shipment_from_ods(stored["ods_shipments"]),
           "fact_marketing_spend": facts.fact_marketing_spend_from_ods(stored["ods_marketing_spend"])})
    store({"mart_revenue_daily": marts.mart_revenue_daily(stored["fact_order"]),
           "mart_subscriptions_daily": marts.mart_subscriptions_daily(stored["dim_subscription"], as_of)})
    store({"mart_acquisition_efficiency": marts.mart_acquisition_efficiency(
        stored["ods_marketing_spend"], stored["mart_subscriptions_daily"])})
    return reduce(DataFrame.unionByName, [
        file_layout(stored[name], columns[0], partition).select(F.lit(name).alias("table_name"), "*")
        for name, (columns, partition) in LAYOUT.items()])
