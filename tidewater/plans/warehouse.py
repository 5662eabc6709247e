"""End-to-end warehouse refresh: stage tables to ODS, dimensions, facts, marts, KPI view.

Each layer is written before the next reads it, so every step starts from stored
tables rather than from one ever-growing plan. Day-partitioned tables load
incrementally (see :mod:`tidewater.plans.incremental`); the subscription dimension is
merged by key; small or whole-history tables are rebuilt. Marketing spend enters the
marts once per channel and day, from the newest sheet load.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.models import dimensions, facts, marts, ods
from tidewater.plans.incremental import refresh_incremental
from tidewater.sources.sinks import (clustered_write, merge_upsert, publish_view,
                                     read_current_version, write_new_version)
from tidewater.tables import STAGE_TABLES, read_table

# ODS table name -> (stage table, cleansing function, clustering columns); each is loaded
# by day partition and its files are sorted by the clustering columns within each day.
ODS_TABLES = {
    "ods_countries": ("countries", ods.ods_countries, ("country_id",)),
    "ods_states": ("states", ods.ods_states, ("state_id", "country_id")),
    "ods_cities": ("cities", ods.ods_cities, ("city_id", "state_id", "country_id")),
    "ods_neighborhoods": ("neighborhoods", ods.ods_neighborhoods, ("neighborhood_id", "city_id")),
    "ods_users": ("users", ods.ods_users, ("user_id",)),
    "ods_addresses": ("addresses", ods.ods_addresses, ("address_id", "user_id", "city_id", "state_id")),
    "ods_subscriptions": ("subscriptions", ods.ods_subscriptions, ("_user", "_id")),
    "ods_orders": ("shop_orders", ods.ods_orders, ("order_id", "user_id", "status")),
    "ods_shipments": ("shipments", ods.ods_shipments, ("shipment_id", "order_id", "user_id")),
}


# Independent table writes submitted to Spark at the same time within one layer.
PARALLEL_WRITES = 6


class SourceLoadError(RuntimeError):
    """A stage table could not be read; no model or mart is written."""


def run_together(steps: dict[str, Callable[[], object]], workers: int = PARALLEL_WRITES) -> dict:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure.

    Small tables and single-day loads use few tasks each, so one layer's writes
    submitted together keep the cluster busy instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def load_sources(spark: SparkSession, stage_root: str) -> dict[str, DataFrame]:
    """Every stage table, or :class:`SourceLoadError` naming those that fail to load."""
    tables, failed = {}, []
    for name in STAGE_TABLES:
        try:
            df = read_table(spark, stage_root, name)
            df.schema  # resolves the scan: a missing or unreadable table fails here
            if "ingest_date" not in df.columns:
                raise ValueError("no ingest_date column")
            tables[name] = df
        except (AnalysisException, ValueError) as exc:
            failed.append(f"{name}: {str(exc).splitlines()[0]}")
    if failed:
        raise SourceLoadError("; ".join(failed))
    return tables


def refresh_ods(spark: SparkSession, stage_root: str, ods_root: str,
                through: str | None = None, names=tuple(ODS_TABLES)) -> dict[str, list]:
    """Incrementally load the day-partitioned ODS tables; returns days written per table."""
    def step(name):
        source, fn, cluster = ODS_TABLES[name]
        return lambda: refresh_incremental(read_table(spark, stage_root, source), fn,
                                           f"{ods_root.rstrip('/')}/{name}", through, cluster)
    return run_together({name: step(name) for name in names})


def refresh_dim_subscription(subscriptions: DataFrame, target: str) -> DataFrame:
    """Merge subscription loads newer than the dimension's newest day into it, by id.

    Each day's batch is reduced to the newest row per id, matched rows are replaced and
    new ones inserted; the merged table is written as a new version of ``target``.
    """
    spark = subscriptions.sparkSession
    current = read_current_version(spark, target)
    batch = subscriptions
    if current is not None:
        mark = current.agg(F.max("ingest_date")).collect()[0][0]
        if mark is not None:
            batch = subscriptions.filter(F.col("ingest_date") > F.lit(mark))
    merged = merge_upsert(current, dimensions.subscription_rows(batch), "subscription_id")
    return write_new_version(merged, target, ("subscription_id", "customer_id"))


def refresh_warehouse(spark: SparkSession, stage_root: str, warehouse_root: str,
                      as_of: str, price: int = marts.DEFAULT_PRICE) -> DataFrame:
    """Refresh every layer below ``warehouse_root`` and return the published KPI row.

    Every document is parsed once: an order's in its fact, a shipment's for the ODS table that
    the shipment fact is then built from. What needs no parsed document is built beside the
    ODS tables, from the stage tables, instead of waiting for them.
    """
    root = warehouse_root.rstrip("/")
    src = load_sources(spark, stage_root)
    customer_inputs = [src[n] for n in ("users", "shop_orders", "subscriptions", "addresses",
                                        "cities", "states", "countries", "neighborhoods")]

    def store(df: DataFrame, name: str, *cluster_by: str) -> None:
        clustered_write(df, f"{root}/{name}", cluster_by)

    built = run_together({
        "ods": lambda: refresh_ods(spark, stage_root, f"{root}/ods"),
        "ods_marketing_spend": lambda: store(ods.ods_marketing_spend(src["marketing_spend"]),
                                             "ods/ods_marketing_spend", "channel", "spend_date"),
        "dim_customer": lambda: store(dimensions.dim_customer_current(*customer_inputs),
                                      "dim/dim_customer", "customer_id", "city_name", "state_name"),
        "dim_subscription": lambda: refresh_dim_subscription(src["subscriptions"],
                                                             f"{root}/dim/dim_subscription"),
        "fact_order": lambda: refresh_incremental(src["shop_orders"], facts.fact_order,
                                                  f"{root}/fact/fact_order",
                                                  cluster_by=("order_date", "order_id", "customer_id")),
        "marketing_spend_current": lambda: store(facts.marketing_spend_current(src["marketing_spend"]),
                                                 "fact/marketing_spend_current", "spend_date", "channel"),
    })
    dim_sub = built["dim_subscription"]

    shipments, spend_cells, fact_order = (spark.read.parquet(f"{root}/{name}") for name in (
        "ods/ods_shipments", "ods/ods_marketing_spend", "fact/fact_order"))
    run_together({
        "fact_shipment": lambda: refresh_incremental(shipments, facts.fact_shipment_from_ods,
                                                     f"{root}/fact/fact_shipment",
                                                     cluster_by=("shipment_id", "order_id", "latest_status")),
        "fact_marketing_spend": lambda: store(facts.fact_marketing_spend_from_ods(spend_cells),
                                              "fact/fact_marketing_spend", "date", "channel"),
        "mart_revenue_daily": lambda: store(marts.mart_revenue_daily(fact_order), "mart/mart_revenue_daily", "date"),
        "mart_subscriptions_daily": lambda: store(marts.mart_subscriptions_daily(dim_sub, as_of),
                                                  "mart/mart_subscriptions_daily", "date"),
    })
    subs_daily = spark.read.parquet(f"{root}/mart/mart_subscriptions_daily")
    spend = spark.read.parquet(f"{root}/fact/marketing_spend_current")
    store(marts.mart_acquisition_efficiency(spend, subs_daily), "mart/mart_acquisition_efficiency", "date")
    acquisition = spark.read.parquet(f"{root}/mart/mart_acquisition_efficiency")
    kpis = marts.mart_kpis_latest(dim_sub, subs_daily, acquisition, as_of, price)
    return publish_view(kpis, "mart_kpis_latest")
