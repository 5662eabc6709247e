"""Streaming jobs: current-state daily revenue, new subscriptions, shipment status, and
continuous landing of CSV drops into the order stage table.

Each ``start_*`` function takes a streaming DataFrame (or a folder to watch), an output
path and a checkpoint path, both on shared storage, and returns the running query;
``read_*`` returns the current result from the output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.dates import utc_date_from_text
from tidewater.models.facts import DELIVERED_STATUS, fact_order, fact_shipment
from tidewater.sources.landing import CSV_OPTIONS
from tidewater.streaming.latest import SIGN, latest_version_changes
from tidewater.streaming.sinks import (fold_into_table, latest_table_version, read_upserted,
                                       upsert_changes)

DAY = "ingest_date"


def _trigger(writer, once: bool, interval: str | None):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval or "1 minute")


# Below an output table: the newest version of every record, which readers of the table skip.
NEWEST = "_newest"


def order_contributions(orders: DataFrame) -> DataFrame:
    """What each order export adds to its day: net revenue in cents and whether it is delivered."""
    return fact_order(orders).select(
        "order_id", DAY, "order_date",
        F.round(F.coalesce("net_revenue", F.lit(0.0)) * 100).cast("bigint").alias("net_cents"),
        F.coalesce(F.col("payment_status") == F.lit(DELIVERED_STATUS), F.lit(False)).cast("int").alias("delivered"))


def revenue_changes(changes: DataFrame) -> DataFrame:
    """Signed per-day changes of net revenue (in cents), delivered orders and orders."""
    sign = F.col(SIGN)
    return changes.filter(F.col("order_date").isNotNull()).select(
        F.col("order_date").alias("date"), (sign * F.col("net_cents")).alias("net_cents"),
        (sign * F.col("delivered")).cast("bigint").alias("delivered"), sign.cast("bigint").alias("orders"))


def start_revenue_daily(orders: DataFrame, output: str, checkpoint: str,
                        once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Maintain daily net revenue in which an order's newer export replaces the older."""
    fold = fold_into_table(output, ["date"], ["net_cents", "delivered", "orders"],
                           keep=lambda df: df.filter(F.col("orders") > 0))

    def update(batch: DataFrame, batch_id: int) -> None:
        fold(revenue_changes(latest_version_changes(batch, batch_id, f"{output}/{NEWEST}", "order_id", DAY)), batch_id)

    writer = order_contributions(orders).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, once, interval).start()


def read_revenue_daily(spark: SparkSession, output: str) -> DataFrame:
    table = latest_table_version(spark, output)
    if table is None:
        return spark.createDataFrame([], "date date, daily_net_revenue_try double, delivered_orders_count bigint")
    return table.select("date", (F.col("net_cents") / 100.0).alias("daily_net_revenue_try"),
                        F.col("delivered").cast("bigint").alias("delivered_orders_count"))


def new_subscription_changes(changes: DataFrame) -> DataFrame:
    """Signed changes of the number of subscriptions per start date."""
    return changes.filter(F.col("start").isNotNull()).select(
        F.col("start").alias("date"), F.col(SIGN).cast("bigint").alias("new_subscriptions"))


def start_new_subscribers_daily(subscriptions: DataFrame, output: str, checkpoint: str,
                                once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Maintain new subscriptions per start date, each subscription counted once."""
    fold = fold_into_table(output, ["date"], ["new_subscriptions"],
                           keep=lambda df: df.filter(F.col("new_subscriptions") > 0))

    def update(batch: DataFrame, batch_id: int) -> None:
        fold(new_subscription_changes(latest_version_changes(batch, batch_id, f"{output}/{NEWEST}", "_id", DAY)), batch_id)

    starts = subscriptions.select("_id", DAY, utc_date_from_text("startDate").alias("start"))
    writer = starts.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _trigger(writer, once, interval).start()


def read_new_subscribers_daily(spark: SparkSession, output: str) -> DataFrame:
    table = latest_table_version(spark, output)
    if table is None:
        return spark.createDataFrame([], "date date, new_subscriptions bigint")
    return table.select("date", F.col("new_subscriptions").cast("bigint"))


SHIPMENT_COLUMNS = ("shipment_id", "order_id", "latest_status", "delivered_at", "carrier", DAY)


def start_shipment_latest_status(shipments: DataFrame, output: str, checkpoint: str,
                                 once: bool = True, interval: str | None = None,
                                 compact_every: int = 10) -> StreamingQuery:
    """Upsert every shipment's newest version into a table keyed by shipment id.

    A streaming aggregate keeps each shipment's newest version and hands on those that a
    batch touched; the sink appends them and periodically compacts them into a base snapshot
    (see :func:`tidewater.streaming.sinks.upsert_changes`).
    """
    fields = [DAY, "order_id", "latest_status", "delivered_at", "carrier"]
    newest = fact_shipment(shipments).groupBy("shipment_id").agg(F.max(F.struct(*fields)).alias("_v"))
    sink = upsert_changes(output, "shipment_id", DAY, compact_every)
    writer = (newest.select("shipment_id", "_v.*").writeStream.outputMode("update")
              .foreachBatch(sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, once, interval).start()


def read_shipment_latest_status(spark: SparkSession, output: str) -> DataFrame:
    current = read_upserted(spark, output, "shipment_id", DAY)
    if current is None:
        return spark.createDataFrame([], "shipment_id string, order_id string, latest_status string, "
                                         "delivered_at timestamp_ntz, carrier string, ingest_date date")
    return current.select(*SHIPMENT_COLUMNS)


_DAY_IN_PATH = r"/(\d{4}-\d{2}-\d{2})/[^/]+$"


def start_stage_csv_stream(spark: SparkSession, watch_glob: str, schema: T.StructType | str,
                           target: str, checkpoint: str, files_per_trigger: int | None = None,
                           once: bool = True, interval: str | None = None) -> StreamingQuery:
    """Land CSV files arriving under ``watch_glob`` into a day-partitioned stage table.

    The load day comes from each file's folder name (``<day>/<table>.csv``). The file
    sink records committed files in the target's metadata log and the source records
    processed files in the checkpoint, so a restarted stream lands each file once.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.csv(watch_glob)
    day = F.regexp_extract(F.col("_metadata.file_path"), _DAY_IN_PATH, 1).cast("date")
    writer = (stream.withColumn(DAY, day).writeStream.format("parquet").partitionBy(DAY)
              .option("path", target).option("checkpointLocation", checkpoint))
    return _trigger(writer, once, interval).start()
