"""Key, relationship, freshness and duplicate checks on stage tables and models.

Checks return violations, so an empty result (or a zero count) is a pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_date_from_text

WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48


def repeated_keys(counts: DataFrame, model: str, column: str) -> DataFrame:
    """The keys of ``counts`` (``column`` and its ``occurrences``) that occur more than once."""
    return (counts.filter(F.col("occurrences") > 1)
            .select(F.lit(model).alias("model"), F.lit(column).alias("key_column"),
                    F.col(column).alias("key_value"), "occurrences"))


def check_unique(df: DataFrame, model: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return repeated_keys(counts, model, column)


def count_nulls(df: DataFrame, model: str, column: str) -> DataFrame:
    """One row: how many rows have ``column`` NULL.

    The rows are filtered before they are counted, so the condition reaches the scan.
    """
    return df.filter(F.col(column).isNull()).agg(F.count(F.lit(1)).alias("null_rows")).select(
        F.lit(model).alias("model"), F.lit(column).alias("key_column"), "null_rows")


def orphan_references(child: DataFrame, child_key: str, parent: DataFrame,
                      parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``child_key`` matches no ``parent_key``.

    The parent side is reduced to its distinct keys first, so the anti-join shuffles
    one row per parent whatever the parent's size.
    """
    keys = parent.select(F.col(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return (child.filter(F.col(child_key).isNotNull())
            .join(keys, F.col(child_key) == F.col("_pk"), "left_anti"))


def order_customer_violations(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """(order_id, customer_id, rows) of order rows whose customer is not in the dimension."""
    pairs = (fact.filter(F.col("customer_id").isNotNull())
             .groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("rows")))
    return orphan_references(pairs, "customer_id", dim_customer, "customer_id")


def _epoch_seconds(moment: str) -> int:
    t = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp())


def source_freshness(tables: Mapping[str, DataFrame], now: str) -> DataFrame:
    """Per source: newest ingest_date, whole hours since its UTC midnight, and status."""
    now_s = _epoch_seconds(now)
    rows = []
    for name, df in tables.items():
        newest = df.agg(F.max("ingest_date").alias("max_ingest_date"))
        age = F.floor((F.lit(now_s) - F.unix_date("max_ingest_date").cast("bigint") * 86400) / 3600)
        rows.append(newest.select(
            F.lit(name).alias("source_table"), "max_ingest_date", age.cast("bigint").alias("age_hours")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    status = (F.when(F.col("age_hours").isNull() | (F.col("age_hours") > ERROR_AFTER_HOURS), "error")
              .when(F.col("age_hours") > WARN_AFTER_HOURS, "warn").otherwise("pass"))
    return out.withColumn("status", status)


def duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: total rows, distinct rows over all columns, and exact repeats.

    Rows are grouped by a 256-bit digest of their values, written as a JSON list so that NULL
    differs from any text and no two rows run together; documents never cross the shuffle.
    """
    parts = []
    for name, df in tables.items():
        values = F.to_json(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns]))
        digests = df.select(F.unhex(F.sha2(values, 256)).alias("_row"))
        grouped = digests.groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("source_table"), "total_rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def export_lag(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: records by days between creation and first load (NULL a group)."""
    parts = []
    for name, df in tables.items():
        first = df.groupBy("_id").agg(F.min(F.struct("ingest_date", "createdAt")).alias("_f"))
        lag = F.datediff(F.col("_f.ingest_date"), utc_date_from_text(F.col("_f.createdAt")))
        parts.append(first.groupBy(lag.cast("int").alias("lag_days"))
                     .agg(F.count(F.lit(1)).alias("records"))
                     .select(F.lit(name).alias("source_table"), "lag_days", "records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
