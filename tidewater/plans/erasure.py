"""Erasing customers from the stage tables.

A customer's records are found by id through all their versions, so a version that lost its
customer goes with the others, and by the orders they belong to. What remains may still name an
erased address; that reference is cleared. Nothing else changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.warehouse import run_together
from tidewater.sources.sinks import DAY, overwrite_partitions
from tidewater.tables import read_table, table_path

#: Tables whose records belong to a customer, with the columns that name an address.
OWNED_TABLES = {"addresses": (), "subscriptions": (), "shop_orders": ("_deliveryAddress", "_invoiceAddress"),
                "shipments": ()}
ERASED_TABLES = ("users", *OWNED_TABLES)


class ErasureError(RuntimeError):
    """A cleaned table still holds a customer who was to be erased."""


def _store(ids: DataFrame, path: str) -> DataFrame:
    """Distinct ids written as a table: a later join knows its size and sends it to all tasks only if small."""
    ids.filter("_id IS NOT NULL").distinct().write.mode("overwrite").parquet(path)
    return ids.sparkSession.read.parquet(path)


def records_to_erase(tables: dict[str, DataFrame], requests: DataFrame, work: str) -> dict[str, DataFrame]:
    """Ids of the records that go, for each table; kept below ``work`` as proof of what was erased."""
    ids = {"users": _store(requests.select("_id"), f"{work}/users")}
    wanted = ids["users"].withColumnRenamed("_id", "_user")
    for name in OWNED_TABLES:
        found = tables[name].join(wanted, "_user", "left_semi").select("_id")
        if name == "shipments":
            orders = ids["shop_orders"].withColumnRenamed("_id", "_order")
            found = found.unionByName(tables[name].join(orders, "_order", "left_semi").select("_id"))
        ids[name] = _store(found, f"{work}/{name}")
    return ids


def clear_references(rows: DataFrame, columns: tuple[str, ...], erased: DataFrame) -> DataFrame:
    """``rows`` with references to ``erased`` ids set to NULL, and ``_cleared``, their number per row."""
    cleared = F.lit(0)
    for column in columns:
        gone = erased.select(F.col("_id").alias(column), F.lit(True).alias(f"_gone{column}"))
        rows = rows.join(gone, column, "left")
        cleared = cleared + F.col(f"_gone{column}").isNotNull().cast("int")
    rows = rows.withColumn("_cleared", cleared)
    return rows.select("_cleared", *[
        F.when(F.col(f"_gone{c}").isNull(), F.col(c)).alias(c) if c in columns else c
        for c in rows.columns if not c.startswith("_gone") and c != "_cleared"])


def erase_customers(spark: SparkSession, stage_root: str, requests: DataFrame, target: str) -> DataFrame:
    """Write the five customer tables without the customers in ``requests`` (``_id``) below ``target``.

    Returns, per table and load day of the input, the rows removed and kept and the address
    references cleared. Raises :class:`ErasureError` if a cleaned table still names one of them.
    ``target`` must not be the folder that is read. Repeated rows stay repeated.
    """
    target = target.rstrip("/")
    tables = {name: read_table(spark, stage_root, name) for name in ERASED_TABLES}
    erased = records_to_erase(tables, requests, f"{target}/_erased")
    reports = run_together({name: lambda name=name: _clean(name, tables[name], erased, table_path(target, name))
                            for name in ERASED_TABLES})
    return reduce(DataFrame.unionByName, reports.values())


def _clean(name: str, table: DataFrame, erased: dict[str, DataFrame], path: str) -> DataFrame:
    """Write what stays of one table, check it and count it by load day."""
    kept = table.join(erased[name], "_id", "left_anti")
    marked = clear_references(kept, OWNED_TABLES.get(name, ()), erased["addresses"])
    cleared = marked.filter("_cleared > 0").groupBy(DAY).agg(F.sum("_cleared").alias("references_cleared"))
    overwrite_partitions(marked.select(*table.columns), path)
    left = table.sparkSession.read.schema(table.schema).parquet(path)
    _validate(name, left, erased)
    before = table.groupBy(DAY).agg(F.count(F.lit(1)).alias("_before"))
    after = left.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows_kept"))
    counts = before.join(after, DAY, "left").join(cleared, DAY, "left").fillna(0, ["rows_kept", "references_cleared"])
    return counts.select(F.lit(name).alias("source_table"), DAY, (F.col("_before") - F.col("rows_kept")).alias("rows_removed"),
                         "rows_kept", "references_cleared")


def _validate(name: str, left: DataFrame, erased: dict[str, DataFrame]) -> None:
    """Fail if rows in ``left`` name a customer, an order or an address that was erased."""
    checks = {"_id" if name == "users" else "_user": "users", **{c: "addresses" for c in OWNED_TABLES.get(name, ())}}
    if name == "shipments":
        checks["_order"] = "shop_orders"
    for column, source in checks.items():
        if not left.join(erased[source].withColumnRenamed("_id", column), column, "left_semi").isEmpty():
            raise ErasureError(f"{name}.{column} still names erased {source}")
