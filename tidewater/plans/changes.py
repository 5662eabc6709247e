"""A log of every field that changed between loads, kept up to date by load day."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.versions import distinct_versions, latest_version
from tidewater.plans.incremental import plan_days, record
from tidewater.sources.sinks import DAY, overwrite_partitions
from tidewater.tables import STAGE_TABLES, read_table

#: Tables whose records have an ``_id`` to follow.
LOGGED_TABLES = tuple(t for t in STAGE_TABLES if t != "marketing_spend")


def record_changes(table: DataFrame, name: str, since=None) -> DataFrame:
    """One row per changed field of each record version, and one row ``new`` for its first version.

    With ``since``, only versions loaded on that day or later are reported. Of the older rows, those
    of the same records are looked up and reduced to the version each new one is compared with.
    Copies of a version count once; NULL equals only NULL.
    """
    columns = [c for c in table.columns if c not in ("_id", DAY)]
    versions = table
    if since is not None:
        versions = table.filter(F.col(DAY) >= F.lit(since))
        older = table.filter(F.col(DAY) < F.lit(since)).join(versions.select("_id").distinct(), "_id", "left_semi")
        versions = versions.unionByName(latest_version(older))
    loads = Window.partitionBy("_id").orderBy(DAY)
    fields = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    compared = distinct_versions(versions).select("_id", DAY, fields.alias("_now")).withColumn("_before", F.lag("_now").over(loads))
    if since is not None:
        compared = compared.filter(F.col(DAY) >= F.lit(since))

    def entry(change: str, column, old, new):
        return F.struct(F.lit(change).alias("change"), column.cast("string").alias("column_name"),
                        old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    changed = F.filter(F.array(*[entry("changed", F.lit(c), F.col(f"_before.{c}"), F.col(f"_now.{c}")) for c in columns]),
                       lambda e: ~e["old_value"].eqNullSafe(e["new_value"]))
    nothing = F.lit(None)
    first = F.array(entry("new", nothing, nothing, nothing))
    return (compared.select("_id", DAY, F.explode(F.when(F.col("_before").isNull(), first).otherwise(changed)).alias("_e"))
            .select(F.lit(name).alias("source_table"), F.col("_id").alias("record_id"), DAY, "_e.*"))


def extend_change_log(spark: SparkSession, stage_root: str, target: str, through: str | None = None) -> list:
    """Add the changes of load days that the log at ``target`` lacks, up to ``through``; return those days.

    The log is partitioned by load day. Days are planned before the write and marked finished
    after it, so a run that was stopped is completed by the next one. Finished days older than the
    first missing one are neither read for changes nor rewritten.
    """
    tables = {name: read_table(spark, stage_root, name) for name in LOGGED_TABLES}
    days = plan_days(spark, reduce(DataFrame.unionByName, [t.select(DAY) for t in tables.values()]), target, through)
    if not days:
        return days
    run_id = uuid.uuid4().hex
    record(spark, target, days, "planned", run_id)
    oldest = min(days)
    changes = [record_changes(t.filter(F.col(DAY) <= F.lit(max(days))), name, oldest) for name, t in tables.items()]
    overwrite_partitions(reduce(DataFrame.unionByName, changes), target, cluster_by=("source_table", "record_id"))
    record(spark, target, days, "done", run_id)
    return days


def read_change_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("source_table", "record_id", DAY, "change", "column_name", "old_value", "new_value")
