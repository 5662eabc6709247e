"""Table writes on plain Parquet: full refresh, day-partition overwrite, append of new
days, keyed upsert, clustered layout and published views.

Partitioned writes use dynamic partition overwrite, so a write replaces exactly the
day partitions present in its input and leaves every other day untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DAY = "ingest_date"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def stored_days(spark: SparkSession, path: str, col: str = DAY) -> list:
    """Sorted distinct values of the partition column ``col`` present at ``path``."""
    table = read_if_exists(spark, path)
    if table is None:
        return []
    return sorted(r[0] for r in table.select(col).distinct().collect() if r[0] is not None)


def full_refresh(df: DataFrame, target: str) -> None:
    """Rebuild ``target`` from ``df``."""
    df.write.mode("overwrite").parquet(target)


def balanced_by(df: DataFrame, col: str) -> DataFrame:
    """``df`` with a rebalance on ``col`` before a partitioned write.

    Adaptive execution then splits days too large for one file and merges small ones,
    so each day partition gets a few right-sized files instead of one per input task.
    """
    return df.hint("rebalance", col)


def overwrite_partitions(df: DataFrame, target: str, col: str = DAY,
                         cluster_by: Sequence[str] = ()) -> None:
    """Replace only the ``col`` partitions present in ``df``; create ``target`` if absent.

    Rows are sorted within each task by ``col`` and then ``cluster_by``, so each file
    holds narrow ranges of the clustering keys and Parquet statistics skip row groups
    on lookups by them; the sort also serves the writer's own grouping by partition.
    """
    laid = balanced_by(df, col).sortWithinPartitions(col, *cluster_by)
    (laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(col).parquet(target))


def append_new_days(batch: DataFrame, target: str, col: str = DAY) -> list:
    """Append the days of ``batch`` that ``target`` does not hold yet; return them.

    The target's days are read once (one value per day) and the batch is filtered with
    them as literals, so the scan of the batch prunes partitions already loaded.
    """
    spark = batch.sparkSession
    have = set(stored_days(spark, target, col))
    offered = [r[0] for r in batch.select(col).distinct().collect() if r[0] is not None]
    new_days = sorted(d for d in offered if d not in have)
    if new_days:
        (balanced_by(batch.filter(F.col(col).isin(*new_days)), col).write.mode("append")
         .partitionBy(col).parquet(target))
    return new_days


def merge_upsert(target: DataFrame | None, batch: DataFrame, key: str,
                 order: Sequence[Column] | None = None) -> DataFrame:
    """Target rows whose key the batch lacks, plus the batch's rows; nothing is deleted.

    The batch is first reduced to one row per key: the greatest under ``order``
    (default: greatest ``ingest_date``), ties broken by the whole row so the merge is
    deterministic. Write the result to a new location; a job must not overwrite the
    table it reads.
    """
    cols = batch.columns
    order = list(order) if order else [F.col(DAY)]
    ranking = [o.alias(f"_order{i}") for i, o in enumerate(order)]
    ranked = batch.groupBy(key).agg(F.max(F.struct(*ranking, *[F.col(c) for c in cols])).alias("_m"))
    newest = ranked.select(*[F.col(f"_m.{c}").alias(c) for c in cols])
    if target is None:
        return newest
    return target.join(newest.select(key), key, "left_anti").unionByName(newest)


def clustered_write(df: DataFrame, target: str, cols: Sequence[str],
                    partition_col: str | None = None, compute_once: bool = False) -> None:
    """Write with rows sorted on ``cols`` so Parquet min/max statistics skip row groups.

    Rows are range-partitioned on the clustering columns (partition column first when
    given) and sorted within each task. Spark goes over all rows to find the ranges and
    again to write them; with ``compute_once`` they are kept on the executors' disks
    meanwhile, which pays for rows that take long to compute.
    """
    keys = ([partition_col] if partition_col else []) + list(cols)
    if compute_once:
        df = df.persist(StorageLevel.DISK_ONLY)
    try:
        laid = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        writer = laid.write.mode("overwrite")
        if partition_col:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
        writer.parquet(target)
    finally:
        if compute_once:
            df.unpersist()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view that recomputes its plan on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


VERSION = "table_version"

# Below a versioned table: the versions whose writing has ended. Readers of the table skip it.
COMMITTED = "_committed"


def read_current_version(spark: SparkSession, target: str) -> DataFrame | None:
    """Rows of the newest committed version of a versioned table, or None if absent.

    A versioned table is partitioned by ``table_version``; every rewrite appends a new
    version, so the job that builds version n+1 reads version n and never overwrites
    what it reads. The newest version is chosen after a one-value query, so the scan
    is pruned to that partition.
    """
    table = read_if_exists(spark, target)
    if table is None:
        return None
    committed = read_if_exists(spark, f"{target}/{COMMITTED}")
    newest = committed.agg(F.max(VERSION)).collect()[0][0] if committed is not None else None
    if newest is None:
        return None
    return table.filter(F.col(VERSION) == F.lit(newest)).drop(VERSION)


def write_new_version(df: DataFrame, target: str, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Append ``df``, arranged by ``cluster_by``, as the next version of ``target``; return that version.

    The version is noted as committed after its write has ended. One that a stopped job left
    half-written is never read, and its number is not used again.
    """
    spark = df.sparkSession
    table = read_if_exists(spark, target)
    newest = table.agg(F.max(VERSION)).collect()[0][0] if table is not None else None
    version = 1 if newest is None else newest + 1
    if cluster_by:
        df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    df.withColumn(VERSION, F.lit(version)).write.mode("append").partitionBy(VERSION).parquet(target)
    spark.range(1).select(F.lit(version).alias(VERSION)).coalesce(1).write.mode("append").parquet(f"{target}/{COMMITTED}")
    return spark.read.parquet(target).filter(F.col(VERSION) == F.lit(version)).drop(VERSION)


def file_layout(table: DataFrame, lookup: str, partition_col: str | None = None) -> DataFrame:
    """One row with ``row_count``, ``file_count`` and ``overlapping_files`` of a stored table.

    A file overlaps if its range of ``lookup`` values, NULLs ignored, shares more than an end
    point with that of another file in its partition, so a lookup may have to read both.
    """
    partition = F.col(partition_col) if partition_col else F.lit(0)
    files = (table.groupBy(partition.alias("_part"), F.col("_metadata.file_path").alias("_file"))
             .agg(F.min(lookup).alias("_low"), F.max(lookup).alias("_high"), F.count(F.lit(1)).alias("_rows")))
    in_order = Window.partitionBy("_part").orderBy("_low", "_high", "_file")
    before = F.max("_high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min("_low").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    overlaps = F.coalesce(before > F.col("_low"), F.lit(False)) | F.coalesce(after < F.col("_high"), F.lit(False))
    return (files.withColumn("_overlaps", overlaps)
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("file_count"),
                 F.count_if("_overlaps").alias("overlapping_files")))
