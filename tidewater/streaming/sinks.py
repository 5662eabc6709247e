"""Idempotent micro-batch sinks: a versioned small table and an append-only change log.

Every micro-batch writes exactly one partition named after its batch id with dynamic
overwrite, so a batch replayed after a restart rewrites its own output and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.sinks import read_if_exists

BATCH = "batch_id"


def _committed(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_exists(spark, path)


_VERSION_DIR = re.compile(rf"/{BATCH}=(\d+)/")


def latest_table_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of a versioned table, optionally the newest below ``before``.

    Versions are read off the table's file listing, so finding the newest one runs no
    Spark job; the read is then pruned to that version's partition.
    """
    table = _committed(spark, path)
    if table is None:
        return None
    versions = {int(m.group(1)) for f in table.inputFiles() if (m := _VERSION_DIR.search(f))}
    if before is not None:
        versions = {v for v in versions if v < before}
    if not versions:
        return None
    return table.filter(F.col(BATCH) == F.lit(max(versions))).drop(BATCH)


def fold_into_table(path: str, keys: Sequence[str], measures: Sequence[str],
                    keep: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function adding each batch's summed ``measures`` per ``keys``.

    The folded table is small (one row per key, such as one per day), so each batch
    writes it whole as version ``batch_id``, built from the newest version below it.
    ``keep`` filters the folded rows (for example, days with no order left).

    The summed rows are shuffled into one file. With ``coalesce(1)`` one task would sum all
    shuffle partitions itself and set up memory for each of them.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = batch.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
        previous = latest_table_version(spark, path, before=batch_id)
        if previous is not None:
            merged = (previous.unionByName(deltas).groupBy(*keys)
                      .agg(*[F.sum(m).alias(m) for m in measures]))
        else:
            merged = deltas
        if keep is not None:
            merged = keep(merged)
        (merged.withColumn(BATCH, F.lit(batch_id)).repartition(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))
    return fold


def newest_per_key(rows: DataFrame, key: str, version: str) -> DataFrame:
    """The row with the greatest ``version`` of each key."""
    rest = [c for c in rows.columns if c not in (key, version)]
    newest = rows.groupBy(key).agg(F.max(F.struct(version, *rest)).alias("_v"))
    return newest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [version, *rest]])


def stored_versions(spark: SparkSession, path: str, through: int | None = None) -> DataFrame | None:
    """Rows of the newest base snapshot and of the changes after it, up to batch ``through``.

    They include every key's newest row. A snapshot that batch ``through`` made itself is not read.
    """
    base_path, changes_path = f"{path}/base", f"{path}/changes"
    base_table = _committed(spark, base_path)
    bases = ({int(m.group(1)) for f in base_table.inputFiles() if (m := _VERSION_DIR.search(f))}
             if base_table is not None else set())
    if through is not None:
        bases = {b for b in bases if b < through}
    changes = _committed(spark, changes_path)
    parts = []
    since = max(bases) if bases else None
    if since is not None:
        parts.append(base_table.filter(F.col(BATCH) == F.lit(since)).drop(BATCH))
    if changes is not None:
        window = F.lit(True) if since is None else F.col(BATCH) > F.lit(since)
        if through is not None:
            window = window & (F.col(BATCH) <= F.lit(through))
        parts.append(changes.filter(window).drop(BATCH))
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _upsert_view(spark: SparkSession, path: str, key: str, version: str,
                 through: int | None = None) -> DataFrame | None:
    """Newest row per key of :func:`stored_versions`."""
    rows = stored_versions(spark, path, through)
    return None if rows is None else newest_per_key(rows, key, version)


def upsert_changes(path: str, key: str, version: str, compact_every: int = 10):
    """foreachBatch function upserting each batch's newest rows per ``key``.

    Each batch appends its rows under ``changes/batch_id=N``; every ``compact_every``
    batches the newest row per key over the previous base snapshot and the changes
    since is written as ``base/batch_id=N``. Readers (:func:`read_upserted`) merge the
    newest base with the few changes after it, so a read costs one row per key plus
    at most ``compact_every`` batches. Both writes are keyed by the batch id, so a
    replayed batch rewrites exactly what it wrote before.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{path}/changes"))
        if compact_every and batch_id % compact_every == compact_every - 1:
            merged = _upsert_view(batch.sparkSession, path, key, version, through=batch_id)
            (merged.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(f"{path}/base"))
    return upsert


def read_upserted(spark: SparkSession, path: str, key: str, version: str) -> DataFrame | None:
    """Current rows of a table maintained by :func:`upsert_changes`: newest per key."""
    return _upsert_view(spark, path, key, version)
