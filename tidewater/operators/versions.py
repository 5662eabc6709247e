"""Record versions in append-only export histories.

Every load re-exports changed records, so a stage table holds several versions per
``_id``; rows with the same ``_id`` and ``ingest_date`` are identical copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "_id", order: str = "ingest_date",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Implemented as ``max(struct(order, *rest))`` per key, a hash aggregate that Spark
    combines map-side before the shuffle, so repeated versions and copies shrink before
    they move. Ties on ``order`` are identical rows (the exports guarantee it); the struct ordering
    still makes the choice deterministic. Every column in the struct crosses the
    shuffle and Catalyst cannot prune fields out of a ``max``, so pass ``columns`` to
    keep only what the caller reads (large document columns in particular).
    """
    if columns is not None:
        df = df.select(key, order, *[c for c in columns if c not in (key, order)])
    rest = [c for c in df.columns if c not in (key, order)]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_v")
    return (df.groupBy(key).agg(packed)
            .select(key, *[F.col(f"_v.{c}").alias(c) for c in [order, *rest]])
            .select(*df.columns))


def latest_row_per_group(df: DataFrame, keys: Sequence[str],
                         order: Sequence) -> DataFrame:
    """Keep ``row_number() = 1`` per ``keys`` under ``order`` (a list of sort columns).

    Spark plans the rank filter as a ``WindowGroupLimit`` that trims each partition
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def distinct_versions(df: DataFrame, key: str = "_id", order: str = "ingest_date") -> DataFrame:
    """One row per (key, order): repeated copies of a version removed.

    Copies are collapsed map-side before the shuffle, so even a record whose copies
    make up a large share of the table reaches a following per-key window as at most
    one row per load day.
    """
    return df.dropDuplicates([key, order])


def latest_as_of(df: DataFrame, cutoff: str, key: str = "_id", order: str = "ingest_date",
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version per key among rows loaded on or before ``cutoff``."""
    return latest_version(df.filter(F.col(order) <= F.lit(cutoff).cast("date")), key, order, columns)


def versions_in_force(df: DataFrame, columns: Sequence[str], key: str = "_id", order: str = "ingest_date") -> DataFrame:
    """Each version of a record once, with ``valid_to``: the load that replaced it, or NULL.

    A version holds from its load day until the day before ``valid_to``. Copies are removed
    before the per-key window.
    """
    versions = distinct_versions(df.select(key, order, *columns), key, order)
    return versions.withColumn("valid_to", F.lead(order).over(Window.partitionBy(key).orderBy(order)))
