"""Global ordering operators that never gather a whole table into one task.

``ntile`` over an unpartitioned window moves every row to a single partition. Instead,
rows are range-partitioned on the sort key (Spark samples the key to choose bounds)
and sorted within each partition; each row's global position is then its partition's
offset plus its index inside the partition. Only one count per partition reaches the
driver. The range-partitioned frame is checkpointed first, because the sampled bounds
must not change if a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to be
    reproducible.
    """
    return _positions(df, order, name)[0]


def _positions(df: DataFrame, order: Sequence[Column], name: str) -> tuple[DataFrame, int]:
    """Positioned frame and its row count (the sum of the per-partition counts)."""
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for pid in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets or [0]]).cast("array<bigint>"),
                          F.col("_pid") + 1)
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _INDEX_BITS)
    return ranged.withColumn(name, offset + index).drop("_pid", "_mid"), running


def ntile_of_position(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based position, sizes differing by at most one and
    larger buckets first (the SQL ``NTILE`` rule)."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (F.when(position < big, F.floor(position / (q + 1)) + 1)
            .otherwise(r + F.floor((position - big) / q) + 1)).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], buckets: int, name: str) -> DataFrame:
    """Add ``name`` = NTILE(``buckets``) over the total order ``order``, distributed."""
    ranked, total = _positions(df, order, "_position")
    return ranked.withColumn(name, ntile_of_position(F.col("_position"), F.lit(total), buckets)).drop("_position")
