"""Heavy hitters: values that hold a large share of the rows, found in one pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, share: float, error: float) -> DataFrame:
    """Values holding at least ``share`` of the non-NULL rows, with estimated counts.

    Spark's frequent-items sketch tracks a bounded number of values per task, so a key with
    billions of values costs no more than one with a few. Its estimates are never below the
    true count, and with ``8 / error`` values tracked they are less than ``error / 2`` of the
    rows above it. Every value at or above ``share`` is therefore reported, and none below
    ``share - error``. Returns ``value``, ``estimate``, ``rows`` (the exact number of
    non-NULL rows) and ``share`` (estimate / rows).
    """
    most_reported = math.ceil(1 / (share - error))
    tracked = max(math.ceil(8 / error), most_reported)
    found = df.filter(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {most_reported}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("rows"))
    return (found.select("rows", F.inline("top"))
            .filter(F.col("count") >= share * F.col("rows"))
            .select(F.col("item").alias("value"), F.col("count").cast("double").alias("estimate"),
                    "rows", (F.col("count") / F.col("rows")).alias("share")))
