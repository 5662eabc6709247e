"""Ordinary least squares of daily sign-ups on each channel's daily spend.

The design has one row per day and one column per channel. It is factored with a
tall-skinny QR: each task reduces its rows of ``[1, X, y]`` to a small triangular
factor, and the stacked factors are reduced again, giving ``R`` with the singular
values of the design itself. The minimum-norm least-squares solution is then solved
from ``R`` with the usual rank cutoff, so a design without full column rank is handled
as a direct solve on the full design would, and only (channels + 2)-square factors
reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def qr_factor(design: DataFrame, xs: list[str], y: str) -> tuple[np.ndarray, int]:
    """``(R, n)``: triangular factor of ``[1, X, y]`` over all rows, and the row count."""
    width = len(xs) + 2

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, width))
        rows = 0
        for pdf in batches:
            block = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in xs]
                                    + [pdf[y].to_numpy(dtype=float)])
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
            rows += len(pdf)
        yield pd.DataFrame({"r": [r.ravel().tolist()], "k": [r.shape[0]], "n": [rows]})

    parts = design.select(*xs, y).mapInPandas(partial, "r array<double>, k int, n bigint").collect()
    stacked = np.vstack([np.asarray(p["r"], dtype=float).reshape(p["k"], width) for p in parts] or
                        [np.zeros((0, width))])
    return np.linalg.qr(stacked, mode="r"), int(sum(p["n"] for p in parts))


def min_norm_solution(r: np.ndarray, n: int) -> np.ndarray:
    """Coefficients from the factor of ``[1, X, y]``: ``argmin |b|`` over least squares."""
    p = r.shape[1] - 1
    r_x = np.zeros((p, p))
    r_y = np.zeros(p)
    k = min(r.shape[0], p)
    r_x[:k] = r[:k, :p]
    r_y[:k] = r[:k, p]
    return np.linalg.lstsq(r_x, r_y, rcond=np.finfo(float).eps * max(n, p))[0]


def spend_signup_regression(spend_current: DataFrame, dim_subscription: DataFrame) -> DataFrame:
    """Coefficients of ``new subscriptions ~ intercept + spend per channel``."""
    spark = spend_current.sparkSession
    channels = sorted(r[0] for r in spend_current.select("channel").distinct().collect()
                      if r[0] is not None)
    names = [f"x{i}" for i in range(len(channels))]
    wide = (spend_current.filter(F.col("channel").isNotNull())
            .groupBy("spend_date").agg(F.count(F.lit(1)).alias("cells"), *(
                F.coalesce(F.sum(F.when(F.col("channel") == c, F.col("spend_amount"))), F.lit(0.0)).alias(n)
                for c, n in zip(channels, names))).drop("cells"))
    all_days = spend_current.select("spend_date").distinct()
    starts = (dim_subscription.filter(F.col("start_date").isNotNull())
              .groupBy(F.col("start_date").alias("spend_date")).agg(F.count(F.lit(1)).alias("y")))
    design = (all_days.join(wide, "spend_date", "left").join(starts, "spend_date", "left")
              .fillna(0.0, subset=names).fillna(0, subset=["y"]))
    r, n = qr_factor(design, names, "y")
    beta = min_norm_solution(r, n)
    rows = [("intercept", float(beta[0]))] + [(c, float(b)) for c, b in zip(channels, beta[1:])]
    return spark.createDataFrame(rows, "term string, coefficient double")
