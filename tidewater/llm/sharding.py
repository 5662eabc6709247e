"""Shards with a reproducible random order, in which every place can be computed.

Documents are numbered by id. A Feistel network permutes the numbers below a power of four;
a number that lands at or beyond the document count is permuted again until it lands
within, which keeps the map a permutation. Shard and slot follow from the permuted number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import global_positions

ROUNDS = 6


def permute(numbers: np.ndarray, count: int, seed: int) -> np.ndarray:
    """The place of each number below ``count`` in the shuffled order."""
    half = np.uint64(max((max(count - 1, 1).bit_length() + 1) // 2, 1))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(seed).integers(1 << 63, size=ROUNDS, dtype=np.uint64)

    def feistel(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            mixed = (right ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return left << half | right

    places = feistel(np.asarray(numbers, np.uint64))
    while (outside := places >= count).any():
        places[outside] = feistel(places[outside])
    return places.astype(np.int64)


def shard_documents(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    The law is ``rows``: shard sizes differ by one document at most, and slots count from 0
    without gaps. ``size`` is the text's UTF-8 bytes plus 1, a NULL text being empty. With
    another shard count nearly all documents move, so ``grown_shard`` is NULL. Rows with
    equal ids are ordered by size and checksum, a NULL id comes first. Only ids and
    checksums are moved; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = global_positions(rows, [F.col(c) for c in rows.columns], "number")
    count = numbered.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), count, seed))

    return numbered.withColumn("place", place("number")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
