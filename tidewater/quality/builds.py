"""What differs between two builds of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Doubles closer than this are equal: half a cent.
AMOUNT_TOLERANCE = 0.005


def _differs(old: Column, new: Column, is_double: bool) -> Column:
    """True if the values differ; NULL equals only NULL."""
    if is_double:
        return ~old.eqNullSafe(new) & F.coalesce(F.abs(old - new) > AMOUNT_TOLERANCE, F.lit(True))
    return ~old.eqNullSafe(new)


def compare_builds(old: DataFrame, new: DataFrame, key: str, model: str) -> DataFrame:
    """Keys added, removed and changed between two builds of ``model``, per column, with an example.

    Both builds have one row per ``key``. They are joined once and all differences counted in one
    pass; a difference that never occurs is reported with a count of 0.
    """
    columns = [f for f in new.schema.fields if f.name != key]

    def packed(build: DataFrame, side: str) -> DataFrame:
        return build.select(F.col(key).alias("_key"), F.struct(*[c.name for c in columns]).alias(side))

    both = packed(old, "_old").join(packed(new, "_new"), "_key", "full")
    matched = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    found = [("added", None, F.col("_old").isNull()), ("removed", None, F.col("_new").isNull())]
    found += [("changed", c.name, matched & _differs(F.col(f"_old.`{c.name}`"), F.col(f"_new.`{c.name}`"),
                                                     c.dataType.typeName() == "double")) for c in columns]
    key_text = F.col("_key").cast("string")
    counted = both.agg(*[F.struct(F.count_if(hit).alias("row_count"), F.min(F.when(hit, key_text)).alias("example_key"))
                         .alias(f"_d{i}") for i, (_, _, hit) in enumerate(found)])
    rows = F.array(*[F.struct(F.lit(model).alias("model"), F.lit(difference).alias("difference"),
                              F.lit(column).cast("string").alias("column_name"), F.col(f"_d{i}.row_count").alias("row_count"),
                              F.col(f"_d{i}.example_key").alias("example_key"))
                     for i, (difference, column, _) in enumerate(found)])
    return counted.select(F.inline(rows))


def compare_all(builds: dict[str, tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """:func:`compare_builds` for each model name mapped to its key, old and new build."""
    return reduce(DataFrame.unionByName, [compare_builds(old, new, key, model) for model, (key, old, new) in builds.items()])
