"""Keep the newest version per key in a stored table and emit signed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.streaming.sinks import BATCH, newest_per_key, stored_versions, upsert_changes

SIGN = "sign"


def latest_version_changes(batch: DataFrame, batch_id: int, state: str, key: str, version: str) -> DataFrame:
    """Per key, the newest row by ``version`` wins; return what one micro-batch changes.

    Rows have the batch's columns and a ``sign``: ``-1`` withdraws the previously winning
    row's values, ``+1`` adds the new winner's. A row that is not newer than the stored
    winner (a repeat, or a late older version) gives nothing, so the result does not depend
    on the order in which loads arrive. Each batch's newest rows are stored below ``state``
    under its id, and only rows of earlier batches count as stored: a replayed batch gives
    the same changes again.
    """
    spark = batch.sparkSession
    newest = newest_per_key(batch, key, version)
    upsert_changes(state, key, version)(newest, batch_id)
    new = (spark.read.schema(newest.withColumn(BATCH, F.lit(batch_id)).schema).parquet(f"{state}/changes")
           .filter(F.col(BATCH) == F.lit(batch_id)).drop(BATCH))
    row = F.struct(version, *[c for c in newest.columns if c not in (key, version)])
    rows = new.select(key, row.alias("_new"), F.lit(None).cast(new.select(row).schema[0].dataType).alias("_old"))
    earlier = stored_versions(spark, state, through=batch_id - 1)
    if earlier is not None:
        # Few stored keys recur in a batch; the others are dropped before rows are grouped.
        touched = new.select(F.col(key).alias("_key"))
        known = earlier.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        rows = rows.unionByName(known.select(key, row.alias("_old")), allowMissingColumns=True)
    winners = rows.groupBy(key).agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    changed = winners.filter(F.col("_old").isNull() | (F.col("_new")[version] > F.col("_old")[version]))
    signed = F.array(F.struct(F.lit(-1).alias(SIGN), F.col("_old").alias("_row")),
                     F.struct(F.lit(1).alias(SIGN), F.col("_new").alias("_row")))
    return (changed.select(key, F.inline(signed)).filter(F.col("_row").isNotNull())
            .select(key, SIGN, "_row.*"))
