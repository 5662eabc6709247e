"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; component = smallest node id.

    Min-label propagation with pointer jumping: each round every node takes the
    smallest label among itself and its neighbours, then the label of its label. The
    label table is checkpointed each round to cut lineage, and the loop stops when no
    label changes (a count per round, nothing else reaches the driver).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint(eager=True)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    while True:
        offered = both.join(labels, both["a"] == labels["node"]).select(
            both["b"].alias("node"), labels["label"])
        best = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = (best.join(hop, best["label"] == hop["_n"], "left")
                  .select("node", F.least("label", F.coalesce("_l", "label")).alias("label"))
                  .join(labels.withColumnRenamed("label", "_old"), "node")
                  .withColumn("_moved", F.col("label") != F.col("_old"))
                  .drop("_old")
                  .checkpoint(eager=True))
        labels = jumped.drop("_moved")
        if jumped.filter("_moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
