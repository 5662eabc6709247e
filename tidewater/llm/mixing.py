"""Mixing sources to target weights by Poisson replication, in Spark functions alone.

A source that should make up more of the result than it has gets a mean repetition rate
over 1. Each document's number of copies is drawn by inverting the Poisson distribution of
its source's rate at a number hashed from the document, so a rerun draws the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import fresh_dir

#: Exponent that turns a source's share of all text into its default weight: 1 keeps the
#: shares as they are, 0 makes all sources equal.
FLATTENING = 0.7

#: Highest mean of one Poisson draw; a higher rate is drawn as the sum of several.
DRAW_RATE = 32.0

#: Most sources whose rates are sent to every task; a rate's table takes about a kilobyte.
SENT_SOURCES = 10_000


def poisson_table(rate: Column) -> Column:
    """P(X <= k) for k = 0, 1, ..., up to where it is 1 within double precision."""
    first = F.exp(-rate)
    return F.aggregate(
        F.sequence(F.lit(1), F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")),
        F.struct(F.array(first).alias("sums"), first.alias("p")),
        lambda state, k: F.struct(
            F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + state["p"] * rate / k)).alias("sums"),
            (state["p"] * rate / k).alias("p")),
        lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """``source``, its mean repetition ``rate`` and the table to draw from.

    The rates make each source's expected bytes its weight's share of ``epochs`` times all
    bytes. Sources that ``weights`` does not name get none.
    """
    sizes = docs.groupBy("source").agg(F.sum(_size()).alias("size"))
    if weights is None:
        wanted = F.pow(F.col("size"), F.lit(FLATTENING))
    else:
        pairs = [F.lit(x) for pair in weights.items() for x in pair]
        named = F.create_map(*pairs)[F.coalesce("source", F.lit(""))] if pairs else F.lit(0.0)
        wanted = F.coalesce(named.cast("double"), F.lit(0.0))
    sizes = sizes.withColumn("weight", wanted)
    all_bytes, all_weights = (sizes.agg(F.sum(c)).scalar() for c in ("size", "weight"))
    rate = F.coalesce(epochs * all_bytes * F.try_divide("weight", all_weights) / F.col("size"), F.lit(0.0))
    draws = F.greatest(F.ceil(F.col("rate") / DRAW_RATE), F.lit(1)).cast("int")
    return (sizes.select("source", rate.alias("rate"))
            .withColumn("draws", draws)
            .select("source", "rate", "draws", poisson_table(F.col("rate") / F.col("draws")).alias("table")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0,
                seed: int = 17) -> DataFrame:
    """Replicate the rows of ``docs`` to the sources' target weights, in random order.

    All columns are returned unchanged. Without ``weights``, small sources gain by
    :data:`FLATTENING`. Documents without a source form one source, which ``weights`` calls
    ``""``; NULL texts count one byte. Rows with equal ``doc_id`` and ``source`` draw the
    same number. Rows are dealt to partitions by a hash of document and copy and sorted by
    it within, which is a global shuffle whose order depends on the seed alone. The rates
    are stored first, so that up to :data:`SENT_SOURCES` of them go to the documents.
    """
    path = fresh_dir(docs.sparkSession, "rates")
    source_rates(docs, weights, epochs).select(F.struct(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none"),
        "draws", "table").alias("_mix")).write.parquet(path)
    rates = docs.sparkSession.read.parquet(path)
    if rates.count() <= SENT_SOURCES:
        rates = F.broadcast(rates)
    named = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")
    source = F.col("_doc.source")
    key = [F.lit(seed), F.col("_doc.doc_id"), source]

    def drawn(n: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(*key, n), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("_mix.table", lambda p: p <= uniform))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_mix.draws")), F.lit(0), lambda total, n: total + drawn(n))
    return (docs.select(named)
            .join(rates, (F.coalesce(source, F.lit("")) == F.col("_mix.name"))
                  & (source.isNull() == F.col("_mix.none")))
            .select("_doc", copies.alias("_copies")).filter("_copies > 0")
            .select("_doc", F.posexplode(F.array_repeat(F.lit(True), F.col("_copies"))).alias("_copy", "_one"))
            .withColumn("_order", F.xxhash64(*key, F.lit("order"), F.col("_copy")))
            .repartition("_order").sortWithinPartitions("_order")
            .select("_doc.*"))


def _size() -> Column:
    return F.octet_length(F.coalesce("text", F.lit(""))).cast("double") + 1
