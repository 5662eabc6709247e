"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts. Each of the fingerprint's samples picks
one word and weight level by gamma-distributed draws that depend on the word alone, so two
texts agree in a sample with the probability of their generalised Jaccard similarity: the
sum of the words' smaller counts over the sum of the larger.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Samples in a fingerprint, each stored in one byte.
SAMPLES = 128

#: Rows of the tables of draws. A word takes its draws from two rows, one for each half of its
#: 32-bit hash, so that words of long texts seldom have the same.
ROWS = 1 << 16


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row and sample: r, beta, ln(c), and what a word found once adds to ln(c)."""
    draw = np.random.default_rng(20)
    shape = (ROWS, SAMPLES)
    r = draw.standard_gamma(2, shape, np.float32)
    beta = draw.random(shape, np.float32)
    return r, beta, np.log(draw.standard_gamma(2, shape, np.float32)), r * beta - r


class _WordTerms(dict):
    """Term of each word; a worker remembers the words it met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        self[word] = term = zlib.crc32(word)
        return term


_terms = _WordTerms()


def fingerprint(text: str) -> bytes:
    """One byte per sample; empty if the text has no words.

    The lowest of ln(a) = ln(c) - r * (t - beta) - r over the text's terms, with
    t = floor(ln(weight) / r + beta), stands for the sampled term and level, and its hash
    for the sample. A term found once has t = 0, which is drawn up beforehand.
    """
    words = text.encode().split()
    if not words:
        return b""
    r, beta, log_c, once = _draws()
    terms, counts = np.unique(np.fromiter(map(_terms.__getitem__, words), np.intp, len(words)), return_counts=True)
    lowest = np.full(SAMPLES, np.inf, np.float32)
    single, many = terms[counts == 1], counts > 1
    for i in range(0, len(single), 1024):
        part = single[i:i + 1024]
        np.minimum(lowest, (once[part % ROWS] + log_c[part // ROWS]).min(axis=0), out=lowest)
    if many.any():
        terms, weight = terms[many], np.log(counts[many]).astype(np.float32)[:, None]
        rate, shift = r[terms % ROWS], beta[terms % ROWS]
        level = np.floor(weight / rate + shift)
        np.minimum(lowest, (log_c[terms // ROWS] - rate * (level - shift + np.float32(1))).min(axis=0), out=lowest)
    return ((lowest.view(np.uint32) * np.uint32(2654435761)) >> np.uint32(24)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated generalised Jaccard similarity, corrected for bytes that agree by chance."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    same = float((np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean())
    return max(0.0, (same - 1 / 256) / (1 - 1 / 256))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the first as many characters of the next."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def in_runs(docs: DataFrame, runs: int) -> DataFrame:
    """``doc_id`` and ``text`` in partitions sorted so that a document's next one follows it.

    Next is the next lower id, and after the lowest the highest. Ids are cut into about
    ``runs`` ranges at quantiles; each range ends with a copy of the row that opens the next
    (``borrowed``), so texts move once and no task needs another's rows. The ranges' highest
    ids are all that reaches the driver.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    number = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ids = rows.select(number.alias("id")).withColumn("id_value", F.col("id").cast("double"))
    if ids.isEmpty():
        return rows.select(F.lit(0.0).alias("run"), F.lit(False).alias("borrowed"), "doc_id", "text")
    cut = QuantileDiscretizer(numBuckets=max(runs, 2), inputCol="id_value", outputCol="run",
                              relativeError=0.25 / max(runs, 2)).fit(ids)
    heads = [tuple(row) for row in cut.transform(ids).groupBy("run").agg(F.max("id").alias("head"))
             .orderBy(F.desc("run")).collect()]
    lent = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    borrowers = docs.sparkSession.createDataFrame(lent, "head long, borrower double")
    placed = (cut.transform(rows.withColumn("head", number).withColumn("id_value", F.col("head").cast("double")))
              .join(F.broadcast(borrowers), "head", "left"))
    own = F.struct("run", F.lit(False).alias("borrowed"))
    both = F.array(own, F.struct(F.col("borrower").alias("run"), F.lit(True).alias("borrowed")))
    return (placed.select(F.explode(F.when(F.col("borrower").isNull(), F.array(own)).otherwise(both)).alias("at"),
                          "doc_id", "text")
            .select("at.*", "doc_id", "text").repartition("run")
            .sortWithinPartitions("run", "borrowed", F.desc_nulls_last("doc_id"), "text"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they are.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (hex), ``near_edited``, ``near_next``. Equal texts have equal
    fingerprints; a NULL or empty text, or one of spaces, has an empty one, which is like
    another empty one only. A single document is its own next. Rows with equal ids follow
    each other by text; a NULL id counts as the lowest. Other columns are ignored.
    """
    runs = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids, rows = [], []
            for borrowed, doc_id, text in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                row = (borrowed, doc_id, text, fingerprint(text))
                if last is not None and not last[0]:
                    _, last_id, before, print_ = last
                    changed = edited(before, text)
                    other = fingerprint(changed)
                    ids.append(last_id)
                    rows.append((len(before), hashlib.sha256(changed.encode()).hexdigest(), print_.hex(), other.hex(),
                                 likeness(print_, other), likeness(print_, row[3])))
                last = row
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, zip(*rows))],
                                                 names=["doc_id", *names])

    return in_runs(docs, runs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")
