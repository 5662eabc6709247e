"""Collocations: phrases whose words stand together more often than apart, for each language.

Phrases are counted by weighted automata:

1. Words and pairs of neighbouring words are counted by hash, then triples whose pairs are
   frequent. Bitmaps of fixed size keep which of the hashes occur often enough; no phrase with
   a rarer pair or triple can be frequent.
2. A task sorts the word sequences that start at each place and have frequent parts only. The
   sorted sequences form an acyclic automaton: a state is a range with a common beginning, and
   its weight, the number of sequences in the range, is the count of that phrase.
3. The automata of all tasks are united, and the weights of equal phrases summed, in Spark.
4. Looking up the parts of a phrase in the union scores each way of cutting it in two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import slices
from tidewater.llm.words import Words, mix, split_words
from tidewater.session import fresh_dir

#: Words of the longest phrase.
LONGEST = 4

#: Characters that no phrase crosses, and those between words.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"

#: Bits of the map of frequent hashes; 16 MB.
BITMAP_BITS = 1 << 27

#: Bits of the map that are counted together.
BLOCK_BITS = 1 << 16

#: Parts in which a language's phrases are ranked before the best of each are ranked together.
RANKED_PARTS = 64

#: Bytes of text in one automaton, unless a text alone is longer.
AUTOMATON_BYTES = 2_000_000

#: Bytes of text whose hashes are counted together, unless a text alone is longer.
COUNTED_BYTES = 6_000_000


def _batches(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    """Words of ``least_bytes`` of texts at a time, the language number of each word and the languages."""
    def parsed(langs: list[str], texts: list[str]) -> tuple[Words, np.ndarray, list[str]]:
        words = split_words(texts, BREAKS, BLANKS, lower=True)
        known, number = np.unique(np.array(langs, object), return_inverse=True)
        words.broken[words.first[1:][np.diff(words.first) > 0] - 1] = True
        return words, np.repeat(number, np.diff(words.first)), known.tolist()

    langs: list[str] = []
    texts: list[str] = []
    size = 0
    for batch in batches:
        sizes = batch.column(1).nbytes // max(1, batch.num_rows)
        for a, b in slices([sizes] * batch.num_rows):
            langs += batch.column(0).slice(a, b - a).to_pylist()
            texts += batch.column(1).slice(a, b - a).to_pylist()
            size += sum(map(len, texts[a - b:]))
            if size >= least_bytes:
                yield parsed(langs, texts)
                langs, texts, size = [], [], 0
    if texts:
        yield parsed(langs, texts)


def _hashes(words: Words, lang: np.ndarray, langs: list[str], longest: int) -> list[np.ndarray]:
    """For phrases of one to ``longest`` words: the bit of that at each word, by language; broken ones have -1."""
    seeds = mix(np.array([int.from_bytes(name.encode()[-8:], "little") for name in langs], np.uint64))
    mask = np.uint64(BITMAP_BITS - 1)
    phrase, broken = words.names ^ seeds[lang], np.zeros(len(lang), bool)
    bits = [(phrase & mask).astype(np.int64)]
    for i in range(1, longest):
        phrase = mix(phrase[:-1] * np.uint64(3) + words.names[i:])
        broken = broken[:-1] | words.broken[i - 1:-1]
        bits.append(np.where(broken, -1, (phrase & mask).astype(np.int64)))
    return bits


def _depths(bits: list[np.ndarray], bitmaps: list[np.ndarray], longest: int) -> np.ndarray:
    """Words, up to ``longest``, of the longest phrase at each word whose words, pairs and triples are all frequent.

    The first of ``bitmaps`` knows words and pairs, the second, if given, triples.
    """
    depth = _known(bitmaps[0], bits[0]).astype(np.int64)
    parts = [np.append(_known(bitmap, b), np.zeros(longest, bool)) for bitmap, b in zip(bitmaps, bits[1:])]
    longer = depth > 0
    for i in range(longest - 1):
        longer = longer & parts[0][i:i + len(depth)]
        if i and len(parts) > 1:
            longer = longer & parts[1][i - 1:i - 1 + len(depth)]
        depth += longer
    return depth


def frequent_hashes(texts: DataFrame, least: int, pairs: Broadcast | None = None) -> np.ndarray:
    """Bitmap of the hashes of words and pairs that occur ``least`` times or more in all ``texts``.

    Given that bitmap as ``pairs``, the bitmap of the triples made of frequent pairs instead.

    Counts travel by block of neighbouring bits, sorted, which takes three bytes a hash instead
    of a row; a task adds up one block at a time. Where hashes coincide, a rare word may count as
    frequent, but no frequent one is missed.
    """
    counted = np.min_scalar_type(least)  # higher counts are cut to ``least``

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, lang, langs in _batches(batches, COUNTED_BYTES):
            hashes = _hashes(words, lang, langs, 2 if pairs is None else 3)
            if pairs is not None:
                hashes = [hashes[2][_depths(hashes[:2], [pairs.value], 3)[:len(hashes[2])] == 3]]
            hashes = np.concatenate(hashes)
            bits, n = np.unique(hashes[hashes >= 0], return_counts=True)
            blocks, first = np.unique(bits // BLOCK_BITS, return_index=True)
            ends = np.append(first, len(bits))
            places, counts = (bits % BLOCK_BITS).astype("<u2"), np.minimum(n, least).astype(counted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks.astype(np.int32)), _binaries(places, ends), _binaries(counts, ends)],
                names=["block", "places", "counts"])
            del words, lang, hashes, bits, n  # before the next ones are read

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(BLOCK_BITS, np.int64)

        def row() -> pa.RecordBatch:
            bits = np.packbits(total >= least, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits])], names=["block", "bits"])

        for batch in batches:
            for number, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if number != block:
                    if block is not None:
                        yield row()
                    block, total = number, np.zeros(BLOCK_BITS, np.int64)
                total[np.frombuffer(places, "<u2")] += np.frombuffer(counts, counted)
        if block is not None:
            yield row()

    blocks = (texts.mapInArrow(count, "block int, places binary, counts binary")
              .repartition("block").sortWithinPartitions("block").mapInArrow(add, "block int, bits binary"))
    bitmap = np.zeros((BITMAP_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in blocks.collect():  # the bitmap's size at most
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of the ranges of ``values`` between neighbouring ``ends``."""
    offsets = (ends * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _known(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bits >= 0) & ((bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1)


def automaton(words: Words, lang: np.ndarray, depth: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """States of the automaton of the sequences that start at each word, ``depth`` words long.

    For each number of words: a place where each phrase stands, its weight and the number.
    """
    start = np.flatnonzero(depth)
    names = np.append(words.names, np.zeros(LONGEST, np.uint64))
    keys = [np.where(depth[start] > i, names[start + i], np.uint64(0)) for i in range(LONGEST)]
    order = np.lexsort([*reversed(keys), lang[start]])
    start = start[order]
    new = np.append(True, np.diff(lang[start]) != 0)[:len(start)]
    for i, key in enumerate(keys):
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
        first = np.flatnonzero(new)
        weight = np.diff(np.append(first, len(start)))
        whole = depth[start[first]] > i
        yield start[first][whole], weight[whole], i + 1


def _phrases(words: Words, start: np.ndarray, n: int) -> pa.Array:
    """The phrases of ``n`` words at ``start``."""
    begin, sizes = words.starts[start], words.ends[start + n - 1] - words.starts[start]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)]
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Stored ``lang``, ``phrase``, ``words`` and ``n`` of phrases that occur ``least`` times or more.

    A phrase of no words stands for all words of its language, however few.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    pairs = send(frequent_hashes(texts, least))
    triples = send(frequent_hashes(texts, least, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmaps = [pairs.value, triples.value]
        for words, lang, langs in _batches(batches, AUTOMATON_BYTES):
            known = pa.array(langs, pa.string())

            def rows(lang: np.ndarray, phrases: pa.Array, weight: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([known.take(pa.array(lang)), phrases, pa.array(weight.astype(np.int64))],
                                                  names=["lang", "phrase", "n"])

            total = np.bincount(lang, minlength=len(langs))
            yield rows(np.arange(len(langs)), pa.array([""] * len(langs)), total)
            if not len(lang):
                continue
            depth = _depths(_hashes(words, lang, langs, 3), bitmaps, LONGEST)
            for start, weight, n in automaton(words, lang, depth):
                for a in range(0, len(start), 1 << 16):
                    part = slice(a, a + (1 << 16))
                    yield rows(lang[start[part]], _phrases(words, start[part], n), weight[part])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long")
    path = fresh_dir(docs.sparkSession, "phrases")
    length = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    (counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("words", length)
     .filter((F.col("n") >= least) | (F.col("words") == 0)).write.parquet(path))
    pairs.unpersist()
    triples.unpersist()
    return docs.sparkSession.read.parquet(path)


def _part(first: Column | int, n: Column | int) -> Column:
    """``n`` words of ``phrase`` from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def find_collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    Phrases have two to four words in lower case (A-Z only), with no punctuation or line break
    between them, and occur ``least`` times or more (``a``). A phrase cut in two parts that
    occur ``l`` and ``r`` times scores two million times ``a / (l + r)``, rounded down; its
    weakest cut counts, the earliest of equals. A phrase is left out if a longer frequent one
    holds it and occurs at least ``covered`` per cent as often. ``n`` is the number of words of
    the language; a NULL language is ``und``. Equal scores are ordered by ``a``, then by phrase.
    NULL and empty texts hold no phrases; long ones are read whole; repeated rows count again.
    """
    counted = count_phrases(docs, least)
    frequent = counted.filter("words > 0").select("lang", "phrase", "words", F.col("n").alias("a"))
    candidates = frequent.filter("words > 1")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"),
        _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000BD) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r"))
    shorter = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), "
                     "i -> array_join(slice(split(phrase, ' '), i, n), ' '))))")
    holders = (candidates.filter("words > 2").select("lang", "a", F.explode(shorter).alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    kept = scored.join(holders, ["lang", "phrase"], "left").filter(
        F.col("_longer").isNull() | (F.col("_longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered))
    best = kept
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))], ["lang"]):
        by_score = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= top)
    totals = counted.filter("words = 0").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
