"""Passages that occur more than once in a corpus, removed wherever they stand.

A window is a fixed number of consecutive words. A word is removed if a window that covers it
also starts anywhere else, in the same document or another. Repeats are found by recompression:

1. Each text becomes a sequence of symbols, at first its words. A round joins runs of one symbol
   and pairs of neighbours, chosen by the symbols' names, to symbols of their own. Names are
   hashes of the words behind them, so all documents share them without a dictionary, and equal
   passages have equal symbols but for those near their ends.
2. Short symbols of about seven words keep note of the words around them that decided how they
   were joined. A repeated window repeats every symbol that it holds with those words. Further
   rounds give long symbols, from a window's length up to whole texts.
3. Spark counts the symbols' names over the corpus. A short symbol that occurs once rules out
   the windows around it. A long one that occurs twice or more confirms all windows in it.
4. Windows that neither rules out nor confirms, mostly at the edges of repeats, are counted
   themselves. For the windows within a long symbol, its first occurrence stands in for all.

Only documents that share a symbol are read again, found by a bitmap of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.llm.texts import slices
from tidewater.llm.words import Spans, Words, mix, split_words
from tidewater.session import fresh_dir

#: Consecutive words that must occur twice.
WINDOW = 35

#: Symbols of up to so many words are joined further, and the rounds that each limit gets.
SHORT_LIMIT, SHORT_ROUNDS = 5, 10
LONG_LIMITS, LONG_ROUNDS = (48, 384, 3072), 8

#: Bits that tell which documents to read again; 32 MB.
BITMAP_BITS = 1 << 28


@dataclass
class Symbols:
    """Symbols of a batch of texts in order; ``low`` to ``high`` are the words that decided each.

    An inert symbol is never joined: it stands between two texts.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    inert: np.ndarray

    def active(self, limit: int) -> np.ndarray:
        return ~self.inert & (self.end - self.start <= limit)

    def consult(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add to each symbol's context that of its neighbour, where ``left`` or ``right`` says so."""
        low, high = self.low.copy(), self.high.copy()
        for asks, own, other in ((left[1:], slice(1, None), slice(None, -1)), (right[:-1], slice(None, -1), slice(1, None))):
            np.minimum(low[own], self.low[other], out=low[own], where=asks)
            np.maximum(high[own], self.high[other], out=high[own], where=asks)
        self.low, self.high = low, high

    def join(self, joined: np.ndarray, kind: int) -> None:
        """Make one symbol of those that ``joined`` ties to the symbol before them."""
        first = np.flatnonzero(~joined)
        last = np.append(first[1:], len(joined)) - 1
        new = mix(self.name[first] * np.uint64(3) + mix(self.name[last] + (last - first).astype(np.uint64) + np.uint64(kind)))
        self.name = np.where(last > first, new, self.name[first])
        self.start, self.end, self.inert = self.start[first], self.end[last], self.inert[first]
        self.low, self.high = np.minimum.reduceat(self.low, first), np.maximum.reduceat(self.high, first)

    def join_runs(self, limit: int) -> None:
        """Name runs of one symbol."""
        active = self.active(limit)
        self.consult(active, active)
        self.join(np.append(False, active[1:] & active[:-1] & (self.name[1:] == self.name[:-1])), 1)

    def join_pairs(self, limit: int, turn: int) -> None:
        """Name pairs of a left and a right symbol; a bit of its name tells a symbol's side."""
        active, side = self.active(limit), (self.name >> np.uint64(turn)) & np.uint64(1) == 1
        left, right = active & ~side, active & side
        self.consult(right, left)
        self.join(np.append(False, left[:-1] & right[1:]), 2)


@dataclass
class Parsed:
    """Symbols of a batch, by their places among the ``names`` of its words.

    There is one word of no text before each text and at the end; text t begins at ``first[t]``.
    ``short`` holds start and end of the context of each short symbol. ``bare`` holds the starts
    of windows without any. ``long`` has start and end of the long symbols for each level.
    """

    words: Words
    first: np.ndarray
    short: tuple[np.ndarray, np.ndarray]
    bare: np.ndarray
    long: list[tuple[np.ndarray, np.ndarray]]
    windows: np.ndarray
    spans: Spans
    checks: Spans

    def text_at(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, place, side="right") - 1


def _covered(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """For each place, whether one of the ranges ``low`` to ``high`` (included) holds it."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, low, 1)
    np.add.at(change, high + 1, -1)
    return np.cumsum(change)[:-1] > 0


def parse(texts: list[str], window: int = WINDOW) -> Parsed:
    """Recompress ``texts``."""
    words = split_words(texts)
    sizes = np.diff(words.first)
    first = words.first[:-1] + np.arange(len(texts)) + 1
    total = len(words.names) + len(texts) + 1
    inert = np.zeros(total, bool)
    inert[np.append(first - 1, total - 1)] = True
    names = np.zeros(total, np.uint64)
    names[~inert] = words.names
    starts = np.arange(total)
    symbols = Symbols(names, starts, starts + 1, starts, starts + 1, inert)
    symbols.join_runs(SHORT_LIMIT)
    for turn in range(SHORT_ROUNDS):
        symbols.join_pairs(SHORT_LIMIT, turn)
    edges = np.cumsum(inert)
    chosen = ((symbols.end - symbols.start > SHORT_LIMIT) & (symbols.high - symbols.low <= window) & ~symbols.inert
              & (edges[symbols.low] == edges[symbols.high - 1]) & ~inert[symbols.low])
    short = symbols.low[chosen], symbols.high[chosen]
    windows = np.zeros(total, bool)
    windows[:max(0, total - window + 1)] = edges[window - 1:] == edges[:max(0, total - window + 1)]
    windows &= ~inert
    bare = np.flatnonzero(windows & ~_covered(np.maximum(short[1] - window, 0), short[0], total))
    long, seen = [], np.zeros(0, np.int64)
    for level, limit in enumerate(LONG_LIMITS):
        for turn in range(LONG_ROUNDS):
            symbols.join_runs(limit)
            symbols.join_pairs(limit, SHORT_ROUNDS + level * LONG_ROUNDS + turn)
        whole = ~symbols.inert & (symbols.end - symbols.start >= window)
        long.append((symbols.start[whole], symbols.end[whole]))
    long.append((first[sizes >= window], (first + sizes)[sizes >= window]))
    for level, (start, end) in enumerate(long):
        made = start * total + end
        new = ~np.isin(made, seen)
        long[level], seen = (start[new], end[new]), np.concatenate([seen, made])
    return Parsed(words, first, short, bare, long, windows, Spans(names, 1), Spans(names, 2))


def _places(marks: np.ndarray, parsed: Parsed, start: np.ndarray) -> np.ndarray:
    """A number for each place in the corpus."""
    text = parsed.text_at(start)
    return mix(marks[text] ^ mix(start - parsed.first[text])).view(np.int64)


def _grouped(text: np.ndarray, n_texts: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """Per text the list of its rows, ``text`` being in any order."""
    order = np.argsort(text, kind="stable")
    offsets = np.searchsorted(text[order], np.arange(n_texts + 1)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(values[order]) for values in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets), rows)


def name_symbols(marks: np.ndarray, texts: list[str], window: int) -> dict[str, pa.Array]:
    """Number of words, their digest and the symbols to be counted, for each text."""
    parsed = parse(texts, window)
    low, high = (np.concatenate([a, b]) for a, b in zip(parsed.short, (parsed.bare, parsed.bare + window)))
    start, end = (np.concatenate([level[i] for level in parsed.long]) for i in (0, 1))
    none = np.zeros(len(low), np.int64)
    return {
        "n_words": pa.array(np.diff(parsed.words.first)),
        "digest": pa.array(parsed.words.kept_digests(np.ones(len(parsed.words.names), bool))),
        "symbols": _grouped(parsed.text_at(np.concatenate([low, start])), len(texts), {
            "name": parsed.spans(np.concatenate([low, start]), np.concatenate([high, end])).view(np.int64),
            "check": np.concatenate([none, parsed.checks(start, end).view(np.int64)]),
            "place": np.concatenate([none, _places(marks, parsed, start)])}),
    }


def judge_windows(marks: np.ndarray, texts: list[str], shared: pa.StructArray, window: int) -> dict[str, pa.Array]:
    """Confirmed stretches of each text, and its windows that are still to be counted.

    ``shared`` holds the names that occur twice or more, with their number and first place.
    """
    parsed = parse(texts, window)
    size = len(parsed.windows)
    known = [pc.struct_field(shared, i).to_numpy(zero_copy_only=False) for i in range(4)]
    name, index = np.unique(known[0], return_index=True)
    check, n, place = (np.append(values[index], 0) for values in known[1:])

    def look_up(start: np.ndarray, end: np.ndarray, checked: bool) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each stretch, and its row among the shared names."""
        wanted = parsed.spans(start, end).view(np.int64)
        row = np.searchsorted(name, wanted)
        found = np.append(name, 0)[row] == wanted
        found &= row < len(name)
        if checked:
            found &= check[row] == parsed.checks(start, end).view(np.int64)
        return np.where(found, n[row], 1), row

    within = np.zeros(size, np.int64)  # occurrences of the longest shared symbol around each place
    until = np.zeros(size, np.int64)  # its end
    leads = np.zeros(size, bool)  # whether this is its first occurrence
    stretches = []
    for start, end in parsed.long:
        count, row = look_up(start, end, True)
        start, end, count, row = (values[count > 1] for values in (start, end, count, row))
        stretches.append((start, end))
        inside = np.repeat(start - np.concatenate([[0], np.cumsum(end - start)[:-1]]).astype(np.int64), end - start)
        inside = inside + np.arange(len(inside))
        for values, new in ((within, count), (until, end), (leads, _places(marks, parsed, start) == place[row])):
            values[inside] = np.repeat(new, end - start)
    confirmed = until >= np.arange(size) + window
    low, high = parsed.short
    count, _ = look_up(low, high, False)
    around = np.maximum(high - window, 0)
    single = _covered(around[count == 1], low[count == 1], size)
    single[parsed.bare[look_up(parsed.bare, parsed.bare + window, False)[0] == 1]] = True
    # These short symbols, and so the windows with them, occur in copies of one long symbol only.
    own = (until[low] >= high) & (count <= within[low])
    leads &= ~_covered(around[own], low[own], size)
    start = np.flatnonzero(parsed.windows & ~single & (~confirmed | leads))
    text = parsed.text_at(start)
    begin, end = (np.concatenate([stretch[i] for stretch in stretches]) for i in (0, 1))
    owner = parsed.text_at(begin)
    return {
        "stretches": _grouped(owner, len(texts), {"start": (begin - parsed.first[owner]).astype(np.int32),
                                                  "end": (end - parsed.first[owner]).astype(np.int32)}),
        "windows": _grouped(text, len(texts), {
            "start": (start - parsed.first[text]).astype(np.int32),
            "name": parsed.spans(start, start + window).view(np.int64),
            "check": parsed.checks(start, start + window).view(np.int64)}),
    }


def cut_stretches(marks: np.ndarray, texts: list[str], stretches: pa.StructArray, window: int) -> dict[str, pa.Array]:
    """Number of removed words and digest of the others, for each text.

    ``stretches`` has ``text`` (its number in ``texts``), ``start`` and ``end``.
    """
    words = split_words(texts)
    text, start, end = (pc.struct_field(stretches, i).to_numpy(zero_copy_only=False) for i in range(3))
    removed = _covered(words.first[text] + start, words.first[text] + end - 1, len(words.names))
    total = np.append(0, np.cumsum(removed))[words.first]
    return {"n_removed": pa.array(np.diff(total)), "digest": pa.array(words.kept_digests(~removed))}


def _map_marked(rows: DataFrame, columns: str, compute, window: int) -> DataFrame:
    """``mark`` and the ``columns`` that ``compute`` gives for slices of ``mark``, ``text`` and a list column."""
    schema = StructType([rows.schema["mark"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(pc.binary_length(batch.column(1)).to_pylist()):
                part = batch.slice(a, b - a)
                marks = part.column(0).to_numpy().view(np.uint64)
                lists = []
                if part.num_columns > 2:
                    listed = part.column(2)
                    owner = pc.list_parent_indices(listed).to_numpy()
                    flat = listed.flatten()
                    lists = [flat if compute is judge_windows else pa.StructArray.from_arrays(
                        [pa.array(owner), *flat.flatten()], ["text", "start", "end"])]
                found = compute(marks, part.column(1).to_pylist(), *lists, window)
                yield pa.RecordBatch.from_arrays([part.column(0), *(found[f.name].cast(f.type) for f in list(arrow)[1:])], schema=arrow)

    return rows.mapInArrow(run, schema)


def _bit(mark: Column) -> Column:
    return F.pmod(mark, F.lit(BITMAP_BITS)) + 1


def only_marked(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``mark`` is in ``marks``, and a few others.

    A bitmap of fixed size goes to every task, so texts that aren't needed do not move.
    """
    bits = (marks.select(_bit(F.col("mark")).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bits")))
    place = F.bitmap_bit_position(_bit(F.col("mark")))
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = docs.withColumn("_bucket", F.bitmap_bucket_number(_bit(F.col("mark")))).join(F.broadcast(bits), "_bucket")
    return joined.filter(F.getbit(byte, (place % 8).cast("int")) == 1).drop("_bucket", "_bits")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` for every document.

    ``kept_sha256`` is the digest of the words that stay, joined by one space. Windows are
    judged on the input, not on what is left of it. Texts of fewer words than a window lose
    nothing; NULL and empty ones have no words. Documents may be of any length. Rows that repeat
    a document repeat its windows, so both lose them; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text, "doc_id").alias("mark"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    named = stored(_map_marked(docs.select("mark", "text"), (
        "n_words long, digest string, symbols array<struct<name: long, check: long, place: long>>"), name_symbols, window), "symbols")
    symbols = named.select("mark", F.inline("symbols"))
    # Stored first: a join splits the occurrences of a frequent name only if it reads both sides as they are.
    shared = stored(symbols.groupBy("name", "check").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
                    .filter("n > 1"), "shared-names")
    by_text = stored(symbols.select("mark", "name", "check").join(shared, ["name", "check"]).groupBy("mark")
                     .agg(F.collect_set(F.struct("name", "check", "n", "place")).alias("shared")), "shared-symbols")
    texts = docs.select("mark", "text")
    judged = stored(_map_marked(
        only_marked(texts, by_text).join(by_text, "mark").select("mark", "text", "shared"),
        "stretches array<struct<start: int, end: int>>, windows array<struct<start: int, name: long, check: long>>",
        judge_windows, window), "judged-windows")
    windows = judged.select("mark", F.inline("windows"))
    repeated = stored(windows.groupBy("name", "check").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-windows")
    stretches = (windows.join(repeated, ["name", "check"]).select("mark", "start", (F.col("start") + window).alias("end"))
                 .unionByName(judged.select("mark", F.inline("stretches"))))
    cut = stored(stretches.groupBy("mark").agg(F.collect_set(F.struct("start", "end")).alias("stretches")), "repeats")
    changed = _map_marked(only_marked(texts, cut).join(cut, "mark").select("mark", "text", "stretches"),
                          "n_removed long, digest string", cut_stretches, window).dropDuplicates(["mark"])
    return (docs.select("doc_id", "mark").join(named.select("mark", "n_words", "digest").dropDuplicates(["mark"]), "mark")
            .join(changed.withColumnRenamed("digest", "_left"), "mark", "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("_left", "digest").alias("kept_sha256")))
