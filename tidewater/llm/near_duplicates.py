"""Near-duplicate documents by HyperMinHash sketches, confirmed on the full shingle sets.

1. Documents with the same set of word shingles form a class with one representative.
2. A representative's sketch has 256 registers. Each shingle hash picks a register, and the
   smallest hash in it is stored as its leading-zero count and the ten bits after the first
   one. Registers that no shingle picks are filled by hashing the shingles anew.
3. Bands of six registers put representatives into buckets. A pair at similarity 0.8 shares
   no bucket with a probability of 3 in a million.
4. Each bucket's members are compared with its smallest id.
5. A pair whose similarity, estimated from the registers and corrected for chance collisions,
   is clearly too low is dropped; the others are checked on the whole sets.
6. Where that leaves a bucket with documents that nothing connects, all its members are
   compared with each other within tasks: by registers, and those that resemble another
   one by their whole sets. A large bucket is spread over many tasks, and a task returns at
   most one row per member, never the pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import TextFunction, map_texts
from tidewater.operators.graph import connected_components
from tidewater.session import fresh_dir

REGISTERS = 256
BAND_REGISTERS = 6
BANDS = REGISTERS // BAND_REGISTERS

#: Chance that two unrelated registers hold the same value.
COLLISION = 2.0 ** -11

#: Standard errors by which an estimate may fall short of the wanted similarity.
TOLERANCE = 5.0

#: Members of a bucket, and shingles of all of them, that are compared in one place with as many others.
BLOCK, BLOCK_SHINGLES = 2048, 1_000_000

#: Ids that may be sent to every task instead of moving texts to them; 16 MB.
SENT_IDS = 2_000_000


class _WordHashes(dict):
    """64-bit hash of each word; a worker remembers the words it met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 150_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of so many words, A-Z taken as a-z.

    A shorter text is one run; one without words has none.
    """
    found = text.encode().lower().split()
    hashes = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    length = min(words, len(hashes))
    if not length:
        return hashes
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        runs = _mix(runs + hashes[i:i + len(runs)])
    return np.unique(runs)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty: 16 bits per register.

    Round 0 uses the hashes as they are. Later rounds hash them anew and fill only what is
    still free, so two sets get equal registers as often as their Jaccard similarity.
    """
    values = np.zeros(REGISTERS, np.uint16)
    free, first = np.ones(REGISTERS, bool), 0
    while free.any():
        count = 1 if first == 0 else max(1, min(4 * REGISTERS // len(hashes), 4096))
        rounds = np.arange(first, first + count, dtype=np.uint64)[:, None]
        drawn = _mix(hashes + rounds * np.uint64(0x9E3779B97F4A7C15)) if first else hashes[None, :]
        drawn = np.sort(drawn, axis=1)
        # A float's exponent and leading mantissa bits are the zero count and the bits after it.
        short = (drawn >> np.uint64(8)).astype(np.float64).view(np.uint64) >> np.uint64(42)
        codes = (short + rounds * np.uint64(0x9E37)).astype(np.uint16)
        places = (drawn & np.uint64(REGISTERS - 1)).astype(np.intp)
        latest = np.zeros(REGISTERS, np.uint16)
        picked = np.zeros(REGISTERS, bool)
        latest[places.ravel()[::-1]] = codes.ravel()[::-1]  # the first round's smallest is set last
        picked[places.ravel()] = True
        new = free & picked
        values[new] = latest[new]
        free &= ~picked
        first += count
    return values


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class`` (a digest of the set) and ``registers``."""
    def start() -> TextFunction:
        def compute(texts: list[str]) -> dict[str, list]:
            sets = [shingle_hashes(text, words) for text in texts]
            return {"n_shingles": list(map(len, sets)),
                    "class": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "registers": [registers(s).tobytes() if len(s) else None for s in sets]}
        return compute

    return map_texts(docs, "n_shingles long, class binary, registers binary", start)


def _written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, so that they are computed once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_ids(docs: DataFrame, ids: DataFrame, how: str, key: Column | None = None) -> DataFrame:
    """``docs`` joined with a written table of distinct ``doc_id``, by ``key`` if given.

    A list of up to :data:`SENT_IDS` is sent to the documents, so that texts need not move.
    """
    few = ids.limit(SENT_IDS + 1).count() <= SENT_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id" if key is None else key == ids["doc_id"], how)


def _least_equal(percent: int) -> float:
    """Share of equal registers, corrected for chance, below which a pair is clearly too far apart."""
    wanted = percent / 100
    return wanted - TOLERANCE * (wanted * (1 - wanted) / REGISTERS) ** 0.5


def _similar_enough(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that sizes and registers do not rule out."""
    least = _least_equal(percent)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                               for i in (2, 3))
                same = (left == right).mean(axis=1)
                near = (same - COLLISION) / (1 - COLLISION) >= least
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(near)) for c in batch.columns[:2]], names=["a", "b"])

    one, other = (classes.select(F.col("rep").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                 F.col("registers").alias(f"r_{side}")) for side in "ab")
    sized = (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return (pairs.join(one, "a").join(other, "b").filter(sized).select("a", "b", "r_a", "r_b")
            .mapInArrow(estimate, "a long, b long"))


def _shingle_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents named in ``ids``; only their texts are read again."""
    def start() -> TextFunction:
        return lambda texts: {"shingles": [shingle_hashes(text, words).view(np.int64) for text in texts]}

    wanted = _written(ids.distinct(), "compared")
    return _written(map_texts(_with_ids(docs.select("doc_id", "text"), wanted, "left_semi"),
                              "shingles array<long>", start), "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    sets = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), words)
    one, other = (sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"s_{side}")) for side in "ab")
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(one, "a").join(other, "b")
            .select("a", "b", common.alias("common"), (F.size("s_a") + F.size("s_b")).alias("both"))
            .filter(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b"))


def _meet(members: DataFrame, parts: Column, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` of all members of each bucket, so that any two of them meet.

    A bucket is cut into so many ``parts``, and every two parts meet in a place of their own.
    """
    part = F.pmod(F.xxhash64("rep"), "_parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda i: (i != F.col("_part")) | (F.col("_parts") == 1))
    place = ["bucket", "_low", "_high"]
    rows = (members.withColumn("_parts", parts.cast("int")).withColumn("_part", part)
            .withColumn("_met", F.explode(others))
            .select("bucket", F.least("_part", "_met").alias("_low"), F.greatest("_part", "_met").alias("_high"),
                    *(c for c in members.columns if c != "bucket")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_place = [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                if start < end:
                    here = tuple(keys[:, start].tolist())
                    if held and here != held_place:
                        yield from compare(pa.Table.from_batches(held)).to_batches()
                        held = []
                    held_place = here
                    held.append(batch.slice(start, end - start))
        if held:
            yield from compare(pa.Table.from_batches(held)).to_batches()

    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(run, schema)


def resembling(component: np.ndarray, size: np.ndarray, codes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and registers let each member be similar to one of another component.

    Two members that are already known to resemble others need no comparison.
    """
    least = _least_equal(percent) * (1 - COLLISION) + COLLISION
    found = np.zeros(len(size), bool)
    for i in range(len(size) - 1):
        fit = (component[i + 1:] != component[i]) & (
            100 * np.minimum(size[i + 1:], size[i]) >= percent * np.maximum(size[i + 1:], size[i]))
        others = np.flatnonzero(fit & ~found[i + 1:] if found[i] else fit) + i + 1
        if len(others):
            near = others[(codes[others] == codes[i]).mean(axis=1) >= least]
            found[near] = True
            found[i] |= len(near) > 0
    return found


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that links at ``percent`` % similarity lead to.

    The sizes of all intersections are products of a matrix of sets by shingles, taken some
    shingles at a time; a shingle of one set alone does not count.
    """
    count, width = len(sets), 1024
    sizes = np.fromiter(map(len, sets), np.int64, count)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(count), sizes), times > 1
    column = (np.cumsum(shared) - 1)[shingle]
    order = np.flatnonzero(shared[shingle])
    order = order[np.argsort(column[order], kind="stable")]
    common = np.zeros((count, count), np.float32)
    edges = np.searchsorted(column[order], np.arange(0, shared.sum() + width, width))
    for start, end in zip(edges, edges[1:]):
        here = order[start:end]
        if len(here):
            held = np.zeros((count, width), np.float32)
            held[owner[here], column[here] % width] = 1
            common += held @ held.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    first = np.full(count, -1)
    for i in range(count):
        if first[i] < 0:
            reached = new = np.arange(count) == i
            while new.any():
                new = linked[new].any(axis=0) & ~reached
                reached = reached | new
            first[reached] = i
    return first


def _remaining_links(members: DataFrame, docs: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all members of a bucket which links between its members connect.

    ``members`` has ``bucket``, ``members``, ``rep``, ``component``, ``n_shingles``, ``registers``.
    """
    def resemble(rows: pa.Table) -> pa.Table:
        component, size = (rows.column(c).to_numpy() for c in ("component", "n_shingles"))
        codes = np.frombuffer(b"".join(rows.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        return rows.select(["bucket", "rep"]).filter(pa.array(resembling(component, size, codes, percent)))

    def link(rows: pa.Table) -> pa.Table:
        rep = rows.column("rep").to_numpy()
        lists = rows.column("shingles").combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy())
        first = linked_groups(np.split(lists.flatten().to_numpy(), ends[:-1]), percent)
        return pa.table({"a": rep[first], "b": rep}).filter(pa.array(first != np.arange(len(rep))))

    alike = _written(_meet(members, F.ceil(F.col("members") / block), resemble, "bucket long, rep long").distinct(), "alike")
    sets = _shingle_sets(docs, alike.select(F.col("rep").alias("doc_id")), words).withColumnRenamed("doc_id", "rep")
    sizes = (alike.join(sets.select("rep", F.size("shingles").alias("n")), "rep").groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles_in_all")))
    parts = F.ceil(F.greatest(F.col("members") / block, F.col("shingles_in_all") / BLOCK_SHINGLES))
    return _meet(alike.join(sizes, "bucket").join(sets, "rep"), parts, link, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked if the Jaccard similarity of their sets of ``words``-word shingles
    is ``percent`` % or more; ``component_id`` is the smallest id that links lead to, and
    its document is the one ``kept``. A text that is NULL, empty or without words is linked
    with nothing. Repeated rows share their result; rows without an id take that of an equal
    text and are never kept in place of it. Other columns are ignored. ``block`` is how many
    members of a bucket are compared with as many others in one place.
    """
    sketches = _written(sketch_documents(docs, words), "sketches")
    classes = _written(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("class")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
             F.first("registers").alias("registers")), "classes")

    width = 2 * BAND_REGISTERS
    bands = classes.select("rep", F.explode(F.array(*(
        F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)))).alias("bucket"))
    shared = (bands.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("members"))
              .filter("members > 1"))
    members = _written(bands.join(shared, "bucket"), "buckets")

    first = members.filter("rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    likely = _written(_similar_enough(first, classes, percent), "candidates")
    links = _written(_confirmed(likely, docs, words, percent), "links")
    components = connected_components(links, "a", "b")

    placed = (members.filter("members > 2 AND rep != hub")
              .join(components, members["rep"] == components["node"], "left")
              .select("bucket", "members", "rep", F.coalesce("component", "rep").alias("component")))
    apart = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("bucket"))
    unconnected = placed.join(apart, "bucket").join(classes.select("rep", "n_shingles", "registers"), "rep")
    more = _written(_remaining_links(unconnected, docs, words, percent, block), "links")
    if not more.isEmpty():
        components = connected_components(links.union(more), "a", "b")

    by_class = classes.join(components, classes["rep"] == components["node"], "left").select(
        "class", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "class").join(by_class, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.col("n_shingles") == 0).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of ``docs``; all columns stay as they are.

    Of rows that repeat both id and text one stays. Rows without an id are told apart by their
    text and stay only where no document with an id is in their group. Texts without words are
    in no group; very long ones are compared whole.
    """
    named = F.coalesce(docs["doc_id"], F.shiftrightunsigned(F.xxhash64(docs["text"]), 2).bitwiseOR(F.lit(1 << 62)))
    groups = group_near_duplicates(docs.select(named.alias("doc_id"), "text"), words, percent)
    listed = _written(groups.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                      .filter("NOT kept OR n > 1"), "listed")
    single = _with_ids(docs, listed.select("doc_id"), "left_anti", named)
    repeated = listed.filter("kept").select("doc_id")
    if repeated.isEmpty():
        return single
    rows = _with_ids(docs, repeated, "left_semi", named).select(
        named.alias("id"), F.sha2("text", 256).alias("digest"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return single.union(rows.dropDuplicates(["id", "digest"]).select("row.*"))
