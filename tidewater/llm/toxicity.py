"""Toxicity of texts whose insults may be disguised, by a noisy-channel model.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are lattices: each sign may stand for
itself or for the letters it imitates, a repeated letter for one or two, and a space for itself
or for nothing. The Viterbi path under a character trigram model of the corpus restores the
words. The score of the restored text comes from words and word beginnings that labelled texts
show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import TextFunction, map_texts

#: Labelled documents that the signs of toxicity are learned from, at most.
LABELLED_SAMPLE = 20_000

#: Toxic documents that must show a sign, and the least share of toxic ones among all with it,
#: after adding DOUBT harmless ones.
LEAST_TOXIC, LEAST_SHARE, DOUBT = 6, 0.8, 1.0

#: Letters that signs imitate.
IMITATED = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
            "!": "i", "|": "il", "+": "t", "€": "e"}

#: Log-probability of writing a letter as a sign, of repeating a letter, and of a space within a word.
SIGN_COST, REPEAT_COST, SPACE_COST = math.log(0.05), math.log(0.1), math.log(0.02)

#: Character classes of the trigram model: 0 is anything but a letter, 27 a letter beyond a-z.
CLASSES = 28
_CLASS_OF = np.array([1 + i - 97 if 97 <= i <= 122 else 27 if chr(i).isalpha() and i > 127 else 0
                      for i in range(256)], np.int64)

_DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+€].*|.*([^\W\d_])\1\1.*)", re.S)
#: Class of a character as written, CLASSES if it may stand for several.
_READ_AS = np.array([CLASSES if chr(i) in IMITATED else _CLASS_OF[i] for i in range(255)] + [27], np.int64)

_GAPS = ".*_-"
_SPELLED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")

#: Characters of the longest words and runs whose restored form a worker remembers.
REMEMBERED = 64

#: Letters read from each place of a spelled stretch; more than any beginning that is a sign has.
SPELLED_LETTERS = 12
_LONG_REPEAT = re.compile(r"(.)\1{2,}", re.S)
_EDGES = ".,;:?\"'()[]{}<>%&#*-_=/\\"


def character_model(docs: DataFrame) -> np.ndarray:
    """ln P(c | a, b) of character classes over all whole texts, 28 x 28 x 28.

    A task sends its sums only, one row per trigram at most.
    """
    size = CLASSES ** 3

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = _CLASS_OF[np.frombuffer(f"  {text} ".lower().encode("latin-1", "replace"), np.uint8)]
                total += np.bincount((found[:-2] * CLASSES + found[1:-1]) * CLASSES + found[2:], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"trigram": used, "n": total[used]})

    summed = (docs.filter(F.length("text") > 0).select("text").mapInArrow(count, "trigram long, n long")
              .groupBy("trigram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(size, 0.1)
    counts[summed["trigram"].astype(int)] += summed["n"]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _class_of(letter: str) -> int:
    code = ord(letter)
    return code - 96 if 97 <= code <= 122 else 27 if letter.isalpha() else 0


@lru_cache(maxsize=10_000)
def _readings(sign: str) -> list[tuple[str, int, float]]:
    """What a sign may stand for: letter, class and log-probability."""
    letters = [(letter, _class_of(letter), SIGN_COST) for letter in IMITATED.get(sign, "")]
    return letters or [(sign, _class_of(sign), 0.0)]


def restore(written: str, model: list[float]) -> str:
    """The likeliest words behind disguised ones, by Viterbi over their lattice.

    A state is the classes of the last two letters; a repeated sign or a space may write
    nothing. ``model`` is the character model as a flat list.
    """
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    before = ""
    for sign in written:
        readings = _readings(sign)
        skipped = SPACE_COST if sign == " " else REPEAT_COST if sign == before else None
        if skipped is None and len(best) == 1 == len(readings):  # nothing to choose
            (state, (score, path)), (letter, kind, cost) = *best.items(), *readings
            best = {state % CLASSES * CLASSES + kind: (score + cost + model[state * CLASSES + kind], (path, letter))}
            before = sign
            continue
        following: dict[int, tuple[float, tuple | None]] = {}
        for state, (score, path) in best.items():
            row, start = state * CLASSES, state % CLASSES * CLASSES
            for letter, kind, cost in readings:
                value = score + cost + model[row + kind]
                old = following.get(start + kind)
                if old is None or value > old[0]:
                    following[start + kind] = value, (path, letter)
            if skipped is not None:
                old = following.get(state)
                if old is None or score + skipped > old[0]:
                    following[state] = score + skipped, path
        best = following
        before = before if sign == " " else sign
    path = max((score + model[state * CLASSES], state, path) for state, (score, path) in best.items())[2]
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def signs_of(word: str) -> list[str]:
    """What a restored word may be known by: itself and its beginnings."""
    return [f"{word} ", *(word[:n] for n in range(3, min(len(word), 9) + 1))]


class _Restored(dict):
    """Restored form of each word; a worker remembers the words it met."""

    def __init__(self, model: np.ndarray) -> None:
        super().__init__()
        self.model = model.ravel().tolist()

    def __missing__(self, word: str) -> str:
        core = word.strip(_EDGES)
        if _DISGUISED.fullmatch(core):
            core = restore(_LONG_REPEAT.sub(r"\1\1", core), self.model)
        if len(word) <= REMEMBERED:
            if len(self) >= 200_000:
                self.clear()
            self[word] = core
        return core


def droppable_spaces(model: np.ndarray) -> np.ndarray:
    """By the classes in ``xy zw``: whether the text may be likelier without the space.

    Class ``CLASSES`` stands for any. Where the answer is no, no path drops the space.
    """
    gain = (SPACE_COST + model[:, :, :, None] + model[None]
            - model[:, :, 0, None, None] - model[None, :, 0, :, None] - model[0][None, None])
    for axis in range(4):
        gain = np.concatenate([gain, gain.max(axis=axis, keepdims=True)], axis=axis)
    return gain > 0


class _Words:
    """Distinct words of a text in lower case, and those that spaces or signs like them split.

    A worker gets it as a broadcast value, so what it remembers lasts from task to task.
    """

    def __init__(self, model: np.ndarray):
        self.restored, self.droppable, self.joined = _Restored(model), droppable_spaces(model), {}

    def _join(self, run: str) -> set[str]:
        """Words that only dropping spaces gives.

        Letters spelled one by one hold too little to tell where a word ends, so there a word
        may begin at each of them.
        """
        if run in self.joined:
            return self.joined[run]
        model = self.restored.model
        words = set(restore(run, model).split())
        for stretch in _SPELLED.findall(run):
            letters = _LONG_REPEAT.sub(r"\1\1", stretch.replace(" ", ""))
            words.update(restore(letters[i:i + SPELLED_LETTERS], model) for i in range(len(letters) - 2))
        words.difference_update(run.split(), map(self.restored.__getitem__, run.split()))
        if len(run) <= REMEMBERED:
            if len(self.joined) >= 200_000:
                self.joined.clear()
            self.joined[run] = words
        return words

    def __call__(self, text: str) -> set[str]:
        text = text.lower()
        words = set(text.split())
        for gap in _GAPS:
            text = text.replace(gap, " ")
        line = f"  {' '.join(text.split())}  "
        signs = np.frombuffer(line.encode("utf-32-le", "replace"), np.uint32)
        kinds = _READ_AS[np.minimum(signs, 255)]
        spaces = np.flatnonzero(signs[1:-1] == 32) + 1

        def beyond(far: int, near: int) -> np.ndarray:
            """Class of the letter before or after the one at the space, if that is certain."""
            unsure = (signs[spaces + far] == 32) | (signs[spaces + far] == signs[spaces + near])
            return np.where(unsure, CLASSES, kinds[spaces + far])

        spaces = spaces[1:-1] if len(spaces) > 2 else spaces[:0]
        dropped = self.droppable[beyond(-2, -1), kinds[spaces - 1], kinds[spaces + 1], beyond(2, 1)]
        kept = np.concatenate([[1], spaces[~dropped], [len(line) - 2]])
        before = np.concatenate([[0], np.flatnonzero(~dropped) + 1, [len(spaces) + 1]])
        for i in np.flatnonzero(np.diff(before) > 1).tolist():
            words |= self._join(line[kept[i] + 1:kept[i + 1]])
        return words


class _Innocence(dict):
    """Chance that a word is harmless; words without signs are 1."""

    def __init__(self, signs: dict[str, float]):
        super().__init__()
        self.signs, self.heads, self.restored = signs, {sign[:3] for sign in signs}, {}

    def __missing__(self, word: str) -> float:
        if len(self) >= 300_000:
            self.clear()
        core, chance = self.restored[word], 1.0
        if f"{core} "[:3] in self.heads:  # all signs of a word begin alike
            chance -= max(self.signs.get(sign, 0.0) for sign in signs_of(core))
        self[word] = chance
        return chance


def learn_signs(texts: DataFrame, reader: Broadcast) -> dict[str, float]:
    """Signs of toxicity in rows of ``text`` and ``toxic``, with the share of toxic texts.

    ``reader`` splits texts into words.
    """
    def counted(wanted: frozenset[str] | None):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words_of = reader.value
            restored = words_of.restored
            for batch in batches:
                found: Counter[str] = Counter()
                for text in batch.column(0).to_pylist():
                    signs = {sign for word in words_of(text) for sign in signs_of(restored[word])}
                    found.update(signs if wanted is None else signs & wanted)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                 names=["sign", "n"])
        return count

    def summed(toxic: int, wanted: frozenset[str] | None) -> DataFrame:
        return (texts.filter((F.col("toxic") == toxic) & F.col("text").isNotNull()).select("text")
                .mapInArrow(counted(wanted), "sign string, n long").groupBy("sign").agg(F.sum("n").alias("n")))

    bad = {row.sign: row.n for row in summed(1, None).filter(F.col("n") >= LEAST_TOXIC).toLocalIterator()}
    good = {row.sign: row.n for row in summed(0, frozenset(bad)).toLocalIterator()}
    shares = {sign: n / (n + good.get(sign, 0) + DOUBT) for sign, n in bad.items()}
    return {sign: share for sign, share in shares.items() if share >= LEAST_SHARE}


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of all learning from labels."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    The character model is counted on all texts. Signs are learned from up to ``most``
    labelled documents that are not held out, chosen by their ids. The score is the chance
    that one of the text's signs is right, each word counting by its strongest; a NULL or
    empty text, or any text if no label is toxic, scores 0. Repeated rows score alike; other
    columns are ignored.
    """
    chosen = (labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    model = character_model(docs)
    context = docs.sparkSession.sparkContext
    reader = context.broadcast(_Words(model))
    innocence = context.broadcast(_Innocence(learn_signs(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), reader)))

    def start() -> TextFunction:
        words_of, harmless = reader.value, innocence.value
        harmless.restored = words_of.restored
        return lambda texts: {"score": [1 - math.prod(map(harmless.__getitem__, words_of(text))) for text in texts]}

    return map_texts(docs, "score double", start).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
