"""Words of many texts at once, as numpy arrays.

Words are what stands between blanks. All texts of a batch share one array of bytes in which
each word is followed by one space, so a stretch of kept words is a stretch of bytes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLANKS = b" \t\n\v\f\r"

#: Bytes that are hashed at once, unless a word alone is longer.
HASHED_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    values = values.astype(np.uint64) + _ODD
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _factors(power: int) -> np.ndarray:
    """A random factor for each place in a word of up to ``2 ** power`` bytes."""
    return mix(np.arange(1 << power))


@dataclass
class Words:
    """``data`` holds the words, each with a space after it; word i starts at ``starts[i]``.

    ``ends[i]`` is the place of its space, ``names[i]`` its 64-bit hash, and text t has the
    words from ``first[t]`` to ``first[t + 1]``. ``broken[i]`` tells whether a break character
    stands between word i and the next.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray
    first: np.ndarray
    broken: np.ndarray

    def text_of_words(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def kept_digests(self, kept: np.ndarray) -> list[str]:
        """SHA-256 of each text's ``kept`` words, joined by one space."""
        sizes = self.ends - self.starts + 1
        data = (self.data if kept.all() else self.data[np.repeat(kept, sizes)]).tobytes()
        bounds = np.concatenate([[0], np.cumsum(np.where(kept, sizes, 0))])[self.first].tolist()
        view = memoryview(data)
        return [hashlib.sha256(view[a:max(a, b - 1)]).hexdigest() for a, b in zip(bounds, bounds[1:])]


def split_words(texts: list[str], breaks: bytes = b"", blanks: bytes = BLANKS, lower: bool = False) -> Words:
    """Words of ``texts``: what stands between ``blanks`` and ``breaks``.

    With ``lower``, A-Z become a-z. Empty texts have no words.
    """
    parts = [text.encode() for text in texts]
    raw = b"\n".join([*parts, b""])
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
    kind = np.zeros(256, np.uint8)
    kind[list(blanks + b"\n")], kind[list(breaks)] = 1, 2
    gap = kind[data]
    inside = np.concatenate([[False], gap == 0])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(part) + 1 for part in parts], dtype=np.int64)]))
    if breaks and len(starts):
        broken = np.add.reduceat(gap == 2, starts) > 0
    else:
        broken = np.zeros(len(starts), bool)
    kept = data[inside[:-1] | inside[1:]].copy()
    sizes = ends - starts + 1
    ends = np.cumsum(sizes) - 1
    starts = ends - sizes + 1
    kept[ends] = 32
    names = np.zeros(len(starts), np.uint64)
    factors = _factors(max(12, int(sizes.max(initial=0)).bit_length()))
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(kept), HASHED_BYTES)), len(starts)))
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        begin, end = starts[a], ends[b - 1] + 1
        place = np.arange(begin, end) - np.repeat(starts[a:b], sizes[a:b])
        names[a:b] = np.add.reduceat(factors[place] * (kept[begin:end] + np.uint64(1)), starts[a:b] - begin)
    names = mix(names)
    return Words(kept, starts, ends, names, first, broken)


class Spans:
    """Hashes of stretches of words, each in constant time.

    Two stretches of the same words have the same hash. ``seed`` gives independent hashes.
    """

    def __init__(self, names: np.ndarray, seed: int):
        base = int(mix(np.array([seed]))[0]) | 1
        n = len(names) + 1
        self._down = _powers(pow(base, -1, 1 << 64), n)
        up = _powers(base, n)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(names ^ np.uint64(seed)) * up[:-1], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``start`` up to ``end``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


@lru_cache(maxsize=4)
def _power_table(base: int, power: int) -> np.ndarray:
    table = np.ones(1, np.uint64)
    for i in range(power):
        table = np.concatenate([table, table * np.uint64(pow(base, 1 << i, 1 << 64))])
    return table


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _power_table(base, max(12, (n - 1).bit_length()))[:n]
