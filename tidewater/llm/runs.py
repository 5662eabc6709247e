"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with smallest period q that is at least three periods and 24
words long and that no neighbouring word extends. Long periods are found by string
synchronising sets, at two lengths of context for each doubling of the period:

1. Every place has the hash of its next k words. Places whose hash is smallest in some window
   of k / 3 places are selected. Equal surroundings select equal places.
2. Two neighbouring selected places with equal context lie one period apart if they belong to
   a run with a period of up to k words. Each such pair proposes a period.
3. The proposed period is extended in both directions and kept if it makes a run.

A run with a short period selects too many places, or none that tells periods apart, so periods
of up to eight words are found by comparing each word with the one q before it.

All of it happens within a text, so texts are spread over tasks and nothing is shuffled.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from tidewater.llm.texts import TextFunction, map_texts
from tidewater.llm.words import Spans, mix, split_words

#: Words of the shortest run, and periods that it holds at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Longest period that is found by comparing words one by one.
SHORT_PERIOD = 8

COLUMNS = ("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, "
           "collapsed_sha256 string")


def _short_runs(names: np.ndarray, text: np.ndarray) -> list[np.ndarray]:
    """Start, end and period of runs whose period is short; periods need not be smallest."""
    found = []
    for period in range(1, min(SHORT_PERIOD, len(names) - 1) + 1):
        same = (names[period:] == names[:-period]) & (text[period:] == text[:-period])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
        start, end = edges[::2], edges[1::2] + period
        found.append(np.stack([start, end, np.full(len(start), period)]))
    return found


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def synchronising_places(context: np.ndarray, width: int) -> np.ndarray:
    """Places whose context hash is smallest in some window of ``width`` places."""
    if len(context) < width:
        return np.zeros(0, np.int64)
    least = _smallest_in_window(context, width)
    edge = np.full(width - 1, np.iinfo(np.uint64).min, np.uint64)
    around = ~_smallest_in_window(~np.concatenate([edge, least, edge]), width)  # greatest of the windows' least
    return np.flatnonzero(context == around)


def _extend(spans: Spans, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
    """Words that are equal from places ``a`` and ``b`` on, ``room`` at most (before them, with ``back``)."""
    low = np.zeros(len(a), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step:
        longer = low + step
        fits = longer <= room
        longer = np.where(fits, longer, 0)
        same = spans(a - longer, a) == spans(b - longer, b) if back else spans(a, a + longer) == spans(b, b + longer)
        low = np.where(fits & same, longer, low)
        step >>= 1
    return low


def _long_runs(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Start, end and period of runs with longer periods; periods need not be smallest.

    Texts too short for a scale's periods are left out of it.
    """
    found = [np.zeros((3, 0), np.int64)]
    context, covered = 12, SHORT_PERIOD
    sizes = np.diff(first)
    while (sizes >= LEAST_PERIODS * (covered + 1)).any():
        long = sizes >= LEAST_PERIODS * (covered + 1)
        if not long.all():
            names, moved = names[np.repeat(long, sizes)], first[:-1][long]
            origin = moved if covered == SHORT_PERIOD else origin[long]
            sizes = sizes[long]
            first = np.concatenate([[0], np.cumsum(sizes)])
        elif covered == SHORT_PERIOD:
            origin = first[:-1]
        text = np.repeat(np.arange(len(sizes)), sizes)
        spans = Spans(names, 1)
        place = np.arange(max(0, len(names) - context + 1))
        hashes = spans(place, place + context)
        chosen = synchronising_places(hashes, context // 3 + 1)
        chosen = chosen[text[chosen] == text[chosen + context - 1]]
        hashes = hashes[chosen] ^ mix(text[chosen])
        order = np.argsort(hashes, kind="stable")
        hashes, chosen = hashes[order], chosen[order]
        near = (hashes[1:] == hashes[:-1]) & (np.diff(chosen) <= context)
        a, b = chosen[:-1][near], chosen[1:][near]
        start = a - _extend(spans, a, b, a - first[text[a]], back=True)
        end = b + _extend(spans, a, b, first[text[b] + 1] - b, back=False)
        shift = origin[text[a]] - first[text[a]]
        found.append(np.unique(np.stack([start + shift, end + shift, b - a]), axis=1))
        covered, context = context, context * 4 // 3 if context % 3 == 0 else context * 3 // 2
    return np.concatenate(found, axis=1)


def _has_period(words: np.ndarray, period: int) -> bool:
    return bool((words[period:] == words[:-period]).all())


def _factors(n: int) -> list[int]:
    """Prime factors of ``n``."""
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] * (n > 1)


def find_runs(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Text, start, end and period of every run, ordered by text, start and period.

    ``names`` are the words of all texts and ``first`` the places where texts begin. Places are
    those in ``names``.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    proposed = np.concatenate([*_short_runs(names, text), _long_runs(names, first)], axis=1)
    length = proposed[1] - proposed[0]
    proposed = np.unique(proposed[:, length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * proposed[2])], axis=1)
    kept = [run for run in proposed.T.tolist() if not any(
        _has_period(names[run[0]:run[1]], run[2] // factor) for factor in _factors(run[2]))]
    runs = np.array(kept, np.int64).reshape(-1, 3)
    return np.column_stack([text[runs[:, 0]], runs])


def describe_runs(texts: list[str]) -> dict[str, list]:
    """The columns of :func:`report_runs` for each text."""
    words = split_words(texts)
    runs = find_runs(words.names, words.first)
    repeats = np.zeros(len(words.names) + 1, np.int64)
    np.add.at(repeats, runs[:, 1] + runs[:, 3], 1)
    np.add.at(repeats, runs[:, 2], -1)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    out: dict[str, list] = {name.split()[0]: [] for name in COLUMNS.split(", ")}
    for i in range(len(texts)):
        mine = [(start - int(words.first[i]), end - start, period)
                for _, start, end, period in runs[bounds[i]:bounds[i + 1]].tolist()]
        best = None
        for run in mine:  # the first of those with the greatest exponent
            if best is None or run[1] * best[2] > best[1] * run[2]:
                best = run
        start, length, period = best or (None, None, None)
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in mine)
        for name, value in (("n_runs", len(mine)), ("start", start), ("length", length), ("period", period),
                            ("exponent_milli", best and 1000 * length // period),
                            ("runs_sha256", hashlib.sha256(listed.encode()).hexdigest())):
            out[name].append(value)
    out["collapsed_sha256"] = words.kept_digests(np.cumsum(repeats)[:-1] == 0)
    return out


def report_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of every text: their number, the one with most periods, and digests.

    ``start`` (word number from 0), ``length``, ``period`` and ``exponent_milli`` (thousandths
    of a period) describe the run with the greatest exponent; of equals, the first, then that
    with the shorter period. They are NULL for texts without runs, as are empty and NULL ones.
    ``runs_sha256`` covers the lines ``start,length,period`` of all runs. ``collapsed_sha256``
    covers the text's words, joined by one space, without those that a run repeats: each run
    keeps its first period. Texts of any length are read whole. Repeated rows give repeated
    results; other columns are ignored.
    """
    def start() -> TextFunction:
        return describe_runs

    return map_texts(docs, COLUMNS, start, key, text)
