"""Repeated passages, periodic runs and collocations against plain versions, on rows made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tidewater.llm import collocations, repeats, runs

SCHEMA = "doc_id long, text string, lang string, mark string, n int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(words):
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def without_repeats(texts, window):
    texts = [words_of(text) for text in texts]
    seen = Counter(tuple(words[i:i + window]) for words in texts for i in range(len(words) - window + 1))
    for words in texts:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        yield len(words), len(gone), digest([word for i, word in enumerate(words) if i not in gone])


@pytest.fixture(scope="module")
def passages():
    """Texts that share passages of many lengths, whole copies, runs of one and two words, and odd ones."""
    rng = random.Random(5)

    def prose(n):
        return [f"w{rng.randrange(300)}" for _ in range(n)]

    pool = [prose(n) for n in (30, 34, 35, 36, 40, 50, 80, 200, 900) for _ in range(2)]
    texts = []
    for _ in range(250):
        parts = [rng.choice(pool) if rng.random() < 0.5 else prose(rng.randrange(120)) for _ in range(rng.randrange(1, 6))]
        parts.append(rng.choice([[], [], ["a"] * rng.randrange(90), ["a", "b"] * rng.randrange(50)]))
        texts.append("  ".join(word for part in parts for word in part[rng.randrange(3):]))
    return [*texts, *texts[:30], *[texts[7]] * 20, None, "", " \n ", "x " * 34, "y\t" * 36, " ".join(prose(20_000))]


@pytest.mark.parametrize("window", [35, 50])
def test_repeated_windows_are_removed_everywhere(spark, passages, window):
    rows = [(i, text, None, "clash", i) for i, text in enumerate(passages)]
    found = {r.doc_id: tuple(r[1:]) for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()}
    assert [found[i] for i in range(len(passages))] == list(without_repeats(passages, window))


def test_repeated_rows_lose_their_windows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, None, None, 1)] * 2 + [(None, text + " end", None, None, 1)], SCHEMA)
    assert sorted((r.n_words, r.n_removed) for r in repeats.remove_repeats(docs).collect()) == [(40, 40), (40, 40), (41, 40)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            run = words[start:i + period]
            if len(run) >= max(24, 3 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(3)
    texts = [None, "", "a " * 50, "a b " * 30 + "a a " * 20]
    for _ in range(300):
        letters = rng.choice([2, 3, 5, 400])
        text = [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(100))]
        for _ in range(rng.randrange(3)):
            period = rng.choice([1, 2, 8, 9, 10, 12, 13, 16, 17, 24, 25, 32, 33, 48, 49])
            length = rng.choice([3 * period - 1, 3 * period, max(24, 3 * period), 4 * period - 1, 6 * period])
            text += ([f"w{rng.randrange(letters)}" for _ in range(period)] * 9)[:length]
        texts.append("\n ".join(text))
    rows = [(i, text, None, "clash", i) for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in runs.report_runs(spark.createDataFrame([*rows, rows[5]], SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        expected = plain_runs(words)
        best = min(expected, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None, None, None))
        repeated = {j for start, length, period in expected for j in range(start + period, start + length)}
        row = found[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(expected), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if expected else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in expected).encode()).hexdigest()
        assert row.collapsed_sha256 == digest([word for j, word in enumerate(words) if j not in repeated])


def plain_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        phrases = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= least}
        kept = []
        for phrase, a in phrases.items():
            score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = any(len(longer) > len(phrase) and 100 * b >= 80 * a and any(
                longer[i:i + len(phrase)] == phrase for i in range(len(longer))) for longer, b in phrases.items())
            if not inside:
                kept.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(4)
    vocabulary = ["de", "La", "la", "ünï", "Ünï", "x", "mare", "ÉÀ", "b", "c", "漢字", "q" * 50]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n", " ! "])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "en", "fr", None])) for _ in range(500)]
    rows += [(None, "en"), ("", "xx"), (" ", None)]
    docs = spark.createDataFrame([(i, text, lang, "clash", i) for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(5)
    for least, top in ((30, 2000), (3, 20)):
        found = sorted(tuple(r) for r in collocations.find_collocations(docs, least, top).collect())
        assert found == sorted(plain_collocations(rows, least, top))
    assert collocations.find_collocations(docs.limit(0)).count() == 0
