"""Corpus operators against plain versions of the same rules, on small rows made up here."""

import gzip
import io
import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tidewater.llm import (bpe, fingerprints, mixing, near_duplicates, personal_data, quality, queries, sharding,
                           toxicity, unigram, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, run int"
WORDS = [f"w{i}x" for i in range(400)]


def prose(seed: int, n: int = 120) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


#: Made-up texts: ordinary, repeated, empty, NULL, blank, very long, one word, other scripts.
ODD = [prose(1), prose(1), "", None, " \n\t ", "x" * 60_000, "one", "Ünïcödé 漢字 🙂 don't 123  \n end ",
       prose(2, 9_000), " a ", "a b " * 300]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None, "s1" if i % 3 else None, None, "clash", i) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[0], (None, prose(1), "en", "s1", 3, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    with open(queries.default_rank_file(), "rb") as file:
        return bpe.parse_ranks(file.read())


def test_token_ids_equal_the_tokenizer_library_and_decode_to_the_text(odd, none, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode_documents(odd, queries.default_rank_file(), round_trip=True).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        text = prose(1) if row.doc_id is None else ODD[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text
    assert bpe.encode_documents(none, queries.default_rank_file()).count() == 0


def test_both_merge_forms_agree(ranks):
    pieces = [w.encode() for w in ("unbelievably", " straße", "aaaaaaa", "zzzzq", "🙂🙂", " x")]
    packed = bpe.PieceEncoder(ranks).encode(pieces)
    for piece, ids in zip(pieces, packed):
        if piece not in ranks:
            assert np.frombuffer(ids, "<u4").tolist() == bpe.merge_bytes(piece, ranks)


def test_trie_finds_the_best_segmentation():
    scores = {b"a": -3.0, b"b": -3.0, b"c": -3.5, b"ab": -4.0, b"bc": -3.2, b"abc": -6.3}
    trie = unigram.PrefixTrie(scores)

    def best(word):
        cuts = (c for n in range(len(word)) for c in combinations(range(1, len(word)), n))
        ways = ([word[a:b] for a, b in zip((0, *c), (*c, len(word)))] for c in cuts)
        return min((-sum(scores[p] for p in way), len(way)) for way in ways if all(p in scores for p in way))[1]

    for word in (b"a", b"abc", b"ab", b"abcabc", b"ccab", b"bcbca"):
        assert trie.count(word) == best(word)


def test_token_counts_of_odd_rows(odd, none):
    rows = {r.doc_id: r for r in unigram.count_tokens(odd, queries.default_rank_file()).collect()}
    assert rows[2].n_tokens == rows[3].n_tokens == 0
    assert rows[0].n_tokens == rows[1].n_tokens == rows[None].n_tokens > 0
    assert unigram.count_tokens(none, queries.default_rank_file()).count() == 0


def test_text_statistics():
    words, chars, symbols, lines, repeated = quality.text_statistics("a b c a b c\n#x é\n \n#x é\n\n")
    assert (words, chars, symbols, lines) == (10, 12, 2, 1)
    assert repeated == 6
    assert quality.text_statistics("")[:4] == (0, 0, 0, 0)
    text = "p q r s p q r t q r s u".split()
    found = Counter(zip(text, text[1:], text[2:]))
    covered = {i + j for i in range(len(text) - 2) if found[tuple(text[i:i + 3])] > 1 for j in range(3)}
    assert quality.text_statistics(" ".join(text))[4] == len(covered)


def test_quality_keeps_ordinary_texts_and_drops_junk(spark, odd, none):
    good = [(i, prose(i)) for i in range(60)]
    junk = [(100 + i, " ".join(f"{w.upper()}%%% |" for w in prose(i, 80).split())) for i in range(8)]
    docs = spark.createDataFrame([(*row, "en") for row in good + junk], "doc_id long, text string, lang string")
    trusted = docs.filter("doc_id < 40")
    kept = {r.doc_id for r in quality.judge_quality(docs, trusted).filter("kept").collect()}
    assert kept == {i for i, _ in good}
    assert {r.doc_id for r in quality.keep_good(docs, trusted).collect()} == kept
    rows = {r.doc_id: r for r in quality.judge_quality(odd, none).collect()}
    assert rows[3].base_failed and rows[10].base_failed and rows[0].kept and not rows[2].kept
    assert quality.keep_good(odd, none).columns == odd.columns
    assert quality.judge_quality(none, none).count() == 0


def test_languages_with_few_trusted_texts_keep_their_good_texts(spark):
    """Made-up languages: each has words of its own; junk repeats odd signs between them."""
    rng = np.random.default_rng(4)
    rows = []
    for lang, letters, n in (("big", "abcdefghij", 600), ("small", "klmnopqrst", 150), (None, "uvwxyzäöüé", 60)):
        vocabulary = ["".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(300)]
        for i in range(n):
            words = rng.choice(vocabulary, 150)
            rows.append((len(rows), (" ".join(words) if i % 10 else " ".join(f"{w}#|%$" for w in words)), lang, i))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, i int")
    trusted = docs.filter("i % 10 > 0 AND (lang = 'big' AND i < 400 OR lang = 'small' AND i < 23 OR lang IS NULL AND i < 5)")
    assert [r["count"] for r in trusted.groupBy("lang").count().orderBy("lang").collect()] == [4, 360, 20]
    kept = {r.doc_id for r in quality.judge_quality(docs, trusted).filter("kept").collect()}
    assert kept == {i for i, _, lang, n in rows if n % 10 or lang is None}


def test_archives_give_back_every_page(spark, tmp_path):
    pages = [(4, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (7, "u", ""), (None, "n", "<p>é</p>"),
             (1, "big", "z" * 3_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(df, str(tmp_path / "archives"))
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert len(rows) == 6 and all(r.verified for r in rows.values())
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 4: ("revisit", 2), None: ("revisit", 2),
        7: ("response", None), 9: ("revisit", 7)}
    assert rows[1].payload == b"z" * 3_000_000 and rows[4].payload_bytes == len("<p>é</p>".encode())
    assert rows[4].payload_digest == rows[2].payload_digest == warc.digest("<p>é</p>".encode())
    empty = spark.createDataFrame([], df.schema)
    assert warc.archive_and_read(empty).count() == 0


def test_reader_notices_damage():
    raw = gzip.decompress(warc.record(1, "u", b"payload", None, "2024-01-01T00:00:00Z"))
    changed = gzip.compress(raw.replace(b"payload\r\n", b"paXload\r\n"))
    (chunks,) = (list(c) for c in warc.inflate_members(io.BytesIO(changed)))
    assert warc.parse_record(iter(chunks))[2] is False
    with pytest.raises(ValueError):
        [list(c) for c in warc.inflate_members(io.BytesIO(changed[:-20]))]


#: Personal data made up for the test, with near misses.
PRIVATE = [
    "write a.b+c@mail.example.org, or x@y (no dot) or a@b.c_d@e.f",
    "hosts 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 and 001.002.003.004",
    "cards 4111 1111 1111 1111 and 4111-1111-1111-1112 and 6011000990139424",
    "é🙂 call +1 (555) 010-9999. or +12 or +1234567890123456",
    "account DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00",
    "@" * 50 + "a." * 20_000 + " 1 2 3" * 300, "1.1.1.1 " * 500, "", None,
]


def test_personal_data_equals_plain_patterns(spark, none):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        for kind, (pattern, confirm) in plain.items():
            # The long run of "a." would take the plain email pattern very long.
            if row.doc_id == 5 and kind == "email":
                continue
            expected = [m.span() for m in re.finditer(pattern, PRIVATE[row.doc_id] or "") if confirm(m[0])]
            assert [(s.start, s.end) for s in row[kind]] == expected, (row.doc_id, kind)
        assert len(row.iban) == (row.doc_id == 4)
    assert personal_data.personal_data_report(none).count() == 0


def test_masking_leaves_the_rest_as_it_is(spark, odd):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert texts[3] == "é🙂 call [PHONE]. or +12 or +1234567890123456"
    assert texts[2].startswith("cards [CARD] and 4111-1111-1111-1112 and")
    assert texts[7] == "" and texts[8] is None
    assert sorted(map(str, personal_data.mask_personal_data(odd).collect())) == sorted(map(str, odd.collect()))


def test_context_reaches_all_numbers_of_a_list(spark):
    # Numbers made up for the test.
    numbers = [f"{i}-45-6789" for i in range(123, 143)]
    texts = ["SSN " + ", ".join(numbers), "\n".join(numbers) + " are their SSNs", ", ".join(numbers),
             f"SSN {numbers[0]} {'far ' * 20}{numbers[1]}", f"SSN {numbers[0]}, 000-12-3456, {numbers[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.us_ssn]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: numbers, 1: numbers, 2: [], 3: numbers[:1], 4: numbers[:2]}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == "SSN " + ", ".join(["[US_SSN]"] * 20) and masked[2] == texts[2]


def test_account_numbers_end_where_their_country_says(spark):
    # Example account numbers from public documentation.
    german, norwegian = "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    texts = [f"IBAN {german} BIC COBADEFFXXX", f"{german} 250 EUR", f"{norwegian} {german} {norwegian}", f"{german}1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.iban]
             for r in personal_data.find_personal_data(docs).collect()}
    assert found == {0: [german], 1: [german], 2: [norwegian, german, norwegian], 3: []}


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 20])
def test_near_duplicates_equal_all_pairs(spark, block):
    draw = np.random.default_rng(5)
    texts = []
    for group in range(12):
        base = prose(100 + group, 12 + 20 * group).split()
        for _ in range(7):
            copy = base.copy()
            for at in draw.integers(0, len(copy), draw.integers(0, max(2, len(copy) // 12))):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    texts += ODD
    # A form filled in by many: all share most words, few pairs are similar enough.
    form = prose(77, 150)
    filled = [f"{form} {prose(900 + i, 32)}" for i in range(60)]
    texts += filled + [text[:-9] + " changed" for text in filled[::3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
        return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset([tuple(words)] if words else [])

    sets, smallest = list(map(shingles, texts)), list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    for row in near_duplicates.group_near_duplicates(docs, words=2, block=block).collect():
        assert (row.n_shingles, row.component_id, row.kept) == (
            len(sets[row.doc_id]), smallest[row.doc_id], row.doc_id == smallest[row.doc_id])


def test_linked_groups_equal_all_pairs():
    draw = np.random.default_rng(3)
    sets = [np.unique(np.concatenate([draw.integers(0, 3000, 60), np.arange(g * 9, g * 9 + 600)]))
            for g in draw.integers(0, 200, 80)] + [np.array([5])]
    first = np.arange(len(sets))
    same = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in combinations(range(len(sets)), 2)}
    links = [(a, b) for (a, b), n in same.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
    for _ in sets:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    assert near_duplicates.linked_groups(sets, 80).tolist() == first.tolist()
    assert 2 < len(set(first.tolist())) < len(sets)


def test_near_duplicates_of_odd_rows(odd, none):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(2, len(ODD))]
    assert near_duplicates.group_near_duplicates(none).count() == 0


def test_disguised_insults_are_restored_and_scored(spark, odd, none):
    # Mild insults stand for toxic texts; every fifth text is left out of learning.
    def text(i):
        insult = ["idiot", "1d10t", "i d i o t", "idiooot"][i % 4]
        return f"{prose(i, 30)} {insult} idiot" if i % 3 == 0 else prose(i, 30)

    rows = [(i, text(i), int(i % 3 == 0)) for i in range(240)]
    extra = [(1000, prose(7, 20) + " 1d10t"), (1001, prose(8, 20) + " i d i o t"), (1002, prose(9, 30)), (1003, None)]
    docs = spark.createDataFrame([r[:2] for r in rows] + extra, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert all(found[r[0]].held_out for r in held) and sum(r.held_out for r in found.values()) >= len(held)
    assert np.mean([found[r[0]].predicted == r[2] for r in held]) >= 0.95
    assert [found[i].predicted for i in range(1000, 1004)] == [1, 1, 0, 0]
    unlabelled = labels.filter("false")
    assert {r.score for r in toxicity.score_toxicity(odd, unlabelled).collect()} == {0.0}
    assert toxicity.score_toxicity(none, unlabelled).count() == 0


@pytest.fixture(scope="module")
def scored(spark):
    """Scores of texts beside labelled ones, all made up for the test; mild insults stand for toxic texts."""
    plain = ("the house on a green hill is near an old river and we walk there with friends after dinner to "
             "rest in the garden while children play under tall trees until it gets dark").split()

    def text(i, *more):
        return " ".join([*np.random.default_rng(i).choice(plain, 40), *more])

    labelled = [(i, text(i, *["loser", "idiot"][:2 * (i % 3 == 0)]), int(i % 3 == 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int")

    def score(endings):
        docs = [row[:2] for row in labelled] + [(1000 + i, text(i, end)) for i, end in enumerate(endings)]
        found = toxicity.score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), labels)
        return [r.predicted for r in found.filter("doc_id >= 1000").orderBy("doc_id").collect()]
    return score


def test_insults_split_by_spaces_are_found(scored):
    split = ["such a l o s e r", "l o s e r i d i o t", "lo ser", "you i.d.i.o.t", "a 1 d 1 0 t", "l o o o s e r"]
    assert scored([*split, "such a house", "a b c d e f", "so we rest"]) == [1] * len(split) + [0] * 3


def test_long_disguised_words_are_restored(scored):
    assert scored(["l" + "o" * 60 + "ser", "1d10t" * 20, "h" + "o" * 60 + "use", "h0use" * 20]) == [1, 1, 0, 0]


def test_sources_reach_their_weights(spark, odd, none):
    rows = [(i, "x" * 99, "big" if i % 10 else "small") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["small"] - 15_000) < 5 * math.sqrt(15_000) and abs(counts["big"] - 5_000) < 5 * math.sqrt(5_000)
    copies = Counter(r["count"] for r in mixed.filter("source = 'big'").groupBy("doc_id").count().collect())
    rate = 5_000 / 18_000
    assert abs(copies[2] - 18_000 * math.exp(-rate) * rate ** 2 / 2) < 150
    assert mixing.mix_sources(docs, {"small": 1.0}, epochs=50.0).count() == pytest.approx(1_000_000, rel=0.01)
    assert mixing.mix_sources(odd).columns == odd.columns and mixing.mix_sources(odd, epochs=40.0).count() > 0
    assert mixing.mix_sources(none).count() == 0 and mixing.mix_sources(docs, {}).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 17, 64, 1000, 4097])
def test_permutation_is_one(count):
    places = sharding.permute(np.arange(count), count, seed=3)
    assert sorted(places.tolist()) == list(range(count))


def test_shards_are_even_and_without_gaps(spark, odd, none):
    rows = sharding.shard_documents(odd, shards=4).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
        text = prose(1) if row.doc_id is None else ODD[row.doc_id] or ""
        assert (row["size"], row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_documents(none).count() == 0


def test_fingerprints_follow_the_next_document_and_estimate_likeness(spark, odd, none):
    texts = {i * 7: prose(i, 200) for i in range(150)} | {5: "", 6: None, 8: "a a a b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    order, errors = sorted(texts, reverse=True), []
    assert sorted(rows, reverse=True) == order
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, row = texts[doc_id] or "", rows[doc_id]
        half = len(text) // 2
        changed = text[:len(text) - half] + (texts[after] or "")[:half]
        assert row.edited_fingerprint == fingerprints.fingerprint(changed).hex() and row.n_chars == len(text)
        a, b = Counter(text.split()), Counter(changed.split())
        if a:
            errors.append(row.near_edited - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
    assert fingerprints.fingerprint_documents(odd).count() == len(ODD) + 2
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_likeness_of_very_long_texts():
    errors = []
    for start in range(0, 800_000, 200_000):
        a, b = (" ".join(f"n{i}" for i in range(start + at, start + at + 100_000)) for at in (0, 40_000))
        errors.append(fingerprints.likeness(*map(fingerprints.fingerprint, (a, b))) - 60 / 140)
    assert abs(np.mean(errors)) < 0.06


def test_one_row_of_each_repeated_document_stays(spark):
    copy, other, alone = prose(1), prose(2), prose(3)
    near = copy + " end"
    rows = [(1, copy, 1), (1, copy, 2), (5, near, 3), (None, copy, 4), (None, other, 5), (None, other, 6),
            (7, alone, 7), (8, "", 8), (9, None, 9), (9, None, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, copy), (None, other), (7, alone), (8, ""), (9, None)])
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_runs_over_the_small_tables(spark, small_dir):
    import corpus_pipeline
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "n_tokens", "ids"] and out.count() > 50


@pytest.mark.parametrize("rows", [0, 1])
def test_pipeline_takes_empty_tables_repeated_rows_and_clashing_columns(spark, tmp_path, odd, rows):
    import corpus_pipeline
    docs = odd.union(odd) if rows else odd.limit(0)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = Counter(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert set(found) <= {0, 7, 8} and bool(found) == bool(rows)
