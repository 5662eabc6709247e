"""Personal data: patterns propose spans, checksums confirm them, context words decide.

Everything is Spark functions. ``regexp_extract_all`` gives the matches of a pattern and
``split`` the text between them, so lengths alone give each match's place, and the words
around it are in the nearest gaps and matches.

The patterns find what their plain forms in :data:`KINDS` describe. Possessive quantifiers
and the guard against starting within a run only keep a very long run of letters or digits
from being searched again from each of its characters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a match in which a context word counts.
CONTEXT_CHARS = 40

#: Characters of the shortest match whose kind has context words.
LEAST_LENGTH = 11

#: Score from which a proposed span counts as personal data.
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a confirmed match is worth by itself; a word of ``context`` nearby
    adds 0.4, also for the matches listed beside it. Matches of a kind with ``context`` have
    ``LEAST_LENGTH`` characters or more. ``hint`` is a string without which no match is possible, if there is one.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    hint: str = ""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def valid_card(match: Column, least: int = 16, most: int = 19) -> Column:
    """The right number of digits, passing Luhn's check."""
    digits = _digits(match)
    return F.when(F.length(digits).between(least, most), F.call_function("luhn_check", digits)).otherwise(False)


def valid_iban(match: Column) -> Column:
    """15 to 34 characters whose number, letters written as 10 to 35, is 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    value = F.aggregate(
        F.split(turned, ""), F.lit(0),
        lambda rest, c: F.when(c == "", rest).when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97))
    return F.when(F.length(plain).between(15, 34), value == 1).otherwise(False)


#: The kinds every text is searched for, in the order in which spans are listed.
#: email: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#: ip:    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), each part at most 255
#: card:  [0-9]([\x20-]?[0-9])+, 16 to 19 digits
#: phone: \+[0-9][\x20().0-9-]+[0-9], 8 to 15 digits
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda match: F.lit(True), hint="@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda match: match.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
                                   r"(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"), hint="."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", valid_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda match: F.length(_digits(match)).between(8, 15), hint="+"),
)

#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
                 for length, countries in IBAN_COUNTRIES.items())

#: Further kinds, of which some need a context word to count.
MORE_KINDS = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", valid_iban, score=0.9,
         context="iban|account|konto|compte|cuenta"),
    Kind("short_card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,14}(?![\x20-]?[0-9])",
         lambda match: valid_card(match, 13, 15), score=0.2, context="card|visa|amex|karte|carte|tarjeta"),
    Kind("us_ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"), score=0.2, context="ssn|social security"),
)


def running_sums(numbers: Column) -> Column:
    """Sums of the first 0, 1, 2, ... numbers.

    Appending to an array copies it, so a long array is summed in about as many blocks as
    each has numbers.
    """
    def sums(array: Column, start: Column) -> Column:
        return F.aggregate(array, F.array(start), lambda all_, x: F.concat(all_, F.array(F.element_at(all_, -1) + x)))

    zero = F.lit(0).cast("long")
    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), width), lambda i: F.slice(numbers, i * width + 1, width))
    starts = sums(F.transform(blocks, lambda b: F.aggregate(b, zero, lambda a, x: a + x)), zero)
    return F.when(F.size(numbers) < 64, sums(numbers, zero)).otherwise(
        F.concat(F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)),
                                      lambda b, start: F.slice(sums(b, start), 1, F.size(b)))),
                 F.array(F.element_at(starts, -1))))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _searched(text: Column, kind: Kind, found: Callable[[Column, Column], Column], otherwise: Column) -> Column:
    """``found`` of the pattern's matches and of the gaps before, between and after them."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    result = _let(matches, lambda m: F.when(F.size(m) > 0, _let(F.split(text, kind.pattern), lambda g: found(m, g)))
                  .otherwise(otherwise))
    return F.when(text.contains(kind.hint), result).otherwise(otherwise) if kind.hint else result


def _surroundings(matches: Column, gaps: Column, body: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``body`` of a function that gives the text within reach of the match at an index."""
    most = -(-CONTEXT_CHARS // LEAST_LENGTH)
    ends = F.transform(gaps, lambda gap: F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS))
    starts = F.transform(gaps, lambda gap: F.substring(gap, 1, CONTEXT_CHARS))
    leading = F.zip_with(F.slice(ends, 1, F.size(matches)), matches, lambda gap, match: F.concat(gap, match))
    trailing = F.zip_with(matches, F.slice(starts, 2, F.size(matches)), lambda match, gap: F.concat(match, gap))

    def near(before: Column, after: Column) -> Callable[[Column], Column]:
        return lambda i: F.concat(
            F.substring(F.concat(F.array_join(F.slice(before, F.greatest(i - most + 1, F.lit(1)), F.least(i, F.lit(most))), ""),
                                 F.substring(F.get(gaps, i), -CONTEXT_CHARS, CONTEXT_CHARS)), -CONTEXT_CHARS, CONTEXT_CHARS),
            F.lit(" "),
            F.substring(F.concat(F.substring(F.get(gaps, i + 1), 1, CONTEXT_CHARS),
                                 F.array_join(F.slice(after, i + 2, F.lit(most)), "")), 1, CONTEXT_CHARS))

    return _let(leading, lambda before: _let(trailing, lambda after: body(near(before, after))))


def _judged(kind: Kind, matches: Column, gaps: Column) -> Column:
    """Score of each match, NULL where it isn't confirmed or doesn't reach the least score.

    With context words, each match is a letter: c with such a word nearby, n without, x if not
    confirmed. A bar stands where the next match is out of reach; between bars, one c makes
    every n a c.
    """
    def worth(score: float) -> Column:
        return F.lit(score if score >= LEAST_SCORE else None).cast("double")

    if not kind.context:
        return F.transform(matches, lambda match: F.when(kind.confirm(match), worth(kind.score)))

    def letters(near: Callable[[Column], Column]) -> Column:
        return F.transform(matches, lambda match, i: F.concat(
            F.when(~kind.confirm(match), "x").when(near(i).rlike(rf"(?i)\b({kind.context})"), "c").otherwise("n"),
            F.when(F.length(F.get(gaps, i + 1)) > CONTEXT_CHARS, "|").otherwise("")))

    lists = F.split(F.array_join(_surroundings(matches, gaps, letters), ""), r"\|")
    passed = F.transform(lists, lambda each: F.when(each.contains("c"), F.translate(each, "n", "c")).otherwise(each))
    return F.transform(F.slice(F.split(F.array_join(passed, ""), ""), 1, F.size(matches)), lambda letter: F.when(
        letter == "c", worth(min(kind.score + 0.4, 1.0))).when(letter == "n", worth(kind.score)))


def spans_of(text: Column, kind: Kind) -> Column:
    """The kind's spans in a text that is not NULL: an array of start, end and score."""
    def placed(matches: Column, gaps: Column) -> Column:
        leading = F.slice(gaps, 1, F.size(matches))
        steps = F.zip_with(leading, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("long"))
        ends = _let(steps, lambda each: F.slice(running_sums(each), 2, F.size(matches)))
        spans = F.zip_with(
            F.zip_with(matches, ends, lambda match, end: F.struct((end - F.length(match)).alias("start"), end.alias("end"))),
            _judged(kind, matches, gaps),
            lambda span, score: F.struct(span["start"].alias("start"), span["end"].alias("end"), score.alias("score")))
        return F.filter(spans, lambda span: span["score"].isNotNull())

    none = F.array().cast("array<struct<start:bigint,end:bigint,score:double>>")
    return _searched(text, kind, placed, none)


def masked(text: Column, kind: Kind) -> Column:
    """The text with the kind's spans replaced by its name in brackets."""
    def replaced(matches: Column, gaps: Column) -> Column:
        shown = F.zip_with(matches, _judged(kind, matches, gaps), lambda match, score: F.when(
            score.isNotNull(), F.lit(f"[{kind.name.upper()}]")).otherwise(match))
        return F.concat(F.get(gaps, F.lit(0)), F.array_join(
            F.zip_with(shown, F.slice(gaps, 2, F.size(matches)), lambda match, gap: F.concat(match, gap)), ""))

    return _searched(text, kind, replaced, text)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS + MORE_KINDS) -> DataFrame:
    """``doc_id`` and per kind an array of ``start``, ``end`` and ``score``, by start.

    Places count code points from 0, the end is exclusive. Kinds are searched each for
    itself, so their spans may overlap. A NULL or empty text has none. Repeated rows are
    searched each for itself; other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", *(spans_of(F.col("text"), kind).alias(kind.name) for kind in kinds))


def list_spans(kinds: tuple[Kind, ...]) -> Column:
    """All spans of the kinds as ``kind:start:end``, joined by commas."""
    def named(kind: Kind) -> Column:
        return F.transform(kind.name, lambda span: F.concat_ws(":", F.lit(kind.name), span["start"], span["end"]))

    return F.array_join(F.flatten(F.array(*map(named, kinds))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of the main kinds per document, and the spans of these and of all kinds."""
    return find_personal_data(docs).select(
        "doc_id", *(F.size(kind.name).cast("long").alias(f"n_{kind.name}") for kind in KINDS),
        F.sha2(list_spans(KINDS), 256).alias("base_sha256"), list_spans(KINDS + MORE_KINDS).alias("spans"))


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS + MORE_KINDS) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    The other columns stay as they are. Kinds are masked one after another, each in what
    the one before left. A NULL text stays NULL.
    """
    def masking(kind: Kind) -> Callable[[Column], Column]:
        return lambda text: masked(text, kind)

    text = F.col("text")
    for kind in kinds:
        text = _let(text, masking(kind))
    return docs.withColumn("text", text)
