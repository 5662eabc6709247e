"""Quality rules: plain text statistics, and how much a text resembles trusted ones.

For each language two multinomials over hashed byte n-grams are counted, one over texts
marked as good and one over all texts. A document's score is the mean log-likelihood ratio of
its n-grams, so its length does not matter, and a fixed threshold decides on every document.
Languages are never compared with each other: one that is rare among the good texts is not
taken for a bad one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidewater.llm.texts import slices

#: Length of an n-gram in bytes, and the number of buckets (a power of two) they hash into.
NGRAM_BYTES = 4
BUCKETS = 1 << 16

#: Labelled documents that the trusted multinomial is counted on, at most.
TRUSTED_SAMPLE = 20_000

#: Trusted texts that a language needs; with fewer its texts are judged by their statistics alone.
LEAST_TRUSTED = 10

#: Mean log-likelihood ratio per n-gram below which a document is rejected.
LEAST_RATIO = -0.7

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\x0c"


def ngram_buckets(text: str) -> np.ndarray:
    """Bucket of every n-gram of the text's UTF-8 bytes, with a space before and after."""
    data = np.frombuffer(b" " + text.encode() + b" ", np.uint8).astype(np.uint32)
    count = max(len(data) - NGRAM_BYTES + 1, 0)
    mixed = np.zeros(count, np.uint32)
    for i in range(NGRAM_BYTES):
        mixed = (mixed << np.uint32(8)) | data[i:i + count]
    return ((mixed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.intp)


def ngram_counts(texts: DataFrame) -> dict[str, np.ndarray]:
    """How often each bucket occurs in the column ``text``, by ``lang``.

    Each task adds up its own counts, so a task sends one row per language and bucket at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                totals[lang] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(used), "bucket": used.astype(np.int64), "n": total[used]})

    summed = (texts.filter(F.length("text") > 0).select("lang", "text")
              .mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .toPandas())
    counts: dict[str, np.ndarray] = {}
    for lang, rows in summed.groupby("lang"):
        counts[lang] = np.zeros(BUCKETS)
        counts[lang][rows["bucket"].astype(int)] = rows["n"]
    return counts


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket; the trusted counts are smoothed by the corpus.

    As many n-grams as were seen once in the trusted texts are taken to be still unseen
    (Good-Turing), so few trusted texts make an unseen n-gram weak evidence.
    """
    raw = (corpus + 0.5) / (corpus.sum() + 0.5 * BUCKETS)
    weight = np.count_nonzero(trusted == 1) + 0.001 * trusted.sum()
    good = (trusted + weight * raw) / (trusted.sum() + weight)
    return np.log(good / raw)


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated windows."""
    data = text.encode()
    words = data.split()  # bytes split at the six ASCII spaces alone
    spaces = len(data) - len(data.translate(None, SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated = 0
    if len(found) < len(windows):
        covered = 0  # words before this position are counted or outside all repeated windows
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated


def _language() -> Column:
    return F.coalesce("lang", F.lit("")).alias("lang")


def _ratio_tables(docs: DataFrame, trusted: DataFrame) -> Broadcast:
    """The log ratios of each language with enough trusted texts, for every task.

    A language takes half a megabyte, and :data:`TRUSTED_SAMPLE` bounds their number.
    """
    trusted = trusted.select(_language(), "text").filter(F.length("text") > 0)
    enough = [r.lang for r in trusted.groupBy("lang").count().filter(F.col("count") >= LEAST_TRUSTED).collect()]
    good, corpus = (ngram_counts(texts.filter(F.col("lang").isin(enough))) if enough else {}
                    for texts in (trusted, docs.select(_language(), "text")))
    return docs.sparkSession.sparkContext.broadcast(
        {lang: log_ratios(good[lang], corpus[lang]) for lang in good if lang in corpus})


def _judgement(docs: DataFrame, trusted: DataFrame) -> Column:
    """A struct of the statistics and the verdict on each row of ``docs``."""
    tables = _ratio_tables(docs, trusted)

    def judge(lang: str, text: str) -> dict[str, object]:
        n_words, chars, symbols, lines, repeated = text_statistics(text)
        failed = n_words < 50 or 100 * repeated > 50 * n_words
        table, found = tables.value.get(lang), ngram_buckets(text)
        ratio = float(table[found].mean()) if table is not None and len(found) else 0.0
        return {"n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines,
                "n_repeat_words": repeated, "base_failed": failed, "kept": not failed and ratio >= LEAST_RATIO, "ratio": ratio}

    schema = StructType.fromDDL("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                "base_failed boolean, kept boolean, ratio double")

    @F.arrow_udf(schema)
    def judged(langs: pa.Array, texts: pa.Array) -> pa.Array:
        rows: list[dict[str, object]] = []
        for a, b in slices(pc.binary_length(texts).to_pylist()):
            rows.extend(map(judge, langs.slice(a, b - a).to_pylist(), texts.slice(a, b - a).to_pylist()))
        return pa.array(rows, to_arrow_type(schema))

    return judged(_language(), F.coalesce("text", F.lit("")))


def judge_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Statistics and the verdict ``kept`` for every document.

    ``trusted`` holds example texts of the wanted quality in ``text``, with their ``lang``.
    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated
    three-word windows), ``kept``, ``ratio``. A NULL or empty text has no words and fails; long
    texts are judged whole. Texts without ``lang`` count as a language of their own. The ratio
    is 0 in languages with fewer than :data:`LEAST_TRUSTED` trusted texts, which rejects
    nothing. Rows with equal text and language get equal results; other columns are ignored.
    """
    return docs.select("doc_id", _judgement(docs, trusted).alias("judged")).select("doc_id", "judged.*")


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, all columns unchanged.

    Repeated rows stay or go together; an empty table stays empty.
    """
    return docs.filter(_judgement(docs, trusted)["kept"])


def trusted_texts(docs: DataFrame, labels: DataFrame, most: int = TRUSTED_SAMPLE) -> DataFrame:
    """``lang`` and ``text`` of up to ``most`` documents that ``labels`` marks with quality 1 and not toxic.

    The choice depends on the ids alone. The list of ids is small by its limit, so it is
    sent to the documents instead of moving them.
    """
    good = (labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
            .select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "lang", "text").join(F.broadcast(good), "doc_id", "left_semi").select("lang", "text")
