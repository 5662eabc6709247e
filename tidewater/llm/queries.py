"""One job per operator over a folder of corpus tables, ``<root>/<table>.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``quality`` and ``toxic`` for some of them; ``pages`` has ``page_id``, ``url`` and ``html``.
Tokenizer jobs read a rank file from the folder named in ``TOKENIZER_DIR`` unless given one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import (bpe, collocations, fingerprints, mixing, near_duplicates, personal_data, quality, repeats,
                           sharding, toxicity, unigram, warc)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def default_rank_file() -> str:
    """The multilingual rank file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = _table(spark, root, "documents")
    return quality.judge_quality(docs, quality.trusted_texts(docs, _table(spark, root, "labels")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as web archives, as they are read back and verified."""
    return warc.archive_and_read(_table(spark, root, "pages"))


def document_token_counts(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Tokens of every document in its likeliest segmentation."""
    return unigram.count_tokens(_table(spark, root, "documents"), rank_file or default_rank_file())


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.personal_data_report(_table(spark, root, "documents"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"), words=2)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents in random order, replicated so that small sources gain weight."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a shuffled corpus of eight shards."""
    return sharding.shard_documents(_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it."""
    return fingerprints.fingerprint_documents(_table(spark, root, "documents"))


def document_token_ids(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return bpe.round_trip_digests(_table(spark, root, "documents"), rank_file or default_rank_file())


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeats.remove_repeats(_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The closest phrases of each language."""
    return collocations.find_collocations(_table(spark, root, "documents"))
