"""The operators applied to whole tables: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (benchmarks, katz, languages, mixture, phrases, quality, repeats, simhash, token_counts,
                          toxicity, warc, whitening)

TOKEN_BUDGET = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: size, digest and kind of record."""
    return warc.round_trip(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    items = benchmarks.question_and_answer(table(spark, folder, "benchmark"))
    return benchmarks.leaked_items(table(spark, folder, "documents"), items)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The token counts of every document and its prefixes; the tokenizer is from ``TOKENIZER_DIR``
    unless named."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.token_counts(table(spark, folder, "documents"), path, TOKEN_BUDGET)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of earlier ones, and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, join_words=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the mixture of sources."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixture.mix(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "log_prob", "low", "high")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a language model of the others."""
    return katz.score(table(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.collocations(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, judged by its text."""
    return languages.languages(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates on the four largest components, each with unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))
