"""Ready-to-run jobs of (spark, tables_dir) over whole document tables.

Vocabulary files are read from the folder in the environment variable
TOKENIZER_DIR, which must be set for the driver and every worker.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankflow.llm import bpe, decontaminate, exact_dedup, mixing, ngram_jaccard, quality, resampling, secrets, token_counts, toxicity, warc

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ngram_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets are at least 85 % alike."""
    return ngram_jaccard.near_duplicate_groups(_table(spark, tables_dir, "documents"), words=4, similar=(85, 100))


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return token_counts.count_section_tokens(_table(spark, tables_dir, "documents"), vocabulary(BYTE_RANKS))


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the place of each."""
    return decontaminate.find_benchmark_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all spans."""
    return secrets.secret_digests(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document being toxic."""
    return toxicity.classify_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives, as read back from them."""
    return warc.archived_pages(_table(spark, tables_dir, "pages"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document encoded and decoded: token count and digests of ids and text."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), vocabulary(WORD_VOCABULARY))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with equal text, and which of them stays."""
    return exact_dedup.exact_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each document being good."""
    return quality.classify_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents weighed by their likeness to the benchmark texts, and a draw of 5 % by weight."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))
