"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir), works on everything the stage
before it kept, and returns the documents that stay; the last adds their
tokens.  Columns of the documents stay as they are, whatever their names; what
a stage adds gets a free name.  ``run`` applies them in order and writes each result to the shared
work folder, so that a lost executor costs one stage's tasks at most.

Every stage treats a null text as empty, keeps rows with equal ids apart
unless their texts are duplicates, and returns an empty table for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm import bpe, decontaminate, exact_dedup, ngram_jaccard, quality
from rankflow.llm.components import saved
from rankflow.llm.workloads import WORD_VOCABULARY, vocabulary
from rankflow.settings import new_run_dir

#: Documents with a lower probability of being good are rejected.
LEAST_QUALITY = 0.3


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    score = _free(docs, "quality_score")
    scored = quality.score_quality(docs, quality.quality_network(docs, labels), score_col=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).drop(score)


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _one_of_each(docs: DataFrame, digest: Column, keep: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and text digest are in ``keep``; of rows that share both, a single one."""
    folder = new_run_dir(docs.sparkSession, "kept-documents")
    own, key, text, rows = (_free(docs, name) for name in ("own_digest", "kept_id", "kept_digest", "kept_rows"))
    keep = saved(keep.toDF(key, text).groupBy(key, text).agg(F.count("*").alias(rows)), f"{folder}/ids")
    docs = docs.withColumn(own, digest)
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (F.col(own) == F.col(text))
    out = docs.join(keep.where(F.col(rows) == 1), same, "left_semi")
    repeated = keep.where(F.col(rows) > 1)
    if not repeated.isEmpty():
        out = out.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", own]))
    return out.drop(own)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, with the group's smallest id."""
    groups = exact_dedup.exact_duplicate_groups(docs)
    return _one_of_each(docs, exact_dedup.sha256(exact_dedup.even_text(F.col("text"))), groups.where("kept").select("doc_id", "text_sha256"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of texts with at least 80 % of their 5-word shingles in common."""
    digest = _digest(F.col("text"))
    # Ids may repeat or be null, so the text's digest tells rows apart; null ids come last.
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest.alias("digest")).alias("row"), "text")
    groups = ngram_jaccard.near_duplicate_groups(rows, id_col="row")
    return _one_of_each(docs, digest, groups.where("row <=> component_id").select("row.doc_id", "row.digest"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or slightly edited.

    Items of fewer than 12 characters are left out: documents hold them by chance.
    """
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet").where(F.length("text") >= decontaminate.SHORTEST)
    digest = _digest(F.col("text"))
    found = decontaminate.find_benchmark_items(docs.select(digest.alias("digest"), "text"), benchmark, id_col="digest")
    name = _free(docs, "found_digest")
    return docs.join(found.select(F.col("digest").alias(name)).distinct(), digest == F.col(name), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's tokens (``token_ids``, little-endian unsigned 32-bit) and their number (``n_tokens``)."""
    ids, number = _free(docs, "token_ids"), _free(docs, "n_tokens")
    return bpe.encode_texts(docs, vocabulary(WORD_VOCABULARY), ids_col=ids).withColumn(number, F.expr(f"cast(length({ids}) div 4 as long)"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``tables_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
