"""Adjacency text and saved rank-state text, read into typed rows.

Adjacency line:  ``node n1 n2 ...``            (a lone token is a dangling node)
Rank-state line: ``node<TAB>rank n1 n2 ... ``  (rank as decimal text)

Tokens are separated by runs of space, tab, LF, CR or form feed.  Ids are
kept byte for byte.  Lines can come from text files or from a table with a
``line`` column; both go through the same expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.text import parse_rank, tokens


def _tokenized(lines: DataFrame, keep: list[str]) -> DataFrame:
    return lines.select(*keep, "line", tokens("line").alias("_t")).where(F.size("_t") > 0)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """``line`` rows -> ``[line_id,] node, neighbors``, one row per non-blank line.

    Neighbours stay in line order with repeats and self-links; a node that
    starts several lines keeps several rows.
    """
    keep = [c for c in ("line_id",) if c in lines.columns]
    return _tokenized(lines, keep).select(
        *keep,
        F.get("_t", 0).alias("node"),
        F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))).alias("neighbors"),
    )


def parse_rank_state(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """``line`` rows -> ``[line_id,] node, rank, neighbors[, line]``.

    A line whose second token is missing or not a number fails the job, so no
    null rank ever gets through.
    """
    keep = [c for c in ("line_id",) if c in lines.columns]
    return _tokenized(lines, keep).select(
        *keep,
        F.get("_t", 0).alias("node"),
        parse_rank(F.get("_t", 1), F.col("line")).alias("rank"),
        F.slice("_t", 3, F.greatest(F.size("_t") - 2, F.lit(0))).alias("neighbors"),
        *(["line"] if keep_line else []),
    )


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Scan a file or folder of adjacency lines into ``node, neighbors``."""
    return parse_adjacency(_text_lines(spark, path))


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Scan a file or folder of saved rank-state lines into ``node, rank, neighbors``."""
    return parse_rank_state(_text_lines(spark, path))


def adjacency_graph(adjacency: DataFrame):
    """LinkGraph of parsed adjacency rows (a node's lines pool)."""
    from rankflow.operators.graph import LinkGraph

    return LinkGraph.from_adjacency(adjacency)
