"""The graph every rank job works on: a multiset of links plus declared nodes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinkGraph:
    """A directed multigraph.

    ``links``: ``src STRING, dst STRING, mult BIGINT``; one row stands for
    ``mult`` parallel links (repeats and self-links each count).  Rows need not
    be unique; equal pairs add up.

    ``declared``: ``node STRING, rank DOUBLE``; the nodes that start with a
    rank of their own (1.0 for a fresh run, the saved rank when resuming).
    Rows may repeat.  Every other link target is target-only and starts at 0.
    """

    links: DataFrame
    declared: DataFrame

    @staticmethod
    def from_pairs(pairs: DataFrame, declared_nodes: DataFrame, src: str = "src", dst: str = "dst") -> "LinkGraph":
        """From one row per link and one row per declared node (column ``node``)."""
        links = pairs.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.lit(1).cast("bigint").alias("mult"))
        declared = declared_nodes.select("node", F.lit(1.0).alias("rank"))
        return LinkGraph(links, declared)

    @staticmethod
    def from_adjacency(adjacency: DataFrame) -> "LinkGraph":
        """From adjacency rows ``node, neighbors``; a node's several rows pool."""
        links = adjacency.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"), F.lit(1).cast("bigint").alias("mult"))
        return LinkGraph(links, adjacency.select("node", F.lit(1.0).alias("rank")))

    @staticmethod
    def from_rank_state(state: DataFrame) -> "LinkGraph":
        """From a saved state ``node, rank, neighbors``: resume with its ranks."""
        links = state.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"), F.lit(1).cast("bigint").alias("mult"))
        return LinkGraph(links, state.select("node", F.col("rank").cast("double").alias("rank")))
