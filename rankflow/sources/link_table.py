"""The crawled link table and its declared pages.

``web_links`` rows sharing a ``link_id`` are re-deliveries of one record and
count once.  A link with a null ``dst`` is unresolved and is dropped;
everything else (empty ids, ids with spaces, self-links, parallel links) is an
ordinary link.  URLs are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.graph import LinkGraph


def unique_links(web_links: DataFrame) -> DataFrame:
    """One row per ``link_id`` (pass only the columns needed).

    Copies are equal in every column, so dropping exact duplicates keeps one
    row per link id.  That is a hash aggregate on the columns themselves,
    combined map-side: even a link id with a huge number of copies shuffles
    at most one row per input partition, and nothing is sorted.
    """
    return web_links.distinct()


def kept_links(web_links: DataFrame) -> DataFrame:
    """``link_id, src, dst`` of the links that take part in ranking."""
    return unique_links(web_links.select("link_id", "src", "dst")).where(F.col("dst").isNotNull())


def link_table_graph(web_links: DataFrame, link_nodes: DataFrame) -> LinkGraph:
    """Graph of the kept links; the sources of links count as declared without being listed."""
    return LinkGraph.from_pairs(kept_links(web_links), link_nodes.select("node"))
