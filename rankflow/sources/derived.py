"""Graphs derived from the shared order, line-item and web-page tables.

* trade:  customer -> part, one link per line item of quantity >= 46, joined
  to its order.  Customer and part keys share one id space on purpose, which
  yields cycles, self-links, parallel links, dangling and target-only nodes.
* basket: within each order, each line's part links to the next line's part
  (lines ordered by line number, then part key).
* web:    each page links to the raw href targets found in its html.

Ids are the decimal text of keys, or the page URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.text import href_targets
from rankflow.operators.graph import LinkGraph

# Line items at or above this quantity make a trade link.
TRADE_MIN_QUANTITY = 46


def trade_graph(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> LinkGraph:
    customers = customer.select(F.col("c_custkey").cast("string").alias("node")).where(F.col("node").isNotNull())
    big_lines = lineitem.where(F.col("l_quantity") >= TRADE_MIN_QUANTITY).select("l_orderkey", "l_partkey")
    pairs = (
        orders.select("o_orderkey", "o_custkey")
        .join(big_lines, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(F.col("o_custkey").cast("string").alias("src"), F.col("l_partkey").cast("string").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .join(customers.select(F.col("node").alias("src")), "src", "left_semi")
    )
    return LinkGraph.from_pairs(pairs, customers)


def basket_links(lineitem: DataFrame) -> DataFrame:
    """``src, dst, mult``: consecutive parts of each order.

    Exact repeats of (order, line number, part) are first folded into a count
    (map-side), so an order with a huge number of repeated lines only costs
    its distinct keys in the ordering window.  A key seen c times yields c - 1
    self-links, and one link to the part of the next distinct key.
    """
    keys = (
        lineitem.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull())
        .groupBy("l_orderkey", "l_linenumber", "l_partkey")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    order = Window.partitionBy("l_orderkey").orderBy(F.asc_nulls_last("l_linenumber"), F.asc("l_partkey"))
    seq = keys.select(
        F.col("l_partkey").cast("string").alias("src"),
        F.lead("l_partkey").over(order).cast("string").alias("next"),
        F.col("copies").cast("bigint").alias("copies"),
    )
    both = F.array(
        F.struct(F.col("src").alias("dst"), (F.col("copies") - 1).alias("mult")),
        F.struct(F.col("next").alias("dst"), F.lit(1).cast("bigint").alias("mult")),
    )
    kept = F.filter(both, lambda x: x["dst"].isNotNull() & (x["mult"] > 0))
    return seq.select("src", F.explode(kept).alias("l")).select("src", F.col("l.dst").alias("dst"), F.col("l.mult").alias("mult"))


def basket_graph(lineitem: DataFrame) -> LinkGraph:
    """Declared nodes are the link sources, which every rank run counts as declared anyway."""
    links = basket_links(lineitem)
    no_extra = links.sparkSession.createDataFrame([], "node STRING, rank DOUBLE")
    return LinkGraph(links, no_extra)


def web_href_edges(pages: DataFrame) -> DataFrame:
    """``page_id, ordinal, src, dst``: one row per href match, 1-based ordinal."""
    return (
        pages.where(F.col("url").isNotNull() & F.col("html").isNotNull())
        .select("page_id", F.col("url").alias("src"), F.posexplode(href_targets("html")).alias("pos", "dst"))
        .select("page_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "src", "dst")
    )


def web_graph(pages: DataFrame) -> LinkGraph:
    declared = pages.where(F.col("url").isNotNull()).select(F.col("url").alias("node"))
    return LinkGraph.from_pairs(web_href_edges(pages), declared)
