"""Reports on a finished rank run over the crawled link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.functions.text import tokens
from rankflow.operators.topk import top_k
from rankflow.plans.iterate import RankRun
from rankflow.sources.link_table import kept_links, unique_links


def best_pages_by_host(ranks: DataFrame, link_nodes: DataFrame, k: int) -> DataFrame:
    """Each host's ``k`` best pages with the number and total rank of all its pages."""
    pages = link_nodes.select("host", "node").distinct().join(ranks.select("node", "rank"), "node")
    totals = pages.groupBy("host").agg(F.count("*").alias("host_pages"), F.sum("rank").alias("host_rank"))
    order = Window.partitionBy("host").orderBy(F.desc("rank"), F.asc("node"))
    best = pages.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.join(totals, "host").select("host", "position", "node", "rank", "host_pages", "host_rank")


def rank_sources(run: RankRun, web_links: DataFrame, k: int) -> DataFrame:
    """For each of the ``k`` best pages, the pages that link to it and the rank each passed on in the last step."""
    best = top_k(run.state(), k).select("position", "node", "rank")
    links = kept_links(web_links).join(F.broadcast(best), F.col("dst") == F.col("node")).groupBy("position", "node", "rank", "src").agg(F.count("*").alias("links"))
    before = run.state_at(run.last_step - 1).select(F.col("node").alias("source"), F.col("rank").alias("old"), "out_degree")
    passed = F.lit(run.damping) * F.col("links") * F.col("old") / F.col("out_degree")
    return links.join(before, F.col("src") == F.col("source")).select("position", "node", "rank", "source", "links", passed.alias("passed"))


def anchor_index(ranks: DataFrame, web_links: DataFrame) -> DataFrame:
    """``term, node, links, rank``: pages by the words of the links that point to them."""
    links = unique_links(web_links.select("link_id", "dst", "anchor")).where("dst is not null")
    terms = links.select(F.explode(F.array_distinct(tokens(F.lower("anchor")))).alias("term"), F.col("dst").alias("node"))
    return terms.groupBy("term", "node").agg(F.count("*").alias("links")).join(ranks.select("node", "rank"), "node").select("term", "node", "links", "rank")


def write_anchor_index(index: DataFrame, path: str) -> None:
    """Save the index sorted by term, so that a search reads only the row groups that can hold the term."""
    index.repartitionByRange("term", "node").sortWithinPartitions("term", "node").write.parquet(path)


def line_rank_step(adjacency: DataFrame, damping: float) -> DataFrame:
    """First rank step in which every adjacency line spreads a rank of 1, also where a node has several.

    The neighbours of the node's last line survive.  ``adjacency`` has
    ``line_id``, ``node`` and ``neighbors``.
    """
    shares = adjacency.select(F.explode("neighbors").alias("node"), (F.lit(1.0) / F.size("neighbors")).alias("share"))
    received = shares.groupBy("node").agg(F.sum("share").alias("share"))
    own = adjacency.groupBy("node").agg(F.max(F.struct("line_id", "neighbors"))["neighbors"].alias("neighbors"))
    return own.withColumn("declared", F.lit(1.0)).join(received, "node", "full").select(
        "node",
        (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("share", F.lit(0.0))).alias("rank"),
        F.coalesce("declared", F.lit(0.0)).alias("previous_rank"),
        F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"),
    )


def broken_links(run: RankRun, web_links: DataFrame, link_nodes: DataFrame) -> DataFrame:
    """``src, dst, http_status, links, anchors, passed``: pages that link to a broken page.

    A page is broken where its last fetch gave a status of 400 or more.
    ``passed`` is the rank that ``src`` loses to it through these links.
    """
    broken = link_nodes.where(F.col("http_status") >= 400).select(F.col("node").alias("dst"), "http_status").distinct()
    links = unique_links(web_links.select("link_id", "src", "dst", "anchor")).join(broken, "dst")
    pairs = links.groupBy("src", "dst", "http_status").agg(F.count(F.lit(1)).alias("links"), F.array_sort(F.collect_set("anchor")).alias("anchors"))
    ranks = run.state().select(F.col("node").alias("src"), "rank", "out_degree")
    passed = F.lit(run.damping) * F.col("links") * F.col("rank") / F.col("out_degree")
    return pairs.join(ranks, "src").select("src", "dst", "http_status", "links", "anchors", passed.alias("passed"))


#: An http or https URL without white space; group 1 is its host.
CRAWLABLE = r"^[Hh][Tt][Tt][Pp][Ss]?://([^/?# \t\n\r\f]+)([/?#][^ \t\n\r\f]*)?\z"


def write_crawl_list(ranks: DataFrame, web_links: DataFrame, link_nodes: DataFrame, folder: str) -> DataFrame:
    """``host, position, node, rank``: URLs never fetched, best-ranked first within each host.

    The list is the table ``folder/list``, sorted by host, so that reading one
    host opens few files.  Ranks that differ by rounding only count as equal.

    Rows are dealt over tasks by their place in the order, so a host with very
    many URLs takes several tasks; each then adds what the host has before it.
    """
    spark = ranks.sparkSession
    fetched = web_links.select(F.col("src").alias("node")).union(link_nodes.where(F.col("http_status").isNotNull()).select("node")).distinct()
    host = F.lower(F.regexp_extract("node", CRAWLABLE, 1)).alias("host")
    urls = ranks.where(F.col("node").rlike(CRAWLABLE)).join(fetched, "node", "left_anti").select(host, "node", "rank", (-F.round("rank", 9)).alias("order"))
    urls.repartitionByRange("host", "order", "node").withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/dealt")
    dealt = spark.read.schema("host STRING, node STRING, rank DOUBLE, order DOUBLE, part INT").parquet(f"{folder}/dealt")
    # One row per host and task that holds any of its URLs.
    counts = dealt.groupBy("host", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("host").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("host", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("host", "part").orderBy("order", "node"))
    placed = dealt.withColumn("place", place).join(before, ["host", "part"]).select("host", (F.col("before") + F.col("place")).cast("int").alias("position"), "node", "rank")
    placed.repartitionByRange("host", "position").sortWithinPartitions("host", "position").write.parquet(f"{folder}/list")
    return spark.read.schema("host STRING, position INT, node STRING, rank DOUBLE").parquet(f"{folder}/list")
