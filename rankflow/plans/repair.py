"""Links that misspell a known page's URL, pointed at that page before ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.operators.graph import LinkGraph
from rankflow.plans.iterate import rank_until_settled
from rankflow.sources.link_table import kept_links


def spelling_key(node: Column) -> Column:
    """What spellings of one URL share: no white space, lower case, no slashes at the end."""
    return F.regexp_replace(F.lower(F.regexp_replace(node, r"[ \t\n\r\f]", "")), r"/+\z", "")


def misspelt_targets(links: DataFrame, link_nodes: DataFrame) -> DataFrame:
    """``dst, page``: link targets that are no known page but spell one, with the smallest such page."""
    known = link_nodes.select("node").union(links.select("src")).distinct()
    pages = known.groupBy(spelling_key(F.col("node")).alias("key")).agg(F.min("node").alias("page"))
    unknown = links.select("dst").distinct().join(known, F.col("dst") == F.col("node"), "left_anti")
    return unknown.withColumn("key", spelling_key(F.col("dst"))).join(pages, "key").select("dst", "page")


def repair_links(web_links: DataFrame, link_nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The links after repair (``link_id, src, dst``) and the replaced ones (``link_id, src, old_dst, new_dst``).

    Both are tables in ``folder``: ``links`` and ``replaced``.
    """
    spark = web_links.sparkSession
    links = kept_links(web_links)
    misspelt_targets(links, link_nodes).write.parquet(f"{folder}/misspelt")
    misspelt = spark.read.schema("dst STRING, page STRING").parquet(f"{folder}/misspelt")
    links.join(misspelt, "dst", "left").select("link_id", "src", F.coalesce("page", "dst").alias("dst"), F.when(F.col("page").isNotNull(), F.col("dst")).alias("old_dst")).write.parquet(f"{folder}/links")
    repaired = spark.read.schema("link_id BIGINT, src STRING, dst STRING, old_dst STRING").parquet(f"{folder}/links")
    repaired.where(F.col("old_dst").isNotNull()).select("link_id", "src", "old_dst", F.col("dst").alias("new_dst")).write.parquet(f"{folder}/replaced")
    replaced = spark.read.schema("link_id BIGINT, src STRING, old_dst STRING, new_dst STRING").parquet(f"{folder}/replaced")
    return repaired.drop("old_dst"), replaced


def rank_repaired(web_links: DataFrame, link_nodes: DataFrame, damping: float) -> DataFrame:
    """``node, rank, repaired_links``: final ranks on the repaired links, and how many links each page won back."""
    folder = settings.new_run_dir(web_links.sparkSession, "repaired-links")
    links, replaced = repair_links(web_links, link_nodes, folder)
    run = rank_until_settled(LinkGraph.from_pairs(links, link_nodes), damping)
    won = replaced.groupBy(F.col("new_dst").alias("node")).agg(F.count(F.lit(1)).alias("repaired_links"))
    return run.state().join(won, "node", "left").select("node", "rank", F.coalesce("repaired_links", F.lit(0).cast("bigint")).alias("repaired_links"))
