"""Click depth: how many links a reader follows from a start page to every other page."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.plans.iterate import link_partitions

REACHED_SCHEMA = "node STRING, depth INT, via STRING"
#: A page's links lie in up to this many partitions, so that a page with very many links is no single task's work.
SPREAD = 8


def links_in_place(web_links: DataFrame) -> DataFrame:
    """``src, part, dst``: each pair of linked pages once, cached hash-partitioned and sorted by ``(src, part)``."""
    pairs = web_links.where(F.col("dst").isNotNull()).select("src", F.pmod(F.xxhash64("dst"), F.lit(SPREAD)).cast("int").alias("part"), "dst")
    placed = pairs.repartition(link_partitions(web_links.sparkSession, web_links.count()), "src", "part").distinct()
    links = placed.sortWithinPartitions("src", "part").persist(StorageLevel.MEMORY_AND_DISK)
    links.count()  # Only a filled cache tells later plans how it is partitioned and sorted.
    return links


def next_targets(links: DataFrame, reached: DataFrame) -> DataFrame:
    """``node, via``: what the pages ``reached`` link to, and the smallest of them that does. Only their rows move to the links."""
    sources = reached.select(F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    return links.join(sources, ["src", "part"]).groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("via"))


def click_depth(web_links: DataFrame, link_nodes: DataFrame, start: str) -> DataFrame:
    """``node, depth, via`` for every declared page, link source and link target.

    ``depth`` is the fewest links from ``start`` (null where no path exists) and
    ``via`` the smallest page of the depth before that links to the node.

    Each round follows the links of the pages reached last, and writes the
    pages that are new; the links themselves are shuffled once, before the first
    round.  What was reached before is read back from these tables, which are
    merged every few rounds, so a long chain of pages does not pile up folders.
    """
    spark = web_links.sparkSession
    folder = settings.new_run_dir(spark, "click-depth")

    def saved(rows: DataFrame, name: str) -> tuple[str, int]:
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/{name}")
        return f"{folder}/{name}", seen.get["rows"]

    def reached(*paths: str) -> DataFrame:
        return spark.read.schema(REACHED_SCHEMA).parquet(*paths)

    links = links_in_place(web_links)
    try:
        link_nodes.select("node").union(links.select("src")).union(links.select("dst")).distinct().write.parquet(f"{folder}/nodes")
        nodes = spark.read.schema("node STRING").parquet(f"{folder}/nodes")
        home = nodes.where(F.col("node") == start).select("node", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("via"))
        last, found = saved(home, "depth-0")
        paths, depth = [last], 0
        while found:
            depth += 1
            fresh = next_targets(links, reached(last)).join(reached(*paths).select("node"), "node", "left_anti")
            last, found = saved(fresh.select("node", F.lit(depth).alias("depth"), "via"), f"depth-{depth}")
            paths.append(last)
            if len(paths) > settings.COMPACT_EVERY:
                paths = [saved(reached(*paths), f"to-depth-{depth}")[0]]
    finally:
        links.unpersist()
    return nodes.join(reached(*paths), "node", "left")
