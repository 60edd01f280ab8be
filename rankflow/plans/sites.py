"""How much of a site's rank comes from its own links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.plans.iterate import INITIAL_SCHEMA, PreparedGraph, iterate, link_partitions, prepare
from rankflow.sources.link_table import link_table_graph


def self_promotion(web_links: DataFrame, link_nodes: DataFrame, damping: float) -> DataFrame:
    """``host, pages, rank, own_rank, linking_hosts``: one row per host.

    ``own_rank`` is what a second run gives the host's pages, in which links
    between hosts pass nothing on while they still take their part of a page's
    rank.  A link from or to a page without a known host is one between hosts.

    Both runs share one prepared graph: the second only keeps fewer of its
    links, and the pages' out-degrees stay those of all links.
    """
    spark = web_links.sparkSession
    prepared = prepare(link_table_graph(web_links, link_nodes), settings.new_run_dir(spark, "site-ranks"))
    within = None
    try:
        whole = iterate(prepared, damping)
        hosts_path = f"{whole.run_dir}/hosts"
        names = spark.read.schema(INITIAL_SCHEMA).parquet(prepared.initial_path).select("id", "node")
        link_nodes.select("node", "host").distinct().join(names, "node").select("id", "host").write.parquet(hosts_path)
        hosts = spark.read.schema("id BIGINT, host STRING").parquet(hosts_path)
        of_src, of_dst = (hosts.select(F.col("id").alias(end), F.col("host").alias(f"{end}_host")) for end in ("src", "dst"))
        ends = prepared.links.join(of_src, "src").join(of_dst, "dst")
        linking = ends.where("src_host <> dst_host").select("src_host", "dst_host").distinct().groupBy(F.col("dst_host").alias("host")).agg(F.count(F.lit(1)).alias("linking_hosts"))
        linking.write.parquet(f"{whole.run_dir}/linking-hosts")
        own_links = ends.where("src_host = dst_host").select("src", "salt", "dst", "mult")
        own_links = own_links.repartition(link_partitions(spark, own_links.count()), "src", "salt").sortWithinPartitions("src", "salt")
        within = PreparedGraph(spark, prepared.initial_path, own_links.persist(StorageLevel.MEMORY_AND_DISK))
        own = iterate(within, damping)
    finally:
        if within is not None:
            within.release()
        prepared.release()
    pages = hosts.join(whole.ranks_by_id(), "id").join(own.ranks_by_id().withColumnRenamed("rank", "own_rank"), "id")
    sums = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank"), F.sum("own_rank").alias("own_rank"))
    linking = spark.read.schema("host STRING, linking_hosts BIGINT").parquet(f"{whole.run_dir}/linking-hosts")
    return sums.join(linking, "host", "left").select("host", "pages", "rank", "own_rank", F.coalesce("linking_hosts", F.lit(0).cast("bigint")).alias("linking_hosts"))
