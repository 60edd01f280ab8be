"""Refresh page ranks week by week as newly crawled links arrive.

Each week ranks all links received so far, starting from the ranks that the
week before ended with.  Most pages have hardly moved by then, so a refresh
settles in fewer steps than a run from scratch.  Nodes are numbered once for all
weeks, so that a week's preparation and steps handle numbers only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.operators.graph import LinkGraph
from rankflow.plans.iterate import iterate, prepare

WEEK_SECONDS = 7 * 86_400
#: The first Monday of Unix time, 1970-01-05.
FIRST_MONDAY = 4 * 86_400


def week_of(moment: Column) -> Column:
    """The Monday (UTC) of the week that holds a timestamp, whatever the session's time zone."""
    weeks = F.floor((F.unix_seconds(moment) - FIRST_MONDAY) / WEEK_SECONDS)
    return F.date_add(F.lit("1970-01-05").cast("date"), (weeks * 7).cast("int"))


def starting_ranks(pages: DataFrame, previous: DataFrame | None) -> DataFrame:
    """``node``, ``rank`` to start with: last week's final rank, or 1.0 for a page that is new."""
    fresh = pages.select("node", F.lit(1.0).alias("rank"))
    if previous is None:
        return fresh
    return previous.select(F.col("id").alias("node"), "rank").unionByName(fresh.join(previous.select(F.col("id").alias("node")), "node", "left_anti"))


def number_nodes(web_links: DataFrame, link_nodes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """``id, node, listed`` of all nodes, and ``src, dst, week, mult``: the links between ids by the week they first came in."""
    spark = web_links.sparkSession
    records = web_links.where(F.col("dst").isNotNull()).select("link_id", "src", "dst", week_of(F.col("ingested_at")).alias("week"))
    once = records.groupBy("link_id", "src", "dst").agg(F.min("week").alias("week"))
    named = once.groupBy("src", "dst", "week").agg(F.count(F.lit(1)).alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
    ends = named.select(F.explode(F.array("src", "dst")).alias("node"), F.lit(False).alias("listed"))
    nodes = ends.unionByName(link_nodes.select("node", F.lit(True).alias("listed"))).groupBy("node").agg(F.max("listed").alias("listed"))
    nodes.select(F.monotonically_increasing_id().alias("id"), "node", "listed").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    source, target = (nodes.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst"))
    numbered = named.join(source, "src").join(target, "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "week", "mult")
    numbered.write.parquet(f"{folder}/links")
    named.unpersist()
    return nodes, spark.read.parquet(f"{folder}/links")


def refresh_weekly(web_links: DataFrame, link_nodes: DataFrame, damping: float, tolerance: float = settings.TOLERANCE, max_steps: int = settings.MAX_STEPS) -> DataFrame:
    """One row per week and node: ``week``, ``node``, ``rank``, ``previous_rank``, ``last_step``, ``converged``.

    A week counts by when its records arrived; one without records gives no
    run.  ``previous_rank`` is null for nodes that the run before did not have.
    Each week's ranks are saved in the run folder, and the next one starts
    from them.
    """
    settings.validate_damping(damping)
    spark = web_links.sparkSession
    folder = settings.new_run_dir(spark, "weekly-ranks")
    # A week whose records all lack a target, or came before, still gives a run.
    weeks = [r["week"] for r in web_links.select(week_of(F.col("ingested_at")).alias("week")).distinct().orderBy("week").collect()]
    nodes, links = number_nodes(web_links, link_nodes, folder)
    pages, names = nodes.where("listed").select(F.col("id").alias("node")), nodes.select("id", "node")
    previous = None
    for week in weeks:
        graph = LinkGraph(links.where(F.col("week") <= F.lit(week)).select("src", "dst", "mult"), starting_ranks(pages, previous))
        run_dir = f"{folder}/runs/{week}"
        prepared = prepare(graph, run_dir, numbered=True)
        try:
            run = iterate(prepared, damping, tolerance=tolerance, max_steps=max_steps, run_dir=run_dir)
        finally:
            prepared.release()
        ranks = run.ranks_by_id()
        before = ranks.withColumn("previous_rank", F.lit(None).cast("double")) if previous is None else ranks.join(previous.select("id", F.col("rank").alias("previous_rank")), "id", "left")
        outcome = F.lit(run.last_step).cast("int").alias("last_step"), F.lit(run.converged).alias("converged")
        before.join(names, "id").select("id", F.lit(week).alias("week"), "node", "rank", "previous_rank", *outcome).write.parquet(f"{folder}/ranks/{week}")
        previous = spark.read.parquet(f"{folder}/ranks/{week}")
    if previous is None:
        return spark.createDataFrame([], "week DATE, node STRING, rank DOUBLE, previous_rank DOUBLE, last_step INT, converged BOOLEAN")
    return spark.read.schema(previous.schema).parquet(*(f"{folder}/ranks/{week}" for week in weeks)).drop("id")
