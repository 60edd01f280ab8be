"""Side-by-side summary of several graphs: size, degrees, and a rank run each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.operators.graph import LinkGraph
from rankflow.operators.topk import top_k
from rankflow.plans.iterate import rank_until_settled


def graph_summary(name: str, graph: LinkGraph, damping: float = settings.DEFAULT_DAMPING) -> DataFrame:
    """One row: declared, edges, out-degree range, dangling, target-only, and the run's outcome.

    The size columns come from the run's own starting node table, so the
    graph is prepared once for both.
    """
    run = rank_until_settled(graph, damping)
    nodes = run.state_at(run.first_step - 1)
    best = top_k(run.state(), 1).first()
    top_node, top_rank = (best["node"], best["rank"]) if best else (None, None)
    rank_sum = run.trace[-1].rank_sum if run.trace else 0.0
    declared = F.col("declared")
    return nodes.agg(
        F.count_if(declared).cast("bigint").alias("declared"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges"),
        F.min(F.when(declared, F.col("out_degree"))).cast("bigint").alias("min_out_degree"),
        F.max(F.when(declared, F.col("out_degree"))).cast("bigint").alias("max_out_degree"),
        F.count_if(declared & (F.col("out_degree") == 0)).cast("bigint").alias("dangling"),
        F.count_if(~declared).cast("bigint").alias("target_only"),
    ).select(
        F.lit(name).alias("graph"),
        "*",
        F.lit(run.last_step).cast("int").alias("steps"),
        F.lit(rank_sum).cast("double").alias("rank_sum"),
        F.lit(top_node).cast("string").alias("top_node"),
        F.lit(top_rank).cast("double").alias("top_rank"),
    )


def graphs_summary(graphs: dict[str, LinkGraph], damping: float = settings.DEFAULT_DAMPING) -> DataFrame:
    return reduce(DataFrame.unionByName, [graph_summary(n, g, damping) for n, g in graphs.items()])
