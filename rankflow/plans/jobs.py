"""Whole jobs in the classic layout of the rank tool chain.

Given an output prefix ``P`` a full analysis writes

    P + "Graph"   graph report (five labelled lines)
    P + "1"       initial rank state (declared nodes, rank 1.0)
    P + "{t+1}"   rank state after step t
    P + "top10"   the best nodes, ``node<TAB>rank``, best first

Every folder is new; an existing one makes the job fail rather than be
overwritten.  Rank states of graphs whose ids cannot live in text (the
crawled link table allows empty ids and ids with spaces) are written as
parquet tables instead.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.functions.ranks import share
from rankflow.operators.degrees import degree_summary, out_degrees, pooled_out_degrees
from rankflow.operators.graph import LinkGraph
from rankflow.operators.state import init_ranks, pooled_adjacency, pooled_lines
from rankflow.operators.step import apply_damping, attach_inbound, inbound_rank, rank_step
from rankflow.operators.topk import top_k
from rankflow.plans.iterate import PreparedGraph, RankRun, iterate, link_partitions, prepare
from rankflow.sinks.text import with_links_text, write_graph_report, write_rank_state, write_ranks_with_text, write_top_k
from rankflow.sources.link_table import kept_links
from rankflow.sources.text_graph import parse_adjacency, parse_rank_state


@dataclass
class Analysis:
    """Outcome of a whole run: properties, the rank run and the top list."""

    properties: DataFrame
    run: RankRun
    top: DataFrame

    @property
    def steps(self) -> int:
        return self.run.last_step

    @property
    def settled(self) -> bool:
        return self.run.converged


def graph_properties_job(lines: DataFrame, prefix: str) -> DataFrame:
    """Properties of adjacency text (one row per line), also written to ``prefix + 'Graph'``."""
    props = degree_summary(out_degrees(parse_adjacency(lines)))
    write_graph_report(props, f"{prefix}Graph")
    return props


def init_rank_job(lines: DataFrame, prefix: str) -> str:
    """Write the initial state of adjacency text to ``prefix + '1'``; returns the folder."""
    path = f"{prefix}1"
    write_rank_state(init_ranks(pooled_lines(parse_adjacency(lines))), path)
    return path


def rank_step_job(state_lines: DataFrame, damping: float, out_path: str, tolerance: float = settings.TOLERANCE) -> tuple[DataFrame, int]:
    """One step from saved state text; writes the new state and counts moved nodes.

    Returns ``node, rank, previous_rank, neighbors, unconverged`` and the
    count of unconverged nodes, observed while the new state is written.
    """
    from pyspark.sql import Observation

    damping = settings.validate_damping(damping)
    stepped = rank_step(parse_rank_state(state_lines).select("node", "rank", "neighbors"), damping).withColumn(
        "unconverged", F.abs(F.col("rank") - F.col("previous_rank")) > F.lit(tolerance)
    )
    obs = Observation("rank_step_job")
    write_rank_state(stepped.observe(obs, F.count_if("unconverged").alias("n")), out_path)
    return stepped, int(obs.get["n"] or 0)


def top10_job(state_lines: DataFrame, prefix: str, k: int = settings.TOP_K) -> str:
    """Write the best ``k`` nodes of saved state text to ``prefix + 'top10'``; returns the folder."""
    path = f"{prefix}top10"
    write_top_k(top_k(parse_rank_state(state_lines), k), path)
    return path


def _lines_by_id(prepared: PreparedGraph, pooled: DataFrame) -> DataFrame:
    """``id, node, links_text`` of every node, cached where its rank arrives and in the order it is written."""
    spark = prepared.spark
    named = spark.read.parquet(prepared.initial_path).select("id", "node").join(pooled, "node", "left")
    lists = named.withColumn("neighbors", F.coalesce("neighbors", F.array().cast("array<string>")))
    parts = link_partitions(spark, prepared.links.count())
    cached = with_links_text(lists).repartition(parts, "id").sortWithinPartitions("node").persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()  # Only a filled cache tells later plans how it is partitioned and sorted.
    return cached


class _TextSnapshots:
    """Writes each step's state, with pooled neighbours, to ``prefix + '{t+1}'``.

    Only ``id, rank`` rows move: the rest of each line is cached, in order.

    A step's table is immutable once written, so its text copy is written in
    the background while the next step runs; ``finish`` waits for all of them
    and raises the first failure.
    """

    def __init__(self, prefix: str, lines_by_id: DataFrame):
        self.prefix = prefix
        self.lines_by_id = lines_by_id
        self.pool = ThreadPoolExecutor(max_workers=2)
        self.pending = []

    def _write(self, step: int, ranks_by_id: DataFrame) -> None:
        ranks = ranks_by_id.select("id", "rank").hint("shuffle_hash")
        write_ranks_with_text(self.lines_by_id.join(ranks, "id"), f"{self.prefix}{step + 1}")

    def __call__(self, step: int, state: DataFrame, ranks_by_id: DataFrame) -> None:
        self.pending.append(self.pool.submit(self._write, step, ranks_by_id))

    def finish(self) -> None:
        try:
            for f in self.pending:
                f.result()
        finally:
            self.pool.shutdown(wait=True)


@dataclass
class TextGraph:
    """Adjacency text parsed once, for any number of runs over it."""

    adjacency: DataFrame
    pooled: DataFrame
    prepared: PreparedGraph
    lines_by_id: DataFrame

    @staticmethod
    def load(lines: DataFrame) -> "TextGraph":
        spark = lines.sparkSession
        adjacency = parse_adjacency(lines).persist(StorageLevel.MEMORY_AND_DISK)
        pooled = pooled_lines(adjacency).persist(StorageLevel.MEMORY_AND_DISK)
        prepared = prepare(LinkGraph.from_adjacency(adjacency), settings.new_run_dir(spark, "rank"))
        return TextGraph(adjacency, pooled, prepared, _lines_by_id(prepared, pooled))

    def release(self) -> None:
        self.lines_by_id.unpersist()
        self.prepared.release()
        self.pooled.unpersist()
        self.adjacency.unpersist()


def analyze_adjacency(
    lines: DataFrame,
    damping: float,
    prefix: str,
    *,
    k: int = settings.TOP_K,
    graph: Optional[TextGraph] = None,
) -> Analysis:
    """Whole run on adjacency text lines: report, initial state, every step, top list.

    A node's several lines pool their links.  ``graph`` lets several runs
    over the same lines (different damping) share the parsing and the graph
    preparation.
    """
    damping = settings.validate_damping(damping)
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    own = graph is None
    if own:
        graph = TextGraph.load(lines)
    try:
        props = degree_summary(out_degrees(graph.adjacency))
        write_graph_report(props, f"{prefix}Graph")
        write_rank_state(init_ranks(graph.pooled), f"{prefix}1")
        snapshots = _TextSnapshots(prefix, graph.lines_by_id)
        try:
            run = iterate(graph.prepared, damping, on_step=snapshots)
            write_top_k(top_k(run.state(), k), f"{prefix}top10")
        finally:
            snapshots.finish()
    finally:
        if own:
            graph.release()
    return Analysis(props, run, top_k(run.state(), k))


def link_table_parts(web_links: DataFrame, link_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept links and known pages of the crawled link table.

    Operators on the two count each link's source as declared, listed or not.
    """
    return kept_links(web_links), link_nodes.select("node")


def analyze_link_table(
    web_links: DataFrame,
    link_nodes: DataFrame,
    damping: float,
    prefix: str,
    *,
    k: int = settings.TOP_K,
    prepared: Optional[PreparedGraph] = None,
) -> Analysis:
    """Whole run on the crawled link table: report, parquet states, top list.

    Link ids may be empty or hold spaces, which text cannot carry, so the
    states (``prefix + 'states'``) and the top list (``prefix + 'top10'``) are
    parquet tables; the report holds only numbers and stays text.
    """
    damping = settings.validate_damping(damping)
    if int(k) < 1:
        raise ValueError("k must be at least 1")
    spark = web_links.sparkSession
    links, declared = link_table_parts(web_links, link_nodes)
    props = degree_summary(pooled_out_degrees(links, declared))
    write_graph_report(props, f"{prefix}Graph")
    own = prepared is None
    if own:
        prepared = prepare(LinkGraph.from_pairs(links, declared), f"{prefix}states")
    try:
        run = iterate(prepared, damping, run_dir=f"{prefix}states")
        top_k(run.state(), k).write.parquet(f"{prefix}top10")
    finally:
        if own:
            prepared.release()
    return Analysis(props, run, spark.read.parquet(f"{prefix}top10"))


def resume_rank_run(state_lines: DataFrame, damping: float, prefix: str, *, k: int = settings.TOP_K) -> RankRun:
    """Continue a stopped run from saved state text (``saved_step`` = s).

    Steps continue at s + 1 and each new state goes to ``prefix + '{t+1}'``;
    the top list follows the last step.  Nodes named only as neighbours start
    at rank 0.
    """
    damping = settings.validate_damping(damping)
    spark = state_lines.sparkSession
    saved = state_lines.agg(F.max("saved_step").alias("s")).first()["s"]
    saved_step = int(saved) if saved is not None else 0
    state = parse_rank_state(state_lines).select("node", "rank", "neighbors").persist(StorageLevel.MEMORY_AND_DISK)
    pooled = pooled_adjacency(
        state.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst")), state.select("node")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    run_dir = settings.new_run_dir(spark, "resume")
    prepared = prepare(LinkGraph.from_rank_state(state), run_dir)
    by_id = _lines_by_id(prepared, pooled)
    try:
        snapshots = _TextSnapshots(prefix, by_id)
        try:
            run = iterate(prepared, damping, first_step=saved_step + 1, run_dir=run_dir, on_step=snapshots)
            write_top_k(top_k(run.state(), k), f"{prefix}top10")
        finally:
            snapshots.finish()
    finally:
        by_id.unpersist()
        prepared.release()
        pooled.unpersist()
        state.unpersist()
    return run


def step_from_initial(web_links: DataFrame, link_nodes: DataFrame, damping: float) -> DataFrame:
    """One step of the crawled link graph from its initial state.

    ``node, rank, previous_rank, neighbors`` for declared and target-only nodes.
    Shares are made from the link rows, parallel links folded: a page with very
    many links spreads rank in several tasks.
    """
    links, declared = link_table_parts(web_links, link_nodes)
    state = pooled_adjacency(links, declared).select("node", F.lit(1.0).alias("rank"), "neighbors")
    folded = links.groupBy("src", "dst").agg(F.count("*").alias("mult"))
    degrees = links.groupBy("src").agg(F.count("*").alias("out_degree"))
    contributions = folded.join(degrees, "src").select("src", "dst", (share(F.lit(1.0), F.col("out_degree")) * F.col("mult")).alias("contribution"))
    stepped = apply_damping(attach_inbound(state, inbound_rank(contributions)), damping)
    return stepped.select("node", "rank", "previous_rank", "neighbors")


def export_adjacency_text(web_links: DataFrame, link_nodes: DataFrame, text_path: str, quarantine_path: str) -> DataFrame:
    """Write the link table as adjacency text; set faulty links aside.

    Links with a null target, or an empty or separator-holding id, go to the
    quarantine folder (parquet, with their reason).  Every other link becomes
    a neighbour token.  Declared pages whose id text cannot hold are left out.
    Returns ``node, neighbors, line`` as written.
    """
    from rankflow.functions.text import text_unsafe
    from rankflow.operators.quality import classify_links

    classified = classify_links(web_links).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)
        kept = classified.where(F.col("reason").isNull()).select("src", "dst")
        declared = link_nodes.select("node").where(~text_unsafe(F.col("node"))).unionByName(kept.select(F.col("src").alias("node")))
        rows = pooled_adjacency(kept, declared).select(
            "node", "neighbors", F.concat_ws(" ", F.concat(F.array("node"), F.col("neighbors"))).alias("line")
        )
        rows.select("line").write.text(text_path)
    finally:
        classified.unpersist()
    spark = web_links.sparkSession
    back = parse_adjacency(spark.read.text(text_path).withColumnRenamed("value", "line"))
    return back.select("node", "neighbors", F.concat_ws(" ", F.concat(F.array("node"), F.col("neighbors"))).alias("line"))
