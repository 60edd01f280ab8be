"""Ready-to-run jobs over a folder of parquet tables.

Each function takes a SparkSession and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write
text or table folders put them in a fresh folder under the session's work
root (``spark.checkpoint.dir``) and return what they read back.

Tables used:
  link_lines        adjacency text lines (line_id, file_name, line)
  web_links         crawled link records (link_id, src, dst, anchor, fetched_at, ingested_at)
  link_nodes        pages known to the crawler (node, host, first_seen, http_status)
  rank_state_lines  a saved rank state as text lines (line_id, saved_step, line)
  rank_requests     filed rank runs (request_id, source_table, damping, top_k, output_prefix, ...)
  customer, orders, lineitem, pages   shared tables the derived graphs come from
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.operators import  step
from rankflow.operators.graph import LinkGraph
from rankflow.plans import jobs, reports
from rankflow.plans.clicks import click_depth as depth_from
from rankflow.plans.iterate import rank_until_settled as settle
from rankflow.plans.refresh import refresh_weekly
from rankflow.plans.repair import rank_repaired
from rankflow.plans.sites import self_promotion
from rankflow.plans.summary import graphs_summary
from rankflow.sources import derived, readback
from rankflow.sources.link_table import link_table_graph
from rankflow.sources.text_graph import parse_adjacency, parse_rank_state, read_rank_state as scan_state

DAMPING = settings.DEFAULT_DAMPING
#: The page that readers of the crawled site start from.
HOME_PAGE = "https://portal.example/"


def result_sql() -> dict[str, str]:
    """Plain SQL (DuckDB dialect, tables as views under their names) stating what a job returns.

    One ``<job>.sql`` file beside this module per job whose result SQL can
    state; used to test the Spark jobs.
    """
    folder = resources.files(__name__)
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _adjacency(spark, tables_dir) -> DataFrame:
    return parse_adjacency(table(spark, tables_dir, "link_lines"))


def _saved_state(spark, tables_dir) -> DataFrame:
    return parse_rank_state(table(spark, tables_dir, "rank_state_lines")).select("node", "rank", "neighbors")


def _link_tables(spark, tables_dir) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "web_links"), table(spark, tables_dir, "link_nodes")


def _trade(spark, tables_dir) -> LinkGraph:
    return derived.trade_graph(table(spark, tables_dir, "customer"), table(spark, tables_dir, "orders"), table(spark, tables_dir, "lineitem"))


# ---- adjacency text -------------------------------------------------------

def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the adjacency text: line_id, node, neighbors in line order."""
    return _adjacency(spark, tables_dir)


def graph_properties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties of the adjacency text, also saved as the five-line report."""
    prefix = settings.new_run_dir(spark, "properties") + "/out"
    return jobs.graph_properties_job(table(spark, tables_dir, "link_lines"), prefix)


def init_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial rank state of the adjacency text, as written to the first state folder and read back."""
    prefix = settings.new_run_dir(spark, "init") + "/out"
    return scan_state(spark, jobs.init_rank_job(table(spark, tables_dir, "link_lines"), prefix))


def rank_until_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped rank of every adjacency-text node, until settled or the step cap."""
    return settle(LinkGraph.from_adjacency(_adjacency(spark, tables_dir)), DAMPING).ranks()


def rank_convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step: nodes still moving, total rank, rank held by dangling nodes."""
    return settle(LinkGraph.from_adjacency(_adjacency(spark, tables_dir)), DAMPING).trace_frame()


def rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved state of a whole run, read back from its per-step folders."""
    prefix = settings.new_run_dir(spark, "history") + "/out"
    analysis = jobs.analyze_adjacency(table(spark, tables_dir, "link_lines"), DAMPING, prefix)
    steps = range(0, analysis.run.last_step + 1)
    frames = [scan_state(spark, f"{prefix}{t + 1}").select(F.lit(t).cast("int").alias("step"), "node", "rank", "neighbors") for t in steps]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def analyze_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run on the adjacency text; returns the ten best nodes."""
    prefix = settings.new_run_dir(spark, "analysis") + "/out"
    return jobs.analyze_adjacency(table(spark, tables_dir, "link_lines"), DAMPING, prefix).top


# ---- saved rank state -----------------------------------------------------

def read_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the saved rank state: line_id, node, rank, neighbors."""
    return parse_rank_state(table(spark, tables_dir, "rank_state_lines"))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rank share per listed out-link of the saved state."""
    return step.rank_contributions(_saved_state(spark, tables_dir))


def inbound_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed shares each node receives from the saved state."""
    return step.inbound_rank(step.rank_contributions(_saved_state(spark, tables_dir)))


def attach_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous rank, neighbours and received share of every node."""
    s = _saved_state(spark, tables_dir)
    return step.attach_inbound(s, step.inbound_rank(step.rank_contributions(s)))


def apply_damping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rank from received shares at damping 0.85."""
    s = _saved_state(spark, tables_dir)
    gathered = step.attach_inbound(s, step.inbound_rank(step.rank_contributions(s)))
    return step.apply_damping(gathered, DAMPING).select("node", "rank", "previous_rank")


def rank_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank change of every node over one step, flagged above the tolerance."""
    return step.rank_deltas(step.rank_step(_saved_state(spark, tables_dir), DAMPING))


def unconverged_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of nodes moving more than the tolerance in one step."""
    return step.unconverged_count(step.rank_step(_saved_state(spark, tables_dir), DAMPING))


def rank_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One step from the saved state, written to the next state folder."""
    lines = table(spark, tables_dir, "rank_state_lines")
    saved = lines.agg(F.max("saved_step")).first()[0] or 0
    out = settings.new_run_dir(spark, "step") + f"/out{int(saved) + 2}"
    stepped, _ = jobs.rank_step_job(lines, DAMPING, out)
    return stepped


def top10_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best nodes of the saved state, written and read back."""
    prefix = settings.new_run_dir(spark, "top10") + "/out"
    path = jobs.top10_job(table(spark, tables_dir, "rank_state_lines"), prefix)
    return readback.top_list(spark, path).select("position", "node", "rank")


def resume_rank_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue the saved run until settled or the step cap."""
    prefix = settings.new_run_dir(spark, "resume") + "/out"
    return jobs.resume_rank_run(table(spark, tables_dir, "rank_state_lines"), DAMPING, prefix).ranks()


# ---- crawled link table ---------------------------------------------------


def rank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One damped step of the link table from its initial state."""
    return jobs.step_from_initial(*_link_tables(spark, tables_dir), DAMPING)


def edge_table_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped rank of every page of the link table, until settled."""
    return settle(link_table_graph(*_link_tables(spark, tables_dir)), DAMPING).ranks()


def weekly_rank_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks of the link table week by week, each week starting from the last one's."""
    return refresh_weekly(*_link_tables(spark, tables_dir), DAMPING)


def analyze_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run on the link table; returns the ten best pages."""
    prefix = settings.new_run_dir(spark, "edges") + "/out"
    return jobs.analyze_link_table(*_link_tables(spark, tables_dir), DAMPING, prefix).top


def export_adjacency_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The link table as adjacency text lines; faulty links set aside with a reason."""
    out = settings.new_run_dir(spark, "export")
    return jobs.export_adjacency_text(*_link_tables(spark, tables_dir), f"{out}/adjacency", f"{out}/quarantine")


# ---- graphs derived from shared tables ------------------------------------


def trade_convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes still moving and total rank after each step of the trade graph."""
    return settle(_trade(spark, tables_dir), DAMPING).trace_frame().select("step", "unconverged", "rank_sum")


def basket_graph_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped rank of every part of the basket graph."""
    return settle(derived.basket_graph(table(spark, tables_dir, "lineitem")), DAMPING).ranks()


def web_href_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw href targets of every page, in order, as edges."""
    return derived.web_href_edges(table(spark, tables_dir, "pages"))


def web_href_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped rank of every page and href target."""
    return settle(derived.web_graph(table(spark, tables_dir, "pages")), DAMPING).ranks()


def derived_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, degrees and rank outcome of the trade, basket and web graphs."""
    return graphs_summary(
        {
            "trade": _trade(spark, tables_dir),
            "basket": derived.basket_graph(table(spark, tables_dir, "lineitem")),
            "web": derived.web_graph(table(spark, tables_dir, "pages")),
        },
        DAMPING,
    )


# ---- arriving link records ------------------------------------------------

def incremental_adjacency_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacency table kept by merging each UTC day of link records in date order."""
    from rankflow.streaming.merge import merge_daily_batches

    root = settings.new_run_dir(spark, "adjacency-table")
    return merge_daily_batches(table(spark, tables_dir, "web_links"), root)


def graph_top_k_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites hold rank: each host's total and its ten best pages."""
    links, nodes = _link_tables(spark, tables_dir)
    return reports.best_pages_by_host(settle(link_table_graph(links, nodes), DAMPING).ranks(), nodes, settings.TOP_K)


def top_page_rank_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the ten best pages get their rank from."""
    links, nodes = _link_tables(spark, tables_dir)
    return reports.rank_sources(settle(link_table_graph(links, nodes), DAMPING), links, settings.TOP_K)


def anchor_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search index over anchor words, written sorted by term and read back."""
    links, nodes = _link_tables(spark, tables_dir)
    path = settings.new_run_dir(spark, "anchor-index")
    reports.write_anchor_index(reports.anchor_index(settle(link_table_graph(links, nodes), DAMPING).ranks(), links), path)
    return spark.read.parquet(path)


def rank_step_reference_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First rank step with repeated node lines kept apart."""
    return reports.line_rank_step(_adjacency(spark, tables_dir), DAMPING)


def broken_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages link to broken pages, and how much rank each loses to them."""
    links, nodes = _link_tables(spark, tables_dir)
    return reports.broken_links(settle(link_table_graph(links, nodes), DAMPING), links, nodes)


def next_crawl_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs that were found but never fetched, best-ranked first within each host."""
    links, nodes = _link_tables(spark, tables_dir)
    ranks = settle(link_table_graph(links, nodes), DAMPING).ranks()
    return reports.write_crawl_list(ranks, links, nodes, settings.new_run_dir(spark, "crawl-list"))


def repair_links_and_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks after links that misspell a known page's URL were pointed at that page."""
    return rank_repaired(*_link_tables(spark, tables_dir), DAMPING)


def self_promoting_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's rank beside the rank that its own links alone would give it."""
    return self_promotion(*_link_tables(spark, tables_dir), DAMPING)


def click_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clicks each page lies from the home page, and by way of which page."""
    return depth_from(*_link_tables(spark, tables_dir), HOME_PAGE)
