"""Jobs without result SQL, checked against independent runs, round trips and laws."""

import datetime
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.operators.graph import LinkGraph
from rankflow.operators.step import rank_step
from rankflow.plans.iterate import rank_until_settled
from rankflow.plans.jobs import analyze_adjacency, resume_rank_run, step_from_initial
from rankflow.sources.readback import lines_in_file_order, rank_state_with_lines
from rankflow.sources.text_graph import parse_adjacency, parse_rank_state, read_adjacency, read_rank_state
from rankflow.streaming import links as streams
from rankflow.streaming.merge import merge_daily_batches


def lines_df(spark, text_lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(text_lines)], "line_id BIGINT, line STRING")


def fresh(spark, name):
    return settings.new_run_dir(spark, name)


def test_analyze_graph_writes_every_stage(spark):
    prefix = fresh(spark, "t-analyze") + "/out"
    a = analyze_adjacency(lines_df(spark, ["A B C", "B C", "C"]), 0.85, prefix)
    assert (a.steps, a.settled) == (4, True)
    report = [r.line for r in lines_in_file_order(spark, f"{prefix}Graph").collect()]
    assert report == ["number of edges \t3", "number of nodes \t3", "Minimum out-degree  \t0", "Maximum out-degree  \t2", "Average out-degree  \t1.0"]
    init = sorted(r.line for r in rank_state_with_lines(spark, f"{prefix}1").collect())
    assert init == ["A\t1.0 B C ", "B\t1.0 C ", "C\t1.0 "]
    for t in range(1, 5):
        assert read_rank_state(spark, f"{prefix}{t + 1}").count() == 3
    top = [(r.node, round(r.rank, 7)) for r in read_rank_state(spark, f"{prefix}top10").collect()]
    assert top == [("C", 0.3954375), ("B", 0.21375), ("A", 0.15)]
    with pytest.raises(Exception):
        analyze_adjacency(lines_df(spark, ["A B"]), 0.85, prefix)  # folders exist: refuse to overwrite


def test_resume_equals_unbroken_run(spark):
    text = ["A B C", "B C D", "C A", "E A", "F", "D A"]
    full = rank_until_settled(LinkGraph.from_adjacency(parse_adjacency(lines_df(spark, text))), 0.85)
    prefix = fresh(spark, "t-resume") + "/out"
    analyze_adjacency(lines_df(spark, text), 0.85, prefix)
    saved = spark.read.text(f"{prefix}4").select(F.lit(3).alias("saved_step"), F.col("value").alias("line"))
    resumed = resume_rank_run(saved, 0.85, fresh(spark, "t-resume2") + "/out")
    assert resumed.last_step == full.last_step and resumed.converged == full.converged
    a = {r.node: r.rank for r in full.ranks().collect()}
    b = {r.node: r.rank for r in resumed.ranks().collect()}
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], abs_tol=1e-12) for k in a)


def test_rank_state_without_numeric_rank_fails(spark):
    lines = spark.createDataFrame([(1, "A\tx B "), (2, "C")], "line_id BIGINT, line STRING")
    with pytest.raises(Exception):
        parse_rank_state(lines).collect()


def _made_up_links(spark):
    # Made-up crawl records for the test: re-deliveries, a late copy, a null target.
    ts = lambda d, h: datetime.datetime(2026, 3, d, h, 0, 0)
    rows = [
        (1, "p", "q", ts(1, 1), ts(1, 2)),
        (2, "p", "r", ts(1, 1), ts(1, 3)),
        (1, "p", "q", ts(1, 1), ts(3, 5)),   # re-delivered two days later
        (3, "q", None, ts(2, 1), ts(2, 2)),  # unresolved
        (4, "q", "p", ts(2, 1), ts(2, 4)),
        (5, "p", "q", ts(2, 1), ts(3, 1)),   # a parallel link
    ]
    return spark.createDataFrame(rows, "link_id BIGINT, src STRING, dst STRING, fetched_at TIMESTAMP, ingested_at TIMESTAMP").withColumn(
        "anchor", F.lit(None).cast("string")
    )


@pytest.mark.parametrize("every", [1, 2, 16])
def test_daily_merge_laws(spark, monkeypatch, every):
    monkeypatch.setattr(settings, "COMPACT_EVERY", every)
    links = _made_up_links(spark)
    rebuild = {("p", ("q", "q", "r"), 3), ("q", ("p",), 1)}
    root = fresh(spark, "t-merge")
    part = merge_daily_batches(links, root, max_days=1)
    assert {(r.node, tuple(r.neighbors), r.out_degree) for r in part.collect()} == {("p", ("q", "r"), 2)}
    full = merge_daily_batches(links, root)  # resumes at the first unmerged day
    assert {(r.node, tuple(r.neighbors), r.out_degree) for r in full.collect()} == rebuild
    again = merge_daily_batches(links.union(links), root)  # every day merged already
    assert {(r.node, tuple(r.neighbors), r.out_degree) for r in again.collect()} == rebuild


@pytest.mark.parametrize("every", [2, 16])
def test_stream_restart_gives_the_same_rows(spark, monkeypatch, every):
    monkeypatch.setattr(settings, "COMPACT_EVERY", every)
    links = _made_up_links(spark).select(*streams.LINK_COLUMNS)
    run = fresh(spark, "t-stream")
    days = sorted({r[0] for r in links.select(F.to_date("ingested_at")).collect()})
    for i, day in enumerate(days):
        links.where(F.to_date("ingested_at") == F.lit(day)).coalesce(1).write.parquet(f"{run}/landing/day-{i}")
        for start in (lambda s: streams.land_links(s, f"{run}/links", f"{run}/ck1"), lambda s: streams.track_out_degrees(s, f"{run}/deg", f"{run}/ck2")):
            q = start(streams.link_stream(spark, f"{run}/landing/*", links.schema))
            q.awaitTermination()
    landed = sorted((r.link_id, r.src, r.dst) for r in spark.read.parquet(f"{run}/links").collect())
    assert landed == [(1, "p", "q"), (2, "p", "r"), (3, "q", None), (4, "q", "p"), (5, "p", "q")]
    deg = {r.src: r.out_degree for r in streams.current_degrees(spark, f"{run}/deg").collect()}
    assert deg == {"p": 3, "q": 1}
    props = streams.latest_properties(spark, f"{run}/deg").first()
    assert (props.num_edges, props.num_sources, props.min_out_degree, props.max_out_degree) == (4, 2, 1, 3)


def test_loop_plan_keeps_links_in_place(spark):
    """The step joins the cached links without an exchange or sort on their side, and uses no Python."""
    from rankflow.plans import iterate as it

    g = LinkGraph.from_adjacency(parse_adjacency(lines_df(spark, ["A B C", "B C", "C A"])))
    prepared = it.prepare(g, fresh(spark, "t-plan"))
    try:
        prev = spark.read.schema(it.INITIAL_SCHEMA).parquet(prepared.initial_path).select(*it.STATE_COLUMNS)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = it.step_frame(prev, prepared, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        prepared.release()
    join_side = plan.split("InMemoryTableScan")[0]
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") >= 1
    links_branch = join_side.splitlines()[-1]
    assert "Exchange" not in links_branch and "Sort [" not in links_branch


def test_links_get_more_partitions_when_they_need_them(spark):
    from rankflow.plans.iterate import link_partitions

    assert link_partitions(spark, 0) == 8
    assert link_partitions(spark, 100 * settings.LINKS_PER_PARTITION + 1) == 101
