"""Operators and reports against results worked out by hand on small graphs."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.functions.text import parse_rank, text_unsafe
from rankflow.operators.graph import LinkGraph
from rankflow.operators.step import rank_contributions, rank_deltas, rank_step, unconverged_count
from rankflow.plans.iterate import iterate, prepare, rank_until_settled, state_path
from rankflow.plans.reports import anchor_index, best_pages_by_host, line_rank_step, rank_sources
from rankflow.plans.restart import restart_run, start_run
from rankflow.streaming.links import land_links, link_stream
from rankflow.streaming.merge import current_adjacency, merge_daily_batches, merge_day

NODES = [("a",), ("b",), ("c",)]
LINKS = [(1, "a", "b"), (2, "a", "c"), (3, "b", "c"), (4, "b", "c"), (5, "c", "x")]


def graph(spark):
    return LinkGraph.from_pairs(spark.createDataFrame(LINKS, "link_id long, src string, dst string"), spark.createDataFrame(NODES, "node string"))


def test_links_stay_cached_over_runs(spark):
    prepared = prepare(graph(spark), settings.new_run_dir(spark, "t-shared"))
    try:
        for _ in range(2):
            held = []
            iterate(prepared, 0.85, max_steps=3, on_step=lambda *_: held.append(prepared.links.storageLevel.useMemory and spark.catalog.isCached(prepared.links_view)))
            assert held == [True] * 3
        assert spark.catalog.isCached(prepared.links_view)
    finally:
        prepared.release()


@pytest.mark.parametrize("stop", [1, 3])
def test_restart_equals_unbroken_run(spark, stop):
    folder = settings.new_run_dir(spark, "t-restart")
    start_run(graph(spark), 0.85, folder, stop_after=stop)
    # A later state that was cut off while written.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(state_path(folder, stop + 1))
    run, after = restart_run(spark, folder)
    whole = rank_until_settled(graph(spark), 0.85)
    assert after == stop and (run.last_step, run.converged) == (whole.last_step, whole.converged)
    assert {r.node: r["rank"] for r in run.ranks().collect()} == pytest.approx({r.node: r["rank"] for r in whole.ranks().collect()})
    assert spark.read.parquet(f"{run.run_dir}/top10").count() == 4


def test_a_run_stopped_twice_goes_on_from_its_last_state(spark):
    folder = settings.new_run_dir(spark, "t-restart-twice")
    start_run(graph(spark), 0.85, folder, stop_after=1)
    assert restart_run(spark, folder, stop_after=2)[1] == 1
    run, after = restart_run(spark, folder)
    whole = rank_until_settled(graph(spark), 0.85)
    assert after == 2 and run.converged and run.last_step == whole.last_step
    assert {r.node: r["rank"] for r in run.ranks().collect()} == pytest.approx({r.node: r["rank"] for r in whole.ranks().collect()})
    assert restart_run(spark, folder)[1] == run.last_step


def test_deltas_by_hand(spark):
    """A move of exactly the tolerance counts as settled (binary fractions, so that nothing is rounded)."""
    stepped = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.25, 1.0), ("c", 0.5, 1.0), ("d", 0.0, 0.25)], "node string, rank double, previous_rank double")
    got = {r.node: (r.delta, r.unconverged) for r in rank_deltas(stepped, 0.25).collect()}
    assert got == {"a": (0.0, False), "b": (0.25, False), "c": (0.5, True), "d": (0.25, False)}
    assert unconverged_count(stepped, 0.25).first()[0] == 1 and unconverged_count(stepped, 0.2).first()[0] == 3
    assert unconverged_count(stepped.limit(0)).first()[0] == 0


@pytest.mark.parametrize("text,value", [("3.5E-4", 3.5e-4), ("1.0", 1.0), (".5", 0.5), ("NaN", None), ("Infinity", None), ("1d", None), ("0x1p3", None), ("1e999", None)])
def test_rank_text_is_a_decimal(spark, text, value):
    frame = spark.createDataFrame([(text,)], "t string").select(parse_rank(F.col("t"), F.col("t")))
    if value is None:
        with pytest.raises(Exception, match="numeric rank"):
            frame.collect()
    else:
        assert frame.first()[0] == value


def test_byte_order_mark_is_no_safe_id(spark):
    frame = spark.createDataFrame([("﻿a",), ("a﻿",)], "n string").select(text_unsafe(F.col("n")))
    assert [r[0] for r in frame.collect()] == [True, False]


def records(spark, rows):
    day = lambda d, h: datetime.datetime(2026, 3, d, h, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(i, s, t, None, day(d, 0), day(d, h)) for i, s, t, d, h in rows], "link_id long, src string, dst string, anchor string, fetched_at timestamp, ingested_at timestamp")


def test_late_records_of_a_merged_day_are_merged(spark):
    root = settings.new_run_dir(spark, "t-late")
    noon = records(spark, [(1, "p", "q", 1, 9)])
    whole = records(spark, [(1, "p", "q", 1, 9), (2, "p", "r", 1, 15)])
    merge_daily_batches(noon, root)
    result = lambda frame: [(r.node, r.neighbors, r.out_degree) for r in frame.collect()]
    assert result(merge_daily_batches(whole, root)) == [("p", ["q", "r"], 2)]
    merge_day(whole, root, datetime.date(2026, 3, 1))
    assert result(current_adjacency(spark, root)) == [("p", ["q", "r"], 2)]


def test_stream_takes_files_with_old_times(spark, tmp_path):
    landing, table = tmp_path / "landing", tmp_path / "table"
    for k, age in enumerate((0, 30)):
        records(spark, [(k, "p", "q", 1, 9)]).coalesce(1).write.parquet(str(landing / f"day-{k}"))
        old = datetime.datetime.now().timestamp() - age * 86400
        for file in (landing / f"day-{k}").iterdir():
            os.utime(file, (old, old))
        stream = link_stream(spark, f"{landing}/*", records(spark, [(0, "p", "q", 1, 9)]).schema)
        land_links(stream, str(table), str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(str(table)).count() == 2


def test_reports_on_a_small_graph(spark):
    run = rank_until_settled(graph(spark), 0.85)
    ranks = {r.node: r["rank"] for r in run.ranks().collect()}
    web = spark.createDataFrame([(i, s, d, "Read  read MORE" if i == 3 else None) for i, s, d in LINKS], "link_id long, src string, dst string, anchor string")
    passed = rank_sources(run, web, 10).collect()
    for node, rank in ranks.items():
        assert 0.15 + sum(r.passed for r in passed if r.node == node) == pytest.approx(rank)
    index = anchor_index(run.ranks(), web).collect()
    assert sorted((r.term, r.node, r.links) for r in index) == [("more", "c", 1), ("read", "c", 1)]
    nodes = spark.createDataFrame([("h", "a"), ("h", "b"), ("h", "b"), ("g", "c")], "host string, node string")
    rows = {(r.host, r.position): r for r in best_pages_by_host(run.ranks(), nodes, 1).collect()}
    assert set(rows) == {("h", 1), ("g", 1)} and rows["h", 1].node == "b" and rows["h", 1].host_pages == 2
    assert rows["h", 1].host_rank == pytest.approx(ranks["a"] + ranks["b"])


def test_repeated_lines_each_spread_rank(spark):
    lines = spark.createDataFrame([(1, "a", ["b"]), (2, "a", ["b", "c"]), (3, "b", [])], "line_id long, node string, neighbors array<string>")
    got = {r.node: (round(r["rank"], 6), r.previous_rank, r.neighbors) for r in line_rank_step(lines, 0.85).collect()}
    assert got == {"a": (0.15, 1.0, ["b", "c"]), "b": (1.425, 1.0, []), "c": (0.575, 0.0, [])}
