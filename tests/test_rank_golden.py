"""Small graphs with exactly known ranks, and the rules they pin down."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rankflow.operators.graph import LinkGraph
from rankflow.plans.iterate import rank_until_settled
from rankflow.sources.text_graph import parse_adjacency


def lines_df(spark, text_lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(text_lines)], "line_id BIGINT, line STRING")


def run_text(spark, text_lines, d, **kw):
    adj = parse_adjacency(lines_df(spark, text_lines))
    return rank_until_settled(LinkGraph.from_adjacency(adj), d, **kw)


def ranks_of(run):
    return {r.node: r.rank for r in run.state().collect()}


GOLDEN = [
    ("cycle", ["A B", "B C", "C A"], 0.85, 1, {"A": 1, "B": 1, "C": 1}),
    ("classic", ["A B C", "B C", "C A", "D C"], 0.85, 16, {"A": 1.489965253, "B": 0.783605038, "C": 1.576429709, "D": 0.15}),
    ("classic_half", ["A B C", "B C", "C A", "D C"], 0.5, 8, {"A": 1.230712891, "B": 0.807861328, "C": 1.461425781, "D": 0.5}),
    ("dangling", ["A B C", "B C", "C"], 0.85, 4, {"A": 0.15, "B": 0.21375, "C": 0.3954375}),
    ("target_only", ["A B C", "B C"], 0.85, 4, {"A": 0.15, "B": 0.21375, "C": 0.3954375}),
    ("dangling_zero", ["A B C", "B C", "C"], 0.0, 1, {"A": 1, "B": 1, "C": 1}),
    ("target_only_zero", ["A B C", "B C"], 0.0, 2, {"A": 1, "B": 1, "C": 1}),
    ("multi", ["A A B B", "B A"], 0.85, 11, {"A": 1.181200949, "B": 0.818799051}),
    ("repeated_source", ["A B", "A C", "B A", "C A"], 0.85, 43, {"A": 1.459883357, "B": 0.770058321, "C": 0.770058321}),
    ("oscillating", ["A B", "B A", "C A"], 1.0, 59, {"A": 2, "B": 1, "C": 0}),
    ("odd_ids", ["a#7 b$", "b$ 01", "01 1", "1 é", "é a#7"], 0.85, 1, {"01": 1, "1": 1, "a#7": 1, "b$": 1, "é": 1}),
]


@pytest.mark.parametrize("name,text,d,steps,expected", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_graph(spark, name, text, d, steps, expected):
    run = run_text(spark, text, d)
    assert run.last_step == steps
    got = ranks_of(run)
    assert set(got) == set(expected)
    for node, want in expected.items():
        assert math.isclose(got[node], want, abs_tol=1e-8), (node, got[node], want)
    assert run.converged == (name != "oscillating")


def test_classic_first_step(spark):
    run = run_text(spark, ["A B C", "B C", "C A", "D C"], 0.85, max_steps=1)
    got = ranks_of(run)
    for node, want in {"A": 1, "B": 0.575, "C": 2.275, "D": 0.15}.items():
        assert math.isclose(got[node], want, abs_tol=1e-12)
    assert run.trace[0].unconverged == 3
    assert not run.converged


def test_salted_hot_sources_give_the_same_ranks(spark):
    """Splitting every source over several salt buckets changes nothing but the plan."""
    text = ["A B C D E", "B C", "C A", "D C E A", "E A B"]
    plain = ranks_of(run_text(spark, text, 0.85))
    salted = ranks_of(run_text(spark, text, 0.85, salt_rows=1))
    assert plain.keys() == salted.keys()
    assert all(math.isclose(plain[k], salted[k], abs_tol=1e-12) for k in plain)


def test_dirty_text_parses_like_dangling(spark):
    raw = "\tA  B\tC \r\n\n  \nB\fC\nC\n"
    split_lines = raw.split("\n")
    adj = parse_adjacency(lines_df(spark, split_lines))
    rows = sorted((r.node, r.neighbors) for r in adj.collect())
    assert rows == [("A", ["B", "C"]), ("B", ["C"]), ("C", [])]


def test_vertical_tab_and_nbsp_stay_in_ids(spark):
    adj = parse_adjacency(lines_df(spark, ["a\x0bb c d e"]))
    row = adj.collect()[0]
    assert row.node == "a\x0bb" and row.neighbors == ["c d", "e"]


@pytest.mark.parametrize("bad", [-0.1, 1.5, float("nan"), None, "x"])
def test_bad_damping_is_rejected_before_any_job(spark, bad):
    adj = parse_adjacency(lines_df(spark, ["A B"]))
    with pytest.raises(ValueError):
        rank_until_settled(LinkGraph.from_adjacency(adj), bad)


def test_rank_sum_law(spark):
    """sum_t = N (1 - d) + d (sum_{t-1} - dangling_{t-1})."""
    text = ["A B C", "B C D", "C A", "E A", "F"]
    run = run_text(spark, text, 0.85)
    n = run.ranks().count()
    start_sum = 5.0  # declared nodes start at 1, target-only D at 0
    start_dangling = 1.0  # F is declared and dangling; D starts at 0
    prev_sum, prev_dangling = start_sum, start_dangling
    for s in run.trace:
        assert math.isclose(s.rank_sum, n * 0.15 + 0.85 * (prev_sum - prev_dangling), abs_tol=1e-9)
        prev_sum, prev_dangling = s.rank_sum, s.dangling_rank
