"""What a rank run moves per step: shares and ranks, never cached links or lines, and nothing through the driver."""

from rankflow import settings
from rankflow.operators.graph import LinkGraph
from rankflow.plans import iterate as it
from rankflow.sources.text_graph import parse_adjacency

# A small graph made up for the tests.
TEXT = ["A B C", "B C", "C A", "D"]


def lines(spark):
    return spark.createDataFrame(list(enumerate(TEXT)), "line_id BIGINT, line STRING")


def test_a_step_is_not_gathered_at_the_driver(spark):
    prepared = it.prepare(LinkGraph.from_adjacency(parse_adjacency(lines(spark))), settings.new_run_dir(spark, "t-loop"))
    try:
        start = spark.read.schema(it.INITIAL_SCHEMA).parquet(prepared.initial_path)
        plan = it.step_frame(start, prepared, 0.85)._jdf.queryExecution().executedPlan().toString()
    finally:
        prepared.release()
    # The joins stand above the cached links; below them is how the links were made.
    joins = plan.split("InMemoryTableScan")[0]
    assert "Broadcast" not in joins and joins.count("SortMergeJoin") == 2


def test_state_lines_stay_in_place_and_in_order(spark):
    from rankflow.plans.jobs import TextGraph

    graph = TextGraph.load(lines(spark))
    try:
        ranks = spark.read.schema(it.INITIAL_SCHEMA).parquet(graph.prepared.initial_path).select("id", "rank").hint("shuffle_hash")
        state = graph.lines_by_id.join(ranks, "id").sortWithinPartitions("node")
        plan = state._jdf.queryExecution().executedPlan().toString()
        texts = {r.node: r.links_text for r in state.collect()}
    finally:
        graph.release()
    # Above the cached lines there is neither a sort nor an exchange.
    above = plan.split("InMemoryTableScan")[0]
    assert "Exchange" not in above and "Sort [" not in above
    assert texts == {"A": "B C ", "B": "C ", "C": "A ", "D": ""}
