"""The iterative damped rank run.

Plan, per run:

1. Prepare once.  Parallel links fold into ``(src, dst, mult)`` (a map-side
   combined aggregate, kept for the rest of the preparation so the source
   plan runs once); one more aggregate builds the node table with each
   node's starting rank, out-degree and fan-out, and gives every node a
   64-bit id.  The loop only ever moves ids: a URL can be hundreds of bytes,
   an id is eight.  Links are then salted: a node with more than
   ``salt_rows`` distinct out-links is spread over several ``salt`` buckets
   by a hash of the target, so a hot source's links are split over many
   tasks.  The salted id links are hash-partitioned and sorted by
   ``(src, salt)`` and cached; they are never shuffled or sorted again,
   whether the planner joins them by sort-merge or by broadcast.

2. Step t.  Each node's share ``rank / out_degree`` is replicated to its salt
   buckets (only hot nodes have more than one) and joined to the cached links;
   only the share rows move.  Contributions are summed per target with a
   map-side combine, so a target linked from everywhere costs one row per
   task; the fewer partitions the links have, the more that combine saves.
   The sums are joined to the previous state, which has every node.  Both are
   merge joins: a state never passes through the driver.  The new state is written as a parquet table in the run folder:
   that cuts the lineage, survives lost executors, and lets a stopped run
   resume from its last complete step.  An ``Observation`` on the write
   yields the number of moved nodes, the rank sum and the rank held by
   dangling nodes, so one action per step does everything.

3. Names come back once: a state is joined to the node table on the id
   only when it is read.

The loop stops at the first step where no node moved by more than the
tolerance, or at the step cap.  Ranks are not normalised and rank held by
dangling nodes is lost, as the recurrence prescribes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Callable, Optional

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankflow import settings

from rankflow.operators.graph import LinkGraph

STATE_COLUMNS = ["id", "rank", "out_degree", "nsalt", "declared"]
STATE_SCHEMA = "id BIGINT, rank DOUBLE, out_degree BIGINT, nsalt INT, declared BOOLEAN"
INITIAL_SCHEMA = "id BIGINT, node STRING, rank DOUBLE, out_degree BIGINT, nsalt INT, declared BOOLEAN"


@dataclass(frozen=True)
class StepStats:
    step: int
    unconverged: int
    rank_sum: float
    dangling_rank: float


@dataclass
class RankRun:
    """Outcome of a rank run; the states live as parquet tables in ``run_dir``."""

    spark: SparkSession
    run_dir: str
    damping: float
    first_step: int
    last_step: int
    converged: bool
    initial_path: str
    trace: list[StepStats] = field(default_factory=list)
    start_path: Optional[str] = None  # the saved state a restarted run began with

    def names(self) -> DataFrame:
        return self.spark.read.schema(INITIAL_SCHEMA).parquet(self.initial_path).select("id", "node")

    def state_at(self, step: int) -> DataFrame:
        """``node, rank, out_degree, declared`` after ``step``; ``first_step - 1`` gives the start."""
        if step < self.first_step and self.start_path is None:
            return self.spark.read.schema(INITIAL_SCHEMA).parquet(self.initial_path).select("node", "rank", "out_degree", "declared")
        path = state_path(self.run_dir, step) if step >= self.first_step else self.start_path
        ranks = self.spark.read.schema(STATE_SCHEMA).parquet(path)
        return ranks.join(self.names(), "id").select("node", "rank", "out_degree", "declared")

    def state(self) -> DataFrame:
        return self.state_at(self.last_step)

    def ranks(self) -> DataFrame:
        """``node, rank, last_step, converged`` for every declared or target-only node."""
        return self.state().select(
            "node",
            "rank",
            F.lit(self.last_step).cast("int").alias("last_step"),
            F.lit(self.converged).alias("converged"),
        )

    def ranks_by_id(self) -> DataFrame:
        """``id, rank`` after the last step, for joins that need no names."""
        return self.spark.read.schema(STATE_SCHEMA).parquet(state_path(self.run_dir, self.last_step)).select("id", "rank")

    def trace_frame(self) -> DataFrame:
        """``step, unconverged, rank_sum, dangling_rank``: one row per step run."""
        rows = [(s.step, s.unconverged, s.rank_sum, s.dangling_rank) for s in self.trace]
        schema = "step INT, unconverged BIGINT, rank_sum DOUBLE, dangling_rank DOUBLE"
        return self.spark.createDataFrame(rows, schema)


def state_path(run_dir: str, step: int) -> str:
    return f"{run_dir}/state-{step:05d}"


def node_table(graph: LinkGraph, folded: DataFrame, salt_rows: int) -> DataFrame:
    """``node, rank, out_degree, nsalt, declared`` for every declared, source or target node."""
    null_rank = F.lit(None).cast("double")
    rows = (
        folded.select(F.col("src").alias("node"), null_rank.alias("rank"), F.col("mult").alias("out_degree"), F.lit(1).cast("bigint").alias("fanout"), F.lit(True).alias("is_src"))
        .unionByName(folded.select(F.col("dst").alias("node"), null_rank.alias("rank"), F.lit(0).cast("bigint").alias("out_degree"), F.lit(0).cast("bigint").alias("fanout"), F.lit(False).alias("is_src")))
        .unionByName(graph.declared.select("node", F.col("rank").cast("double").alias("rank"), F.lit(0).cast("bigint").alias("out_degree"), F.lit(0).cast("bigint").alias("fanout"), F.lit(False).alias("is_src")))
    )
    agg = rows.groupBy("node").agg(
        F.max("rank").alias("declared_rank"),
        F.sum("out_degree").alias("out_degree"),
        F.sum("fanout").alias("fanout"),
        F.max("is_src").alias("is_src"),
    )
    nsalt = F.greatest(F.lit(1), F.ceil(F.col("fanout") / F.lit(salt_rows))).cast("int")
    return agg.select(
        "node",
        F.coalesce("declared_rank", F.when(F.col("is_src"), F.lit(1.0)), F.lit(0.0)).alias("rank"),
        F.col("out_degree").cast("bigint").alias("out_degree"),
        nsalt.alias("nsalt"),
        (F.col("declared_rank").isNotNull() | F.col("is_src")).alias("declared"),
    )


def link_partitions(spark: SparkSession, links: int) -> int:
    """Partitions of the cached links: one per core, or more where the links need them.

    Each partition sends one sum per target that it links to, so more of them
    than needed only add rows to shuffle.
    """
    return max(settings.cores(spark), -(-links // settings.LINKS_PER_PARTITION))


def salted_links(folded: DataFrame, nodes: DataFrame, partitions: int) -> DataFrame:
    """``src, salt, dst, mult`` over node ids, hash-partitioned and sorted by ``(src, salt)``.

    The salt of a link is a hash of its target modulo the source's bucket
    count.  The one-time joins that swap names for ids are plain joins the
    planner may broadcast by size; as shuffle joins, adaptive execution
    splits the partition of a hot source or target.
    """
    sources = nodes.where(F.col("out_degree") > 0).select(F.col("node").alias("src"), F.col("id").alias("src_id"), "nsalt")
    targets = nodes.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"))
    linked = folded.join(sources, "src").join(targets, "dst")
    return _in_place(linked.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "mult", "nsalt"), partitions)


def numbered_links(folded: DataFrame, nodes: DataFrame, partitions: int) -> DataFrame:
    """As ``salted_links``, of links that hold node ids already: only hot sources, which are few, are looked up."""
    hot = nodes.where(F.col("nsalt") > 1).select(F.col("id").alias("src"), "nsalt")
    return _in_place(folded.join(hot, "src", "left").withColumn("nsalt", F.coalesce("nsalt", F.lit(1))), partitions)


def _in_place(links: DataFrame, partitions: int) -> DataFrame:
    salt = F.pmod(F.xxhash64("dst"), F.col("nsalt").cast("bigint")).cast("int").alias("salt")
    return links.select("src", salt, "dst", "mult").repartition(partitions, "src", "salt").sortWithinPartitions("src", "salt")


# One synchronous step over node ids.  {prev} is the previous state, {links}
# the cached salted links; the step is one SQL statement so that building it
# costs one call instead of hundreds of column-by-column ones.
STEP_SQL = """
WITH shares AS (
  SELECT id AS src, explode(sequence(0, nsalt - 1)) AS salt, rank / out_degree AS share
  FROM {prev} WHERE out_degree > 0),
received AS (
  SELECT /*+ MERGE(s) */ l.dst AS dst, sum(s.share * l.mult) AS inbound
  FROM {links} l JOIN shares s ON l.src = s.src AND l.salt = s.salt
  GROUP BY l.dst)
SELECT /*+ MERGE(r) */ p.id,
       coalesce(r.inbound, CAST(0 AS DOUBLE)) * CAST({d} AS DOUBLE) + CAST({base} AS DOUBLE) AS rank,
       p.rank AS prev_rank, p.out_degree, p.nsalt, p.declared
FROM {prev} p LEFT JOIN received r ON p.id = r.dst
"""


def step_frame(prev: DataFrame, prepared: PreparedGraph, damping: float) -> DataFrame:
    """One synchronous step over ids: ``id, rank, prev_rank, out_degree, nsalt, declared``.

    Shares ``rank / out_degree`` are replicated to each node's salt buckets and
    joined to the cached links; contributions are summed per target with a
    map-side combine and joined to the previous state.
    """
    spark = prev.sparkSession
    prev_view = f"rankflow_prev_{uuid.uuid4().hex[:12]}"
    prev.createOrReplaceTempView(prev_view)
    try:
        return spark.sql(step_sql(prev_view, prepared.links_view, damping))
    finally:
        spark.catalog.dropTempView(prev_view)


def step_sql(prev_view: str, links_view: str, damping: float) -> str:
    d = float(damping)
    return STEP_SQL.format(prev=prev_view, links=links_view, d=repr(d), base=repr(1.0 - d))


@dataclass
class PreparedGraph:
    """A graph ready for rank steps: starting state on disk, links cached.

    All runs over the graph read its links through one temporary view.
    Dropping a view also drops the cache under it, so the view lives as long
    as the graph.
    """

    spark: SparkSession
    initial_path: str
    links: DataFrame
    held: list[DataFrame] = field(default_factory=list)
    links_view: str = field(default_factory=lambda: f"rankflow_links_{uuid.uuid4().hex[:12]}")

    def __post_init__(self) -> None:
        self.links.createOrReplaceTempView(self.links_view)

    def release(self) -> None:
        self.spark.catalog.dropTempView(self.links_view)
        # Dependent caches first: dropping a cache that another one was built
        # from would make Spark rebuild the dependent one.
        self.links.unpersist()
        for df in self.held:
            df.unpersist()


def prepare(
    graph: LinkGraph,
    run_dir: str,
    *,
    salt_rows: int = settings.SALT_ROWS,
    numbered: bool = False,
) -> PreparedGraph:
    """Fold parallel links, write the starting node table, cache the salted links.

    ``numbered`` says that the graph's nodes are BIGINT ids rather than names;
    they are kept, and nothing is joined to names.
    """
    spark = graph.links.sparkSession
    folded = graph.links.groupBy("src", "dst").agg(F.sum("mult").alias("mult")).persist(StorageLevel.MEMORY_AND_DISK)
    initial_path = f"{run_dir}/initial"
    try:
        table = node_table(graph, folded, salt_rows)
        table = table.withColumnRenamed("node", "id") if numbered else table.select(F.monotonically_increasing_id().alias("id"), "*")
        table.write.parquet(initial_path)
        nodes = spark.read.schema(INITIAL_SCHEMA).parquet(initial_path)
        place = numbered_links if numbered else salted_links
        links = place(folded, nodes, link_partitions(spark, folded.count())).persist(StorageLevel.MEMORY_AND_DISK)
        links.count()
    except BaseException:
        folded.unpersist()
        raise
    return PreparedGraph(spark, initial_path, links, [folded])


def iterate(
    prepared: PreparedGraph,
    damping: float,
    *,
    tolerance: float = settings.TOLERANCE,
    max_steps: int = settings.MAX_STEPS,
    first_step: int = 1,
    run_dir: Optional[str] = None,
    on_step: Optional[Callable[[int, DataFrame, DataFrame], None]] = None,
    start_path: Optional[str] = None,
) -> RankRun:
    """Run steps ``first_step, first_step + 1, ...`` from the prepared starting state.

    ``start_path`` names a saved step state to start from instead.

    ``on_step(t, state, ranks_by_id)`` gets the named state and the raw
    ``id, rank`` table of each step, for snapshots in other layouts.
    """
    damping = settings.validate_damping(damping)
    if first_step < 1:
        raise ValueError("first_step starts at 1")
    spark = prepared.spark
    run_dir = run_dir or settings.new_run_dir(spark, "rank")
    run = RankRun(spark, run_dir, damping, first_step, first_step - 1, False, prepared.initial_path, start_path=start_path)
    prev_view = f"rankflow_prev_{uuid.uuid4().hex[:12]}"
    sql = step_sql(prev_view, prepared.links_view, damping)
    try:
        return _steps(spark, prepared, run, sql, prev_view, tolerance, max_steps, first_step, on_step)
    finally:
        spark.catalog.dropTempView(prev_view)


def _steps(spark, prepared, run, sql, prev_view, tolerance, max_steps, first_step, on_step) -> RankRun:
    run_dir = run.run_dir
    previous_path = run.start_path or prepared.initial_path
    moved_sql = f"count_if(abs(rank - prev_rank) > CAST({float(tolerance)!r} AS DOUBLE))"
    for t in range(first_step, max_steps + 1):
        schema = INITIAL_SCHEMA if previous_path == prepared.initial_path else STATE_SCHEMA
        spark.read.schema(schema).parquet(previous_path).createOrReplaceTempView(prev_view)
        new = spark.sql(sql)
        obs = Observation(f"rank_step_{t}")
        observed = new.observe(
            obs,
            F.expr(moved_sql).alias("unconverged"),
            F.expr("sum(rank)").alias("rank_sum"),
            F.expr("sum(CASE WHEN out_degree = 0 THEN rank END)").alias("dangling_rank"),
        )
        previous_path = state_path(run_dir, t)
        observed.select(*STATE_COLUMNS).write.parquet(previous_path)
        m = obs.get
        stats = StepStats(t, int(m["unconverged"] or 0), float(m["rank_sum"] or 0.0), float(m["dangling_rank"] or 0.0))
        run.trace.append(stats)
        run.last_step = t
        run.converged = stats.unconverged == 0
        if on_step is not None:
            on_step(t, run.state_at(t), spark.read.schema(STATE_SCHEMA).parquet(previous_path))
        if run.converged:
            break
    return run


def rank_until_settled(
    graph: LinkGraph,
    damping: float,
    *,
    tolerance: float = settings.TOLERANCE,
    max_steps: int = settings.MAX_STEPS,
    first_step: int = 1,
    run_dir: Optional[str] = None,
    on_step: Optional[Callable[[int, DataFrame, DataFrame], None]] = None,
    salt_rows: int = settings.SALT_ROWS,
) -> RankRun:
    """Rank every node of ``graph`` until settled or ``max_steps``.

    ``first_step`` numbers the first step run (a resumed run continues the
    numbering of its saved state).  ``on_step(t, state, ranks_by_id)`` is
    called after each step, for snapshots in other layouts.  The run
    folder holds the starting state and every step's state as parquet.
    """
    settings.validate_damping(damping)
    spark = graph.links.sparkSession
    run_dir = run_dir or settings.new_run_dir(spark, "rank")
    prepared = prepare(graph, run_dir, salt_rows=salt_rows)
    try:
        return iterate(prepared, damping, tolerance=tolerance, max_steps=max_steps, first_step=first_step, run_dir=run_dir, on_step=on_step)
    finally:
        prepared.release()
