"""Rank runs that can be stopped at any time and finished from their folder alone.

The folder of such a run holds, beside every step's state, the prepared links
and the run's settings.  A state counts only once Spark has marked it
complete, so a step that was cut off while it was written is done again.  A
restart writes its own states to a new folder inside the run's and leaves the
earlier ones as they are; when it is stopped too, the next one goes on from its
last state.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.operators.graph import LinkGraph
from rankflow.operators.topk import top_k
from rankflow.plans.iterate import INITIAL_SCHEMA, STATE_SCHEMA, PreparedGraph, RankRun, iterate, link_partitions, prepare, state_path


def start_run(graph: LinkGraph, damping: float, run_dir: str, *, stop_after: int | None = None) -> RankRun:
    """Begin a restartable run in ``run_dir``; ``stop_after`` ends it early after that step."""
    damping = settings.validate_damping(damping)
    prepared = prepare(graph, run_dir)
    try:
        prepared.links.write.parquet(f"{run_dir}/links")
        row = [(damping, settings.TOLERANCE, settings.MAX_STEPS)]
        prepared.spark.createDataFrame(row, "damping DOUBLE, tolerance DOUBLE, max_steps INT").write.parquet(f"{run_dir}/settings")
        run = iterate(prepared, damping, run_dir=run_dir, max_steps=stop_after or settings.MAX_STEPS)
        return _finish(run) if run.converged or stop_after is None else run
    finally:
        prepared.release()


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a written table has Spark's success mark."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def complete_states(spark: SparkSession, run_dir: str) -> list[str]:
    """Paths of the states after step 1, 2... of a run and its restarts, up to the last one without a gap."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{run_dir}/restart-*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders, states = [run_dir, *(f.getPath().toString() for f in found)], []
    while True:
        here = [p for p in (state_path(f, len(states) + 1) for f in folders) if _complete(spark, p)]
        if not here:
            return states
        states.append(here[0])


def _finish(run: RankRun) -> RankRun:
    top_k(run.state(), settings.TOP_K).write.parquet(f"{run.run_dir}/top10")
    return run


def _moved(spark: SparkSession, before: DataFrame, after: DataFrame, tolerance: float) -> bool:
    pairs = before.select("id", F.col("rank").alias("old")).join(after.select("id", F.col("rank").alias("new")), "id", "full")
    return not pairs.where(F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))) > tolerance).isEmpty()


def restart_run(spark: SparkSession, run_dir: str, *, stop_after: int | None = None) -> tuple[RankRun, int]:
    """Finish the run in ``run_dir``; returns it with the step it was taken up after.

    A run whose last complete state had settled, or had reached the last
    step, gets no further step.  The top ten are written after the last one.
    ``stop_after`` ends the run early after that step.
    """
    saved = spark.read.parquet(f"{run_dir}/settings").first()
    states = complete_states(spark, run_dir)
    last, start = len(states), states[-1] if states else None
    initial = f"{run_dir}/initial"
    folder = f"{run_dir}/restart-{last:05d}-{uuid.uuid4().hex[:8]}"
    state = lambda t: spark.read.schema(STATE_SCHEMA).parquet(states[t - 1]) if t else spark.read.schema(INITIAL_SCHEMA).parquet(initial)
    settled = last > 0 and not _moved(spark, state(last - 1), state(last), saved.tolerance)
    if settled or last >= saved.max_steps:
        run = RankRun(spark, folder, saved.damping, last + 1, last, settled, initial, start_path=start)
        return _finish(run), last
    links = spark.read.parquet(f"{run_dir}/links")
    links = links.repartition(link_partitions(spark, links.count()), "src", "salt").sortWithinPartitions("src", "salt")
    prepared = PreparedGraph(spark, initial, links.persist(StorageLevel.MEMORY_AND_DISK))
    try:
        run = iterate(prepared, saved.damping, tolerance=saved.tolerance, max_steps=stop_after or saved.max_steps, first_step=last + 1, run_dir=folder, start_path=start)
        return _finish(run) if run.converged or stop_after is None else run, last
    finally:
        prepared.release()
