"""The parts of one damped rank step over a saved state ``node, rank, neighbors``.

contributions -> inbound -> attach_inbound -> apply_damping -> deltas -> count.
Each is a plain DataFrame operator, usable on its own; the iterative run in
``rankflow.plans.iterate`` fuses the same arithmetic into one SQL statement
per step over node ids, and the tests hold both to the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.functions.ranks import damped, delta, moved, share


def rank_contributions(state: DataFrame) -> DataFrame:
    """``src, dst, contribution``: one share per listed out-link (repeats give repeats)."""
    return state.where(F.size("neighbors") > 0).select(
        F.col("node").alias("src"),
        F.explode("neighbors").alias("dst"),
        share(F.col("rank"), F.size("neighbors")).alias("contribution"),
    )


def inbound_rank(contributions: DataFrame) -> DataFrame:
    """``node, inbound``: summed shares per receiving node (map-side combined)."""
    return contributions.groupBy(F.col("dst").alias("node")).agg(F.sum("contribution").alias("inbound"))


def attach_inbound(state: DataFrame, inbound: DataFrame) -> DataFrame:
    """``node, previous_rank, inbound, neighbors``, keeping nodes on either side.

    A node without in-links gets inbound 0; a node that only receives gets
    previous rank 0 and no neighbours.
    """
    joined = state.select("node", "rank", "neighbors").join(inbound, "node", "full")
    return joined.select(
        "node",
        F.coalesce("rank", F.lit(0.0)).alias("previous_rank"),
        F.coalesce("inbound", F.lit(0.0)).alias("inbound"),
        F.array_sort(F.coalesce("neighbors", F.array().cast("array<string>"))).alias("neighbors"),
    )


def apply_damping(gathered: DataFrame, damping: float) -> DataFrame:
    """Adds ``rank = inbound * d + (1 - d)`` to attached rows."""
    d = settings.validate_damping(damping)
    return gathered.withColumn("rank", damped(F.col("inbound"), d))


def rank_step(state: DataFrame, damping: float) -> DataFrame:
    """``node, rank, previous_rank, neighbors`` after one synchronous step."""
    d = settings.validate_damping(damping)
    stepped = apply_damping(attach_inbound(state, inbound_rank(rank_contributions(state))), d)
    return stepped.select("node", "rank", "previous_rank", "neighbors")


def rank_deltas(stepped: DataFrame, tolerance: float = settings.TOLERANCE) -> DataFrame:
    """``node, delta, unconverged`` (strictly above the tolerance)."""
    return stepped.select(
        "node",
        delta(F.col("rank"), F.col("previous_rank")).alias("delta"),
        moved(F.col("rank"), F.col("previous_rank"), tolerance).alias("unconverged"),
    )


def unconverged_count(stepped: DataFrame, tolerance: float = settings.TOLERANCE) -> DataFrame:
    """One row, ``unconverged BIGINT``; 0 means settled (also on empty input)."""
    return stepped.agg(F.count_if(moved(F.col("rank"), F.col("previous_rank"), tolerance)).cast("bigint").alias("unconverged"))
