"""Mix documents from several sources so that each source brings a wanted number of words.

A source that should bring more than it has is repeated, up to three times.
What is left of its target after whole repeats is a budget, which a part of
its documents fills: those whose hash lies below a threshold.  The threshold
comes from sums of words by source and hash bucket; only the bucket in which
the budget ends is cut into finer buckets, until it holds few documents.  No
document is sorted, and a larger budget keeps what a smaller one took.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.components import saved
from rankflow.settings import new_run_dir

#: Times that a document may be taken.
MOST_REPEATS = 3
#: Hash bits that each level of buckets adds.
LEVEL_BITS = 10
#: Different hashes that the bucket where a budget ends may hold when it is filled document by document.
FINE_ROWS = 4096
#: Bits of the hash.
HASH_BITS = 60


def word_count(text: Column) -> Column:
    """Words set apart by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_words(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: each source's share of all words.

    ``sources`` has a row per source: ``source_size`` and ``weight`` above 0.
    Shares follow the weights, but none exceeds ``most_repeats`` times its
    source's size; what lies above goes to the other sources by weight.
    """
    # In order of the level at which sources reach their limit, the rest shares what those before leave.
    order = Window.orderBy("full_at", "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    limited = sources.withColumn("limit", F.col("source_size") * F.lit(float(most_repeats))).withColumn("full_at", F.col("limit") / F.col("weight"))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = limited.withColumn("level", left / weights)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(every)["level"]
    return levels.withColumn("target", F.least("limit", F.coalesce(level, F.lit(0.0)) * F.col("weight"))).drop("limit", "full_at", "level")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: id, ``size``, ``source_size``, ``target``, ``taken``.

    Sources take the ``weights`` in turn, in code point order, a null source
    last.  ``size`` counts words (null and empty texts have none and are taken
    with 0), ``target`` is the source's share in words, and ``taken`` is what
    the mix takes of the document, repeats counted: a multiple of its size.
    A source's sum falls short of its target by less than its smallest
    document left out near the threshold.  The same rows always give the same
    mix.  Rows that repeat an id and a text are taken alike.  Other columns are
    ignored; an empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "source-mix")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 64 - HASH_BITS)
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), place.alias("hash")), f"{folder}/sizes")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    shares = share_words(sources.withColumn("weight", weight), most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # The budget is what the documents from hash ``low`` on, 2**bits hashes wide, may still take.
    budget = F.col("target") - whole * F.col("source_size")
    plan = saved(shares.select("source", "source_size", "target", whole.alias("whole"), budget.alias("budget"), F.lit(0).cast("long").alias("low"), F.lit(HASH_BITS).alias("bits")), f"{folder}/plan-{HASH_BITS}")

    for bits in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        crowded = saved(_inside(rows, plan).groupBy("source").agg(F.count("*").alias("n")).where(f"n > {FINE_ROWS}").select(F.col("source").alias("many")), f"{folder}/crowded-{bits}")
        if crowded.isEmpty():
            break
        inside = _inside(rows, plan).join(crowded, F.col("source").eqNullSafe(F.col("many")), "left_semi")
        buckets = inside.groupBy("source", "budget", F.expr(f"shiftright(hash, {bits})").alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        end = F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("left")))
        ends = buckets.withColumn("upto", upto).where("upto > budget").groupBy("source").agg(end.alias("end")).withColumnRenamed("source", "of")
        finer = plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        low, left = F.expr(f"shiftleft(end.bucket, {bits})"), F.col("end.left")
        plan = saved(finer.select("source", "source_size", "target", "whole", F.coalesce(left, "budget").alias("budget"), F.coalesce(low, "low").alias("low"), F.when(left.isNull(), F.col("bits")).otherwise(bits).alias("bits")), f"{folder}/plan-{bits}")

    at_end = _inside(rows, plan).groupBy("source", "hash").agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
    filled = saved(at_end.groupBy("source").applyInPandas(_fill, at_end.select("source", "hash").schema), f"{folder}/filled")

    chosen = rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    extra = filled.select(F.col("source").alias("by"), F.col("hash").alias("picked"))
    chosen = chosen.join(extra, F.col("source").eqNullSafe(F.col("by")) & (F.col("hash") == F.col("picked")), "left")
    times = F.col("whole") + ((F.col("hash") < F.col("low")) | F.col("picked").isNotNull()).cast("long")
    return chosen.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def _inside(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with words whose hash lies in the bucket where their source's budget ends."""
    ends = plan.where("budget > 0").select(F.col("source").alias("of"), "low", "budget", "bits")
    near = F.col("source").eqNullSafe(F.col("of")) & F.expr("shiftright(hash, bits) = shiftright(low, bits)")
    return rows.where("size > 0").join(ends, near).select("source", "hash", "size", "budget")


def _fill(part: pd.DataFrame) -> pd.DataFrame:
    """Take documents in hash order, each one that still fits into the budget."""
    part = part.sort_values("hash")
    left, taken = part["budget"].iat[0], []
    for words in part["words"]:
        taken.append(words <= left)
        left -= words if taken[-1] else 0
    return part.loc[taken, ["source", "hash"]]
