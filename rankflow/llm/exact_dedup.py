"""Groups of documents with equal text, found with DataFrame operations alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.components import saved
from rankflow.settings import new_run_dir

#: White-space runs that are not already a single space.
UNEVEN_SPACE = r"[\t-\r][\x20\t-\r]*|\x20[\x20\t-\r]+"
#: Ways in which the tasks' winners of one text are split before the last merge.
SALTS = 16


def even_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fingerprint: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical with white-space runs as single
    spaces; null counts as empty.  The smallest id of a group stays.  Where
    rows repeat an id, each row of the group with that id is kept.  A null id
    stays only where its group has no other.  Other columns are ignored; an
    empty table gives an empty result.

    Each task first folds its own copies to one row, salted groups merge the
    tasks' rows, and the salts' winners merge last.  Every one of these steps
    groups by the whole text beside its fingerprint, so that equal
    fingerprints never join different texts.
    """
    folder = new_run_dir(docs.sparkSession, "exact-duplicates")
    text = even_text(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("fp", fingerprint(F.col("text")))
    salted = (
        texts.withColumn("salt", F.spark_partition_id() % SALTS)
        .groupBy("fp", "text", "salt")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    merged = salted.groupBy("fp", "text").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = saved(merged.select("fp", "keep_id", "group_size"), f"{folder}/groups")
    ambiguous = saved(groups.groupBy("fp").count().where("count > 1").select("fp"), f"{folder}/ambiguous")
    rows = texts.select("id", "fp", F.sha2("text", 256).alias("text_sha256"))
    if ambiguous.isEmpty():
        out = rows.join(groups, "fp")
    else:
        mixed = texts.join(ambiguous, "fp", "left_semi")
        by_text = mixed.groupBy("fp", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        out = rows.join(groups.join(ambiguous, "fp", "left_anti"), "fp").unionByName(
            mixed.join(by_text, ["fp", "text"]).select("fp", "id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        )
    return out.select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
