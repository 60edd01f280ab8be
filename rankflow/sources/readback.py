"""Reading written text folders back, keeping each line as written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.functions.text import parse_rank, tokens
from rankflow.sources.text_graph import parse_rank_state


def lines_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """``position, line`` of a folder holding one small text file (a report or top list)."""
    raw = spark.read.text(path).select(F.col("value").alias("line"), F.monotonically_increasing_id().alias("_i"))
    return raw.select(F.row_number().over(Window.orderBy("_i")).cast("int").alias("position"), "line")


def rank_state_with_lines(spark: SparkSession, path: str) -> DataFrame:
    """``node, rank, neighbors, line`` of a written rank-state folder."""
    return parse_rank_state(spark.read.text(path).withColumnRenamed("value", "line"), keep_line=True)


def top_list(spark: SparkSession, path: str) -> DataFrame:
    """``position, node, rank, line`` of a written top list, in file order."""
    t = tokens("line")
    return lines_in_file_order(spark, path).select(
        "position",
        F.get(t, 0).alias("node"),
        parse_rank(F.get(t, 1), F.col("line")).alias("rank"),
        "line",
    )
