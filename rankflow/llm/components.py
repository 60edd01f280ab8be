"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.settings import new_run_dir


def saved(frame: DataFrame, folder: str) -> DataFrame:
    """Write a table to the shared folder and read it back: later steps survive lost executors."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (x long, y long) with the smallest node it can reach.

    Alternates the two star steps: every node hands its larger, then its
    smaller neighbours to the smallest one, until the links are stars.  Each
    step is a pre-aggregated minimum and a join, so no node's neighbours are
    gathered in one place.  Returns ``node``, ``component``; nodes without
    links are absent.
    """
    folder = new_run_dir(spark, "components")
    links = saved(links.where("x <> y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct(), f"{folder}/0")
    before, step = None, 0
    while True:
        step += 1
        both = links.union(links.select("y", "x"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select(F.col("x").alias("k"), F.least("k", "m").alias("m"))
        large = both.where("y > x").join(least, F.col("x") == F.col("k")).select(F.col("y").alias("x"), F.col("m").alias("y")).where("x <> y").distinct()
        small_least = large.groupBy("x").agg(F.min("y").alias("m")).withColumnRenamed("x", "k")
        small = large.join(small_least, F.col("x") == F.col("k")).select(F.explode(F.array(F.struct("x", F.col("m").alias("y")), F.struct(F.col("y").alias("x"), F.col("m").alias("y")))).alias("l")).select("l.*").where("x <> y").distinct()
        links = saved(small, f"{folder}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("x").alias("node"), F.col("y").alias("component")).union(links.select("y", "y").distinct())
