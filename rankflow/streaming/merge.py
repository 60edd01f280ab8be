"""An adjacency table kept current by merging each day's link records.

Layout under ``table_root``:

    manifest/merge=N/          one row per merge, in order: its day and the
                               folders written for it
    links/<day>-<id>/          the links first merged then
    parts/<day>-<id>/          the adjacency of these links
    link_ids/, whole/          every few merges: the ids and the adjacency of
                               all links so far, which stand for all folders
                               before them

A merge counts only once its manifest row exists, and the manifest row is
written last, after the folders it names.  A crash part-way leaves only
folders that no manifest row names, and the retry writes fresh ones.  What is
pending is decided by link ids, not by days: a record that arrives after its
day was merged is merged by the next run, and merging a day twice changes
nothing.

A merge writes its own day's links, and reads the ids merged before.  The
current table is the last whole adjacency with the parts after it, pooled by
node, so that reading stays cheap however many days were merged.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, time, timedelta, timezone
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rankflow import settings
from rankflow.functions.ranks import utc_date

ADJACENCY_SCHEMA = "node STRING, neighbors ARRAY<STRING>, out_degree BIGINT, last_ingested_at TIMESTAMP"
LINK_SCHEMA = "link_id BIGINT, src STRING, dst STRING, ingested_at TIMESTAMP"
MANIFEST_SCHEMA = "merge INT, day DATE, part STRING, links STRING, whole BOOLEAN"


def _merges(spark: SparkSession, table_root: str) -> list[Row]:
    """The merges that make up the current table, oldest first: the last whole one and those after it."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{table_root}/manifest")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":  # no day merged yet
            return []
        raise
    rows = manifest.orderBy("merge").collect()
    return rows[max((n for n, row in enumerate(rows) if row.whole), default=0) :]


def _pooled(spark: SparkSession, parts: list[str]) -> DataFrame:
    rows = spark.read.schema(ADJACENCY_SCHEMA).parquet(*parts)
    return rows.groupBy("node").agg(
        F.array_sort(F.flatten(F.collect_list("neighbors"))).alias("neighbors"),
        F.sum("out_degree").alias("out_degree"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def current_adjacency(spark: SparkSession, table_root: str) -> DataFrame:
    """The table after the latest merge (empty before the first)."""
    parts = [row.part for row in _merges(spark, table_root)]
    return _pooled(spark, parts) if parts else spark.createDataFrame([], ADJACENCY_SCHEMA)


def _merged_ids(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema("link_id BIGINT").parquet(*folders)


def _unmerged(web_links: DataFrame, merges: list[Row]) -> DataFrame:
    """The resolved links whose link_id no merge has taken up."""
    links = web_links.where(F.col("dst").isNotNull())
    if not merges:
        return links
    return links.join(_merged_ids(links.sparkSession, [row.links for row in merges]), "link_id", "left_anti")


def _merge(web_links: DataFrame, table_root: str, day: date, merges: list[Row]) -> list[Row]:
    """Merge a day on top of ``merges``; returns the merges that make up the table then."""
    spark = web_links.sparkSession
    tag = f"{day.isoformat()}-{uuid.uuid4().hex[:8]}"
    midnight = datetime.combine(day, time(), timezone.utc)
    of_day = web_links.where((F.col("ingested_at") >= F.lit(midnight)) & (F.col("ingested_at") < F.lit(midnight + timedelta(days=1))))
    links, part = f"{table_root}/links/{tag}", f"{table_root}/parts/{tag}"
    _unmerged(of_day.select("link_id", "src", "dst", "ingested_at").dropDuplicates(["link_id"]), merges).write.parquet(links)
    fresh = spark.read.schema(LINK_SCHEMA).parquet(links)
    if fresh.isEmpty():
        return merges
    fresh.groupBy(F.col("src").alias("node")).agg(
        F.array_sort(F.collect_list("dst")).alias("neighbors"),
        F.count(F.lit(1)).alias("out_degree"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).write.parquet(part)
    whole = len(merges) >= settings.COMPACT_EVERY
    if whole:
        parts, ids = [*(row.part for row in merges), part], [*(row.links for row in merges), links]
        part, links = f"{table_root}/whole/{tag}", f"{table_root}/link_ids/{tag}"
        _pooled(spark, parts).write.parquet(part)
        _merged_ids(spark, ids).write.parquet(links)
    number = merges[-1].merge + 1 if merges else 1
    row = Row(merge=number, day=day, part=part, links=links, whole=whole)
    spark.range(1, numPartitions=1).select(*(F.lit(row[name]).alias(name) for name in ("day", "part", "links", "whole"))).write.parquet(
        f"{table_root}/manifest/merge={number:09d}"
    )
    return [row] if whole else [*merges, row]


def merge_day(web_links: DataFrame, table_root: str, day: date) -> None:
    """Merge the link records ingested on UTC ``day`` into the table."""
    _merge(web_links, table_root, day, _merges(web_links.sparkSession, table_root))


def merge_daily_batches(web_links: DataFrame, table_root: str, max_days: Optional[int] = None) -> DataFrame:
    """Merge every UTC day of ``web_links`` that has unmerged links, oldest first; returns the current table.

    ``max_days`` stops after that many merges (the next call resumes).  The
    list of days and the manifest are small control lists, brought to the
    driver to order the merges.
    """
    spark = web_links.sparkSession
    merges = _merges(spark, table_root)
    pending = [r[0] for r in _unmerged(web_links, merges).select(utc_date(F.col("ingested_at")).alias("d")).distinct().orderBy("d").collect()]
    for day in pending[:max_days]:
        merges = _merge(web_links, table_root, day, merges)
    return current_adjacency(spark, table_root)
