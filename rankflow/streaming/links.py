"""Crawled link records arriving as a stream.

Records come in ``ingested_at`` order and may be re-delivered (copies share
``link_id``), arrive days after their fetch, or be replayed after a restart.
Each job is a Structured Streaming query with a checkpoint folder, so a
stopped job resumes from its saved offsets and state without loss or
repeats:

* ``land_links``: deduplicate by ``link_id`` (state keyed by link id, no
  watermark, because a copy may arrive any time later) and append each new
  record once to a parquet link table.  The file sink is exactly-once.
* ``track_out_degrees``: count each source's distinct, resolved links with a
  stateful aggregation in update mode; every micro-batch upserts the changed
  sources into a degree change log, idempotently by batch id, and appends a
  snapshot of the running graph properties.  Every few batches the log is
  merged into a table of all sources, so a batch never reads the whole log.

Deduplication state grows with the number of distinct link ids; on a
cluster use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so it lives on local disk
of the executors and in the checkpoint, not in JVM memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankflow import settings

LINK_COLUMNS = ["link_id", "src", "dst", "anchor", "fetched_at", "ingested_at"]


def link_stream(spark: SparkSession, landing_path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the parquet files that land in ``landing_path``, oldest first.

    Files count however old their modification time is: by default Spark
    passes over files a week older than the newest one without an error.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(landing_path)
    )


def land_links(records: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Append every record once, by ``link_id``, to the parquet table at ``table_path``.

    Runs until the records available now are processed (``availableNow``);
    call again with the same paths to pick up later arrivals.
    """
    return (
        records.select(*LINK_COLUMNS)
        .dropDuplicates(["link_id"])
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def degree_changes(records: DataFrame) -> DataFrame:
    """Streaming ``src, out_degree``: running count of distinct resolved links per source."""
    links = records.select("link_id", "src", "dst").dropDuplicates(["link_id"]).where(F.col("dst").isNotNull())
    return links.groupBy("src").agg(F.count(F.lit(1)).cast("bigint").alias("out_degree"))


def degrees_after(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    """``src, out_degree, batch_id`` after a micro-batch: the merged table before it and the changes since.

    Batches are numbered from 0 without gaps, so the paths follow from the number.
    """
    merged = batch_id - batch_id % settings.COMPACT_EVERY
    parts = [f"{table_path}/changes/batch={n:012d}" for n in range(merged, batch_id + 1)]
    if merged:
        parts.append(f"{table_path}/merged/before={merged:012d}")
    log = spark.read.schema("src STRING, out_degree BIGINT, batch_id BIGINT").parquet(*parts)
    return log.groupBy("src").agg(F.max_by("out_degree", "batch_id").alias("out_degree"), F.max("batch_id").alias("batch_id"))


def current_degrees(spark: SparkSession, table_path: str) -> DataFrame:
    """``src, out_degree``: the count of each source after the latest finished micro-batch."""
    latest = spark.read.parquet(f"{table_path}/properties").agg(F.max("batch_id")).first()[0]
    return degrees_after(spark, table_path, latest).select("src", "out_degree")


def source_properties(degrees: DataFrame) -> DataFrame:
    """Running graph size and out-degree range over sources with at least one link."""
    agg = degrees.agg(
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"),
        F.count(F.lit(1)).cast("bigint").alias("num_sources"),
        F.min("out_degree").cast("bigint").alias("min_out_degree"),
        F.max("out_degree").cast("bigint").alias("max_out_degree"),
    )
    return agg.select(
        "*",
        F.when(F.col("num_sources") > 0, F.col("num_edges") / F.col("num_sources")).otherwise(F.lit(0.0)).cast("double").alias("avg_out_degree_exact"),
    )


def track_out_degrees(records: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep ``table_path/changes`` (degree log), ``merged`` and ``properties`` (snapshots) current.

    Writes are keyed by micro-batch id and overwrite that batch's folder, so
    a batch replayed after a restart leaves the same result.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("src", "out_degree", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode("overwrite").parquet(
            f"{table_path}/changes/batch={batch_id:012d}"
        )
        degrees = degrees_after(spark, table_path, batch_id)
        if (batch_id + 1) % settings.COMPACT_EVERY == 0:
            merged = f"{table_path}/merged/before={batch_id + 1:012d}"
            degrees.write.mode("overwrite").parquet(merged)
            degrees = spark.read.parquet(merged)
        snapshot = source_properties(degrees)
        snapshot.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*").write.mode("overwrite").parquet(
            f"{table_path}/properties/batch={batch_id:012d}"
        )

    return (
        degree_changes(records)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def latest_properties(spark: SparkSession, table_path: str) -> DataFrame:
    """The properties snapshot of the latest micro-batch."""
    snaps = spark.read.parquet(f"{table_path}/properties")
    return snaps.orderBy(F.desc("batch_id")).limit(1).select(
        "num_edges", "num_sources", "min_out_degree", "max_out_degree", "avg_out_degree_exact"
    )
