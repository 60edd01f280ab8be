"""Places of rows in an order, found without bringing a group's rows together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.components import saved


def number_rows(rows: DataFrame, order: list[str], folder: str, within: str | None = None) -> DataFrame:
    """Add ``place`` (0, 1, 2... in ``order``, nulls first) and ``places`` (how many there are).

    With ``within``, a column that never is null, rows are numbered inside
    each of its groups.  Rows are dealt out by ranges of the order, so that a
    group of any size spreads over tasks; only row counts by range and group
    come together.  Rows that ``order`` cannot tell apart come in any order.
    """
    keys = [within, *order] if within else order
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    lines = saved(ranges.withColumns({"range": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), f"{folder}/ranges")
    groups = [within] if within else []
    counts = lines.groupBy("range", *groups).agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(*groups)
    before = F.sum("rows").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.withColumns({"before": F.coalesce(before, F.lit(0)), "places": F.sum("rows").over(whole)}).drop("rows")
    starts = saved(starts, f"{folder}/starts")
    return lines.join(starts, ["range", *groups]).withColumn("place", F.expr("before + line - first")).drop("range", "line", "first", "before")
