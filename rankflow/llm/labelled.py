"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every fifth document by this hash is held out of all fitting.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, most_chars: int, id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """Whole texts with their label, outside the held-out fold.

    At most ``most_rows`` documents with ``most_chars`` characters together,
    in an order given by a hash of the id, so that the sample is the same
    whenever it is drawn.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col))).select(id_col, F.col(label).alias("label")).dropDuplicates([id_col])
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(most_rows)
    texts = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), id_col)
    taken, out = 0, []
    sizes = texts.select(id_col, F.length("text").alias("size")).orderBy(F.xxhash64(id_col), id_col).collect()
    ids = []
    for row in sizes:
        if taken + row["size"] <= most_chars:
            taken += row["size"]
            ids.append((row[0],))
    if not ids:
        return out
    wanted = docs.sparkSession.createDataFrame(ids, docs.select(id_col).schema).distinct()
    rows = texts.join(F.broadcast(wanted), id_col).orderBy(F.xxhash64(id_col), id_col, "text").collect()
    return [(r["text"], int(r["label"])) for r in rows]
