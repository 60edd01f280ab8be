"""A Merkle manifest: proof that each document belongs, unchanged, to a dataset.

Each row's digest is a leaf.  A source's leaves form a tree, and the sources'
roots form one more tree above.  The levels are built from the leaves up and
stored as rows that name their parent.  A recursive query then climbs from
each run of leaves to the root, appends the siblings that it passes, and folds
every leaf of the run upwards, so that a changed row ends in another root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.components import saved
from rankflow.llm.ordering import number_rows
from rankflow.settings import new_run_dir

#: Consecutive nodes that share a parent.
FAN = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: ``runs``: the lowest nodes with their leaves' digests; ``nodes``: every node
#: but the root with its parent and the digests on either side.  Digests are
#: kept as bytes here, and hashed as the text that they stand for.
CLIMB = """
WITH RECURSIVE climb (start, node, folded, above) AS (
    SELECT node, node, folded, X'' FROM {runs}
    UNION ALL
    SELECT c.start, n.parent, transform(c.folded, f -> unhex(sha2(lower(hex(concat(n.before, f, n.after))), 256))), concat(c.above, n.before, n.after)
    FROM climb AS c JOIN {nodes} AS n ON c.node = n.node
)
SELECT start, folded, above FROM climb WHERE node = {root}
"""


def row_digest(columns: tuple[str | Column, ...] = LEAF_COLUMNS) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; null as ``-``."""
    values = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _before(digests: str | Column, at: Column) -> Column:
    return F.array_join(F.slice(digests, F.lit(1), at), "")


def _after(digests: str | Column, at: Column) -> Column:
    return F.array_join(F.slice(digests, at + 2, F.lit(FAN)), "")


def _build_levels(lowest: DataFrame, name: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """All levels above ``lowest`` (``tree``, ``place``, ``places``, ``node``, ``digest``).

    Returns every node with its parent and siblings, and each tree's root.
    """
    level, roots, nodes = lowest, lowest.where("places = 1").select("tree", "node", "digest"), None
    most, height = lowest.agg(F.max("places")).first()[0] or 0, 0
    while most > 1:
        most, height = -(-most // FAN), height + 1
        child = F.sort_array(F.collect_list(F.struct("place", "node", "digest")))
        runs = level.where("places > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("place"), F.expr(f"(places + {FAN - 1}) div {FAN}").alias("places")).agg(child.alias("children"))
        node = F.concat_ws("/", F.lit(name), "tree", F.lit(height), "place")
        level = saved(runs.withColumns({"node": node, "digest": F.sha2(F.array_join("children.digest", ""), 256)}), f"{folder}/{height}")
        beside = F.transform("children", lambda x, k: F.struct(x["node"].alias("node"), F.unhex(_before("children.digest", k)).alias("before"), F.unhex(_after("children.digest", k)).alias("after")))
        linked = level.select(F.col("node").alias("parent"), F.explode(beside).alias("n")).select("n.node", "parent", "n.before", "n.after")
        nodes = linked if nodes is None else nodes.union(linked)
        roots = roots.union(level.where("places = 1").select("tree", "node", "digest"))
    if nodes is None:
        nodes = lowest.limit(0).select("node", F.col("node").alias("parent"), F.unhex(F.lit("")).alias("before"), F.unhex(F.lit("")).alias("after"))
    return nodes, saved(roots, f"{folder}/roots")


def _without_row_limit(spark: SparkSession, query: DataFrame, folder: str) -> DataFrame:
    """Store a recursive query's rows; by default Spark ends such queries at a million."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        return saved(query, folder)
    finally:
        spark.conf.set(key, before)


def prove_rows(docs: DataFrame, tampered: Column | None = None, id_col: str = "doc_id", source_col: str = "source", columns: tuple[str, ...] = LEAF_COLUMNS) -> DataFrame:
    """One row per row of ``docs``: id, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``.

    ``tampered`` gives the digest of a row's content as it is now, null where
    that is unchanged; ``folded_root`` is the root that follows from it and
    the siblings of the original leaf.  ``proof_sha256`` is the digest of
    those siblings, from the lowest level up.  Within a source leaves stand by
    id, rows that repeat an id by digest; null ids and a null source come
    first.  A null and an empty text have different digests.  Other columns
    are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "merkle-manifest")
    now = F.lit(None).cast("string") if tampered is None else tampered
    leaves = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), row_digest(columns).alias("leaf"), now.alias("now")), f"{folder}/leaves")
    sources = number_rows(leaves.select("source").distinct(), ["source"], f"{folder}/sources")
    sources = saved(sources.select(F.col("source").alias("of"), F.col("place").alias("tree"), F.col("places").alias("trees")), f"{folder}/trees")
    trees = sources.agg(F.count("*")).first()[0]

    placed = leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))).select("tree", "id", "leaf", "now")
    placed = number_rows(placed, ["id", "leaf"], f"{folder}/places", within="tree")
    member = F.struct("place", "id", "leaf", F.coalesce("now", "leaf").alias("now"))
    runs = placed.groupBy("tree", F.expr(f"place div {FAN}").alias("place"), F.expr(f"(places + {FAN - 1}) div {FAN}").alias("places"), (F.col("places") == 1).alias("alone")).agg(F.sort_array(F.collect_list(member)).alias("leaves"))
    # A source's only leaf is its root as it stands.
    digest = F.when(F.col("alone"), F.col("leaves")[0]["leaf"]).otherwise(F.sha2(F.array_join("leaves.leaf", ""), 256))
    runs = saved(runs.withColumns({"node": F.concat_ws("/", F.lit("source"), "tree", F.lit(0), "place"), "digest": digest}), f"{folder}/runs")

    nodes, subroots = _build_levels(runs.select("tree", "place", "places", "node", "digest"), "source", f"{folder}/levels")
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("places"), "node", "digest")
    above, root = _build_levels(tops, "dataset", f"{folder}/dataset-levels")
    top = root.first()
    if top is None:
        top = {"node": "", "digest": ""}
    nodes = saved(nodes.union(above), f"{folder}/nodes")

    folded = F.transform("leaves", lambda x, k: F.unhex(F.when(F.col("alone"), x["now"]).otherwise(F.sha2(F.concat(_before("leaves.leaf", k), x["now"], _after("leaves.leaf", k)), 256))))
    climb = spark.sql(CLIMB, runs=runs.select("node", folded.alias("folded")), nodes=nodes, root=top["node"])
    climbed = _without_row_limit(spark, climb, f"{folder}/climbed")
    siblings = lambda k: F.concat(_before("leaves.leaf", k), _after("leaves.leaf", k), F.lower(F.hex("above")))
    proofs = F.transform("leaves", lambda x, k: F.struct(x["id"].alias("id"), x["leaf"].alias("leaf"), F.sha2(siblings(k), 256).alias("proof_sha256"), F.lower(F.hex(F.get("folded", k))).alias("folded_root")))
    leaves = runs.join(climbed, F.col("node") == F.col("start")).select("tree", F.explode(proofs).alias("p"))
    rows = leaves.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return rows.select(F.col("p.id").alias(id_col), "p.leaf", "subroot", F.lit(top["digest"]).alias("root"), "p.proof_sha256", "p.folded_root", (F.col("p.folded_root") == top["digest"]).alias("verified"))
