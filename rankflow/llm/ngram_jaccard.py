"""Groups of documents whose sets of word n-grams are nearly equal.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold; documents that links connect form a group.

Candidates come from partition signatures.  Similar sets of at most N n-grams
differ in at most k = 2N(1-t)/(1+t) of them.  The hash range of the n-grams is
cut into partitions, three to a block, and each block gives a signature for
every subset of two partitions.  With more than k/2 blocks some block has at
most one difference, so similar sets share the signature that leaves out the
partition with it.  Large sets, whose partitions are many, use each partition
by itself.  The number of partitions depends on a band of set sizes; a set
also signs the bands of its larger partners.  The few sets that fill too few
partitions for that argument are matched by their rarest n-grams.

Because similar sets share all signatures but a bounded number, each set only
needs its rarest ones, that bound and one more.  Sets with too many signatures
of their own drop out, and so do most that merely share a common passage.

Signatures that many sets still share are not expanded into all pairs: their
members are first compared with one central member, and then only with members
that the links found so far do not connect.  Every link is decided on the full
n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm.bytetext import BASE, lower_table, mix, row_slices, span_hashes, text_buffer, word_spans
from rankflow.llm.components import connected_components, saved
from rankflow.settings import new_run_dir

#: Ratio of the largest to the smallest set size of a band.
BAND = 1.75
#: Partitions of a block; a signature covers all of them but one.
BLOCK = 3
#: Larger sets use each partition by itself, which takes two thirds of the signatures.
BLOCKS_UP_TO = 300
#: Sets up to this size may use signatures of a single n-gram.
SMALL = 40
#: A signature with more sets than this is compared through a central member first.
CROWD = 20
#: Words of 64 bits in a set's parity sketch.
SKETCH = 8
#: Bits for each value of a filter, and bits of the smallest (4 MB) and the largest one (32 MB), which lets more through.
VALUE_BITS, LEAST_BITS, MOST_BITS = 64, 1 << 25, 1 << 28
#: Sets that a task remembers so that it signs copies once.
REMEMBERED = 1_000_000


@lru_cache(maxsize=64)
def _block_fill(block: int, least: int, similar: float) -> float | None:
    """Most n-grams a block may hold on average so that similar sets share a signature of ``least`` n-grams."""
    differing = 2 * (1 - similar) / (1 + similar)
    for tenths in range(240, 4, -1):
        fits = True
        for mean in (tenths / 10, tenths / 10 / BAND):  # the largest and the smallest sets of a band
            held = mean if block == 1 else mean * (block - 1) / block
            enough = block * (1 - math.exp(-held) * (1 if least == 1 else 1 + held))
            spoiled = differing * mean if block == 1 else min((block - 1) * differing * mean, 1 + differing * mean)
            fits &= enough >= 1.13 * spoiled
        if fits:
            return tenths / 10
    return None


def ngram_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each row, and where each row's begin.

    Words are split at white space, with A-Z lower-cased.  A row with fewer
    than ``words`` words has its whole word sequence as its one n-gram; a row
    without words has none.
    """
    data = lower_table()[data]
    starts, ends, first = word_spans(data, bounds)
    hashes = span_hashes(data, starts, ends)
    grams = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        grams = grams * np.uint64(BASE) + hashes[k : len(hashes) - words + 1 + k]
    grams = mix(grams)
    sizes = np.diff(first)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    edges = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(edges[-1], np.uint64)
    for row in np.flatnonzero(counts):
        part = out[edges[row] : edges[row + 1]]
        if sizes[row] >= words:
            part[:] = grams[first[row] : first[row + 1] - words + 1]
            part.sort()
        else:
            value = int(sizes[row])
            for h in hashes[first[row] : first[row + 1]].tolist():
                value = (value * BASE + h) % (1 << 64)
            part[0] = mix(np.array([value], np.uint64))[0]
    keep = np.ones(len(out), bool)
    keep[1:] = out[1:] != out[:-1]
    keep[edges[:-1][counts > 0]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[edges]


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[edges[1:]] - total[edges[:-1]]


def set_ids(grams: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set; 0 for an empty set."""
    sizes = np.diff(edges).astype(np.uint64)
    return np.where(sizes > 0, mix(_sums(mix(grams ^ np.uint64(BASE)), edges) + sizes), np.uint64(0))


def signatures(grams: np.ndarray, edges: np.ndarray, above: int, num: int, den: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of each row in the size band ``above`` bands over its own.

    Returns the signatures and their rows; for each row how many more than
    its signatures it needs to meet all partners there (below 0: how many of
    the commonest it can do without); and whether it fills enough partitions
    for its partners of at most its own size to be found.
    """
    sizes = np.diff(edges)
    top = sizes * den // num
    # Most n-grams in which the row can differ from a partner of its own size, and from its largest.
    most, most_up = ((sizes + other) * (den - num) // (den + num) for other in (sizes, top))
    tops = np.ceil(BAND ** np.arange(2, 62)).astype(np.int64)
    band = np.searchsorted(tops, sizes) + above
    takes = (most_up > 0) & (band <= np.searchsorted(tops, top))
    spare, found = np.zeros(len(sizes), np.int64), most == 0
    values, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in (BLOCK, 1):
        for least in (1, 2):
            fill = _block_fill(block, least, num / den)
            # Where two n-grams are too many to ask for, one has to do.
            single = (tops <= SMALL) | (_block_fill(block, 2, num / den) is None)
            here = takes & ((tops <= BLOCKS_UP_TO)[band] == (block > 1)) & (single[band] == (least == 1))
            rows = np.flatnonzero(here)
            if not len(rows):
                continue
            blocks = np.ceil(tops[band[rows]] / (fill or 0.5)).astype(np.int64)
            first = np.concatenate([[0], np.cumsum(blocks * block)])
            own = grams[np.repeat(here, sizes)]
            row = np.repeat(np.arange(len(rows)), sizes[rows])
            part = ((own >> np.uint64(32)) * (blocks * block)[row].astype(np.uint64)) >> np.uint64(32)
            held = np.bincount(first[row] + part.astype(np.int64), minlength=first[-1])
            sums = _sums(mix(own), np.concatenate([[0], np.cumsum(held)])).reshape(-1, block)
            held = held.reshape(-1, block)
            if block > 1:
                held, sums = held.sum(1, keepdims=True) - held, sums.sum(1, keepdims=True, dtype=np.uint64) - sums
            owner = np.repeat(np.arange(len(rows)), blocks)
            place = np.arange(first[-1]).reshape(-1, block) - first[owner][:, None]
            marked = sums + place.astype(np.uint64) * np.uint64(BASE) + (band[rows][owner].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))[:, None]
            enough = held >= least
            filled = np.bincount(owner, enough.sum(1), len(rows)).astype(np.int64)
            touched = np.bincount(owner, enough.any(1), len(rows)).astype(np.int64)
            # A difference spoils the signatures that cover its partition; a block has no more than it has partitions.
            spoiled = lambda k: k if block == 1 else np.minimum((block - 1) * k, touched + k)
            spare[rows] = spoiled(most_up[rows]) + 1 - filled
            found[rows] |= filled > spoiled(most[rows])
            values.append(mix(marked[enough]))
            owners.append(rows[np.repeat(owner, block).reshape(-1, block)[enough]])
    return np.concatenate(values), np.concatenate(owners), spare, found


def parity_sketch(grams: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Per row, whether an odd number of n-grams falls on each of 512 places.

    Two rows' sketches differ in at most as many places as their sets differ in n-grams.
    """
    rows, bits = len(edges) - 1, SKETCH * 64
    place = np.repeat(np.arange(rows), np.diff(edges)) * bits + (mix(grams ^ np.uint64(77)) >> np.uint64(55)).astype(np.int64)
    odd = (np.bincount(place, minlength=rows * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values.view(np.int64)))


def _rows_of(grams: np.ndarray, edges: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """The n-grams of the wanted rows; empty lists for the others."""
    sizes = np.diff(edges)
    return _lists(grams[np.repeat(wanted, sizes)], np.concatenate([[0], np.cumsum(np.where(wanted, sizes, 0))]))


def _slices(batches: Iterator[pa.RecordBatch], words: int):
    for batch in batches:
        data, bounds = text_buffer(batch.column(1))
        for first, last in row_slices(bounds):
            part = bounds[first : last + 1] - bounds[first]
            yield batch.column(0).slice(first, last - first), *ngram_sets(data[bounds[first] : bounds[last]], part, words)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, similar: tuple[int, int] = (80, 100)) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id``.

    Documents link when ``100 * intersection >= similar * union`` over their
    distinct ``words``-grams (``similar`` is a fraction as two integers).
    ``component_id`` is the smallest id reachable by links, the row's own id
    included.  A null, empty or blank text has no n-grams, links with nothing
    and keeps its own id.  Repeated rows are equal texts and link; a null id
    takes part but never names a group that has another id.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    num, den = similar
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType

    # Bands in which a set can have larger partners; where sets are small, bands are uneven.
    levels = range(int(math.log(den / num) / math.log(BAND)) + 3)

    def describe(batches):
        for ids, grams, edges in _slices(batches, words):
            sides = [signatures(grams, edges, above, num, den) for above in levels]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(set_ids(grams, edges).view(np.int64)), pa.array(np.diff(edges)), _rows_of(grams, edges, ~sides[0][3]), _lists(parity_sketch(grams, edges), np.arange(len(edges)) * SKETCH), _lists(np.stack([s[2] for s in sides], 1).ravel(), np.arange(len(edges)) * len(levels))],
                names=["id", "node", "n", "rest", "sketch", "spare"],
            )

    def signed(batches):
        """Signatures with set and level; a task signs equal sets once."""
        seen: set[int] = set()
        for _, grams, edges in _slices(batches, words):
            nodes = set_ids(grams, edges)
            fresh = np.zeros(len(nodes), bool)
            for row, node in enumerate(nodes.tolist()):
                if node not in seen:
                    fresh[row] = True
                    seen.add(node)
            if len(seen) > REMEMBERED:
                seen.clear()
            sizes = np.diff(edges)
            grams, edges, nodes = grams[np.repeat(fresh, sizes)], np.concatenate([[0], np.cumsum(sizes[fresh])]), nodes[fresh]
            for above in levels:
                values, rows, *_ = signatures(grams, edges, above, num, den)
                if len(values):
                    yield values.view(np.int64), nodes[rows].view(np.int64), above

    def count(batches):
        for values, _, _ in signed(batches):
            yield pa.RecordBatch.from_arrays([pa.array(values)], names=["sig"])

    def hold(batches):
        for values, nodes, above in signed(batches):
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(nodes), pa.array(np.full(len(values), above, np.int32))], names=["sig", "node", "above"])

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([T.StructField("id", id_type), T.StructField("node", T.LongType()), T.StructField("n", T.LongType()), T.StructField("rest", longs), T.StructField("sketch", longs), T.StructField("spare", longs)])
    described = saved(texts.mapInArrow(describe, schema), f"{folder}/described")

    # Signatures that at least two different sets share, with their members.
    only = texts.select("id", "text")
    repeated = only.mapInArrow(count, "sig long").groupBy("sig").agg(F.count("*").alias("times")).where("times > 1").select("sig")
    members = saved(only.mapInArrow(hold, "sig long, node long, above int").join(repeated, "sig", "left_semi").distinct(), f"{folder}/members")
    held = members.groupBy("sig").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = members.join(held, "sig").groupBy("node", "above").agg(F.sort_array(F.collect_list(F.struct("sets", "sig"))).alias("shared"))
    nodes = saved(described.select("node", "n", "sketch", "spare").join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "sketch", "spare"))), f"{folder}/nodes")
    # The rarest signatures are enough.  A set that needs none of those it shares has no partner.
    needed = F.least(F.size("shared"), F.size("shared") + F.get("spare", F.col("above"))).cast("int")
    rarest = shared.join(nodes.select("node", "n", "spare"), "node").withColumn("needed", needed).where("needed > 0")
    # The central member of a signature shares the most: few of its n-grams are its own.
    rarest = rarest.select("node", (F.size("shared") / F.col("n")).alias("standing"), F.explode(F.slice("shared", F.lit(1), F.col("needed"))).alias("s"))
    rarest = saved(rarest.select("s.sig", "node", "standing"), f"{folder}/rarest")
    sizes = rarest.groupBy("sig").agg(F.count("*").alias("sets"))
    crowded = saved(rarest.join(sizes.where(f"sets > {CROWD}"), "sig").select("sig", "node", "standing"), f"{folder}/crowded")
    quiet = rarest.join(sizes.where(f"sets > 1 and sets <= {CROWD}"), "sig").select("sig", "node")

    def close(x: str, y: str):
        """Whether sizes and sketches allow the two sets to be similar."""
        apart = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i])) for i in range(SKETCH)), F.lit(0))
        a, b = F.col(f"{x}.n"), F.col(f"{y}.n")
        return (F.least(a, b) * den >= F.greatest(a, b) * num) & (apart * (den + num) <= (a + b) * (den - num))

    def likely(pairs: DataFrame) -> DataFrame:
        return pairs.join(nodes.alias("a"), F.col("x") == F.col("a.node")).join(nodes.alias("b"), F.col("y") == F.col("b.node")).where(close("a", "b")).select("x", "y")

    pairs = quiet.alias("p").join(quiet.alias("q"), (F.col("p.sig") == F.col("q.sig")) & (F.col("p.node") < F.col("q.node"))).select(F.col("p.node").alias("x"), F.col("q.node").alias("y")).distinct()
    centre = crowded.groupBy("sig").agg(F.max(F.struct("standing", "node"))["node"].alias("y"))
    hubs = crowded.join(centre, "sig").where("node <> y").select(F.least("node", "y").alias("x"), F.greatest("node", "y").alias("y")).distinct()
    first_pairs = saved(likely(pairs.union(hubs).distinct()), f"{folder}/pairs")

    sets = saved(_full_sets(texts, first_pairs.select(F.col("x").alias("node")).union(first_pairs.select("y")).union(crowded.select("node")).distinct(), words), f"{folder}/sets")

    def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        a, b = sets.select(F.col("node").alias("x"), F.col("grams").alias("a")), sets.select(F.col("node").alias("y"), F.col("grams").alias("b"))
        both = F.size(F.array_intersect("a", "b"))
        return pairs.join(a, "x").join(b, "y").where(both * (den + num) >= (F.size("a") + F.size("b")) * num).select("x", "y")

    links = saved(linked(first_pairs, sets), f"{folder}/links")
    groups = connected_components(spark, links)
    sides = crowded.groupBy("node").agg(F.collect_list("sig").alias("sigs")).join(nodes.select("node", "n", "sketch"), "node").join(groups, "node", "left")
    placed = saved(sides.select(F.explode("sigs").alias("sig"), "node", "n", "sketch", F.coalesce("component", "node").alias("component")), f"{folder}/placed")
    # Of two members in different groups, at least one is outside the signature's largest group.
    parts = placed.groupBy("sig", "component").agg(F.count("*").alias("held"))
    split = parts.groupBy("sig").agg(F.max(F.struct("held", "component"))["component"].alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    open_members = placed.join(split, "sig")
    across = (
        open_members.where("component <> largest").alias("a")
        .join(open_members.alias("b"), (F.col("a.sig") == F.col("b.sig")) & (F.col("a.component") != F.col("b.component")) & close("a", "b"))
        .select(F.least("a.node", "b.node").alias("x"), F.greatest("a.node", "b.node").alias("y"))
        .distinct()
    )
    more = linked(across, sets)
    rest = described.where("size(rest) > 0").groupBy("node").agg(F.first("rest").alias("grams"))
    missed = saved(_pairs_by_ngram(texts, saved(rest, f"{folder}/rest"), groups, words, num, den), f"{folder}/missed")
    if not missed.isEmpty():
        more = more.union(linked(missed, saved(_full_sets(texts, missed.select(F.explode(F.array("x", "y")).alias("node")).distinct(), words), f"{folder}/missed-sets")))
    more = saved(more, f"{folder}/more-links")
    if not more.isEmpty():
        groups = connected_components(spark, groups.select(F.col("node").alias("x"), F.col("component").alias("y")).union(more))

    light = described.select("id", "node", F.col("n").alias("n_shingles"))
    grouped = light.where("n_shingles > 0").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    out = grouped.join(names, "component").select("id", "n_shingles", "component_id").union(light.where("n_shingles = 0").select("id", "n_shingles", "id"))
    return out.withColumnRenamed("id", id_col)


def _filter_of(values: DataFrame) -> np.ndarray:
    """A filter that lets all ``values`` (one long column) through, and few others; its size follows their number up to a bound."""
    size = min(MOST_BITS, max(LEAST_BITS, 1 << (VALUE_BITS * values.count()).bit_length()))
    place = values.toDF("v").groupBy(F.expr(f"shiftright(v & {size - 1}L, 6)").alias("w")).agg(F.expr("bit_or(shiftleft(1L, cast(v & 63L as int)))").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[place["w"].to_numpy()] = place["bits"].to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & np.uint64(64 * len(bits) - 1)
    return ((bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).astype(bool)


def _full_sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node``, ``grams``: the whole n-gram set of each wanted node.

    The texts are read again.  A filter of fixed size keeps the sets of other
    texts out of the shuffle; what it lets through by chance is dropped after.
    """
    shared_bits = texts.sparkSession.sparkContext.broadcast(_filter_of(wanted.select("node")))

    def pick(batches):
        bits = shared_bits.value
        for _, grams, edges in _slices(batches, words):
            ids = set_ids(grams, edges)
            for row in np.flatnonzero(_passes(bits, ids)):
                part = grams[edges[row] : edges[row + 1]]
                yield pa.RecordBatch.from_arrays([pa.array(ids[row : row + 1].view(np.int64)), _lists(part, np.array([0, len(part)]))], names=["node", "grams"])

    found = texts.mapInArrow(pick, "node long, grams array<long>")
    return found.groupBy("node").agg(F.first("grams").alias("grams")).join(wanted, "node", "left_semi")


def _pairs_by_ngram(texts: DataFrame, rest: DataFrame, groups: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """Pairs of a set that fills too few partitions with a set of at most its size.

    (Signatures find its larger partners, as long as those fill enough.)  A
    similar partner lacks at most a fixed number of the set's n-grams, so one
    more than that is enough to look for.  The rarest are taken: a first pass
    over the texts counts them, and a second finds their holders.  What
    ``groups`` connects already is left out, so that a large group of near
    copies, which holds its n-grams alone, gives no pairs.
    """
    lowest, highest = rest.agg(F.min(F.size("grams")), F.max(F.size("grams"))).first()
    if lowest is None:
        return rest.select(F.col("node").alias("x"), F.col("node").alias("y"))
    spark, folder, least = texts.sparkSession, new_run_dir(texts.sparkSession, "sets-with-few-partitions"), lowest * num // den
    keys = rest.select(F.col("node").alias("r"), F.explode("grams").alias("gram"), F.size("grams").alias("m"))
    asked = spark.sparkContext.broadcast(_filter_of(keys.select("gram")))

    def count(batches):
        for _, grams, _ in _slices(batches, words):
            values, times = np.unique(grams[_passes(asked.value, grams)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], names=["gram", "held"])

    held = texts.mapInArrow(count, "gram long, held long").groupBy("gram").agg(F.sum("held").alias("held"))
    rarest = F.row_number().over(Window.partitionBy("r").orderBy("held", "gram"))
    keys = keys.join(held, "gram").withColumn("k", rarest).where(f"k <= m - (m * {num} + {den - 1}) div {den} + 1")
    named = groups.withColumnRenamed("node", "of")
    keys = saved(keys.join(named, F.col("r") == F.col("of"), "left").select("r", "gram", "m", F.coalesce("component", "r").alias("c")), f"{folder}/rarest")
    chosen = spark.sparkContext.broadcast(_filter_of(keys.select("gram")))

    def holders(batches):
        for _, grams, edges in _slices(batches, words):
            sizes = np.diff(edges)
            size = np.repeat(sizes, sizes)
            fits = (size >= least) & (size <= highest) & _passes(chosen.value, grams)
            node = np.repeat(set_ids(grams, edges), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(node[fits].view(np.int64)), pa.array(grams[fits].view(np.int64)), pa.array(size[fits])], names=["node", "gram", "n"])

    found = texts.mapInArrow(holders, "node long, gram long, n long").distinct().join(keys.select("gram").distinct(), "gram", "left_semi")
    found = saved(found.join(named, F.col("node") == F.col("of"), "left").select("node", "gram", "n", F.coalesce("component", "node").alias("component")), f"{folder}/holders")
    split = found.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi").select("gram")
    return (
        keys.join(found.join(split, "gram", "left_semi"), "gram")
        .where((F.col("c") != F.col("component")) & (F.col("n") <= F.col("m")) & (F.col("n") * den >= F.col("m") * num))
        .select(F.least("r", "node").alias("x"), F.greatest("r", "node").alias("y"))
        .distinct()
    )
