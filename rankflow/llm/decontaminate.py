"""Finds benchmark items inside documents, also when they were slightly edited.

An item of m characters with at most e edits still shares m - q + 1 - eq
character q-grams with its copy, all near one diagonal of the alignment.  So
shared q-grams are counted in overlapping bands of diagonals, bands with too
few are dropped, and the rest is decided by an alignment that never leaves its
band.  Items of a few characters match exactly, as whole words.  Letters and digits count, in lower case; signs and white space between
words count as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm.bytetext import BASE, byte_values, lower_table, row_slices, span_hashes, text_buffer

#: Lengths of items and the q-grams that find them with all edits allowed to that length.
SHORTEST, MIDDLE = 12, 36
SHORT_Q, LONG_Q = 8, 12
#: Edits allowed, as a share of an item's length.
EDITS = 0.06
#: Bytes of benchmark text that are searched for in one pass over the documents.
BLOCK_BYTES = 2 << 20
FILTER_BITS = 24


def _plain_table() -> np.ndarray:
    """Lower-case letters, digits and bytes of other letters stay; all else becomes a space."""
    table = np.full(256, 0x20, np.uint8)
    kept = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
    table[kept] = lower_table()[kept]
    return table


PLAIN = _plain_table()


def normalise(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Plain text of all rows, its row offsets, and the place each byte had before."""
    plain = PLAIN[data]
    space = plain == 0x20
    keep = ~space
    keep[1:] |= ~space[:-1]
    at = np.flatnonzero(keep)
    return plain[at], np.searchsorted(at, bounds), at


def qgrams(data: np.ndarray, q: int) -> np.ndarray:
    """A hash of the ``q`` bytes (8 or 12) from each place on."""
    if len(data) < q:
        return np.zeros(0, np.uint64)
    base = lambda n: np.uint64(pow(BASE, n, 1 << 64))
    one = byte_values()[data]
    two = one[:-1] * base(1) + one[1:]
    four = two[:-2] * base(2) + two[2:]
    out = four[:-4] * base(4) + four[4:]
    if q == LONG_Q:
        out = out[:-4] * base(4) + four[8:]
    return out * np.uint64(0xC4CEB9FE1A85EC53)


class GramIndex:
    """Items that q-grams of one length can find."""

    def __init__(self, items: list[tuple[int, bytes]], q: int):
        self.q = q
        self.numbers = [k for k, _ in items]
        self.texts = [np.frombuffer(t, np.uint8) for _, t in items]
        size = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (size * EDITS).astype(np.int64)
        self.shared = size - q + 1 - self.edits * q
        grams = [qgrams(t, q) for t in self.texts]
        flat = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(flat, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.grams, self.first = np.unique(flat[order], return_index=True)
        self.last = np.append(self.first[1:], len(flat))
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def bands(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Row, item and lowest start of each band of diagonals with enough shared q-grams."""
        hashes = qgrams(data, self.q)
        place = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        at = np.searchsorted(self.grams, hashes[place]).clip(0, max(0, len(self.grams) - 1))
        row = np.searchsorted(edges, place, side="right") - 1
        true = (self.grams[at] == hashes[place]) & (place + self.q <= edges[row + 1]) if len(self.grams) else np.zeros(len(place), bool)
        place, at, row = place[true], at[true], row[true]
        if not len(place):
            return np.zeros((0, 3), np.int64)
        # No band can have enough where all q-grams of a stretch as long as the longest item are too few.
        reach = int(max(map(len, self.texts)) + 2 * self.edits.max() + 1)
        near = np.searchsorted(place, place + reach) - np.searchsorted(place, place - reach)
        dense = near >= self.shared.min()
        place, at, row = place[dense], at[dense], row[dense]
        many = self.last[at] - self.first[at]
        which = np.repeat(self.first[at], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        item = self.item[which]
        start = np.repeat(place, many) - self.offset[which]
        width = self.edits[item] + 1
        band = start // width
        found = np.stack([np.repeat(row, many), item, band], 1)
        both = np.concatenate([found, found - [0, 0, 1]])  # each band covers two widths and overlaps the next
        keys, counts = np.unique(both, axis=0, return_counts=True)
        keys = keys[counts >= self.shared[keys[:, 1]]]
        keys[:, 2] *= self.edits[keys[:, 1]] + 1
        return keys

    def search(self, data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, start, end and edits of the best place of each item in each row."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, low in self.bands(data, edges).tolist():
            if best.get((row, item), (1,))[0] == 0:
                continue
            edits = int(self.edits[item])
            begin = max(int(edges[row]), low - edits)
            end = min(int(edges[row + 1]), low + 3 * edits + 2 + len(self.texts[item]))
            found = align(self.texts[item], data[begin:end], edits)
            if found and ((row, item) not in best or found[0] < best[row, item][0]):
                best[row, item] = found[0], begin + found[1], begin + found[2]
        for (row, item), (edits, start, end) in best.items():
            yield row, self.numbers[item], start, end, edits


class ItemBlock:
    """A bounded number of benchmark items, ready to be searched for."""

    def __init__(self, items: list[tuple[int | None, str]]):
        data, bounds = text_buffer(pa.array([t for _, t in items], pa.string()))
        plain, edges, _ = normalise(data, bounds)
        texts = [(k, plain[a:b].tobytes().strip()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
        self.ids = [i for i, _ in items]
        middle = [x for x in texts if SHORTEST <= len(x[1]) < MIDDLE]
        long = [x for x in texts if len(x[1]) >= MIDDLE]
        self.indexes = [GramIndex(found, q) for found, q in ((middle, SHORT_Q), (long, LONG_Q)) if found]
        self.short: dict[int, dict[bytes, list[int]]] = {}
        for k, text in texts:
            if 0 < len(text) < SHORTEST:
                self.short.setdefault(len(text), {}).setdefault(text, []).append(k)

    def _words(self, data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """The first place of each short item in each row, as whole words."""
        space = np.append(data == 0x20, True)
        ends_row = np.zeros(len(data) + 1, bool)
        ends_row[edges] = True
        starts = np.flatnonzero(~space[:-1] & (np.append(True, space[:-2]) | ends_row[:-1]))
        row = np.searchsorted(edges, starts, side="right") - 1
        for size, items in self.short.items():
            fits = starts + size <= edges[row + 1]
            at, of = starts[fits], row[fits]
            whole = space[at + size] | ends_row[at + size]
            at, of = at[whole], of[whole]
            wanted = np.frombuffer(b"".join(items), np.uint8)
            known = span_hashes(wanted, np.arange(0, len(wanted), size), np.arange(size, len(wanted) + 1, size))
            seen = set()
            for k in np.flatnonzero(np.isin(span_hashes(data, at, at + size), known)).tolist():
                text = data[at[k] : at[k] + size].tobytes()
                if text in items and (of[k], text) not in seen:
                    seen.add((of[k], text))
                    for item in items[text]:
                        yield int(of[k]), item, int(at[k]), int(at[k]) + size, 0

    def search(self, data: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, start, end and edits of the best place of each item in each row."""
        for index in self.indexes:
            yield from index.search(data, edges)
        if self.short and len(data):
            yield from self._words(data, edges)


def align(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int, int] | None:
    """Fewest edits, start and end of an item in a region a few edits longer, or None above ``most`` edits.

    Only the diagonals that the region leaves open are kept: place ``d`` of a
    row stands for the region's first ``row + d - most`` characters.
    """
    whole = region.tobytes().find(item.tobytes())
    if whole >= 0:
        return 0, whole, whole + len(item)
    none = len(item) + len(region) + 1
    places = np.arange(max(0, len(region) - len(item)) + 2 * most + 1)
    start = places - most
    cost = np.where((start >= 0) & (start <= len(region)), 0, none)
    # Characters outside the region equal nothing and cost too much to use.
    padded = np.concatenate([np.full(most, -1), region, np.full(len(places) + len(item), -1)])
    for k, c in enumerate(item):
        beside = padded[k : k + len(places)]
        diagonal = cost + np.where(beside < 0, none, beside != c)
        skipped = np.append(cost[1:], none) + 1
        step = np.minimum(diagonal, skipped)
        source = np.where(diagonal <= skipped, start, np.append(start[1:], 0))
        flat = step - places  # gaps to the right: a running minimum once the slope is taken out
        low = np.minimum.accumulate(flat)
        origin = np.maximum.accumulate(np.where(flat == low, places, 0))
        cost, start = low + places, source[origin]
        cost[places + k + 1 - most > len(region)] = none
        if cost.min() > most:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end + len(item) - most


def item_blocks(benchmark: DataFrame) -> Iterator[ItemBlock]:
    """The benchmark in blocks of bounded size; null texts are left out."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        if block and size + len(row["text"]) > BLOCK_BYTES:
            yield ItemBlock(block)
            block, size = [], 0
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
    if block:
        yield ItemBlock(block)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns the document's id, ``item_id``, ``start`` and ``end`` of the best
    match in code points, and its ``edits``.  An item matches with edits up to
    6 % of its length; one with fewer than 12 letters and spaces only as whole
    words, which may well occur by chance.  Items without letters or digits
    and null texts never match.  Repeated rows are each reported.  Other columns are ignored; without documents or items the
    result is empty.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = T.LongType()
    schema = T.StructType([source.schema["id"], T.StructField("item_id", long), T.StructField("start", long), T.StructField("end", long), T.StructField("edits", long)])

    def search(block: ItemBlock) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches):
            block = shared.value
            for batch in batches:
                data, bounds = text_buffer(batch.column(1))
                for first, last in row_slices(bounds):
                    part = data[bounds[first] : bounds[last]]
                    edges = bounds[first : last + 1] - bounds[first]
                    plain, plain_edges, origin = normalise(part, edges)
                    found = list(block.search(plain, plain_edges))
                    if not found:
                        continue
                    letters = np.append(0, np.cumsum((part & 0xC0) != 0x80))
                    rows = np.array([f[0] for f in found])
                    start = letters[origin[[f[2] for f in found]]] - letters[edges[rows]]
                    end = letters[origin[[f[3] - 1 for f in found]] + 1] - letters[edges[rows]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows + first)), pa.array([block.ids[f[1]] for f in found], pa.int64()), pa.array(start), pa.array(end), pa.array([f[4] for f in found], pa.int64())],
                        names=schema.names,
                    )

        return source.mapInArrow(run, schema)

    found = [search(block) for block in item_blocks(benchmark)]
    nothing = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found, nothing).withColumnRenamed("id", id_col)
