"""Draw the documents whose word n-grams look most like a target collection's.

Every n-gram falls into one of a fixed number of buckets.  A bucket's gain says
how much more often the target uses it than the collection at hand; a document
weighs the sum of its n-grams' gains.  Random parts from the extreme value
distribution, added to the weights, turn the highest scores into a draw
without replacement.

Within a task an open-addressed table of numpy arrays gives each different
n-gram of a piece of text one slot, so that its bucket is computed once and
its occurrences only look it up.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.bytetext import row_slices, text_buffer
from rankflow.llm.components import saved
from rankflow.llm.ordering import number_rows
from rankflow.settings import new_run_dir

BUCKETS = 10_000
#: Longest n-gram, in words.
WORDS = 3
#: Bytes of text that are looked at together; longer texts are read in pieces.
PIECE_BYTES = 1 << 20

#: Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxhash64_of(columns: np.ndarray) -> np.ndarray:
    """xxhash64 (seed 0) of each row's bytes; ``columns`` holds one to three 64-bit integers per row."""
    out = np.full(columns.shape[1], P5 + np.uint64(8 * len(columns)), np.uint64)
    for lane in columns:
        out = _turned(out ^ (_turned(lane * P2, 31) * P1), 27) * P1 + P4
    out = (out ^ (out >> np.uint64(33))) * P2
    out = (out ^ (out >> np.uint64(29))) * P3
    return out ^ (out >> np.uint64(32))


class GramTable:
    """Slots for the different n-grams of one piece of text.

    An n-gram is known by the numbers of its words, three 64-bit integers; 0
    stands for no word.  Its key is their xxhash64 and names the slot to try
    first.  Where a slot is taken, the integers themselves decide whether the
    n-gram is the same; if not, the next slot is tried.
    """

    def __init__(self, grams: np.ndarray, keys: np.ndarray | None = None):
        """``grams`` has a column for each occurrence; ``slots`` names their slots."""
        keys = xxhash64_of(grams) if keys is None else keys
        size = 1 << max(4, int(2 * grams.shape[1]).bit_length())
        self.owner = np.full(size, -1, np.int64)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        open_now = np.arange(grams.shape[1])
        while len(open_now):
            at = self.slots[open_now]
            free = self.owner[at] < 0
            self.owner[at[free]] = open_now[free]  # of several that want a slot, one gets it
            held = self.owner[at]
            same = keys[held] == keys[open_now]
            for words in grams:
                same &= words[held] == words[open_now]
            open_now = open_now[~same]
            self.slots[open_now] = (self.slots[open_now] + 1) & (size - 1)
        self.used = np.flatnonzero(self.owner >= 0)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)


class WordBook:
    """Numbers for the words of one piece of text, and CRC-32 sums of word sequences."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self._next = count(1)

    def number(self, words: list[bytes]) -> list[int]:
        get, put, following = self.numbers.get, self.numbers.setdefault, self._next
        return [get(w) or put(w, next(following)) for w in words]

    def close(self) -> None:
        """Prepare the sums; no word may follow."""
        words = [b"", *self.numbers]
        self.alone = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        self.spaced = np.fromiter((zlib.crc32(b" " + w) for w in words), np.uint32, len(words))
        lengths, self.length = np.unique([len(w) + 1 for w in words], return_inverse=True)
        # A CRC followed by n more bytes is a linear map of its 32 bits: one table for each of its bytes.
        self.shift = np.zeros((len(lengths), 4, 256), np.uint32)
        for k, n in enumerate(lengths.tolist()):
            zeros = bytes(n)
            base = zlib.crc32(zeros)
            for bit in range(32):
                byte, low = divmod(bit, 8)
                moved = np.uint32(zlib.crc32(zeros, 1 << bit) ^ base)
                self.shift[k, byte, 1 << low : 2 << low] = self.shift[k, byte, : 1 << low] ^ moved

    def crc32(self, grams: np.ndarray) -> np.ndarray:
        """CRC-32 of each n-gram's UTF-8 bytes, its words joined by single spaces."""
        out = self.alone[grams[0]]
        for words in grams[1:]:
            there = np.flatnonzero(words)
            before, tail = out[there], words[there]
            at = self.length[tail]
            moved = self.spaced[tail]
            for byte in range(4):
                moved = moved ^ self.shift[at, byte, (before >> np.uint32(8 * byte)) & np.uint32(255)]
            out[there] = moved
        return out


def _pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, list[bytes]]]:
    """Texts in pieces: rows from and to, and each row's bytes.  A long text comes in several, cut between words."""
    for first, last in row_slices(bounds, PIECE_BYTES):
        texts = [data[bounds[r] : bounds[r + 1]].tobytes().translate(WORD_BYTES) for r in range(first, last)]
        if last - first > 1 or len(texts[0]) <= PIECE_BYTES:
            yield first, last, texts
            continue
        text, at = texts[0], 0
        while at < len(text):
            end = text.find(b" ", at + PIECE_BYTES)
            end = len(text) if end < 0 else end
            yield first, last, [text[at:end]]
            at = end


def gram_tables(column: pa.Array) -> Iterator[tuple[GramTable, np.ndarray, np.ndarray]]:
    """For each piece of the texts: the table of its n-grams, and each occurrence's row and number of words."""
    data, bounds = text_buffer(column)
    carried, carried_row = [], -1
    for first, last, texts in _pieces(data, bounds):
        book, numbers, sizes = WordBook(), [], []
        before = carried if first == carried_row else []
        for k, text in enumerate(texts):
            words = text.split()
            if k == 0:
                words = before + words
            numbers += book.number(words)
            sizes.append(len(words))
        carried, carried_row = words[1 - WORDS :], last - 1
        book.close()
        ids = np.array(numbers, np.uint64)
        row = np.repeat(np.arange(first, last), sizes)
        parts, rows, lengths = [], [], []
        for n in range(1, WORDS + 1):
            # An n-gram ends where it is counted: in this piece, and in the row that it starts in.
            ends = np.arange(max(n - 1, len(before)), len(ids))
            ends = ends[row[ends] == row[ends - n + 1]]
            gram = np.zeros((WORDS, len(ends)), np.uint64)
            for k in range(n):
                gram[k] = ids[ends - n + 1 + k]
            parts.append(gram)
            rows.append(row[ends])
            lengths.append(np.full(len(ends), n))
        grams = np.concatenate(parts, axis=1)
        table = GramTable(grams)
        table.bucket[table.used] = book.crc32(grams[:, table.owner[table.used]].astype(np.int64)) % BUCKETS
        yield table, np.concatenate(rows), np.concatenate(lengths)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts (one column) fall into each bucket."""

    def tally(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for table, _, _ in gram_tables(batch.column(0)):
                np.add.at(total, table.bucket[table.used], table.count[table.used])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(here: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the smoothed shares of each bucket, in whole thousandths."""
    s, t = float(here.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + BUCKETS) / ((a + 1.0) * (t + BUCKETS)))) for a, b in zip(here.tolist(), target.tolist())], np.int64)


def random_part(doc_id: Column, seed: int) -> Column:
    """A fixed draw from the standard Gumbel distribution for each id, in whole thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_features``, ``weight``, ``score``, ``rank``.

    ``target`` holds the texts (``text``) to resemble.  Of the documents with
    ``least_words`` words, the ``percent`` percent with the highest scores are
    drawn and ranked from 1; ties go to smaller ids, null ids last, and
    ``rank`` is null for the rest.  Null and empty texts have no n-grams and
    weigh 0.  Rows that repeat an id draw the same random part.  Other columns
    are ignored; an empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "resampled")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text")), bucket_counts(target.select("text")))

    def weigh(batches):
        for batch in batches:
            words, grams, weight = (np.zeros(len(batch), np.int64) for _ in range(3))
            for table, row, length in gram_tables(batch.column(1)):
                gain = gains[table.bucket]
                # Whole thousandths stay exact in the doubles that bincount adds up.
                weight += np.bincount(row, gain[table.slots], len(batch)).astype(np.int64)
                grams += np.bincount(row, minlength=len(batch))
                words += np.bincount(row[length == 1], minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(grams), pa.array(weight)], names=["id", "words", "n_features", "weight"])

    id_type = texts.schema["id"].dataType.simpleString()
    weighed = texts.mapInArrow(weigh, f"id {id_type}, words long, n_features long, weight long")
    scored = saved(weighed.withColumn("score", F.col("weight") + random_part(F.col("id"), seed)), f"{folder}/scores")
    fits = F.col("words") >= least_words
    order = scored.where(fits).select((-F.col("score")).alias("down"), F.col("id").isNull().alias("unnamed"), "id", "n_features", "weight", "score")
    placed = number_rows(order, ["down", "unnamed", "id", "weight", "n_features"], folder)
    rank = F.when(F.col("place") < F.expr(f"{percent} * places div 100"), F.col("place") + 1)
    drawn = placed.select("id", "n_features", "weight", "score", rank.alias("rank"))
    return drawn.union(scored.where(~fits).select("id", "n_features", "weight", "score", F.lit(None).cast("long"))).withColumnRenamed("id", id_col)
