"""Toxicity of texts whose offensive words may be disguised.

Disguises are undone first: digits and signs that stand for letters, letters
set apart by spaces, dots, hyphens or underscores, and letters repeated for effect.  Each suspicious stretch
becomes a lattice of possible readings, and the likeliest path under a letter
model of the whole corpus is taken as what was meant.  The restored words
then join the plain ones, and the document is judged by the words and word
beginnings that mark toxic documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm.bytetext import lower_table, row_slices, span_hashes, text_buffer, word_spans
from rankflow.llm.labelled import held_out, sample_labelled

#: Letters that a sign may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Log-probability that a writer puts a sign for a letter, sets letters apart, or repeats one.
SIGN, GAP, REPEAT = -1.0, -0.2, -0.5
#: Word beginnings that count beside whole words, in bytes.
BEGINNINGS = (4, 5, 6)
#: Labelled documents to learn from at most, and their characters together.
SAMPLE_ROWS, SAMPLE_CHARS = 8000, 16_000_000
#: Remembered readings per worker.
REMEMBERED = 200_000

LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
SIGNS = np.zeros(256, bool)
SIGNS[[ord(c) for c in READINGS]] = True
#: Signs that stand for letters also where two of them end a word.
PAIRED = np.zeros(256, bool)
PAIRED[[ord(c) for c in "$@0123456789"]] = True
GAPS = np.zeros(256, bool)
GAPS[[ord(c) for c in ".-_"]] = True
#: At least three single letters or signs with dots, hyphens or underscores between them.
ONE = rb"(?:[A-Za-z" + re.escape("".join(READINGS)).encode() + rb"]|[\xC0-\xFF][\x80-\xBF]+)"
SPELT = re.compile(rb"(?<![A-Za-z0-9\x80-\xFF])" + ONE + rb"(?:[._-]+" + ONE + rb"){2,}(?![A-Za-z0-9\x80-\xFF])")


def letter_codes() -> np.ndarray:
    """Small codes for the letter model: 1-26 for a-z, 27-30 for bytes of other letters, 0 for the rest."""
    codes = np.zeros(256, np.int64)
    codes[0x61:0x7B] = codes[0x41:0x5B] = np.arange(1, 27)
    codes[0x80:] = 27 + np.arange(128) % 4
    return codes


CODES = letter_codes()


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each run of three letter codes occurs in all texts (32768 counts)."""

    def count(batches):
        total = np.zeros(1 << 15, np.int64)
        for batch in batches:
            data, bounds = text_buffer(batch.column(0))
            for first, last in row_slices(bounds):
                codes = CODES[data[bounds[first] : bounds[last]]]
                if len(codes) > 2:
                    total += np.bincount(codes[:-2] << 10 | codes[1:-1] << 5 | codes[2:], minlength=1 << 15)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["run", "n"])

    table = docs.select(text_col).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << 15, np.int64)
    counts[table["run"].to_numpy()] = table["n"].to_numpy()
    return counts


@dataclass
class LetterModel:
    """Log-probability of a letter after two others."""

    chance: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> LetterModel:
        smooth = counts.reshape(32, 32, 32) + 0.1
        return cls(np.log(smooth / smooth.sum(2, keepdims=True)).ravel())

    def restore(self, disguised: str) -> str:
        """The likeliest reading of a stretch; remembered."""
        if disguised not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[disguised] = self._decode(disguised)
        return self.known[disguised]

    def _decode(self, text: str) -> str:
        """Viterbi search over all readings; a state is the last two letter codes."""
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        k = 0
        while k < len(text):
            c, run = text[k], 1
            while k + run < len(text) and text[k + run] == c:
                run += 1
            if c.isalpha() and run > 2:
                options = [(c, REPEAT), (c * 2, REPEAT)]
            else:
                run = 1
                options = [(c, 0.0), *((r, SIGN) for r in READINGS.get(c, ""))]
                if c in " .-_":
                    options.append(("", GAP))
            k += run
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, path) in paths.items():
                for letters, cost in options:
                    x, y, total = a, b, score + cost
                    for byte in letters.encode():
                        code = int(CODES[byte])
                        total += self.chance[x << 10 | y << 5 | code]
                        x, y = y, code
                    if (x, y) not in following or following[x, y][0] < total:
                        following[x, y] = total, (path, letters) if letters else path
            paths = following
        _, path = max(((s + self.chance[a << 10 | b << 5], p) for (a, b), (s, p) in paths.items()), key=lambda x: x[0])
        out = []
        while path:
            path, letters = path
            out.append(letters)
        return "".join(reversed(out))


def suspicious(data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """Row, first byte and end of stretches that may hold disguised words."""
    if not len(data):
        return []
    starts, ends, first = word_spans(data, bounds)
    letter, sign = LETTER[data], SIGNS[data]
    before, after = np.append(False, letter[:-1]), np.append(letter[1:], False)
    same_next = np.append(data[1:] == data[:-1], False)
    marks = sign & (after | (before & (~same_next | PAIRED[data]) & (data != 0x21) & (data != 0x28)))
    triple = np.zeros(len(data), bool)
    triple[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    seen = np.append(0, np.cumsum(marks | triple))
    letters = np.append(0, np.cumsum(letter))
    flagged = (seen[ends] > seen[starts]) & (letters[ends] > letters[starts])
    gaps = np.append(0, np.cumsum(GAPS[data]))
    for k in np.flatnonzero(~flagged & (gaps[ends] - gaps[starts] >= 2) & (letters[ends] > letters[starts])):
        flagged[k] = SPELT.search(data[starts[k] : ends[k]].tobytes()) is not None
    single = (ends - starts == 1) & (letter | sign)[starts]
    single |= (ends - starts == 2) & (data[starts] >= 0xC3)
    row = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    out = [(int(row[k]), int(starts[k]), int(ends[k])) for k in np.flatnonzero(flagged & ~single)]
    # At least three words of one letter in a row, within one document.
    change = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    for a, b in zip(change[::2], change[1::2]):
        cuts = [int(a), *(int(x) for x in first[np.searchsorted(first, a, "right") : np.searchsorted(first, b)]), int(b)]
        out += [(int(row[x]), int(starts[x]), int(ends[y - 1])) for x, y in zip(cuts, cuts[1:]) if y - x >= 3]
    return out


def word_marks(data: np.ndarray, bounds: np.ndarray, model: LetterModel) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning, plain and restored."""
    restored = [(row, model.restore(data[a:b].tobytes().decode("utf-8", "replace").lower())) for row, a, b in suspicious(data, bounds)]
    rows, hashes = _marks(data, bounds)
    if restored:
        texts = [t.encode() + b" " for _, t in restored]
        more_rows, more = _marks(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
        rows = np.concatenate([rows, np.array([r for r, _ in restored])[more_rows]])
        hashes = np.concatenate([hashes, more])
    return rows, hashes


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plain = np.where(LETTER[data], lower_table()[data], np.uint8(0x20))
    capital = np.append(False, plain[:-1] == 0xC3) & (plain >= 0x80) & (plain <= 0x9E)
    plain = plain + capital.astype(np.uint8) * np.uint8(0x20)
    starts, ends, first = word_spans(plain, bounds)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    rows, hashes = [row], [span_hashes(plain, starts, ends)]
    for size in BEGINNINGS:
        long = ends - starts > size
        rows.append(row[long])
        hashes.append(span_hashes(plain, starts[long], starts[long] + size) ^ np.uint64(size))
    return np.concatenate(rows), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    """Marks with how much more often toxic documents have them, and how to weigh a document's strongest."""

    letters: LetterModel
    marks: np.ndarray
    weights: np.ndarray
    combine: np.ndarray

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each row being toxic."""
        rows, hashes = word_marks(data, bounds, self.letters)
        at = np.searchsorted(self.marks, hashes).clip(0, max(0, len(self.marks) - 1))
        hit = self.marks[at] == hashes if len(self.marks) else np.zeros(len(hashes), bool)
        return logistic(strongest(rows[hit], at[hit], self.weights[at[hit]], len(bounds) - 1) @ self.combine)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def strongest(rows: np.ndarray, marks: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Per row: 1, its largest mark weight, and the weights of all its different marks together (damped)."""
    out = np.zeros((count, 3))
    out[:, 0] = 1
    _, once = np.unique(rows.astype(np.int64) << 32 | marks, return_index=True)
    np.maximum.at(out[:, 1], rows[once], weights[once])
    np.add.at(out[:, 2], rows[once], np.maximum(weights[once], 0))
    out[:, 2] = np.log1p(out[:, 2])
    return out


def fit(sample: list[tuple[str, int]], letters: LetterModel) -> ToxicityModel:
    """Learn from whole texts.  A document is judged by what the others say of its marks, so chance marks do not count."""
    labels = np.array([y for _, y in sample], np.int64)
    toxic, clean = int(labels.sum()), int(len(labels) - labels.sum())
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first in range(0, len(sample), 256):
        texts = pa.array([t for t, _ in sample[first : first + 256]], pa.string())
        data, bounds = text_buffer(texts)
        r, h = word_marks(data, bounds, letters)
        pairs = np.unique(np.stack([r.astype(np.uint64), h]), axis=1) if len(r) else np.zeros((2, 0), np.uint64)
        rows.append(pairs[0].astype(np.int64) + first)
        hashes.append(pairs[1])
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    marks, at = np.unique(hashes, return_inverse=True)
    bad = np.bincount(at, labels[rows] if len(rows) else None, len(marks))
    good = np.bincount(at, minlength=len(marks)) - bad

    def weight(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.log((bad + 0.05) / (toxic + 1)) - np.log((good + 0.5) / (clean + 1))

    keep = (bad >= 2) & (weight(bad, good) > 0.5)
    used = keep[at]
    own = labels[rows[used]]
    left_out = weight(bad[at[used]] - own, good[at[used]] - (1 - own))
    inputs = strongest(rows[used], at[used], left_out, len(sample))
    combine = np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic regression with a light pull to zero
        p = logistic(inputs @ combine)
        gradient = inputs.T @ (p - labels) + 0.1 * combine
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3)
        combine = combine - np.linalg.solve(curve, gradient).clip(-2, 2)
    return ToxicityModel(letters, marks[keep], weight(bad, good)[keep], combine)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The letter model of all of ``docs``, and marks from a bounded sample that ``labels.toxic`` marks."""
    letters = LetterModel.from_counts(letter_counts(docs))
    return fit(sample_labelled(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS), letters)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is toxic.

    Null counts as the empty text, which gets a low score like any text
    without marks.  Rows and all other columns stay; a column already called
    ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            data, bounds = text_buffer(batch.column(at))
            for first, last in row_slices(bounds):
                scores = shared.value.scores(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(run, schema)


def classify_toxicity(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Per document: held-out flag, score, and 1 where the score reaches ``least``."""
    scored = score_toxicity(docs.select("doc_id", "text"), toxicity_model(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
