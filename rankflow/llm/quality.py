"""A small convolutional network over bytes that judges the quality of a text.

Every byte becomes a short learned vector.  Learned filters look at
overlapping chunks of the whole text; of each filter the strongest answer
counts, and these answers combine into one probability.  One more input says
whether the last few bytes repeat what stood shortly before, which no filter
over a single chunk could see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm.bytetext import row_slices, text_buffer
from rankflow.llm.labelled import held_out, sample_labelled

#: Bytes of a chunk, and from one chunk to the next.
CHUNK, STEP = 16, 8
#: Learned values per byte, and filters.
WIDTH, FILTERS = 7, 24
#: A byte repeats if it and the five before it also stood up to this many bytes earlier.
REPEAT_WITHIN = 32
#: Labelled documents to learn from at most, and their characters together.
SAMPLE_ROWS, SAMPLE_CHARS = 2000, 5_000_000
EPOCHS, BATCH, RATE = 10, 32, 0.01


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where the last six bytes also stood 2 to 32 bytes earlier."""
    out = np.zeros(len(data), bool)
    for lag in range(2, REPEAT_WITHIN + 1):
        if len(data) < lag + 6:
            break
        same = data[lag:] == data[:-lag]
        pairs = same[1:] & same[:-1]
        out[lag + 5 :] |= pairs[4:] & pairs[2:-2] & pairs[:-4]
    return out.astype(np.float32)


@dataclass
class ByteNetwork:
    """Byte vectors, filters with their offsets, and the weights that combine the filters' answers."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 11) -> ByteNetwork:
        r = np.random.default_rng(seed)
        size = CHUNK * (WIDTH + 1)
        return cls(*(a.astype(np.float32) for a in (r.normal(0, 0.5, (256, WIDTH)), r.normal(0, size**-0.5, (size, FILTERS)), np.zeros(FILTERS), r.normal(0, 0.3, FILTERS), np.ones(1))))

    def chunks(self, data: np.ndarray, repeated: np.ndarray | None = None) -> np.ndarray:
        """Inputs of all overlapping chunks; the text is filled up with zero bytes to whole chunks."""
        count = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
        full = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
        full[: len(data)] = data
        inputs = np.empty((len(full), WIDTH + 1), np.float32)
        inputs[:, :WIDTH] = self.embedding[full]
        inputs[:, WIDTH] = repeats(full) if repeated is None else repeated[: len(full)]
        return np.lib.stride_tricks.sliding_window_view(inputs.ravel(), CHUNK * (WIDTH + 1))[:: STEP * (WIDTH + 1)]

    def strongest(self, data: np.ndarray, repeated: np.ndarray | None = None, at_once: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer over the whole text, and the chunk that gave it."""
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for first in range(0, max(1, len(data) - CHUNK + STEP), at_once):  # slices overlap, so no chunk is lost
            part = slice(first, first + at_once + CHUNK - STEP)
            answers = self.chunks(data[part], None if repeated is None else repeated[first:]) @ self.filters
            top = answers.argmax(0)
            value = answers[top, np.arange(FILTERS)]
            where = np.where(value > best, top + first // STEP, where)
            best = np.maximum(best, value)
        return np.maximum(best + self.offsets, 0), where

    def score(self, data: np.ndarray) -> float:
        """Probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.strongest(data)[0] @ self.weights + self.bias[0], -30, 30))))


def fit(sample: list[tuple[str, int]], seed: int = 11) -> ByteNetwork:
    """Learn a network from whole texts; without both labels it answers with the share of label 1."""
    net, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    labels = np.array([y for _, y in sample])
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        net.weights[:] = 0
        net.bias[:] = np.log(share / (1 - share))
        return net
    texts = [np.frombuffer(t.encode(), np.uint8) for t, _ in sample]
    repeated = [repeats(np.pad(t, (0, CHUNK + STEP))) for t in texts]
    parts = [net.embedding, net.filters, net.offsets, net.weights, net.bias]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    every = np.arange(FILTERS)
    epochs = max(EPOCHS, min(100, 12_000 // len(texts)))
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            grads = [np.zeros_like(p) for p in parts]
            rows = order[at : at + BATCH]
            for row in rows:
                data = texts[row]
                answers, where = net.strongest(data, repeated[row])
                error = 1 / (1 + np.exp(-np.clip(answers @ net.weights + net.bias[0], -30, 30))) - labels[row]
                back = np.where(answers > 0, error * net.weights, 0).astype(np.float32)
                places = where[:, None] * STEP + np.arange(CHUNK)
                taken = np.pad(data, (0, CHUNK + STEP))[places]
                inputs = np.concatenate([net.embedding[taken], repeated[row][places][:, :, None]], 2).reshape(FILTERS, -1)
                grads[1] += inputs.T * back
                grads[2] += back
                grads[3] += error * answers
                grads[4] += error
                to_bytes = (net.filters.T * back[:, None]).reshape(FILTERS, CHUNK, WIDTH + 1)[every, :, :WIDTH]
                np.add.at(grads[0], taken, to_bytes)
            step += 1
            rate = RATE * (1 - epoch / epochs) + 0.001
            for k, p in enumerate(parts):
                g = grads[k] / len(rows) + 1e-4 * p
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                p -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-7)
    return net


def score_quality(docs: DataFrame, net: ByteNetwork, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good, from its bytes alone.

    Null counts as the empty text, which gets a score like any other.  Rows
    and all other columns stay; a column already called ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        net = shared.value
        for batch in batches:
            data, bounds = text_buffer(batch.column(at))
            for first, last in row_slices(bounds):
                scores = [net.score(data[a:b]) for a, b in zip(bounds[first:last], bounds[first + 1 : last + 1])]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=schema.names)

    return docs.mapInArrow(run, schema)


def quality_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit a network on a bounded sample of ``docs`` that ``labels.quality`` marks."""
    return fit(sample_labelled(docs, labels, "quality", SAMPLE_ROWS, SAMPLE_CHARS))


def classify_quality(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Per document: held-out flag, score, and 1 where the score reaches ``least``."""
    scored = score_quality(docs.select("doc_id", "text"), quality_network(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
