"""Token counts of the sections of documents, from one encoding of the whole text.

Encoding sections apart would give other tokens than the model sees.  Here a
whole document is encoded once; the byte lengths of its tokens add up to their
places in the text, and each token is given to the section that holds its
place.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm.bytetext import row_slices, text_buffer

#: How byte-level vocabularies of this kind cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in runs so long that the encoder's pattern matcher gives up on them.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Which section gets a token that reaches over a boundary.
RULES = ("first", "last", "most")


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def encode_whole(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of a text of any kind, long runs of white space included.

    The pattern cuts such a run before its last character, which belongs to
    what follows; so the parts can be encoded apart.
    """
    tokens, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode_ordinary(text[at : run.start()])
        tokens += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + encoding.encode_ordinary(text[at:])


def attribute(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, for sections ``edges[k]:edges[k + 1]`` that cover the text.

    ``first`` gives a crossing token to the section of its first byte,
    ``last`` to that of its last byte, ``most`` to the one with most of its
    bytes (the earliest on a tie).
    """
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, ends - 1, side="right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    out = first.copy()
    for k in np.flatnonzero(last > first):
        inner = edges[first[k] : last[k] + 2].clip(starts[k], ends[k])
        out[k] += int(np.argmax(np.diff(inner)))
    return out


def count_section_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "first") -> DataFrame:
    """One row per row of ``docs``: id, ``n_tokens``, ``section_tokens``, ``n_crossing``.

    A section is a line with its line feed; ``section_tokens`` lists the
    tokens of each, in order, and adds up to ``n_tokens``.  ``n_crossing``
    counts tokens that reach over a boundary; ``rule`` says who gets them.
    Null and empty texts have no sections, and an empty table gives an empty
    result.  Very long texts are encoded whole.  ``vocabulary`` is the path of a
    byte-level rank file that every worker can read.  Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    long = T.LongType()
    schema = T.StructType([source.schema["id"], T.StructField("n_tokens", long), T.StructField("section_tokens", T.ArrayType(long)), T.StructField("n_crossing", long)])

    def count(batches):
        encoding, lengths = _encoder(vocabulary)
        for batch in batches:
            data, bounds = text_buffer(batch.column(1))
            for low, high in row_slices(bounds):
                totals, sections, crossing = [], [], []
                for row, text in zip(range(low, high), batch.column(1).slice(low, high - low).to_pylist()):
                    ends = np.cumsum(lengths[np.array(encode_whole(encoding, text or ""), np.int64)])
                    raw = data[bounds[row] : bounds[row + 1]]
                    edges = np.unique(np.concatenate([[0], np.flatnonzero(raw == 10) + 1, [len(raw)]]))
                    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                    owner = attribute(starts, ends, edges, rule)
                    totals.append(len(ends))
                    sections.append(np.bincount(owner, minlength=len(edges) - 1) if len(raw) else np.zeros(0, np.int64))
                    crossing.append(int((np.searchsorted(edges, ends - 1, side="right") > np.searchsorted(edges, starts, side="right")).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(totals, pa.int64()), pa.array(sections, pa.list_(pa.int64())), pa.array(crossing, pa.int64())],
                    names=["id", "n_tokens", "section_tokens", "n_crossing"],
                )

    return source.mapInArrow(count, schema).withColumnRenamed("id", id_col)
