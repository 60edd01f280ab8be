"""Conversations as training sequences: token ids with a mask of what to learn.

Each turn is ``<|turn|>role<|text|>text<|end|>``.  Role and text are encoded
apart, and the three markers are spliced in as reserved ids above the
vocabulary, so nothing that a person writes can become a marker.  The text
form of a sequence stays unambiguous too: control strings inside a role or a
text get a backslash after their first character, and one more if they have
some already.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MARKERS = (TURN, TEXT, END)
#: Control strings of this and other chat templates, in two parts: the first character and the rest.
CONTROL = r"([<\[])(\\*)(\|(?:turn|text|end|im_start|im_end|startoftext|endoftext|eot_id|start_header_id|end_header_id)\|>|/?s>|<?/?SYS>>|/?INST\])"
#: A sequence is cut into pieces of about this many tokens, so that a conversation of any length fits.
PIECE = 1 << 20
#: Role whose texts the model learns.
LEARNED = "assistant"


def escape(text: str) -> str:
    return regex.sub(CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return regex.sub(CONTROL.replace(r"(\\*)", r"\\(\\*)"), r"\1\2\3", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def marker_ids(tokenizer: Tokenizer) -> dict[str, int]:
    """Ids reserved for the markers: the first ones above the vocabulary."""
    return {m: tokenizer.get_vocab_size() + k for k, m in enumerate(MARKERS)}


def inside(ids: np.ndarray, opens: int, closes: int, open_before: int = 0) -> np.ndarray:
    """Whether each place lies between an opening and its closing id: a prefix sum of both."""
    opened = (ids == opens).astype(np.int8)
    closed = (ids == closes).astype(np.int8)
    return (open_before + np.cumsum(opened, dtype=np.int64) - np.cumsum(closed, dtype=np.int64) - opened) > 0


def assemble(turns: list[tuple[str, str]], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of whole turns, each (role, text)."""
    marks = marker_ids(tokenizer)
    segments = tokenizer.encode_batch([escape(s) for turn in turns for s in turn], add_special_tokens=False)
    parts, learned = [], []
    for k, (role, _) in enumerate(turns):
        name, text = segments[2 * k].ids, segments[2 * k + 1].ids
        parts.append(np.array([marks[TURN], *name, marks[TEXT], *text, marks[END]], np.int32))
        learned.append(np.full(len(parts[-1]), role == LEARNED))
    ids = np.concatenate(parts)
    return ids, inside(ids, marks[TEXT], marks[END]) & np.concatenate(learned)


def format_conversations(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Training sequences of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Returns ``conv_id``, ``piece`` (from 0), ``token_ids`` and ``loss_mask``
    (true on the tokens of assistant texts).  A sequence longer than a million
    tokens comes in several pieces that end between turns.  Turns follow each
    other by ``turn``, then role and text; repeated rows are repeated turns,
    and null roles and texts count as empty.  An empty table gives no
    sequences.  ``vocabulary`` is the path of a byte-level tokenizer file.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = T.StructType([rows.schema["conv_id"], T.StructField("piece", T.LongType()), T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("loss_mask", T.ArrayType(T.BooleanType()))])

    def build(batches):
        tokenizer = _tokenizer(vocabulary)
        key, piece, ids, mask, held = None, 0, [], [], 0

        def row(conv_id):
            return pa.RecordBatch.from_arrays(
                [pa.array([conv_id], kind), pa.array([piece]), pa.array([np.concatenate(ids)], pa.list_(pa.int32())), pa.array([np.concatenate(mask)], pa.list_(pa.bool_()))],
                names=schema.names,
            )

        for batch in batches:
            kind = batch.column(0).type
            keys, roles, texts = (batch.column(c).to_pylist() for c in (0, 2, 3))
            first = 0
            while first < len(keys):
                last = first + 1
                while last < len(keys) and keys[last] == keys[first] and last - first < 256:
                    last += 1
                if ids and (keys[first] != key or held >= PIECE):
                    yield row(key)
                    piece, ids, mask, held = (piece + 1 if keys[first] == key else 0), [], [], 0
                key = keys[first]
                got, learn = assemble(list(zip(roles[first:last], texts[first:last])), tokenizer)
                ids.append(got)
                mask.append(learn)
                held += len(got)
                first = last
        if ids:
            yield row(key)

    return ordered.mapInArrow(build, schema)


def read_back(sequences: DataFrame, vocabulary: str) -> DataFrame:
    """What sequences say, read from their token ids and masks alone.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, line feed, text,
    line feed of each turn; ``loss_chars`` and ``loss_sha256`` of all text
    under the mask; ``formatted_chars`` of the sequence as text.
    """
    long, string = T.LongType(), T.StringType()
    schema = T.StructType([sequences.schema["conv_id"], T.StructField("n_turns", long), T.StructField("turns_sha256", string), T.StructField("loss_chars", long), T.StructField("loss_sha256", string), T.StructField("formatted_chars", long)])
    ordered = sequences.repartition("conv_id").sortWithinPartitions("conv_id", "piece")

    def read(batches):
        tokenizer = _tokenizer(vocabulary)
        marks = marker_ids(tokenizer)
        key, state = None, None

        def row():
            turns, all_turns, learned, loss, written = state
            values = [key, turns, all_turns.hexdigest(), learned, loss.hexdigest(), written]
            return pa.RecordBatch.from_arrays([pa.array([values[0]], kind), *(pa.array([v]) for v in values[1:])], names=schema.names)

        for batch in batches:
            kind = batch.column(0).type
            for k in range(batch.num_rows):
                conv_id = batch.column(0)[k].as_py()
                if state is None or conv_id != key:
                    if state is not None:
                        yield row()
                    key, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column(2)[k].values.to_numpy()
                mask = batch.column(3)[k].values.to_numpy(zero_copy_only=False)
                begins, texts, ends = (np.flatnonzero(ids == marks[m]) for m in MARKERS)
                segments = [ids[a + 1 : b] for s in zip(begins, texts, ends) for a, b in zip(s, s[1:])]
                plain = tokenizer.decode_batch([s.tolist() for s in segments], skip_special_tokens=False)
                learn = tokenizer.decode_batch([ids[a:b][mask[a:b]].tolist() for a, b in zip(texts, ends)], skip_special_tokens=False)
                for role, text, under in zip(plain[::2], plain[1::2], learn):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    under = unescape(under)
                    state[2] += len(under)
                    state[3].update(under.encode())
                    state[4] += len(role) + len(text) + sum(map(len, MARKERS))
        if state is not None:
            yield row()

    return ordered.mapInArrow(read, schema)
