"""Byte-pair encoding and decoding with a tokenizer's vocabulary file.

A text is read piece by piece, as the file's split pattern cuts it.  Each piece
(it may be a word of a million letters) runs through a transducer that holds a
window of bounded length: no token is longer than the merge list's longest, so
all that can still follow depends only on the tokens that end within that
reach.  What all of these have in common is final and leaves the window at
once.  Pieces of natural text are short and repeat, so their tokens are
remembered.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm.bytetext import row_slices

#: Pieces of up to this many bytes are remembered; at most REMEMBERED of them.
SHORT = 48
REMEMBERED = 400_000
#: Tokens that the decoder turns into text at a time.
DECODED_AT_ONCE = 1 << 16
#: Stands for the rank of a pair that the merge list lacks.
NO_MERGE = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    letters = {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class MergeList:
    """Tokens, merge ranks and the reach of a byte-pair vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = ""):
        self.ids, self.suffix = vocabulary, suffix
        self.ranks = {tuple(m): k for k, m in enumerate(merges)}
        self._joined = lru_cache(maxsize=100_000)(self._stays_apart)
        self.reach = max((self.length(t) for t in vocabulary), default=1)

    def length(self, token: str) -> int:
        return max(1, len(token) - (len(self.suffix) if self.suffix and token.endswith(self.suffix) else 0))

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merge list to a bounded run of symbols: lowest rank first, from the left."""
        rank = self.ranks.get
        while len(parts) > 1:
            ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            best = ranks.index(lowest)
            pair = parts[best], parts[best + 1]
            out, k = parts[:best], best
            while k < len(parts):
                if k + 1 < len(parts) and parts[k] == pair[0] and parts[k + 1] == pair[1]:
                    out.append(pair[0] + pair[1])
                    k += 2
                else:
                    out.append(parts[k])
                    k += 1
            parts = out
        return parts

    def symbols(self, token: str) -> list[str]:
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            body = token[: -len(self.suffix)]
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def _stays_apart(self, left: str, right: str) -> bool:
        wanted = [left, right] if left else [right]
        return self.merge([*self.symbols(left), *self.symbols(right)]) == wanted

    def transduce(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of an endless run of symbols, each as soon as nothing that follows can change it.

        The last token of each prefix is the one that stays as it is beside
        the last token of the prefix before it.  The window keeps the prefixes
        within reach; a token on the way to all of them is final.
        """
        window: list[str] = []
        back = [0]
        last = [""]
        for symbol in symbols:
            window.append(symbol)
            end = len(window)
            for start in range(end - 1, max(-1, end - 1 - self.reach), -1):
                token = "".join(window[start:end])
                if token in self.ids and self._joined(last[start], token):
                    back.append(start)
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for {symbol!r}")
            if end >= 4 * self.reach:
                paths = {end - k for k in range(self.reach)}
                while len(paths) > 1:
                    farthest = max(paths)
                    paths.discard(farthest)
                    paths.add(back[farthest])
                final = paths.pop()
                if final:
                    yield from self._path(back, last, final)
                    window = window[final:]
                    back = [0, *(b - final for b in back[final + 1 :])]
                    last = last[final:]
        yield from self._path(back, last, len(window))

    @staticmethod
    def _path(back: list[int], last: list[str], end: int) -> list[str]:
        out = []
        while end > 0:
            out.append(last[end])
            end = back[end]
        return out[::-1]


class BytePairCodec:
    """Encodes and decodes as the vocabulary file says; made once in each worker."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.list = MergeList(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        steps = _flatten(spec.get("normalizer"), "normalizers")
        self.composed = any(s["type"] == "NFC" for s in steps)
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        splits = [s for s in _flatten(spec.get("pre_tokenizer"), "pretokenizers") if s["type"] == "Split"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")) if splits else regex.compile(BYTE_LEVEL_PATTERN)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}
        names = model["vocab"] | self.special
        if (spec.get("decoder") or {}).get("type") == "ByteLevel":
            values = {c: b for b, c in enumerate(self.letters)}
            spell = lambda t: t.encode() if t in self.special else bytes(values[c] for c in t)
            self.gap = b""
        else:  # without a decoder, tokens are shown as they are spelt, with spaces between
            spell, self.gap = str.encode, b" "
        self.bytes_of = [b""] * (max(names.values()) + 1)
        for name, k in names.items():
            self.bytes_of[k] = self.gap + spell(name)

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode()
        symbols = [self.letters[b] for b in raw]
        symbols[-1] += self.list.suffix
        ids = np.fromiter((self.list.ids[t] for t in self.list.transduce(symbols)), "<u4").tobytes()
        if len(raw) <= SHORT:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        out = bytearray()
        known = self.known
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out += int(self.special[part]).to_bytes(4, "little")
                continue
            if self.composed:
                part = unicodedata.normalize("NFC", part)
            if self.lower:  # letter by letter: a capital sigma has one lower-case form
                part = part.replace("Σ", "σ").lower()
            for found in self.pattern.finditer(part):
                piece = found[0]
                out += known.get(piece) or self._piece(piece)
        return bytes(out)

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids: bytes run through an incremental UTF-8 decoder, a bounded number at a time."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        table = self.bytes_of
        out = []
        for k in range(0, len(ids), DECODED_AT_ONCE):
            out.append(machine.decode(b"".join([table[i] for i in ids[k : k + DECODED_AT_ONCE].tolist()])))
        out.append(machine.decode(b"", final=True))
        return "".join(out)[len(self.gap) :]


#: Split pattern of byte-level vocabularies that state none of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


def _flatten(step: dict | None, inner: str) -> list[dict]:
    return [] if step is None else step[inner] if inner in step else [step]


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def _added(frame: DataFrame, source: str, name: str, kind: T.DataType, convert) -> DataFrame:
    """``frame`` with a column made from another, a bounded slice of rows at a time."""
    schema = T.StructType([*frame.schema.fields, T.StructField(name, kind)])
    at = frame.columns.index(source)

    def run(batches):
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
            for first, last in row_slices(bounds, 4 << 20):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, convert(part.column(at))], names=schema.names)

    return frame.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a tokenizer file that every worker can read.
    Null and empty texts get an empty value.  Rows, order within partitions
    and all other columns stay; a column already called ``ids_col`` is replaced.
    """

    def convert(column):
        encode = codec(vocabulary).encode
        return pa.array([encode(t) if t else b"" for t in column.to_pylist()], pa.binary())

    return _added(docs.drop(ids_col) if ids_col != text_col else docs, text_col, ids_col, T.BinaryType(), convert)


def decode_ids(docs: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that packed token ids stand for; null ids give an empty text."""

    def convert(column):
        decode = codec(vocabulary).decode
        return pa.array([decode(np.frombuffer(t, "<u4")) if t else "" for t in column.to_pylist()], pa.string())

    return _added(docs.drop(text_col) if ids_col != text_col else docs, ids_col, text_col, T.StringType(), convert)


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: token count, and digests of its token ids and of their decoded text."""
    coded = decode_ids(encode_texts(docs.select(id_col, text_col), vocabulary, text_col).drop(text_col), vocabulary)
    return coded.select(
        id_col,
        F.expr("cast(length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
