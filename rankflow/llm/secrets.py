"""Secrets in source code, configuration and prose.

Three plain patterns find assignments to well-known names, access key ids and
long hexadecimal strings.  An assignment-aware pass adds what they miss: it
reads lines of code and configuration as pairs of a name and a literal,
follows names that are set from other names, and judges each literal by the
most sensitive name it reaches and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.llm.bytetext import row_slices, text_buffer


class Span(NamedTuple):
    kind: str
    start: int
    end: int


#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: One name and what it is set to: a quoted literal, a reference, or a bare value.
#: A run of name characters is read once, from its start, so that a line takes
#: time in proportion to its length.
PAIR = re.compile(
    r"""(?<![\w$.-])[\d.-]*+(?P<name>[A-Za-z_$][\w$.-]*+)["'\]]?\s{0,8}(?::[ \t]*[A-Za-z_][\w.\[\]]*[ \t]*=|:=|=>|=(?!=)|:)[ \t]*
        (?:(?P<prefix>[A-Za-z]{0,2})(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*)(?P=quote)
          |\$?\{?(?P<bare>[A-Za-z0-9_$.+/=@!%^&*~-]+)\}?)""",
    re.ASCII | re.VERBOSE,
)
CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")
PARTS = re.compile(r"[a-z0-9]+")

#: How sensitive a part of a name makes what it is set to.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "passcode": 1.0, "pass": 0.7,
    "secret": 1.0, "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8,
    "privatekey": 1.0, "accesskey": 1.0, "signingkey": 1.0, "encryptionkey": 1.0, "masterkey": 1.0, "clientkey": 0.8,
    "auth": 0.6, "authorization": 0.8, "cookie": 0.5, "dsn": 0.5, "salt": 0.5, "key": 0.3,
}
#: A literal is reported when its score reaches this.
REPORTED = 0.55
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|changeme|example|placeholder|none|null|true|false|undefined|your[-_ ].*|<.*>|\$\{.*\}|\{\{.*\}\})$")


def name_weight(name: str) -> float:
    """How sensitive a name is: its parts alone and joined with their neighbours."""
    parts = PARTS.findall(CAMEL.sub("_", name).lower())
    return max([SENSITIVE.get(p, 0.0) for p in [*parts, *(a + b for a, b in zip(parts, parts[1:]))]], default=0.0)


def randomness(value: str) -> float:
    """0 for a repeated letter or a plain word, near 1 for a random string of 20 characters."""
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, bits / 4.3 * (0.55 + 0.15 * classes))


def sensitive_literals(text: str) -> list[Span]:
    """Literals that end up under sensitive names, wherever they are written."""
    literals: list[tuple[int, int, str]] = []
    weights: list[float] = []
    holds: dict[str, int] = {}
    at = 0
    while True:
        signs = [k for k in (text.find("=", at), text.find(":", at)) if k >= 0]
        if not signs:
            break
        sign = min(signs)
        begin, end = text.rfind("\n", 0, sign) + 1, text.find("\n", sign)
        end = len(text) if end < 0 else end
        for m in PAIR.finditer(text, max(begin, at), end):
            weight, bare = name_weight(m["name"]), m["bare"]
            if bare is not None and bare in holds:
                known = holds[bare]
                weights[known] = max(weights[known], weight)
            else:
                group = "quoted" if bare is None else "bare"
                known = len(literals)
                literals.append((m.start(group), m.end(group), m[group]))
                weights.append(weight)
            holds[m["name"]] = known
        at = end + 1
    return [
        Span("literal", s, e)
        for (s, e, value), weight in zip(literals, weights)
        if weight and len(value) >= 6 and not PLACEHOLDER.match(value) and weight * (0.35 + 0.65 * randomness(value)) >= REPORTED
    ]


def find_secrets(text: str) -> list[Span]:
    """All spans of a text, by start and then kind, in code points; a literal inside a plain span is not repeated."""
    spans = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [Span("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        plain = sorted((s.start, s.end) for s in spans)
        reach = 0
        k = 0
        for s in sensitive_literals(text):
            while k < len(plain) and plain[k][0] <= s.start:
                reach = max(reach, plain[k][1])
                k += 1
            if s.end > reach:
                spans.append(s)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``secrets``, an array of (kind, start, end).

    Offsets count code points and ends are exclusive.  Null and empty texts
    have no secrets, and an empty table gives an empty result.  Long texts and
    lines are read whole, in time in proportion to their length.  Other columns
    are ignored.
    """
    spans = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("secrets", spans)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            _, bounds = text_buffer(batch.column(1))
            for first, last in row_slices(bounds, 4 << 20):
                found = [[s._asdict() for s in find_secrets(t or "")] for t in batch.column(1).slice(first, last - first).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(found, kind)], names=["id", "secrets"])

    return source.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def secret_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: spans of each plain kind, a digest of them, and all spans as text."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    plain = F.filter("secrets", lambda s: s["kind"] != "literal")
    return scan_secrets(docs, id_col, text_col).select(
        id_col, count("assign"), count("access"), count("hex"), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), count("literal")
    )
