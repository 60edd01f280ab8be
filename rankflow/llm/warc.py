"""Web archives: writing pages as WARC records and reading damaged archives back.

The reader trusts a record only if its header, length, end and payload digest
hold together.  Where they do not, it looks for the next place at which a
version line or a compressed member begins, carries on from there and reports
the bytes between.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.llm.components import saved
from rankflow.settings import new_run_dir

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
#: Payloads shorter than this are always written in full.
REVISIT_FROM = 1000
#: Payload bytes that an archive file holds at most, unless it holds a single page.
FILE_BYTES = 64 << 20
#: Pages of similar size share files; each class of sizes reaches this many times further than the last.
SIZE_STEP = 16
#: Bytes of decompressed records passed on at a time.
BATCH_BYTES = 8 << 20


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``folder``, which must be new.

    The payload is the html in UTF-8; null counts as empty.  Of equal payloads
    of at least 1000 bytes the row with the largest page_id is written in full
    and the others as revisits of it.  Rows that repeat that id are each
    written in full, as are rows whose equals have no id.  Other columns are
    ignored, and an empty table writes an archive without records.  Files hold
    pages of similar size and at most 64 MB of them, or one larger page.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("sha1", F.sha1("payload"))
    # SHA-256 beside SHA-1 tells payloads apart; only repeated ones are kept, so this is small or shuffled by key.
    same = F.sha2("payload", 256)
    repeated = rows.where(F.length("payload") >= REVISIT_FROM).groupBy(same.alias("same")).agg(F.max("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").select("same", "first_id")
    repeated = saved(repeated, new_run_dir(pages.sparkSession, "repeated-payloads"))
    # Payloads that are never compared get keys of their own, so that they spread over tasks.
    alone = F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), "sha1"))
    placed = rows.withColumn("same", F.when(F.length("payload") >= REVISIT_FROM, same).otherwise(alone)).join(repeated, "same", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    crlf = "\r\n"
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    size = F.length("payload").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{crlf}Content-Type: text/html; charset=utf-8{crlf}Content-Length: "), size, F.lit(crlf * 2))
    head = F.concat(
        F.lit(f"WARC/1.1{crlf}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{crlf}WARC-Record-ID: "),
        name(F.col("page_id")),
        F.lit(f"{crlf}WARC-Date: 1970-01-01T00:00:00Z{crlf}WARC-Target-URI: "),
        F.regexp_replace("url", r"[\x00-\x20\x7f]", ""),
        F.when(revisit, F.concat(F.lit(f"{crlf}WARC-Refers-To: "), name(F.col("first_id")), F.lit(f"{crlf}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit(f"{crlf}WARC-Payload-Digest: sha1:"),
        F.col("sha1"),
        F.lit(f"{crlf}Content-Type: application/http; msgtype=response{crlf}Content-Length: "),
        (F.length(http) + F.when(revisit, 0).otherwise(F.length("payload"))).cast("string"),
        F.lit(crlf * 2),
        http,
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    # The text writer ends each value with a line feed, the last byte of a record.
    records = placed.select(F.concat(head, body, F.lit("\r\n\r")).alias("value"), F.length("payload").alias("size"))
    largest = rows.agg(F.max(F.length("payload"))).first()[0] or 0
    low, high = -1, FILE_BYTES // SIZE_STEP**3
    while low < largest or low < 0:
        records.where((F.col("size") > low) & (F.col("size") <= high)).select("value").write.option("maxRecordsPerFile", max(1, FILE_BYTES // max(1, high))).text(f"{folder}/up-to-{high}")
        low, high = high, max(1, high) * SIZE_STEP


class Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    start: int
    end: int
    reason: str


def _parse(data: bytes, at: int) -> tuple[Record | None, str]:
    """The record at a place, or why there is none."""
    if data[at : at + len(VERSION)] != VERSION:
        return None, "no version line"
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        return None, "header without end"
    lines = data[at:head_end].split(b"\r\n")[1:]
    if any(b":" not in x for x in lines):
        return None, "broken header line"
    headers = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in (x.partition(b":") for x in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None, "no content length"
    begin = head_end + 4
    end = begin + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None, "record without end"
    record = Record(at, end + 4, headers, data[begin:end])
    declared = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and declared.startswith("sha1:") and len(declared) == 45 and hashlib.sha1(payload(record)).hexdigest() != declared[5:]:
        return None, "payload digest differs"
    return record, ""


def payload(record: Record) -> bytes:
    """The block without its HTTP header."""
    if "application/http" not in record.headers.get("content-type", ""):
        return record.block
    return record.block.partition(b"\r\n\r\n")[2]


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """One compressed member and where it ends; raises zlib.error if it is damaged or cut off."""
    machine = zlib.decompressobj(wbits=31)
    out = machine.decompress(memoryview(data)[at:])
    if not machine.eof:
        raise zlib.error("member cut off")
    return out, len(data) - len(machine.unused_data)


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """All sound records of an archive, plain or compressed by record, and the gaps between them.

    Places count bytes of the file; the records of a compressed member carry the member's place.
    """
    at = 0
    while at < len(data):
        reason = ""
        if data[at : at + 3] == MEMBER:
            try:
                inner, end = _member(data, at)
            except zlib.error as e:
                reason = f"damaged member: {e}"
            else:
                for found in salvage(inner):
                    yield found._replace(start=at, end=end)
                at = end
                continue
        else:
            record, reason = _parse(data, at)
            if record:
                yield record
                at = record.end
                continue
        following = [k for k in (data.find(VERSION, at + 1), data.find(MEMBER, at + 1)) if k >= 0]
        while following:  # the next place from which something sound can be read
            place = min(following)
            if data[place : place + 3] == MEMBER:
                try:
                    _member(data, place)
                    break
                except zlib.error:
                    pass
            elif _parse(data, place)[0]:
                break
            following = [k for k in (data.find(VERSION, place + 1), data.find(MEMBER, place + 1)) if k >= 0]
        end = min(following) if following else len(data)
        yield Gap(at, end, reason)
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Everything found in the archive files under ``path``, one row per record or gap.

    ``file``, ``start``, ``end``; for records ``record_type``, ``record_id``,
    ``refers_to``, ``uri``, ``declared_digest``, ``payload_bytes`` (of the full
    payload, also for revisits) and ``payload`` (null for revisits); for
    quarantined bytes only ``gap``, the reason.  A file is read as a whole, so it
    must be smaller than 2 GB; those of ``write_archives`` are.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    names = ["file", "start", "end", "record_type", "record_id", "refers_to", "uri", "declared_digest", "payload_bytes", "payload", "gap"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]

    def row(name: str, found: Record | Gap) -> tuple:
        if isinstance(found, Gap):
            return (name, found.start, found.end, *[None] * 7, found.reason)
        h = found.headers
        revisit = h.get("warc-type") == "revisit"
        body = payload(found)
        size = len(body)
        if revisit:
            http = dict(x.lower().split(b":", 1) for x in found.block.split(b"\r\n") if b":" in x)
            size = int(http.get(b"content-length", b"0"))
        return (name, found.start, found.end, h.get("warc-type"), h.get("warc-record-id"), h.get("warc-refers-to"), h.get("warc-target-uri"), h.get("warc-payload-digest"), size, None if revisit else body, None)

    def read(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                name, rows, held = batch.column(0)[k].as_py(), [], 0
                for found in salvage(batch.column(1)[k].as_py()):
                    rows.append(row(name, found))
                    held += len(rows[-1][9] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return files.mapInArrow(
        read, "file string, start long, end long, record_type string, record_id string, refers_to string, uri string, declared_digest string, payload_bytes long, payload binary, gap string"
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and list what reading them back gives."""
    folder = new_run_dir(pages.sparkSession, "archives")
    write_archives(pages, folder)
    number = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return (
        read_archives(pages.sparkSession, folder)
        .where("gap is null")
        .select(
            number("record_id").alias("page_id"),
            "payload_bytes",
            F.when(F.col("record_type") == "revisit", F.substring("declared_digest", 6, 40)).otherwise(F.sha1("payload")).alias("payload_digest"),
            "record_type",
            number("refers_to").alias("refers_to"),
        )
    )
