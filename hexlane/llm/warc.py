"""Web archives (WARC): write pages as records, and read records back whole.

Equal payloads are stored once; later ones refer to the first as revisits. Records
above a size are split into segments. The reader groups continuation segments by
their origin record, puts them in order, verifies the total length and decodes the
chunked transfer framing. Archives are written and read through Spark's own file
access, so they may lie in any store that it reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexlane.session import ship_package, stage

RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 5_000


def payload_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_text(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that don't part a UTF-8 character."""
    start = 0
    while start < len(data):
        end = min(len(data), start + size)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end]
        start = end


def chunked(data: bytes, size: int) -> bytes:
    """HTTP chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in split_text(data, size)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The content of chunked framing; raises ValueError where it is broken off or malformed."""
    found, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(found)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as its header says")
        found.append(body[end + 2 : at])
        at += 2


def _record(kind: str, name: str, block: bytes, **fields: str | int | None) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>"} | {k.replace("_", "-"): v for k, v in fields.items()} | {"Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in head.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def page_records(name: str, page_id: object, url: str | None, html: bytes, first: object, first_url: str | None, date: str, segment: int, chunk: int) -> Iterator[bytes]:
    """The records of a page, without the line ends that close them; ``first`` is the page it repeats, if any.

    ``name`` is the record's own. The page's id stands in a header of its own, as several
    pages may have the same or none.
    """
    about = {"Page_ID": page_id, "WARC_Date": date, "WARC_Target_URI": url, "WARC_Payload_Digest": f"sha1:{payload_digest(html)}", "Content_Type": "application/http;msgtype=response"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        yield _record("revisit", name, http + b"Content-Length: %d\r\n\r\n" % len(html), **about, Refers_To_Page_ID=first, WARC_Refers_To_Target_URI=first_url,
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(html, chunk)
    pieces = list(split_text(block, segment))
    if len(pieces) == 1:
        yield _record("response", name, block, **about)
        return
    yield _record("response", name, pieces[0], **about, WARC_Segment_Number=1)
    for i, piece in enumerate(pieces[1:], 2):
        total = len(block) if i == len(pieces) else None
        yield _record("continuation", f"{name}:{i}", piece, WARC_Date=date, WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=i, WARC_Segment_Total_Length=total)


def write_archives(pages: DataFrame, path: str, date: str, least_revisit: int = 0, segment: int = 32 << 10, chunk: int = 8 << 10) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped archives; a null html is an empty payload.

    Of equal payloads of at least ``least_revisit`` bytes the one with the smallest
    page_id is stored, the others revisit it. Rows that repeat that id too, and rows
    without one, are stored as well.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    named = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("_digest"))
    shared = named.where(F.octet_length("html") >= least_revisit).groupBy("_digest").agg(
        F.min("page_id").alias("_first"), F.min_by("url", "page_id").alias("_first_url"), F.count("*").alias("_n"))
    groups = stage(shared.where("_n > 1").drop("_n"), "payload-groups")
    revisits = F.when(F.col("page_id") > F.col("_first"), F.col("_first")).alias("first")
    rows = named.join(groups, "_digest", "left").select("page_id", "url", "html", revisits, "_first_url")
    crawl = uuid.uuid4()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        names = (f"urn:uuid:{uuid.uuid5(crawl, f'{task}.{i}')}" for i in count())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                columns = [c.to_pylist() for c in batch.slice(at, 500).columns]
                yield pa.RecordBatch.from_pydict({"value": pa.array([r for row in zip(*columns, strict=True) for r in page_records(next(names), *row, date, segment, chunk)], pa.binary())})

    lines = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, by their stated lengths."""
    with gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a record doesn't begin where the one before it ends")
            head = {}
            while (line := archive.readline().strip()) and b":" in line:
                name, _, value = line.decode().partition(":")
                head[name.lower()] = value.strip()
            block = archive.read(int(head["content-length"]))
            if len(block) != int(head["content-length"]):
                raise ValueError("the archive is broken off")
            yield head, block


def http_payload(block: bytes) -> tuple[bytes, dict[str, str]]:
    """The decoded body of an HTTP response, and its headers."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
    return unchunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body, fields


FIELDS = "record_id string, record_type string, page_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _described(head: dict[str, str], block: bytes) -> tuple:
    payload, http = http_payload(block)
    revisit = head["warc-type"] == "revisit"
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload)
    size = int(http.get("content-length", 0)) if revisit else len(payload)
    bare = lambda k: head[k].strip("<>") if k in head else None
    return bare("warc-record-id"), head["warc-type"], head.get("page-id"), head.get("warc-target-uri"), head.get("refers-to-page-id"), size, digest, None if revisit else payload


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names = [x.split() for x in fields.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[k]) for i, (_, k) in enumerate(names)], [n for n, _ in names])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in a folder, segments put together.

    ``page_id`` and ``refers_to`` are the ids of the page and of the one it repeats, as text.
    ``payload`` is the decoded body, null for revisits, whose size and digest are those of
    the full payload they stand for. A record with a missing segment or a wrong total
    length raises an error.
    """
    ship_package(spark)
    archives = spark.read.format("binaryFile").load(path).select("content")
    parts = "origin string, number long, total long, head string, block binary"

    def rows(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
        fields, found, held = parts if segmented else FIELDS, [], 0
        for batch in batches:
            for content in batch.column(0):
                for head, block in parse_archive(content.as_py()):
                    if ("warc-segment-number" in head) != segmented or head["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    if segmented:
                        origin = head.get("warc-segment-origin-id", head["warc-record-id"])
                        total = head.get("warc-segment-total-length")
                        about = "\n".join(f"{k}:{v}" for k, v in head.items()) if head["warc-type"] != "continuation" else None
                        found.append((origin, int(head["warc-segment-number"]), int(total) if total else None, about, block))
                    else:
                        found.append(_described(head, block))
                    held += len(block)
                    if held > 1 << 23:
                        yield _batch(found, fields)
                        found, held = [], 0
        yield _batch(found, fields)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segments = sorted(batch.column(0)[row].as_py(), key=lambda s: s["number"])
                block = b"".join(s["block"] for s in segments)
                if [s["number"] for s in segments] != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(block):
                    raise ValueError("a segmented record isn't complete")
                yield _batch([_described(dict(x.split(":", 1) for x in segments[0]["head"].split("\n")), block)], FIELDS)

    whole = archives.mapInArrow(lambda b: rows(b, False), FIELDS)
    segments = archives.mapInArrow(lambda b: rows(b, True), parts)
    by_origin = segments.groupBy("origin").agg(F.collect_list(F.struct("number", "total", "head", "block")).alias("segments"))
    return whole.unionByName(by_origin.select("segments").mapInArrow(joined, FIELDS))
