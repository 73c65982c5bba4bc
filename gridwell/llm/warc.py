"""Web archives (WARC 1.1): writing pages, and reading them back from records that may be segmented.

A page becomes an HTTP response in chunked transfer framing.  Blocks too long
for one record go on in continuation records, which the reader groups by their
origin, orders by segment number, checks against the stated total length and
joins before it takes the framing off.  Pages whose payload another page holds
already are written as revisits without a payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwell.session import configure

CHUNK_BYTES = 8192
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("origin string, segment int, total long, record_type string, page_id long, url string, refers_to long, "
          "payload_bytes long, payload_digest string, block binary")
ASSEMBLED = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
             "whole boolean, payload binary")


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts]) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; ValueError if the framing is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) != size or body[at - 2:at] != b"\r\n":
            raise ValueError("a chunk is cut short")


def headers(fields: dict[str, object]) -> bytes:
    clean = {k: str(v).replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items() if v is not None}
    return "".join(f"{k}: {v}\r\n" for k, v in clean.items()).encode("utf-8", "replace") + b"\r\n"


def parsed_headers(data: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in data.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {k.strip().lower(): v.strip() for k, v in pairs}


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def page_records(serial: int, page: dict, date: str, segment_bytes: int) -> list[bytes]:
    """The records of one page, each without the two line ends that follow it."""
    name = f"<urn:page:{page['page_id']}:{serial}>"
    common = {"WARC-Date": date, "WARC-Target-URI": page["url"], "Page-ID": page["page_id"],
              "WARC-Payload-Digest": "sha1:" + base32_sha1(page["digest"])}
    kind = {"Content-Type": "application/http;msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["revisits"]:
        block = status + b"Content-Length: %d\r\n\r\n" % page["size"]
        return [b"WARC/1.1\r\n" + headers({
            "WARC-Type": "revisit", "WARC-Record-ID": name, **common, "WARC-Profile": REVISIT_PROFILE,
            "Refers-To-Page": page["first"], **kind, "Content-Length": len(block)}) + block]
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(page["payload"])
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    out = []
    for k, part in enumerate(parts, 1):
        fields = {"WARC-Type": "response", "WARC-Record-ID": name, **common, **kind} if k == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{k}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = k
            fields["WARC-Segment-Total-Length"] = len(block) if k == len(parts) else None
        out.append(b"WARC/1.1\r\n" + headers({**fields, "Content-Length": len(part)}) + part)
    return out


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 16,
                   records_per_file: int = 2048, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to gzip archives under ``path``.

    The payload is the html in UTF-8, empty for a null.  Of pages with equal
    payloads of at least ``min_revisit_bytes`` bytes the one with the smallest
    page_id is the response and the others revisit it; rows that repeat that
    page_id are responses too.  Null ids and urls are left out of a record.  An
    archive holds at most ``records_per_file`` records of ``segment_bytes``
    each, so that a reader can hold any file in memory.
    """
    configure(pages.sparkSession)
    held = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    held = held.withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload").cast("long")})
    first = (held.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where((F.col("copies") > 1) & F.col("first").isNotNull()).drop("copies"))
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    marked = held.join(first, ["digest", "size"], "left").select(
        "page_id", "url", "digest", "size", "first", revisits.alias("revisits"),
        F.when(~revisits, F.col("payload")).alias("payload"), F.monotonically_increasing_id().alias("serial"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512).to_pylist()
                records = [r for page in rows for r in page_records(page["serial"], page, date, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    conf, rows_key = pages.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(rows_key)
    conf.set(rows_key, "1000")  # whole pages travel to Python, so a batch of the usual size would take much memory
    try:
        (marked.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
         .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
         .option("maxRecordsPerFile", records_per_file).text(path))
    finally:
        conf.set(rows_key, usual)


def payload_of(block: bytes) -> tuple[dict[str, str], bytes]:
    """HTTP headers and payload of a response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = parsed_headers(head)
    return fields, unchunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


def records_in(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an unpacked archive."""
    while line := archive.readline():
        if line.strip():  # else one of the line ends between records
            head = [line]
            while (line := archive.readline()).strip():
                head.append(line)
            fields = parsed_headers(b"".join(head))
            yield fields, archive.read(int(fields["content-length"]))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every response and revisit in the archives under ``path``, segments joined and framing taken off.

    ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) describe the full
    payload, for revisits too, whose ``payload`` is null.  ``whole`` is false,
    and the payload null, where segments are missing, the total length differs
    or the framing is broken; where the first segment is missing, page_id and url
    are null too.  Records of other types are left out.  Without ``payloads`` only segmented blocks are
    shuffled and the column stays null.
    """
    configure(spark)
    names = [c.split(" ")[0] for c in RECORD.split(", ")]

    def number(value: str | None) -> int | None:
        return None if value is None else int(value)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()),
                            ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("block", pa.binary())])
        for batch in batches:
            for content in batch["content"]:
                rows = []
                # An archive may be packed as a whole or record by record.
                for f, block in records_in(io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())))):
                    if f["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    row = dict.fromkeys(names)
                    row |= {"origin": f.get("warc-segment-origin-id", f["warc-record-id"]), "record_type": f["warc-type"],
                            "segment": number(f.get("warc-segment-number")), "page_id": number(f.get("page-id")),
                            "total": number(f.get("warc-segment-total-length")), "url": f.get("warc-target-uri"),
                            "refers_to": number(f.get("refers-to-page"))}
                    if f["warc-type"] == "revisit":
                        row["payload_digest"] = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        row["payload_bytes"] = int(parsed_headers(block).get("content-length", 0))
                    elif row["segment"] is None and not payloads:
                        row |= described(block, False)
                    else:
                        row["block"] = block
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("whole", pa.bool_()), ("payload", pa.binary())])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for parts in batch["parts"].slice(at, 256).to_pylist():
                    head = parts[0]
                    row = {k: head[k] for k in ("page_id", "url", "record_type", "refers_to", "payload_bytes",
                                                "payload_digest")} | {"whole": True, "payload": None}
                    if row["record_type"] == "continuation":  # the first segment is missing
                        row["record_type"] = "response"
                    if head["block"] is not None:
                        block = b"".join(p["block"] for p in parts)
                        in_order = [p["segment"] for p in parts] in ([None], list(range(1, len(parts) + 1)))
                        complete = in_order and (head["segment"] is None or parts[-1]["total"] == len(block))
                        row |= described(block, payloads) if complete else {"whole": False}
                    elif row["payload_digest"] is None:
                        row["whole"] = False
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("place"), *[n for n in names if n != "origin"])
    grouped = files.mapInArrow(parse, RECORD).groupBy("origin").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return grouped.select("parts").mapInArrow(assemble, ASSEMBLED)


def described(block: bytes, keep: bool) -> dict:
    """Size, digest and, if kept, bytes of a response block's payload."""
    try:
        payload = payload_of(block)[1]
    except ValueError:
        return {"whole": False}
    out = {"payload_bytes": len(payload), "payload_digest": base32_sha1(hashlib.sha1(payload).digest())}
    return out | ({"payload": payload} if keep else {})
