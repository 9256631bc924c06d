"""Write web pages as WARC archives and read such archives in parallel.

Every record is a gzip member of its own, so a reader can begin anywhere: a task searches its byte
range for the gzip magic number, accepts a place only if it decompresses to a WARC header, and
reads all records that begin inside its range, following the last one beyond its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.files import byte_ranges, new_file, open_file
from linework.operators.components import stored
from linework.session import fresh_path

#: Pages from this size on are stored once; equal ones refer to it.
LEAST_SHARED_BYTES = 1000
RANGE_BYTES = 16 << 20
_MAGIC = b"\x1f\x8b\x08"
_DATE = "2026-01-01T00:00:00Z"
_RECORDS = ("record_type string, record_id string, refers_to string, target_uri string, payload_bytes long, "
            "payload_digest string, payload binary")
_NAMES = [c.split()[0] for c in _RECORDS.split(", ")]


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_DATE}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(5, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` under ``folder``; returns ``path, length`` of the archives.

    Of pages with equal content of at least 1,000 bytes, the one with the largest id is stored and
    the others refer to it. A NULL page is empty, and a NULL id is written as ``None``. Repeated rows
    give repeated records. The returned table lists the files of finished tasks only.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = stored(pages.select("page_id", payload.alias("payload"))
                     .where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
                     .select("page_id", F.sha1("payload").alias("digest")), "page-digests")
    shared = (digests.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1 AND first IS NOT NULL").select("digest", "first"))
    revisits = (digests.join(shared, "digest").where("NOT page_id <=> first")
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"),
                        F.col("first").alias("refers_to")).distinct())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(folder, ".warc.gz") as (path, out):
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    out.write(format_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                                            refers_to.as_py()))
            length = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [path], "length": [length]})

    keyed = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    return stored(keyed.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
                  .select("page_id", "url", "html", "refers_to")
                  .mapInArrow(write, "path string, length long"), "archives")


def _member(file: object, at: int) -> tuple[bytes, int] | None:
    """The decompressed WARC record at a position and the position after it, if one begins there."""
    file.seek(at)
    unpacker, parts = zlib.decompressobj(wbits=31), []
    try:
        while not unpacker.eof:
            chunk = file.read(1 << 16)
            if not chunk:
                return None
            at += len(chunk)
            parts.append(unpacker.decompress(chunk))
            if len(parts) == 1 and parts[0] and not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                return None
    except zlib.error:
        return None
    record = b"".join(parts)
    return (record, at - len(unpacker.unused_data)) if record.startswith(b"WARC/") else None


def records_in_range(file: object, start: int, end: int) -> Iterator[bytes]:
    """The decompressed records that begin from ``start`` up to before ``end``."""
    at = start
    while at < end:
        found = _member(file, at)
        if found:
            record, at = found
            yield record
            continue
        at += 1  # no record here: look for the next place that could begin one
        while at < end:
            file.seek(at)
            block = file.read(min(1 << 20, end - at + len(_MAGIC) - 1))
            hit = block.find(_MAGIC)
            if hit >= 0:
                at += hit
                break
            at += max(1, len(block) - len(_MAGIC) + 1)


def parse_record(record: bytes) -> dict:
    """The fields of a record; the digest is lower-case hexadecimal SHA-1."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(fields.get("content-length") or len(block))]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    kind = fields.get("warc-type")
    if kind == "revisit":
        size = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(stated).hex() if len(stated) == 32 else stated.lower() or None
        return {"record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
                "target_uri": fields.get("warc-target-uri"), "payload_bytes": int(size[1]) if size else None,
                "payload_digest": digest, "payload": None}
    return {"record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": None,
            "target_uri": fields.get("warc-target-uri"), "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload}


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives ``files (path, length)``.

    Returns ``record_type, record_id, refers_to, target_uri, payload_bytes, payload_digest,
    payload``. A revisit has no payload, and its size and digest are those it states. Damaged
    stretches are skipped up to the next record.
    """
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                        for n in _NAMES])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                with open_file(part["path"]) as file:
                    for record in records_in_range(file, part["start"], part["end"]):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return byte_ranges(files, range_bytes).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All ``pages`` written as archives in the scratch folder and read back, without their content."""
    archives = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), fresh_path(spark, "warc"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"urn:page:(-?\d+)", 1).try_cast("long")

    return read_archives(archives).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", page("refers_to").alias("refers_to"))
