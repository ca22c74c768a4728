"""Web archives (WARC): a writer that stores repeated payloads once, and a reader
that splits archives at any byte.

Archives hold one gzip member per record and have no index. A reading task gets a
byte range, searches it for the gzip magic number, takes the first candidate whose
content starts like a WARC record, and reads on from there. A record belongs to the
range in which it starts, even if it ends in a later one."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.storage import FileSink, Window, list_files
from rookery.operators.sizing import broadcast_if_small
from rookery.session import work_path

_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page: int, url: str | None, payload: bytes, size: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}"]
    if url is not None:
        # Control characters would end the header line.
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> int:
    """Write a record per page below ``folder``; returns their number.

    Of pages with equal payloads of at least ``least_revisit_bytes``, that with the
    smallest id is stored and the others become revisit records that refer to it.
    Null payloads are empty, null URLs are left out. Ids must be distinct integers."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").alias("size"), F.sha1("payload").alias("sha1"))
    large = rows.where(F.col("size") >= least_revisit_bytes).select("id", "sha1")
    first = large.groupBy("sha1").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(first, "sha1").where("id <> refers_to").select("id", "refers_to").checkpoint()
    # Only ids move: payloads are compressed by the tasks that read them.
    told = rows.join(broadcast_if_small(revisits), "id", "left").select("id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "sha1", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, n = None, 0
        for batch in batches:
            for page, url, body, size, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                sink = sink or FileSink(folder, f"part-{TaskContext.get().partitionId():05d}.warc.gz")
                pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                sink.write(pack.compress(_record(page, url, body or b"", size, sha1, refers_to, date)) + pack.flush())
                n += 1
        if sink:
            sink.finish()
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["records"])

    return told.mapInArrow(write, "records long").agg(F.sum("records")).first()[0] or 0


def _member(window: Window, start: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``start`` and the place behind it; None if
    no intact member with a WARC record starts there."""
    inflate, out, at = zlib.decompressobj(31), [], start
    try:
        for piece in window.pieces(start):
            out.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
            if at - start <= len(piece) and not b"".join(out).startswith(b"WARC/"[: max(1, len(out[0]))]):
                return None
            if inflate.eof:
                return b"".join(out), at
    except zlib.error:
        pass
    return None


def records_between(window: Window, start: int, end: int) -> Iterator[bytes]:
    """The records that start in [start, end)."""
    while start < end:
        seen = window.at(start, min(end - start, window.ahead) + 2)
        found = bytes(seen[: end - start + 2]).find(_MAGIC) if bytes(seen[:3]) != _MAGIC else 0
        if found < 0:
            start += max(1, len(seen) - 2)
            continue
        start += found
        if start >= end:
            return
        member = _member(window, start)
        if member is None:
            start += 1
        else:
            record, start = member
            yield record


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """A record's type, ids, URL, payload and the payload's declared size and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    told = _headers(head)
    block = rest[: int(told.get("content-length") or 0)]
    http, _, payload = block.partition(b"\r\n\r\n") if "application/http" in told.get("content-type", "") else (b"", b"", block)
    kind, digest = told.get("warc-type"), told.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":  # the payload is elsewhere; its size and digest are declared
        size, payload = int(_headers(http).get("content-length") or 0), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": told.get("warc-record-id"), "record_type": kind, "target_uri": told.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest, "refers_to": told.get("warc-refers-to"), "payload": payload}


_FIELDS = {"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.string(), "payload": pa.binary()}


def read_warc(spark: SparkSession, folder: str, range_bytes: int = 8 << 20, with_payload: bool = True) -> DataFrame:
    """All records of the archives below ``folder``, read in byte ranges. Damaged
    records are passed over. Without ``with_payload`` payloads are only measured."""
    fields = {k: v for k, v in _FIELDS.items() if with_payload or k != "payload"}
    ranges = list_files(spark, folder).where("size > 0").withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))))
    ranges = ranges.select("path", "start", F.least("size", F.col("start") + range_bytes).alias("end"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                for record in records_between(Window(path), start, end):
                    rows.append(parse_record(record))
                    held += len(record) if with_payload else 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return ranges.repartition(max(1, min(ranges.count(), 10_000))).mapInArrow(read, ", ".join(f"{k} {kinds[v]}" for k, v in fields.items()))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back, and return
    what they say about each page's payload."""
    folder = work_path(pages.sparkSession, "warc")
    write_warc(pages, folder)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    return read_warc(pages.sparkSession, folder, with_payload=False).select(
        number("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to").cast("long")).alias("refers_to"), "target_uri",
    )
