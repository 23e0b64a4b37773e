"""WARC archives with an index of byte ranges, written and read by tasks.

The index comes first: a page's digest decides whether it is stored in full or as
a revisit of an equal page, then each task appends records to an archive of its own
and notes file, offset, length, URL and digest per record. Readers select records
in the index alone, sort their ranges by file and offset, and fetch neighbouring
ranges in one read.

Each record is a gzip member. An archive is named anew for each attempt of a task,
and the index, a Parquet table, lists only archives of attempts that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import run_dir

#: Bytes between two wanted records that are read along rather than skipped, and the most that one read fetches.
READ_GAP = 1 << 16
READ_BYTES = 1 << 23
#: Bytes of archives that one task reads: about so many, or fewer while tasks are not enough for all cores.
TASK_BYTES, LEAST_TASK_BYTES = 1 << 26, 1 << 20
#: Bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30

_INDEX = "page long, url string, file string, offset long, length long, digest string, type string"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def record_bytes(page: int, url: str, payload: bytes, refers_to: int | None, refers_url: str | None, date: str) -> tuple[bytes, str]:
    """One uncompressed WARC 1.1 record and its payload digest; a revisit carries no payload."""
    digest = sha1_base32(payload)
    clean = " ".join(url.split())
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is None:
        body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        # The HTTP header is kept, so the payload's length is known without the response.
        body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", digest


def parse_record(raw: bytes) -> dict:
    """Headers of a record (names in lower case), its HTTP content length and its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    fields["http-length"] = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
    fields["payload"] = payload
    return fields


def with_revisits(pages: DataFrame, id_col: str = "page_id", body_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: null for a response, else the largest id with an equal payload.

    Payloads under ``min_bytes`` are always responses. Only ids and digests are grouped.
    Repeated rows stay as many rows: all responses or all revisits of the same page.
    """
    content = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    key = [F.col(id_col).alias("__page"), F.sha2(content, 256).alias("__print")]
    prints = pages.where(F.octet_length(content) >= min_bytes).select(*key).distinct()
    last = prints.groupBy("__print").agg(F.max("__page").alias("refers_to"), F.count("*").alias("__n")).where("__n > 1").drop("__n")
    revisits = prints.join(last, "__print").where("__page <> refers_to")
    return pages.select("*", *key).join(revisits, ["__page", "__print"], "left").drop("__page", "__print")


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    date: str = "2026-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per row of :func:`with_revisits` below ``folder`` and return the index."""

    def run(batches):
        store, base = _filesystem(folder)
        store.create_dir(f"{base}/archives", recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page, url, body, refers in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or offset > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                raw, digest = record_bytes(page, url or "", (body or "").encode(), refers, None, date)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(raw) + packer.flush()
                out.write(member)
                rows.append((page, url, name, offset, len(member), digest, "response" if refers is None else "revisit"))
                offset += len(member)
            if rows:
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["page", "url", "file", "offset", "length", "digest", "type"])
        if out is not None:
            out.close()

    index = pages.select(F.col(id_col).cast("long"), url_col, body_col, F.col("refers_to").cast("long")).mapInArrow(run, _INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def coalesced(ranges: list[tuple[int, int]]) -> list[tuple[int, int, list[tuple[int, int]]]]:
    """Sorted (offset, length) ranges joined into reads ``(offset, length, ranges)``."""
    reads: list = []
    for offset, length in ranges:
        if reads and offset - (reads[-1][0] + reads[-1][1]) <= READ_GAP and offset + length - reads[-1][0] <= READ_BYTES:
            start, had, inside = reads[-1]
            reads[-1] = (start, max(had, offset + length - start), [*inside, (offset, length)])
        else:
            reads.append((offset, length, [(offset, length)]))
    return reads


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists: ``(page, url, type, digest, refers_to, payload_bytes, payload)``.

    A revisit's payload is null. A payload that does not match its digest is an error.
    """

    def run(batches):
        store, base = _filesystem(folder)
        for batch in batches:
            files: dict[str, list] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                files.setdefault(name, []).append((offset, length))
            for name, ranges in files.items():
                with store.open_input_file(f"{base}/{name}") as source:
                    for start, length, inside in coalesced(sorted(ranges)):
                        source.seek(start)
                        block = source.read(length)
                        yield _parsed([zlib.decompress(block[o - start : o - start + n], 31) for o, n in inside])

    def _parsed(raws: list[bytes]) -> pa.RecordBatch:
        rows = []
        for raw in raws:
            r = parse_record(raw)
            digest, full = r["warc-payload-digest"].removeprefix("sha1:"), r["warc-type"] == "response"
            if full and sha1_base32(r["payload"]) != digest:
                raise ValueError(f"payload of {r['warc-record-id']} does not match its digest")
            page = lambda name: int(r[name].strip("<>").rpartition(":")[2]) if name in r else None
            rows.append((page("warc-record-id"), r["warc-target-uri"], r["warc-type"], digest, page("warc-refers-to"), r["http-length"], r["payload"] if full else None))
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["page", "url", "type", "digest", "refers_to", "payload_bytes", "payload"])

    # The index is small, but what it lists is not: its lengths decide the number of tasks.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(total // TASK_BYTES, min(total // LEAST_TASK_BYTES, index.sparkSession.sparkContext.defaultParallelism)) + 1
    ranges = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(run, "page long, url string, type string, digest string, refers_to long, payload_bytes long, payload binary")


def archived_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Archive every page, read all records back and describe them.

    Returns ``(id_col, payload_bytes, payload_digest, record_type, refers_to)`` per row
    with an id. A null body is an empty payload, a null URL an empty one. Repeated rows are
    records of their own; an empty table gives no rows.
    """
    pages = pages.select(F.col(id_col), F.col(url_col), F.col(body_col))
    folder = run_dir(pages.sparkSession, "warc")
    index = write_archives(with_revisits(pages.where(F.col(id_col).isNotNull()), id_col, body_col), folder, id_col, url_col, body_col)
    return read_records(index, folder).select(
        F.col("page").alias(id_col), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")
