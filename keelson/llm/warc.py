"""WARC archives: a writer with revisit records and a splittable reader.

Archives are gzip files with one member per record. The reader cuts each file
into byte ranges. A task scans its range for the gzip magic, accepts a place
only if the member there decodes to a WARC header, and owns every record that
starts inside its range, reading past the end where a record does. So ranges
need no index, and a file of any size is read by many tasks.

Records with equal payloads are stored once: the one with the smallest id is a
``response``, the others are ``revisit`` records that refer to it. A null payload
is empty. Repeated rows each get a record; rows with the smallest id are all
responses. A damaged member is skipped, and reading goes on at the next one. A
payload that is itself an uncompressed WARC archive may be taken for records
when a range starts inside it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import as_bytes, map_rows, staged, tables_of
from keelson.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
FILE_BYTES = 256 << 20
RANGE_BYTES = 32 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base-32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  written_at: str) -> bytes:
    """One gzip member holding a response record, or a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if record_id is None else record_id}>",
        f"WARC-Date: {written_at}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(headers).encode("utf-8", "replace")
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def decode_record(data: bytes) -> tuple:
    """(record_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]

    def page(value: str | None) -> int | None:
        digits = re.search(r"(\d+|-\d+)>$", value or "")
        return int(digits[1]) if digits else None

    if kind == "revisit":
        length = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
        size, digest, payload = int(length[1]) if length else None, fields["WARC-Payload-Digest"][5:], None
    else:
        size, digest = len(payload), payload_digest(payload)
    return (page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, page(fields.get("WARC-Refers-To")),
            size, digest, payload)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder and the folder's path there."""
    local = re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(local if local.startswith("/") else uri)


def write_archives(pages: DataFrame, folder: str, written_at: str, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write one record per row under ``folder``; returns the written files ``(path, bytes)``.

    A task that runs twice writes files under new names; only files listed in
    the returned table count.
    """
    texts = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                         as_bytes(payload_col).alias("payload")).withColumn("sha", F.sha1("payload"))
    first = texts.groupBy("sha").agg(F.min("id").alias("first_id")).withColumnRenamed("sha", "first_sha")
    placed = texts.join(first, texts["sha"] == first["first_sha"]).select(
        "id", "url", "payload", F.when(F.coalesce(F.col("id") != F.col("first_id"), F.col("first_id").isNotNull()),
                                       F.col("first_id")))

    def rows(records: Iterator[tuple]) -> Iterator[tuple]:
        store, base = open_folder(folder)
        stream, path = None, None
        for record in records:
            if stream is None:
                store.create_dir(base, recursive=True)
                path = posixpath.join(base, f"{uuid.uuid4().hex}.warc.gz")
                stream = store.open_output_stream(path, compression=None)
            stream.write(encode_record(*record, written_at))
            if stream.tell() >= FILE_BYTES:
                size = stream.tell()
                stream.close()
                yield posixpath.join(folder, posixpath.basename(path)), size
                stream = None
        if stream is not None:
            size = stream.tell()
            stream.close()
            yield posixpath.join(folder, posixpath.basename(path)), size

    return staged(map_rows(placed, rows, "path string, bytes long"), "archives")


def records_in(stream, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose members start at ``start <= offset < end`` of a seekable stream."""
    stream.seek(start)
    data, base, at = b"", start, start
    while at < end:
        found = data.find(MAGIC, at - base)
        if found < 0:
            at = max(at, base + len(data) - len(MAGIC) + 1)
            data, base = data[at - base:], at
            more = stream.read(CHUNK)
            if not more:
                return
            data += more
            continue
        at = base + found
        if at >= end:
            return
        data, base = data[found:], at
        unpacker, out, fed = zlib.decompressobj(31), [], 0
        try:
            while not unpacker.eof:
                if fed == len(data):
                    more = stream.read(CHUNK)
                    if not more:
                        break
                    data += more
                out.append(unpacker.decompress(data[fed:fed + CHUNK]))
                fed = min(len(data), fed + CHUNK)
                if len(out) == 1 and len(out[0]) >= 5 and not out[0].startswith(b"WARC/"):
                    break
        except zlib.error:
            pass
        record = b"".join(out) if unpacker.eof else b""
        if record.startswith(b"WARC/"):
            yield record
            at += fed - len(unpacker.unused_data)
        else:
            at += 1


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the archives ``files(path, bytes)``, read in byte ranges of ``range_bytes``."""
    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # Rows are tiny but each is much work: deal them out to a task each.
    ranges = ranges.repartition(max(1, ranges.count()), "path", "start")

    def rows(parts: Iterator[tuple]) -> Iterator[tuple]:
        for path, size, start in parts:
            store, inner = open_folder(path)
            with store.open_input_file(inner) as stream:
                for record in records_in(stream, start, min(size, start + range_bytes)):
                    yield decode_record(record)

    return map_rows(ranges, rows, "record_id long, url string, record_type string, refers_to long, "
                    "payload_bytes long, payload_digest string, payload binary", out_rows=512)


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record without its payload."""
    files = write_archives(tables_of(spark, base_dir, "pages"), new_work_dir(spark, "warc"), "2024-01-01T00:00:00Z")
    return read_archives(files).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                       "record_type", "refers_to")
