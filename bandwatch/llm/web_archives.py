"""Web archives (WARC) packaged in ZIP files, written and read by Spark tasks.

An archive file holds two stored members: gzip records one after the other, and an index of
where each one lies. The reader parses the ZIP directory (ZIP64 included) from the file's end,
finds both members and reads single records by their byte ranges; nothing is unpacked."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.tables import stored

RECORDS, INDEX = "archive/records.warc.gz", "indexes/index.cdxj"
#: Compressed bytes of records after which a task begins another archive file.
ARCHIVE_BYTES = 8 << 20
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that refers to another page's."""
    uri = "".join(c if c.isprintable() and c != " " else "%20" for c in url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {UNCHANGED}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int, int, str, str, int | None]:
    """(page id, payload bytes, payload digest, type, page referred to) of a record. A stored
    payload is measured; that of a revisit is as its headers say."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, other = (int(fields[k].strip("<>").rpartition(":")[2]) if k in fields else None
                   for k in ("WARC-Record-ID", "WARC-Refers-To"))
    if fields["WARC-Type"] == "revisit":
        size = int(http.decode().rpartition("Content-Length: ")[2].split("\r\n")[0])
        return page, size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", other
    return page, len(payload), payload_digest(payload), "response", None


def zip_archive(records: list[bytes], index: list[str]) -> bytes:
    """A ZIP file of both members without its last byte, a comment that is a line break."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        for name, data in ((RECORDS, b"".join(records)), (INDEX, "\n".join(index).encode())):
            archive.writestr(zipfile.ZipInfo(name), data)
        archive.comment = b"\n"
    return out.getvalue()[:-1]


def _read(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member's data, from the ZIP's central directory.
    Compressed members are left out, since ranges of them can't be read."""
    tail_start = max(0, size - (1 << 16) - 64)
    tail = _read(file, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack("<HII", tail[at + 10:at + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        (record,) = struct.unpack("<Q", tail[at - 12:at - 4])
        length, start = struct.unpack("<QQ", _read(file, record, 56)[40:56])
    directory, members, at = _read(file, start, length), {}, 0
    while at < length:
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_n, extra_n, comment_n = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        (offset,) = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n:at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n:]
        if method == 0:
            local = struct.unpack("<HH", _read(file, offset, 30)[26:30])
            members[name] = (offset + 30 + sum(local), packed)
        at += 46 + name_n + extra_n + comment_n
    return members


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload another page stores, as rows (page_id, refers_to). Of the pages with
    one payload of at least `min_bytes` bytes, that with the largest page_id stores it."""
    payloads = pages.select("page_id", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    known = payloads.where(F.length("html") >= min_bytes).select(
        "page_id", F.unhex(F.sha1("html")).alias("digest")).transform(stored)
    repeated = (known.groupBy("digest").agg(F.max("page_id").alias("refers_to"),
                                            F.count("*").alias("n")).where("n > 1"))
    return (known.join(repeated, "digest").where("page_id <> refers_to")
            .select("page_id", "refers_to"))


def write_archives(pages: DataFrame, folder: str, *, min_bytes: int = 0) -> None:
    """Write a record for every page (page_id, url, html) to ZIP archives in a new `folder`.
    A null html is an empty payload. Files are written by Spark, so a lost task is run again."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([zip_archive(records, index)])], ["file"])

        records: list[bytes] = []
        index: list[str] = []
        size = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(
                    *(batch.column(i) for i in range(4)), strict=True):
                record = gzip.compress(warc_record(
                    page_id.as_py(), url.as_py(), (html.as_py() or "").encode(),
                    refers_to.as_py()), 1, mtime=0)
                index.append(json.dumps({"page": page_id.as_py(), "offset": size,
                                         "length": len(record)}))
                records.append(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    records, index, size = [], [], 0
        if records:
            yield archive()

    others = revisits(pages, min_bytes)
    rows = pages.select("page_id", "url", "html").join(others, "page_id", "left")
    # a text file of one row is the row's bytes and a line break, which ends the ZIP's comment
    (rows.select("page_id", "url", "html", "refers_to").mapInArrow(pack, "file binary")
     .select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("compression", "none").text(folder))


def _open(path: str) -> BinaryIO:
    """A file for reading ranges, on any file system that Arrow knows by its scheme."""
    from pyarrow import fs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    system, name = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return system.open_input_file(name)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in `folder`: page_id, payload_bytes, payload_digest (base32
    SHA-1), record_type (response or revisit) and refers_to (of revisits)."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with _open(path) as file:
                    members = stored_members(file, size)
                    start, _ = members[RECORDS]
                    found = [parse_record(gzip.decompress(
                        _read(file, start + entry["offset"], entry["length"])))
                        for entry in map(json.loads, _read(file, *members[INDEX]).splitlines())]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = (spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary")
        .option("pathGlobFilter", "*.txt").load(folder).select("path", "length"))
    return files.mapInArrow(records, "page_id long, payload_bytes long, payload_digest string, "
                                     "record_type string, refers_to long")
