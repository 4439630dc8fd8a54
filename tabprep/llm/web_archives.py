"""Web archives in ZIP packages: WARC records that can be read in place.

A package holds a WARC file and its index as stored (uncompressed) members; the records in the WARC
file are compressed one by one. A reader finds the members in the package's central directory and
then fetches single records by their byte range, without unpacking anything.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.sources.tables import load_table, work_dir

#: Compressed bytes after which a task starts a new package.
PACKAGE_BYTES = 64 << 20
WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdxj"

_END, _END_64, _LOCATOR_64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Member:
    """A file inside a package: compression method (0: stored), sizes and place of its header."""

    method: int
    packed: int
    size: int
    header: int


def read_directory(source: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP package, from its central directory; ZIP64 packages included."""
    size = source.size()
    tail_size = min(size, 65_557)
    tail = source.read_at(tail_size, size - tail_size)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == _LOCATOR_64:
        (place,) = struct.unpack("<Q", locator[8:16])
        record = source.read_at(56, place)
        if record[:4] != _END_64:
            raise ValueError("the ZIP64 end record is not where its locator points")
        count, length, start = struct.unpack("<QQQ", record[32:56])
    directory = source.read_at(length, start)
    members, at = {}, 0
    for _ in range(count):
        method, packed, full, name_size, extra_size, note_size, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + width :]
        members[name] = Member(method, packed, full, header)
        at += 46 + name_size + extra_size + note_size
    return members


def member_start(source: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method:
        raise ValueError("the member is compressed, so that it cannot be read in place")
    name_size, extra_size = struct.unpack("<26xHH", source.read_at(30, member.header))
    return member.header + 30 + name_size + extra_size


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(key: int | None, url: str, refers_to: int | None, payload: bytes, digest: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if key is None else key}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (with lower-case names) and block of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")[1:]
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return headers, rest[: int(headers["content-length"])]


class _Stream:
    """What ``zipfile`` needs to write a package front to back, as object stores require."""

    def __init__(self, sink: pa.NativeFile):
        self.write, self.flush = sink.write, sink.flush


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one WARC record per page into ZIP packages below ``folder``; returns (path, records).

    ``folder`` is a path or URI that every executor can write. Of pages with equal content of at
    least ``least_bytes`` bytes, the one with the largest id is stored and the others refer to it.
    NULL content counts as empty, and a NULL url as an empty one. Rows that repeat the largest id are
    all stored, and so are pages without an id whose content no page with an id has. Packages of failed
    tasks may stay behind; the returned table lists the valid ones only.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_column).cast("long").alias("key"),
        F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col(html_column).cast("string"), F.lit("")).alias("html"),
    ).withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    shared = rows.where(F.octet_length("html") >= least_bytes).groupBy("sha1")
    shared = shared.agg(F.max("key").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null")
    shared.select("sha1", "kept").write.parquet(f"{folder}/shared-payloads")
    shared = spark.read.parquet(f"{folder}/shared-payloads")
    refers_to = F.when(F.col("key").eqNullSafe(F.col("kept")), None).otherwise(F.col("kept"))
    rows = rows.join(shared, "sha1", "left").select("key", "url", "html", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for k in range(0, batch.num_rows, 64) for row in batch.slice(k, 64).to_pylist())
        row = next(records, None)
        while row:
            path, written, index = f"{folder}/{uuid.uuid4().hex}.wacz", 0, []
            files, inner = fs.FileSystem.from_uri(path)
            with files.open_output_stream(inner) as sink, zipfile.ZipFile(_Stream(sink), "w", zipfile.ZIP_STORED) as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row and written < PACKAGE_BYTES:
                        payload = row["html"].encode()
                        digest = digest_of(payload)
                        packer = zlib.compressobj(wbits=31)
                        data = packer.compress(_record(row["key"], row["url"], row["refers_to"], payload, digest)) + packer.flush()
                        member.write(data)
                        index.append(json.dumps({"url": row["url"], "digest": digest, "offset": written, "length": len(data)}))
                        written += len(data)
                        row = next(records, None)
                package.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "records"])

    rows.mapInArrow(run, "path string, records long").write.parquet(f"{folder}/packages")
    return spark.read.parquet(f"{folder}/packages")


_RECORD_TYPE = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the packages named in ``path``, read by byte range.

    Returns (page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload). A revisit has
    a NULL payload and the size and digest of the full one. A payload that does not match its digest
    stops the read.
    """

    def page(value: str | None) -> int | None:
        number = (value or "").rpartition(":")[2].rstrip(">")
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORD_TYPE.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            files, inner = fs.FileSystem.from_uri(path)
            with files.open_input_file(inner) as source:
                members = read_directory(source)
                index = members[INDEX_MEMBER]
                lines = source.read_at(index.size, member_start(source, index)).decode().split("\n")
                start, rows = member_start(source, members[WARC_MEMBER]), []
                for entry in map(json.loads, lines):
                    data = zlib.decompress(source.read_at(entry["length"], start + entry["offset"]), wbits=31)
                    headers, block = parse_record(data)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length:")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    revisit = headers["warc-type"] == "revisit"
                    if not revisit and (len(payload) != size or digest_of(payload) != digest):
                        raise ValueError(f"damaged record {headers['warc-record-id']} in {path}")
                    kept = None if revisit or not with_payload else payload
                    rows.append((page(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], page(headers.get("warc-refers-to")), digest, size, kept))
                    if len(rows) == 256:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    return packages.select("path").mapInArrow(run, _RECORD_TYPE)


def archived_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page, then list the records as read back from the archives."""
    packages = write_archives(load_table(spark, root, "pages"), work_dir(spark, "web-archives"))
    packages = packages.repartition(max(1, packages.count()))
    found = read_archives(packages, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
