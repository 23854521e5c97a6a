"""Write web pages to ZIP-packaged WARC archives, and read records from them in place.

A package is a ZIP file whose members are stored, not compressed: a WARC file
with one gzip member per record, and an index that gives each record's place.
The reader parses the ZIP directory (with its ZIP64 forms), finds both members
and fetches records by byte range; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import posixpath
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARC, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A package is closed at about this size, and reads fetch at least this much at once.
PACKAGE_BYTES, READ_BYTES = 256 << 20, 1 << 20
_CRLF = b"\r\n"


def digest(payload: bytes) -> str:
    """The base32 SHA-1 that WARC files use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str | None) -> str:
    return (value or "").replace("\r", "%0D").replace("\n", "%0A")


def record(record_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit, which has headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{_line(record_id)}>",
        f"WARC-Target-URI: {_line(url)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{_line(refers_to)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + 2 * _CRLF + block + 2 * _CRLF, 4, mtime=0)


def parse_record(member: bytes) -> dict:
    """Read a record back, checking the digest of a payload that it carries."""
    head, _, rest = gzip.decompress(member).partition(2 * _CRLF)
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(2 * _CRLF)
    size = int(http.rpartition(b"Content-Length: ")[2].split(_CRLF)[0])
    known, name = fields["WARC-Payload-Digest"].removeprefix("sha1:"), lambda x: x and x[len("<urn:page:") : -1]
    first = fields["WARC-Type"] == "response"
    if first and (len(payload) != size or digest(payload) != known):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not have the payload that its headers describe")
    return {
        "record_id": name(fields["WARC-Record-ID"]) or None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": known,
        "payload_bytes": size,
        "refers_to": name(fields.get("WARC-Refers-To")),
        "payload": payload if first else None,
    }


class _Package:
    """A package that is being written, record by record, to a stream that cannot seek."""

    def __init__(self, folder: str):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"  # a task that runs again writes files of its own
        self.path = f"{folder.rstrip('/')}/{name}"
        self.stream = store.open_output_stream(posixpath.join(root, name))
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED)
        self.warc, self.size, self.index = self.zip.open(WARC, "w", force_zip64=True), 0, []

    def add(self, url: str | None, member: bytes) -> None:
        self.warc.write(member)
        self.index.append(json.dumps({"url": url, "offset": self.size, "length": len(member)}))
        self.size += len(member)

    def close(self) -> tuple[str, int]:
        self.warc.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.stream.close()
        return self.path, len(self.index)


def write_packages(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", at_least: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a WARC record for every page and return ``(path, records)`` of the packages.

    Of pages with equal payloads of ``at_least`` bytes the one with the smallest
    id is a response, the others revisit it; smaller payloads are all responses.
    A null page is an empty one, a page without an id is a response, and rows
    that repeat an id all take the role of that id.  An empty table gives no
    package.  ``folder`` is a URI that every executor can write.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    marked = pages.select(F.col(id_col).alias("_id"), F.sha1(text).alias("_sha")).where((F.octet_length(text) >= at_least) & F.col("_id").isNotNull())
    first = marked.groupBy("_sha").agg(F.min("_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    copies = marked.join(first, "_sha").where("_id != _first").select("_id", F.col("_first").cast("string")).distinct()
    rows = pages.select(F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("url"), text.alias("html")).join(copies, "_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for name, url, html, refers_to in zip(*[batch.column(c) for c in ("id", "url", "html", "refers_to")], strict=True):
                package = package or _Package(folder)
                package.add(url.as_py(), record(name.as_py(), url.as_py(), html.as_py().encode(), refers_to.as_py(), date))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    ready = rows.select(F.col("_id").cast("string").alias("id"), "url", "html", F.col("_first").alias("refers_to"))
    return ready.mapInArrow(write, "path string, records long").checkpoint()  # written once, whatever reads the list


class Member(NamedTuple):
    """A stored file of a package: where its bytes begin, and how many there are."""

    offset: int
    size: int


def zip_members(read, size: int) -> dict[str, Member]:
    """Find the stored members of a ZIP file of ``size`` bytes; ``read(offset, length)`` fetches a range."""
    begin = max(0, size - 65_557)  # the end record is followed by a comment of up to 64 KiB
    tail = read(begin, size - begin)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):
        where = struct.unpack("<Q", read(begin + end - 12, 8))[0]  # the locator stands right before the end record
        count, length, at = struct.unpack_from("<QQQ", read(where, 56), 32)
    directory, place, found = read(at, length), 0, {}
    for _ in range(count):
        if directory[place : place + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        (method,) = struct.unpack_from("<H", directory, place + 10)
        packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", directory, place + 20)
        (header,) = struct.unpack_from("<I", directory, place + 42)
        title = directory[place + 46 : place + 46 + name].decode()
        more = directory[place + 46 + name : place + 46 + name + extra]
        while len(more) >= 4:
            kind, n = struct.unpack_from("<HH", more)
            if kind == 1:  # the 64-bit values stand in this order, each only if its short form is full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", more, 4))
                plain, packed, header = [next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header)]
            more = more[4 + n :]
        if method == 0:
            local = struct.unpack("<HH", read(header + 26, 4))
            found[title] = Member(header + 30 + sum(local), plain)
        place += 46 + name + extra + comment
    return found


def _open(path: str):
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def read_packages(packages: DataFrame) -> DataFrame:
    """Read every record of the packages listed in ``path``.

    Returns ``(record_id, url, record_type, payload_digest, payload_bytes,
    refers_to, payload)``; a revisit has the size and digest of the payload that
    it refers to, and no payload.  A damaged package or record fails the job.
    An empty list gives an empty result.

    Indexes are read first; records are then dealt out by place, so the records
    of one large package are read by many tasks.
    """
    places = "path string, part long, at long, length long"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _open(path) as file:
                    read = lambda at, n, file=file: file.read_at(n, at)
                    members = zip_members(read, file.size())
                    lines = [json.loads(x) for x in read(members[INDEX].offset, members[INDEX].size).splitlines()]
                at = [members[WARC].offset + x["offset"] for x in lines]
                columns = [[path] * len(at), [x // (8 * READ_BYTES) for x in at], at, [x["length"] for x in lines]]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *[pa.array(c, pa.int64()) for c in columns[1:]]], names=["path", "part", "at", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file, begin, held = None, None, 0, b""
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in fields])
        for batch in batches:
            out, size = [], 0
            for row in batch.to_pylist():
                if row["path"] != name:
                    name, held = row["path"], b""
                    if file:
                        file.close()
                    file = _open(name)
                if not begin <= row["at"] <= row["at"] + row["length"] <= begin + len(held):
                    begin, held = row["at"], file.read_at(max(row["length"], READ_BYTES), row["at"])
                out.append(parse_record(held[row["at"] - begin :][: row["length"]]))
                size += out[-1]["payload_bytes"]
                if size > 8 * READ_BYTES:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema)
        if file:
            file.close()

    fields = ("record_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload")
    placed = packages.select("path").repartition("path").mapInArrow(locate, places)
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, as the rows are small beside what they name
    dealt = placed.repartition(tasks, "path", "part").sortWithinPartitions("path", "at")
    return dealt.mapInArrow(fetch, ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'binary' if n == 'payload' else 'string'}" for n in fields))
