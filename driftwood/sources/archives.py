"""Strict decompression of whole files, and reads of explicitly named files.

Spark's file sources pick a codec from the file extension and know gzip,
bzip2 and deflate, but not zip or gzip under another name, and they skip
files whose names start with ``.`` or ``_`` even when named explicitly.
Whole files therefore go through Arrow batches into Python, one row per
file, where the standard library decompresses in C and treats anything short
of one complete stream as unreadable, for every codec alike.  Only raw bytes
come back; the caller decodes them on the JVM like any other content.
"""

from __future__ import annotations

import bz2
import gzip
import io
import logging
import zipfile
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from driftwood.sources.storage import location_places, s3_places

log = logging.getLogger("driftwood")

# File extensions and the codec each one means.
CODEC_BY_SUFFIX = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate", ".zip": "zip"}

_DECODED_SCHEMA = "path STRING, raw BINARY, ok BOOLEAN, opened BOOLEAN"

# Output batches are cut at this many bytes so Arrow buffers stay small.
_BATCH_BYTES = 64 << 20


def codec_for(path: str) -> str | None:
    """The codec a file name asks for, or None for stored bytes."""
    lower = path.lower()
    for suffix, codec in CODEC_BY_SUFFIX.items():
        if lower.endswith(suffix):
            return codec
    return None


def decompress(data: bytes, codec: str | None) -> bytes:
    """Decompress a complete stream; raise on anything short of one."""
    if codec is None:
        return data
    if not data:
        raise ValueError(f"empty {codec} stream")
    if codec == "gzip":
        return gzip.decompress(data)
    if codec == "bzip2":
        return bz2.decompress(data)
    if codec == "deflate":
        inflater = zlib.decompressobj()
        out = inflater.decompress(data) + inflater.flush()
        if not inflater.eof:
            raise ValueError("truncated deflate stream")
        return out
    if codec == "zip":
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            entries = [i for i in archive.infolist() if not i.is_dir()]
            if len(entries) != 1:
                raise ValueError(f"zip holds {len(entries)} entries, expected one")
            return archive.read(entries[0])
    raise ValueError(f"unknown codec {codec!r}")


def _decode_rows(items, tolerant, keep=()):
    """Decompress files given as (path, codec, load, kept values), yielding record batches.

    ``load()`` returns the stored bytes; a failure to load or to decompress
    either fails the task naming the file or, when tolerant, gives empty
    bytes with ``ok = false``.  ``opened`` tells a file that could not be read
    from one whose bytes are no archive.  ``keep`` names string columns carried along.
    """
    rows, size = [], 0
    for path, codec, load, extra in items:
        raw, ok, opened = b"", False, False
        try:
            stored = load() or b""
            opened = True
            raw, ok = decompress(stored, codec), True
        except MemoryError:
            raise  # the file may be fine, so it must not pass as an empty one
        except Exception as exc:
            if not tolerant:
                raise RuntimeError(f"cannot read {path}: {exc}") from exc
            log.warning("unreadable file %s: %s", path, exc)
        rows.append((path, raw, ok, opened, *extra))
        size += len(raw)
        if size >= _BATCH_BYTES:
            yield _batch(rows, keep)
            rows, size = [], 0
    if rows:
        yield _batch(rows, keep)


def _batch(rows, keep) -> pa.RecordBatch:
    cols = list(zip(*rows))
    types = [pa.string(), pa.binary(), pa.bool_(), pa.bool_()] + [pa.string()] * len(keep)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(cols, types)], names=["path", "raw", "ok", "opened", *keep]
    )


def decompress_contents(
    files: DataFrame,
    *,
    path_col: str = "path",
    content_col: str = "content",
    codec: str | None = "auto",
    on_error: str = "fail",
) -> DataFrame:
    """Decompress a (path, content BINARY) DataFrame, one row per file.

    ``codec="auto"`` picks the codec from each file's extension; a codec name
    forces it whatever the name.  Returns ``path, raw BINARY, ok BOOLEAN, opened
    BOOLEAN``; with ``on_error="empty"`` an unreadable file gives empty bytes and
    ``ok = false`` instead of failing the job.
    """
    forced = None if codec == "auto" else codec
    tolerant = _tolerant(on_error)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = batch.column(1).to_pylist()
            items = ((p, forced or codec_for(p), (lambda b=b: b), ()) for p, b in zip(batch.column(0).to_pylist(), blobs))
            yield from _decode_rows(items, tolerant)

    return files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content")).mapInArrow(
        run, _DECODED_SCHEMA
    )


def connect_s3(bucket: str, region: str | None, endpoint: str | None):
    """The Arrow file system of a bucket in a region."""
    from pyarrow import fs as pafs

    if region or endpoint:
        return pafs.S3FileSystem(region=region, endpoint_override=endpoint)
    return pafs.FileSystem.from_uri(f"s3://{bucket}")[0]


def read_listed_files(
    files: DataFrame,
    *,
    path_col: str = "path",
    codec: str | None = "auto",
    codec_col: str | None = None,
    on_error: str = "fail",
    partitions: int | None = None,
    keep: tuple[str, ...] = (),
    locations: DataFrame | None = None,
    connect: Callable = connect_s3,
) -> DataFrame:
    """Read the files a DataFrame names, hidden names included, and decompress them.

    The list comes from data (an inventory, a notice log), so nothing is
    filtered by name.  Rows are spread over ``partitions`` tasks by a hash of
    the path; each task opens its files through Arrow's filesystem layer, with the
    S3A regions and endpoints set in the session (HDFS needs Hadoop's native
    client library on the executors).

    ``codec`` names one codec for all files, by default the one that each file's
    extension asks for.  ``codec_col`` names a column that gives each file's
    codec instead, NULL or ``none`` for files stored as they are.

    ``locations`` (``uri_prefix, region, part_size_bytes``, a row per bucket or so) gives
    buckets their own region and the size of the parts that are fetched at once, so one
    job reads from many regions.  ``connect`` makes a bucket's file system, by default S3.

    Returns ``path, raw BINARY, ok BOOLEAN, opened BOOLEAN`` plus the ``keep``
    columns (as strings), which ride along so no join on file content is needed
    later.  ``opened`` is false for a file that could not be read at all.
    """
    forced = None if codec == "auto" else codec
    tolerant = _tolerant(on_error)
    spark = files.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism * 2, 1)
    places = s3_places(spark) | (location_places(locations) if locations is not None else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = Opener(places, connect)
        for batch in batches:
            paths = batch.column(0).to_pylist()
            if codec_col:
                codecs = [None if c == "none" else c for c in batch.column(1).to_pylist()]
            else:
                codecs = [forced or codec_for(p) for p in paths]
            kept = list(zip(*[batch.column(i + 2).to_pylist() for i in range(len(keep))])) or [()] * len(paths)
            items = ((p, c, (lambda p=p: opener.read(p)), k) for p, c, k in zip(paths, codecs, kept))
            yield from _decode_rows(items, tolerant, keep)

    schema = _DECODED_SCHEMA + "".join(f", `{k}` STRING" for k in keep)
    codecs = F.col(codec_col) if codec_col else F.lit(None)
    listing = files.select(F.col(path_col).alias("path"), codecs.cast("string").alias("_codec"), *[F.col(k).cast("string") for k in keep])
    return listing.repartition(n, "path").mapInArrow(run, schema)


def stored_sizes(files: DataFrame, *, path_col: str = "path") -> DataFrame:
    """Add each listed file's stored size as ``bytes BIGINT``, NULL for one that does not exist.

    Tasks ask the file system for the sizes; no file is opened.  Hidden names
    and zero-byte files, which Spark's own listings leave out, are sized too.
    """
    spark = files.sparkSession
    places = s3_places(spark)
    at = files.columns.index(path_col)
    schema = StructType([*files.schema.fields, StructField("bytes", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = Opener(places)
        for batch in batches:
            sizes = pa.array([opener.size(p) for p in batch.column(at).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes], names=schema.names)

    # Each size is a request to the store, so few files are worth many tasks.
    return files.repartition(max(spark.sparkContext.defaultParallelism * 2, 1), path_col).mapInArrow(run, schema)


class Opener:
    """Opens Hadoop-style paths through pyarrow filesystems, one per bucket.

    ``places`` gives the settings of buckets as :func:`driftwood.sources.storage.s3_places`
    does, and ``connect`` makes the file system of a bucket from its region and endpoint.
    """

    def __init__(self, places: dict[str, str] | None = None, connect: Callable = connect_s3):
        self._places = places or {}
        self._connect = connect
        self._cache = {}

    def _of(self, bucket: str, key: str) -> str | None:
        return self._places.get(f"bucket.{bucket}.{key}") or self._places.get(key)

    def s3(self, bucket: str):
        """The file system of a bucket, in the region and at the endpoint set for it."""
        if bucket not in self._cache:
            self._cache[bucket] = self._connect(bucket, self._of(bucket, "endpoint.region"), self._of(bucket, "endpoint"))
        return self._cache[bucket]

    def place(self, path: str):
        """The file system that holds a path, and the path within it."""
        from pyarrow import fs as pafs

        scheme, _, rest = path.partition("://")
        if path.startswith("file:") or not rest:
            local = "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path
            return self._cache.setdefault("file:", pafs.LocalFileSystem()), local
        if scheme in ("s3", "s3a", "s3n"):
            return self.s3(rest.split("/", 1)[0]), rest
        return pafs.FileSystem.from_uri(quote(path, safe=":/"))

    def read(self, path: str) -> bytes:
        fs, inner = self.place(path)
        part = self._of(inner.split("/", 1)[0], "multipart.size") if path.startswith("s3") else None
        with fs.open_input_stream(inner, compression=None, buffer_size=int(part) if part else None) as stream:
            return stream.readall()

    def size(self, path: str) -> int | None:
        """Stored bytes of a file, None if there is none at the path."""
        fs, inner = self.place(path)
        return fs.get_file_info(inner).size


def _tolerant(on_error: str) -> bool:
    if on_error not in ("fail", "empty"):
        raise ValueError("on_error must be 'fail' or 'empty'")
    return on_error == "empty"
