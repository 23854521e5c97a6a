"""XML record reader and a per-document validator.

Every ``row_tag`` element outside comments becomes a row; child text keeps its
surrounding spaces, entities and CDATA are decoded, the last of repeated children
wins, attributes and unknown children are ignored, and a document that is not
well-formed to its end fails the job.  Integer fields are read as text and bound
strictly, falling back to 0, as a record binder with primitive ints does.

Tasks parse the documents as they read them, so every file is read once and checked
while its records are bound.  Only large plain files are looked at before, and cut
into stretches for many tasks (:mod:`driftwood.sources.xml_stretches`).
"""

from __future__ import annotations

import re
import xml.parsers.expat
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from driftwood.functions.delimited import STRICT_INT_PATTERN, XML_SPACE, xml_int_or_zero
from driftwood.sources.archives import codec_for, decompress, stored_sizes
from driftwood.sources.files import list_files, packed_name
from driftwood.sources.pieces import PIECE
from driftwood.sources.xml_parser import RecordParser
from driftwood.sources.xml_stretches import parse_stretches, plan_stretches, stretch_size, whole_files


def record_fields(fields) -> dict[str, str]:
    """Normalise a record description to ``{child name: "string" | "int"}``.

    Accepts that dict itself, a DDL string such as ``"name STRING, age INT"``
    or a ``StructType`` of STRING and INT fields.
    """
    if isinstance(fields, dict):
        return dict(fields)
    struct = fields if isinstance(fields, StructType) else StructType.fromDDL(fields)
    kinds = {}
    for f in struct.fields:
        if isinstance(f.dataType, StringType):
            kinds[f.name] = "string"
        elif isinstance(f.dataType, IntegerType):
            kinds[f.name] = "int"
        else:
            raise ValueError(f"field {f.name}: only STRING and INT fields are supported")
    return kinds


def read_xml(
    spark: SparkSession,
    pattern: str,
    row_tag: str,
    fields: dict[str, str] | str | StructType,
    *,
    with_path: bool = False,
    root_tag: str | None = None,
    compression: str = "auto",
    stretch_bytes: int | None = None,
) -> DataFrame:
    """Bind each ``row_tag`` element of the matched files to a typed row.

    ``fields`` maps child element names to ``"string"`` or ``"int"`` (or is a
    DDL string / ``StructType`` of STRING and INT fields, see
    :func:`record_fields`).  A
    string field is the child's text, NULL when absent and '' when empty; an
    int field is the whitespace-trimmed text when it is an optional sign and
    ASCII digits within 32-bit range, else 0.  Only the fields a query uses
    are bound.  A file that is not well-formed to its end, such as an upload cut short
    between two records, fails the job, naming it; so does a file with another root
    than ``root_tag``, if given.

    Files are decompressed by extension, zip archives included; ``compression``
    names a codec (for example gzip) to apply to every file whatever its name.

    Plain files larger than ``stretch_bytes`` are read by several tasks; by default
    that is an equal share of all bytes for each core, between 1 and 8 MB.  Where
    files are cut never changes the rows.  Archives are read whole, one task each, and
    zero-byte files, which Spark's scans leave out, have no records.
    """
    fields = record_fields(fields)
    files = list_files(spark, pattern)
    packed = packed_name(F.col("_metadata.file_name")) if compression == "auto" else F.lit(True)
    total, largest = files.agg(F.sum("length"), F.max(F.when(~packed, F.col("length")))).first()
    size = stretch_bytes or stretch_size(spark, total)
    # By its metadata alone, a large file is left out before it is opened: a scan would load all of it.
    large = ~packed & (F.col("_metadata.file_size") > size)
    divided = (largest or 0) > size
    whole = files.where(~large) if divided else files
    records = parse_records(whole.select("path", F.col("content").alias("raw")), row_tag, fields, root_tag, codec=compression)
    if divided:
        stretches = plan_stretches(files.where(large).select("path", F.lit(row_tag).alias("row_tag")), size)
        wrong = stretches.select("path", "wrong").where(F.col("wrong").isNotNull()).limit(1).collect()
        if wrong:
            raise ValueError(f"{wrong[0].path}: not a well-formed XML document: {wrong[0].wrong}")
        records = records.unionByName(parse_stretches(stretches, list(fields), root_tag).drop("complete"))
    return bind_records(records, fields, with_path)


def _parse(path: str, raw: bytes, row_tag: str, names: list[str], root_tag: str | None) -> Iterator[list[tuple]]:
    """The texts of the named children of each ``row_tag`` element, in lists of some records each."""
    parser = RecordParser(path, row_tag, names, root_tag)
    for at in range(0, len(raw), PIECE):
        parser.feed(raw[at : at + PIECE])
        yield parser.take()
    parser.feed(b"", final=True)
    yield parser.take()


def parse_records(
    documents: DataFrame, row_tag: str, fields: dict[str, str], root_tag: str | None = None, *, codec: str | None = None
) -> DataFrame:
    """The ``row_tag`` elements of XML documents given as ``path, raw BINARY``: ``path`` and the fields' texts.

    A document that is not well-formed to its end, or has another root than
    ``root_tag`` if given, fails the job, naming it.  Records leave each task a
    stretch of the document at a time.  ``codec`` decompresses the documents first,
    with ``auto`` as their names say.
    """
    names = list(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, stored in zip(batch.column(0).to_pylist(), batch.column(1)):
                try:
                    raw = decompress(stored.as_py() or b"", codec_for(path) if codec == "auto" else codec)
                except (OSError, ValueError, EOFError, zlib.error, zipfile.BadZipFile) as error:
                    raise ValueError(f"cannot read {path}: {error}") from error
                for rows in _parse(path, raw, row_tag, names, root_tag):
                    if rows:
                        columns = [pa.array([path] * len(rows)), *[pa.array(c, pa.string()) for c in zip(*rows)]]
                        yield pa.RecordBatch.from_arrays(columns, names=["path", *names])

    schema = "path STRING" + "".join(f", `{n}` STRING" for n in names)
    return documents.select("path", "raw").mapInArrow(run, schema)


def read_listed_xml(files: DataFrame, fields: dict[str, str], *, stretch_bytes: int | None = None) -> DataFrame:
    """The records of XML files that a DataFrame names, without failing on files that are not well-formed.

    ``files`` gives ``path``, ``codec`` (NULL for a file stored as it is) and the
    record element ``row_tag``.  Returns ``path, complete BOOLEAN`` and the fields,
    bound as :func:`read_xml` does.  ``complete`` is NULL for records; every file also
    gives at least one row that says whether it, or a stretch of it, was sound.  A file
    that is no archive of its codec, or not well-formed to its end, has one that is
    false; its other records come out too, so keep those of files without such a row.
    A file that cannot be opened fails the job.

    Files are unpacked and parsed piece by piece, so they may be larger than a worker's
    memory, and large plain ones are read by several tasks.
    """
    spark = files.sparkSession
    sized = stored_sizes(files.select("path", "codec", "row_tag"))
    total, largest = sized.agg(F.sum("bytes"), F.max(F.when(F.col("codec").isNull(), F.col("bytes")))).first()
    size = stretch_bytes or stretch_size(spark, total)
    large = F.col("codec").isNull() & (F.coalesce("bytes", F.lit(0)) > size)
    n = max(1, spark.sparkContext.defaultParallelism * 2)
    stretches = whole_files(sized.where(~large).repartition(n))
    if (largest or 0) > size:
        stretches = stretches.unionByName(plan_stretches(sized.where(large).select("path", "row_tag"), size))
    records = parse_stretches(stretches, list(fields), on_error="mark")
    bound = [xml_int_or_zero(F.col(n)).alias(n) if kind == "int" else F.col(n) for n, kind in fields.items()]
    return records.select("path", "complete", *bound)


def bind_records(records: DataFrame, fields: dict[str, str], with_path: bool = False) -> DataFrame:
    """Type the string fields: ints strictly with a 0 default, strings as read."""
    cols = [F.col("path")] if with_path else []
    for name, kind in fields.items():
        if kind == "int":
            cols.append(xml_int_or_zero(F.col(name)).alias(name))
        elif kind == "string":
            cols.append(F.col(name))
        else:
            raise ValueError(f"field {name}: type must be 'string' or 'int', not {kind!r}")
    return records.select(*cols)


_REPORT_SCHEMA = (
    "path STRING, well_formed BOOLEAN, root STRING, records BIGINT, null_names BIGINT, default_ages BIGINT"
)


def _inspect(raw: bytes, row_tag: str) -> tuple:
    """Parse one document; count row elements, missing names and defaulted ages.

    A record's children are the elements one level below it; ``text`` holds
    the character data of every open element, so its length is the depth.
    """
    strict = re.compile(STRICT_INT_PATTERN.replace(r"\z", r"\Z"))
    state = {"root": None, "records": 0, "null_names": 0, "default_ages": 0}
    stack: list[dict] = []
    text: list[list[str]] = []

    def start(name, _attrs):
        if state["root"] is None:
            state["root"] = name
        if name == row_tag:
            stack.append({"depth": len(text), "name": False, "age": None})
        text.append([])

    def end(name):
        content = "".join(text.pop())
        if stack and name == row_tag and stack[-1]["depth"] == len(text):
            record = stack.pop()
            state["records"] += 1
            state["null_names"] += 0 if record["name"] else 1
            age = record["age"]
            trimmed = age.strip(XML_SPACE) if age is not None else None
            good = trimmed is not None and strict.match(trimmed) and -(2**31) <= int(trimmed) < 2**31
            state["default_ages"] += 0 if good else 1
        elif stack and stack[-1]["depth"] == len(text) - 1:
            if name == "name":
                stack[-1]["name"] = True
            elif name == "age":
                stack[-1]["age"] = content

    def chars(data):
        if text:
            text[-1].append(data)

    parser = xml.parsers.expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    try:
        parser.Parse(raw, True)
    except xml.parsers.expat.ExpatError:
        return (False, None, None, None, None)
    return (True, state["root"], state["records"], state["null_names"], state["default_ages"])


def inspect_xml(documents: DataFrame, row_tag: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Check XML documents given as ``path, raw BINARY``: one report row per document.

    The record element is ``row_tag``, or each row's own ``row_tag`` column
    when none is given.  Returns ``path, well_formed, root, records,
    null_names, default_ages`` plus the ``keep`` columns; the counts are NULL
    for a document that does not parse.  ``records`` counts record elements
    outside comments, ``null_names`` those with no ``name`` child and
    ``default_ages`` those whose ``age`` child is missing or not a strict
    32-bit integer.  Each document is parsed by a streaming (expat) parser.
    """
    tag = F.lit(row_tag) if row_tag is not None else F.col("row_tag")
    schema = _REPORT_SCHEMA + "".join(f", `{k}` STRING" for k in keep)
    names = ["path", "well_formed", "root", "records", "null_names", "default_ages", *keep]
    types = [pa.string(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.int64()] + [pa.string()] * len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, raws, tags = (batch.column(i).to_pylist() for i in range(3))
            rows = [_inspect(raw or b"", t) for raw, t in zip(raws, tags)]
            cols = [paths, *zip(*rows)] if rows else [[]] * 6
            cols += [batch.column(3 + i).to_pylist() for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)], names=names)

    return documents.select("path", "raw", tag.alias("_tag"), *[F.col(k).cast("string") for k in keep]).mapInArrow(
        run, schema
    )
