"""File listing, whole-file reads and line reads over a path or glob pattern.

Strict reads go through Spark's file sources, which keep a read's file index on
the driver and skip names starting with ``.`` or ``_``.  Scans drop zero-byte
files, so readers that promise one row per file add those back from the same
index.  Matches and tolerant reads list inside tasks instead
(:mod:`driftwood.sources.listing`).  Decompression follows the file extension:
whole-file reads decompress in Python under one strict rule, line reads use
Hadoop's streaming codecs so large plain files still split into tasks, and zip
archives always go through Python (:mod:`driftwood.sources.archives`).  A
zero-byte file whose name asks for decompression is no archive, so every reader
treats it as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.functions.paths import file_name, is_hidden_name, unescape_path
from driftwood.functions.text import decode_utf8, split_lines
from driftwood.sources.archives import decompress_contents, read_listed_files
from driftwood.sources.listing import expand_braces, list_in_tasks, name_rule

# Globs for the names of archives.
ZIP = "*.[zZ][iI][pP]"
PACKED = "*.{[gG][zZ],[bB][zZ]2,[dD][eE][fF][lL][aA][tT][eE],[zZ][iI][pP]}"

#: Stored bytes whose lines one task of a shuffle gets, about; as sorted rows they take many times that.
TASK_BYTES = 8 << 20


def packed_name(name: Column) -> Column:
    """True for file names whose extension asks for decompression."""
    return F.lower(name).rlike(r"\.(gz|bz2|deflate|zip)$")


def list_files(spark: SparkSession, pattern: str, names: str | None = None) -> DataFrame:
    """The pattern's files as a ``binaryFile`` relation: listed once, read lazily.

    Every branch below is derived from this one DataFrame, so they share one
    file index and the pattern is listed once however many branches read it.
    Selecting only ``path`` and ``length`` reads no content, and filters on
    ``_metadata.file_name`` prune files before they are opened.  ``names`` is a
    glob that file names must match; without one, a pattern that matches no
    file raises.
    """
    reader = spark.read.format("binaryFile")
    if names is not None:
        reader = reader.option("pathGlobFilter", names)
    files = reader.load(pattern)
    if names is None and files_of(files).isEmpty():
        raise FileNotFoundError(f"no file matches {pattern}")
    return files.where(~F.col("_metadata.file_name").rlike(r"^[._]"))


def files_of(df: DataFrame) -> DataFrame:
    """The visible files a DataFrame reads, zero-byte ones included: ``path``.

    Taken from the file indexes that Spark already holds for ``df``, so nothing
    is listed again.  The paths become a table inside the JVM; none of them is
    copied to Python.
    """
    spark = df.sparkSession
    jvm = spark._jvm
    listed = df._jdf.inputFiles()
    objects = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, len(listed))
    jvm.java.lang.System.arraycopy(listed, 0, objects, 0, len(listed))
    paths = spark._jsparkSession.createDataset(jvm.java.util.Arrays.asList(objects), jvm.org.apache.spark.sql.Encoders.STRING())
    plain = F.regexp_replace(unescape_path(F.col("value")), "^file:///", "file:/")
    return DataFrame(paths.toDF(), spark).select(plain.alias("path")).where(~is_hidden_name(F.col("path")))


def _sizes(files: DataFrame) -> DataFrame:
    """``path, length`` of every file of a listing; 0 for those that the scan leaves out."""
    sizes = files_of(files).join(files.select("path", "length"), "path", "left")
    return sizes.select("path", F.coalesce("length", F.lit(0)).cast("bigint").alias("length"))


def _empty_files(files: DataFrame, packed: Column) -> DataFrame:
    """Paths of a listing's zero-byte files; fails on one for which ``packed`` holds.

    The check is part of the filter on the length, so it is neither dropped with
    unused columns nor tried on other files.
    """
    broken = F.raise_error(F.concat(F.lit("cannot read "), F.col("path"), F.lit(": empty archive"))).cast("boolean")
    empty = F.when(F.col("length") > 0, False).when(packed, broken).otherwise(True)
    return _sizes(files).where(empty).select("path")


def match_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files a pattern matches: ``path STRING, length BIGINT`` (stored bytes).

    Tasks list the folders (:func:`driftwood.sources.listing.list_in_tasks`), so
    no list of paths is held on Spark's driver.  Only file metadata is read, and
    zero-byte files are listed too.  A pattern that matches nothing raises.
    """
    return _manifest(spark, pattern).select("path", "length")


def _manifest(spark: SparkSession, pattern: str, names: str | None = None) -> DataFrame:
    """The files of a pattern, listed by tasks; fails without any unless ``names`` selects some."""
    files = list_in_tasks(spark, pattern)
    if names is not None:
        return files.where(file_name(F.col("path")).rlike("^(?:" + "|".join(name_rule(n) for n in expand_braces(names)) + ")$"))
    if files.isEmpty():
        raise FileNotFoundError(f"no file matches {pattern}")
    return files


def read_files(
    spark: SparkSession,
    pattern: str,
    *,
    on_error: str = "fail",
    decode: bool = True,
    compression: str = "auto",
    names: str | None = None,
) -> DataFrame:
    """Read each file whole, decompressed by extension: one row per file.

    Returns ``path STRING, content STRING`` and, with ``on_error="empty"``,
    ``ok BOOLEAN``.  Content is decoded as UTF-8 with U+FFFD for invalid
    sequences; a BOM stays as U+FEFF and line terminators stay.  With
    ``decode=False`` content keeps the raw decompressed bytes, so byte counts
    and UTF-8 validity can still be measured.

    ``on_error="fail"`` fails the job naming the first unreadable file.  Plain
    files are then read on the JVM; compressed ones travel in Arrow batches to
    Python, one row per file.  ``on_error="empty"`` logs a file that cannot be
    opened, read or decompressed and yields empty content with ``ok = false``;
    tasks then list and open every file themselves (:func:`read_listed_files`).

    ``compression`` names a codec (``gzip``, ``bzip2``, ``deflate``, ``zip``) to
    apply to every file whatever its name.  ``names`` is a glob that file names
    must match; with it, no match gives no rows instead of an error.
    """
    if on_error not in ("fail", "empty"):
        raise ValueError("on_error must be 'fail' or 'empty'")
    if on_error == "empty":
        found = read_listed_files(_manifest(spark, pattern, names), codec=compression, on_error="empty")
        raw = found.raw.cast("string")
        return found.select("path", (decode_utf8(raw) if decode else raw).alias("content"), "ok")
    files = list_files(spark, pattern, names)
    if compression != "auto":
        everything = decompress_contents(files, codec=compression)
        packed = F.lit(True)
    else:
        name = F.col("_metadata.file_name")
        plain = files.where(~packed_name(name)).select("path", F.col("content").alias("raw"))
        archives = decompress_contents(files.where(packed_name(name)))
        if not files_of(files).where(packed_name(F.col("path"))).isEmpty():
            plain = plain.unionByName(archives.select("path", "raw"))
        everything = plain
        packed = packed_name(F.col("path"))
    empty = _empty_files(files, packed).select("path", F.lit("").alias("raw"))
    everything = everything.select("path", F.col("raw").cast("string").alias("raw")).unionByName(empty)
    return everything.select("path", (decode_utf8(F.col("raw")) if decode else F.col("raw")).alias("content"))


def line_position_columns(with_row: bool = True) -> list:
    """Columns that locate a scanned line: its file, its split and its scan order.

    Streaming plans cannot number rows, so a watcher selects the file and
    split only and adds the scan order (``with_row_order``) per micro-batch.
    """
    cols = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_split")]
    return cols + ([F.monotonically_increasing_id().alias("_row")] if with_row else [])


def with_row_order(rows: DataFrame) -> DataFrame:
    """Add the scan order ``_row`` to rows taken straight from a text scan."""
    return rows.withColumn("_row", F.monotonically_increasing_id())


def number_lines(rows: DataFrame) -> DataFrame:
    """Number scanned lines from 1 within each file: ``path, line_no, line``.

    ``rows`` holds :func:`line_position_columns` and ``value`` straight from
    a text scan.  Each split's lines are counted, the counts are summed per
    file in split order, and each line adds its offset within its split, so
    only one row per split is shuffled and joined back (broadcast by adaptive
    execution when small).
    """
    splits = rows.groupBy("_file", "_split").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return rows.join(splits, ["_file", "_split"]).select(
        unescape_path(F.col("_file")).alias("path"),
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        decode_utf8(F.col("value")).alias("line"),
    )


def tasks_for(spark: SparkSession, pattern: str) -> int:
    """In how many tasks to shuffle the matched files' lines, so that none of them grows with the input."""
    stored = list_files(spark, pattern).agg(F.sum("length")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, stored // TASK_BYTES + 1)


def read_lines(
    spark: SparkSession, pattern: str, *, with_position: bool = False, with_order: bool = False, compression: str = "auto"
) -> DataFrame:
    """Read files line by line: ``path STRING, line STRING`` (plus ``line_no INT``).

    Lines end at LF, CRLF or a lone CR and lose their terminator; empty lines
    stay; a final terminator does not start an extra line; a leading BOM is
    not part of the first line.  Lines are decoded as UTF-8 with U+FFFD for
    invalid sequences.  Plain and Hadoop-compressed files are split by the
    text source (large plain files split across tasks); zip archives are
    unpacked in Python and split on the JVM.

    ``with_position`` numbers lines from 1 within each file.  Numbering works
    across file splits: each split's lines are counted, the counts are summed
    per file in split order, and each line adds its offset within the split.
    Only one row per split is shuffled for that.  Where just the order of a file's lines
    matters, ``with_order`` shuffles nothing: it adds ``place``, which is greater for a later line.

    ``compression`` names a codec to apply to every file whatever its name
    (for example gzip under ``.dat`` or ``.log``); such files are read whole.
    """
    if compression != "auto":
        return _lines_of(read_files(spark, pattern, compression=compression), with_position, with_order)
    text = spark.read.text(pattern)
    name = F.col("_metadata.file_name")
    scan = text.where(~name.rlike(r"^[._]") & ~F.lower(name).endswith(".zip"))
    if with_position:
        lines = number_lines(scan.select(*line_position_columns(), F.col("value")))
    else:
        _, split, row = line_position_columns()
        order = [F.struct(split.alias("split"), row.alias("row")).alias("place")] if with_order else []
        lines = scan.select(unescape_path(F.col("_metadata.file_path")).alias("path"), *order, decode_utf8(F.col("value")).alias("line"))
    archives = files_of(text).where(packed_name(F.col("path")))
    found = archives.agg(F.count("*").alias("files"), F.count_if(F.lower("path").endswith(".zip")).alias("zips")).first()
    if not found.files:
        return lines
    # The text scan reads no zips, and skips zero-byte archives, which must fail.
    packed = list_files(spark, pattern, PACKED)
    if packed.count() < found.files:
        broken = _empty_files(packed, F.lit(True)).select("path", F.lit("").alias("content"))
        lines = lines.unionByName(_lines_of(broken, with_position, with_order))
    if found.zips:
        zipped = decompress_contents(packed.where(F.lower("_metadata.file_name").endswith(".zip")))
        whole = zipped.select("path", decode_utf8(F.col("raw").cast("string")).alias("content"))
        lines = lines.unionByName(_lines_of(whole, with_position, with_order))
    return lines


def _lines_of(whole: DataFrame, with_position: bool, with_order: bool = False) -> DataFrame:
    """Lines of files read whole (``path, content``), numbered from 1 or with their order if asked."""
    lines = whole.select("path", F.posexplode(split_lines(F.col("content"))).alias("line_no", "line"))
    position = [(F.col("line_no") + 1).cast("int").alias("line_no")] if with_position else []
    if with_order and not with_position:
        position = [F.struct(F.lit(0).cast("bigint").alias("split"), F.col("line_no").cast("bigint").alias("row")).alias("place")]
    return lines.select("path", *position, "line")
