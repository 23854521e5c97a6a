"""Jobs over whole text files: lengths, scans, copies, Avro, reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.paths import day_folder
from driftwood.functions.text import decode_utf8, has_bom, is_invalid_utf8, utf16_length
from driftwood.operators.aggregates import count_by, length_quantiles
from driftwood.operators.duplicates import repeated_contents
from driftwood.operators.records import conform
from driftwood.session import materialize
from driftwood.sinks import drain, read_avro, write_avro, write_lines
from driftwood.sources.archives import connect_s3, read_listed_files
from driftwood.sources.files import ZIP, read_files, read_lines
from driftwood.sources.storage import storage_options_by_file


def file_lengths(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Write ``path,length`` for every matched file; return ``path, length``.

    length is the decoded content's size in UTF-16 code units, terminators and
    BOM included.  Zero-byte files report 0; a file that cannot be
    decompressed fails the job, naming it.
    """
    lengths = read_files(spark, pattern).select("path", utf16_length(F.col("content")).alias("length"))
    result = materialize(lengths, "file-lengths")
    write_lines(result, out, F.concat_ws(",", "path", F.col("length").cast("string")))
    return result


def word_counts(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Count every word of the matched files, write ``word,count`` lines, and return ``word, count``.

    A word is a longest run of characters other than Unicode white space, so
    punctuation and digits belong to words; words compare exactly.  A leading
    BOM is dropped, and a file that cannot be decompressed fails the job.
    """
    text = F.regexp_replace("content", r"^\x{FEFF}", "")
    words = read_files(spark, pattern).select(
        F.explode(F.regexp_extract_all(text, F.lit(r"[^\p{IsWhite_Space}]+"), F.lit(0))).alias("word")
    )
    counts = materialize(count_by(words, "word"), "word-counts")
    write_lines(counts, out, F.concat_ws(",", "word", F.col("count").cast("string")))
    return counts


def scan_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read and decode every matched file in full, write nothing; report ``files, chars``.

    This is the text-scan workload: each file is decompressed and decoded,
    and its UTF-16 length is observed while the rows are discarded.
    """
    files = read_files(spark, pattern)
    metrics = drain(files, chars=F.coalesce(F.sum(utf16_length(F.col("content"))), F.lit(0)).cast("bigint"))
    return spark.createDataFrame([(int(metrics["rows"]), int(metrics["chars"]))], "files BIGINT, chars BIGINT")


def copy_text_files(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Copy each file's decoded content, plus ``\\n``, into text files under ``out``.

    Files that cannot be read or decompressed are logged and copied as empty content.
    Returns one ``content`` row per input file (without the added newline).
    """
    files = read_files(spark, pattern, on_error="empty").select("content")
    write_lines(files, out, "content")
    return files


def text_files_to_avro(spark: SparkSession, pattern: str, out: str, avro_schema: str) -> DataFrame:
    """Store each file as one Avro record ``path, content`` with the given schema."""
    write_avro(conform(read_files(spark, pattern), avro_schema), out, avro_schema)
    return read_avro(spark, out).select("path", "content")


def folder_length_totals(spark: SparkSession, pattern: str, folder: str) -> DataFrame:
    """Per ``YYYY/MM/DD`` folder after ``/<folder>/``: ``day, files, chars``."""
    files = read_files(spark, pattern).select(
        day_folder(F.col("path"), folder).alias("day"), utf16_length(F.col("content")).alias("chars")
    )
    return files.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("files"), F.sum("chars").cast("bigint").alias("chars")
    )


def note_length_quantiles(
    spark: SparkSession, pattern: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of file lengths (UTF-16 units): ``q, length``."""
    lengths = read_files(spark, pattern).select(utf16_length(F.col("content")).alias("length"))
    return length_quantiles(lengths, "length", list(qs), accuracy)


def file_length_units(spark: SparkSession, pattern: str) -> DataFrame:
    """Per file: ``bytes, code_points, utf16_units, bom, invalid`` of the decompressed content."""
    raw = read_files(spark, pattern, decode=False)
    text = decode_utf8(F.col("content"))
    return raw.select(
        "path",
        F.octet_length("content").cast("bigint").alias("bytes"),
        F.length(text).cast("bigint").alias("code_points"),
        utf16_length(text).alias("utf16_units"),
        has_bom(F.col("content")).alias("bom"),
        is_invalid_utf8(F.col("content")).alias("invalid"),
    )


def repeated_file_contents(spark: SparkSession, pattern: str) -> DataFrame:
    """Groups of files with identical decoded content: ``paths, files, length``."""
    return repeated_contents(read_files(spark, pattern))


def read_note_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Every line of the matched files: ``path, line``."""
    return read_lines(spark, pattern)


def forced_gzip_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Lines of files that are all gzip whatever their names: ``path, line``.

    A body that is not a complete gzip stream fails the job, naming the file.
    """
    return read_lines(spark, pattern, compression="gzip")


def zip_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """The single entry of each matched ``.zip`` archive, decoded: ``path, content``.

    An archive that cannot be opened fails the job, naming it.
    """
    return read_files(spark, pattern, names=ZIP)


def read_listed_text(files: DataFrame, *, path_col: str = "path") -> DataFrame:
    """Read the files a DataFrame names (hidden names too), tolerating bad ones.

    Returns ``path, content, ok``: content decoded as UTF-8, empty with
    ``ok = false`` when the file cannot be read or decompressed.
    """
    raw = read_listed_files(files, path_col=path_col, on_error="empty")
    return raw.select("path", decode_utf8(F.col("raw").cast("string")).alias("content"), "ok")


def read_files_across_regions(files: DataFrame, locations: DataFrame, *, connect: Callable = connect_s3) -> DataFrame:
    """Read text files of several object-store regions in one job: ``path, region, content, ok``.

    ``files`` names them by ``uri``.  Each is read with the region and part size of its
    location, the one with the longest ``uri_prefix`` that starts the URI; ``region`` is
    NULL for a local file.  Bad files give empty content and ``ok = false``.
    """
    placed = storage_options_by_file(files, locations).select("path", "region")
    raw = read_listed_files(placed, on_error="empty", keep=("region",), locations=locations, connect=connect)
    return raw.select("path", "region", decode_utf8(F.col("raw").cast("string")).alias("content"), "ok")


def unreadable_files(files: DataFrame, *, path_col: str = "path", keep: tuple[str, ...] = ()) -> DataFrame:
    """The listed files that cannot be read or decompressed: ``path, opened`` and the ``keep`` columns.

    ``opened`` is true where the bytes are not what the file's name says, and
    false where the file could not be read at all.  ``keep`` names columns of
    ``files`` (for example a codec).
    """
    raw = read_listed_files(files, path_col=path_col, on_error="empty", keep=keep)
    return raw.where(~F.col("ok")).select("path", "opened", *keep)
