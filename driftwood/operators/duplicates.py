"""Duplicate detection: identical file contents and repeated arrival notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.text import utf16_length


def repeated_contents(
    files: DataFrame, *, path_col: str = "path", content_col: str = "content", as_rows: bool = False
) -> DataFrame:
    """Groups of two or more files whose contents are equal strings.

    Contents are reduced to a SHA-256 digest and UTF-16 length before the
    shuffle, so only fixed-size keys and paths move, never file contents.
    Returns ``paths ARRAY<STRING>`` (ascending), ``files BIGINT``,
    ``length BIGINT``: one row per group, whose path list is built from
    per-task partial lists.

    A group of copies can be very large (every empty file, say); with
    ``as_rows=True`` no group is collected: the result is one row per member,
    ``digest, path, files, length``, from group sizes counted per task and
    joined back (adaptive execution splits a skewed group's join partition).
    """
    keyed = files.select(
        F.col(path_col).alias("path"),
        F.sha2(F.col(content_col), 256).alias("digest"),
        utf16_length(F.col(content_col)).alias("length"),
    )
    if as_rows:
        sizes = keyed.groupBy("digest", "length").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") >= 2)
        return keyed.join(sizes, ["digest", "length"]).select("digest", "path", "files", "length")
    groups = keyed.groupBy("digest", "length").agg(
        F.count(F.lit(1)).alias("files"), F.collect_list("path").alias("paths")
    )
    return groups.where(F.col("files") >= 2).select(
        F.array_sort("paths").alias("paths"), "files", "length"
    )


def first_notices(notices: DataFrame, *, key: str = "file_id", time_col: str = "seen_at") -> DataFrame:
    """One row per key: the earliest notice time and the number of notices.

    Exact duplicates count each time; late or out-of-order notices count like
    any other.  Returns ``key, first_<time_col>, notices``.
    """
    return notices.groupBy(key).agg(
        F.min(time_col).alias("first_" + time_col), F.count(F.lit(1)).alias("notices")
    )
