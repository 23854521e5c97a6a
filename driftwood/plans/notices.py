"""Jobs over the file inventory and the log of arrival notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators.duplicates import first_notices
from driftwood.sources.storage import storage_options_by_file


def dedupe_file_arrivals(notices: DataFrame, files: DataFrame) -> DataFrame:
    """One row per announced file: ``file_id, path, first_seen_at, notices``.

    Notices are reduced per file first (partial aggregation absorbs files
    announced many times); only then is the path looked up, with NULL for a
    file the inventory does not list.
    """
    firsts = first_notices(notices.select("file_id", "seen_at"))
    paths = files.select("file_id", F.col("uri").alias("path"))
    return firsts.join(paths, "file_id", "left").select("file_id", "path", "first_seen_at", "notices")


def storage_options(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Per inventory file: ``path, fs_uri, scheme, region, part_size_bytes``."""
    return storage_options_by_file(files, locations, uri_col="uri")


def unannounced_files(files: DataFrame, notices: DataFrame) -> DataFrame:
    """Inventory files that no notice announced: ``path, dataset, modified_at``.

    These are the files a notice-driven watcher never sees; a folder listing
    has to catch them.  An anti-join on the file key, so only keys shuffle.
    """
    announced = notices.select("file_id")
    missing = files.select("file_id", F.col("uri").alias("path"), "dataset", "modified_at").join(
        announced, "file_id", "left_anti"
    )
    return missing.select("path", "dataset", "modified_at")


def arrival_delays(files: DataFrame, notices: DataFrame, *, late_after: str = "1 day") -> DataFrame:
    """Per dataset, how long after modification files are first announced.

    Returns ``dataset, files, notices, max_delay_seconds, late_files`` over
    announced files: the number of files and notices, the longest gap between
    a file's modification and its first notice, and how many files were first
    announced more than ``late_after`` after modification.  Use it to size a
    watcher's file-age limit or watermark.
    """
    firsts = notices.groupBy("file_id").agg(F.min("seen_at").alias("first_seen_at"), F.count(F.lit(1)).alias("n"))
    joined = firsts.join(files.select("file_id", "dataset", "modified_at"), "file_id")
    delay = F.unix_micros("first_seen_at") - F.unix_micros("modified_at")
    late = F.col("first_seen_at") > F.col("modified_at") + F.expr(f"INTERVAL {late_after}")
    return joined.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n").cast("bigint").alias("notices"),
        F.max(F.floor(delay / 1_000_000)).cast("bigint").alias("max_delay_seconds"),
        F.count_if(late).alias("late_files"),
    )
