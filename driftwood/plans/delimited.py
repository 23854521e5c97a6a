"""Jobs over ``name;age`` delimited files: counts, conversion, validation, sketches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.delimited import format_delimited
from driftwood.operators.aggregates import approx_distinct, count_by, heavy_hitters, sample_rows
from driftwood.operators.delimited import classify_lines, line_report, parse_delimited, quarantine
from driftwood.operators.history import value_history
from driftwood.operators.records import conform
from driftwood.session import materialize
from driftwood.sinks import read_avro, write_avro, write_lines
from driftwood.sources.files import files_of, read_lines, tasks_for


def valid_people(spark: SparkSession, pattern: str) -> DataFrame:
    """``name, age`` for each valid line of the matched files; bad lines skipped."""
    return parse_delimited(read_lines(spark, pattern), on_error="skip")


def delimited_name_counts(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Count valid lines per name and write ``name,count`` lines; return ``name, count``."""
    counts = materialize(count_by(valid_people(spark, pattern).select("name"), "name"), "name-counts")
    write_lines(counts, out, format_delimited([F.col("name"), F.col("count")], ","))
    return counts


def delimited_to_avro(spark: SparkSession, pattern: str, out: str, avro_schema: str) -> DataFrame:
    """Convert delimited files to Avro records; any bad line fails the job, naming the file.

    The strict check runs inside the write, so a failing job commits no
    output.  Returns the written ``name, age`` rows.
    """
    people = parse_delimited(read_lines(spark, pattern), on_error="fail")
    write_avro(conform(people, avro_schema), out, avro_schema)
    return read_avro(spark, out).select("name", "age")


def quarantine_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Bad lines with their position: ``path, line_no, line, reason``."""
    lines = read_lines(spark, pattern, with_position=True)
    return quarantine(lines).select("path", "line_no", "line", "reason")


def quarantine_bad_lines(spark: SparkSession, pattern: str, out: str) -> DataFrame:
    """Write the bad lines (Parquet, with file, position and reason) to ``out``; return them."""
    bad = quarantine_lines(spark, pattern)
    bad.write.parquet(out)
    return spark.read.parquet(out)


def delimited_to_avro_quarantine(
    spark: SparkSession, pattern: str, out: str, quarantine_out: str, avro_schema: str
) -> DataFrame:
    """Convert valid lines to Avro and set bad lines aside; never fails on bad lines.

    The valid rows go straight from the scan to Avro.  Only the quarantine
    needs line numbers, so only that (small) branch pays for numbering;
    reading the input twice is cheaper than copying every line to a scratch
    table.  Returns the written ``name, age`` rows.
    """
    write_avro(conform(valid_people(spark, pattern), avro_schema), out, avro_schema)
    quarantine_lines(spark, pattern).write.parquet(quarantine_out)
    return read_avro(spark, out).select("name", "age")


def validate_delimited_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Per file: ``path, lines, empty_lines, valid_lines, bad_lines``; empty files report zeros.

    The file list comes from the line read's own file index, so the pattern
    is listed once.
    """
    lines = read_lines(spark, pattern)
    return line_report(lines, files_of(lines))


def approx_distinct_names(spark: SparkSession, pattern: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct names on valid lines: ``distinct_names``."""
    return approx_distinct(valid_people(spark, pattern), "name", rsd, alias="distinct_names")


def heavy_hitter_names(spark: SparkSession, pattern: str, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of valid lines: ``name, share``."""
    return heavy_hitters(valid_people(spark, pattern), "name", min_share)


def sample_people(
    spark: SparkSession, pattern: str, fraction: float = 0.01, seed: int = 42, file_key: Callable[[Column], Column] | None = None
) -> DataFrame:
    """A reproducible Bernoulli sample of the valid ``name, age`` rows.

    File and line number decide, so neither the size of tasks nor the cluster
    changes the sample.  ``file_key`` maps paths to lasting names where files
    may move between runs.
    """
    lines = read_lines(spark, pattern, with_position=True)
    path = file_key(F.col("path")) if file_key else F.col("path")
    return parse_delimited(sample_rows(lines, fraction, seed, path, "line_no"), on_error="skip")


def current_people(spark: SparkSession, pattern: str, deliveries: DataFrame) -> DataFrame:
    """Each name once, with its age from the newest file that holds it: ``name, age, path``.

    ``deliveries`` gives ``path, modified_at, file_id`` of the matched files.  Of
    files modified at the same time the one with the highest id counts, and
    within a file the last valid line of a name.  The order of reading does not
    matter, so an older file that turns up late changes nothing that a newer one
    holds.
    """
    tasks = tasks_for(spark, pattern)
    dated = _delivered_ages(spark, pattern, deliveries, tasks).repartition(tasks, "name")
    newest = dated.groupBy("name").agg(F.max(F.struct("modified_at", "file_id", "age", "path")).alias("last"))
    return newest.select("name", "last.age", "last.path")


def _delivered_ages(spark: SparkSession, pattern: str, deliveries: DataFrame, tasks: int) -> DataFrame:
    """The age that each file gives each name, on its last valid line: ``path, name, age, modified_at, file_id``.

    Lines are shuffled by file and name, so a name that is everywhere burdens no task.
    The deliveries, a short row per file, go to every task instead of the lines to them.
    """
    lines = classify_lines(read_lines(spark, pattern, with_order=True)).where("ok").select("path", "name", "age", "place")
    ages = lines.repartition(tasks, "path", "name").groupBy("path", "name").agg(F.max_by("age", "place").alias("age"))
    return ages.join(F.broadcast(deliveries.select("path", "modified_at", "file_id")), "path")


def people_history(spark: SparkSession, pattern: str, deliveries: DataFrame) -> DataFrame:
    """Which age each name had from when to when: ``name, version, age, valid_from, valid_to, files``.

    ``deliveries`` gives ``path, modified_at, file_id`` of the matched files.  A
    file gives a name the age on its last valid line; a file without the name changes
    nothing.  The versions that still hold are those of :func:`current_people`.
    """
    tasks = tasks_for(spark, pattern)
    return value_history(_delivered_ages(spark, pattern, deliveries, tasks), tasks=tasks)


def name_case_variants(spark: SparkSession, pattern: str) -> DataFrame:
    """Names on valid lines that differ only by letter case.

    Returns ``folded, spellings, lines``: the lower-cased name, its distinct
    spellings (sorted) and the number of valid lines bearing any of them, for
    every folded name written in two or more ways.  Counts per spelling are
    combined before the shuffle, so a hot name costs one row per task.
    """
    spellings = count_by(valid_people(spark, pattern).select("name"), "name")
    folded = spellings.groupBy(F.lower("name").alias("folded")).agg(
        F.array_sort(F.collect_list("name")).alias("spellings"), F.sum("count").cast("bigint").alias("lines")
    )
    return folded.where(F.size("spellings") >= 2)
