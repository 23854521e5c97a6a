"""Jobs over XML record files: counts, scans, conversions, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.delimited import format_delimited
from driftwood.operators.aggregates import count_by
from driftwood.operators.records import conform
from driftwood.session import materialize
from driftwood.sinks import drain, read_avro, write_avro, write_lines
from driftwood.sources.archives import read_listed_files
from driftwood.sources.xml import inspect_xml, read_xml

PERSON = {"name": "string", "age": "int"}
RECORD = {"name": "string", "age": "int", "comment": "string"}

#: Documents that a task checks, about: all of them may be in a worker's memory together.
FILES_PER_TASK = 64


def xml_name_counts(
    spark: SparkSession, pattern: str, out: str, row_tag: str = "record", *, prefix: str | None = None
) -> DataFrame:
    """Count records per name (NULL is one group) and write ``name,count`` lines.

    Only the ``name`` child is parsed.  With ``prefix`` the output files are
    named ``<prefix>-SSSSS-of-NNNNN``.  Returns ``name, count``.
    """
    names = read_xml(spark, pattern, row_tag, {"name": "string"})
    counts = materialize(count_by(names, "name"), "xml-name-counts")
    write_lines(counts, out, format_delimited([F.col("name"), F.col("count")], ","), prefix=prefix)
    return counts


def age_value_counts(spark: SparkSession, pattern: str, row_tag: str = "person") -> DataFrame:
    """Count records per bound age (defaults to 0 included): ``age, count``."""
    return count_by(read_xml(spark, pattern, row_tag, {"age": "int"}), "age")


def scan_xml(spark: SparkSession, pattern: str, row_tag: str = "person", fields: dict | None = None) -> DataFrame:
    """Bind every record and discard it; report ``records, null_names``.

    Every field is bound (the ``noop`` sink keeps them all), so a malformed
    file fails the scan.
    """
    records = read_xml(spark, pattern, row_tag, fields or PERSON)
    metrics = drain(records, null_names=F.count_if(F.col("name").isNull()))
    return spark.createDataFrame([(int(metrics["rows"]), int(metrics["null_names"]))], "records BIGINT, null_names BIGINT")


def xml_to_delimited(spark: SparkSession, pattern: str, out: str, row_tag: str = "person") -> DataFrame:
    """Write each record as a ``name;age`` line, NULL name as ``null``; return ``line``.

    The lines are written in one pass over the XML; the returned DataFrame
    is the same plan, evaluated again only if the caller reads it.
    """
    people = read_xml(spark, pattern, row_tag, PERSON)
    lines = people.select(format_delimited([F.col("name"), F.col("age")], ";").alias("line"))
    write_lines(lines, out, "line")
    return lines


def xml_to_avro(spark: SparkSession, pattern: str, out: str, avro_schema: str, row_tag: str = "person") -> DataFrame:
    """Convert records to Avro ``name, age`` with the given schema; return the written rows."""
    write_avro(conform(read_xml(spark, pattern, row_tag, PERSON), avro_schema), out, avro_schema)
    return read_avro(spark, out).select("name", "age")


def read_xml_records(spark: SparkSession, pattern: str, row_tag: str = "record") -> DataFrame:
    """Bind every record to ``name, age, comment``."""
    return read_xml(spark, pattern, row_tag, RECORD)


def xml_validation_report(files: DataFrame) -> DataFrame:
    """Check each listed XML file: well-formedness, root element and record counts.

    ``files`` names every file to check (hidden ones too) with ``path``,
    ``root_tag`` and ``row_tag``.  Returns ``path, well_formed, root_ok,
    records, null_names, default_ages``; all but ``well_formed`` are NULL for
    a file that does not parse, and ``well_formed`` too for one that could not
    be opened.
    """
    tasks = max(2 * files.sparkSession.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK + 1)
    raw = read_listed_files(files, on_error="empty", keep=("root_tag", "row_tag"), partitions=tasks)
    report = inspect_xml(raw, keep=("root_tag", "opened"))
    return report.select(
        "path",
        F.when(F.col("opened") == "true", F.col("well_formed")).alias("well_formed"),
        F.when(F.col("well_formed"), F.col("root") == F.col("root_tag")).alias("root_ok"),
        "records",
        "null_names",
        "default_ages",
    )
