"""Jobs over exports: listed files whose compression is known from the list, not from their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.delimited import field, format_delimited, strict_int
from driftwood.operators.records import conform
from driftwood.plans.xml_records import PERSON
from driftwood.session import materialize
from driftwood.sinks import read_avro, write_avro
from driftwood.sources.listed_lines import line_numbers, read_listed_lines
from driftwood.sources.xml import read_listed_xml, read_xml


def compressed_xml_to_avro(
    files: DataFrame, out: str, quarantine_out: str, avro_schema: str, row_tag: str = "person"
) -> DataFrame:
    """Load the people of complete XML files into Avro; set files that were cut short aside whole.

    ``files`` gives ``path`` and ``codec`` (``gzip``, ``bzip2``, ``deflate``,
    ``zip``, or ``none``), which holds whatever the file is called.  A file that
    does not decompress, or is not one well-formed document, gives no record; its
    ``path`` goes to the Parquet table ``quarantine_out``.  A file that cannot be
    opened fails the job.  Returns the written ``name, age`` rows.

    Each file is parsed once, piece by piece, into a scratch table from which both
    outputs come.
    """
    spark = files.sparkSession
    listed = files.select("path", _codec(), F.lit(row_tag).alias("row_tag"))
    parsed = materialize(read_listed_xml(listed, PERSON), "parsed-exports")
    broken = parsed.where(~F.col("complete")).select("path").distinct()
    broken.write.parquet(quarantine_out)
    people = parsed.where(F.col("complete").isNull()).join(broken, "path", "left_anti")
    write_avro(conform(people.select("name", "age"), avro_schema), out, avro_schema)
    return read_avro(spark, out).select("name", "age")


def _codec() -> Column:
    return F.nullif("codec", F.lit("none")).alias("codec")


def read_exports(files: DataFrame) -> DataFrame:
    """The people of exports of several formats, with what each file gave.

    ``files`` gives ``path``, ``codec`` (NULL or ``none`` for a file stored as it is)
    and ``row_tag``, the record element of an XML file, NULL for ``name;age`` lines.
    Returns ``path, complete, ok, name, age``.  A row with ``complete`` is about the
    file: false if it does not decompress or is not one well-formed document.  Any other
    row is a record or a line that is not empty, with ``ok`` false for a line without a
    valid age.  :func:`export_ledger` and :func:`sound_people` read this.  Lines also
    have ``line``, ``start`` and ``nth``, by which :func:`bad_lines` places them.
    """
    listed = files.select("path", _codec(), "row_tag")
    records = read_listed_xml(listed.where(F.col("row_tag").isNotNull()), PERSON)
    lines = read_listed_lines(listed.where(F.col("row_tag").isNull()), on_error="mark", with_position=True).where("complete IS NOT NULL OR line != ''")
    age = strict_int(field(F.col("line"), 2))
    of_record = F.col("complete").isNull()
    people = records.select("path", "complete", F.when(of_record, True).alias("ok"), "name", "age")
    bound = [F.when(of_record, age.isNotNull()).alias("ok"), field(F.col("line"), 1).alias("name"), age.alias("age")]
    return people.unionByName(lines.select("path", "complete", *bound, "line", "start", "nth"), allowMissingColumns=True)


def bad_lines(rows: DataFrame) -> DataFrame:
    """``path, line_no, line`` of the lines without a valid age in :func:`read_exports`."""
    lines = rows.where(F.col("start").isNotNull())
    return line_numbers(lines, lines.where(~F.col("ok"))).select("path", "line_no", "line")


def export_ledger(rows: DataFrame) -> DataFrame:
    """What each file of :func:`read_exports` gave: ``path, complete, people, rejected``; nothing if incomplete."""
    files = rows.groupBy("path").agg(
        F.bool_and("complete").alias("complete"), F.count_if("ok").alias("people"), F.count_if(~F.col("ok")).alias("rejected")
    )
    counted = [F.when(F.col("complete"), F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in ("people", "rejected")]
    return files.select("path", "complete", *counted)


def sound_people(rows: DataFrame) -> DataFrame:
    """``path, name, age`` of the people in complete files of :func:`read_exports`.

    The paths of broken files go to every task, so no people are shuffled.
    """
    broken = rows.where(~F.col("complete")).select("path").distinct()
    return rows.where("ok").join(F.broadcast(broken), "path", "left_anti").select("path", "name", "age")


def delimited_losses(people: DataFrame) -> DataFrame:
    """People who would not come back unchanged from unquoted ``name;age`` text.

    Returns ``name, age, outcome, records``, one row per distinct pair that
    does not read back as exactly one person with the same name and age:
    ``rejected`` if any of its lines has no valid age, else ``altered``.  A NULL
    name is printed as ``null`` and never comes back.  Equal people are counted
    before anything is checked, within each task first.
    """
    pairs = people.groupBy("name", "age").agg(F.count(F.lit(1)).alias("records"))
    text = format_delimited([F.col("name"), F.col("age")], ";")
    lines = F.filter(F.split(text, r"\r\n|\r|\n", -1), lambda line: line != "")
    rejected = F.exists("_lines", lambda line: strict_int(field(line, 2)).isNull())
    first = F.get("_lines", F.lit(0))
    same: Column = (
        (F.size("_lines") == 1) & field(first, 1).eqNullSafe(F.col("name")) & strict_int(field(first, 2)).eqNullSafe(F.col("age"))
    )
    outcome = F.when(rejected, "rejected").when(~same, "altered")
    checked = pairs.withColumn("_lines", lines).select("name", "age", outcome.alias("outcome"), "records")
    return checked.where(F.col("outcome").isNotNull())


def xml_conversion_losses(spark: SparkSession, pattern: str, row_tag: str = "record") -> DataFrame:
    """:func:`delimited_losses` of the matched XML files' records; a malformed file fails the job."""
    return delimited_losses(read_xml(spark, pattern, row_tag, PERSON))
