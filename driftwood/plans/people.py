"""Jobs that combine people from delimited and XML sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.delimited import parse_delimited
from driftwood.operators.records import conform
from driftwood.plans.delimited import valid_people
from driftwood.plans.xml_records import PERSON
from driftwood.sinks import read_avro, write_avro
from driftwood.sources.files import read_lines
from driftwood.sources.xml import read_xml


def all_people_to_avro(
    spark: SparkSession, delimited_pattern: str, xml_pattern: str, out: str, avro_schema: str, row_tag: str = "person"
) -> DataFrame:
    """Write strictly parsed delimited people and XML people as one Avro dataset.

    Rows keep their multiplicity; any bad delimited line or malformed XML
    file fails the job before anything is committed.  Returns the written
    ``name, age`` rows.
    """
    lines = parse_delimited(read_lines(spark, delimited_pattern), on_error="fail")
    records = read_xml(spark, xml_pattern, row_tag, PERSON)
    write_avro(conform(lines.unionByName(records), avro_schema), out, avro_schema)
    return read_avro(spark, out).select("name", "age")


def name_counts_all_sources(
    spark: SparkSession, delimited_pattern: str, xml_sources: list[tuple[str, str]]
) -> DataFrame:
    """Count people per name over valid delimited lines and XML records.

    ``xml_sources`` lists ``(pattern, row_tag)`` pairs.  Returns ``name,
    from_lines, from_xml, count``; NULL names form one group.  Both sides are
    tagged and counted in a single aggregation, so there is one shuffle.
    """
    lines = valid_people(spark, delimited_pattern).select("name", F.lit(True).alias("_line"))
    xml = [
        read_xml(spark, pattern, tag, {"name": "string"}).select("name", F.lit(False).alias("_line"))
        for pattern, tag in xml_sources
    ]
    people = reduce(DataFrame.unionByName, xml, lines)
    return people.groupBy("name").agg(
        F.count_if(F.col("_line")).alias("from_lines"),
        F.count_if(~F.col("_line")).alias("from_xml"),
        F.count(F.lit(1)).alias("count"),
    )
