"""Loads of the people of one or more days, which can be repeated."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.records import conform
from driftwood.plans.exports import bad_lines, export_ledger, read_exports, sound_people
from driftwood.session import avro_format, materialize
from driftwood.sinks import write_avro

_LEDGER = "day DATE, dataset STRING, files BIGINT, broken_files BIGINT, people BIGINT, rejected BIGINT, loaded_at TIMESTAMP, load STRING"


def load_days(files: DataFrame, out: str, avro_schema: str) -> DataFrame:
    """Load the people of each day's files; a day that was loaded before is replaced, others stay.

    ``files`` gives ``path, codec, row_tag`` as :func:`driftwood.plans.read_exports`
    takes them, and the ``day DATE`` and ``dataset`` that each file, listed once, belongs to.  It must
    hold all files of the days to be loaded.  Returns the ledger of this load, a row per
    day and dataset: ``day, dataset, files, broken_files, people, rejected``.

    Every load writes folders of its own under ``out``: ``people`` (Avro, by day),
    ``quarantine`` (bad lines: ``path, line_no, line``) and ``broken`` (``path`` of files that
    do not unpack or are not one well-formed document, which give no people).  Its ledger is
    written last and makes it count, so a load that fails or is lost half-way
    changes nothing, and nothing is ever deleted.  :func:`people_of_days` reads the people.
    """
    spark, load = files.sparkSession, f"load-{uuid.uuid4().hex}"
    files = materialize(files.select("path", "codec", "row_tag", "day", "dataset"), "daily-files")
    rows = materialize(read_exports(files), "daily-rows")
    found = materialize(export_ledger(rows), "daily-ledger")

    people = sound_people(rows).join(F.broadcast(files.select("path", "day")), "path")
    typed = conform(people.select("name", "age", "day"), avro_schema, keep=("day",))
    write_avro(typed, f"{out}/people/load={load}", avro_schema, partition_by=("day",))
    bad_lines(rows).write.parquet(f"{out}/quarantine/load={load}")
    found.where(~F.col("complete")).select("path").write.parquet(f"{out}/broken/load={load}")

    totals = files.join(found, "path").groupBy("day", "dataset").agg(
        F.count("*").alias("files"), F.count_if(~F.col("complete")).alias("broken_files"), F.sum("people").alias("people"), F.sum("rejected").alias("rejected")
    )
    ledger = f"{out}/ledger/load={load}"
    totals.withColumn("loaded_at", F.current_timestamp()).write.parquet(ledger)
    return spark.read.parquet(ledger).drop("loaded_at")


def ledger_of_days(spark: SparkSession, out: str) -> DataFrame:
    """The ledger of every day's last load, with the ``load`` that it was."""
    ledger = spark.read.schema(_LEDGER).parquet(f"{out}/ledger")
    last = ledger.groupBy("day").agg(F.max(F.struct("loaded_at", "load")).alias("last")).select("day", "last.load")
    return ledger.join(last, ["day", "load"]).drop("loaded_at")


def people_of_days(spark: SparkSession, out: str) -> DataFrame:
    """``day, name, age`` of the people of every day's last load."""
    people = spark.read.format(avro_format(spark)).schema("name STRING, age INT, load STRING, day DATE").load(f"{out}/people")
    return people.join(ledger_of_days(spark, out).select("day", "load").distinct(), ["day", "load"]).select("day", "name", "age")
