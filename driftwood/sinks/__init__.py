"""Writers: text lines, text under a file-name prefix, Avro, and read-and-discard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftwood.session import avro_format


def write_lines(
    df: DataFrame, path: str, line: str | Column = "line", *, mode: str = "errorifexists", prefix: str | None = None
) -> None:
    """Write one text line per row: the value, then ``\\n``.

    Nothing is quoted or escaped.  Spark writes one file per task; with
    ``prefix`` the committed files are renamed ``<prefix>-SSSSS-of-NNNNN``
    afterwards (renames are copies on object stores, so this is opt-in).
    """
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).text(path)
    if prefix is not None:
        rename_shards(df.sparkSession, path, prefix)


def rename_shards(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Rename a folder's ``part-*`` files to ``<prefix>-SSSSS-of-NNNNN``, in name order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    parts = sorted(
        str(status.getPath().getName())
        for status in fs.listStatus(root)
        if str(status.getPath().getName()).startswith("part-")
    )
    names = []
    for i, name in enumerate(parts):
        target = f"{prefix}-{i:05d}-of-{len(parts):05d}"
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(root, name), jvm.org.apache.hadoop.fs.Path(root, target)):
            raise OSError(f"could not rename {folder}/{name} to {target}")
        names.append(target)
    return names


def write_avro(
    df: DataFrame,
    path: str,
    avro_schema: str | None = None,
    *,
    mode: str = "errorifexists",
    compression: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write Avro container files, with ``avro_schema`` (JSON) in every file header.

    Spark matches Avro fields to columns by name; nullable fields must be
    unions with ``null``.  Without a schema the record is named
    ``topLevelRecord`` and has no defaults.  ``partition_by`` columns become folders
    and are no part of the records.
    """
    writer = df.write.format(avro_format(df.sparkSession)).mode(mode).partitionBy(*partition_by)
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro files written by :func:`write_avro`."""
    return spark.read.format(avro_format(spark)).load(path)


def drain(df: DataFrame, **metrics: Column) -> dict:
    """Run the plan to the end and discard the rows; return the named metrics.

    The ``noop`` sink makes Spark evaluate every row (a ``count()`` could
    prune the columns whose evaluation is the point), and the metrics are
    collected alongside by an observation.
    """
    observation = Observation("drain")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in metrics.items()])
    observed.write.format("noop").mode("overwrite").save()
    return observation.get
