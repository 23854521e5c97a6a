"""Session-level helpers: the shared scratch folder and the Avro format name."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Spark ships the Avro file format inside spark-sql, but the short name
# "avro" only resolves when the spark-avro module is deployed.  The class
# name works either way, so it is the fallback.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

# Into how many tasks, at most, Spark divides the listing of files.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_avro_format_cache: dict[int, str] = {}


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and streaming checkpoints there, because it
    is the one location the cluster promises every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def share_listings(spark: SparkSession) -> None:
    """Let each task of a listing take many files, unless the session sets fewer tasks already.

    Spark's default is a task for every file of a new batch, and again whenever a watch
    restarts.  Each task reports kilobytes to the driver, many times what a file's entry takes.
    """
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > few:
        spark.conf.set(LISTING_TASKS, few)


def avro_format(spark: SparkSession) -> str:
    """The format name under which this session can read and write Avro."""
    key = id(spark)
    if key in _avro_format_cache:
        return _avro_format_cache[key]
    probe = f"{scratch_root(spark)}/avro-format-probe-{uuid.uuid4().hex}"
    chosen = AVRO_FORMATS[-1]
    for name in AVRO_FORMATS:
        try:
            spark.read.format(name).schema("x INT").load(probe)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                chosen = name
                break
            continue
        chosen = name
        break
    _avro_format_cache[key] = chosen
    return chosen


def materialize(df, label: str):
    """Write a result once as Parquet under the scratch root and read it back.

    Jobs that both write a sink and return their rows use this so the rows
    are computed once, and the returned DataFrame no longer depends on the
    input files (its lineage is cut at the written table).
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
