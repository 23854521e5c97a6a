"""Storage addresses and options for local and S3 locations.

S3 objects are reached through Hadoop's S3A connector, so ``s3://`` URIs are
rewritten to ``s3a://``.  Region and multipart size come from the storage
location a file lives in; credentials come from the S3A provider chain and
never appear in options, logs or output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Multipart upload part size used when a location names none: 5 MiB.
DEFAULT_PART_SIZE = 5 * 1024 * 1024


def fs_uri(uri: Column) -> Column:
    """The Hadoop filesystem address: a leading ``s3://`` becomes ``s3a://``."""
    return F.regexp_replace(uri, r"^s3://", "s3a://")


def s3a_options(region: str | None = None, part_size_bytes: int | None = None, bucket: str | None = None) -> dict[str, str]:
    """Hadoop settings for S3A reads and writes, per bucket when one is given.

    Credentials are deliberately absent: S3A takes them from its provider
    chain (environment, instance profile, or a credentials file).
    """
    prefix = f"spark.hadoop.fs.s3a.bucket.{bucket}." if bucket else "spark.hadoop.fs.s3a."
    options = {prefix + "multipart.size": str(part_size_bytes or DEFAULT_PART_SIZE)}
    if region:
        options[prefix + "endpoint.region"] = region
    return options


def _scheme(uri: Column) -> Column:
    return F.regexp_extract(uri, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)


def storage_options_by_file(
    files: DataFrame, locations: DataFrame, *, uri_col: str = "uri"
) -> DataFrame:
    """Resolve each file's filesystem address and the options of its location.

    ``locations`` has ``uri_prefix, scheme, region, part_size_bytes``.  A file
    takes the location with the longest prefix that starts its URI, or NULLs
    when none does.  Locations are few: they are gathered into one row per scheme,
    which adaptive execution broadcasts when its measured size allows, and each
    file picks from them, so the files keep their partitions.  Returns ``path,
    fs_uri, scheme, region, part_size_bytes``, one row per file.
    """
    place = F.struct(
        F.length("uri_prefix").alias("size"), "uri_prefix", "scheme", "region", F.col("part_size_bytes").cast("bigint").alias("part_size_bytes")
    )
    places = locations.groupBy(_scheme(F.col("uri_prefix")).alias("_scheme")).agg(F.collect_set(place).alias("_places"))
    listed = files.select(F.col(uri_col).alias("path")).withColumn("_scheme", _scheme(F.col("path")))
    longest = F.array_max(F.filter("_places", lambda p: F.col("path").startswith(p["uri_prefix"])))
    best = listed.join(places, "_scheme", "left").select("path", longest.alias("loc"))
    return best.select("path", fs_uri(F.col("path")).alias("fs_uri"), "loc.scheme", "loc.region", "loc.part_size_bytes")


def apply_s3a_options(spark, options: dict[str, str]) -> None:
    """Set S3A options on the running session's Hadoop configuration.

    Takes the keys :func:`s3a_options` returns (``spark.hadoop.`` prefix
    optional); reads and writes started afterwards use them.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in options.items():
        conf.set(key.removeprefix("spark.hadoop."), value)


def s3_places(spark) -> dict[str, str]:
    """The S3A regions and endpoints of the session, by their keys after ``fs.s3a.``.

    For readers that reach S3 without Hadoop.  Credentials are not among them.
    """
    settings = spark.sparkContext._jsc.hadoopConfiguration().getPropsWithPrefix("fs.s3a.")
    return {key: value for key, value in settings.items() if key.endswith(("endpoint", "endpoint.region")) and value}


def location_places(locations: DataFrame) -> dict[str, str]:
    """The regions and part sizes of the buckets in a table of locations, keyed as :func:`s3_places` does."""
    bucket = F.regexp_extract("uri_prefix", r"^s3[an]?://([^/]+)", 1)
    found = {}
    for row in locations.select(bucket.alias("bucket"), "region", "part_size_bytes").where("bucket != ''").collect():
        settings = {"endpoint.region": row.region, "multipart.size": row.part_size_bytes}
        found |= {f"bucket.{row.bucket}.{key}": str(value) for key, value in settings.items() if value}
    return found
