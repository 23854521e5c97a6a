import datetime
import os

import pytest
from pyspark.sql import functions as F

from driftwood.operators import  first_notices, repeated_contents
from driftwood.sinks import drain, read_avro, write_avro, write_lines
from driftwood.sources import fs_uri, s3a_options, storage_options_by_file

PERSON = (
    '{"type": "record", "name": "Person", "namespace": "test.people", "fields": ['
    '{"name": "name", "type": ["string", "null"], "default": ""}, '
    '{"name": "age", "type": ["int", "null"], "default": 0}]}'
)


def test_avro_header_holds_the_schema(spark, folder):
    df = spark.createDataFrame([("Ada", 36), (None, 5)], "name STRING, age INT")
    write_avro(df, f"{folder}/avro", PERSON)
    assert sorted(read_avro(spark, f"{folder}/avro").collect(), key=repr) == sorted([("Ada", 36), (None, 5)], key=repr)
    header = b"".join(open(f"{folder}/avro/{n}", "rb").read(600) for n in os.listdir(f"{folder}/avro") if n.endswith(".avro"))
    assert b'"name":"Person"' in header and b'"namespace":"test.people"' in header and b'"default":""' in header


def test_write_lines_adds_one_terminator(spark, folder):
    df = spark.createDataFrame([("a\nb",), ("",)], "line STRING")
    write_lines(df, f"{folder}/out")
    text = b"".join(open(f"{folder}/out/{n}", "rb").read() for n in sorted(os.listdir(f"{folder}/out")) if n.startswith("part-"))
    assert sorted(text.split(b"\n")) == sorted([b"a", b"b", b"", b""])


def test_drain_reports_metrics(spark):
    metrics = drain(spark.range(10), total=F.sum("id"))
    assert metrics == {"rows": 10, "total": 45}


def test_repeated_contents_groups_equal_strings(spark):
    df = spark.createDataFrame(
        [("b", "same"), ("a", "same"), ("c", "Same"), ("d", ""), ("e", ""), ("f", "solo")], "path STRING, content STRING"
    )
    got = sorted((r.paths, r.files, r.length) for r in repeated_contents(df).collect())
    assert got == [(["a", "b"], 2, 4), (["d", "e"], 2, 0)]


def test_first_notices_counts_duplicates(spark):
    t = datetime.datetime(2026, 3, 1, 12)
    df = spark.createDataFrame([(1, t), (1, t), (1, t - datetime.timedelta(hours=1)), (2, t)], "file_id BIGINT, seen_at TIMESTAMP")
    got = {r.file_id: (r.first_seen_at, r.notices) for r in first_notices(df).collect()}
    assert got == {1: (t - datetime.timedelta(hours=1), 3), 2: (t, 1)}


def test_storage_options_pick_longest_prefix(spark):
    files = spark.createDataFrame(
        [("s3://b1/in/x.txt",), ("s3://b1/y.txt",), ("file:/srv/a.txt",), ("gs://other/z",), ("s3://logs-7/a",)], "uri STRING"
    )
    locations = spark.createDataFrame(
        [("s3://b1/", "s3", "eu-west-3", 5242880), ("s3://b1/in/", "s3", "us-east-2", 16777216), ("file:/srv/", "file", None, None), ("s3://logs-", "s3", "eu-west-1", None)],
        "uri_prefix STRING, scheme STRING, region STRING, part_size_bytes BIGINT",
    )
    got = {r.path: tuple(r)[1:] for r in storage_options_by_file(files, locations).collect()}
    assert got == {
        "s3://b1/in/x.txt": ("s3a://b1/in/x.txt", "s3", "us-east-2", 16777216),
        "s3://b1/y.txt": ("s3a://b1/y.txt", "s3", "eu-west-3", 5242880),
        "file:/srv/a.txt": ("file:/srv/a.txt", "file", None, None),
        "gs://other/z": ("gs://other/z", None, None, None),
        "s3://logs-7/a": ("s3a://logs-7/a", "s3", "eu-west-1", None),
    }


def test_s3a_options_carry_no_credentials():
    options = s3a_options("eu-west-3", 5242880, bucket="b1")
    assert options == {
        "spark.hadoop.fs.s3a.bucket.b1.multipart.size": "5242880",
        "spark.hadoop.fs.s3a.bucket.b1.endpoint.region": "eu-west-3",
    }
    assert not any("key" in k.lower() or "secret" in k.lower() for k in options)


def test_fs_uri(spark):
    df = spark.createDataFrame([("s3://b/k",), ("file:/x",)], "u STRING")
    assert [r.v for r in df.select(fs_uri(F.col("u")).alias("v")).collect()] == ["s3a://b/k", "file:/x"]


def test_repeated_contents_as_rows(spark):
    df = spark.createDataFrame(
        [("b", "same"), ("a", "same"), ("c", "Same"), ("d", ""), ("e", ""), ("f", "solo")], "path STRING, content STRING"
    )
    got = sorted((r.path, r.files, r.length) for r in repeated_contents(df, as_rows=True).collect())
    assert got == [("a", 2, 4), ("b", 2, 4), ("d", 2, 0), ("e", 2, 0)]
