import gzip

import pytest
from filemaker import put
from pyspark.sql import functions as F

from driftwood.functions import text_length
from driftwood.sources import apply_s3a_options, read_files, read_lines, read_xml, s3a_options

NOTE = '{"type": "record", "name": "NoteFile", "fields": [{"name": "path", "type": "string"}, {"name": "content", "type": ["string", "null"]}]}'


def test_text_length_units(spark):
    df = spark.createDataFrame([("hé😀\r\nx\n",)], "t STRING")
    row = df.select(*[text_length(F.col("t"), u).alias(u) for u in ("utf16", "code_points", "bytes")]).first()
    assert (row.utf16, row.code_points, row.bytes) == (8, 7, 11)


def test_forced_gzip_reads_any_name(spark, folder):
    put(folder, "a/dump.dat", gzip.compress(b"one\r\ntwo\n"))
    put(folder, "a/dump", gzip.compress(b"three"))
    lines = sorted((r.path.rsplit("/", 1)[1], r.line) for r in read_lines(spark, f"{folder}/a", compression="gzip").collect())
    assert lines == [("dump", "three"), ("dump.dat", "one"), ("dump.dat", "two")]
    # made-up body that is not gzip, for the test
    put(folder, "a/plain.log", b"not gzip")
    with pytest.raises(Exception, match="plain.log"):
        read_files(spark, f"{folder}/a", compression="gzip").collect()


def test_root_check(spark, folder):
    put(folder, "x/a.xml", b'<?xml version="1.0"?>\n<!-- note -->\n<root><record><name>A</name></record></root>')
    put(folder, "x/b.xml", b"<export><record><name>B</name></record></export>")
    assert read_xml(spark, f"{folder}/x/a.xml", "record", {"name": "string"}, root_tag="root").count() == 1
    with pytest.raises(Exception, match="b.xml: root element <export>, expected <root>"):
        read_xml(spark, f"{folder}/x", "record", {"name": "string"}, root_tag="root").count()


def test_apply_s3a_options(spark):
    apply_s3a_options(spark, s3a_options("eu-west-3", 16777216, bucket="lake"))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.bucket.lake.endpoint.region") == "eu-west-3"
    assert conf.get("fs.s3a.bucket.lake.multipart.size") == "16777216"


def test_listed_reads_use_the_regions_set_for_a_bucket(spark):
    from driftwood.sources.archives import Opener
    from driftwood.sources.storage import s3_places

    apply_s3a_options(spark, s3a_options("eu-west-3", bucket="there"))
    places = s3_places(spark)
    assert places["bucket.there.endpoint.region"] == "eu-west-3" and not any("secret" in key or "access" in key for key in places)
    assert Opener(places).s3("there").region == "eu-west-3"
