"""Listed files: codecs from the list, uploads cut short, stored sizes, lossy text.  All rows are made up for the tests."""

import bz2
import gzip
from datetime import datetime

from filemaker import put

from driftwood import plans
from driftwood.plans import exports

PERSON = '{"type":"record","name":"Person","fields":[{"name":"name","type":["null","string"]},{"name":"age","type":"int"}]}'


def test_cut_exports_are_set_aside_whole(spark, folder):
    people = b"<rootTag><person><name>Ann</name><age>7</age></person><person><age> +8 </age></person></rootTag>"
    stored = {
        "plain.dat": (people, "none"),
        "named.txt": (gzip.compress(people), "gzip"),
        "packed.xml": (bz2.compress(people.replace(b"Ann", b"<![CDATA[a;b]]>")), "bzip2"),
        "between.xml": (people[: people.index(b"<person><age>")], "none"),
        "within.gz": (gzip.compress(people[:40]), "gzip"),
        "stream.gz": (gzip.compress(people)[:-9], "gzip"),
        "empty.xml": (b"", None),
    }
    for name, (body, _) in stored.items():
        put(folder, name, body)
    files = spark.createDataFrame([(f"{folder}/{n}", c) for n, (_, c) in stored.items()], "path STRING, codec STRING")
    out, aside = f"{folder}/out", f"{folder}/aside"
    found = plans.compressed_xml_to_avro(files, out, aside, PERSON)
    expected = [("Ann", 7), ("Ann", 7), ("a;b", 7), (None, 8), (None, 8), (None, 8)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    cut = {row.path.rsplit("/", 1)[1] for row in spark.read.parquet(aside).collect()}
    assert cut == {"between.xml", "within.gz", "stream.gz", "empty.xml"}


def test_people_that_text_does_not_bring_back(spark):
    rows = [("Ann", 7), ("Ann", 7), ("", 1), (None, 2), (None, 2), ("null", 2), ("a;b", 3), ("a;4", 3), ("x\ny", 5), ("x;1\r\ny", 5), ("\n", 6), ("\nz", 6), (" Ann ", 7)]
    people = spark.createDataFrame(rows, "name STRING, age INT")
    found = {(r.name, r.age): (r.outcome, r.records) for r in plans.delimited_losses(people).select("name", "age", "outcome", "records").collect()}
    assert found == {
        (None, 2): ("altered", 2),
        ("a;b", 3): ("rejected", 1),
        ("a;4", 3): ("altered", 1),
        ("x\ny", 5): ("rejected", 1),
        ("x;1\r\ny", 5): ("altered", 1),
        ("\n", 6): ("altered", 1),
        ("\nz", 6): ("altered", 1),
    }


def test_people_are_not_shuffled_to_drop_broken_files(spark):
    rows = spark.createDataFrame([("a", None, True, "Ann", 1), ("b", None, True, "Bob", 2), ("b", False, None, None, None)], "path STRING, complete BOOLEAN, ok BOOLEAN, name STRING, age INT")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)
    try:
        people = exports.sound_people(rows)
        assert [tuple(r) for r in people.collect()] == [("a", "Ann", 1)]
        assert "SortMergeJoin" not in people._jdf.queryExecution().toString()
    finally:
        spark.conf.set(limit, before)
