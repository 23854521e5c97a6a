import gzip
import io
import zipfile

import pytest
from filemaker import put

from driftwood import plans
from driftwood.plans import xml_validation_report
from driftwood.sources import inspect_xml, read_xml
from driftwood.sources.xml_stretches import stretch_size

DOC = """<?xml version="1.0"?>
<!-- export -->
<rootTag generated="2026-03">
  <person><name>Ada</name><age>36</age></person>
  <!--
  <person><name>Hidden</name><age>24</age></person> -->
  <person id="7"><name/><age> 7 </age><city>X</city></person>
  <person><name>  pad </name><age>+7</age></person>
  <person><age>x</age><name>R&amp;D</name></person>
  <person><name><![CDATA[a<b>]]></name><age>12.5</age></person>
  <person><name>first</name><name>second</name><age></age></person>
  <person>
    <name>
      <![CDATA[multi]]>
    </name>
    <age>2147483648</age>
  </person>
  <person><age/></person>
  <person><name>Zoé</name><age>-3</age></person>
</rootTag>
"""

EXPECTED = [
    ("Ada", 36),
    ("", 7),
    ("  pad ", 7),
    ("R&D", 0),
    ("a<b>", 0),
    ("second", 0),
    ("\n      multi\n    ", 0),
    (None, 0),
    ("Zoé", -3),
]


def test_read_xml_binds_like_a_record_binder(spark, folder):
    put(folder, "x/people.xml", DOC.encode())
    got = [tuple(r) for r in read_xml(spark, f"{folder}/x/*", "person", {"name": "string", "age": "int"}).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED, key=repr)


def test_read_xml_fails_on_truncated_file(spark, folder):
    # made-up truncated document for the test
    put(folder, "x/cut.xml", b"<root>\n  <record><name>A</name></record>\n  <record><name>B</name><ag")
    with pytest.raises(Exception):
        read_xml(spark, f"{folder}/x/*", "record", {"name": "string"}).collect()


def test_name_counts_write_prefixed_shards(spark, folder):
    put(folder, "x/a.xml", b"<root><record><name>Ada</name></record><record><name>Ada</name></record><record/></root>")
    put(folder, "x/b.xml", b"<root><record><name>Zo\xc3\xa9</name><age>41</age></record></root>")
    counts = plans.xml_name_counts(spark, f"{folder}/x/*", f"{folder}/out", "record", prefix="counts")
    assert sorted((tuple(r) for r in counts.collect()), key=repr) == sorted([("Ada", 2), ("Zoé", 1), (None, 1)], key=repr)
    import os

    names = sorted(n for n in os.listdir(f"{folder}/out") if not n.startswith((".", "_")))
    assert names and all(n.startswith("counts-") and n.endswith(f"-of-{len(names):05d}") for n in names)
    lines = sorted(r.value for r in spark.read.text(f"{folder}/out/counts-*").collect())
    assert lines == ["Ada,2", "Zoé,1", "null,1"]


def test_inspect_xml_reports_documents(spark):
    docs = spark.createDataFrame(
        [
            ("good", DOC.encode()),
            ("other-root", b"<export><person><name>a</name><age>1</age></person></export>"),
            ("cut", b"<rootTag><person><name>a</name>"),
        ],
        "path STRING, raw BINARY",
    )
    got = {r.path: tuple(r)[1:] for r in inspect_xml(docs, "person").collect()}
    assert got["good"] == (True, "rootTag", 9, 1, 5)
    assert got["other-root"] == (True, "export", 1, 0, 0)
    assert got["cut"] == (False, None, None, None, None)


def test_xml_to_delimited_prints_null(spark, folder):
    put(folder, "x/a.xml", b"<r><person><age>5</age></person><person><name>a;b</name></person></r>")
    lines = plans.xml_to_delimited(spark, f"{folder}/x/*", f"{folder}/out", "person")
    assert sorted(r.line for r in lines.collect()) == ["a;b;0", "null;5"]
    assert sorted(r.value for r in spark.read.text(f"{folder}/out").collect()) == ["a;b;0", "null;5"]


@pytest.mark.parametrize("name", ["cut.xml", "cut.xml.gz"])
def test_a_document_that_ends_between_records_fails(spark, folder, name):
    # made-up upload that was cut short after its second record
    cut = b"<?xml version='1.0'?>\n<root>\n  <person><name>A</name></person>\n  <person><name>B</name></person>\n"
    put(folder, f"x/{name}", gzip.compress(cut) if name.endswith("gz") else cut)
    for fields in ({"name": "string"}, {"name": "string", "age": "int"}):
        with pytest.raises(Exception, match=f"{name}: the root element <root> is not closed"):
            read_xml(spark, f"{folder}/x", "person", fields).count()


def test_documents_may_end_in_comments_or_have_an_empty_root(spark, folder):
    put(folder, "x/a.xml", b"<root><person><name>A</name></person></root >\n<!-- done -->\n<?end?>\n")
    put(folder, "x/b.xml", b"<!-- none --><root at='now'/>\n")
    assert [r.name for r in read_xml(spark, f"{folder}/x", "person", {"name": "string"}).collect()] == ["A"]


def test_fields_as_ddl(spark, folder):
    put(folder, "x/people.xml", DOC.encode())
    as_ddl = read_xml(spark, f"{folder}/x", "person", "name STRING, age INT").collect()
    as_dict = read_xml(spark, f"{folder}/x", "person", {"name": "string", "age": "int"}).collect()
    assert sorted(map(tuple, as_ddl), key=repr) == sorted(map(tuple, as_dict), key=repr)


def _zipped(data):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("people.xml", data)
    return buffer.getvalue()


@pytest.mark.parametrize("name, pack, options", [("a.zip", _zipped, {}), ("a.dat", gzip.compress, {"compression": "gzip"})])
def test_packed_documents_bind_alike(spark, folder, name, pack, options):
    put(folder, f"x/{name}", pack(DOC.encode()))
    read = lambda **more: read_xml(spark, f"{folder}/x", "person", "name STRING, age INT", **options, **more)
    assert sorted(map(tuple, read().collect()), key=repr) == sorted(EXPECTED, key=repr)
    assert {r.path.rsplit("/", 1)[1] for r in read(with_path=True).collect()} == {name}
    with pytest.raises(Exception, match="expected <other>"):
        read(root_tag="other").collect()
    # made-up upload that was cut short between two records
    put(folder, f"x/{name}", pack(DOC.split("<person><age/>")[0].encode()))
    with pytest.raises(Exception, match=name):
        read().count()


def test_more_documents_are_checked_by_more_tasks(spark):
    files = spark.range(3200).selectExpr("concat('file:/none/', id) AS path", "'people' AS root_tag", "'person' AS row_tag")
    assert xml_validation_report(files).rdd.getNumPartitions() > 50


def test_large_inputs_are_cut_into_small_stretches(spark):
    assert stretch_size(spark, 1 << 50) == 8 << 20
