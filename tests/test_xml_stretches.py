"""Large documents that many tasks read, cut into very small stretches."""

import random
import xml.etree.ElementTree as ET

import pytest
from filemaker import put

from driftwood.sources import read_xml
from driftwood.sources.xml_stretches import _PROLOG, summarise

FIELDS = {"name": "string", "age": "int", "comment": "string"}

# Made-up markup of every kind that a cut may fall into.
PROLOG = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE root [ <!ENTITY who "W]'o"> <!-- ] > ' --> <!ENTITY two '2'> ]>
<!-- <record> before -->
"""
RECORDS = [
    "<record><name>A</name><age>1</age></record>",
    "<record/>",
    "<record at='>' to=\"/>\"><name>&who; &amp; é</name><age>&two;</age></record >",
    "<!-- <record><name>no</name></record> ]]> ?> <x> -->",
    "<record><comment><![CDATA[</record><record> --> <!-- ]]></comment><name/></record>",
    "<?note <record> --> ?>",
    "<group><record><name>in</name><recorded/><record><name>deeper</name></record></record></group>",
    "<record>\n  <name>first</name>\n  <name> last\n </name><comment>" + "long words " * 60 + "</comment></record>",
    "<record><name>x --> y ?></name><comment>a<b>c</b>d</comment></record>",
    "text ",
]


def expected(text):
    """Rows of the outermost records, by a parse of the whole document."""
    rows = []

    def walk(element):
        if element.tag == "record":
            last = {child.tag: "".join(child.itertext()) for child in element}
            age = last.get("age", "")
            rows.append((last.get("name"), int(age) if age.isdigit() else 0, last.get("comment")))
        else:
            for child in element:
                walk(child)

    walk(ET.fromstring(text.encode()))
    return sorted(rows, key=repr)


def read(spark, path, size):
    return sorted(map(tuple, read_xml(spark, path, "record", FIELDS, root_tag="root", stretch_bytes=size).collect()), key=repr)


@pytest.mark.parametrize("size", [40, 77, 300, 5000])
def test_cuts_never_change_the_rows(spark, folder, size):
    rng = random.Random(size)
    text = PROLOG + "<root>" + "\n".join(rng.choices(RECORDS, k=60)) + "</root>\n<!-- <record/> -->\n<?end?>\n" + " " * size
    put(folder, "x/large.xml", text.encode())
    put(folder, "x/small.xml", b"<root><record/></root>")
    assert read(spark, f"{folder}/x", size) == sorted([*expected(text), (None, 0, None)], key=repr)


def test_a_stretch_is_summed_up_for_every_state():
    found = summarise(b"</b></a><c><d>x</d><!-- <e> --><f/></c><g>")
    then, tags = found["text"]
    assert (then, tags.ends, tags.starts, tags.wrong) == ("text", [b"b", b"a"], [b"g"], None)
    then, tags = found["comment"]
    assert (then, tags.ends, tags.starts) == ("text", [b"c"], [b"g"])
    assert found["cdata"][0] == "cdata" and not found["cdata"][1].ends
    assert summarise(b"<a><![CDATA[ --> <b>")["text"][0] == "cdata"
    assert summarise(b"<a><![CDATA[ --> <b>")["comment"][1].starts == [b"b"]
    assert summarise(b"<a></b>")["text"][1].wrong == "<a> is closed by </b>"


def test_the_prolog_ends_where_the_root_starts():
    assert _PROLOG.match((PROLOG + "<root>").encode())[0] == PROLOG.encode()
    assert _PROLOG.match(b"\xef\xbb\xbf<root/>").end() == 3
    assert _PROLOG.match(b"<!-- <root>") is None


# Made-up damage, each kind of it far from the other records.
@pytest.mark.parametrize(
    "start, middle, end",
    [
        ("<root>", "", ""),
        ("<root>", "<record>", "</root>"),
        ("<root>", "</record>", "</root>"),
        ("<root>", "<record><name>a</nam></record>", "</root>"),
        ("<root>", "&unknown;", "</root>"),
        ("<root>", "<record a='1' a='2'/>", "</root>"),
        ("<root>", "<!-- a -- b -->", "</root>"),
        ("<root>", "<!-- open", "</root>"),
        ("<root>", "a < b", "</root>"),
        ("<root>", "", "</root><root/>"),
        ("<root>", "", "</root></root>"),
        ("<root>", "", "</root>\n<record><name>cut</name>"),
        ("<other>", "", "</other>"),
    ],
)
def test_damage_anywhere_fails_the_job(spark, folder, start, middle, end):
    some = "\n".join(RECORDS[:2] * 12)
    put(folder, "x/large.xml", f"{start}{some}{middle}{some}{end}".encode())
    with pytest.raises(Exception, match="large.xml: "):
        read(spark, f"{folder}/x", 150)


def test_a_document_in_another_encoding_is_read_by_one_task(spark, folder):
    text = "<?xml version='1.0' encoding='UTF-16'?><root>" + RECORDS[0] * 50 + "</root>"
    put(folder, "x/large.xml", text.encode("utf-16"))
    assert read(spark, f"{folder}/x", 100) == [("A", 1, None)] * 50


def test_files_that_many_tasks_read_are_not_loaded_whole(spark, folder):
    put(folder, "x/large.xml", b"<root>" + b"<record><name>A</name></record>" * 100 + b"</root>")
    put(folder, "x/small.xml", b"<root><record/></root>")
    longest = "spark.sql.sources.binaryFile.maxLength"
    before = spark.conf.get(longest)
    spark.conf.set(longest, 1000)
    try:
        assert len(read(spark, f"{folder}/x", 500)) == 101
    finally:
        spark.conf.set(longest, before)
