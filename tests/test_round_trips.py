"""Round trips between the formats: XML to delimited text and back equals XML to Avro."""

from xml.sax.saxutils import escape

from filemaker import put
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwood import plans

PERSON = (
    '{"type": "record", "name": "Person", "fields": ['
    '{"name": "name", "type": ["string", "null"], "default": ""}, '
    '{"name": "age", "type": ["int", "null"], "default": 0}]}'
)

# Names that survive a delimited line: no separator, no line break, and only
# characters XML 1.0 allows.
NAMES = st.text(
    alphabet=st.characters(
        blacklist_characters=";\r\n", blacklist_categories=("Cs", "Cc"), min_codepoint=0x20
    ),
    max_size=12,
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(NAMES, st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=15))
def test_xml_to_delimited_then_parse_equals_xml_to_avro(spark, people):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = "".join(f"<person><name>{escape(n)}</name><age> {a} </age></person>\n" for n, a in people)
    put(folder, "xml/people.xml", f"<rootTag>\n{records}</rootTag>\n".encode())
    plans.xml_to_delimited(spark, f"{folder}/xml", f"{folder}/lines", "person")
    via_text = plans.delimited_to_avro(spark, f"{folder}/lines", f"{folder}/from-lines", PERSON)
    direct = plans.xml_to_avro(spark, f"{folder}/xml", f"{folder}/from-xml", PERSON, "person")
    assert sorted(map(tuple, via_text.collect())) == sorted(map(tuple, direct.collect())) == sorted(people)
