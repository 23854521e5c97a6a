import pytest
from filemaker import put
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwood.functions import format_delimited
from driftwood.operators import classify_lines, line_report, parse_delimited, quarantine
from driftwood.sinks import drain

# Lines and what the strict name;age rule makes of them.
CASES = [
    ("a;1", "a", 1, None),
    ("a;1;x", "a", 1, None),
    (";2", "", 2, None),
    ("a;+7", "a", 7, None),
    ("a;007", "a", 7, None),
    ("a;-3", "a", -3, None),
    ("a;-2147483648", "a", -2147483648, None),
    ("a", None, None, "no_age"),
    ("a;", None, None, "no_age"),
    (" ", None, None, "no_age"),
    ("a; 1", None, None, "bad_age"),
    ("a;1 ", None, None, "bad_age"),
    ("a;\t1", None, None, "bad_age"),
    ("a;1.5", None, None, "bad_age"),
    ("a;2147483648", None, None, "bad_age"),
    ("name;age", None, None, "bad_age"),
    ('"a;b";1', None, None, "bad_age"),
    ("a;٣", None, None, "bad_age"),
]


@pytest.fixture
def lines(spark):
    rows = [("f", line) for line, *_ in CASES] + [("f", "")]
    return spark.createDataFrame(rows, "path STRING, line STRING")


def test_classify_lines(lines):
    got = {r.line: (r.name, r.age if r.ok else None, r.reason) for r in classify_lines(lines).collect()}
    assert got == {line: (name, age, reason) for line, name, age, reason in CASES}


def test_parse_skip_keeps_valid_lines(lines):
    got = sorted(tuple(r) for r in parse_delimited(lines, on_error="skip").collect())
    assert got == sorted((n, a) for _, n, a, r in CASES if r is None)


def test_parse_fail_names_the_file(spark):
    df = spark.createDataFrame([("people/one.csv", "a;1"), ("people/two.csv", "b;x")], "path STRING, line STRING")
    with pytest.raises(Exception, match="people/two.csv"):
        drain(parse_delimited(df, on_error="fail"))


def test_quarantine_reasons(lines):
    got = {r.line: r.reason for r in quarantine(lines).collect()}
    assert got == {line: reason for line, _, _, reason in CASES if reason}


def test_line_report_counts_empty_files(spark):
    lines = spark.createDataFrame([("f1", ""), ("f1", "a;1"), ("f1", "a;x")], "path STRING, line STRING")
    files = spark.createDataFrame([("f1",), ("f2",)], "path STRING")
    got = {r.path: tuple(r)[1:] for r in line_report(lines, files).collect()}
    assert got == {"f1": (3, 1, 1, 1), "f2": (0, 0, 0, 0)}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet=st.characters(blacklist_characters=";\r\n", blacklist_categories=("Cs",))), st.integers(-(2**31), 2**31 - 1)), min_size=1, max_size=20))
def test_format_then_parse_is_identity(spark, people):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(people, "name STRING, age INT")
    lines = df.select(F.lit("f").alias("path"), format_delimited([F.col("name"), F.col("age")], ";").alias("line"))
    back = sorted(tuple(r) for r in parse_delimited(lines, on_error="fail").collect())
    assert back == sorted(people)


def test_delimited_files_end_to_end(spark, folder):
    from driftwood import plans
    import gzip

    put(folder, "in/a.csv", b"Ada;36\n\nZo\xc3\xa9;41\r\nAda;7;ignored")
    put(folder, "in/b.csv.gz", gzip.compress(b"Ada;+1\n"))
    counts = plans.delimited_name_counts(spark, f"{folder}/in/*", f"{folder}/out")
    assert sorted(tuple(r) for r in counts.collect()) == [("Ada", 3), ("Zoé", 1)]
    written = sorted(r.value for r in spark.read.text(f"{folder}/out").collect())
    assert written == ["Ada,3", "Zoé,1"]


def test_schema_driven_parse(spark):
    df = spark.createDataFrame([("f", "7;x;-2"), ("f", "8;y"), ("f", "z;q;1")], "path STRING, line STRING")
    schema = "id INT, label STRING, delta INT"
    got = {r.line: (r.ok, r.reason) for r in classify_lines(df, schema=schema).collect()}
    assert got == {"7;x;-2": (True, None), "8;y": (False, "no_delta"), "z;q;1": (False, "bad_id")}
    assert [tuple(r) for r in parse_delimited(df, on_error="skip", schema=schema).collect()] == [(7, "x", -2)]
