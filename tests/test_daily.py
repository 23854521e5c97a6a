"""Daily loads of files made up for the tests: repeats replace a day, bad input is set aside."""

import gzip
from datetime import date

import pytest
from filemaker import put

from driftwood import plans
from driftwood.sources.listed_lines import line_numbers, read_listed_lines

PERSON = '{"type":"record","name":"Person","fields":[{"name":"name","type":["null","string"]},{"name":"age","type":["null","int"]}]}'
FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)


def test_a_repeated_day_is_replaced(spark, folder):
    put(folder, "a.csv", b"Ann;1\n\nbad\nAnn;1\r\n;x")
    put(folder, "b.csv.gz", gzip.compress(b"Bob;2\n\n\nworse"))
    put(folder, "c.xml", b"<r><person><name>Cy</name><age>3</age></person><!-- <person/> --><person/></r>")
    put(folder, "d.xml", b"<r><person><name>Di</name></person>")
    put(folder, "e.csv", b"")
    listed = [("a.csv", None, None, FIRST, "lines"), ("b.csv.gz", "gzip", None, SECOND, "lines"), ("c.xml", None, "person", FIRST, "xml"), ("d.xml", None, "person", FIRST, "xml"), ("e.csv", None, None, FIRST, "lines")]
    files = spark.createDataFrame([(f"{folder}/{n}", *rest) for n, *rest in listed], "path STRING, codec STRING, row_tag STRING, day DATE, dataset STRING")
    out = f"{folder}/out"
    want = {(FIRST, "lines", 2, 0, 2, 2), (FIRST, "xml", 2, 1, 2, 0), (SECOND, "lines", 1, 0, 1, 1)}
    row = lambda r: (r.day, r.dataset, r.files, r.broken_files, r.people, r.rejected)
    assert {row(r) for r in plans.load_days(files, out, PERSON).collect()} == want
    people = [(FIRST, "Ann", 1), (FIRST, "Ann", 1), (FIRST, "Cy", 3), (FIRST, None, 0), (SECOND, "Bob", 2)]
    current = lambda: sorted(map(tuple, plans.people_of_days(spark, out).collect()), key=str)
    assert current() == sorted(people, key=str)
    bad = {(r.path.rsplit("/", 1)[1], r.line_no, r.line) for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {("a.csv", 3, "bad"), ("a.csv", 5, ";x"), ("b.csv.gz", 4, "worse")}
    assert [r.path for r in spark.read.parquet(f"{out}/broken").collect()] == [f"{folder}/d.xml"]

    plans.load_days(files.where(files.day == FIRST), out, PERSON)
    assert current() == sorted(people, key=str) and {row(r) for r in plans.ledger_of_days(spark, out).collect()} == want
    put(folder, "b.csv.gz", gzip.compress(b"no one\n"))
    plans.load_days(files.where(files.day == SECOND), out, PERSON)
    assert current() == sorted(people[:4], key=str)
    # A missing name that the schema does not take stops this made-up load before its ledger is written.
    with pytest.raises(Exception):
        plans.load_days(files.where(files.day == FIRST), out, PERSON.replace('["null","string"]', '"string"'))
    assert current() == sorted(people[:4], key=str)


@pytest.mark.parametrize("size", [3, 17, 1000])
def test_lines_are_numbered_across_parts_of_a_file(spark, folder, size):
    lines = ["x" * (i % 7) for i in range(60)]
    put(folder, "n.txt", "\n".join(lines).encode() + b"\n")
    files = spark.createDataFrame([(f"{folder}/n.txt", None)], "path STRING, codec STRING")
    rows = read_listed_lines(files, on_error="mark", with_position=True, stretch_bytes=size)
    found = line_numbers(rows, rows.where("complete IS NULL")).collect()
    assert [r.line for r in sorted(found, key=lambda r: r.line_no)] == lines and {r.line_no for r in found} == set(range(1, 61))
