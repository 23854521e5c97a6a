"""Physical plans: shuffles only where an operator needs one, pruned reads, Python only for archives."""

import contextlib
import gzip
import io

from filemaker import put
from pyspark.sql import functions as F

from driftwood import plans
from driftwood.operators import parse_delimited
from driftwood.sources import read_files, read_lines


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def test_strict_delimited_conversion_has_no_shuffle_or_python(spark, folder):
    put(folder, "d/a.csv", b"Ada;1\nBo;2\n")
    text = plan(parse_delimited(read_lines(spark, f"{folder}/d")))
    assert "Exchange" not in text
    assert "MapInArrow" not in text and "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_only_archives_pass_through_python(spark, folder):
    put(folder, "p/a.txt", b"x")
    assert "MapInArrow" not in plan(read_files(spark, f"{folder}/p"))
    put(folder, "p/b.txt.gz", gzip.compress(b"y"))
    text = plan(read_files(spark, f"{folder}/p").select(F.length("content")))
    assert "MapInArrow" in text
    scans = [line for line in text.splitlines() if "FileScan binaryFile" in line and "content" in line.split("]", 1)[0]]
    assert len(scans) == 2
    for scan in scans:
        filters = scan.split("DataFilters: ", 1)[1].split(", Format:", 1)[0]
        assert "RLIKE(file_name" in filters and "RLIKE(lower(file_name" in filters


def test_words_are_runs_between_unicode_spaces(spark, folder):
    put(folder, "in/a.txt", "\ufeffone two\u00a0Two\r\none,\u3000one\n".encode())
    put(folder, "in/b.txt.gz", gzip.compress(b"two"))
    put(folder, "in/c.txt", b"")
    counts = plans.word_counts(spark, f"{folder}/in", f"{folder}/out")
    assert {r.word: r["count"] for r in counts.collect()} == {"one": 2, "two": 2, "Two": 1, "one,": 1}
    assert sorted(r.value for r in spark.read.text(f"{folder}/out").collect()) == ["Two,1", "one,,1", "one,2", "two,2"]


def test_people_take_their_age_from_the_newest_file(spark, folder):
    names = {"old": 1, "new": 3, "tie": 3}
    put(folder, "in/old.csv", b"Ada;1\nBo;2\n")
    put(folder, "in/new.csv", b"Ada;5\nAda;6\nAda;x\nCy;7\n")
    put(folder, "in/tie.csv", b"Cy;8\n;9\n")
    path = {r.path.rsplit("/", 1)[1][:-4]: r.path for r in read_lines(spark, f"{folder}/in").distinct().collect()}
    rows = [(path[n], f"2026-03-0{day}", i) for i, (n, day) in enumerate(names.items())]
    deliveries = spark.createDataFrame(rows, "path string, modified_at string, file_id long")
    got = {r.name: (r.age, r.path) for r in plans.current_people(spark, f"{folder}/in", deliveries).collect()}
    assert got == {"Ada": (6, path["new"]), "Bo": (2, path["old"]), "Cy": (8, path["tie"]), "": (9, path["tie"])}
