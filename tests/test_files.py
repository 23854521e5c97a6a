import bz2
import gzip
import io
import os
import zipfile
import zlib

import pytest
from filemaker import put

from driftwood import plans
from driftwood.sources import match_files, read_files, read_lines


def _zip(name: str, data: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(name, data)
    return buffer.getvalue()


@pytest.fixture
def notes(folder):
    put(folder, "d/plain.txt", b"a b\nc\n")
    put(folder, "d/unicode.txt", "hé😀\r\nx\n".encode())
    put(folder, "d/empty.txt", b"")
    put(folder, "d/bom.txt", b"\xef\xbb\xbfab\n")
    # made-up invalid UTF-8 for the test
    put(folder, "d/invalid.txt", b"a\xffb")
    put(folder, "d/packed.txt.gz", gzip.compress(b"zip\n"))
    put(folder, "d/packed.txt.bz2", bz2.compress(b"bz\r\n"))
    put(folder, "d/packed.txt.deflate", zlib.compress(b"def"))
    put(folder, "d/archive.zip", _zip("inner.txt", b"one\rtwo\n"))
    put(folder, "d/a+b c é.txt", b"p")
    put(folder, "d/_tmp_hidden.txt", b"hidden")
    put(folder, "d/.dot.txt", b"hidden")
    put(folder, "d/sub/deeper.txt", b"not matched")
    return folder


def _name(path):
    return path.rsplit("/", 1)[1]


def test_match_files_lists_sizes_and_empty_files(spark, notes):
    got = {_name(r.path): r.length for r in match_files(spark, f"{notes}/d/*.*").collect()}
    assert got["empty.txt"] == 0
    assert got["plain.txt"] == 6
    assert got["a+b c é.txt"] == 1
    assert "_tmp_hidden.txt" not in got and ".dot.txt" not in got and "deeper.txt" not in got
    assert len(got) == 10


def test_match_files_fails_on_no_match(spark, folder):
    with pytest.raises(Exception):
        match_files(spark, f"{folder}/nothing/*").collect()


def test_read_files_decodes_and_decompresses(spark, notes):
    got = {_name(r.path): r.content for r in read_files(spark, f"{notes}/d/*.*").collect()}
    assert got["plain.txt"] == "a b\nc\n"
    assert got["unicode.txt"] == "hé😀\r\nx\n"
    assert got["empty.txt"] == ""
    assert got["bom.txt"] == "\ufeffab\n"
    assert got["invalid.txt"] == "a\ufffdb"
    assert got["packed.txt.gz"] == "zip\n"
    assert got["packed.txt.bz2"] == "bz\r\n"
    assert got["packed.txt.deflate"] == "def"
    assert got["archive.zip"] == "one\rtwo\n"
    assert got["a+b c é.txt"] == "p"
    assert len(got) == 10


def test_read_files_fails_naming_a_broken_file(spark, folder):
    # made-up truncated gzip stream for the test
    put(folder, "x/broken.gz", gzip.compress(b"x" * 5000)[:-12])
    put(folder, "x/fine.txt", b"ok")
    with pytest.raises(Exception, match="broken.gz"):
        read_files(spark, f"{folder}/x/*").collect()


def test_read_files_tolerant_marks_broken_files(spark, folder):
    # made-up truncated archives for the test
    put(folder, "x/broken.gz", gzip.compress(b"x" * 5000)[:-12])
    put(folder, "x/broken.zip", _zip("a.txt", b"abc")[:-5])
    put(folder, "x/fine.txt", b"ok")
    put(folder, "x/empty.txt", b"")
    got = {_name(r.path): (r.content, r.ok) for r in read_files(spark, f"{folder}/x/*", on_error="empty").collect()}
    assert got == {"broken.gz": ("", False), "broken.zip": ("", False), "fine.txt": ("ok", True), "empty.txt": ("", True)}


def test_raw_content_keeps_bytes(spark, notes):
    from pyspark.sql import functions as F

    rows = read_files(spark, f"{notes}/d/invalid.txt", decode=False).select(F.octet_length("content").alias("n")).collect()
    assert [r.n for r in rows] == [3]


def test_read_lines_splits_every_terminator(spark, folder):
    put(folder, "l/mixed.txt", b"\xef\xbb\xbfa\rb\r\nc\n\n  \nd")
    put(folder, "l/final.txt", b"x\n")
    put(folder, "l/empty.txt", b"")
    put(folder, "l/zipped.zip", _zip("z.txt", b"\xef\xbb\xbfz1\r\nz2\n"))
    got = sorted((_name(r.path), r.line) for r in read_lines(spark, f"{folder}/l/*").collect())
    assert got == sorted(
        [("mixed.txt", s) for s in ["a", "b", "c", "", "  ", "d"]] + [("final.txt", "x")] + [("zipped.zip", "z1"), ("zipped.zip", "z2")]
    )


def test_line_numbers_survive_file_splits(spark, folder):
    lines = [f"name{i};{i}" for i in range(3000)]
    put(folder, "big/people.txt", ("\n".join(lines) + "\n").encode())
    put(folder, "big/small.txt", b"a;1\r\nb;2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_lines(spark, f"{folder}/big/*", with_position=True)
        assert df.rdd.getNumPartitions() > 1
        got = {(_name(r.path), r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 3002
    assert all(got[("people.txt", i + 1)] == line for i, line in enumerate(lines))
    assert got[("small.txt", 1)] == "a;1" and got[("small.txt", 2)] == "b;2"


def test_awkward_file_names_read_alike(spark, folder):
    names = ["a[1].zip", "50%off.txt", "x{y}.txt", "sp ace+plus.txt"]
    put(folder, "n/a[1].zip", _zip("inner.txt", b"z\n"))
    put(folder, "n/50%off.txt", b"p\n")
    put(folder, "n/x{y}.txt", b"q\n")
    put(folder, "n/sp ace+plus.txt", b"r\n")
    listed = sorted(_name(r.path) for r in match_files(spark, f"{folder}/n").collect())
    whole = sorted(_name(r.path) for r in read_files(spark, f"{folder}/n").collect())
    lines = sorted(_name(r.path) for r in read_lines(spark, f"{folder}/n").collect())
    numbered = sorted(_name(r.path) for r in read_lines(spark, f"{folder}/n", with_position=True).collect())
    assert listed == whole == lines == numbered == sorted(names)


@pytest.mark.parametrize("name", ["none.gz", "none.zip"])
def test_empty_archives_are_unreadable_in_every_reader(spark, folder, name):
    put(folder, f"e/{name}", b"")
    put(folder, "e/fine.txt", b"ok")
    for read in (read_files, read_lines, lambda *a: read_lines(*a, with_position=True)):
        with pytest.raises(Exception, match=name):
            read(spark, f"{folder}/e").collect()
    tolerant = read_files(spark, f"{folder}/e", on_error="empty").collect()
    assert sorted((r.content, r.ok) for r in tolerant) == [("", False), ("ok", True)]
    assert sorted(r.length for r in match_files(spark, f"{folder}/e").collect()) == [0, 2]


def test_forced_codecs_and_zip_reads_fail_on_empty_files(spark, folder):
    put(folder, "g/none.log", b"")
    with pytest.raises(Exception, match="none.log"):
        plans.forced_gzip_lines(spark, f"{folder}/g").collect()
    assert plans.zip_archives(spark, f"{folder}/g").collect() == []
    put(folder, "g/none.ZIP", b"")
    with pytest.raises(Exception, match="none.ZIP"):
        plans.zip_archives(spark, f"{folder}/g").collect()


def test_files_that_cannot_be_opened(spark, folder):
    there = put(folder, "o/there.txt", b"ok")
    # made-up truncated gzip stream for the test
    cut = put(folder, "o/cut.gz", gzip.compress(b"x" * 5000)[:-12])
    gone = put(folder, "o/gone.txt", b"soon gone")
    files = spark.createDataFrame([(f"file:{p}", "r", "p") for p in (there, cut, gone)], "path STRING, root_tag STRING, row_tag STRING")
    tolerant = read_files(spark, f"{folder}/o", on_error="empty").select("content", "ok")
    os.remove(gone)
    assert sorted(map(tuple, tolerant.collect())) == [("", False), ("", False), ("ok", True)]
    assert {_name(r.path): r.opened for r in plans.unreadable_files(files).collect()} == {"cut.gz": True, "gone.txt": False}
    report = {_name(r.path): r.well_formed for r in plans.xml_validation_report(files).collect()}
    assert report == {"there.txt": False, "cut.gz": False, "gone.txt": None}


def test_paths_are_not_copied_to_python(spark, notes, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    monkeypatch.setattr(DataFrame, "inputFiles", lambda self: pytest.fail("copies every path"))
    assert len(read_files(spark, f"{notes}/d/*.*").collect()) == match_files(spark, f"{notes}/d/*.*").count() == 10


def test_samples_do_not_depend_on_the_size_of_tasks(spark, folder):
    put(folder, "s/a.csv", "".join(f"name{i % 7};{i % 90}\n" for i in range(5000)).encode())
    take = lambda: sorted(map(tuple, plans.sample_people(spark, f"{folder}/s", 0.1, seed=3).collect()))
    whole = take()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert take() == whole and abs(len(whole) - 500) < 110
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
