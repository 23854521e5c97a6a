"""Listing inside tasks: the same files as Spark's own listing, whatever the pattern."""

import os

import pytest
from filemaker import put

from driftwood.sources import list_in_tasks, read_listed_files
from driftwood.sources.files import files_of
from driftwood.sources.listing import expand_braces

NAMES = ["a/2026/03/x.txt", "a/2026/04/y z+é.txt", "a/2026/04/none.txt", "b/c/2026/03/x[1].txt", "b/c/2026/03/_tmp_x.txt", "b/c/2025/12/.x", "a/2026/top.txt", "a/2026/03/deep/x.txt"]


@pytest.mark.parametrize("pattern", ["a/*/*", "{a,b/c}/*/*", "{a,b/{c,d}}/2026/0[3-9]/*.txt", "a/2026/top.txt", "a/*/0?/[^n]*", "a/2026/03", "b/c/2026/03/x\\[1\\].txt", "{a,a}/2026"])
def test_tasks_list_what_spark_lists(spark, folder, pattern):
    for name in NAMES:
        put(folder, name, b"" if "none" in name else b"12345")
    found = list_in_tasks(spark, f"{folder}/{pattern}").collect()
    listed = files_of(spark.read.format("binaryFile").load(f"{folder}/{pattern}"))
    assert sorted(r.path for r in found) == sorted({r.path for r in listed.collect()}) != []
    for row in found:
        seen = os.stat(row.path.removeprefix("file:"))
        assert row.length == seen.st_size and abs(row.modified_at.timestamp() - seen.st_mtime) < 1


def test_a_manifest_serves_several_reads_while_files_arrive(spark, folder):
    put(folder, "in/a.txt", b"a")
    put(folder, "in/b.txt", b"")
    manifest = list_in_tasks(spark, f"{folder}/in")
    put(folder, "in/c.txt", b"c")
    for _ in range(2):
        assert sorted(bytes(r.raw) for r in read_listed_files(manifest).collect()) == [b"", b"a"]
    assert list_in_tasks(spark, f"{folder}/in").count() == 3
    assert list_in_tasks(spark, f"{folder}/nothing/*").count() == 0


def test_braces():
    assert expand_braces("x{a,b{c,}}y\\{z") == ["xay\\{z", "xbcy\\{z", "xby\\{z"]
    with pytest.raises(ValueError):
        expand_braces("{a,b")
