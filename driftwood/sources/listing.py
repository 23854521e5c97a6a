"""List files inside tasks, into a stored manifest that readers share.

Spark's file sources list a pattern on Spark's driver and keep every path there
for as long as a read lives.  Here tasks list folders instead, one level of the
pattern after another, and the files found become a table: no list of paths is
held anywhere, and several reads see the same files even while new ones arrive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import materialize
from driftwood.sources.archives import Opener, connect_s3
from driftwood.sources.storage import s3_places

# A folder still to be listed has the parts of the pattern below it in ``below``; a file has NULL there.
_FOUND = pa.schema([("path", pa.string()), ("length", pa.int64()), ("modified_at", pa.timestamp("us", "UTC")), ("below", pa.list_(pa.string()))])
_FOUND_SQL = "path STRING, length BIGINT, modified_at TIMESTAMP, below ARRAY<STRING>"
_BATCH_ROWS = 10_000


def expand_braces(pattern: str) -> list[str]:
    """The patterns that ``{a,b}`` groups stand for, nested ones included."""
    start = re.search(r"(?<!\\)\{", pattern)
    if not start:
        return [pattern]
    depth, cut, options = 0, start.end(), []
    for at in range(start.start(), len(pattern)):
        mark = pattern[at] if pattern[at - 1 : at] != "\\" else ""
        depth += (mark == "{") - (mark == "}")
        if (mark == "," and depth == 1) or (mark == "}" and depth == 0):
            options.append(pattern[cut:at])
            cut = at + 1
        if mark == "}" and depth == 0:
            return [whole for option in options for whole in expand_braces(pattern[: start.start()] + option + pattern[cut:])]
    raise ValueError(f"unclosed {{ in {pattern}")


def name_rule(glob: str) -> str:
    """The regular expression of a glob for one name: ``*``, ``?``, ``[a-z]``, ``[^a-z]`` and ``\\`` escapes."""
    parts = re.findall(r"\\.|\[[!^]?[^\]]+\]|.", glob, re.DOTALL)
    rule = {"*": ".*", "?": "."}
    of = lambda p: rule.get(p) or (re.escape(p[1:]) if p[0] == "\\" and len(p) > 1 else "[^" + p[2:] if p[:2] in ("[!", "[^") else p if len(p) > 1 else re.escape(p))
    return "(?s)" + "".join(of(p) for p in parts)


def _is_plain(part: str) -> bool:
    return not re.search(r"[*?\[\\]", part)


def _start(pattern: str) -> tuple[str, list[str]]:
    """The deepest folder that a pattern names without wildcards, and the parts below it."""
    root, parts = re.match(r"((?:[A-Za-z][\w+.-]*:)?(?://[^/]*)?)(.*)", pattern, re.DOTALL).groups()
    parts = [p for p in parts.split("/") if p]
    plain = 0
    while plain < len(parts) - 1 and _is_plain(parts[plain]):
        plain += 1
    return "/".join([root, *parts[:plain]]), parts[plain:]


def _entries(opener: Opener, folder: str, below: list[str]) -> Iterator[tuple]:
    """What a folder holds that the first part of ``below`` matches; with no parts left, its visible files."""
    from pyarrow import fs as pafs

    files, inner = opener.place(folder)
    rule = re.compile(name_rule(below[0])) if below else None
    for info in files.get_file_info(pafs.FileSelector(inner or "/", allow_not_found=True)):
        name = info.base_name
        if rule and not rule.fullmatch(name):
            continue
        path = f"{folder}/{name}"
        if info.type == pafs.FileType.Directory:
            if below:
                yield path, None, None, below[1:]
        elif len(below) <= 1 and name[0] not in "._":
            yield path, info.size, info.mtime, None


def list_in_tasks(spark: SparkSession, pattern: str, *, connect: Callable = connect_s3) -> DataFrame:
    """The files that a path or glob pattern matches: ``path, length BIGINT, modified_at TIMESTAMP``.

    A pattern that matches folders gives the files directly in them.  Names that
    start with ``.`` or ``_`` are left out, zero-byte files are not.  No match
    gives an empty table.

    Every level of the pattern is one step in which tasks list the folders found
    so far, so only a single folder's entries are ever in one worker's memory.  The
    result is written once to the shared scratch folder and read from there: pass it to
    :func:`driftwood.sources.read_listed_files`, as often as needed.  Tasks reach the store
    through Arrow (HDFS needs Hadoop's native client library on the executors);
    ``connect`` makes a bucket's file system.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    starts = []
    for whole in expand_braces(pattern):
        folder, below = _start(whole)
        path = hadoop.Path(folder or "/") if below and (folder or whole.startswith("/")) else hadoop.Path(".")
        qualified = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
        starts.append((qualified.toString().rstrip("/"), None, None, below))
    places, tasks = s3_places(spark), spark.sparkContext.defaultParallelism

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = Opener(places, connect)
        for batch in batches:
            rows = []
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                for found in [row] if row[3] is None else _entries(opener, row[0], row[3]):
                    rows.append(found)
                    if len(rows) == _BATCH_ROWS:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)

    found = spark.createDataFrame(starts, _FOUND_SQL)
    for _ in range(max(len(below) for *_, below in starts) + 1):
        found = found.repartition(tasks, "path").mapInArrow(step, _FOUND_SQL)
    files = found.select("path", "length", "modified_at")
    return materialize(files.dropDuplicates(["path"]) if len(starts) > 1 else files, "file-manifest")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND)
