"""Reads large XML documents with many tasks, each of which takes a stretch of a file.

Where a stretch starts, a task cannot tell whether it is inside a comment, a CDATA
section or a record.  So each stretch is first reduced, for every state it may start
in, to the state it ends in and to its unmatched tags.  These summaries are small.
Put together in the order of the file, they give every stretch its true start: the
state, and the elements that are open there.  They also show tags that do not match.

Tasks then parse their stretches with just that beginning in front, so that all
errors within a stretch are found as in a parse of the whole file.  A record belongs
to the stretch in which it starts, and its task reads on to the record's end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import materialize
from driftwood.sources.archives import Opener
from driftwood.sources.pieces import StoredFile
from driftwood.sources.storage import s3_places
from driftwood.sources.xml_parser import RecordParser

#: A document whose root element starts later than this is read by one task.
LONGEST_PROLOG = 16 << 20

# The markup that may hold tags which are none, by the state that a parser is in: how it starts and ends.
_SECTIONS = {"comment": (b"<!--", b"-->"), "cdata": (b"<![CDATA[", b"]]>"), "instruction": (b"<?", b"?>")}

# What may precede the root element.
_PROLOG = re.compile(
    rb"""(?>(?:\xef\xbb\xbf)?(?:\s+|<\?.*?\?>|<!--.*?-->
    |<!DOCTYPE(?>[^\["'>]+|"[^"]*"|'[^']*'|\[(?>[^\]"'<]+|"[^"]*"|'[^']*'|<!--.*?-->|<\?.*?\?>|<)*\])*>)*)(?=<[^!?])""",
    re.DOTALL | re.VERBOSE,
)

# Markup in text.  Elements that hold text only are matched whole, as many as follow each other.
_MARKUP = re.compile(
    rb"""(?:<([^\s/>!?][^\s/>]*)>[^<]*</\1>\s*)+
    |<!--.*?(?:(-->)|\Z)|<!\[CDATA\[.*?(?:(\]\]>)|\Z)|<\?.*?(?:(\?>)|\Z)
    |</([^\s>]*)\s*>
    |<([^\s/>!?][^\s/>]*)[^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*>""",
    re.DOTALL | re.VERBOSE,
)
_SIMPLE, _END, _START = 1, 5, 6


class _Tags:
    """Tags of a stretch without those that match each other: end tags, then start tags."""

    def __init__(self):
        self.ends, self.starts, self.wrong = [], [], None

    def start(self, name: bytes) -> None:
        self.starts.append(name)

    def end(self, name: bytes) -> None:
        if not self.starts:
            self.ends.append(name)
        elif (last := self.starts.pop()) != name:
            self.wrong = self.wrong or _mismatch(last, name)


def _mismatch(opened: bytes, closed: bytes) -> str:
    return f"<{opened.decode('utf-8', 'replace')}> is closed by </{closed.decode('utf-8', 'replace')}>"


def _scan(text: bytes, at: int, late: list[tuple[int, _Tags]]) -> tuple[str, list[_Tags]]:
    """The state at the end of a stretch that is text at ``at``, and its tags from there on.

    ``late`` are further places with their tags, for which the same pass may do; those that
    turn out to lie inside markup are returned, as that markup is none for them.
    """
    tags, missed = [late[0][1]], []
    waiting = sorted(late[1:], key=lambda x: x[0])
    state, done = "text", at
    for found in _MARKUP.finditer(text, at):
        while waiting and waiting[0][0] <= found.start():
            place, more = waiting.pop(0)
            (tags if place >= done else missed).append(more)
        kind, done = found.lastindex, found.end()
        if kind == _END:
            for t in tags:
                t.end(found[_END])
        elif kind == _START:
            if text[done - 2] != 0x2F:  # no slash before the end: an element with content
                for t in tags:
                    t.start(found[_START])
        elif kind is None:
            state = next(s for s, (opening, _) in _SECTIONS.items() if text.startswith(opening, found.start()))
    missed += [more for place, more in waiting if place < done]
    return state, missed


def summarise(text: bytes) -> dict[str, tuple[str, _Tags]]:
    """For each state in which a stretch may start, the one it ends in and its unmatched tags."""
    found = {}
    places = {"text": 0}
    for state, (_, closing) in _SECTIONS.items():
        at = text.find(closing)
        if at < 0:
            found[state] = (state, _Tags())
        else:
            places[state] = at + len(closing)
    while places:
        first, at = min(places.items(), key=lambda x: x[1])
        tags = {state: _Tags() for state in places}
        end, missed = _scan(text, at, [(at, tags[first]), *[(p, tags[s]) for s, p in places.items() if s != first]])
        for state in list(places):
            if not any(tags[state] is m for m in missed):
                found[state] = (end, tags[state])
                del places[state]
    return found


def _heads(files: DataFrame, places: dict[str, str]) -> DataFrame:
    """``path, prolog, root``: what precedes each file's root element, and where that starts (0: not found)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = Opener(places)
        for batch in batches:
            rows = []
            for path in batch["path"].to_pylist():
                with StoredFile(opener, path) as file:
                    head, prolog = b"", None
                    for piece in file.pieces(0, LONGEST_PROLOG):
                        head += piece
                        if prolog := _PROLOG.match(head):
                            break
                    rows.append((path, prolog[0] if prolog else b"", prolog.end() if prolog else 0, file.size, prolog is not None))
            columns = zip(*rows)
            types = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "prolog", "root", "size", "cut"])

    return files.select("path").mapInArrow(run, "path string, prolog binary, root long, size long, cut boolean")


_SUMMARY = pa.list_(pa.struct([("state", pa.string()), ("then", pa.string()), ("ends", pa.list_(pa.binary())), ("starts", pa.list_(pa.binary())), ("wrong", pa.string())]))


def _summaries(stretches: DataFrame, places: dict[str, str]) -> DataFrame:
    """``path, start, end, summary`` of stretches given by about where they start and end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = Opener(places)
        for batch in batches:
            for path, start, end, cut in zip(*[c.to_pylist() for c in batch.columns]):
                with StoredFile(opener, path) as file:
                    if cut:
                        start, end = file.tag_from(start), file.tag_from(end)
                    text = b"".join(file.pieces(start, end)) if cut else b""
                found = [
                    {"state": state, "then": then, "ends": tags.ends, "starts": tags.starts, "wrong": tags.wrong}
                    for state, (then, tags) in (summarise(text) if cut else {}).items()
                ]
                columns = [pa.array([path]), pa.array([start]), pa.array([end]), pa.array([found], _SUMMARY)]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "start", "end", "summary"])

    kind = "array<struct<state: string, then: string, ends: array<binary>, starts: array<binary>, wrong: string>>"
    return stretches.select("path", "start", "end", "cut").mapInArrow(run, f"path string, start long, end long, summary {kind}")


def _in_order(summaries: DataFrame) -> DataFrame:
    """``path, start, end, state, open, wrong``: how each stretch starts, from the summaries of those before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, stretches in groupby(rows, lambda row: row["path"]):
            state, opened, wrong = "text", [], None
            for row in stretches:
                yield batch_of((path, row["start"], row["end"], state, list(opened), wrong))
                summary = next((s for s in row["summary"] if s["state"] == state), None)
                if summary is None or wrong:
                    continue
                for name in summary["ends"]:
                    if not opened or opened[-1] != name:
                        wrong = _mismatch(opened[-1], name) if opened else f"</{name.decode('utf-8', 'replace')}> closes nothing"
                        break
                    opened.pop()
                opened += summary["starts"]
                state, wrong = summary["then"], wrong or summary["wrong"]
            if opened and not wrong:
                wrong = f"the root element <{opened[0].decode('utf-8', 'replace')}> is not closed"
            if wrong:
                yield batch_of((path, None, None, state, [], wrong))

    names = ["path", "start", "end", "state", "open", "wrong"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.binary()), pa.string()]

    def batch_of(row: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    ordered = summaries.repartition("path").sortWithinPartitions("path", "start", "end")
    return ordered.mapInArrow(run, "path string, start long, end long, state string, open array<binary>, wrong string")


def plan_stretches(files: DataFrame, size: int) -> DataFrame:
    """Cut plain files into stretches of about ``size`` bytes, and find how each of them starts.

    ``files`` gives ``path, row_tag``.  Returns ``path, codec, row_tag, start, end,
    state, open, prolog, wrong``, where ``wrong`` says what is wrong with a file whose
    tags do not match up to its end, in a row of its own.  Each stretch is read by one
    task; a file's summaries, which are small, meet in one.
    """
    spark = files.sparkSession
    places = s3_places(spark)
    heads = materialize(_heads(files.repartition(spark.sparkContext.defaultParallelism, "path"), places), "xml-heads")
    step = F.when(F.col("cut"), F.lit(size)).otherwise(F.greatest("size", F.lit(1))).cast("long")
    starts = heads.select("path", "size", "cut", step.alias("step"), F.explode(F.sequence("root", F.greatest("root", F.col("size") - 1), step)).alias("start"))
    stretches = starts.select("path", "start", F.least("size", F.col("start") + F.col("step")).alias("end"), "cut")
    n = heads.select(F.sum(F.ceil(F.col("size") / F.lit(size)))).first()[0] or 1
    ordered = materialize(_in_order(_summaries(stretches.repartition(int(n)), places)), "xml-stretches")
    known = files.join(heads.select("path", "prolog"), "path").withColumn("codec", F.lit(None).cast("string"))
    return ordered.where("start < end OR wrong IS NOT NULL").join(known, "path").select(*STRETCH, "wrong").repartition(int(n))


#: What a task needs to know of its stretch.
STRETCH = ["path", "codec", "row_tag", "start", "end", "state", "open", "prolog"]


def whole_files(files: DataFrame) -> DataFrame:
    """Files given as ``path, codec, row_tag`` as one stretch each, which may be archives."""
    unknown = {"start": "long", "end": "long", "state": "string", "open": "array<binary>", "prolog": "binary", "wrong": "string"}
    return files.select("path", "codec", "row_tag", *[F.lit(None).cast(kind).alias(name) for name, kind in unknown.items()])


def _stretch_records(
    opener: Opener, names: list[str], root_tag: str | None, path: str, codec: str | None, row_tag: str, start: int | None,
    end: int | None, state: str, opened: list[bytes], prolog: bytes,
) -> Iterator[list[tuple]]:
    """The records that start in a stretch, some at a time."""
    if start is None:
        parser = RecordParser(path, row_tag, names, root_tag)
        with StoredFile(opener, path) as file:
            for piece in file.unpacked(codec):
                parser.feed(piece)
                yield parser.take()
        parser.feed(b"", final=True)
        yield parser.take()
        return
    after = not opened and start > len(prolog)  # the root element was closed before
    parser = RecordParser(path, row_tag, names, None if after else root_tag)
    parser.feed(prolog + (b"<closed/>" if after else b"".join(b"<%s>" % name for name in opened)))
    parser.take()
    parser.disown()
    if state != "text":
        parser.feed(_SECTIONS[state][0] + (b"x " if state == "instruction" else b""))
    with StoredFile(opener, path) as file:
        for piece in file.pieces(start, end):
            parser.feed(piece)
            yield parser.take()
        if end == file.size:
            parser.feed(b"", final=True)
        else:
            parser.catch_up()
            parser.stop()
            rest = file.pieces(end)
            while parser.in_record():
                piece = next(rest, b"")
                parser.feed(piece, final=not piece)
        yield parser.take()


def parse_stretches(stretches: DataFrame, names: list[str], root_tag: str | None = None, *, on_error: str = "fail") -> DataFrame:
    """The records that start in each stretch: ``path, complete`` and the named children's texts.

    ``complete`` is null for records.  With ``on_error="mark"`` a file that is not
    well-formed does not fail the job: each stretch also gives one row that says
    whether it was sound, and a file is well-formed if all of its stretches are.
    Records of other stretches come out all the same, so keep those of whole files.
    """
    places = s3_places(stretches.sparkSession)
    mark = on_error == "mark"
    columns = ["path", "complete", *names]
    types = [pa.string(), pa.bool_(), *[pa.string()] * len(names)]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = Opener(places)
        for batch in batches:
            for path, *stretch, wrong in zip(*[c.to_pylist() for c in batch.columns]):
                try:
                    if wrong:
                        raise ValueError(f"{path}: not a well-formed XML document: {wrong}")
                    for rows in _stretch_records(opener, names, root_tag, path, *stretch):
                        if rows:
                            yield batch_of([(path, None, *row) for row in rows])
                    wrong = False
                except ValueError:
                    if not mark:
                        raise
                    wrong = True
                if mark:
                    yield batch_of([(path, not wrong, *[None] * len(names))])

    schema = "path STRING, complete BOOLEAN" + "".join(f", `{n}` STRING" for n in names)
    return stretches.select(*STRETCH, "wrong").mapInArrow(run, schema)


def stretch_size(spark, total: int | None) -> int:
    """An equal share of all bytes for each core, between 1 and 8 MB, as tasks hold a stretch in memory."""
    return max(1 << 20, min(8 << 20, (total or 0) // max(1, spark.sparkContext.defaultParallelism)))
