"""Remove long byte strings that occur more than once in a collection of texts.

A collection suffix order is built column by column: each round inserts one
symbol of every string in front of the suffixes sorted so far.  The inserted
symbols in suffix order are the round's part of the Burrows-Wheeler transform,
and sorting them stably gives the next suffix order; common prefixes are carried
along, and where neighbours share ``length`` bytes, the string is a repeat.

One such index over all texts would take as many rounds as the longest text has
bytes, so texts are first cut into short strings that can be indexed apart.  Every
stretch of ``length`` bytes has an anchor, the stretch of ``GRAM`` bytes in it
whose hash is smallest.  Equal stretches have equal anchors, so strings with
different anchors need not meet, and strings are lined up by their anchor, so that
equal stretches come up in the same round.  Tables between the steps are written
to the shared checkpoint folder and read in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm import arrays

GRAM = 32
#: Different strings of one anchor that are indexed together; groups with more are divided.
GROUP = 512
#: How many consecutive stretches a string of a divided group covers, division after division.
WIDTHS = (24, 4, 1)
#: Strings that one index holds, of one or more anchors.
TOGETHER = 16384
_LOW = np.uint64(0xFFFFFFFF)
_STRING = "key long, piece long, lead int, n int, weight long, bytes binary"


def cut(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Cut rows into strings whose stretches share an anchor.

    A string covers ``n`` stretches from byte ``at`` on; ``lead`` bytes later
    comes the anchor, with hash ``key``.  ``piece`` is the hash of the string.
    """
    hashed = arrays.RollingHash(data)
    grams = hashed.every(GRAM)
    ranked = (grams & ~_LOW) | (_LOW - np.arange(len(grams), dtype=np.uint64))  # the rightmost of equal ones
    anchors = (_LOW - (arrays.window_minima(ranked, length - GRAM + 1) & _LOW)).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[rows]
    anchors = anchors[at]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])]) if len(at) else at
    n = np.diff(np.r_[first, len(at)])
    begin, anchor = at[first], anchors[first]
    return {
        "row": rows[first],
        "at": begin - offsets[rows[first]],
        "n": n,
        "lead": anchor - begin,
        "key": grams[anchor].view(np.int64),
        "piece": hashed.of(begin, begin + n - 1 + length).view(np.int64),
    }


def repeated_stretches(keys: np.ndarray, lead: np.ndarray, n: np.ndarray, weight: np.ndarray, strings: list[bytes], length: int) -> np.ndarray:
    """Flag, for each string and each of its stretches, those that occur more than once among strings of the same key.

    ``keys`` are in order, and ``weight`` says how often each string occurs.
    Rounds go from the last column to the first.  ``order`` holds the strings by
    key and suffix, and ``apart`` the column where each one's suffix begins to
    differ from the one before.
    """
    sizes = n - 1 + length
    ends = sizes - lead  # columns count from the anchor
    joined, begins = np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes + lead
    group = np.cumsum(np.r_[0, keys[1:] != keys[:-1]])
    found = np.zeros((len(keys), int(n.max(initial=0))), bool)
    order, apart, never = np.zeros(0, np.int64), np.zeros(0, np.int64), -(1 << 40)
    entering = np.argsort(-ends, kind="stable")
    enters = -ends[entering]
    for column in range(int(ends.max(initial=0)) - 1, -int(lead.max(initial=0)) - 1, -1):
        stay = np.flatnonzero(-lead[order] <= column)
        if len(stay) < len(order):  # strings that have no symbol left hand their difference on
            apart = np.minimum.reduceat(apart[: stay[-1] + 1], np.r_[0, stay[:-1] + 1]) if len(stay) else apart[:0]
            order = order[stay]
        new = entering[np.searchsorted(enters, -column - 1, "left") : np.searchsorted(enters, -column - 1, "right")]
        if len(new):  # strings that end here come in with an empty suffix, first of their key
            order, apart = np.r_[new, order], np.r_[np.full(len(new), column + 1), apart]
            by_key = np.argsort(group[order], kind="stable")
            order, apart = order[by_key], apart[by_key]
            apart[np.r_[False, (by_key < len(new))[:-1]]] = column + 1  # right after an empty suffix
            apart[np.r_[True, group[order[1:]] != group[order[:-1]]]] = never
        symbols = joined[begins[order] + column]
        ranks = group[order] * 256 + symbols
        step = np.argsort(ranks, kind="stable")
        ranks = ranks[step]
        same = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1  # what lies between two strings with one symbol bounds what they share
        moved = np.full(len(order), column)
        if len(same):
            bounds = np.column_stack([step[same - 1] + 1, step[same] + 1]).ravel()
            moved[same] = np.minimum.reduceat(np.r_[apart, never], bounds)[::2]
        order, apart = order[step], moved
        apart[np.r_[True, group[order[1:]] != group[order[:-1]]]] = never
        shared = apart - column >= length
        hit = shared | np.r_[shared[1:], False] | ((weight[order] > 1) & (ends[order] - column >= length))
        who = order[hit]
        found[who, column + lead[who]] = True
    return found


def _index(length: int):
    """Index strings that arrive in order of their keys, whole keys at a time."""

    def ready(rows: pa.Table) -> pa.RecordBatch:
        key, lead, n, weight = (rows[c].to_numpy().astype(np.int64) for c in ("key", "lead", "n", "weight"))
        found = np.pad(repeated_stretches(key, lead, n, weight, rows["bytes"].to_pylist(), length), ((0, 0), (1, 1))).astype(np.int8)
        who, begin = np.nonzero(np.diff(found, axis=1) == 1)
        end = np.nonzero(np.diff(found, axis=1) == -1)[1]
        columns = [pa.array(key[who]), pa.array(rows["piece"].to_numpy()[who]), pa.array(begin.astype(np.int32)), pa.array((end - begin).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=["key", "piece", "begin", "many"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = held["key"].to_numpy()
            while len(keys) > TOGETHER:
                last = int(np.argmax(keys == keys[TOGETHER])) or int(np.argmax(np.r_[keys[1:] != keys[0], True])) + 1
                if last == len(keys):
                    break
                yield ready(held.slice(0, last))
                held, keys = held.slice(last), keys[last:]
        if held is not None and len(held):
            yield ready(held)

    return run


def _divide(length: int, width: int):
    """Cut strings again, into strings that cover the stretches in one block of ``width`` places before the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                lead, text = row["lead"], row["bytes"]
                last = lead - row["n"] + 1  # places before the anchor run from lead down to last
                for block in range(last // width, lead // width + 1):
                    high, low = min(lead, block * width + width - 1), max(last, block * width)
                    part = text[lead - high : lead - low + length]
                    core = text[lead - block * width : lead - block * width - width + 1 + length]  # in every stretch of the block
                    out.append((row["key"], row["piece"], lead - high, block, core, high, high - low + 1, row["weight"], part))
            names = ("of_key", "of_piece", "shift", "block", "core", "lead", "n", "weight", "bytes")
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate(types)], names=list(names))

    return run


def find_repeats(strings: DataFrame, length: int, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """The repeated stretches of distinct strings: ``(key, piece, begin, many)``, ``many`` of them from ``begin`` on.

    A key with over ``GROUP`` strings is divided: its strings are cut into shorter
    ones, which get a narrower key, the bytes that all their stretches share.
    Strings that have become equal are merged, and so on, down to single stretches.
    """
    crowded = strings.groupBy("key").count().where(F.col("count") > GROUP).select("key").checkpoint()
    n_crowded = crowded.count() if widths else 0
    if n_crowded and n_crowded <= 100_000:  # under a megabyte of keys
        crowded = F.broadcast(crowded)
    even = strings.join(crowded, "key", "left_anti") if n_crowded else strings
    result = "key long, piece long, begin int, many int"
    found = even.repartition("key").sortWithinPartitions("key").mapInArrow(_index(length), result)
    if not n_crowded:
        return found
    parts = strings.join(crowded, "key", "left_semi").mapInArrow(
        _divide(length, widths[0]), "of_key long, of_piece long, shift int, block int, core binary, lead int, n int, weight long, bytes binary"
    )
    parts = parts.withColumn("key", F.xxhash64("block", "core")).withColumn("piece", F.xxhash64("key", "bytes")).drop("core", "block").checkpoint()
    merged = parts.groupBy("key", "piece", "lead", "n").agg(F.sum("weight").alias("weight"), F.first("bytes").alias("bytes")).checkpoint()
    if widths[0] == 1:
        inner = merged.where("weight > 1").select("key", "piece", F.lit(0).alias("begin"), F.lit(1).alias("many"))
    else:
        inner = find_repeats(merged.select("key", "piece", "lead", "n", "weight", "bytes"), length, widths[1:])
    outer = parts.select("of_key", "of_piece", "shift", "key", "piece").join(inner, ["key", "piece"])
    return found.union(outer.select("of_key", "of_piece", (F.col("shift") + F.col("begin")).cast("int"), "many"))


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are read as UTF-8.  Strings never cross from one row to the next, may
    overlap, and are judged on the input, not on what is left of it.  Returns a
    row per document: ``(<id_col>, n_bytes, n_removed, n_spans, kept)``, where
    ``kept`` is binary, as a removed run may begin or end within a character.

    A null text is an empty one; of repeated rows all lose the same, everything
    if they are long enough; an empty table gives an empty result; other columns
    are ignored.  ``length`` is from 64 to 4000.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row = F.xxhash64(F.col(id_col).cast("string"), text)
    texts = docs.select(row.alias("row"), F.col(id_col).alias("id"), text.alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("row").to_numpy()
            for rows, data, offsets in arrays.blocks(batch.column("text")):
                c = cut(data, offsets, length)
                place = (c["at"] << 24) | (c["lead"] << 12) | c["n"]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (names[rows][c["row"]], place, c["key"], c["piece"])], names=["row", "place", "key", "piece"])

    spots = texts.select("row", "text").mapInArrow(pieces, "row long, place long, key long, piece long")
    distinct = spots.groupBy("key", "piece").agg(F.count("*").alias("weight"), F.min(F.struct("row", "place")).alias("one")).checkpoint()
    kinds = distinct.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    n = F.col("one.place").bitwiseAND(0xFFF).cast("int")
    copied = distinct.where("weight > 1").select("key", "piece", F.lit(0).alias("begin"), n.alias("many"))
    wanted = distinct.join(kinds, "key", "left_semi").groupBy("one.row").agg(F.collect_list(F.struct("key", "piece", "weight", "one.place")).alias("wanted"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, listed in zip(batch.column("text"), batch.column("wanted"), strict=True):
                data, out = text.as_buffer().to_pybytes(), []
                for x in listed.as_py():
                    at, lead, many = x["place"] >> 24, x["place"] >> 12 & 0xFFF, x["place"] & 0xFFF
                    out.append((x["key"], x["piece"], lead, many, x["weight"], data[at : at + many - 1 + length]))
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=["key", "piece", "lead", "n", "weight", "bytes"])

    strings = texts.select("row", "text").join(wanted, "row").select("text", "wanted").mapInArrow(take, _STRING).checkpoint()
    found = find_repeats(strings, length).union(copied)
    begin = F.shiftright("place", 24) + F.col("begin")
    spans = spots.join(found, ["key", "piece"]).groupBy("row").agg(F.collect_set(F.struct(begin.alias("begin"), (begin + F.col("many") - 1 + length).alias("end"))).alias("spans"))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def strip(column: pa.Array, covered: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(column, covered, strict=True):
            data, at, kept, n_spans = text.as_buffer(), -1, [], 0
            for a, b in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                if a > at:
                    kept.append(data[max(at, 0) : a].to_pybytes())
                    n_spans += 1
                at = max(at, b)
            kept = b"".join([*kept, data[max(at, 0) :].to_pybytes()])
            out.append((data.size, data.size - len(kept), n_spans, kept))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=["n_bytes", "n_removed", "n_spans", "kept"])

    left = texts.join(spans, "row", "left").withColumn("left", strip("text", "spans"))
    return left.select(F.col("id").alias(id_col), "left.*")
