"""Chat formatting that works with any template.

A template is a function that turns a list of ``(role, text)`` turns into one
string.  Nothing is known of how it does so: each conversation is rendered turn
by turn, and what a further turn adds to the output is that turn's span.  Where
the turn's own text lies in its span is found by rendering it with two different
one-letter texts, whose outputs differ in that letter alone.  A template that
changes what it wrote for earlier turns is noticed at once, and no training mask
is given for such a conversation, since it could lie on other text.

:func:`instruct` is a template that can also be read back, by :func:`parse`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

#: Characters of formatted text that a task hands on at once.
BATCH_CHARS = 8 << 20

# The strings that mark turns.  In a text, any of them gets a backslash after its first character,
# and one that has backslashes there already gets one more, so that none is mistaken and all come back.
_MARK = r"(?=/?s>|/?(?:INST|TURN|SAYS)\])"
_ESCAPED = r"([<\[])\\(\\*)" + _MARK
_TO_ESCAPE = re.compile(r"([<\[])(\\*)" + _MARK)
_TO_RESTORE = re.compile(_ESCAPED)


def escape(text: str) -> str:
    """The text without any string that marks a turn; :func:`restore` undoes it."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def restore(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _TO_RESTORE.sub(r"\1\2", text)


def instruct(turns: Turns) -> str:
    """Instructions in ``[INST]``, answers ended by ``</s>``, and other roles by name in ``[TURN]``."""
    out = ["<s>"]
    for role, text in turns:
        if role == "user":
            out += ["[INST] ", escape(text), " [/INST]"]
        elif role == "assistant":
            out += [escape(text), "</s>"]
        else:
            out += ["[TURN]", escape(role), "[SAYS]", escape(text), "[/TURN]"]
    return "".join(out)


def parse(text: str) -> Turns:
    """The turns of a conversation that :func:`instruct` formatted."""
    turns, at = [], len("<s>")
    while at < len(text):
        if text.startswith("[INST]", at):
            end = text.index(" [/INST]", at + 6)
            turns.append(("user", restore(text[at + 7 : end])))
            at = end + 8
        elif text.startswith("[TURN]", at):
            says = text.index("[SAYS]", at)
            end = text.index("[/TURN]", says)
            turns.append((restore(text[at + 6 : says]), restore(text[says + 6 : end])))
            at = end + 7
        else:
            end = text.index("</s>", at)
            turns.append(("assistant", restore(text[at:end])))
            at = end + 4
    return turns


def _slot(render: Callable[[Turns], str], turns: Turns, before: str, after: str) -> tuple[int, int] | None:
    """Where the last turn's text lies in ``after``, the output that ends with that turn."""
    role = turns[-1][0]
    one, other = (render([*turns[:-1], (role, letter)]) for letter in "ab")
    if not (one.startswith(before) and other.startswith(before)):
        return None
    start = next((i for i in range(len(before), min(len(one), len(other))) if one[i] != other[i]), None)
    if start is None:
        return None
    head, tail = one[len(before) : start], one[start + 1 :]
    if other[start + 1 :] != tail or not after.startswith(head, len(before)) or not after.endswith(tail) or len(after) < start + len(tail):
        return None
    return start, len(after) - len(tail)


def locate(turns: Turns, render: Callable[[Turns], str], trained: frozenset[str]) -> tuple[str, list[dict], int | None]:
    """Format a conversation and find each turn in the output.

    Returns the text, a span per turn, and the number of the first turn, from 1,
    whose addition changed earlier output, if any does.  Spans are then unknown up
    to that turn, as are the places of all trained texts.
    """
    before, spans, rewritten = "", [], None
    for i, (role, _) in enumerate(turns, 1):
        after = render(turns[:i])
        if not after.startswith(before):
            rewritten = rewritten or i
            spans = [{"role": s["role"]} for s in spans] + [{"role": role}]
        else:
            slot = _slot(render, turns[:i], before, after) if role in trained and not rewritten else None
            start, end = slot or (None, None)
            spans.append({"role": role, "start": len(before), "end": len(after), "text_start": start, "text_end": end})
        before = after
    if rewritten:
        spans = [s | {"text_start": None, "text_end": None} for s in spans]
    return before, spans, rewritten


def format_conversations(
    turns: DataFrame,
    render: Callable[[Turns], str] = instruct,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    trained: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """Format each conversation, given as a row per turn with ``role`` and ``text``, into one training text.

    Returns ``<id_col>, text, turns, rewritten``, a row per conversation.  ``turns``
    says for each turn its ``role``, its span ``start, end`` in the text and, for
    ``trained`` roles, the span ``text_start, text_end`` of what was said: together
    these are the loss mask.  Positions count characters, and ends are exclusive.
    ``rewritten`` is null, or the number of the first turn at which the template
    changed its earlier output; such a conversation has no loss mask.  Nor has a
    turn whose text the template does not put into the output as one piece.

    A null role or text is empty.  Turns go by ``turn_col``, nulls first; rows that
    share a turn go by role and text, and repeated rows are repeated turns.  Rows
    without an id make up one conversation, and an empty table gives no rows.  Other
    columns are left aside.

    Turns are sorted by Spark, and a task holds one conversation at a time.  Rendering
    costs time by the square of a conversation's length, as nothing is known of the template.
    """
    roles = frozenset(trained)
    span = pa.struct([("role", pa.string()), *[(n, pa.int32()) for n in ("start", "end", "text_start", "text_end")]])

    names = ["id", "text", "turns", "rewritten"]
    types = [pa.string(), pa.string(), pa.list_(span), pa.int32()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns]) for batch in batches)
        held, size = [], 0
        for conversation, said in groupby(rows, itemgetter(0)):
            held.append((conversation, *locate([(role, text) for _, role, text in said], render, roles)))
            size += len(held[-1][1])
            if size >= BATCH_CHARS:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)

    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col(id_col).cast("string").alias("id"), F.col(turn_col).alias("at"), *said)
    ordered = rows.repartition("id").sortWithinPartitions("id", "at", "role", "text").select("id", "role", "text")
    spans = "array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>"
    formatted = ordered.mapInArrow(run, f"id string, text string, turns {spans}, rewritten int")
    return formatted.select(F.col("id").cast(turns.schema[id_col].dataType).alias(id_col), "text", "turns", "rewritten")


def read_back(text) -> Column:
    """Column: the turns of a text that :func:`instruct` formatted, as ``role`` and ``text``."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def run(column: pa.Array) -> pa.Array:
        turns = [None if x is None else [{"role": role, "text": said} for role, said in parse(x)] for x in column.to_pylist()]
        return pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return run(text)


def trained_text(text: Column, turns: Column) -> Column:
    """Column: all text under the loss mask of a text that :func:`instruct` formatted, in order, as it was said."""
    masked = F.filter(turns, lambda t: t["text_start"].isNotNull())
    pieces = F.transform(masked, lambda t: F.regexp_replace(F.substring(text, t["text_start"] + 1, t["text_end"] - t["text_start"]), _ESCAPED, "$1$2"))
    return F.array_join(pieces, "")
