"""Pack tokenised documents into as few fixed-length training sequences as possible.

The plan is made over counts, not documents: how many pieces have each length
is all that best-fit-decreasing needs, and there are no more lengths than tokens
in a sequence.  Every piece is then numbered within its length and takes the
planned place of that number, with its tokens.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import materialize

#: Words whose tokens a task keeps at hand, about 150 MB; a fuller table starts afresh.
KNOWN_WORDS = 800_000
#: Texts that are encoded together.
TOGETHER = 128
# In lower case, İ ends in a combining dot, which counts as punctuation.
# The mark comes first, as a search for few characters is several times faster.
_PUNCTUATED = re.compile(r"[.,](?<=(?:[^\w\s]|_|İ)[.,])[ \n]")


def _words(text: str) -> list[str]:
    """Split a text at spaces and line feeds, with commas and full stops at the end of a word apart.

    Those are token groups of their own, unless other punctuation stands before them.
    """
    if not _PUNCTUATED.search(text):
        for mark in ".,":
            text = text.replace(f"{mark} ", f" {mark} ").replace(f"{mark}\n", f" {mark} ")
    return text.replace("\n", " ").split(" ")


@cache
def _word_encoder(path: str):
    """Token ids of texts for a tokenizer that splits at white space, kept word by word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    closes = np.array([(tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(tokenizer.get_vocab_size())])
    known: dict[str, bytes] = {}

    def learn(new: set[str]) -> None:
        letters = [w for w in new if w.isalpha()]  # one token group each, so many go in one call
        for i in range(0, len(letters), 1000):
            some = letters[i : i + 1000]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(closes[ids]) + 1)).tolist()
            if len(ends) == len(some):
                raw = ids.tobytes()
                known.update(zip(some, [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
        rest = [w for w in new if w not in known]
        for word, found in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        split = [_words(text) for text in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        if new := set().union(*split).difference(known):
            learn(new)
        return [b"".join(map(known.__getitem__, found)) for found in split]

    return encode


@cache
def _text_encoder(path: str):
    """Token ids of texts for any other tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def splits_at_spaces(path: str) -> bool:
    """Whether a tokenizer drops white space and marks word ends, so that words can be encoded one by one."""
    with open(path, encoding="utf-8") as file:
        head = file.read(4000)
    return '"end_of_word_suffix":"</w>"' in re.sub(r"\s", "", head)


def token_pieces(text, tokenizer: str, max_tokens: int = 4096, end_id: int = 1):
    """Column: the pieces of a text's tokens, as an array of ``(piece, start, length, ids_crc32, ids)``.

    ``ids`` are the tokens themselves, and ``ids_crc32`` is their checksum as
    little-endian 32-bit numbers.  ``end_id`` follows the last token.  Only a document of over ``max_tokens``
    is cut, into pieces of that length and a rest.  A null text is empty, and
    has the end token alone.
    """
    by_word = splits_at_spaces(tokenizer)

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long, ids: array<int>>>")
    def pieces(column: pa.Array) -> pa.Array:
        encode = (_word_encoder if by_word else _text_encoder)(tokenizer)
        end, size = np.array([end_id], "<u4").tobytes(), 4 * max_tokens
        at, out, tokens = [0], ([], [], [], []), []
        texts = (column.slice(i, TOGETHER).fill_null("").to_pylist() for i in range(0, len(column), TOGETHER))
        for ids in (memoryview(ids + end) for some in texts for ids in encode(some)):
            for i, a in enumerate(range(0, len(ids), size)):
                part = ids[a : a + size]
                for values, x in zip(out, (i, a // 4, len(part) // 4, zlib.crc32(part)), strict=True):
                    values.append(x)
            at.append(len(out[0]))
            tokens.append(ids)
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(v, t) for v, t in zip(out, kinds, strict=True)]
        ends = pa.array(np.cumsum([0, *out[2]]), pa.int32())
        columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(tokens), "<i4"))))
        rows = pa.StructArray.from_arrays(columns, names=["piece", "start", "length", "ids_crc32", "ids"])
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), rows)

    return pieces(text)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing over a histogram of lengths.

    Returns rows ``(length, rank, n, sequence, offset)``: pieces number ``rank``
    to ``rank + n - 1`` of a length go to sequences ``sequence`` onwards, one
    each, at ``offset``.  Longer pieces come first, each into the fullest
    sequence that has room.
    """
    slots, room, rooms, opened = [], {}, [], 0  # room: free tokens -> runs of sequences (first, n)

    def put(free: int, first: int, n: int) -> None:
        if n:
            if free not in room:
                room[free] = []
                insort(rooms, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                n = -(-left // (capacity // length))
                put(capacity, opened, n)
                opened += n
                continue
            free = rooms[i]
            first, n = room[free].pop()
            if not room[free]:
                del room[free], rooms[i]
            layers = free // length
            full = min(n, left // layers)
            for k in range(layers if full else 0):
                slots.append((length, rank, full, first, capacity - free + k * length))
                rank += full
            left -= full * layers
            put(free - layers * length, first, full)
            if full < n and left:  # fewer are left than the next sequence could take
                for k in range(left):
                    slots.append((length, rank + k, 1, first + full, capacity - free + k * length))
                put(free - left * length, first + full, 1)
                left, full = 0, full + 1
            put(free, first + full, n - full)
    return np.array(slots, np.int64).reshape(-1, 5)


def rank_within(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each key from 0, without gathering a key in one task.

    Rows are dealt into shares by a hash of ``order``; each share is numbered by
    itself and starts where the shares before it end.
    """
    shares = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    before = Window.partitionBy(key).orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy(key, "_share").count().select(key, "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    local = F.row_number().over(Window.partitionBy(key, "_share").orderBy(*order)) - 1
    return rows.withColumn("_local", local).join(begins, [key, "_share"]).withColumn(name, F.col("_begin") + F.col("_local")).drop("_share", "_begin", "_local")


def pack(docs: DataFrame, tokenizer: str, max_tokens: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``max_tokens`` tokens.

    Returns a row per piece: ``(<id_col>, piece, start, length, ids_crc32,
    sequence_id, offset, ids)``.  The pieces of a sequence follow one another from
    offset 0 without gaps, so their ``ids`` in that order are the sequence.  ``tokenizer`` is the path of a tokenizer file that
    every executor has.

    A null or empty text takes one token; a repeated row takes a place of its
    own each time; an empty table gives an empty result; other columns are
    ignored.  What the driver holds is the histogram of lengths and the plan,
    both limited by ``max_tokens`` whatever the number of documents.
    """
    cut = docs.select(F.col(id_col).alias("_id"), F.explode(token_pieces(F.col(text_col), tokenizer, max_tokens, end_id)).alias("p"))
    pieces = materialize(cut.select("_id", "p.*"), "token-pieces")
    plan = plan_sequences({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, max_tokens)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    ranked = rank_within(pieces, "length", ["_id", "piece"], "_rank")
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        slots = shared.value
        length, rank = length.to_numpy(), rank.to_numpy()
        i = np.searchsorted((slots[:, 0] << 48) + slots[:, 1], (length << 48) + rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(slots[i, 3] + rank - slots[i, 1]), pa.array(slots[i, 4])], names=["sequence_id", "offset"])

    placed = ranked.withColumn("_at", place("length", "_rank"))
    return placed.select(F.col("_id").alias(id_col), "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset", "ids")
