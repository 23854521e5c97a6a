"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set if it is set in
over half the hashes of the text's word shingles.  Texts that share most
shingles differ in few bits.  Close fingerprints are found by the pigeonhole
principle: cut into ``distance + 3`` blocks, two fingerprints with at most
``distance`` different bits agree on some three of the blocks, so they meet in
the bucket of those three.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm import arrays
from driftwood.llm.components import connected_components

#: Up to so many fingerprints of one bucket are compared with each other; larger buckets are split first.
BUCKET = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every space-joined shingle of lower-cased words, and its row."""
    starts, ends, rows = arrays.words(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    keep = ~arrays.SPACE[data]
    gaps = np.flatnonzero(np.r_[False, rows[1:] == rows[:-1]])
    keep[starts[gaps] - 1] = True  # one separator before every word but a row's first
    place = np.cumsum(keep, dtype=np.int64) - keep
    joined = np.where(arrays.SPACE[data], np.uint8(32), _LOWER[data])[keep].tobytes()
    starts, ends = place[starts], place[ends - 1] + 1
    last = np.minimum(np.arange(len(rows)) + length - 1, np.cumsum(np.bincount(rows))[rows] - 1)
    whole = (last - np.arange(len(rows)) == length - 1) | np.r_[True, rows[1:] != rows[:-1]]
    spans = zip(starts[whole].tolist(), ends[last[whole]].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64), rows[whole]


def majority_bits(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For every row the number whose bits are set in over half of the row's hashes."""
    out = np.zeros(n_rows, np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        counts = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        over = counts * 2 > np.diff(np.r_[first, len(rows)])[:, None]
        out[rows[first]] = np.packbits(over, axis=1, bitorder="little").view("<u8").ravel()
    return out


def simhash(text, shingle: int = 3):
    """Column: the 64-bit SimHash fingerprint of a text, as a long; 0 for a text without words, or null."""

    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), np.uint64)
        for rows, data, offsets in arrays.blocks(column):
            out[rows] = majority_bits(*shingle_hashes(data, offsets, shingle), rows.stop - rows.start)
        return pa.array(out.view(np.int64))

    return fingerprint(text)


def _masks(bits: list[int], parts: int, shared: int) -> list[int]:
    """The masks that keep ``shared`` of ``parts`` nearly equal blocks of the given bits."""
    blocks = [sum(1 << int(b) for b in block) for block in np.array_split(bits, parts)]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _compare(distance: int, bucket: int):
    """Link the close fingerprints of every bucket; rows arrive sorted by bucket."""

    def linked(key: np.ndarray, fp: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        label, n, step = np.arange(len(fp)), len(fp), 1
        left, right = [], []
        same = np.arange(n - 1)
        while len(same := same[same + step < n]) and len(same := same[(key[same] == key[same + step]).all(axis=1)]):
            near = same[np.bitwise_count((fp[same] ^ fp[same + step]).view(np.uint64)) <= distance]
            left.append(near)
            right.append(near + step)
            step += 1
        if left:
            a, b = np.concatenate(left), np.concatenate(right)
            while len(a) and (label[a] != label[b]).any():
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, a, low)
                np.minimum.at(label, b, low)
                label = label[label]
        moved = np.flatnonzero(label != np.arange(n))
        return _links(node[moved], node[label[moved]], np.zeros(len(moved), np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        crowded = None  # the bucket that is being put off
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in ("mask", "key", "fingerprint", "node")])
            if crowded is not None:
                more = (rows[:, :2] == crowded).all(axis=1)
                yield _links(rows[more, 3], rows[more, 2], rows[more, 0])
                rows = rows[~more]
            held = np.concatenate([held, rows])
            if not len(held):
                continue
            cut = int(np.argmax((held[:, :2] == held[-1, :2]).all(axis=1)))  # where the last, perhaps unfinished bucket begins
            yield linked(held[:cut, :2], held[:cut, 2], held[:cut, 3])
            held = held[cut:]
            if len(held) > bucket:
                crowded = held[0, :2]
                yield _links(held[:, 3], held[:, 2], held[:, 0])
                held = held[:0]
        yield linked(held[:, :2], held[:, 2], held[:, 3])

    return run


def _links(a, b, mask) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (a, b, mask)], names=["a", "b", "mask"])


def near_fingerprints(points: DataFrame, distance: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Link fingerprints that differ in at most ``distance`` bits.

    ``points`` holds ``(fingerprint, node)``, both long and each fingerprint
    once.  The result ``(a, b)`` joins nodes so that two are connected exactly
    when a chain of close pairs connects them; pairs already joined through
    others are left out, so a dense group costs as many rows as it has members.

    A bucket with over ``bucket`` fingerprints is not compared at once: its
    members move on to smaller buckets, which also agree on a block of the bits
    not yet shared.  That ends, as few different fingerprints agree on most bits.
    """
    spark = points.sparkSession
    links, masks = None, [(0, _masks(list(range(64)), distance + 3, 3))]
    rows = points.select("fingerprint", "node", F.lit(0).cast("long").alias("mask"))
    while masks:
        finer = [F.when(F.col("mask") == _signed(old), F.array(*[F.lit(_signed(m)).cast("long") for m in new])) for old, new in masks]
        buckets = (
            rows.withColumn("mask", F.explode(F.coalesce(*finer)))
            .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
            .select("mask", "key", "fingerprint", "node")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
        )
        found = buckets.mapInArrow(_compare(distance, bucket), "a long, b long, mask long").checkpoint()
        done = found.where("mask = 0").select("a", "b")
        links = done if links is None else links.union(done)
        crowded = [r.mask & (2**64 - 1) for r in found.where("mask != 0").select("mask").distinct().collect()]  # a few masks, not rows
        masks = [(m, [m | part for part in _masks([i for i in range(64) if not m >> i & 1], distance + 1, 1)]) for m in crowded]
        rows = found.where("mask != 0").select(F.col("b").alias("fingerprint"), F.col("a").alias("node"), "mask")
    return links if links is not None else spark.createDataFrame([], "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by chains of close pairs.

    Returns a row per document: ``(<id_col>, fingerprint, component_id)``, where
    ``fingerprint`` is a long and ``component_id`` the smallest id in the group,
    the document itself included.  Ids are integers.  Equal fingerprints are
    merged before the search, so thousands of copies count as one.

    A null, empty or blank text has fingerprint 0 and is linked like any other;
    a repeated row comes out as often as it goes in; a null id is kept, and takes
    the group of its fingerprint; an empty table gives an empty result.  Other
    columns are ignored.
    """
    marked = docs.select(F.col(id_col).cast("long").alias("id"), simhash(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    points = marked.groupBy("fingerprint").agg(F.min("id").alias("node"))
    groups = connected_components(near_fingerprints(points.where("node is not null"), distance))
    named = points.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat the kept id are one document and become one row; a row
    without an id is kept, as nothing says which document it copies.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, distance)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col("component_id").alias("_kept")).distinct()
    named = docs.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    return named.join(kept, named[id_col] == kept["_kept"], "left_semi").unionByName(docs.where(F.col(id_col).isNull()))
