"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are trained by k-means with balls.  The parts that an entry holds form
a ball around it, and only entries at most twice the ball's radius away can take a
part from it: these are its neighbours.  A part nearer to its entry than half the
way to the closest neighbour is in the stable core and stays without any further
distance.  The rest lie in rings between the half-ways to one neighbour and the
next, and a part is compared with just the neighbours inside its ring.

Everything is counted in integers, so results do not depend on how Spark divides
the rows.  Balls are those of the rows that a task looks at together, which makes
them smaller than the balls of the whole table and just as exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.session import materialize

#: Components are held as whole multiples of 1/SCALE, at most LARGEST of them, so that sums of squares stay exact.
SCALE, LARGEST = 256, 1 << 20

#: Vectors that are compared at once.
ROWS = 2048

_KEY = 1 << 54  # above four times any squared distance within a part of up to 1024 components


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance, of equal ones the first, from all distances."""
    found = np.empty(len(parts), np.int64)
    least = np.full(len(parts), np.iinfo(np.int64).max)
    for i, entry in enumerate(entries):
        distance = ((parts - entry) ** 2).sum(1)
        closer = distance < least
        found[closer], least[closer] = i, distance[closer]
    return found, least


def reassign(parts: np.ndarray, entries: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`nearest`, from the entry that held each part before."""
    own = ((parts - entries[held]) ** 2).sum(1)
    radius = np.full(len(entries), -1, np.int64)  # squared, like all distances here
    np.maximum.at(radius, held, own)
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    neighbour = apart <= 4 * radius[:, None]
    np.fill_diagonal(neighbour, False)

    # The neighbours of all balls in one list, ball by ball and nearest first.
    ball, other = np.nonzero(neighbour)
    keys = ball * _KEY + apart[ball, other]
    order = np.argsort(keys, kind="stable")
    keys, other = keys[order], other[order]
    first = np.searchsorted(keys, held * _KEY)
    ring = np.searchsorted(keys, held * _KEY + 4 * own, "right") - first  # neighbours that may be as near; 0 in the core

    outside = np.flatnonzero(ring)
    found, least = held.copy(), own.copy()
    if len(outside):
        ring, first = ring[outside], first[outside]
        starts = np.cumsum(ring) - ring
        part = np.repeat(outside, ring)
        candidate = other[np.arange(len(part)) + np.repeat(first - starts, ring)]
        ranked = ((parts[part] - entries[candidate]) ** 2).sum(1) * len(entries) + candidate
        best = np.minimum(np.minimum.reduceat(ranked, starts), own[outside] * len(entries) + held[outside])
        least[outside], found[outside] = np.divmod(best, len(entries))
    return found, least


def _assigned(rows: DataFrame, codebooks: np.ndarray, first: bool) -> DataFrame:
    """``rows`` (``id, label, vector``, and ``codes`` but for the first time) with the codes and errors by these codebooks."""
    n_parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                vectors = _vectors(batch["vector"], n_parts, width)
                codes = np.zeros((len(batch), n_parts), np.uint8)
                before = None if first else np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(codes.shape)
                error = np.zeros(len(batch), np.int64)
                for p, entries in enumerate(codebooks):
                    parts = np.ascontiguousarray(vectors[:, p])
                    found, distance = nearest(parts, entries) if first else reassign(parts, entries, before[:, p].astype(np.int64))
                    codes[:, p] = found
                    error += distance
                columns = [batch["id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "codes", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, vector array<int>, codes binary, error long")


def _vectors(column: pa.Array, n_parts: int, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), n_parts, width)


def _centres(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the parts that it holds, rounded down; unused ones stay."""
    n_parts, n_entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((n_parts, n_entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in filter(len, batches):
            vectors = _vectors(batch["vector"], n_parts, width)
            codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(len(batch), n_parts)
            for p in range(n_parts):
                counts[p] += np.bincount(codes[:, p], minlength=n_entries)
                np.add.at(sums[p], codes[:, p], vectors[:, p])
        part, entry = np.nonzero(counts)
        columns = [
            np.repeat(part * n_entries + entry, width),
            np.tile(np.arange(width), len(part)),
            np.repeat(counts[part, entry], width),
            sums[part, entry].ravel(),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entry", "at", "n", "total"])

    totals = rows.select("vector", "codes").mapInArrow(run, "entry long, at long, n long, total long")
    moved = codebooks.reshape(-1, width).copy()
    for row in totals.groupBy("entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():  # a row per component of the codebooks
        moved[row.entry, row.at] = row.total // row.n
    return moved.reshape(codebooks.shape)


def compress(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks for ``parts`` equal parts of all vectors, and replace each part by its entry's index.

    Returns the codes and the codebooks.  The codes have a row per kept vector:
    ``<id_col>, <label_col>, codes BINARY`` (a byte per part), ``error`` (squared
    distance of the vector, in 256ths, to its entries) and ``label_error`` (the error
    of all vectors with that label; null is a label).  The codebooks are an integer
    array by part, entry and component.

    They start as the parts of the kept vectors with the smallest ids and are moved
    ``rounds`` times.  Fewer vectors than ``entries`` (at most 256) give smaller
    codebooks, and none give no rows.  Of equally near entries the first is taken.

    Dropped are vectors that are null, hold a null or a component that is not finite,
    or differ in length from the kept vector with the smallest id.  Where the length
    is no multiple of ``parts``, zeros fill it up.  Components beyond 4096 count as
    4096.  Rows without an id sort last, repeated ids by vector, and repeated rows all
    count.  Other columns are left aside.

    Each round writes the codes to the shared scratch folder, so that a lost executor
    costs no earlier round, and brings one sum per codebook component to the driver.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte needs between 1 and 256 entries")
    spark, given = vectors.sparkSession, F.col(vector_col)
    sound = given.isNotNull() & F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(given, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))
    rows = vectors.where(sound).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled.alias("vector"))
    order = [F.col("id").asc_nulls_last(), "vector"]
    first = rows.orderBy(*order).first()
    length = len(first.vector) if first else parts
    width = max(1, -(-length // parts))
    rows = rows.where(F.size("vector") == length)
    if width * parts > length:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), width * parts - length)))
    start = [r.vector for r in rows.orderBy(*order).limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2).copy()
    if not start:
        empty = rows.select(F.col("id").alias(id_col), F.col("label").alias(label_col), F.lit(b"").alias("codes"))
        return empty.select("*", F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), codebooks

    for i in range(rounds):
        rows = materialize(_assigned(rows, codebooks, first=not i), f"vector-codes-{i}")
        codebooks = _centres(rows, codebooks)
    rows = materialize(_assigned(rows, codebooks, first=not rounds).drop("vector"), "vector-codes")
    labels = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    same = labels.select(F.col("label").alias("its_label"), "label_error")
    found = rows.join(same, F.col("label").eqNullSafe(F.col("its_label")))
    return found.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "codes", "error", "label_error"), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks, written as decimals with commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
