"""Document fingerprints by winnowing.

Hash every stretch of ``k`` characters, and of every ``window`` consecutive
hashes keep the smallest, the rightmost one if several are equal.  Any two texts
that share ``window + k - 1`` characters then share a kept hash, and the kept
positions say where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm import arrays

#: Small, so that also half of a short text is sure to share a hash: 11 characters are enough.
K, WINDOW = 6, 6

#: Rows of fingerprints that a task hands on at once, so that it holds few texts and results.
ROWS = 128

_DIGITS = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_", np.uint8)
_VALUES = np.zeros(128, np.int64)
_VALUES[_DIGITS] = np.arange(64)


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept 30-bit hashes of a text and their positions in characters.

    A text shorter than ``k`` is hashed as a whole, one with fewer than
    ``window`` hashes keeps its smallest, and an empty one has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    hashes = arrays.RollingHash(points).every(min(k, len(points)))
    last = np.uint64(0xFFFFFFFF)
    ranked = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))  # of equal hashes the rightmost is least
    least = arrays.window_minima(ranked, min(window, len(ranked)))
    least = least[np.r_[True, least[1:] != least[:-1]]]
    return (least >> np.uint64(34)).astype(np.uint32), (last - (least & last)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of distinct hashes that two fingerprints have in common; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def _gap_digits(window: int) -> int:
    return -(-int(window).bit_length() // 6)


def encode(hashes: np.ndarray, positions: np.ndarray, window: int = WINDOW) -> str:
    """A fingerprint as text: for each kept hash five digits of base 64, and its distance from the one before.

    Two kept hashes are never further apart than ``window``, so one digit is
    enough for the distance up to a window of 63.
    """
    n = _gap_digits(window)
    gaps = np.diff(positions, prepend=0)
    digits = np.column_stack([hashes[:, None] >> np.arange(24, -1, -6), gaps[:, None] >> np.arange(6 * n - 6, -1, -6)])
    return _DIGITS[digits & 63].tobytes().decode()


def decode(fingerprint: str, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and positions that :func:`encode` was given."""
    n = _gap_digits(window)
    digits = _VALUES[np.frombuffer(fingerprint.encode(), np.uint8)].reshape(-1, 5 + n)
    value = lambda part: (part << np.arange(6 * part.shape[1] - 6, -1, -6)).sum(1)
    return value(digits[:, :5]).astype(np.uint32), np.cumsum(value(digits[:, 5:]))


def fingerprint(text, k: int = K, window: int = WINDOW):
    """Column: the winnowing fingerprint of a text, as :func:`encode` writes it; empty for a null or empty text.

    Any shared passage of ``window + k - 1`` characters gives a shared hash.
    """

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([encode(*winnow(x.as_py() or "", k, window), window) for x in column], pa.string())

    return run(text)


def compare(rows: DataFrame, text: str, other: str, *more: str, k: int = K, window: int = WINDOW) -> DataFrame:
    """Fingerprint two text columns, and say how alike the first is to the second and to any further ones.

    The text columns give way to ``fingerprint`` and ``other_fingerprint``, as
    :func:`fingerprint` gives them, and ``likeness``, the shares of common hashes,
    from 0 to 1.  Nulls count as empty texts; two empty texts are alike.  All other
    columns and all rows stay.
    """
    texts = [text, other, *more]
    kept = [c for c in rows.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                prints, others, shares = [], [], []
                for said in zip(*batch.columns[len(kept) :], strict=True):
                    found = [winnow(x.as_py() or "", k, window) for x in said]
                    prints.append(encode(*found[0], window))
                    others.append(encode(*found[1], window))
                    shares.append([likeness(found[0][0], x[0]) for x in found[1:]])
                results = [pa.array(prints, pa.string()), pa.array(others, pa.string()), pa.array(shares, pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *results], names=[*kept, *names])

    names = ["fingerprint", "other_fingerprint", "likeness"]
    given = rows.select(*kept, *texts)
    schema = ", ".join(f"`{c}` {given.schema[c].dataType.simpleString()}" for c in kept)
    return given.mapInArrow(run, f"{schema}, fingerprint string, other_fingerprint string, likeness array<double>")
