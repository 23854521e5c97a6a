"""Vectorised helpers for text inside a task: rows, words, rolling hashes, window minima.

Texts stay in Arrow's own layout, one byte array with row offsets, so that no
Python object is made for a word or a line.  Blocks keep the temporary arrays
small whatever the size of an Arrow batch; a single longer text is a block of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: The white space that separates words: space and the five controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = _U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"base": np.ones(1, _U64), "inverse": np.ones(1, _U64)}


def text_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null is an empty row."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column, about ``limit`` bytes at a time: rows, bytes, offsets."""
    data, at = text_rows(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield slice(row, end), data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every maximal run of true flags; no run crosses from row to row."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = offsets[offsets < len(inside)], offsets[offsets > 0] - 1
    first[begins] = inside[begins]
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return starts, np.flatnonzero(last) + 1, rows


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word."""
    return runs(~SPACE[data], offsets)


def power(name: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base or of its inverse, modulo 2**64."""
    if len(_powers[name]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if name == "base" else _INVERSE, _U64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over the whole number."""
    x = (x ^ (x >> _U64(33))) * _U64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U64(33))) * _U64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U64(33))


class RollingHash:
    """64-bit hashes of any stretches of one array of symbols, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        codes = _BYTE_CODES[symbols] if symbols.dtype == np.uint8 else mix(symbols.astype(_U64) + _U64(1))
        self.sums = np.zeros(len(symbols) + 1, _U64)
        np.cumsum(codes * power("base", len(symbols)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of every stretch from ``starts`` to ``ends``."""
        shift = power("inverse", len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * shift[starts] + (ends - starts).astype(_U64))

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` symbols at every position where so many are left."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * power("inverse", n) + _U64(length)) if n > 0 else np.zeros(0, _U64)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, in linear time."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def per_row(rows: np.ndarray, n_rows: int, weights: np.ndarray | None = None) -> np.ndarray:
    """How many items, or how much weight, each row has."""
    return np.bincount(rows, weights, minlength=n_rows).astype(np.int64)
