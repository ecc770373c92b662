"""Numpy views of Arrow text columns, and exact hashes of words and byte
ranges, for the operators that work on whole texts in batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The white space that separates words: tab to carriage return, and space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: One odd-looking 64-bit number per byte value, so that sums of neighbouring bytes do not cancel.
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows.  Null rows are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges that cover every row, each of at most ``most`` bytes unless one row is longer."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = last


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word number of each row (n + 1 numbers)."""
    word = np.zeros(len(data) + 2, np.int8)
    word[1:-1] = ~separators[data]
    step = np.diff(word)
    starts, ends = step[:-1] == 1, step[1:] == -1
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    touching = cuts[(word[cuts] == 1) & (word[cuts + 1] == 1)]  # two rows' words meet without a space
    starts[touching], ends[touching - 1] = True, True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        _powers, _inverse_powers = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        _powers[0] = _inverse_powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverse_powers, out=_inverse_powers)
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class RangeHash:
    """Hashes of any range of a sequence in constant time, equal for equal content.

    A polynomial in an odd base modulo 2^64; a range's prefix difference is
    divided by the power at its start."""

    def __init__(self, values: np.ndarray):
        self.powers, self.inverse = _power_tables(len(values) + 1)
        terms = _BYTES[values] if values.dtype == np.uint8 else values
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms * self.powers[: len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * _MIX)

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` values, by start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.inverse[:n] + np.uint64(size * int(_MIX) % (1 << 64)))
