"""Vectorised views of an Arrow text column: bytes, words and rolling fingerprints.

Everything works on the UTF-8 buffer of a whole batch at once, so a task spends
its time in NumPy and creates no Python string per word.  Fingerprints are
64-bit polynomial sums with odd random multipliers, finished by a mixing step;
they are the same in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BASE = np.uint64(0x9E3779B97F4A7C55)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)

# The separators of the "white space" words: space and the controls 0x09 to 0x0D.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# ASCII bytes that are neither letters nor digits separate "plain" words.
NOT_ALPHANUMERIC = np.array(
    [b < 0x80 and not chr(b).isalnum() for b in range(256)], dtype=bool)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that all their bits are usable."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


_WEIGHTS = {"up": np.zeros(0, np.uint64), "down": np.zeros(0, np.uint64)}


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the word base and of its inverse modulo 2**64, kept for the next batch."""
    if len(_WEIGHTS["up"]) < n:
        _WEIGHTS["up"] = powers(WORD_BASE, n)
        _WEIGHTS["down"] = powers(np.uint64(pow(int(WORD_BASE), -1, 2**64)), n)
    return _WEIGHTS["up"], _WEIGHTS["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row bounds (null rows are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(table: pa.RecordBatch | pa.Table, column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into pieces of about ``most_bytes`` of text; one longer text stays whole.

    A piece takes some forty times its size while its words are named.
    """
    _, bounds = text_buffer(table.column(column))
    start = 0
    while start < len(table):
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(table))
        yield table.slice(start, end - start)
        start = end


class Words:
    """The words of every row of a text column.

    ``start`` and ``end`` are byte positions in ``data``; ``rows`` holds each
    row's bounds within the word arrays; ``name`` is a 64-bit fingerprint.
    """

    def __init__(self, column: pa.Array, separator: np.ndarray, lower: bool = False):
        self.data, self.bounds = text_buffer(column)
        data = LOWER[self.data] if lower else self.data
        inside = np.zeros(len(data) + 2, dtype=bool)
        np.logical_not(separator[data], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        both = cuts[inside[cuts] & inside[cuts + 1]]  # a word may not run on into the next row
        begins[both] = True
        ends[both] = True
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends)
        self.rows = np.searchsorted(self.start, self.bounds)
        self.name = self._names(data)

    def _names(self, data: np.ndarray) -> np.ndarray:
        """Fingerprints of all words from one running sum of weighted bytes."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        up, down = _weights(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.multiply(BYTE_VALUES[data], up[:len(data)], out=total[1:])
        np.cumsum(total, out=total)
        return mix((total[self.end] - total[self.start]) * down[self.start])

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` names (runs across rows included)."""
    if len(names) < size:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(names) - size + 1, np.uint64)
    done, power = 0, 1  # binary powers of the window: log2(size) passes
    block, base = names, WORD_BASE
    while True:
        if size & power:
            out *= base
            out += block[done:done + len(out)]
            done += power
        power *= 2
        if power > size:
            return mix(out)
        half = power // 2
        block = block[:-half] * base + block[half:]
        base = np.uint64(pow(int(base), 2, 2**64))


def whole_in_row(rows: np.ndarray, size: int) -> np.ndarray:
    """Which of the windows of ``window_names`` lie within one row."""
    total = int(rows[-1])
    keep = np.ones(max(total - size + 1, 0), dtype=bool)
    for back in range(1, size):  # a window may not start in the last size - 1 places of a row
        ends = rows[1:] - back
        ends = ends[(ends >= rows[:-1]) & (ends < len(keep))]
        keep[ends] = False
    return keep


def cover(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie within any of the half-open intervals."""
    depth = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(depth)[:n] > 0


def pieces(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of all pieces, one after the other."""
    if not len(starts):
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def binary_column(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A binary (or string) Arrow column over rows of one byte buffer."""
    return pa.Array.from_buffers(
        kind or pa.binary(), len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
