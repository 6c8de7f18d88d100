"""Text columns as flat byte arrays: rows, words and word hashes without a loop per row.

Functions that work inside Spark tasks share these views. A task's Arrow batch is
taken in pieces of about a megabyte, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes outside words of letters and digits; bytes of non-ASCII characters count as letters.
NOT_LETTER = np.array([not (b >= 128 or chr(b).isalnum()) for b in range(256)])
#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 20


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 bounds of its rows; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)), bounds


def by_slices(function: Callable[..., pa.Array], *columns: pa.Array, rows: int = 500) -> pa.Array:
    """Apply ``function`` to some rows at a time, so that few texts are Python strings at once."""
    return pa.concat_arrays([function(*[c.slice(at, rows) for c in columns])
                             for at in range(0, max(len(columns[0]), 1), rows)])


def pieces(values: np.ndarray, bounds: np.ndarray,
           size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut a column into ``(bytes, starts, rows)`` of about ``size`` bytes each.

    ``starts`` are the offsets at which a row begins within the bytes and ``rows``
    the numbers of those rows. A row longer than ``size`` is continued in the next
    pieces; it is cut only before a blank, so no word is divided. Empty rows are left out.
    """
    at, end = int(bounds[0]), int(bounds[-1])
    while at < end:
        stop = min(at + size, end)
        if stop < end:
            row = np.searchsorted(bounds, stop, side="right") - 1
            if bounds[row] > at:
                stop = int(bounds[row])
            else:
                limit = int(bounds[row + 1])
                while stop < limit and not SPACE[values[stop]]:
                    stop += 1
        first = np.searchsorted(bounds, at, side="right") - 1
        last = np.searchsorted(bounds, stop, side="left")
        rows = np.arange(first, last)
        rows = rows[bounds[rows + 1] > np.maximum(bounds[rows], at)]
        yield values[at:stop], np.maximum(bounds[rows], at) - at, rows
        at = stop


def word_bounds(text: np.ndarray, starts: np.ndarray,
                blank: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of bytes not in ``blank``; a run also ends with its row."""
    inside = np.empty(len(text) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(blank[text], out=inside[1:-1])
    new_row = np.zeros(len(text) + 1, dtype=bool)
    new_row[starts] = True
    begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_row[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_row[1:])) + 1
    return begin, end


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.r_[np.uint64(1), np.full(length, base, dtype=np.uint64)])
                     for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(text: np.ndarray):
    """A function that hashes any spans ``text[begin:end]`` at once; equal spans, equal hashes."""
    forward, inverse = _powers(1 << max(len(text), PIECE).bit_length())
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * forward[:len(text)], out=sums[1:])
    return lambda begin, end: mix((sums[end] - sums[begin]) * inverse[begin])


def row_of(begin: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The row number that each position belongs to."""
    return rows[np.searchsorted(starts, begin, side="right") - 1]
