"""Words and hashes of whole texts, computed on Arrow buffers with numpy.

A batch of texts is one byte array and its offsets. Words are maximal runs of
word bytes inside one text; every word gets a 64-bit hash of its bytes. All
of it is array arithmetic over UTF-8, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
#: Short texts make many rows; what is computed per row stays small with so many.
BLOCK_ROWS = 1 << 10
HASH_BYTES = 15000
GOLDEN = 0x9E3779B97F4A7C15
BASE = 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finalizer of multiplications and shifts)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps all else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_class(ranges: list[tuple[int, int]], inside: bool = True) -> np.ndarray:
    """Boolean byte table: true inside (or outside) the inclusive ranges."""
    table = np.full(256, not inside)
    for low, high in ranges:
        table[low:high + 1] = inside
    return table


#: Digits, a-z and everything outside ASCII.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)])
#: Everything but space and the control characters from tab to carriage return.
NON_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)], inside=False)


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` (one to ``BLOCK_ROWS`` rows each).

    Yields (first row, end row, bytes, offsets into them); a null counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + BLOCK_ROWS, len(column))
        yield row, end, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Replace every byte by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table.astype(np.uint8).tobytes()), np.uint8)


def word_bounds(lowered: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of all words; a word never crosses two texts."""
    inside = translate(lowered, is_word).view(bool)
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_spans(lowered: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span (spans ascending and disjoint).

    Prefix sums of a polynomial modulo 2^64 give every span's hash by one
    subtraction; long inputs are taken in pieces so that memory stays small.
    """
    out = np.zeros(len(starts), np.uint64)
    if not len(starts):
        return out
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(GOLDEN))
    inverse = pow(BASE, -1, 1 << 64)
    size = min(len(lowered), HASH_BYTES + int((ends - starts).max())) + 1
    up, down = _powers(BASE, size), _powers(inverse, size)
    i = 0
    while i < len(starts):
        begin = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, begin + HASH_BYTES)))
        part = values[lowered[begin:int(ends[j - 1])]]
        if len(part) >= size:
            up, down = _powers(BASE, len(part) + 1), _powers(inverse, len(part) + 1)
            size = len(part) + 1
        part *= up[:len(part)]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=total[1:])
        a, b = starts[i:j] - begin, ends[i:j] - begin
        out[i:j] = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and per text the index of its first word
    (with the total at the end)."""
    lowered = translate(data, lower_table())
    starts, ends = word_bounds(lowered, offsets, is_word)
    return hash_spans(lowered, starts, ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size):
        out *= np.uint64(BASE)
        out += hashes[k:k + len(out)]
    return mix(out)
