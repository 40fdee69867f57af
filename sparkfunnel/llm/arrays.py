"""Words and n-grams of many texts at once, as NumPy arrays over an Arrow string column.

A batch of texts is one flat array of UTF-8 bytes with row offsets, so splitting and hashing run
in a few array passes instead of a Python loop over words.  Batches are cut into blocks of whole
texts (``blocks``) to keep the arrays small; a single text longer than a block forms its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def frees_memory(run: Callable) -> Callable:
    """``run``, a function over the record batches of a task, that also gives freed memory back to the system
    at the end.  Spark keeps Python workers for later tasks, so what they hold would be missing in
    stages that run on the JVM only."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
            if trim is not None:
                trim(0)

    return task


def _byte_set(inside) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[b for b in range(256) if inside(b)]] = True
    return table


#: Bytes that belong to words separated by ASCII white space.
NOT_SPACE = _byte_set(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes that belong to words of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = _byte_set(lambda b: b >= 0x80 or chr(b).isalnum())

_codes = np.random.Generator(np.random.PCG64(20240101)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: A random odd number per byte; the second table gives A-Z the numbers of a-z.
CASED = _codes
UNCASED = _codes.copy()
UNCASED[ord("A"):ord("Z") + 1] = _codes[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole word (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, kind: str) -> np.ndarray:
    """The first ``n`` powers of the hash multiplier (``up``) or of its inverse (``down``)."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _MULTIPLIER if kind == "up" else _INVERSE)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run ``values[start:end]``, equal for equal runs wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values), "up"), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, "down")[starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0]:at[-1]], at - at[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, offsets)`` blocks of whole texts."""
    if not len(column):
        return
    data, at = utf8(column)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


class Words(NamedTuple):
    """Words of a block: byte ranges, hashes, and the number of the first word of every row
    (with one number more, the count of all words)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, at: np.ndarray, inside: np.ndarray = NOT_SPACE, codes: np.ndarray = CASED) -> Words:
    """Split a block's texts into the longest runs of ``inside`` bytes and hash them."""
    member = np.zeros(len(data) + 2, bool)
    member[1:-1] = inside[data]
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    starts = np.flatnonzero(member[1:-1] & (~member[:-2] | border[:-1]))
    ends = np.flatnonzero(member[1:-1] & (~member[2:] | border[1:])) + 1
    return Words(starts, ends, run_hashes(codes[data], starts, ends), np.searchsorted(starts, at))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words starting at each word, and which of them stay in one row."""
    count = len(found.hashes)
    inside = np.arange(count) + n <= np.repeat(found.first[1:], np.diff(found.first))
    grams = np.zeros(count, np.uint64)
    if count >= n:
        acc = found.hashes[:count - n + 1].copy()
        for k in range(1, n):
            acc *= _MULTIPLIER
            acc += found.hashes[k:count - n + 1 + k]
        grams[:count - n + 1] = mix(acc)
    return grams, inside
