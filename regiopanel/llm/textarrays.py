"""Words and shingles of many texts at once, as numpy arrays over their UTF-8 bytes.

The word classes used here are defined by ASCII separators alone, so a text never has to
be decoded: a 256-entry table says which bytes belong to words, and every word gets a
64-bit polynomial hash from running sums over the bytes. Two different words share a hash
with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: For steps that hold several arrays as long as the text for each of many hash functions.
SMALL_SLICE_BYTES = 1 << 19
_BLOCK = 1 << 16


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes inside words: all but white space, or letters, digits and non-ASCII characters.
NON_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LETTERS = _byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHINGLE = np.random.default_rng(20240102).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POW, _INV = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    hashes: np.ndarray  #: uint64 of each word
    begins: np.ndarray  #: byte where it begins
    ends: np.ndarray  #: byte after its last
    first: np.ndarray  #: of each text, the index of its first word; one more entry at the end

    def rows(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line feed, and where each begins
    (with the total at the end). A null text is an empty one."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = joined.buffers()
    at = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]] if len(joined) else np.zeros(0, np.uint8), at - at[0]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold_case: bool = True) -> Words:
    """The words of `text_bytes` output: maximal runs of bytes of the table `inside`."""
    within = np.zeros(len(data) + 2, bool)
    within[1:-1] = inside[data]
    edges = np.flatnonzero(within[1:] != within[:-1])
    begins, ends = edges[::2], edges[1::2]
    values = _VALUES[LOWER] if fold_case else _VALUES
    hashes = np.empty(len(begins), np.uint64)
    k = 0
    while k < len(begins):  # in blocks that stay in the processor's cache
        start = begins[k]
        stop = max(k + 1, int(np.searchsorted(ends, start + _BLOCK, "right")))
        size = int(ends[stop - 1] - start)
        power, inverse = (_POW, _INV) if size <= _BLOCK else (_powers(_BASE, size), _powers(_INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[start : start + size]] * power[:size], out=sums[1:])
        b = begins[k:stop] - start
        hashes[k:stop] = (sums[ends[k:stop] - start] - sums[b]) * inverse[b]
        k = stop
    return Words(mixed(hashes), begins, ends, np.searchsorted(begins, offsets))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and for each the index of its first word. A text
    with fewer words, but not none, has its whole sequence as its only shingle."""
    n = len(w.hashes)
    counts = np.diff(w.first)
    last = np.repeat(w.first[1:], counts)  # for each word, the end of its text
    index = np.arange(n)
    starts = np.flatnonzero((index + size <= last) | (index == np.repeat(w.first[:-1], counts)))
    total = np.zeros(len(starts), np.uint64)
    short = bool((counts < size).any())
    for j in range(size):
        at = starts + j
        if short:
            there = at < last[starts]
            total += np.where(there, w.hashes[np.minimum(at, n - 1)] * _SHINGLE[j], np.uint64(0)) if n else 0
        else:
            total += w.hashes[at] * _SHINGLE[j]
    return mixed(total), starts


def ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes begins[0] .. begins[0] + sizes[0] - 1, begins[1] .., and so on."""
    return np.arange(int(sizes.sum())) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values`, of the given sizes, as lists."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about `limit` bytes of text, or one longer text."""
    for batch in batches:
        size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
        at = 0
        while at < len(size):
            before = size[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop
