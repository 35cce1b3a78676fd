"""Whole Arrow text columns as flat byte arrays, for vectorised text work.

A column of texts is one run of bytes with the offsets at which each text
begins, so words, lines and byte windows of thousands of documents can be
found by a few NumPy operations.  Words are maximal runs of characters other
than ASCII white space; these separators never occur inside a UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Arrays made for a slice take some forty times its bytes, in every Python worker.
SLICE_BYTES = 1 << 19

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Texts(NamedTuple):
    """Consecutive rows of a text column: text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Spans(NamedTuple):
    """Byte ranges of words or lines; those of text i are at bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Rows of a string column in slices of at most max_bytes, or of one longer
    text.  A null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def text_starts(texts: Texts) -> np.ndarray:
    """True at the first byte of every text that has one, with one more entry for the end."""
    marks = np.zeros(len(texts.data) + 1, bool)
    marks[texts.offsets] = True
    return marks


def words(texts: Texts) -> Spans:
    inside = ~IS_SPACE[texts.data]
    cut = text_starts(texts)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def lines(texts: Texts) -> Spans:
    """Byte ranges of the lines of every text, without their line feeds.  Empty lines
    count, and every text has a line at least."""
    feeds = np.flatnonzero(texts.data == 0x0A)
    owner = np.searchsorted(texts.offsets, feeds, "right") - 1
    bounds = np.arange(texts.rows + 1) + np.searchsorted(feeds, texts.offsets)
    starts, ends = np.empty(bounds[-1], np.int64), np.empty(bounds[-1], np.int64)
    starts[np.arange(len(feeds)) + owner + 1] = feeds + 1
    starts[bounds[:-1]] = texts.offsets[:-1]
    ends[np.arange(len(feeds)) + owner] = feeds
    ends[bounds[1:] - 1] = texts.offsets[1:]
    return Spans(starts, ends, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that any bits of the result serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < length:
        size = max(length, SLICE_BYTES)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, out=table))
        if size > SLICE_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every non-empty byte range, equal for equal bytes.

    Range sums of a polynomial in an odd base are shifted to the same origin
    by its inverse modulo 2**64.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_hashes(word_hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, with their bounds.
    A shorter text with words has one run: all of its words."""
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(bounds[:-1] - run_bounds[:-1], runs) + np.arange(run_bounds[-1])
    last = np.repeat(bounds[1:], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([word_hashes, np.zeros(1, np.uint64)])
    for k in range(size):
        at = first + k
        word = np.where(at < last, padded[np.minimum(at, len(word_hashes))], np.uint64(k + 1))
        total = mix(total + word)
    return total, run_bounds
