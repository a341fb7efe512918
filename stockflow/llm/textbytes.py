"""Whole texts as byte arrays.

Texts reach Python in Arrow batches. The functions here treat a block of rows
as one array of UTF-8 bytes with row bounds, so words, lines and their hashes
are found for many documents in a few array operations. Blocks hold about
`BLOCK_BYTES` of text, which bounds a task's memory whatever the batch size;
a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

#: Bytes of words separated by space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BYTES = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A random value for each byte, so that hashes do not depend on how close two bytes are.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(factor: int, length: int) -> np.ndarray:
    """factor ** i modulo 2 ** 64 for i up to length."""
    table = _powers.get(factor)
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK_BYTES * 2), factor, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= BLOCK_BYTES * 2:
            _powers[factor] = table
    return table


@dataclass
class Block:
    """Rows of a batch with one text column laid out as bytes; row i covers data[bounds[i]:bounds[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """Number of marked bytes of each row."""
        return np.diff(prefix_counts(marks)[self.bounds]).astype(np.int64)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[Block]:
    """Cut batches into blocks of about BLOCK_BYTES; null texts count as empty."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        if not len(texts):
            continue
        wide = pa.types.is_large_string(texts.type)
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, "right")) - 1)
            yield Block(batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
            first = last


def prefix_counts(marks: np.ndarray) -> np.ndarray:
    """counts[i]: marks before position i; a span's count is the difference at its two ends."""
    counts = np.zeros(len(marks) + 1, np.int64 if len(marks) > 1 << 30 else np.int32)
    np.cumsum(marks, out=counts[1:])
    return counts


@dataclass
class Spans:
    """Spans of bytes in order, each with the index of its row, and how many each row has."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    per_row: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def words(block: Block, table: np.ndarray = WORD_BYTES) -> Spans:
    """Maximal runs of bytes that the table marks, never across rows."""
    inside = table[block.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    inner = block.bounds[(block.bounds > 0) & (block.bounds < len(inside))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    start = np.flatnonzero(first)
    per_row = np.diff(np.searchsorted(start, block.bounds))
    return Spans(start, np.flatnonzero(last) + 1, np.repeat(np.arange(len(block)), per_row), per_row)


def lines(block: Block) -> Spans:
    """The parts of each row between line feeds; an empty row has one empty line."""
    feeds = np.flatnonzero(block.data == 10)
    start = np.sort(np.concatenate([block.bounds[:-1], feeds + 1]), kind="stable")
    end = np.sort(np.concatenate([feeds, block.bounds[1:]]), kind="stable")
    per_row = np.diff(np.searchsorted(feeds, block.bounds)) + 1
    return Spans(start, end, np.repeat(np.arange(len(block)), per_row), per_row)


class SpanHashes:
    """64-bit hashes of any spans of an array of bytes, each found in constant time."""

    def __init__(self, data: np.ndarray):
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        terms = _BYTE_VALUES[data]
        terms *= _power_table(_BASE, len(data))[: len(data)]
        np.cumsum(terms, out=self.prefix[1:])
        self.shift = _power_table(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = self.prefix[end] - self.prefix[start]
        found *= self.shift[start]
        return mix(found)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` neighbouring values, in order; shorter than values by size - 1."""
    count = max(0, len(values) - size + 1)
    found = np.zeros(count, np.uint64)
    for i in range(size):
        found *= np.uint64(_BASE)
        found += values[i : i + count]
    return mix(found)


def kept_texts(block: Block, kept: np.ndarray) -> pa.Array:
    """The rows' texts with only the bytes that are kept; these must form valid UTF-8."""
    bounds = prefix_counts(kept)[block.bounds]
    return string_array(block.data[kept], bounds)


def string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes()))


def marked_bytes(length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Mark the bytes that any of the spans covers."""
    depth = np.zeros(length + 1, np.int32)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0
