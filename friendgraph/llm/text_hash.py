"""Words of whole text columns as numpy arrays, without a Python loop per word.

Arrow hands a text column over as one byte buffer with row offsets. Words,
the runs between the blanks 0x20 and 0x09-0x0D, are found and hashed on that
buffer. Rows are taken in blocks of bounded size, so memory does not depend
on how many rows a batch holds; a single text is never cut.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
HASH_BYTES = 1 << 20
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
MARK = np.zeros(256, bool)
MARK[[ord(c) for c in string.punctuation]] = True
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = []


@dataclass
class Block:
    """Consecutive rows of a text column: row i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole rows; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, from 0 to length."""
    if not _powers or len(_powers[0]) <= length:
        size = max(length, HASH_BYTES) + 1
        tables = []
        for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans data[start:end]; starts ascend.

    A span's hash is a polynomial in its bytes, read off running sums, so the
    cost is per byte of data and not per span.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(int(np.searchsorted(ends, low + HASH_BYTES, "right")), i + 1)
        piece = data[low:int(ends[j - 1])]
        power, inverse = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * power[:len(piece)], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def word_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words of each row."""
    filled = ~BLANK[block.data]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.offsets] = True
    first, last = filled.copy(), filled.copy()
    first[1:] &= ~filled[:-1] | cut[1:-1]
    last[:-1] &= ~filled[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.diff(np.searchsorted(starts, block.offsets))


def _without_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans without the punctuation at their edges. Only the borders of punctuation are held, not a position for every byte."""
    inner = ~MARK[data]
    begins = np.append(np.flatnonzero(inner[1:] & ~inner[:-1]) + 1, len(data))
    stops = np.append(0, np.flatnonzero(inner[:-1] & ~inner[1:]) + 1)
    first = np.where(inner[starts], starts, begins[np.searchsorted(begins, starts)])
    last = np.where(inner[ends - 1], ends, stops[np.searchsorted(stops, ends, "right") - 1])
    first = np.minimum(first, ends)
    return first, np.maximum(last, first)


def hashed_words(block: Block, lower: bool = True, trim: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the number of words of each row.

    `trim` leaves ASCII punctuation at the edges of words aside; a word of nothing else becomes empty.
    """
    starts, ends, per_row = word_spans(block)
    if trim:
        starts, ends = _without_marks(block.data, starts, ends)
    return span_hashes(LOWER[block.data] if lower else block.data, starts, ends), per_row


def distinct_counts(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts (1 each when not given)."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts.astype(np.int64), first)
