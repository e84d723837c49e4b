"""Words of many texts at once, as flat NumPy arrays.

Tasks that look at every word of a corpus spend their time on per-word Python
objects. Here a column of texts stays one byte buffer: words are found by a
256-entry byte table and identified by a 64-bit hash of their bytes. Two
different words share a hash with a chance of about 1 in 2**64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20
_LONG_WORD = 256
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of words that end at white space: all but space and tab to carriage return.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words of lower-cased letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text (or one row)."""
    for batch in batches:
        offsets = text_bytes(batch.column(text))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts (one more
    entry than rows). Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words in text order; those of row r are ``rows[r]`` to ``rows[r + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def find_words(column: pa.Array, word_bytes: np.ndarray) -> Words:
    """The words of each row of ``column``, with A-Z lower-cased."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    inside = word_bytes[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][np.diff(offsets) > 0]  # a word never runs on into the next row
    last = offsets[1:][np.diff(offsets) > 0] - 1
    begins[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets), hash_words(data, starts, ends))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    out = lengths.astype(np.uint64) * _ODD
    todo, at = np.flatnonzero(lengths <= _LONG_WORD), 0
    while len(todo):
        mixed = (out[todo] ^ (eight[starts[todo] + at] & _MASK[np.minimum(lengths[todo] - at, 8)])) * _ODD
        out[todo] = mixed ^ (mixed >> _SHIFT)
        at += 8
        todo = todo[lengths[todo] > at]
    for k in np.flatnonzero(lengths > _LONG_WORD):
        out[k] = xxhash.xxh64_intdigest(data[starts[k]:ends[k]].tobytes())
    return out
