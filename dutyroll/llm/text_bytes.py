"""Whole columns of text as NumPy arrays: slices, words and word hashes.

Python tasks get texts as Arrow batches, whose bytes lie in one buffer.  The
functions here find and hash the words of thousands of texts with a few array
operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


class Texts(NamedTuple):
    """Consecutive rows ``first .. last`` of a batch: their UTF-8 bytes and row offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte range of each, and where each row's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    row_offsets: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole rows of about ``max_bytes``; null is empty.

    A longer text gets a slice of its own, so no text is ever cut.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        low = offsets[first]
        yield Texts(first, last, data[low:offsets[last]], offsets[first:last + 1] - low)
        first = last


def byte_set(characters: bytes) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: Space and the control characters from tab to carriage return.
WHITE_SPACE = byte_set(b" \t\n\v\f\r")
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
#: First bytes of characters from U+3000 on, most of which are words of their own.
IDEOGRAPH_LEADS = byte_set(bytes(range(0xE3, 0xF8)))


def find_words(texts: Texts, separators: np.ndarray = WHITE_SPACE, alone: np.ndarray | None = None) -> Words:
    """Maximal runs without separators; a byte in ``alone`` also begins a new word."""
    data, offsets = texts.data, texts.offsets
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if alone is not None:
        edge[:-1] |= alone[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def row(factor: int) -> np.ndarray:
        factors = np.full(length, factor, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def hash_words(texts: Texts, words: Words, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    length = len(texts.data)
    powers, inverses = _powers((length >> 20) + 1 << 20)
    sums = np.zeros(length + 1, np.uint64)
    np.cumsum(_byte_codes(fold_case)[texts.data] * powers[:length], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverses[words.starts])


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of each item, from the rows' offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges ``start .. start + length``, one range after another."""
    total = int(lengths.sum())
    first = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return first + np.arange(total)
