"""Vectorised word splitting and hashing for Arrow string columns.

A word is a maximal run of bytes other than space and 0x09-0x0D.  Its hash is
a 64-bit polynomial over the word's UTF-8 bytes, mixed at the end, so equal
words have equal hashes on every machine and different words collide with a
chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at a time inside one Arrow batch; a longer text is handled alone.
SLICE_BYTES = 4 << 20
# Bytes hashed at a time; small enough for the working arrays to stay in the CPU's cache.
HASH_BYTES = 1 << 16
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) \
        else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string column with at most ``limit`` bytes, or one text, each."""
    _, offsets = text_buffer(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield column.slice(row, stop - row)
        row = stop


@cache
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random 64-bit value for each byte, and the same with A-Z valued like a-z."""
    values = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    folded = values.copy()
    folded[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values, folded


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64 for i below ``size``."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def words(column: pa.Array, fold_case: bool = False) -> Words:
    """Split and hash the words of every text; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_buffer(column)
    plain, folded = _byte_values()
    values = folded if fold_case else plain
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data > 0x20) | (data < 0x09) | ((data > 0x0D) & (data < 0x20))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        origin = starts[word]
        stop = max(word + 1, int(np.searchsorted(ends, origin + HASH_BYTES, "right")))
        span = int(ends[stop - 1] - origin)
        power, inverse = _powers(1 << max(HASH_BYTES, span).bit_length())
        total = np.zeros(span + 1, np.uint64)
        np.cumsum(values[data[origin:origin + span]] * power[:span], out=total[1:])
        at = starts[word:stop] - origin
        hashes[word:stop] = (total[ends[word:stop] - origin] - total[at]) * inverse[at]
        word = stop
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def rows_of(first: np.ndarray) -> np.ndarray:
    """The text number of every word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
