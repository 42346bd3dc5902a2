"""Finding periodic runs: stretches of a text that repeat the same words over and over.

A run of period q holds a block of about q words twice, q words apart.  So the
text is cut into blocks of 8, 16, 32, ... words, and each block asks for its
next occurrences in the window beside it.  In a suffix array all occurrences
of a block lie side by side, and a wavelet tree over it finds those in a
window.  They form an arithmetic progression, whose members are the candidate
periods; extending both ways shows which of them are runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import mix, rows_of, slices, words

SHORTEST_BLOCK = 8
LEAST_WORDS = 24
LEAST_PERIODS = 3
RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def _groups(*keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the place where the group of equal keys around each place begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


class SuffixArray:
    """Places whose next 8 words come more than once in their text, sorted by all that follows.

    ``names[k]`` gives every place the number of its block of 8 * 2**k words:
    where its occurrences begin in the array.  A block that comes once has a
    number of its own.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        gram = symbols.copy()
        for width in (1, 2, 4):
            gram[:-width] = mix(gram[:-width] * np.uint64(3) + gram[width:]) if size > width else gram[:-width]
        gram = gram[:max(0, size - SHORTEST_BLOCK + 1)]
        order = np.argsort(gram, kind="stable")
        start = _groups(gram[order]) if len(order) else order
        repeated = np.bincount(start, minlength=len(order))[start] > 1
        self.order = order[repeated]
        self.names = [np.arange(size, 2 * size, dtype=np.int64)]
        if not len(self.order):
            return
        self.names[0][self.order] = _groups(start[repeated])
        length = SHORTEST_BLOCK
        while True:
            name = self.names[-1]
            here = name[self.order]
            slots = np.flatnonzero(np.bincount(here, minlength=len(here))[here] > 1)
            if not len(slots):
                break
            active = self.order[slots]
            following = np.where(active + length < size, name[np.minimum(active + length, size - 1)], 2 * size + active)
            turn = np.lexsort((following, here[slots]))
            self.order[slots] = active[turn]
            longer = name.copy()
            longer[active[turn]] = slots[_groups(here[slots][turn], following[turn])]
            self.names.append(longer)
            length *= 2


class WaveletTree:
    """Counts and selects numbers by size within ranges of an array, many ranges at a time."""

    def __init__(self, values: np.ndarray):
        self.bits = range(int(values.max(initial=0)).bit_length() - 1, -1, -1)
        self.zeros = []  # for every bit, how many numbers before each place have it unset
        for bit in self.bits:
            unset = (values >> bit & 1) == 0
            self.zeros.append(np.r_[0, np.cumsum(unset)])
            values = np.r_[values[unset], values[~unset]]

    def smaller(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each range are below its limit."""
        count = np.where(limit >> len(self.bits) > 0, high - low, 0)
        for bit, zeros in zip(self.bits, self.zeros):
            left, right, one = zeros[low], zeros[high], limit >> bit & 1 == 1
            count += np.where(one & (limit >> len(self.bits) == 0), right - left, 0)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return count

    def select(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with each rank, from 0, among those of its range."""
        found = np.zeros_like(low)
        for bit, zeros in zip(self.bits, self.zeros):
            left, right = zeros[low], zeros[high]
            one = rank >= right - left
            found |= one.astype(np.int64) << bit
            rank = np.where(one, rank - (right - left), rank)
            low, high = np.where(one, zeros[-1] + low - left, left), np.where(one, zeros[-1] + high - right, right)
        return found


def _common(array: SuffixArray, symbols: np.ndarray, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from two places on, or before them."""
    total, size = np.zeros(len(left), np.int64), len(symbols)
    sign, levels = (1 if forward else -1), [(SHORTEST_BLOCK << k, n) for k, n in enumerate(array.names)]
    # No block of the longest size comes twice, so each size fits in once; seven single words fill up the rest.
    for length, names in levels[::-1] + [(1, symbols)] * (SHORTEST_BLOCK - 1):
        a, b = (x + sign * total - (0 if forward else length) for x in (left, right))
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + length <= size)
        total += length * (inside & (names[np.clip(a, 0, size - 1)] == names[np.clip(b, 0, size - 1)]))
    return total


def _runs(symbols: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs, as rows in the order of start and end."""
    array = SuffixArray(symbols)
    runs = np.zeros((0, 3), np.int64)
    if not len(array.order):
        return runs
    tree = WaveletTree(array.order)
    windows = [(0, 1, SHORTEST_BLOCK)] + [(k, SHORTEST_BLOCK << k, SHORTEST_BLOCK << k + 1) for k in range(len(array.names))]
    for level, nearest, farthest in windows:
        length, name = SHORTEST_BLOCK << level, array.names[level]
        block = np.arange(0, len(symbols), length)
        block = block[name[block] < len(symbols)]
        low = name[block]
        sizes = np.bincount(name[array.order], minlength=len(array.order) + 1)
        high = low + sizes[low]
        # Inside a run with a shorter period, longer periods only repeat it.
        ends = np.r_[0, np.maximum.accumulate(runs[:, 1])] if len(runs) else np.zeros(1, np.int64)
        known = ends[np.searchsorted(runs[:, 0], block, "right")]
        begin, stop = np.maximum(block + nearest, known - length + 1), block + farthest
        first = tree.smaller(low, high, begin)
        count = tree.smaller(low, high, np.maximum(stop, begin)) - first
        found = count > 0
        block, low, high, first, count = (x[found] for x in (block, low, high, first, count))
        if not len(block):
            continue
        start = tree.select(low, high, first)
        step = tree.select(low, high, first + np.minimum(count - 1, 1)) - start
        member = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        block, other = np.repeat(block, count), np.repeat(start, count) + member * np.repeat(step, count)
        period = other - block
        run = np.c_[block - _common(array, symbols, block, other, False), other + _common(array, symbols, block, other, True), period]
        run = run[run[:, 1] - run[:, 0] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
        runs = np.r_[runs, run]
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
        runs = runs[new]  # of several periods of one stretch, the shortest counts
    return runs


def periodic_runs(text: str | Column) -> Column:
    """All runs of a text: at least 24 words and three periods long, and not part of a longer run of that period.

    An array of structs of start (a word's number, from 0), length and period
    (the shortest), in words, ordered by start and length.  Words are compared
    unchanged.  A text without runs, an empty or a null one gives an empty
    array.
    """
    @F.arrow_udf(RUN_TYPE)
    def find(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices(column):
            split = words(part)
            # A word counts as different in every text, so nothing is matched across texts.
            text_of = rows_of(split.first)
            runs = _runs(mix(split.hashes + mix(text_of.astype(np.uint64) + np.uint64(1))))
            offsets = np.searchsorted(text_of[runs[:, 0]], np.arange(len(part) + 1))
            start = runs[:, 0] - split.first[text_of[runs[:, 0]]]
            fields = [pa.array(x) for x in (start, runs[:, 1] - runs[:, 0], runs[:, 2])]
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                  pa.StructArray.from_arrays(fields, ["start", "length", "period"])))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])))

    return find(F.col(text) if isinstance(text, str) else text)


def repeated_spans(runs: str | Column) -> Column:
    """What follows the first period of every run, as spans of start and end in words, end excluded."""
    return F.transform(runs, lambda r: F.struct((r["start"] + r["period"]).alias("start"), (r["start"] + r["length"]).alias("end")))
