"""Document fingerprints by consistent weighted sampling.

The words of a text are weighted by how often they occur.  For each of many
samples, every weighted word gets a value from gamma- and uniform-distributed
numbers that depend only on the word and the sample; the smallest value is
kept.  Two texts keep the same value with a chance equal to their generalised
Jaccard similarity: shared word counts over joint word counts.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import mix, rows_of, slices, words

SAMPLES = 64
TERM_BITS = np.uint64(44)
# Terms whose random numbers are made at a time, so that the working arrays stay in the CPU's cache.
BLOCK = 1024


@cache
def _gamma_quantiles() -> np.ndarray:
    """2**16 quantiles of the gamma distribution with shape 2 and scale 1."""
    values = np.geomspace(1e-4, 40, 200_000)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), -np.expm1(-values) - values * np.exp(-values), values).astype(
        np.float32)


def _sample_values(terms: np.ndarray, samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term and sample: the step r, the log of the value that a weight of one gets, and the shift.

    A multiplication of the term's hash by an odd number per sample gives 48
    random bits: 16 each for the two gamma-distributed numbers and the shift.
    """
    seeds = mix(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    gamma = _gamma_quantiles()
    log_gamma, low = np.log(gamma), np.uint64(0xFFFF)
    step, value, shift = (np.empty((len(terms), samples), np.float32) for _ in range(3))
    for begin in range(0, len(terms), BLOCK):
        here = slice(begin, begin + BLOCK)
        bits = mix(terms[here])[:, None] * seeds
        step[here] = gamma.take((bits >> np.uint64(32) & low).view(np.int64))
        shift[here] = (bits >> np.uint64(16) & low) * np.float32(2.0**-16)
        value[here] = log_gamma.take((bits >> np.uint64(48)).view(np.int64)) + step[here] * (shift[here] - 1)
    return step, value, shift


def signatures(part: pa.Array, samples: int) -> np.ndarray:
    """One row of unsigned 32-bit samples per text; a text without words has zeros."""
    found = words(part)
    keys = rows_of(found.first).astype(np.uint64) << TERM_BITS | found.hashes >> np.uint64(20)
    keys.sort()
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    weights = np.diff(np.r_[new, len(keys)])
    keys = keys[new]
    text = (keys >> TERM_BITS).astype(np.int64)
    hashes = keys & np.uint64((1 << 44) - 1)
    terms = np.sort(hashes)
    terms = terms[np.r_[True, terms[1:] != terms[:-1]]] if len(terms) else terms
    at = np.searchsorted(terms, hashes)
    step, value, shift = _sample_values(terms, samples)
    logs = np.log(weights).astype(np.float32)
    out = np.zeros((len(part), samples), np.float32)
    edges = np.searchsorted(text, np.arange(len(part) + 1))
    for row in np.flatnonzero(np.diff(edges)):
        mine = slice(edges[row], edges[row + 1])
        rows = value[at[mine]]
        often = np.flatnonzero(weights[mine] > 1)
        if len(often):
            which = at[mine][often]
            steps = step[which]
            rows[often] -= steps * np.floor(logs[mine][often, None] / steps + shift[which])
        out[row] = rows.min(0)
    return out.view(np.uint32)


def fingerprint(text: str | Column, samples: int = SAMPLES) -> Column:
    """Fingerprint of a text as an array of ``samples`` ints; a null text counts as an empty one.

    Equal texts have equal fingerprints, and so have texts with the same words
    in another order.  Texts without words share a fingerprint of zeros.
    """
    @F.arrow_udf("array<int>")
    def sample(column: pa.Array) -> pa.Array:
        found = np.concatenate([signatures(part, samples) for part in slices(column)] or [np.zeros((0, samples), np.uint32)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * samples, pa.int32()),
                                        pa.array(found.ravel().view(np.int32)))

    return sample(F.col(text) if isinstance(text, str) else text)


def likeness(left: str, right: str) -> Column:
    """Share of equal samples of two fingerprints: an estimate of the texts' generalised Jaccard similarity."""
    same = F.zip_with(left, right, lambda a, b: (a == b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.size(left)


def hex_digits(fingerprint: str) -> Column:
    """A fingerprint as text, eight hexadecimal digits per sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))), "")
