"""SimHash near-duplicate groups, found with Golay-code keys.

A fingerprint has 64 bits, cut into segments of 22, 21 and 21.  If two
fingerprints differ in at most three bits, at least two of their segments
differ in at most one bit each.  Every 23-bit word is within three bits of
exactly one codeword of the binary Golay code; listing also the five
codewords at distance four of a word that is three bits away from its own
makes words that differ in one bit share a codeword.  So one side is keyed by
the nearby codewords of two segments, the other by its own codewords alone,
and an equi-join with a check of the true distance finds every link.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import connected_components

MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """64-bit fingerprint of a text as a signed long.

    A-Z are lower-cased and the text is split at space and 0x09-0x0D.  Every
    run of ``shingle_words`` words, joined by spaces, is hashed with XXH64
    (seed 42); a bit is set if it is set in over half of the hashes.  A text
    with fewer words is one shingle; a null text or one without words has 0.
    """
    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column), np.uint64)
        for row, data in enumerate(column.cast(pa.large_binary())):
            words = (data.as_py() or b"").lower().split()
            if not words:
                continue
            count = max(1, len(words) - shingle_words + 1)
            shingles = map(b" ".join, zip(*(words[i:i + count] for i in range(min(shingle_words, len(words))))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
            ones = np.unpackbits(hashes.view(np.uint8)).reshape(count, 64).sum(0, dtype=np.uint32)
            out[row] = np.packbits(ones * 2 > count).view(np.uint64)[0]
        return pa.array(out.view(np.int64))

    return fingerprint(F.col(text) if isinstance(text, str) else text)


def hex_digits(fingerprint: str) -> Column:
    """A signed long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of single bits, and for each remainder the error patterns that lead to nearby codewords.

    The first pattern has at most three bits.  Where it has three, five
    patterns of four bits follow; elsewhere the first is repeated.
    """
    remainder = [1]
    for _ in range(22):
        shifted = remainder[-1] << 1
        remainder.append(shifted ^ GENERATOR if shifted >> 11 else shifted)
    found: list[list[int]] = [[] for _ in range(2048)]
    for size in range(5):
        for bits in combinations(range(23), size):
            at = 0
            for bit in bits:
                at ^= remainder[bit]
            if size < 4 or found[at][0].bit_count() == 3:
                found[at].append(sum(1 << bit for bit in bits))
    return np.array(remainder), np.array([x if len(x) == 6 else x * 6 for x in found])


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """Six codeword numbers (12 bits) for each 23-bit word: its own first, then nearby ones or repeats."""
    remainder, patterns = _golay()
    at = np.zeros(len(words), np.int64)
    for bit in range(23):
        at ^= np.where(words >> bit & 1, remainder[bit], 0)
    return (words[:, None] ^ patterns[at]) >> 11


def segment_keys(column: pa.Array) -> pa.Array:
    """Join keys of fingerprints: for each pair of segments the own codewords, and all nearby combinations."""
    prints = column.to_numpy(zero_copy_only=False).view(np.uint64)
    codes = [codeword_numbers((prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64))
             for at, size in SEGMENTS]
    near = np.stack([(pair << 24) + (codes[i][:, :, None] << 12) + codes[j][:, None, :]
                     for pair, (i, j) in enumerate(combinations(range(3), 2))], 1).reshape(len(prints), 3, 36)
    own = near[:, :, 0]
    near = np.sort(near.reshape(len(prints), 108), 1)
    fresh = np.ones(near.shape, bool)
    fresh[:, 1:] = near[:, 1:] != near[:, :-1]
    ends = np.r_[0, np.cumsum(fresh.sum(1))]
    return pa.StructArray.from_arrays([
        pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * len(prints) + 1, 3), pa.int32()), pa.array(own.ravel())),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near[fresh]))], ["own", "near"])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``max_bits`` (up to 3) bits.

    ``prints`` has one row per fingerprint, as the long column fingerprint.  A
    pair that shares several keys comes back more than once.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    # Spark would run a deterministic function again for the filter that goes with each explode.
    keys = F.arrow_udf(segment_keys, "struct<own: array<long>, near: array<long>>").asNondeterministic()
    keyed = prints.select("fingerprint", keys("fingerprint").alias("keys"))
    left = keyed.select(F.col("fingerprint").alias("a"), F.explode("keys.near").alias("key"))
    right = keyed.select(F.col("fingerprint").alias("b"), F.explode("keys.own").alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return left.join(right, (left["key"] == right["key"]) & close).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group the documents (columns doc_id and text) whose fingerprints link, directly or over others.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id
    of the group, for every input row.  Rows without words have fingerprint 0
    and group like any other.  Equal fingerprints are joined into one class
    first, so exact copies add no links.  Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint")).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(classes, max_bits).distinct()
    first_a = classes.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("id_a"))
    first_b = classes.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("id_b"))
    grouped = connected_components(links.join(first_a, "a").join(first_b, "b").select("id_a", "id_b"))
    classes = (classes.join(grouped, F.col("first_id") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")).checkpoint())
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
