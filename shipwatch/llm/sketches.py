"""A bounded membership sketch: skip rows early that a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeySketch:
    """Bitmap over hashed 64-bit keys: never misses a key that is in it, rarely passes one that is not."""

    def __init__(self, bitmap: np.ndarray):
        self.bitmap = bitmap
        self.shift = np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key], np.uint64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each unsigned key may be in the sketch."""
        at = keys.view(np.uint64) >> self.shift
        return (self.bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)) > 0


def sketch_keys(keys: DataFrame, bits_per_key: int = 32, max_bits: int = 28) -> KeySketch:
    """Sketch of a long column of well-mixed hashes.

    The bitmap grows with the number of keys up to 2**max_bits bits (32 MB),
    which bounds what reaches the driver and the tasks.  With more keys it
    lets more rows pass, and an exact join has to follow in any case.
    """
    keys = keys.toDF("key")
    size = min(max_bits, max(16, (keys.count() * bits_per_key).bit_length()))
    at = F.shiftrightunsigned("key", 64 - size)
    words = (keys.groupBy(F.shiftright(at, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - size}) & 63 as int))")).alias("bits"))
             .toArrow())
    bitmap = np.zeros(1 << (size - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return KeySketch(bitmap)
