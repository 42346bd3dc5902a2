"""Removing passages that already stand in an earlier document.

The corpus is its own reference, parsed in the manner of relative Lempel-Ziv.
Content picks the cuts: in every window of words, the word group with the
smallest hash is the window's anchor, and successive windows with one anchor
form a block, so equal passages are cut alike wherever they stand.  A document
is factored block by block against the index of all blocks: a block that an
earlier document has is a copy as a whole.  At the ends of a copied passage
blocks share an anchor but not all words; there every window is looked up by
itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .sketches import KeySketch, sketch_keys
from .words import _powers, mix, rows_of, slices, words

GRAM_WORDS = 8


class Blocks:
    """Runs of windows with the same anchor in a few texts."""

    def __init__(self, part: pa.Array, window: int):
        found = words(part)
        count = max(0, len(found.hashes) - window + 1)
        power, inverse = _powers(1 << max(16, len(found.hashes).bit_length()))
        total = np.zeros(len(found.hashes) + 1, np.uint64)
        np.cumsum(found.hashes * power[:len(found.hashes)], out=total[1:])
        self.hash = lambda start, end: mix((total[end] - total[start]) * inverse[start])
        at = np.arange(count)
        ends = np.repeat(found.first[1:], np.diff(found.first))[:count]
        whole = at + window <= ends
        gram = min(GRAM_WORDS, window)
        spots = np.arange(max(0, len(found.hashes) - gram + 1))
        anchor, width, wanted = self.hash(spots, spots + gram), 1, window - gram + 1
        while width * 2 <= wanted:
            anchor, width = np.minimum(anchor[:-width], anchor[width:]), width * 2
        anchor = np.minimum(anchor[:count], anchor[wanted - width:wanted - width + count])
        change = np.ones(count + 1, bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1])
        edges = np.flatnonzero(change)
        starts, stops = edges[:-1], edges[1:]
        real = whole[starts]
        self.starts, self.stops = starts[real], stops[real]
        self.anchors = mix(anchor[self.starts])  # smallest hashes lie close together
        self.rows = rows_of(found.first)[self.starts]
        self.first = found.first[self.rows]
        self.window = window


def _anchors(documents: DataFrame, window: int) -> DataFrame:
    def build(batches):
        for batch in batches:
            row = 0
            for part in slices(batch.column("text")):
                found = Blocks(part, window)
                yield pa.record_batch({
                    "anchor": pa.array(found.anchors.view(np.int64)),
                    "doc_id": batch.column("doc_id").slice(row, len(part)).take(pa.array(found.rows))})
                row += len(part)

    return documents.select("doc_id", "text").mapInArrow(build, "anchor long, doc_id long")


def _blocks(documents: DataFrame, window: int, wanted: KeySketch) -> DataFrame:
    """Blocks whose anchor may be wanted: place, hash of all words, and hash of every window."""
    def build(batches):
        for batch in batches:
            row = 0
            for part in slices(batch.column("text")):
                found = Blocks(part, window)
                keep = np.flatnonzero(wanted.has(found.anchors))
                starts, stops = found.starts[keep], found.stops[keep]
                sizes = stops - starts
                offsets = np.r_[0, np.cumsum(sizes)]
                each = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, len(part)).take(pa.array(found.rows[keep])),
                    "start": pa.array(starts - found.first[keep]), "anchor": pa.array(found.anchors[keep].view(np.int64)),
                    "block": pa.array(found.hash(starts, stops + window - 1).view(np.int64)),
                    "windows": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                        pa.array(found.hash(each, each + window).view(np.int64)))})
                row += len(part)

    return documents.select("doc_id", "text").mapInArrow(
        build, "doc_id long, start long, anchor long, block long, windows array<long>")


def copied_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Runs of words made of windows that also start in a document with a smaller doc_id.

    ``documents`` has doc_id (long, one row each) and text; other columns are
    ignored.  Returns doc_id and spans, an array of structs of start and end
    in words, end excluded, which may overlap.  Documents without such a
    window have no row.  Words are compared unchanged, through 64-bit hashes.
    """
    checkpoint_root(documents.sparkSession)
    shared = (_anchors(documents, window).groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor").checkpoint())
    blocks = _blocks(documents, window, sketch_keys(shared)).checkpoint()
    first = blocks.groupBy("block").agg(F.min("doc_id").alias("first_id"), F.min("anchor").alias("anchor")).checkpoint()
    known = first.select("block", "first_id")
    whole = (blocks.select("block", "doc_id", "start", (F.col("start") + F.size("windows") + window - 1).alias("end"))
             .join(known, "block").where("doc_id > first_id").select("doc_id", "start", "end"))
    mixed = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    unsure = first.join(mixed, "anchor", "left_semi").select("block", F.col("first_id").alias("doc_id"))
    single = (blocks.join(unsure, ["block", "doc_id"], "left_semi")
              .select("doc_id", "start", F.posexplode("windows").alias("at", "hash")))
    earliest = (single.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("hash", "low"))
    start = F.col("start") + F.col("at")
    edges = single.join(earliest, "hash").where("doc_id > low").select("doc_id", start.alias("start"), (start + window).alias("end"))
    return whole.union(edges).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """A text without the words in the spans: a struct of n_words, n_removed and text, words joined by one space.

    A null text has no words; null spans remove nothing.
    """
    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def remove(texts: pa.Array, found: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for value, ranges in zip(texts.cast(pa.large_binary()), found):
            split = (value.as_py() or b"").split()
            counts.append(len(split))
            if ranges.is_valid:
                change = np.zeros(len(split) + 1, np.int64)
                np.add.at(change, ranges.values.field("start").to_numpy(), 1)
                np.add.at(change, ranges.values.field("end").to_numpy(), -1)
                split = [split[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            removed.append(counts[-1] - len(split))
            kept.append(b" ".join(split))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "text"])

    return remove(*(F.col(c) if isinstance(c, str) else c for c in (text, spans)))
