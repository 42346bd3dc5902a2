"""An interpolated modified Kneser-Ney model over word n-grams of any order.

Spark counts the n-grams and deals them by the hash of their context, which
is all words but the last.  Each part becomes sorted arrays of hashes with
counts beside them, written to the shared checkpoint folder, and passes on its
n-grams without their first word.  These make the next lower order, where an
n-gram counts once for each different word before it; one that begins a text
has no word before it and keeps its own count.  Scoring tasks map the files
into memory, so a worker holds only the pages that its lookups touch.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .words import mix, slices, words

# Stand-ins for the hash of a text's beginning, which is only a context, of its end, which is a token, and of what
# would be before the beginning.
START, END, NOTHING = np.uint64(1), np.uint64(2), np.uint64(0)
FLUSH_TOKENS = 3_000_000
# Words of the n-grams, first words first; their counts in this order's sense, and how often they occur.
_BLOCK = "part int, words binary, counts binary, uses binary, sums array<long>"


class LanguageModel(NamedTuple):
    """Where the arrays are, how many parts they have, and the totals that scoring needs."""

    folder: str
    bits: int
    tokens: int
    vocabulary: int
    pair_types: int
    gram_discounts: tuple[tuple[float, float, float], ...]  # of pairs first, the highest order last
    word_discounts: tuple[float, float, float]
    rest: float

    @property
    def pair_discounts(self) -> tuple[float, float, float]:
        return self.gram_discounts[0]


def text_grams(part: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (words with A-Z lower-cased, then one end) in the last row, of those before them in the
    rows above, and text offsets."""
    found = words(part, fold_case=True)
    tokens, offsets = np.insert(found.hashes, found.first[1:], END), found.first + np.arange(len(found.first))
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    grams = np.full((order, len(tokens)), NOTHING)
    grams[-1] = tokens
    for back in range(1, order):
        row = grams[-1 - back]
        row[back:] = tokens[:-back]
        row[place < back] = NOTHING
        row[place == back - 1] = START
    return grams, offsets


def context_hashes(grams: np.ndarray) -> np.ndarray:
    """One hash for all words of each n-gram but the last."""
    out = grams[0]
    for row in grams[1:-1]:
        out = mix(out * np.uint64(3) ^ row)
    return out


def pair_keys(contexts: np.ndarray, tokens: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of pairs whose first bits are those of the context, so that parts follow each other in order."""
    spread = np.uint64(bits)
    return contexts >> np.uint64(64 - bits) << np.uint64(64 - bits) | mix(contexts * np.uint64(3) ^ tokens) >> spread


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)


def _blocks(parts: np.ndarray, grams: np.ndarray, counts: np.ndarray, uses: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Cut arrays that are sorted by part into one row per part; the first row has the sums."""
    edges = _runs(parts)
    ends = np.r_[edges[1:], len(parts)]
    cut = {n: pa.array([a[..., i:j].tobytes() for i, j in zip(edges, ends)], pa.binary())
           for n, a in (("words", grams), ("counts", counts), ("uses", uses))}
    return pa.record_batch({"part": pa.array(parts[edges], pa.int32()), **cut, "sums": pa.array(
        [sums.tolist() if i == 0 else [] for i in range(len(edges))], pa.list_(pa.int64()))})


def _merged(grams: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the n-grams by key, where each distinct one starts in it, and the distinct keys and contexts."""
    contexts = context_hashes(grams) if len(grams) > 1 else grams[0]
    keys = pair_keys(contexts, grams[-1], bits) if len(grams) > 1 else contexts
    order = np.argsort(keys)
    edges = _runs(keys[order])
    return order, edges, keys[order[edges]], contexts[order[edges]]


def _count_grams(order: int, bits: int):
    """Distinct n-grams of a stretch of texts with their counts, one row per part."""
    def reduce(held):
        grams = np.concatenate(held, 1)
        by_key, edges, _, contexts = _merged(grams, bits)
        return _blocks((contexts >> np.uint64(64 - bits)).astype(np.int32), grams[:, by_key[edges]],
                       np.diff(np.r_[edges, len(by_key)]), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def count(batches):
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column("text")):
                held.append(text_grams(part, order)[0])
                size += held[-1].shape[1]
                if size >= FLUSH_TOKENS:
                    yield reduce(held)
                    held, size = [], 0
        if held:
            yield reduce(held)

    return count


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Write one array; a repeated task puts the same file in place."""
    where, path = fs.FileSystem.from_uri(folder)
    where.create_dir(path)
    temporary = f"{path}/.{name}-{os.urandom(6).hex()}"
    with where.open_output_stream(temporary) as out:
        out.write(array.tobytes())
    where.move(temporary, f"{path}/{name}")


@cache
def _read(folder: str, name: str, kind: str) -> np.ndarray:
    """Map one array into memory; from a store without local paths, through an unnamed temporary file."""
    where, path = fs.FileSystem.from_uri(folder)
    info = where.get_file_info(f"{path}/{name}")
    if info.type == fs.FileType.NotFound or not info.size:
        return np.zeros(0, kind)
    if isinstance(where, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with tempfile.TemporaryFile() as file, where.open_input_stream(f"{path}/{name}") as source:
        shutil.copyfileobj(source, file)
        file.flush()
        return np.memmap(file, kind, "r")


def _of_count(counts: np.ndarray, starts: np.ndarray, number: int, more: bool = False) -> np.ndarray:
    return np.add.reduceat((counts >= number if more else counts == number).astype(np.int64), starts)


def _gathered(table: pa.Table, order: int, bits: int, higher: int):
    """The distinct n-grams of a part: keys, contexts, words, counts, uses; and the sums of the ``higher`` orders above."""
    grams = np.concatenate([np.frombuffer(x.as_py(), np.uint64).reshape(order, -1) for x in table["words"]], 1)
    counts, uses = (np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table[n]]) for n in ("counts", "uses"))
    by_key, edges, keys, contexts = _merged(grams, bits)
    counts = np.add.reduceat(counts[by_key], edges)
    uses = np.add.reduceat(uses[by_key], edges) if len(uses) else counts  # the highest order counts uses
    sums = [x for x in table["sums"].to_pylist() if x]
    return keys, contexts, grams[:, by_key[edges]], counts, uses, np.sum([[0] * 4 * higher, *sums], 0, np.int64)


def _store_grams(folder: str, order: int, bits: int, higher: int):
    """Merge the n-grams of one part, write its arrays and pass on the n-grams without their first word."""
    def store(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, contexts, grams, counts, uses, sums = _gathered(table, order, bits, higher)
        whole = grams[0] != NOTHING  # the others begin a text and are shorter
        _write(folder, f"grams{order}-{part}", keys[whole])
        _write(folder, f"gram{order}-counts-{part}", counts[whole].astype(np.float32))
        by_context = np.flatnonzero(whole)[np.argsort(contexts[whole])]
        own, starts = counts[by_context], _runs(contexts[by_context])
        _write(folder, f"contexts{order}-{part}", contexts[by_context][starts])
        _write(folder, f"context{order}-counts-{part}", np.stack(
            [np.add.reduceat(own, starts), _of_count(own, starts, 1), _of_count(own, starts, 2),
             _of_count(own, starts, 3, True)], 1).astype(np.float64) if len(own) else np.zeros((0, 4)))
        sums = np.r_[[(own == i).sum() for i in range(1, 5)], sums]
        by_key, edges, _, contexts = _merged(grams[1:], bits)
        return pa.Table.from_batches([_blocks(
            (contexts >> np.uint64(64 - bits)).astype(np.int32), grams[1:, by_key[edges]],
            np.add.reduceat(np.where(whole, 1, counts)[by_key], edges), np.add.reduceat(uses[by_key], edges), sums)])

    return store


def _store_words(folder: str, order: int, bits: int):
    """Merge the words of one part, write its arrays and return the totals."""
    def store(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        keys, _, _, contexts, uses, sums = _gathered(table, 1, bits, order - 1)
        _write(folder, f"words-{part}", keys)
        _write(folder, f"word-counts-{part}", np.stack([contexts, uses], 1))
        out = [len(keys), contexts.sum(), uses.sum(), *((contexts == i).sum() for i in range(1, 5)), *sums]
        return pa.table({f"n{i}": pa.array([int(v)], pa.int64()) for i, v in enumerate(out)})

    return store


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more.

    Where a corpus is too small to have all four counts of counts, half a count.
    """
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.5, 0.5
    share = n1 / (n1 + 2 * n2)
    found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return tuple(min(max(d, 0.0), float(i)) for i, d in enumerate(found, 1))


def train(documents: DataFrame, order: int = 2, part_bytes: int = 16 << 20) -> LanguageModel:
    """Learn n-grams of up to ``order`` (2 or more) words from the text column of all rows; a null text is an empty one.

    The arrays are cut into parts for about ``part_bytes`` of text each.  What
    reaches the driver is one row of totals.
    """
    if order < 2:
        raise ValueError("a model has an order of at least 2")
    spark = documents.sparkSession
    folder = new_work_dir(spark, "language-model")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    texts = documents.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, (size // part_bytes).bit_length())
    grams = texts.mapInArrow(_count_grams(order, bits), _BLOCK)
    for length in range(order, 1, -1):
        grams = grams.groupBy("part").applyInArrow(_store_grams(folder, length, bits, order - length), _BLOCK)
    names = [f"n{i}" for i in range(7 + 4 * (order - 1))]
    vocabulary, pair_types, tokens, *counts = (
        grams.groupBy("part").applyInArrow(_store_words(folder, order, bits), ", ".join(f"{n} long" for n in names))
        .agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names)).first())
    word, *gram = (discounts(*counts[i:i + 4]) for i in range(0, len(counts), 4))
    once, twice = counts[:2]
    freed = word[0] * once + word[1] * twice + word[2] * (vocabulary - once - twice)
    return LanguageModel(folder, bits, tokens, vocabulary, pair_types, tuple(gram), word,
                         freed / pair_types if pair_types else 1.0)


def _look_up(model: LanguageModel, name: str, values: str, kind: str, width: int, keys: np.ndarray) -> np.ndarray:
    """Stored values of sorted keys, part by part; zeros where a key is missing."""
    out = np.zeros((len(keys), width))
    parts = (keys >> np.uint64(64 - model.bits)).astype(np.int64)
    edges = _runs(parts)
    for begin, end in zip(edges, np.r_[edges[1:], len(keys)]):
        stored = _read(model.folder, f"{name}-{parts[begin]}", "uint64")
        if len(stored):
            at = np.minimum(np.searchsorted(stored, keys[begin:end]), len(stored) - 1)
            found = np.flatnonzero(stored[at] == keys[begin:end])
            out[begin + found] = _read(model.folder, f"{values}-{parts[begin]}", kind).reshape(-1, width)[at[found]]
    return out


def _discounted(counts: np.ndarray, amounts: tuple[float, float, float]) -> np.ndarray:
    return counts - np.array([0.0, *amounts])[np.minimum(counts, 3).astype(np.int64)]


def _look_up_all(model: LanguageModel, name: str, values: str, kind: str, width: int, keys: np.ndarray) -> np.ndarray:
    """Stored values of keys in any order, each distinct one looked up once."""
    order = np.argsort(keys)
    edges = _runs(keys[order])
    out = np.empty((len(keys), width))
    out[order] = np.repeat(_look_up(model, name, values, kind, width, keys[order[edges]]), np.diff(np.r_[edges, len(keys)]), 0)
    return out


def _score(part: pa.Array, model: LanguageModel) -> dict[str, np.ndarray]:
    grams, offsets = text_grams(part, len(model.gram_discounts) + 1)
    known = _look_up_all(model, "words", "word-counts", "int64", 2, grams[-1])
    chance = _discounted(known[:, 0], model.word_discounts) / max(1, model.pair_types) + model.rest / (model.vocabulary + 1)
    for length, amounts in enumerate(model.gram_discounts, 2):
        contexts = context_hashes(grams[-length:])
        before = _look_up_all(model, f"contexts{length}", f"context{length}-counts", "float64", 4, contexts)
        own = _look_up_all(model, f"grams{length}", f"gram{length}-counts", "float32", 1,
                           pair_keys(contexts, grams[-1], model.bits))[:, 0]
        seen = np.maximum(before[:, 0], 1)
        back_off = np.where(before[:, 0] > 0, before[:, 1:] @ np.array(amounts) / seen, 1.0)
        chance = _discounted(own, amounts) / seen + back_off * chance
    counts = known[:, 1]
    base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
    starts = offsets[:-1]
    return {"n_tokens": np.diff(offsets), "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts)}


def score(text: str | Column, model: LanguageModel) -> Column:
    """Log10 probability of a text as a struct of n_tokens, n_known, base_score and score.

    Every text ends with one end token, so a null or empty text has one token.
    ``n_known`` counts tokens seen in training.  ``base_score`` is that of a
    unigram model with half a count added.  All unknown words share the place
    of one word that was never seen; perplexity is 10 ** (-score / n_tokens).
    """
    @F.arrow_udf("struct<n_tokens: long, n_known: long, base_score: double, score: double>")
    def evaluate(column: pa.Array) -> pa.Array:
        found = [_score(part, model) for part in slices(column)]
        names = ("n_tokens", "n_known", "base_score", "score")
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([x[n] for x in found]) if found else [], kind) for n, kind in zip(names, kinds)], names)

    return evaluate(F.col(text) if isinstance(text, str) else text)
