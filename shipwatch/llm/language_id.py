"""Language identification of whole texts, with spans for mixed-language text.

Every run of letters is a word.  The script of its first letter leaves only
the languages seen in that script, letter trigrams score the word under each
of them, and a Viterbi pass with a penalty for switching picks the most
likely language of every word.  Runs of one language are the text's spans;
the language with the most letters is the text's language.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import SLICE_BYTES, slices, text_buffer

# Unicode ranges of scripts, as (name, first, last).  Letters outside them form one more group.
SCRIPT_RANGES = (
    ("latin", 0x0041, 0x024F), ("latin", 0x1E00, 0x1EFF), ("greek", 0x0370, 0x03FF), ("greek", 0x1F00, 0x1FFF),
    ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF),
    ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
    ("hangul", 0xAC00, 0xD7AF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("han", 0x20000, 0x323AF),
)
SCRIPTS = ("none", "other", *dict.fromkeys(name for name, _, _ in SCRIPT_RANGES))
GRAM_BITS = 16
NO_GRAM = 1 << GRAM_BITS
UNDETERMINED = "und"
LANGUAGE_TYPE = "struct<lang: string, score: double, known: double, spans: array<struct<start: int, end: int, lang: string>>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


class LanguageModel(NamedTuple):
    """Learned languages; weights[gram, language]; allowed[script, language]."""

    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray


class Letters(NamedTuple):
    """Letter trigrams of several texts, grouped into words."""

    grams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    scripts: np.ndarray


@cache
def _code_points() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its script (0 if it is no letter) and its lower case."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    script = letter.astype(np.uint8)
    for name, first, last in SCRIPT_RANGES:
        script[first:last + 1][letter[first:last + 1]] = SCRIPTS.index(name)
    lower = np.arange(0x110000, dtype=np.uint32)
    for i in range(0x2000):
        if len(chr(i).lower()) == 1:
            lower[i] = ord(chr(i).lower())
    return script, lower


def letters(column: pa.Array) -> Letters:
    """Words as runs of letters: code-point positions, scripts and hashed trigrams padded at word ends."""
    script_of, lower = _code_points()
    data, offsets = text_buffer(column)
    lead = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    edges = lead[offsets]
    scripts = script_of[codes]
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = scripts > 0
    edge = np.zeros(len(codes) + 1, bool)
    edge[edges] = True
    begins = inside[1:-1] & (edge[:-1] | ~inside[:-2])
    finishes = inside[1:-1] & (edge[1:] | ~inside[2:])
    folded = np.where(inside[1:-1], lower[codes], np.uint32(0))
    before = np.zeros_like(folded)
    before[1:] = folded[:-1]
    before[begins] = 0
    after = np.zeros_like(folded)
    after[:-1] = folded[1:]
    after[finishes] = 0
    grams = before * np.uint32(0x9E3779B1) + folded * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - GRAM_BITS)
    grams[~inside[1:-1]] = NO_GRAM
    starts = np.flatnonzero(begins)
    return Letters(grams, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, edges), scripts)


def _count_grams(batches):
    """Per language: how often each trigram (>= 0) and each script (-1 - script) occurs."""
    total: dict[str, np.ndarray] = {}
    scripts = len(SCRIPTS)
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            counts = total.setdefault(lang, np.zeros(scripts + NO_GRAM, np.int64))
            for part in slices(batch.column("text").filter(pc.equal(batch.column("lang"), lang))):
                found = letters(part)
                counts[scripts:] += np.bincount(found.grams, minlength=NO_GRAM + 1)[:NO_GRAM]
                counts[1:scripts] += np.bincount(found.scripts, minlength=scripts)[1:]
    for lang, counts in total.items():
        at = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()),
                               "gram": pa.array(np.where(at < scripts, -1 - at, at - scripts), pa.int64()),
                               "n": pa.array(counts[at], pa.int64())})


def fit_languages(labelled: DataFrame, max_documents: int = 4000, min_script_share: float = 0.001) -> LanguageModel:
    """Learn a model from the columns doc_id, text and lang.

    Rows with a null text or lang are left out.  About ``max_documents`` rows
    of each language are used: all of them where a language has no more, else
    those whose doc_id hashes below a threshold.  What reaches the driver is
    bounded by 65,536 trigrams per language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((NO_GRAM, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    share = F.lit(None).cast("double")
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, max_documents / n))).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = (sample.select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(sizes)
    counts = np.zeros((len(SCRIPTS) + NO_GRAM, len(languages)))
    position = {lang: i for i, lang in enumerate(languages)}
    gram = rows["gram"].to_numpy()
    counts[np.where(gram < 0, -1 - gram, gram + len(SCRIPTS)), [position[x] for x in rows["lang"].to_pylist()]] = \
        rows["n"].to_numpy()
    scripts, grams = counts[:len(SCRIPTS)], counts[len(SCRIPTS):] + 0.5
    allowed = (scripts > 0) & (scripts >= min_script_share * scripts.sum(0))
    weights = np.log(grams / grams.sum(0))
    return LanguageModel(languages, (weights - weights.max(1, keepdims=True)).astype(np.float32), allowed)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word: sum of word scores less ``penalty`` for each switch within a text.

    All texts advance together, longest first, one word at a time.  Ties go
    to staying, then to the smaller language number.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    sizes = lengths[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    bounds = np.r_[0, np.cumsum(active)]
    # Words in the order of the passes: all first words, all second words, and so on.
    place = bounds[np.arange(len(scores)) - np.repeat(first[:-1], lengths)] + np.repeat(rank, lengths)
    by_step = np.empty((scores.shape[1], len(scores)), np.float32)
    by_step[:, place] = scores.T
    stays = np.empty(by_step.shape, bool)
    source = np.empty(len(scores), np.int64)
    value = np.zeros((scores.shape[1], len(order)), np.float32)
    for k, begin, end in zip(active, bounds[:-1], bounds[1:]):
        now = value[:, :k]
        now.argmax(0, out=source[begin:end])
        switched = now.max(0) - penalty
        np.greater_equal(now, switched, out=stays[:, begin:end])
        np.maximum(now, switched, out=now)
        now += by_step[:, begin:end]
    state = value.argmax(0)
    label = np.empty(len(scores), np.int64)
    for k, begin, end in zip(active[::-1], bounds[-2::-1], bounds[:0:-1]):
        label[begin:end] = state[:k]
        stayed = stays[state[:k], np.arange(begin, end)]
        state[:k] = np.where(stayed, state[:k], source[begin:end])
    return label[place]


def _label(part: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    found, n_lang = letters(part), len(model.languages)
    rows, words = len(part), len(found.starts)
    doc = np.repeat(np.arange(rows), np.diff(found.first))
    length = found.ends - found.starts
    scores = np.zeros((words, n_lang), np.float32)
    if words and n_lang:
        for i in range(n_lang):
            scores[:, i] = np.add.reduceat(np.append(model.weights[:, i], np.float32(0))[found.grams], found.starts)
        allowed = model.allowed[found.scripts[found.starts]]
        known = allowed.any(1)
        scores = np.where(allowed | ~known[:, None], np.where(known[:, None], scores, 0), np.float32(-1e4))
    else:
        known = np.zeros(words, bool)
    if not n_lang:
        empty = pa.array([[]] * rows, pa.list_(_SPAN))
        return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * rows), pa.array(np.zeros(rows)), pa.array(np.zeros(rows)), empty],
                                          ["lang", "score", "known", "spans"])
    label = best_path(scores, found.first, penalty)
    covered = np.bincount(doc * n_lang + label, length * known, rows * n_lang).reshape(rows, n_lang)
    total = np.bincount(doc, length, rows)
    best = covered.argmax(1)
    score = covered[np.arange(rows), best] / np.maximum(total, 1)
    names = np.asarray([*model.languages, UNDETERMINED], object)
    starts_run = np.flatnonzero(np.r_[True, (label[1:] != label[:-1]) | (doc[1:] != doc[:-1])]) if words else doc
    ends_run = np.r_[starts_run[1:], words] - 1 if words else doc
    offset = (found.starts - np.repeat(_text_starts(part), np.diff(found.first)))
    spans = pa.StructArray.from_arrays([
        pa.array(offset[starts_run], pa.int32()), pa.array((offset + length)[ends_run], pa.int32()),
        pa.array(names[label[starts_run]], pa.string())], fields=list(_SPAN))
    per_row = np.r_[0, np.cumsum(np.bincount(doc[starts_run], minlength=rows))]
    return pa.StructArray.from_arrays([
        pa.array(names[np.where(total > 0, best, n_lang)], pa.string()), pa.array(score),
        pa.array(covered.sum(1) / np.maximum(total, 1)),
        pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), spans)], ["lang", "score", "known", "spans"])


def _text_starts(part: pa.Array) -> np.ndarray:
    """Code points before each text."""
    data, offsets = text_buffer(part)
    lead = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    return lead[offsets[:-1]]


def identify_language(text: str | Column, model: LanguageModel, switch_penalty: float = 6.0) -> Column:
    """Language of a text column as a struct of lang, score, known and spans.

    ``lang`` is a learned language, or ``und`` for a null text, a text without
    a letter, or a model that has learned nothing.  ``score`` (0 to 1) is the
    share of letters labelled with that language; letters of scripts that no
    learned language uses count for none, so a text made only of them gets
    the first learned language with score 0.  ``known`` is the share of letters
    labelled with any learned language.  ``spans`` are runs of words of
    one language, as code-point positions.  Only the text is looked at.
    """
    @F.arrow_udf(LANGUAGE_TYPE)
    def label(column: pa.Array) -> pa.Array:
        parts = [_label(part, model, switch_penalty) for part in slices(column, SLICE_BYTES // 4)]
        return pa.concat_arrays(parts) if parts else _label(column, model, switch_penalty)

    # Spark would run a deterministic function once more for every filter on its result.
    return label.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
