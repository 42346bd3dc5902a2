"""Periodic runs against a plain search, on word lists made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from shipwatch.llm import jobs
from shipwatch.llm.periodic_runs import WaveletTree, periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by following every period through the text."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(seed: int) -> str:
    """Made-up text that mixes repeated units, some with inner repeats, and other words."""
    draw, words = random.Random(seed), []
    while len(words) < 300:
        unit = [draw.choice("abc" if seed % 2 else "abcdefghijklm") for _ in range(draw.choice([1, 2, 5, 8, 9, 16, 17, 31, 40]))]
        if draw.random() < 0.4:
            unit = unit[:len(unit) // 3 + 1] * 2 + unit
        words += (unit * 8)[:draw.randrange(len(unit), 6 * len(unit) + 20)] + [f"w{draw.randrange(40)}" for _ in range(draw.randrange(9))]
    return draw.choice([" ", "\n", " \t"]).join(words)


def test_runs_equal_a_plain_search(spark):
    texts = [repetitive(i) for i in range(300)] + [None, "", " \n", "ba " * 23, "ba " * 24, "Ba ba " * 12, "x\x1cy z " * 4000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in rows.select("doc_id", periodic_runs("text").alias("runs")).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = plain_runs(words) if len(words) < 5000 else [(0, len(words), 2)]
        assert found[i] == expected, i


def test_digests_keep_the_first_period_of_a_run(spark):
    rows = [(1, "a b " * 20 + "end", 5), (1, "a b " * 20 + "end", 5), (2, None, None), (None, "one two", 1)]
    found = jobs.run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs int")).toPandas()
    plain = spark.sql("SELECT sha2('a b end', 256), sha2('', 256), sha2('one two', 256), sha2('0,40,2\\n', 256)").first()
    first, null, short = (found[found.doc_id == 1], found[found.doc_id == 2].iloc[0], found[found.doc_id.isna()].iloc[0])
    assert len(first) == 2 and set(first.collapsed_sha256) == {plain[0]} and set(first.runs_sha256) == {plain[3]}
    assert first[["n_runs", "start", "length", "period", "exponent_milli"]].iloc[0].tolist() == [1, 0, 40, 2, 20000]
    assert (null.n_runs, null.collapsed_sha256, null.runs_sha256) == (0, plain[1], plain[1]) and np.isnan(null.start)
    assert short.collapsed_sha256 == plain[2]
    assert jobs.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_wavelet_tree_counts_and_selects():
    draw = np.random.default_rng(0)
    values = draw.integers(0, 300, 200)
    tree = WaveletTree(values)
    low, limit = draw.integers(0, 199, 500), draw.integers(0, 700, 500)
    high = np.array([draw.integers(a + 1, 201) for a in low])
    assert tree.smaller(low, high, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(low, high, limit)]
    rank = draw.integers(0, high - low)
    assert tree.select(low, high, rank).tolist() == [np.sort(values[a:b])[r] for a, b, r in zip(low, high, rank)]
