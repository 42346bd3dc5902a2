"""Every stage of the corpus pipeline on rows made up for the tests: repeated rows, nulls and a long text."""

from __future__ import annotations

import collections

import corpus_pipeline as pipeline
from .test_corpus import SCHEMA, prose

LONG = "\n".join(" ".join(prose(1000 + i, 12)) for i in range(3000))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), 7) for i, t, lang, source in rows], SCHEMA).repartition(3)


def rows(lang="aa"):
    plain = [(i, " ".join(prose(i, 60)), lang, f"s{i % 2}") for i in range(20)]
    return plain + [plain[0]] * 4 + [(None, " ".join(prose(50, 60)), lang, None), (None, None, None, None), (31, "", lang, "s1"),
                                     (32, "12 34", lang, "s1"), (33, LONG, lang, "s0")]


def test_languages_keep_all_texts_with_letters(spark):
    for lang in ("aa", None):
        docs = frame(spark, rows(lang))
        kept = pipeline.keep_known_languages(spark, docs, "")
        assert kept.columns == docs.columns
        assert kept.count() == 26 and kept.where("doc_id is null").count() == 1 and kept.where("doc_id in (31, 32)").count() == 0


def test_a_text_in_three_known_languages_stays(spark):
    words = {lang: [f"{lang}{x}" for x in prose(i, 400)] for i, lang in enumerate(("xo", "qu", "zi"))}
    docs = [(i, " ".join(w[i * 8:i * 8 + 40]), lang, "s") for lang, w in words.items() for i in range(40)]
    mixed = " ".join(" ".join(w[:n]) for w, n in zip(words.values(), (20, 15, 15)))
    kept = pipeline.keep_known_languages(spark, frame(spark, docs + [(999, mixed, None, "s")]), "")
    assert kept.where("doc_id = 999").count() == 1


def test_line_removal_keeps_rows_and_long_texts(spark):
    docs = frame(spark, [(1, LONG, "aa", "s"), (2, LONG + "\nan own last line", "aa", "s"), (None, "one line", "aa", "s"), (3, None, "aa", "s")])
    kept = {r["doc_id"]: r for r in pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert kept[1]["text"] == LONG and kept[2]["text"] == "an own last line" and kept[2]["n_chars"] == 16
    assert kept[None]["text"] == "one line" and kept[3]["text"] is None


def test_one_of_each_group_of_near_duplicates_stays(spark):
    docs = frame(spark, rows())
    kept = [r["doc_id"] for r in pipeline.keep_first_near_duplicates(spark, docs, "").collect()]
    counts = collections.Counter(kept)
    assert counts[0] == 1 and counts[33] == 1 and counts[None] == 2 and all(counts[i] == 1 for i in range(20))


def test_mix_meets_targets_with_whole_documents(spark):
    docs = frame(spark, [(i, " ".join(prose(i, 50)), "aa", f"s{i % 3}") for i in range(300)] + [(0, " ".join(prose(0, 50)), "aa", "s0")] * 4
                 + [(None, " ".join(prose(900 + i, 50)), "aa", "s1") for i in range(5)])
    mixed = pipeline.mix_sources(spark, docs, "").collect()
    sizes = collections.Counter()
    for r in mixed:
        assert len(r["text"].split()) == 50
        sizes[r["source"]] += 50
    total = 309 * 50 * 1.5  # the sources weigh 3, 1 and 2, and none goes beyond twice its size
    caps = {"s0": 2 * 104 * 50, "s1": 2 * 105 * 50, "s2": 2 * 100 * 50}
    rest = total - caps["s0"]
    want = {"s0": caps["s0"], "s1": rest / 3, "s2": rest * 2 / 3}
    assert all(abs(sizes[s] - want[s]) <= 50 for s in want)
    per_row = collections.Counter((r["doc_id"], r["text"]) for r in mixed)
    assert per_row[(0, " ".join(prose(0, 50)))] == 10 and sum(n for (i, _), n in per_row.items() if i is None) >= 1


def test_run_returns_pieces_of_documents(spark, tmp_path):
    frame(spark, rows()).write.parquet(f"{tmp_path}/documents.parquet")
    packed = pipeline.run(spark, str(tmp_path))
    assert packed.count() > 20 and packed.where("length > 2048 or length < 1").count() == 0
