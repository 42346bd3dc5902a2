"""Corpus operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shipwatch.llm import (components, fingerprints, language_id, language_model, mixing, packing, preferences,
                           simhash, substrings, vector_search, words)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix_plan int"
# Invented syllable words, so no text can be mistaken for a real one.
VOCABULARY = [a + b for a in ("ba", "ko", "lu", "mi", "ne", "ra", "su", "ti") for b in ("", "dor", "fen", "gal", "hix", "jam")]


def prose(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(VOCABULARY) + str(draw.randrange(30)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, long = prose(1, 90), prose(2, 3000)
    out = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:60] + ["changed"] + base[61:]),
           4: " ".join(prose(3, 20) + base[5:70] + prose(4, 20)), 5: None, 6: "", 7: " \t\n ", 8: "ba", 9: "BA",
           10: " ".join(long), 11: " ".join(long[:1500]) + "\n" + " ".join(long[1500:]), 12: "ba " * 120, 13: "ba " * 70,
           14: "été über\x0bline\r\nfeed  two", 15: "\n".join(" ".join(prose(i, 12)) for i in (5, 6, 5, 7))}
    return out | {20 + i: " ".join(prose(30 + i, 40)) for i in range(10)}


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2], None if i % 5 == 0 else f"s{i % 4}", 0, i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_split_and_hashed_alike(texts):
    column = pa.array(list(texts.values()))
    found = words.words(column)
    split = [(t or "").encode().split() for t in texts.values()]
    assert np.diff(found.first).tolist() == [len(x) for x in split]
    flat = [w for x in split for w in x]
    assert len(set(zip(flat, found.hashes.tolist()))) == len(set(flat)) == len(set(found.hashes.tolist()))
    assert words.words(pa.array(["BA ba"]), fold_case=True).hashes.tolist()[0] == words.words(pa.array(["ba"])).hashes[0]


def test_language(spark, empty):
    greek, latin = "λόγος και φως ", "word and light "
    rows = [(i, (greek, latin, "palabra y luz ")[i % 3] * 5, ("el", "en", "es")[i % 3], None, 0, 0) for i in range(30)]
    rows += [(40, None, "en", None, 0, 0), (41, "12 !", "en", None, 0, 0), (42, greek * 9 + latin * 3, None, None, 0, 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = language_id.fit_languages(documents)
    found = {r["doc_id"]: r["l"] for r in documents.select("doc_id", language_id.identify_language("text", model).alias("l")).collect()}
    assert all(found[i]["lang"] == ("el", "en", "es")[i % 3] for i in range(30))
    assert [found[i]["lang"] for i in (40, 41)] == ["und", "und"]
    assert found[42]["lang"] == "el" and [s["lang"] for s in found[42]["spans"]] == ["el", "en"]
    assert found[42]["spans"][1]["start"] == len(greek) * 9
    nothing = language_id.fit_languages(empty)
    assert documents.select(language_id.identify_language("text", nothing)["lang"]).distinct().collect() == [("und",)]
    assert empty.select(language_id.identify_language("text", model)).collect() == []


def test_best_path_against_all_paths():
    scores = np.random.default_rng(1).normal(size=(6, 3)).astype(np.float32)
    label = language_id.best_path(scores, np.array([0, 0, 6]), 0.7)

    def value(path):
        return sum(scores[i, x] for i, x in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
    assert value(label) == pytest.approx(max(value(p) for p in np.ndindex(*[3] * 6)))


def test_golay_keys_meet_at_one_bit():
    draw = np.random.default_rng(2)
    left = draw.integers(0, 1 << 23, 4000)
    own = simhash.codeword_numbers(left ^ (1 << draw.integers(0, 23, 4000)))[:, 0]
    assert (simhash.codeword_numbers(left) == own[:, None]).any(1).all()


def test_fingerprint_links_are_complete(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(30)}
    for value in list(prints):
        prints |= {value ^ sum(1 << b for b in draw.sample(range(64), n)) for n in (1, 2, 3, 4)}
    signed = [p - (p >> 63 << 64) for p in prints]
    found = {(r["a"], r["b"]) for r in simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 5), (7, 7), (300, 100)] + [(1000, i) for i in range(1001, 1100)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(chain, "x long, y long")).collect()))
    assert found == {i: 100 for i in [*range(100, 161), 300]} | {5: 5, 9: 5} | {i: 1000 for i in range(1000, 1100)}


def test_near_duplicates(documents, texts, empty):
    def plain(text):
        w = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))
    prints = {i: plain(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = simhash.near_duplicates(documents).withColumn("hex", simhash.hex_digits("fingerprint")).collect()
    assert {r["doc_id"]: (r["hex"], r["component_id"]) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicates(empty).collect() == []


def test_mix_meets_targets(documents, texts, empty):
    rows = mixing.plan_mix(documents, rows_per_step=2).collect()
    assert len(rows) == len(texts)
    taken = collections.Counter()
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split()) and 0 <= r["taken"] <= 2 * r["size"]
        assert all(0 <= p <= 1 for p in r["positions"]) and bool(r["positions"]) == (r["taken"] > 0)
        taken[None if r["doc_id"] % 5 == 0 else f"s{r['doc_id'] % 4}"] += r["taken"]
    targets = {None if r["doc_id"] % 5 == 0 else f"s{r['doc_id'] % 4}": r["target"] for r in rows}
    assert all(abs(taken[s] - t) < 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len((r["text"] or "").encode().split()) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mixing.plan_mix(empty).collect() == [] == mixing.mix_documents(empty).collect()


def test_progress_inverts_the_schedule(spark):
    schedule = ((0, 0), (0.25, 4), (1, 1))
    row = spark.range(1).select(*(mixing.progress_at(F.lit(x / 10), schedule).alias(f"p{x}") for x in range(11))).first()
    times = np.linspace(0, 1, 100_001)
    used = np.cumsum(np.interp(times, *zip(*schedule)))
    assert np.allclose(row, np.interp(np.arange(11) / 10, used / used[-1], times), atol=1e-3)


def test_tokens_and_packing(documents, texts, empty):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ours = packing.load_tokenizer(packing.default_tokenizer())
    for text in [*filter(None, texts.values()), "a  b", "a   b \n c\n\n d ", " a", "x<|endoftext|> y", "it's 12,5 naïve x 漢字"]:
        assert ours.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    pieces = documents.select("doc_id", F.explode(packing.token_pieces("text", max_tokens=256)).alias("p")).select("doc_id", "p.*")
    rows = packing.pack(pieces, 2, max_tokens=256, max_documents=3, max_attention=256**2).orderBy("doc_id", "piece").collect()
    ids, sequences = collections.defaultdict(bytes), collections.defaultdict(list)
    for r in rows:
        assert r["start"] * 4 == len(ids[r["doc_id"]]) and len(r["ids"]) == 4 * r["length"]
        assert r["piece"] == 0 or r["length"] == 256
        ids[r["doc_id"]] += bytes(r["ids"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in ids.items()} == {
        i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for members in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(members)])]
        assert [o for o, _ in sorted(members)] == ends[:-1] and ends[-1] <= 256 and len(members) <= 3
    assert packing.pack(empty.select("doc_id", F.lit(0).alias("piece"), F.lit(1).alias("length")), 1).collect() == []


def test_sequences_follow_the_order_of_the_mix(spark, tmp_path):
    rows = [(i % 500, " ".join(prose(i % 500, 3000 if i % 500 == 7 else 5 + i % 60))) for i in range(1000)]  # each text twice
    mix = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "at int, doc_id long, text string")
    mix.repartitionByRange(12, "at").sortWithinPartitions("at").drop("at").write.parquet(f"{tmp_path}/mix")
    docs = spark.read.parquet(f"{tmp_path}/mix")
    assert [(r["doc_id"], r["text"]) for r in packing.with_file_places(docs).orderBy("place").collect()] == rows
    places = collections.defaultdict(list)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert collections.Counter((r["doc_id"], r["piece"]) for r in packed if r["doc_id"] != 7) == {
        (i, 0): 2 for i in range(500) if i != 7}
    pieces = packing.with_file_places(docs).select("doc_id", "place", F.explode(packing.token_pieces("text")).alias("p"))
    pieces = pieces.select("doc_id", "place", F.col("place").alias("was_at"), "p.piece", "p.length")
    for r in packing.pack_in_order(pieces, 2, rows_per_group=100).collect():
        places[r["sequence_id"]].append((r["was_at"], r["offset"], r["length"]))
    middles = [sorted(p for p, _, _ in places[s])[(len(places[s]) - 1) // 2] for s in sorted(places)]
    assert middles == sorted(middles) and len(middles) > 10
    for members in places.values():
        assert len({p // 100 for p, _, _ in members}) == 1 and sum(n for _, _, n in members) <= packing.SEQUENCE_TOKENS
        ends = np.cumsum([0, *(n for _, _, n in sorted(members, key=lambda m: m[1]))])
        assert sorted(o for _, o, _ in members) == ends[:-1].tolist()


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_budget(rule):
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    sequence, _ = packing.best_fit(lengths, 100, 4, 6000 + 4000, rule=rule)
    for number in set(sequence):
        mine = lengths[sequence == number]
        assert mine.sum() <= 100 and len(mine) <= 4 and (mine**2).sum() <= 10_000


def test_fingerprints_estimate_jaccard(documents, texts, empty):
    rows = documents.select("doc_id", fingerprints.fingerprint("text", 512).alias("f"))
    pairs = rows.join(rows.select(F.col("doc_id").alias("other"), F.col("f").alias("g")), F.col("other").isin(1, 10, 12, 5))
    for r in pairs.select("doc_id", "other", fingerprints.likeness("f", "g").alias("near")).collect():
        a, b = (collections.Counter((texts[r[c]] or "").encode().split()) for c in ("doc_id", "other"))
        exact = (a & b).total() / (a | b).total() if a or b else 1.0
        assert r["near"] == pytest.approx(exact, abs=0.1)
    assert empty.select(fingerprints.fingerprint("text")).collect() == []


def earliest_similar_lines(texts) -> dict[tuple[int, int], tuple[int, int]]:
    """Brute force: the first earlier line with at least four fifths of the words in common, for each line that has one."""
    earlier, found = [], {}
    for doc_id, text in sorted(texts.items()):
        for number, line in enumerate((text or "").encode().split(b"\n")):
            mine = set(line.split())
            if mine:
                same = next((place for place, other in earlier if len(mine & other) >= 0.8 * len(mine | other)), None)
                if same:
                    found[doc_id, number] = same
                earlier.append(((doc_id, number), mine))
    return found


def similar_line_classes(texts) -> dict[tuple[int, int], tuple[int, int]]:
    """Brute force: the earliest line that each line with words reaches over pairs with four fifths of the words in common."""
    sets = {(d, n): set(line.split()) for d, text in texts.items() for n, line in enumerate((text or "").encode().split(b"\n")) if line.split()}
    found = {}
    for place in sorted(sets):
        if place not in found:
            found[place], open_places = place, [place]
            while open_places:
                mine = sets[open_places.pop()]
                near = [p for p, other in sets.items() if p not in found and len(mine & other) >= 0.8 * len(mine | other)]
                found |= dict.fromkeys(near, place)
                open_places += near
    return found


def test_copied_passages(documents, texts, empty):
    seen, wanted = {}, {}
    for doc_id, text in sorted(texts.items()):
        split = (text or "").encode().split()
        windows = [tuple(split[i:i + 50]) for i in range(len(split) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        seen |= {w: doc_id for w in windows}
        wanted[doc_id] = (len(split), len(gone), b" ".join(w for i, w in enumerate(split) if i not in gone).decode())
    spans = substrings.copied_spans(documents)
    left = documents.join(spans, "doc_id", "left").select("doc_id", substrings.without_spans("text", "spans").alias("left"))
    assert {r["doc_id"]: tuple(r["left"]) for r in left.collect()} == wanted
    assert substrings.copied_spans(empty).collect() == []


def test_preferences(spark):
    turn = lambda role, text: (role, text)
    shared = [turn("user", "q"), turn(None, None)]
    rows = [(1, [*shared, turn("assistant", "good")], [*shared, turn("assistant", "bad"), turn("user", "why")]),
            (2, shared, shared), (3, None, shared), (4, [], []), (5, shared, [*shared, turn("assistant", "more")])]
    kind = "array<struct<role: string, text: string>>"
    found = {r["id"]: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {kind}, rejected {kind}")).collect()}
    assert {i: r["prompt_turns"] for i, r in found.items()} == {1: 2, 2: 2, 3: 0, 4: 0, 5: 2}
    for number, chosen, rejected in rows:
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            whole = "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns or [])
            assert found[number]["prompt"] + "".join(s["text"] for s in found[number][side]) == whole
    assert [s["text"] for s in found[1]["rejected"] if s["trained"]] == ["bad<|im_end|>\n"]


def test_vector_search(spark):
    draw = np.random.default_rng(5)
    points = [(int(i), [float(x) for x in draw.integers(-9, 9, 4)]) for i in range(300)] + [(300 + i, [8.0, 8.0]) for i in range(90)]
    vectors = spark.createDataFrame(points, "vec_id long, values array<double>")
    queries = vectors.where("vec_id % 40 = 0")
    found = vector_search.top_products(vectors, queries, annulus_rows=16, pivots=5, query_rows=3).collect()
    wanted = []
    for i, q in points:
        if i % 40 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(q, v))), j) for j, v in points if j != i)
            wanted += [(i, n, j, -s) for n, (s, j) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == wanted
    assert len(vector_search.top_products(vectors.limit(2), vectors.limit(2)).collect()) == 2
    assert vector_search.top_products(vectors.limit(0), queries.limit(0)).collect() == []
    big = np.array([[2.0**40, 1.0]])
    assert vector_search._products(big, big[:, ::-1])[0, 0] == 2**41


def test_language_model(documents, texts, empty):
    model = language_model.train(documents.where("doc_id > 2"))
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if i > 2 for w in t)
    pairs = collections.Counter(p for i, t in tokens.items() if i > 2 for p in zip([0, *t], t))
    contexts, seen, freed = collections.Counter(w for _, w in pairs), collections.Counter(), collections.Counter()
    pair_off, word_off = (0, *model.pair_discounts), (0, *model.word_discounts)
    for (before, _), n in pairs.items():
        seen[before] += n
        freed[before] += pair_off[min(n, 3)]
    rest = sum(word_off[min(n, 3)] for n in contexts.values()) / len(pairs)

    def chance(before, word):
        low = (contexts[word] - word_off[min(contexts[word], 3)]) / len(pairs) + rest / (len(counts) + 1)
        if before not in seen:
            return low
        return (pairs[before, word] - pair_off[min(pairs[before, word], 3)] + freed[before] * low) / seen[before]

    assert sum(chance(b"ba", w) for w in [*counts, "unknown"]) == pytest.approx(1)
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    found = {r["doc_id"]: r["s"] for r in documents.select("doc_id", language_model.score("text", model).alias("s")).collect()}
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))) for w in t)
        assert found[i]["n_tokens"] == len(t) and found[i]["n_known"] == sum(w in counts for w in t)
        assert found[i]["base_score"] == pytest.approx(base)
        assert found[i]["score"] == pytest.approx(sum(math.log10(chance(b, w)) for b, w in zip([0, *t], t)))
    nothing = language_model.train(empty)
    assert documents.select(language_model.score("text", nothing)["score"].alias("s")).agg(F.max("s")).first()[0] == 0
    assert empty.select(language_model.score("text", model)).collect() == []


@pytest.mark.parametrize("order", [3, 4])
def test_language_model_of_higher_order(documents, texts, order):
    model = language_model.train(documents.where("doc_id > 2"), order)
    tokens = {i: ["<", *(t or "").encode().lower().split(), ">"] for i, t in texts.items()}
    levels = {order: collections.Counter()}
    for i, t in tokens.items():
        levels[order].update(tuple(t[j - order + 1:j + 1]) for j in range(order - 1, len(t)) if i > 2)
    for n in range(order - 1, 0, -1):  # different words before; what begins a text keeps its count
        levels[n] = collections.Counter(g[1:] for g in levels[n + 1])
        if n > 1:
            levels[n].update(tuple(t[:n]) for i, t in tokens.items() if i > 2 and len(t) >= n)
    off = dict(enumerate([(0, *model.word_discounts), *((0, *d) for d in model.gram_discounts)], 1))
    seen, freed = collections.Counter(), collections.Counter()
    for n, grams in levels.items():
        for g, count in grams.items():
            seen[n, g[:-1]] += count
            freed[n, g[:-1]] += off[n][min(count, 3)]

    def chance(gram):
        n, total = len(gram), seen[len(gram), gram[:-1]]
        low = chance(gram[1:]) if n > 1 else 1 / (len(levels[1]) + 1)
        return (levels[n][gram] - off[n][min(levels[n][gram], 3)] + freed[n, gram[:-1]] * low) / total if total else low

    history = tuple(tokens[10][5:4 + order])
    assert sum(chance((*history, *w)) for w in [*levels[1], ("unknown",)]) == pytest.approx(1)
    found = {r["doc_id"]: r["s"] for r in documents.select("doc_id", language_model.score("text", model)["score"].alias("s")).collect()}
    for i, t in tokens.items():
        assert found[i] == pytest.approx(sum(math.log10(chance(tuple(t[max(0, j - order + 1):j + 1]))) for j in range(1, len(t))))
