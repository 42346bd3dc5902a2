"""Vector operators against plain numpy, on small vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shipwatch.llm import jobs, vector_forest, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, values string"


def folder_of(spark, tmp_path, vectors) -> str:
    """A folder with an embeddings table that has extra columns, one of them with a clashing name."""
    rows = [(i, v, None, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def odd_vectors(seed: int, count: int, width: int) -> list:
    """Random vectors with repeated rows, unusable ones and a shorter one."""
    draw = np.random.default_rng(seed)
    plain = (draw.normal(size=(count, width)) * np.linspace(1, 2, width)).astype(np.float32).tolist()
    return plain + plain[:5] * 3 + [None, [None] + plain[0][1:], [float("nan")] * width, [float("inf")] * width, plain[1][:-1]]


def sound(vectors, width):
    return {i: np.array(list(v) + [0.0] * (width - len(v))) for i, v in enumerate(vectors)
            if v is not None and None not in v and np.isfinite(v).all()}


def test_whitening_equals_a_full_decomposition(spark, tmp_path):
    vectors = odd_vectors(1, 300, 20)
    found = jobs.whitened_embeddings(spark, folder_of(spark, tmp_path, vectors)).toPandas().sort_values(["vec_id", "component"])
    kept = sound(vectors, 20)
    x = np.floor(64 * np.stack(list(kept.values()))) + 1e6
    fitted = np.unique(x, axis=0)
    values, columns = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - fitted.mean(0)) @ columns[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    assert found.vec_id.unique().tolist() == list(kept)
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(-1, 16)), np.abs(expected), atol=1e-9)
    assert np.allclose(found.explained[:16], values[::-1][:16] / values.sum(), rtol=1e-9)
    whole, total = x.astype(np.int64), fitted.astype(np.int64).sum(0)
    assert found.deviation.tolist() == np.repeat(((len(fitted) * whole - total)**2).sum(1), 16).tolist()
    assert found.n.unique().tolist() == [len(fitted)] and found.identity_error.max() < 1e-12


def test_eigenpairs_of_a_large_matrix_with_close_eigenvalues():
    draw = np.random.default_rng(3)
    basis = np.linalg.qr(draw.normal(size=(400, 400)))[0]
    values = np.sort(np.r_[5, 5 - 1e-3, 5 - 2e-3, draw.uniform(0, 3, 397)])[::-1]
    matrix = (basis * values) @ basis.T
    found, vectors = whitening.leading_eigenpairs(lambda columns: matrix @ columns, 400, 6)
    assert np.allclose(found, values[:6], atol=1e-12)
    assert np.allclose(np.abs((vectors * basis[:, :6]).sum(0)), 1, atol=1e-10)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 4, [[]]])
def test_tables_without_variance_have_no_components(spark, tmp_path, vectors):
    assert jobs.whitened_embeddings(spark, folder_of(spark, tmp_path, vectors)).count() == 0


def clustered_vectors(count: int, width: int) -> list:
    """Vectors around some centres, a third of them nearly equal, with repeated and unusable rows."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(count // 40, width))
    plain = centres[draw.integers(0, len(centres), count)] + 0.4 * draw.normal(size=(count, width))
    plain[::3] = centres[0] + 0.02 * draw.normal(size=(len(plain[::3]), width))
    plain = plain.astype(np.float32).tolist()
    return plain + plain[:3] * 30 + [None, [None] * width, [0.0] * width, [float("nan")] * width]


@pytest.mark.parametrize("group_rows", [50_000, 300])
def test_forest_finds_most_true_neighbours(spark, tmp_path, monkeypatch, group_rows):
    vectors = clustered_vectors(2000, 24)
    monkeypatch.setattr(vector_forest.nearest_vectors, "__defaults__", (20, 0.95, 256, group_rows))
    found = jobs.nearest_embeddings(spark, folder_of(spark, tmp_path, vectors)).toPandas().sort_values(["query_id", "rank"])
    kept = {i: x for i, x in sound(vectors, 24).items() if x.any()}
    ids, matrix = np.array(list(kept)), np.stack(list(kept.values())).astype(np.float64)
    asked = [i for i in kept if i % 20 == 0]
    assert found.groupby("query_id")["rank"].apply(list).to_dict() == {i: list(range(1, 21)) for i in asked}
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = np.where(ids == query, -np.inf, matrix @ kept[query])
        best = ids[np.lexsort((ids, -scores))[:20]]
        hits += len(set(best) & set(rows.vec_id))
        assert np.allclose(rows.score, [kept[query] @ kept[i] for i in rows.vec_id]) and query not in set(rows.vec_id)
        assert list(zip(-rows.score, rows.vec_id)) == sorted(zip(-rows.score, rows.vec_id))
    assert hits / (20 * len(asked)) >= 0.9


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None, [0.0, 0.0]], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 4, 3)])
def test_forest_of_few_vectors_returns_all_there_are(spark, tmp_path, vectors, rows):
    assert jobs.nearest_embeddings(spark, folder_of(spark, tmp_path, vectors)).count() == rows
