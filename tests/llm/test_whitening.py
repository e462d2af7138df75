"""Whitened embeddings against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from wharf.llm.jobs import whitened_embeddings
from wharf.llm.whitening import whiten

SCHEMA = "id int, embedding array<double>, n string"  # n is replaced


def expected(vectors: np.ndarray, components: int):
    """Steps of 1/256, the mean and covariance over different vectors."""
    x = np.floor(256 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviation = ((n * x - total) ** 2).sum(axis=1)
    return deviation, (x - total / n) @ axes / np.sqrt(values), values / (centred**2).sum(axis=1).mean()


def test_matches_eigenvectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.1]
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 300, axis=0)])
    rows = whiten(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA).repartition(5), components=3)
    rows = sorted(rows.collect(), key=lambda r: r.id)
    deviation, whitened, explained = expected(vectors, 3)
    assert [int(r.deviation) for r in rows] == deviation.tolist()
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign(got[0]), whitened * np.sign(whitened[0]), atol=1e-9)
    assert np.allclose(rows[0].explained, explained) and rows[0].n == 400 and rows[0].identity_error < 1e-9


def test_dependent_dimensions_leave_fewer_components(spark):
    data = [(i, [i / 4, i / 2, 1.0], "") for i in range(9)]
    rows = whiten(spark.createDataFrame(data, SCHEMA)).collect()
    assert {len(r.whitened) for r in rows} == {1} and rows[0].explained == pytest.approx([1])


def test_odd_rows(spark):
    odd = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    data = [(i, v, "old") for i, v in enumerate([*odd, [1.0, 2.0], [1.0, 2.0], [3.0], [-0.0, 1e300]])]
    rows = sorted(whiten(spark.createDataFrame(data, SCHEMA)).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [4, 5, 6, 7]
    assert rows[0].whitened == rows[1].whitened and {r.n for r in rows} == {3}
    assert rows[3].deviation is None


@pytest.mark.parametrize("vectors", [[], [[]], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_nothing_to_compare(spark, vectors):
    data = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    assert [(r.deviation, r.whitened) for r in whiten(data).collect()] == [(0, [])] * len(vectors)


def test_one_row_for_each_component(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(50, 5))
    data = [(i, v.tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(data, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    deviation, whitened, explained = expected(vectors.astype(np.float32).astype(float), 4)
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, k) for i in range(50) for k in range(1, 5)]
    for r in rows:
        assert r.deviation == deviation[r.vec_id]
        assert abs(r.whitened) == pytest.approx(abs(whitened[r.vec_id, r.component - 1]), abs=1e-9)
        assert r.explained == pytest.approx(explained[r.component - 1])
