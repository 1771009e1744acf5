"""Whitened embeddings and the eigenvalue search against NumPy on small made-up vectors."""

import numpy as np
import pytest

from tablekit.llm.spectrum import count_above, leading_eigenpairs, tridiagonal
from tablekit.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


@pytest.mark.parametrize("matrix", [
    np.eye(5), np.diag([3.0, 3, 1, 0]), np.zeros((3, 3)), np.ones((4, 4)), np.array([[0.0, 1], [1, 0]]),
    np.diag([1, 1 + 1e-13, 1, 0.5]), np.cov(np.random.default_rng(3).standard_normal((40, 90))), np.array([[2.0]]),
])
def test_eigenpairs_and_counts(matrix):
    values, vectors = leading_eigenpairs(matrix, 4)
    true = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, true[:4], atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-12)
    for shift in (-0.3, 0.21, 0.77, 2.5):
        assert count_above(tridiagonal(matrix), shift) == (true > shift).sum()


def vectors(spark, rows):
    """Rows with two more columns whose names the result uses itself."""
    return spark.createDataFrame([(i, v, 7, "extra") for i, v in rows], SCHEMA)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    good = [(i, (rng.standard_normal(6) * [4, 1, 2, 1, 0.5, 3]).tolist()) for i in range(60)]
    good += [(100 + i, good[3][1]) for i in range(30)] + [(3, good[3][1]), (None, good[9][1])]
    bad = [(201, None), (202, []), (203, [None] * 6), (204, [float("nan")] + [0.0] * 5),
           (205, [float("inf")] * 6), (206, [1.0, 2.0])]
    found = whiten(vectors(spark, good + bad)).toPandas()

    x = np.floor(256 * np.array([v for _, v in good], np.float32).astype(float))
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(good)
    assert set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-12
    exact = sorted(int(((n * row - fit.sum(axis=0)) ** 2).sum()) for row in x)
    for component, rows in found.groupby("component"):
        assert sorted(map(int, rows["deviation"])) == exact
        value, direction = values[-component], directions[:, -component]
        assert np.allclose(rows["explained"], value / values.sum())
        placed = (x - fit.mean(axis=0)) @ direction / np.sqrt(value)
        by_deviation = dict(zip(map(int, rows["deviation"]), rows["whitened"], strict=True))
        mine = np.array([by_deviation[int(((n * row - fit.sum(axis=0)) ** 2).sum())] for row in x])
        assert np.allclose(mine, placed) or np.allclose(mine, -placed)


def test_vectors_that_do_not_vary_and_none_at_all(spark):
    assert whiten(vectors(spark, [])).collect() == []
    assert whiten(vectors(spark, [(1, None)])).collect() == []
    same = whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, int(r.deviation), r.whitened, r.explained) for r in same] == [(1, 0, None, 0.0)] * 4


def test_very_large_entries_stay_exact(spark):
    found = whiten(vectors(spark, [(1, [2.0**30]), (2, [0.0])])).collect()
    assert {int(r.deviation) for r in found} == {(2**38) ** 2}
    assert sorted(r.whitened for r in found) == [-1.0, 1.0]
