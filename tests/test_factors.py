"""Singular values and vectors against NumPy, for low rank, wide and empty matrices."""

import numpy as np

from tablekit.operators import linalg


def long_form(spark, matrix):
    rows = [(f"u{i}", f"i{j}", float(x)) for i, row in enumerate(matrix) for j, x in enumerate(row) if x]
    return spark.createDataFrame(rows, "user_id string, item_id string, rating double")


def test_low_rank_matrix_has_zero_values(spark):
    rng = np.random.default_rng(5)
    matrix = rng.integers(1, 6, (30, 3)) @ rng.integers(1, 6, (3, 12))
    found = [r.singular_value for r in linalg.singular_values(long_form(spark, matrix)).orderBy("component").collect()]
    assert len(found) == 10 and found[3:] == [0.0] * 7
    assert np.allclose(found[:3], np.linalg.svd(matrix, compute_uv=False)[:3], rtol=1e-6)


def test_factors_rebuild_the_matrix(spark):
    matrix = np.random.default_rng(6).integers(0, 6, (25, 8)).astype(float)
    sides = []
    for rows, size in zip(linalg.factors(long_form(spark, matrix), 8), matrix.shape, strict=True):
        side = np.zeros((size, 8))
        for r in rows.collect():
            side[int(r.id[1:]), r.component - 1] = r.value
        sides.append(side)
    values = np.linalg.svd(matrix, compute_uv=False)
    left, right = sides
    assert np.allclose(left.T @ left, np.eye(8), atol=1e-6) and np.allclose(right.T @ right, np.eye(8), atol=1e-6)
    assert np.allclose(left * values @ right.T, matrix, atol=1e-6)


def test_wide_matrix_of_low_rank(spark):
    rng = np.random.default_rng(7)
    matrix = rng.integers(1, 6, (12, 3)) @ rng.integers(0, 3, (3, 5000))
    found = [r.singular_value for r in linalg.singular_values(long_form(spark, matrix)).orderBy("component").collect()]
    assert np.allclose(found[:3], np.linalg.svd(matrix, compute_uv=False)[:3], rtol=1e-6)
    assert found[3:] == [0.0] * 7


def test_no_cells_and_zero_cells(spark):
    empty = spark.createDataFrame([], "user_id string, item_id string, rating double")
    assert linalg.singular_values(empty).count() == 0
    assert linalg.low_rank_cells(empty).count() == 0
    zeros = spark.createDataFrame([("u", "i", 0.0), ("v", "i", 0.0), ("v", "j", 0.0)], empty.schema)
    assert [r.singular_value for r in linalg.singular_values(zeros).collect()] == [0.0, 0.0]
    assert [r.approx for r in linalg.low_rank_cells(zeros).collect()] == [0.0] * 3
