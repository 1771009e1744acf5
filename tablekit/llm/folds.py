"""Splitting labelled rows by id and a small logistic regression, for the classifiers."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rows of this fold are never learned from, so that results on them can be measured.
HELD_OUT = 2


def fold(doc_id: str) -> Column:
    """One of four folds; a row without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4, F.lit(0))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton's method, with a little ridge so that they stay finite."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        hessian = (z.T * (p * (1 - p))) @ z + ridge * np.eye(len(w))
        w -= np.linalg.solve(hessian, z.T @ (p - y) + ridge * w)
    weights = w[:-1] / spread
    return weights, float(w[-1] - weights @ mean)


def chunks_of(rows: int) -> Callable:
    """Cuts each batch of rows that a task reads into parts of ``rows``, to bound memory."""
    def cut(batches):
        for batch in batches:
            for start in range(0, len(batch), rows):
                yield batch.iloc[start : start + rows]
    return cut
