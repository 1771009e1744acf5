"""Singular value decomposition of a sparse rating matrix, its factors and its low-rank rebuild.

The matrix A is kept in long form ``(user_id, item_id, rating)``; absent cells are 0. Rows are
users and columns are items. The right singular vectors V come from a block Lanczos method
(Golub and Underwood, "The block Lanczos method for computing eigenvalues", 1977): a block of
random vectors is multiplied by AᵀA again and again, and V is the best fit within all blocks so
far. A, the blocks and V are tables. Only products between the few columns of the blocks reach
the driver, and their number does not grow with A. Singular values, left vectors and the rebuild
follow from A·V.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors in a block beyond those that are asked for; more of them save rounds.
SPARE_VECTORS = 14
#: Rounds end when AᵀA·v is a multiple of v, up to this share of the greatest eigenvalue.
TOLERANCE = 1e-8
#: A direction whose squared length is a smaller share of the block's is rounding error.
NO_DIRECTION = 1e-12
# Share of the greatest singular value that is rounding error, and the least share with usable vectors.
ROUNDING, SMALLEST = 1e-10, 1e-4


def _times(cells: DataFrame, vectors: DataFrame, over: str, to: str, count: int, value: str, out: str) -> DataFrame:
    """The matrix, or its transpose, times the ``count`` vectors in column ``v``."""
    sums = [F.sum(F.col(value) * F.col("v")[j]) for j in range(count)]
    return cells.join(vectors, over).groupBy(to).agg(F.array(*sums).cast("array<double>").alias(out))


def _after(rows: pd.DataFrame, steps: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The basis ``q`` of some items, and their block ``w`` after each step ``(w - q·c)·m``."""
    q, w = np.stack(rows["q"]), np.stack(rows["w"])
    for c, m in steps:
        w = (w - q @ c) @ m
    return q, w


def _products(table: DataFrame, steps: list, size: int, new: int) -> tuple[np.ndarray, np.ndarray]:
    """qᵀw and wᵀw over all items, for ``size`` vectors in the basis and ``new`` in the block."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + new, new))
        for rows in batches:
            if len(rows):
                q, w = _after(rows, steps)
                total += np.hstack([q, w]).T @ w
        yield pd.DataFrame({"cell": np.arange(total.size), "x": total.ravel()})

    sums = table.select("q", "w").mapInPandas(add, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x"))
    found, total = sums.toPandas(), np.zeros((size + new) * new)
    total[found["cell"]] = found["x"]
    total = total.reshape(size + new, new)
    return total[:size], total[size:]


def _orthonormal(known: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step that takes the basis out of a block and makes the rest orthonormal."""
    lengths, turned = np.linalg.eigh(squares - known.T @ known)
    real = lengths > NO_DIRECTION * np.trace(squares)
    return known, turned[:, real] / np.sqrt(lengths[real])


def _extended(table: DataFrame, known: np.ndarray, squares: np.ndarray) -> tuple[DataFrame, int]:
    """The basis with what is new in the block behind it, and its size.

    The step is made twice, because rounding leaves the first result slightly askew.
    """
    steps = [_orthonormal(known, squares)]
    steps.append(_orthonormal(*_products(table, steps, len(known), steps[0][1].shape[1])))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"item_id": rows["item_id"], "q": list(np.hstack(_after(rows, steps)))})

    basis = table.select("item_id", "q", "w").mapInPandas(extend, "item_id string, q array<double>")
    return basis, len(known) + steps[1][1].shape[1]


def right_vectors(cells: DataFrame, k: int, value: str = "rating") -> tuple[DataFrame, int]:
    """``(item_id, v)`` with each item's entries in the leading right singular vectors, and
    how many vectors there are: ``k``, or fewer where the matrix is narrower."""
    new = k + SPARE_VECTORS
    random = F.array(*[F.xxhash64("item_id", F.lit(j)) / F.lit(2.0**63) for j in range(new)])
    start = cells.select("item_id").distinct().select(
        "item_id", F.array().cast("array<double>").alias("q"), random.alias("w")).checkpoint()
    basis, size = _extended(start, *_products(start, [], 0, new))
    first, fitted = 0, np.zeros((0, 0))
    while True:
        # The last block starts at ``first``; ``fitted`` is qᵀ·AᵀA·q.
        last = basis.select("item_id", F.slice("q", first + 1, size - first).alias("v"))
        users = _times(cells, last, "item_id", "user_id", size - first, value, "v")
        block = _times(cells, users, "user_id", "item_id", size - first, value, "w")
        table = basis.join(block, "item_id").checkpoint()
        known, squares = _products(table, [], size, size - first)
        fitted = np.pad(fitted, (0, size - first))
        fitted[first:] = known.T
        fitted[:, first:] = known
        values, turned = np.linalg.eigh(fitted)
        best = turned[:, ::-1][:, :k]
        error = ((squares - known.T @ known) @ best[first:] * best[first:]).sum(axis=0)
        if error.max(initial=0) <= (TOLERANCE * values.max(initial=0)) ** 2:
            break
        basis, longer = _extended(table, known, squares)
        if longer == size:
            break
        first, size = size, longer

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"item_id": rows["item_id"], "v": list(np.stack(rows["q"]) @ best)})

    return basis.mapInPandas(fit, "item_id string, v array<double>").checkpoint(), best.shape[1]


def projected_users(cells: DataFrame, vectors: DataFrame, count: int, value: str = "rating") -> DataFrame:
    """A·V as ``(user_id, us)``: left singular vectors times their singular values."""
    return _times(cells, vectors, "item_id", "user_id", count, value, "us")


def _lengths(users: DataFrame, count: int) -> list[float]:
    """The length of each column of A·V, which is its singular value.

    Lengths within rounding error of the greatest one are 0: the rank is lower.
    """
    if not count:
        return []
    found = [x or 0.0 for x in users.agg(*[F.sqrt(F.sum(F.col("us")[j] * F.col("us")[j])) for j in range(count)]).first()]
    return [x if x > ROUNDING * max(found) else 0.0 for x in found]


def singular_values(cells: DataFrame, k: int = 10, value: str = "rating") -> DataFrame:
    """The ``k`` largest singular values as ``(component, singular_value)``.

    Components run 1 .. min(k, rows, columns), with zeros where the rank is lower.
    """
    vectors, count = right_vectors(cells, k, value)
    found = sorted(_lengths(projected_users(cells, vectors, count, value), count), reverse=True)
    shape = cells.agg(F.count_distinct("user_id"), F.count_distinct("item_id")).first()
    found = (found + [0.0] * k)[: min(k, *shape)]
    return cells.sparkSession.createDataFrame(list(enumerate(found, 1)), "component int, singular_value double")


def factors(cells: DataFrame, k: int = 10, value: str = "rating") -> tuple[DataFrame, DataFrame]:
    """Left and right singular vectors as ``(id, component, singular_value, value)`` tables.

    Components below ``SMALLEST`` of the greatest singular value are left out of both: their
    left vectors would be mostly rounding error.
    """
    vectors, count = right_vectors(cells, k, value)
    users = projected_users(cells, vectors, count, value).checkpoint()
    found = _lengths(users, count)
    order = sorted((j for j in range(count) if found[j] > SMALLEST * max(found)), key=lambda j: -found[j])

    def table(rows: DataFrame, key: str, entries: str, scaled: bool) -> DataFrame:
        parts = F.array(*[
            F.struct(F.lit(i).alias("component"), F.lit(found[j]).alias("singular_value"),
                     (F.col(entries)[j] / (found[j] if scaled else 1.0)).alias("value"))
            for i, j in enumerate(order, 1)
        ]).cast("array<struct<component:int,singular_value:double,value:double>>")
        return rows.select(F.col(key).alias("id"), F.inline(parts))

    return table(users, "user_id", "us", True), table(vectors, "item_id", "v", False)


def low_rank_cells(cells: DataFrame, k: int = 2, value: str = "rating") -> DataFrame:
    """The best rank-``k`` approximation A·V·Vᵀ at every stored cell:
    ``(user_id, item_id, rating, approx)``."""
    vectors, count = right_vectors(cells, k, value)
    base = cells.select("user_id", "item_id", F.col(value).alias("rating"))
    joined = base.join(vectors, "item_id").join(projected_users(base, vectors, count), "user_id")
    approx = F.aggregate(F.zip_with("us", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return joined.select("user_id", "item_id", "rating", approx.alias("approx"))
