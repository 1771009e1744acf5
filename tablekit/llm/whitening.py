"""Whitening of embeddings: leading principal components, each scaled to variance one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.spectrum import leading_eigenpairs
from tablekit.llm.text import stage

#: Entries up to this size can be squared and summed as 64-bit integers.
_SMALL = 1 << 24


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit_whitening` learns. All fields are bounded by the dimension of the vectors."""

    n: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(total) / self.n for total in self.sums])

    @property
    def weights(self) -> np.ndarray:
        """One column per component; null (NaN) where the vectors don't vary."""
        varies = self.variances > len(self.sums) * np.finfo(float).eps * self.trace
        return (self.components / np.sqrt(np.where(varies, self.variances, np.nan))[:, None]).T


def _matrix(vectors: pd.Series, dimension: int) -> np.ndarray:
    """The vectors as rows; Python integers where 64 bits could overflow in sums of squares."""
    x = np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, dimension), np.int64)
    return x if np.abs(x.astype(float)).max(initial=0) < _SMALL else x.astype(object)


def whole_steps(df: DataFrame, vec_id: str, vector: str, steps: int) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers of ``1 / steps``.

    Rows go whose vector is null or empty, or holds a null, NaN or infinite entry.
    """
    entry = F.col(vector).cast("array<double>")
    bad = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad).select(
        F.col(vec_id).alias("vec_id"), F.transform(entry, lambda c: F.floor(c * steps)).alias("x"))


def _cross_products(fit: DataFrame, mean: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over all rows of ``y' y`` for ``y = (x - mean) weights``, added up by Spark."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((weights.shape[1],) * 2)
        for batch in batches:
            y = (_matrix(batch["x"], len(mean)).astype(float) - mean) @ weights
            total += y.T @ y
        yield pd.DataFrame({"i": np.arange(len(total)), "products": list(total)})

    parts = fit.select("x").mapInPandas(multiply, "i int, products array<double>")
    summed = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(
        F.sum("product").alias("product")).toPandas()
    out = np.zeros((weights.shape[1],) * 2)
    out[summed["i"], summed["j"]] = summed["product"]
    return out


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Learn from the vectors in column ``x``, each of which counts once; None if there is none.

    The covariance is centred before multiplying and added up by task. Only sums the size of the
    dimension and the matrix of covariances reach the driver, however many rows there are.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = _matrix(batch["x"], 0).sum(axis=0)
            yield pd.DataFrame({"i": np.arange(len(sums)), "n": len(batch), "total": [Decimal(int(s)) for s in sums]})

    sums = fit.mapInPandas(add, "i int, n long, total decimal(38,0)").groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], tuple(int(row["total"]) for row in sums)
    mean = np.array([float(total) / n for total in totals])
    covariance = _cross_products(fit, mean, np.eye(len(mean))) / n
    variances, vectors = leading_eigenpairs((covariance + covariance.T) / 2, components)
    fitted = Whitening(n, totals, variances, vectors, float(np.trace(covariance)), 0.0)
    used = fitted.weights[:, ~np.isnan(fitted.weights).any(axis=0)]
    error = 0.0
    if used.shape[1]:
        error = np.abs(_cross_products(fit, mean, used) / n - np.eye(used.shape[1])).max()
    return Whitening(n, totals, variances, vectors, fitted.trace, float(error))


def whiten(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = 4,
           steps: int = 256) -> DataFrame:
    """Coordinates of every vector along the leading principal components, with variance one.

    Entries are first rounded down to whole ``1 / steps``. Every distinct vector counts once in
    the fit, so repeated rows don't pull the components. One row per usable vector and component:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (decimal: sum over the dimensions of ``(n x - sum)**2``, exact, null beyond 38
    digits), ``whitened``, ``explained`` (share of all variance) and ``identity_error`` (how far
    the covariance of the whitened fit is from the identity).

    Rows without a usable vector go (see :func:`whole_steps`), and so do vectors of another length
    than most distinct ones (the longer of equally frequent lengths stays). ``whitened`` is null
    for a component along which the vectors don't vary. No usable vector gives an empty result.
    """
    x = whole_steps(df, vec_id, vector, steps)
    distinct = stage(x.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    same_length = F.size("x") == (usual["length"] if usual else 0)
    x = x.where(same_length)
    fitted = fit_whitening(distinct.where(same_length), components)
    schema = "deviation decimal(38,0), whitened array<double>"
    if fitted is None:
        fitted = Whitening(0, (), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    n, weights = fitted.n, fitted.weights if fitted.n else None
    sums, mean = np.array(fitted.sums, object), fitted.mean if n else None
    squares = int((sums * sums).sum()) if n else 0

    @F.pandas_udf(schema)
    def project(vectors: pd.Series) -> pd.DataFrame:
        rows = _matrix(vectors, len(sums))
        own = (rows * rows).sum(axis=1).astype(object)
        exact = n * n * own - 2 * n * (rows.astype(object) @ sums) + squares
        placed = (rows.astype(float) - mean) @ weights
        return pd.DataFrame({
            "deviation": [Decimal(int(v)) if v < 10**38 else None for v in exact],
            "whitened": [[None if np.isnan(w) else float(w) for w in row] for row in placed],
        })

    shares = fitted.variances / fitted.trace if fitted.trace else np.zeros(len(fitted.variances))
    explained = F.array(*[F.lit(float(share)) for share in shares]).cast("array<double>")
    placed = x.select("vec_id", project("x").alias("placed")).select(
        "vec_id", "placed.deviation", F.posexplode("placed.whitened").alias("i", "whitened"))
    return placed.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "i").alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
