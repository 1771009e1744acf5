"""Leading eigenvalues of a symmetric matrix, each found and numbered by counting."""

from __future__ import annotations

import numpy as np

#: Relative size of the rounding errors that a count of eigenvalues has to allow for.
_SLACK = 64 * np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    rest = np.array(matrix, float)
    side = np.zeros(max(len(rest) - 1, 0))
    for i in range(len(rest) - 2):
        mirror = rest[i + 1 :, i].copy()
        side[i] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= side[i]
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            part = rest[i + 1 :, i + 1 :]
            pull = part @ mirror
            pull -= (mirror @ pull) * mirror
            part -= 2 * (np.outer(mirror, pull) + np.outer(pull, mirror))
    if len(side):
        side[-1] = rest[-1, -2]
    return np.diag(rest).copy(), side


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie above ``shift``.

    The shifted matrix is factored into L D L'. By Sylvester's law of inertia it has as many
    positive eigenvalues as D has positive entries. A zero pivot counts as a tiny negative one.
    """
    main, side = form
    above, pivot, square = 0, 1.0, 0.0
    for entry, beside in zip(main.tolist(), [*side.tolist(), 0.0], strict=True):
        pivot = entry - shift - square / pivot
        above += pivot > 0
        pivot = pivot if abs(pivot) > 1e-290 else -1e-290
        square = beside * beside
    return above


def _converged(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors ``found``.

    Each step takes the last quotient as its shift, which triples the right digits. It ends once
    the residual no longer halves.
    """
    error = np.inf
    best = shift, vector
    while True:
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + _SLACK) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        shift = float(vector @ matrix @ vector)
        left = float(np.linalg.norm(matrix @ vector - shift * vector))
        if left < error:
            best = shift, vector
        if left >= error / 2:
            return best
        error = left


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues in falling order and their unit vectors, one per row.

    Counts at shifts slice the spectrum until an interval holds the wanted eigenvalue alone, or
    equal ones that rounding can't tell apart. The iteration starts from its middle. Its result
    stands only if the counts on both sides give it the wanted number; otherwise the interval is
    halved again.
    """
    matrix = np.asarray(matrix, float)
    count = min(count, len(matrix))
    scale = np.abs(matrix).sum(axis=1).max() if matrix.size else 0.0
    if not scale:
        return np.zeros(count), np.eye(len(matrix))[:count]
    matrix = matrix / scale
    form = tridiagonal(matrix)
    values, vectors = np.zeros(count), np.zeros((0, len(matrix)))
    for number in range(1, count + 1):
        low, high, below, above = -1 - _SLACK, 1 + _SLACK, len(matrix), 0
        start = np.random.default_rng(number).standard_normal(len(matrix))
        while True:
            alone = below == number and above == number - 1
            if alone or high - low < _SLACK:
                value, vector = _converged(matrix, (low + high) / 2, start, vectors)
                if count_above(form, value + _SLACK) < number <= count_above(form, value - _SLACK):
                    break
                if high - low < _SLACK:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            middle = (low + high) / 2
            found = count_above(form, middle)
            if found >= number:
                low, below = middle, found
            else:
                high, above = middle, found
        values[number - 1] = value * scale
        vectors = np.vstack([vectors, vector])
    return values, vectors
