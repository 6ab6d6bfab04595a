"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The factors L D Lᵀ of a shifted matrix have as many negative pivots as there are eigenvalues below the
shift. Such counts close an interval around each leading eigenvalue, Rayleigh quotient iteration
then finds it to full precision, and two more counts certify that it has the number it was sought by.
"""

from __future__ import annotations

import numpy as np

#: Largest growth is least where 1 x 1 pivots are at least this part of the largest entry off the diagonal (Bunch and Parlett).
PIVOT_SHARE = (1 + 17 ** 0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are less than ``shift``: the negative pivots of L D Lᵀ with complete pivoting."""
    rest, below = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        at = int(np.argmax(sizes.diagonal()))
        pivots = [at]
        largest = sizes[at, at]
        np.fill_diagonal(sizes, 0)
        row, column = divmod(int(np.argmax(sizes)), len(rest))
        if largest < PIVOT_SHARE * sizes[row, column]:
            pivots = [row, column]
        elif largest == 0:
            break
        block = rest[np.ix_(pivots, pivots)]
        below += 1 if len(pivots) == 2 else int(block[0, 0] < 0)
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return below


def _refine(matrix: np.ndarray, near: float, known: np.ndarray, accuracy: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the eigenvalue guess ``near``, at right angles to the ``known`` vectors.

    The equations have the known vectors' eigenvalues moved far below all others. Else, where one equals the sought one, the
    solution may be a known vector, of which nothing is left at right angles."""
    apart = matrix - 2 * np.trace(matrix) * known @ known.T
    vector = np.random.default_rng(0).standard_normal(len(matrix))
    value = near
    for step in range(60):
        try:
            vector = np.linalg.solve(apart - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(apart - (value + accuracy) * np.eye(len(matrix)), vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= accuracy:
            return quotient, vector
        # Two steps at the fixed guess turn the vector towards the sought one; then the quotient leads on.
        value = near if step < 2 else quotient
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues that do not differ from zero by more than rounding are left out, so there may be fewer.
    Equal eigenvalues get any vectors at right angles.
    """
    size = len(matrix)
    trace = float(np.trace(matrix))
    values, vectors = np.zeros(0), np.zeros((size, 0))
    if not trace > 0:
        return values, vectors
    accuracy = trace * size * np.finfo(float).eps
    counts: dict[float, int] = {-accuracy: size, trace * (1 + 1e-9): 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = size - count_below(matrix, shift)
        return counts[shift]

    for number in range(1, min(count, size) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            alone = counts[low] == number and counts[high] == number - 1
            if high - low <= 4 * accuracy:
                value, vector = _refine(matrix, (low + high) / 2, vectors, accuracy)
                break
            if alone:
                value, vector = _refine(matrix, (low + high) / 2, vectors, accuracy)
                if low - accuracy <= value <= high + accuracy and above(value - 2 * accuracy) >= number > above(value + 2 * accuracy):
                    break
            above((low + high) / 2)
        if value <= 10 * accuracy:
            break
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors
