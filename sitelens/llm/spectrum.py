"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

Factoring the matrix minus a shift into L D Lᵀ tells how many eigenvalues lie
above the shift: as many as D has positive ones.  Such counts close in on one
eigenvalue at a time, Rayleigh quotient iteration then converges to it, and
the counts at both ends of its interval prove its place in the order.
"""

from __future__ import annotations

import numpy as np

PIVOT = (1 + 17**0.5) / 8  # keeps the factors small, whichever pivots are chosen
EPSILON = np.finfo(float).eps


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive."""
    rest, positive = matrix.astype(float), 0
    while len(rest):
        column = abs(rest[:, 0])
        column[0] = 0
        far, width = int(column.argmax()), 1
        if abs(rest[0, 0]) < PIVOT * column[far]:
            row = abs(rest[far])
            row[far] = 0
            if abs(rest[0, 0]) * row.max() < PIVOT * column[far] ** 2:
                width = 1 if abs(rest[far, far]) >= PIVOT * row.max() else 2
                swapped = [width - 1, far]
                rest[swapped] = rest[swapped[::-1]]
                rest[:, swapped] = rest[:, swapped[::-1]]
        pivot, side = rest[:width, :width], rest[width:, :width]
        # a pivot of two rows has a negative determinant, so one eigenvalue of each sign
        positive += int(width == 2 or pivot[0, 0] > 0)
        rest = rest[width:, width:]
        if side.any():
            rest -= side @ np.linalg.solve(pivot, side.T)
    return positive


def _orthonormal(vectors: np.ndarray, found: np.ndarray) -> np.ndarray:
    for _ in range(2):  # once more for what rounding left
        vectors = np.linalg.qr(vectors - found @ (found.T @ vectors))[0]
    return vectors


def _nearest(matrix: np.ndarray, shift: float, vectors: np.ndarray) -> np.ndarray:
    """One step of inverse iteration towards the eigenvalues next to ``shift``."""
    size = len(matrix)
    try:
        return np.linalg.solve(matrix - shift * np.eye(size), vectors)
    except np.linalg.LinAlgError:  # the shift is an eigenvalue
        return _nearest(matrix, shift + size * EPSILON * (abs(shift) or 1), vectors)


def _refine(matrix: np.ndarray, low: float, high: float, start: np.ndarray, found: np.ndarray,
            noise: float) -> tuple[float, np.ndarray] | None:
    """The eigenpair of the interval by Rayleigh quotient iteration; None if it goes elsewhere."""
    shift, vector = (low + high) / 2, start
    for _ in range(3):
        vector = _orthonormal(_nearest(matrix, shift, vector), found)
    best = np.inf
    while True:
        value = float((vector.T @ matrix @ vector)[0, 0])
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if not low < value < high:
            return None
        if error <= noise or error > best / 2:
            # an eigenvalue lies within ``error``: surely the one of this interval?
            return (value, vector) if low < value - error and value + error < high else None
        best = error
        vector = _orthonormal(_nearest(matrix, value, vector), found)


def leading_eigenpairs(matrix: np.ndarray, most: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues over ``least``, falling, and their unit vectors.

    Vectors of equal eigenvalues are any orthonormal ones of their space.
    """
    size = len(matrix)
    bound = float(abs(matrix).sum(axis=1).max(initial=0)) * 1.01  # no eigenvalue is larger
    noise = max(size, 8) * EPSILON * bound
    counts = {bound: 0, least: positive_eigenvalues(matrix - least * np.eye(size))} if bound > least else {least: 0}
    start = np.random.default_rng(0).standard_normal((size, size))
    values, found = [], np.zeros((size, 0))
    while len(values) < min(most, counts[least]):
        done = len(values)
        high = min(shift for shift, above in counts.items() if above <= done)
        low = max(shift for shift, above in counts.items() if above > done)
        middle, within = (low + high) / 2, counts[low] - done
        if high - low <= 4 * noise or not low < middle < high:  # equal as far as rounding can tell
            vectors = start[:, :within]
            for _ in range(4):
                vectors = _orthonormal(_nearest(matrix, middle, vectors), found)
            values += [middle] * within
            found = np.column_stack([found, vectors])
            continue
        pair = _refine(matrix, low, high, start[:, :1], found, noise) if within == 1 else None
        if pair:
            values.append(pair[0])
            found = np.column_stack([found, pair[1]])
        else:
            counts[middle] = positive_eigenvalues(matrix - middle * np.eye(size))
    return np.array(values[:most]), found[:, :most]
