"""Divide weighted numbers into bands whose members lie close together."""

from __future__ import annotations

import numpy as np


def band_starts(values: np.ndarray, weights: np.ndarray, bands: int) -> list[int]:
    """Where each of at most ``bands`` bands begins in the sorted, different ``values``.

    The sum of squared distances from the values to the weighted mean of their
    band is the smallest possible.
    """
    n = len(values)
    if not n:
        return []
    centred = values - np.average(values, weights=weights)
    weight, total, square = (np.concatenate([[0.0], np.cumsum(weights * centred**p)]) for p in (0, 1, 2))

    def costs(end: int, least: int) -> np.ndarray:
        """Of a band up to ``end``, for each beginning from ``least`` on."""
        begin = slice(least, end)
        return (square[end] - square[begin]) - (total[end] - total[begin])**2 / (weight[end] - weight[begin])

    best = np.array([0.0] + [costs(end, 0)[0] for end in range(1, n + 1)])
    chosen = []  # for each band after the first, its best beginning for each end
    for band in range(1, min(bands, n)):
        longer, begins = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for end in range(band + 1, n + 1):
            sums = best[band:end] + costs(end, band)
            begins[end] = band + sums.argmin()
            longer[end] = sums.min()
        best = longer
        chosen.append(begins)
    starts, end = [], n
    for begins in reversed(chosen):
        end = int(begins[end])
        starts.append(end)
    return [0, *reversed(starts)]
