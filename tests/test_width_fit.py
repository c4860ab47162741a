from itertools import combinations
import os

import numpy as np

from sitelens.functions.bandfit import band_starts
from sitelens.plans import viewport


def _cost(values, weights, starts):
    cost = 0
    for begin, end in zip(starts, [*starts[1:], len(values)]):
        v, w = values[begin:end], weights[begin:end]
        cost += (w * (v - np.average(v, weights=w))**2).sum()
    return cost


def test_bands_cost_no_more_than_any_other_division():
    rng = np.random.default_rng(3)
    for n in range(1, 10):
        for bands in range(1, 5):
            values = np.sort(rng.choice(2000, n, replace=False)).astype(float)
            weights = rng.integers(1, 50, n).astype(float)
            starts = band_starts(values, weights, bands)
            count = min(bands, n)
            assert len(starts) == count and starts == sorted(set(starts))
            least = min(_cost(values, weights, [0, *cut]) for cut in combinations(range(1, n), count - 1))
            assert _cost(values, weights, starts) <= least * (1 + 1e-9) + 1e-6
    assert band_starts(np.array([]), np.array([]), 7) == []


def test_bands_cover_all_widths_and_count_each_session_once_a_width(spark, sf01):
    bands = viewport.width_band_fit(spark, sf01).collect()
    log = spark.read.parquet(os.path.join(sf01, "viewport_log.parquet")).collect()
    pairs = {(r.session_id, int(r.width)) for r in log if r.width is not None and 0 < r.width <= 10_000}
    assert [b.band_no for b in bands] == [1, 2, 3, 4, 5, 6, 7]
    assert bands[0].lo is None and bands[-1].hi is None
    assert all(b.lo == a.hi + 1 for a, b in zip(bands, bands[1:]))
    for b in bands:
        inside = [w for _, w in pairs if (b.lo is None or w >= b.lo) and (b.hi is None or w <= b.hi)]
        assert b.pairs == len(inside) and b.mean_width == sum(inside) / len(inside)
