"""Approximate jobs stay within their stated error against exact answers."""

import bisect
import os
from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from sitelens.plans import pages, touch, viewport
from sitelens.sources.tables import read_table


def _rank_ok(values, v, q, tol=0.01):
    values = sorted(values)
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    target = q * len(values)
    return v in set(values) and (lo - tol * len(values) <= target <= hi + tol * len(values))


def test_sessions_per_band(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    exact = {r.band: r.sessions for r in viewport.band_usage_summary(spark, d).collect()}
    approx = {r.band: r.sessions_approx for r in viewport.approx_sessions_per_band(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for band, n in exact.items():
        err = abs(approx[band] - n)
        assert err <= (0.03 * n if n >= 1000 else 30), band


def test_width_quantiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    v = viewport.viewport(spark, d).filter(F.col("width").isNotNull()).join(
        spark.read.parquet(os.path.join(d, "sessions.parquet")).select("session_id", "device_kind"),
        "session_id")
    groups = {}
    for r in v.select("device_kind", "width").collect():
        groups.setdefault(r.device_kind, []).append(r.width)
    out = viewport.approx_width_quantiles(spark, d).collect()
    assert {r.device_kind for r in out} == set(groups)
    for r in out:
        assert r.readings == len(groups[r.device_kind])
        assert _rank_ok(groups[r.device_kind], r.p50, 0.5)
        assert _rank_ok(groups[r.device_kind], r.p95, 0.95)


def test_swipe_distance_quantiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    sw = touch.detect_swipes_all_sides(spark, d).collect()
    groups = {}
    for r in sw:
        groups.setdefault(r.side, []).append(abs(r.dx) if r.side in ("left", "right") else abs(r.dy))
    out = touch.approx_swipe_distance_quantiles(spark, d).collect()
    assert {r.side for r in out} == set(groups)
    for r in out:
        assert r.swipes == len(groups[r.side])
        assert _rank_ok(groups[r.side], r.p50, 0.5)
        assert _rank_ok(groups[r.side], r.p90, 0.9)


def test_top_link_targets_are_exact_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    page_host = {r.page_id: urlsplit(r.url).netloc.lower() for r in read_table(spark, d, "web_pages").collect()}
    counts = Counter()
    for link in pages.classify_nav_links(spark, d).collect():
        host = urlsplit(link.href or "").netloc.lower()
        if (link.kind in ("new_window", "same_window") and host != page_host[link.page_id]
                and link.href.lower().startswith(("http://", "https://"))):
            counts[host] += 1
    top = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:5]
    assert len(top) == 5 or top == list(counts.items())
    assert [tuple(r) for r in pages.approx_top_link_targets(spark, d, k=5).collect()] == top
    assert {tuple(r) for r in pages.approx_top_link_targets(spark, d, k=10**6).collect()} == set(counts.items())
