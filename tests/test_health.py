import os
from collections import Counter

import pytest

from sitelens.plans import health, pages, themes
from sitelens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_site_health_matches_the_single_jobs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    current = {r.norm_url: r for r in pages.latest_page_snapshot(spark, d).drop("html").collect()}
    fetches = read_table(spark, d, "web_pages")
    rejected = pages.split_fetches(fetches)[1].select(
        "crawled_at", "page_id", pages.norm_url(pages.F.col("url")).alias("norm_url")).collect()
    broken = Counter(r.norm_url for r in pages.broken_nav_links(spark, d).collect())
    reached = {r.norm_url for r in pages.site_click_depth(spark, d).collect()}
    menus = {r.page_id: r.menu for r in pages.render_nav_menus(spark, d).collect()}
    failing = {r.norm_url for r in rejected if r.norm_url in current and (r.crawled_at, r.page_id) > (
        current[r.norm_url].crawled_at, current[r.norm_url].page_id)}
    incomplete = Counter(r.site_id for r in themes.theme_value_lookup(spark, d).collect()
                         if r.bg is None or r.fg is None)
    want = {}
    for (site,) in fetches.select("site_id").distinct().collect():
        own = [r for r in current.values() if r.site_id == site]
        urls = {r.norm_url for r in own}
        want[site] = (len(own), len(urls & failing), sum(broken[u] for u in urls), len(urls - reached),
                      len({menus[r.page_id] for r in own if r.page_id in menus}), incomplete[site])
    got = {r[0]: tuple(r[1:]) for r in health.site_health_report(spark, d).collect()}
    assert got == want and want
