"""Crawl, link-table and link-graph jobs: laws and brute-force checks.

The URLs and hrefs listed here are made up for the tests.
"""

import json
import os
from collections import deque
from urllib.parse import urljoin, urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.functions.urls import norm_url, resolve_url
from sitelens.operators.graph import _next_terms, link_rank
from sitelens.plans import pages, themes


def _py_norm(u):
    p = urlsplit(u)
    scheme = p.scheme.lower()
    scheme = "https" if scheme == "http" else scheme
    return f"{scheme}://{p.netloc.lower()}{p.path or '/'}"


HREFS = ["/a/b", "c", "../c", "./d/", "..", ".", "?q=1", "#frag", "", "//Other.example/x",
         "HTTP://Host.example/A/../B?x#y", "mailto:a@b.example", "/a/./b/../c/", "d/../../e",
         "../../../../f", "g?x=1#y", "https://h.example", "/"]
BASES = ["https://site.example/", "https://site.example/dir/page", "https://site.example/dir/"]


def test_resolve_matches_standard_resolution(spark):
    rows = [(b, h) for b in BASES for h in HREFS]
    df = spark.createDataFrame(rows, "base string, href string")
    got = {(r.base, r.href): r.t for r in
           df.select("base", "href", norm_url(resolve_url(F.col("base"), F.col("href"))).alias("t"))
           .collect()}
    # RFC 3986 removes dot segments from absolute references too.
    assert got[(BASES[0], "HTTP://Host.example/A/../B?x#y")] == "https://host.example/B"
    for b, h in rows:
        if h.upper().startswith("HTTP:"):
            continue
        want = urljoin(b, h)
        if urlsplit(want).scheme.lower() in ("http", "https"):
            assert got[(b, h)] == _py_norm(want), (b, h)


def test_norm_url(spark):
    urls = ["HTTP://Ex.Example", "https://ex.example/A/b?x=1#f", "http://EX.example/path/",
            "https://ex.example?x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r.n for r in df.select(norm_url(F.col("url")).alias("n")).collect()]
    assert got == ["https://ex.example/", "https://ex.example/A/b", "https://ex.example/path/",
                   "https://ex.example/"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_snapshot_merge_laws(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    accepted = pages.accepted_pages(spark, d)
    want = _rows(pages.latest_pages(accepted).select(*pages.SNAPSHOT_COLUMNS))
    parts = accepted.randomSplit([1.0, 1.0, 1.0], seed=3)
    last = None
    # One split, then the rest, then a replay of the first.
    for i, b in enumerate((parts[2], parts[0], parts[1], parts[2])):
        pages.refresh_snapshot(b, str(tmp_path / str(i)), last)
        last = str(tmp_path / str(i))
    assert _rows(pages.refreshed_table(spark, last, "current")) == want


def test_link_index_refresh_drops_superseded_links(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    accepted = pages.accepted_pages(spark, d)
    _, full_index = pages.current_links(spark, d)
    # Four batches by crawl time, then the first one replayed.
    batch_of = F.floor(F.unix_micros("crawled_at") / F.lit(86_400_000_000 * 7))
    weeks = [r[0] for r in accepted.select(batch_of).distinct().orderBy(1).collect()]
    last = None
    for i, w in enumerate(weeks + weeks[:1]):
        out = str(tmp_path / str(i))
        pages.refresh_snapshot(accepted.filter(batch_of == w), out, last)
        pages.refresh_link_index(spark, out, last)
        last = out
    assert _rows(pages.refreshed_table(spark, last, "links")) == _rows(full_index)


def test_click_depth_matches_python_bfs(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    nodes, edges = pages.link_edges(spark, d)
    n = {r.norm_url: r.host for r in nodes.collect()}
    adj = {}
    for r in edges.collect():
        adj.setdefault(r.src, set()).add(r.dst)
    want = {}
    for host in set(n.values()):
        root = f"https://{host}/"
        if root not in n:
            continue
        dist = {root: 0}
        q = deque([root])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        want.update(dist)
    got = {r.norm_url: r.clicks for r in pages.site_click_depth(spark, d).collect()}
    assert got == want


def test_rank_matches_the_linear_solution(spark, data_root):
    """Hosts of all sizes, solved directly one by one."""
    d = os.path.join(data_root, "sf0.001")
    nodes, edges = (df.collect() for df in pages.link_edges(spark, d))
    got = {r.norm_url: r.rank for r in pages.nav_link_rank(spark, d).collect()}
    hosts = {}
    for r in nodes:
        hosts.setdefault(r.host, []).append(r.norm_url)
    targets = {}
    for r in edges:
        if r.src != r.dst:
            targets.setdefault(r.src, set()).add(r.dst)
    for names in hosts.values():
        at = {name: i for i, name in enumerate(names)}
        moves = np.full((len(at), len(at)), 1 / len(at))
        for name, i in at.items():
            if name in targets:
                moves[:, i] = 0
                moves[[at[t] for t in targets[name]], i] = 1 / len(targets[name])
        want = np.linalg.solve(np.eye(len(at)) - 0.85 * moves, np.full(len(at), 0.15 / len(at)))
        assert np.allclose([got[name] for name in names], want, atol=1e-8)


def test_rank_that_does_not_converge_is_an_error(spark):
    nodes = spark.createDataFrame([("a", "g"), ("b", "g"), ("c", "g")], "node string, group string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b")], "src string, dst string")
    with pytest.raises(RuntimeError, match="after 2 steps"):
        link_rank(spark, nodes, edges, max_iter=2)


def test_a_rank_step_collects_no_table(spark):
    terms = spark.createDataFrame([("g", "a", 0.0, 1.0)], "group string, node string, total double, term double")
    edges = spark.createDataFrame([("a", "a", 1)], "src string, dst string, out long")
    plan = _next_terms(terms, edges)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _py_lookup(doc, scope, path):
    try:
        obj = json.loads(doc) if doc is not None else None
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    if scope is not None:
        obj = obj.get(scope)
        if not isinstance(obj, dict):
            return None
    cur = obj
    for i, k in enumerate(path.split(".")):
        if not isinstance(cur, dict) or k not in cur:
            return None
        cur = cur[k]
    if cur is None:
        return None
    if isinstance(cur, str):
        return cur
    return json.dumps(cur, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_theme_lookups_match_python_json(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    flat = themes.theme_palette_flatten(spark, d).collect()
    raw = {r.doc_id: (r.doc, r.scope) for r in
           spark.read.parquet(os.path.join(d, "theme_docs.parquet")).collect()}
    for r in flat:
        doc, scope = raw[r.doc_id]
        for col, path in themes.PALETTE_PATHS.items():
            assert getattr(r, col) == _py_lookup(doc, scope, path), (r.doc_id, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_theme_status_matches_python_json(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.doc_id: (r.status, r.top_keys) for r in themes.theme_doc_quarantine(spark, d).collect()}
    for r in spark.read.parquet(os.path.join(d, "theme_docs.parquet")).collect():
        if r.doc is None:
            want = ("null", None)
        else:
            try:
                v = json.loads(r.doc)
                want = ("ok", len(v)) if isinstance(v, dict) else ("not_object", None)
            except ValueError:
                want = ("unparseable", None)
        assert got[r.doc_id] == want, r.doc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_pages_match_regex_extraction(spark, data_root, folder):
    from helpers import assert_same, duck
    d = os.path.join(data_root, folder)
    assert_same(pages.nav_links_shared_pages(spark, d), duck(d), pages.NAV_LINKS_SHARED_PAGES_SQL)


def _py_menu(links):
    def esc(x):
        return x.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")
    out = []
    for r in sorted(links, key=lambda r: r.pos):
        piece = f'<a class="link depth-{r.depth}"'
        if r.target:
            piece += f' target="{esc(r.target)}"'
        if r.href:
            piece += f' href="{esc(r.href)}"'
        piece += f'><span class="indent-{r.depth}"></span>{esc(r.text or "")}</a>'
        out.append(piece)
    return "".join(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_render_menus_match_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    links = pages.extract_nav_links_of(
        spark.read.parquet(os.path.join(d, "web_pages.parquet"))).collect()
    by_page = {}
    for r in links:
        by_page.setdefault(r.page_id, []).append(r)
    got = {r.page_id: (r.menu, r.link_count) for r in pages.render_nav_menus(spark, d).collect()}
    assert got == {p: (_py_menu(ls), len(ls)) for p, ls in by_page.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_menu_drift_and_templates_match_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    accepted = pages.accepted_pages(spark, d).select("page_id", "site_id", "norm_url",
                                                    "crawled_at").collect()
    menus = {r.page_id: r.menu for r in pages.render_nav_menus(spark, d).collect()}
    by_url = {}
    for r in accepted:
        by_url.setdefault(r.norm_url, []).append(r)
    drift, templates = {}, {}
    for url, fs in by_url.items():
        fs.sort(key=lambda r: (r.crawled_at, r.page_id))
        changes = [b for a, b in zip(fs, fs[1:]) if menus.get(a.page_id) != menus.get(b.page_id)]
        if len(fs) >= 2:
            drift[url] = (len(fs), len(changes), changes[-1].crawled_at if changes else None)
        cur = fs[-1]
        m = menus.get(cur.page_id)
        if m is not None:
            t = templates.setdefault((cur.site_id, m), [])
            t.append(url)
    got = {r.norm_url: (r.fetches, r.changes, r.last_change_at)
           for r in pages.nav_menu_drift(spark, d).collect()}
    assert got == drift
    got_t = {(r.site_id, r.menu): (r.pages, r.sample_url)
             for r in pages.nav_menu_templates(spark, d).collect()}
    assert got_t == {k: (len(v), min(v, key=lambda s: s.encode())) for k, v in templates.items()}


def test_link_kind_summary_matches_python(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    current, index = pages.current_links(spark, d)
    site = {r.page_id: r.site_id for r in current.collect()}
    want = {}
    for r in index.collect():
        k = (site[r.page_id], r.kind)
        links, urls = want.get(k, (0, set()))
        urls.add(r.norm_url)
        want[k] = (links + 1, urls)
    got = {(r.site_id, r.kind): (r.links, r.pages)
           for r in pages.nav_link_kind_summary(spark, d).collect()}
    assert got == {k: (n, len(u)) for k, (n, u) in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["web_pages_ingest", "latest_page_snapshot"])
def test_ingest_and_snapshot_match_reference_sql(spark, data_root, folder, name):
    from helpers import assert_same, duck
    d = os.path.join(data_root, folder)
    sql = {"web_pages_ingest": pages.WEB_PAGES_INGEST_SQL,
           "latest_page_snapshot": pages.LATEST_PAGE_SNAPSHOT_SQL}[name]
    assert_same(getattr(pages, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_broken_links_have_no_accepted_fetch(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    accepted = {r.norm_url for r in pages.accepted_pages(spark, d).collect()}
    want = set()
    for link in pages.nav_link_index_refresh(spark, d).collect():
        if link.kind not in ("same_window", "new_window"):
            continue
        target = urljoin(link.norm_url, link.href.strip())
        same_site = urlsplit(target).netloc.lower() == urlsplit(link.norm_url).netloc
        if target.lower().startswith(("http://", "https://")) and same_site and _py_norm(target) not in accepted:
            want.add((link.norm_url, link.pos, link.href, _py_norm(target)))
    got = [tuple(r) for r in pages.broken_nav_links(spark, d).collect()]
    assert len(got) == len(want) and set(got) == want and want
