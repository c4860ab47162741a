"""Crawl jobs: page ingest, current-page snapshot, navigation-link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..functions.urls import norm_url, resolve_url, url_host, url_scheme
from ..operators.links import classify_links, extract_nav_links, render_nav_list
from ..session import work_path
from ..sources.tables import read_table
from .common import utc_date

PANEL_ID = "navPanel"
PAGE_COLUMNS = ["page_id", "site_id", "url", "norm_url", "crawl_day", "crawled_at", "html"]


# --- ingest -----------------------------------------------------------------

def fetch_reason(status, html):
    """Why a fetch is rejected (NULL when accepted)."""
    return (F.when((status == 0) | html.isNull(), F.lit("fetch_failed"))
            .when(status != 200, F.lit("http_error"))
            .when(is_blank(html), F.lit("empty_body")))


def split_fetches(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted fetches with norm_url and crawl_day, rejected ones with reason)."""
    r = raw.withColumn("reason", fetch_reason(F.col("status"), F.col("html")))
    accepted = r.filter(F.col("reason").isNull()).withColumns({
        "norm_url": norm_url(F.col("url")), "crawl_day": utc_date(F.col("crawled_at"))})
    return accepted.select(*PAGE_COLUMNS), r.filter(F.col("reason").isNotNull())


def ingest_pages(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write accepted fetches partitioned by crawl day and a quarantine."""
    accepted, rejected = split_fetches(raw)
    paths = {"pages": f"{out_dir}/web_pages", "quarantine": f"{out_dir}/quarantine"}
    # rows of a day go to one task, or to several if they are many
    (accepted.hint("rebalance", F.col("crawl_day")).write.mode("overwrite").partitionBy("crawl_day")
     .parquet(paths["pages"]))
    rejected.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def accepted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_fetches(read_table(spark, data_dir, "web_pages"))[0]


def web_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted page fetches, written partitioned by UTC crawl day."""
    paths = ingest_pages(read_table(spark, data_dir, "web_pages"), work_path(spark, "web_pages"))
    return spark.read.parquet(paths["pages"]).select(*PAGE_COLUMNS)


def crawl_fetch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC crawl day and site: fetches, accepted ones and rejections by reason."""
    r = read_table(spark, data_dir, "web_pages").withColumns({
        "reason": fetch_reason(F.col("status"), F.col("html")),
        "crawl_day": utc_date(F.col("crawled_at"))})
    return r.groupBy("crawl_day", "site_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == "fetch_failed").alias("fetch_failed"),
        F.count_if(F.col("reason") == "http_error").alias("http_error"),
        F.count_if(F.col("reason") == "empty_body").alias("empty_body"))


CRAWL_FETCH_QUALITY_SQL = """
WITH r AS (SELECT *, CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS crawl_day,
             CASE WHEN status = 0 OR html IS NULL THEN 'fetch_failed'
                  WHEN status <> 200 THEN 'http_error'
                  WHEN trim(html, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') = '' THEN 'empty_body' END AS reason
           FROM web_pages)
SELECT crawl_day, site_id, count(*) AS fetches,
  count(*) FILTER (WHERE reason IS NULL) AS accepted,
  count(*) FILTER (WHERE reason = 'fetch_failed') AS fetch_failed,
  count(*) FILTER (WHERE reason = 'http_error') AS http_error,
  count(*) FILTER (WHERE reason = 'empty_body') AS empty_body
FROM r GROUP BY ALL
"""


# --- current-page snapshot ----------------------------------------------------

SNAPSHOT_COLUMNS = ["norm_url", "page_id", "site_id", "crawled_at", "html", "fetch_count"]

# The tables that a refresh leaves behind and the next one starts from.
REFRESHED = {
    "current": "norm_url string, page_id bigint, site_id bigint, crawled_at timestamp, "
               "html string, fetch_count bigint",
    "seen": "norm_url string, page_id bigint",
    "links": "norm_url string, page_id bigint, pos int, depth int, href string, target string, "
             "text string, kind string",
}


def refreshed_table(spark: SparkSession, refresh_dir: str | None, name: str) -> DataFrame:
    """A table of an earlier refresh; empty before the first one."""
    if refresh_dir is None:
        return spark.createDataFrame([], REFRESHED[name])
    return spark.read.schema(REFRESHED[name]).parquet(f"{refresh_dir}/{name}")


def merge_snapshot(current: DataFrame, seen: DataFrame, batch: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of accepted fetches into the current-page table.

    ``current`` holds one row per norm_url (its latest fetch by
    ``(crawled_at, page_id)`` and the number of fetches); ``seen`` holds the
    (norm_url, page_id) pairs already counted.  The merge is commutative and
    idempotent: replaying a batch adds no fetch, and an older fetch never
    replaces a newer one.  Returns the new (current, seen).

    The latest fetches are chosen without their HTML, which is then shuffled once.
    """
    fresh = batch.select("norm_url", "page_id").distinct().join(
        seen, ["norm_url", "page_id"], "left_anti")
    added = fresh.groupBy("norm_url").agg(F.count(F.lit(1)).alias("added"))
    page = ["norm_url", "page_id", "site_id", "crawled_at", "html"]
    candidates = current.select(page).unionByName(batch.select(page))
    latest = (candidates.groupBy("norm_url")
              .agg(F.max(F.struct("crawled_at", "page_id")).alias("l"))
              .join(current.select("norm_url", "fetch_count"), "norm_url", "left")
              .join(added, "norm_url", "left")
              .select("norm_url", "l.page_id", (F.coalesce("fetch_count", F.lit(0))
                                                + F.coalesce("added", F.lit(0))).alias("fetch_count")))
    merged = candidates.join(latest, ["norm_url", "page_id"]).dropDuplicates(["norm_url", "page_id"])
    return merged.select(SNAPSHOT_COLUMNS), seen.unionByName(fresh)


def refresh_snapshot(batch: DataFrame, out_dir: str, previous_dir: str | None = None) -> None:
    """Merge accepted fetches into the tables of the last refresh.

    The merged tables are written to ``out_dir``; those in ``previous_dir``
    stay as they are, so a refresh that failed can simply be run again.
    """
    spark = batch.sparkSession
    merged, seen = merge_snapshot(*(refreshed_table(spark, previous_dir, t) for t in ("current", "seen")),
                                  batch)
    merged.write.parquet(f"{out_dir}/current")
    seen.write.parquet(f"{out_dir}/seen")


def latest_pages(accepted: DataFrame) -> DataFrame:
    """The current-page table of a set of accepted fetches, in one pass."""
    return accepted.groupBy("norm_url").agg(
        F.max_by(F.struct("page_id", "site_id", "crawled_at", "html"),
                 F.struct("crawled_at", "page_id")).alias("l"),
        F.countDistinct("page_id").alias("fetch_count")).select(
        "norm_url", "l.page_id", "l.site_id", "l.crawled_at", "l.html", "fetch_count")


def latest_page_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-page table after a first refresh with all accepted fetches."""
    out = work_path(spark, "current_pages")
    refresh_snapshot(accepted_pages(spark, data_dir), out)
    return refreshed_table(spark, out, "current")


# --- links ------------------------------------------------------------------

def extract_nav_links_of(pages: DataFrame) -> DataFrame:
    return extract_nav_links(pages.select("page_id", "html"))


def extract_nav_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nav links of every fetched page, written as a table keyed by (page_id, pos)."""
    links = extract_nav_links_of(read_table(spark, data_dir, "web_pages"))
    out = work_path(spark, "nav_links")
    links.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def classify_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extracted link labelled with its click behaviour."""
    links = extract_nav_links_of(read_table(spark, data_dir, "web_pages"))
    return classify_links(links, PANEL_ID)


def render_nav_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's links folded into one flattened menu markup string."""
    links = extract_nav_links_of(read_table(spark, data_dir, "web_pages"))
    return render_nav_list(links)


def nav_links_shared_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nav links of the shared raw page table."""
    return extract_nav_links_of(read_table(spark, data_dir, "pages"))


LINK_INDEX_COLUMNS = ["norm_url", "page_id", "pos", "depth", "href", "target", "text", "kind"]


def merge_link_index(index: DataFrame, old_current: DataFrame, new_current: DataFrame) -> DataFrame:
    """Refresh the classified link table after a snapshot merge.

    Links of fetches that are no longer current go; only pages that have become
    current since are parsed.  Replaying a batch changes nothing, because the
    current fetches do not change.
    """
    fetch = ["norm_url", "page_id"]
    changed = new_current.join(old_current.select(fetch), fetch, "left_anti")
    links = classify_links(extract_nav_links_of(changed), PANEL_ID)
    fresh = links.join(new_current.select(fetch), "page_id")
    kept = index.join(new_current.select(fetch), fetch, "left_semi")
    return kept.select(*LINK_INDEX_COLUMNS).unionByName(fresh.select(*LINK_INDEX_COLUMNS))


def refresh_link_index(spark: SparkSession, out_dir: str, previous_dir: str | None = None) -> None:
    """Write the links that go with the snapshot in ``out_dir``, starting from
    those of the last refresh."""
    merge_link_index(
        refreshed_table(spark, previous_dir, "links"), refreshed_table(spark, previous_dir, "current"),
        refreshed_table(spark, out_dir, "current")).write.parquet(f"{out_dir}/links")


def current_links(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current-page table, classified links of the current fetches)."""
    accepted = accepted_pages(spark, data_dir)
    current = latest_pages(accepted)
    links = classify_links(extract_nav_links_of(current), PANEL_ID)
    index = links.join(current.select("page_id", "norm_url"), "page_id")
    return current, index.select(*LINK_INDEX_COLUMNS)


def nav_link_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified links of the current version of every URL, written keyed by
    (norm_url, pos)."""
    out = work_path(spark, "nav_link_index")
    refresh_snapshot(accepted_pages(spark, data_dir), out)
    refresh_link_index(spark, out)
    return refreshed_table(spark, out, "links")


def nav_link_kind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and link kind: links and pages on the current version of pages."""
    current, index = current_links(spark, data_dir)
    j = index.join(current.select("page_id", "site_id"), "page_id")
    return j.groupBy("site_id", "kind").agg(F.count(F.lit(1)).alias("links"),
                                            F.countDistinct("norm_url").alias("pages"))


def nav_menu_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pages grouped by identical rendered menu, per site."""
    current = latest_pages(accepted_pages(spark, data_dir))
    menus = render_nav_list(extract_nav_links_of(current))
    j = menus.join(current.select("page_id", "site_id", "norm_url"), "page_id")
    return j.groupBy("site_id", "menu").agg(
        F.count(F.lit(1)).alias("pages"), F.min("norm_url").alias("sample_url"),
        F.first("link_count").alias("link_count"))


def nav_menu_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL fetched more than once: fetches whose menu changed from the previous."""
    accepted = accepted_pages(spark, data_dir)
    menus = render_nav_list(extract_nav_links_of(accepted))
    f = accepted.select("norm_url", "page_id", "crawled_at").join(menus, "page_id", "left")
    w = Window.partitionBy("norm_url").orderBy("crawled_at", "page_id")
    f = f.withColumns({"__n": F.row_number().over(w), "__prev": F.lag("menu").over(w)})
    f = f.withColumn("__chg", (F.col("__n") > 1) & ~F.col("menu").eqNullSafe(F.col("__prev")))
    g = f.groupBy("norm_url").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("__chg").alias("changes"),
        F.max(F.when(F.col("__chg"), F.col("crawled_at"))).alias("last_change_at"))
    return g.filter(F.col("fetches") >= 2)


# --- link graph -----------------------------------------------------------------

def link_targets(index: DataFrame) -> DataFrame:
    """Same-host http(s) targets of navigable links, resolved and normalized."""
    nav = index.filter(F.col("kind").isin("same_window", "new_window"))
    resolved = nav.withColumn("__abs", resolve_url(F.col("norm_url"), F.col("href")))
    resolved = resolved.withColumn("target_url", norm_url(F.col("__abs")))
    ok = (url_scheme(F.col("__abs")).isin("http", "https")
          & (url_host(F.col("__abs")) == url_host(F.col("norm_url"))))
    return resolved.filter(F.coalesce(ok, F.lit(False))).drop("__abs")


def broken_links(index: DataFrame, accepted: DataFrame) -> DataFrame:
    """Same-site links whose target has no accepted fetch."""
    targets = link_targets(index)
    known = accepted.select(F.col("norm_url").alias("target_url")).distinct()
    broken = targets.join(known, "target_url", "left_anti")
    return broken.select("norm_url", "pos", "href", "target_url")


def broken_nav_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-site links on current pages whose target has no accepted fetch."""
    _, index = current_links(spark, data_dir)
    return broken_links(index, accepted_pages(spark, data_dir))


def link_graph(current: DataFrame, index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the current-page link graph; repeated edges once.

    The graph is written once to the checkpoint folder, so the iterative
    jobs that walk it never parse the pages again.
    """
    spark = current.sparkSession
    nodes = current.select("norm_url", url_host(F.col("norm_url")).alias("host"))
    t = link_targets(index)
    edges = t.select(F.col("norm_url").alias("src"), F.col("target_url").alias("dst")) \
        .join(nodes.select(F.col("norm_url").alias("dst")), "dst").distinct()
    out = work_path(spark, "link_graph")
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    edges.write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/nodes"), spark.read.parquet(f"{out}/edges")


def link_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The link graph of the current pages of all crawled hosts."""
    return link_graph(*current_links(spark, data_dir))


def approx_top_link_targets(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """External hosts most linked from navigation over all fetched pages.

    Counts are exact (a partial aggregate per host); only the top ``k`` hosts
    are reported.
    """
    pages = read_table(spark, data_dir, "web_pages")
    links = classify_links(extract_nav_links_of(pages), PANEL_ID)
    j = links.filter(F.col("kind").isin("new_window", "same_window")).join(
        pages.select("page_id", "url"), "page_id")
    ext = j.filter(F.lower(F.col("href")).rlike("^https?://")).withColumn(
        "target_host", url_host(F.col("href")))
    ext = ext.filter(F.col("target_host") != F.coalesce(url_host(F.col("url")), F.lit("")))
    counts = ext.groupBy("target_host").agg(F.count(F.lit(1)).alias("links"))
    return counts.orderBy(F.desc("links"), "target_host").limit(k)


def click_depths(current: DataFrame, index: DataFrame) -> DataFrame:
    """Fewest link clicks from each host's root page to every reachable page."""
    from ..operators.graph import bfs_depth
    nodes, edges = link_graph(current, index)
    n = nodes.select(F.col("norm_url").alias("node"), F.col("host").alias("group"))
    roots = n.filter(F.col("node") == F.concat(F.lit("https://"), F.col("group"), F.lit("/")))
    out = bfs_depth(current.sparkSession, n, edges, roots.select("node"))
    return out.select(F.col("group").alias("host"), F.col("node").alias("norm_url"),
                      F.col("depth").alias("clicks"))


def site_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click depth of the current pages of all crawled hosts."""
    return click_depths(*current_links(spark, data_dir))


def nav_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link-based importance of each current page within its host."""
    from ..operators.graph import link_rank
    nodes, edges = link_edges(spark, data_dir)
    n = nodes.select(F.col("norm_url").alias("node"), F.col("host").alias("group"))
    out = link_rank(spark, n, edges)
    return out.select(F.col("group").alias("host"), F.col("node").alias("norm_url"), "rank")


# Reference SQL (DuckDB dialect) for the shared page table, whose navigation
# markup is regular: one <nav><ul> of <li><a href="...">text</a></li> items.
NAV_LINKS_SHARED_PAGES_SQL = """
WITH n AS (SELECT page_id, regexp_extract(html, '<nav>(.*?)</nav>', 1) AS nav FROM pages
           WHERE html IS NOT NULL),
a AS (SELECT page_id, unnest(regexp_extract_all(nav, '<a href="[^"]*">[^<]*</a>')) AS anchor,
        generate_subscripts(regexp_extract_all(nav, '<a href="[^"]*">[^<]*</a>'), 1) AS i FROM n)
SELECT page_id, CAST(i - 1 AS INTEGER) AS pos, 0 AS depth,
  replace(replace(replace(replace(regexp_extract(anchor, 'href="([^"]*)"', 1),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS href,
  NULL::VARCHAR AS target,
  replace(replace(replace(replace(regexp_extract(anchor, '>([^<]*)</a>', 1),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS text
FROM a
"""

_ACCEPTED_SQL = r"""
SELECT page_id, site_id, url,
  CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://') THEN
    (CASE WHEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) = 'http'
          THEN 'https' ELSE lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*)://', 1)) END)
    || '://' || lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1))
    || coalesce(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1), ''),
                '/')
  END AS norm_url,
  CAST(crawled_at AT TIME ZONE 'UTC' AS DATE) AS crawl_day, crawled_at, html
FROM web_pages
WHERE status = 200 AND html IS NOT NULL AND trim(html, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') <> ''
"""

WEB_PAGES_INGEST_SQL = _ACCEPTED_SQL

LATEST_PAGE_SNAPSHOT_SQL = f"""
WITH a AS ({_ACCEPTED_SQL})
SELECT norm_url, arg_max(page_id, (crawled_at, page_id)) AS page_id,
  arg_max(site_id, (crawled_at, page_id)) AS site_id, max(crawled_at) AS crawled_at,
  arg_max(html, (crawled_at, page_id)) AS html, count(*) AS fetch_count
FROM a GROUP BY norm_url
"""
