"""When each navigation link appeared on a page and vanished from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.links import extract_nav_links
from ..operators.scan import hour_chunk, ordered_scan
from ..session import work_path, written
from ..sources.tables import read_table
from ..streaming.rollup import Rollup
from .pages import split_fetches


def fetched_links(fetches: DataFrame) -> DataFrame:
    """The different hrefs in the navigation of each accepted fetch; an empty list if none."""
    accepted = split_fetches(fetches)[0].filter(F.col("norm_url").isNotNull())
    links = (extract_nav_links(accepted).filter(F.col("href") != "")
             .groupBy("page_id").agg(F.collect_set("href").alias("hrefs")))
    return accepted.select("norm_url", "page_id", "crawled_at").join(links, "page_id", "left").select(
        "norm_url", "page_id", "crawled_at", F.coalesce("hrefs", F.array().cast("array<string>")).alias("hrefs"))


def link_periods(fetches: DataFrame) -> DataFrame:
    """One row for each unbroken run of a URL's fetches that have a link.

    A URL without any link has one row with a null href.
    """
    order, hour = [F.col("crawled_at"), F.col("page_id")], hour_chunk("crawled_at")
    placed = ordered_scan(fetches, ["norm_url"], order, hour, running={"fetch_no": F.lit(1)},
                          nxt={"next_at": F.col("crawled_at")})
    having = written(placed, "placed_fetches").withColumn("href", F.explode_outer("hrefs")).drop("hrefs")
    counted = ordered_scan(having, ["norm_url", "href"], order, hour, running={"link_no": F.lit(1)})
    # both numbers rise together until a fetch lacks the link
    return counted.groupBy("norm_url", "href", (F.col("fetch_no") - F.col("link_no")).alias("gap")).agg(
        F.min_by("page_id", "fetch_no").alias("first_page_id"), F.min("crawled_at").alias("first_seen"),
        F.max("crawled_at").alias("last_seen"), F.count(F.lit(1)).alias("fetches"),
        F.max_by("next_at", "fetch_no").alias("removed_at")).drop("gap")


def link_history(path: str) -> Rollup:
    """The stored history in a folder; give ``add`` the ``fetched_links`` of each new crawl."""
    return Rollup(path, "norm_url", "page_id", link_periods)


def nav_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after a first load with all fetches."""
    history = link_history(work_path(spark, "link_history"))
    history.add(fetched_links(read_table(spark, data_dir, "web_pages")), 0)
    return history.read(spark).filter(F.col("href").isNotNull())
