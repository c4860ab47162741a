"""What the owners of crawled sites should repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import norm_url
from ..operators.links import render_nav_list
from ..session import work_path
from ..sources.tables import read_table
from .pages import (broken_links, click_depths, refresh_link_index, refresh_snapshot, refreshed_table,
                    split_fetches)
from .themes import theme_value_lookup


def page_faults(fetches: DataFrame, current: DataFrame, index: DataFrame) -> DataFrame:
    """Each current page with its faults and a hash of its menu, null if it has none.

    ``failing``: a later fetch was rejected.  ``reached``: links lead there from
    the root page of its host.
    """
    accepted, rejected = split_fetches(fetches)
    page = current.select("norm_url", "page_id", "site_id", "crawled_at")
    last_failure = rejected.groupBy(norm_url(F.col("url")).alias("norm_url")).agg(
        F.max(F.struct("crawled_at", "page_id")).alias("failed"))
    broken = broken_links(index, accepted).groupBy("norm_url").agg(F.count(F.lit(1)).alias("broken"))
    reached = click_depths(current, index).select("norm_url", F.lit(True).alias("reached"))
    menus = render_nav_list(index).select("page_id", F.sha2("menu", 256).alias("menu"))
    return (page.join(last_failure, "norm_url", "left").join(broken, "norm_url", "left")
            .join(reached, "norm_url", "left").join(menus, "page_id", "left")
            .withColumn("failing", F.col("failed") > F.struct("crawled_at", "page_id")))


def site_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawled site: pages, failing and unreachable ones, broken links, different menus
    and theme documents without a background or foreground colour."""
    fetches = read_table(spark, data_dir, "web_pages")
    out = work_path(spark, "site_health")  # pages are parsed once
    refresh_snapshot(split_fetches(fetches)[0], out)
    refresh_link_index(spark, out)
    faults = page_faults(fetches, refreshed_table(spark, out, "current"), refreshed_table(spark, out, "links"))
    pages = faults.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("failing").alias("failing_pages"),
        F.sum("broken").alias("broken_links"), F.count_if(F.col("reached").isNull()).alias("unreachable_pages"),
        F.countDistinct("menu").alias("menus"))
    themes = theme_value_lookup(spark, data_dir).filter("bg is null or fg is null").groupBy("site_id").agg(
        F.count(F.lit(1)).alias("incomplete_themes"))
    return (fetches.select("site_id").distinct().join(pages, "site_id", "left").join(themes, "site_id", "left")
            .fillna(0, [*pages.columns[1:], "incomplete_themes"]))
