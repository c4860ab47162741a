"""A directory of everyone who wrote through the contact forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank, trimmed
from ..operators.cleaning import strip_placeholders
from ..operators.scan import hour_chunk, ordered_scan
from ..session import work_path
from ..sources.tables import read_table
from ..streaming.rollup import Rollup
from .forms import DOUBLE_SUBMIT_SECONDS, FORM_PLACEHOLDERS, FORM_POSTS_CLEAN_SQL


def addressed_posts(posts: DataFrame) -> DataFrame:
    """What the directory needs of each raw post with an email address.

    The address is the email without outer white space, in lower case.
    ``content`` stands for all fields of the post, to find double submits.
    """
    stripped = strip_placeholders(posts, FORM_PLACEHOLDERS)
    name = trimmed(F.col("name"))
    return stripped.select(
        "post_id", "site_id", "submitted_at", F.lower(trimmed(F.col("email"))).alias("address"),
        F.when(~is_blank(F.col("name")), name).alias("name"),
        F.sha2(F.to_json(F.struct("name", "email", "message", "subject")), 256).alias("content"),
    ).filter(F.col("address").rlike("(?s).@."))


def contacts_of(posts: DataFrame) -> DataFrame:
    """One row for each address of ``addressed_posts``; double submits don't count.

    Equal posts lie in one address, so the posts of any set of addresses are enough.
    """
    scanned = ordered_scan(posts, ["site_id", "content"], [F.col("submitted_at"), F.col("post_id")],
                           hour_chunk("submitted_at"), prev={"before": F.col("submitted_at")})
    gap = F.unix_micros("submitted_at") - F.unix_micros("before")
    kept = scanned.filter(F.coalesce(gap > DOUBLE_SUBMIT_SECONDS * 1_000_000, F.lit(True)))
    order = F.struct("submitted_at", "post_id")
    return kept.groupBy("address").agg(
        F.max_by("name", F.when(F.col("name").isNotNull(), order)).alias("name"),
        F.count(F.lit(1)).alias("posts"), F.size(F.collect_set("site_id")).cast("long").alias("sites"),
        F.min("submitted_at").alias("first_at"), F.max("submitted_at").alias("last_at"),
        F.max_by("post_id", order).alias("last_post_id"))


def contacts(path: str) -> Rollup:
    """The stored directory in a folder; give ``add`` the ``addressed_posts`` of each new load."""
    return Rollup(path, "address", "post_id", contacts_of)


def contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory after a first load with all posts."""
    directory = contacts(work_path(spark, "contacts"))
    directory.add(addressed_posts(read_table(spark, data_dir, "form_posts")), 0)
    return directory.read(spark)


CONTACT_DIRECTORY_SQL = f"""
WITH w AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' AS white),
p AS (SELECT c.*, lower(trim(email, white)) AS address, nullif(trim(name, white), '') AS written
      FROM ({FORM_POSTS_CLEAN_SQL}) c, w)
SELECT address,
  arg_max(written, (submitted_at, post_id)) FILTER (WHERE written IS NOT NULL) AS name,
  count(*) AS posts, count(DISTINCT site_id) AS sites, min(submitted_at) AS first_at,
  max(submitted_at) AS last_at, arg_max(post_id, (submitted_at, post_id)) AS last_post_id
FROM p WHERE regexp_matches(address, '.@.', 's') GROUP BY address
"""
