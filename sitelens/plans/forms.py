"""Contact-form jobs: placeholder fill/strip, double-submit cleaning, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators.cleaning import fill_placeholders, strip_placeholders
from ..session import work_path
from ..sources.tables import read_table
from .common import utc_date

# The contact form's placeholder texts, which old browsers submit as values.
FORM_PLACEHOLDERS = {"name": "Name", "email": "Email", "message": "Message"}
FIELDS = ("name", "email", "message")
DOUBLE_SUBMIT_SECONDS = 2


def fill_form_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with blank fields shown as their placeholder, each field flagged."""
    posts = read_table(spark, data_dir, "form_posts")
    out = fill_placeholders(posts, FORM_PLACEHOLDERS)
    return out.select("post_id", *FIELDS, *[f + "_is_placeholder" for f in FIELDS])


def stripped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = read_table(spark, data_dir, "form_posts")
    return strip_placeholders(posts, FORM_PLACEHOLDERS).select(
        "post_id", "site_id", "submitted_at", "name", "email", "message", "subject")


def strip_form_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder text submitted as a value turned back into ''."""
    return stripped_posts(spark, data_dir)


def clean_posts(posts: DataFrame, window_seconds: int = DOUBLE_SUBMIT_SECONDS):
    """Split stripped posts into (kept, quarantined, double submits).

    Posts whose name, email and message are all blank (NULL or white space
    only) are quarantined.  Among the rest, a post repeating the same site's
    previous post with equal fields (NULL equal to NULL) at most
    ``window_seconds`` later is a double submit and is dropped.
    """
    def blank(c):
        return F.col(c).isNull() | is_blank(F.col(c))

    empty = blank("name") & blank("email") & blank("message")
    flagged = posts.withColumn("__empty", empty)
    quarantine = flagged.filter("__empty").drop("__empty").withColumn(
        "reason", F.lit("no_content"))
    rest = flagged.filter(~F.col("__empty")).drop("__empty")
    w = Window.partitionBy("site_id", "name", "email", "message", "subject").orderBy(
        "submitted_at", "post_id")
    prev_at = F.lag("submitted_at").over(w)
    gap = F.unix_micros("submitted_at") - F.unix_micros(prev_at)
    rest = rest.withColumn("__dup", F.coalesce(gap <= window_seconds * 1_000_000, F.lit(False)))
    kept = rest.filter(~F.col("__dup")).drop("__dup")
    doubles = rest.filter("__dup").drop("__dup")
    return kept, quarantine, doubles


def write_clean_posts(posts: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the clean table partitioned by UTC submit date, plus a quarantine."""
    kept, quarantine, _ = clean_posts(posts)
    paths = {"clean": f"{out_dir}/form_posts_clean", "quarantine": f"{out_dir}/quarantine"}
    (kept.withColumn("submit_day", utc_date(F.col("submitted_at")))
     .hint("rebalance", F.col("submit_day")).write.mode("overwrite").partitionBy("submit_day").parquet(paths["clean"]))
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def form_posts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean contact-form posts, written as a table partitioned by submit day."""
    paths = write_clean_posts(stripped_posts(spark, data_dir), work_path(spark, "form_posts"))
    return spark.read.parquet(paths["clean"]).select(
        "post_id", "site_id", "submitted_at", "name", "email", "message", "subject")


def form_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: posts, posts kept, quarantined (no content) and double submits."""
    posts = stripped_posts(spark, data_dir)
    kept, quarantine, doubles = clean_posts(posts)
    parts = [posts.select("site_id", F.lit("posts").alias("k")),
             kept.select("site_id", F.lit("kept").alias("k")),
             quarantine.select("site_id", F.lit("quarantined").alias("k")),
             doubles.select("site_id", F.lit("double_submits").alias("k"))]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return u.groupBy("site_id").agg(
        *[F.count_if(F.col("k") == k).alias(k)
          for k in ("posts", "kept", "quarantined", "double_submits")])


def placeholder_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and field, the share of posts that submitted the placeholder."""
    posts = read_table(spark, data_dir, "form_posts").withColumn(
        "day", utc_date(F.col("submitted_at")))
    daily = posts.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_if(F.col(f) == F.lit(FORM_PLACEHOLDERS[f])).alias(f) for f in FIELDS])
    stack = ", ".join(f"'{f}', {f}" for f in FIELDS)
    long = daily.selectExpr("day", "posts", f"stack({len(FIELDS)}, {stack}) as (field, placeholder_posts)")
    return long.select("day", "field", "posts", "placeholder_posts",
                       (F.col("placeholder_posts") / F.col("posts")).alias("share"))


FILL_FORM_PLACEHOLDERS_SQL = """
SELECT post_id,
  CASE WHEN name IS NULL OR name = '' OR name = 'Name' THEN 'Name' ELSE name END,
  CASE WHEN email IS NULL OR email = '' OR email = 'Email' THEN 'Email' ELSE email END,
  CASE WHEN message IS NULL OR message = '' OR message = 'Message' THEN 'Message' ELSE message END,
  coalesce(name = '' OR name = 'Name', true),
  coalesce(email = '' OR email = 'Email', true),
  coalesce(message = '' OR message = 'Message', true)
FROM form_posts
"""

STRIP_FORM_PLACEHOLDERS_SQL = """
SELECT post_id, site_id, submitted_at,
  CASE WHEN name = 'Name' THEN '' ELSE name END AS name,
  CASE WHEN email = 'Email' THEN '' ELSE email END AS email,
  CASE WHEN message = 'Message' THEN '' ELSE message END AS message,
  subject
FROM form_posts
"""

FORM_POSTS_CLEAN_SQL = f"""
WITH s AS ({STRIP_FORM_PLACEHOLDERS_SQL}),
r AS (SELECT * FROM s WHERE NOT (coalesce(trim(name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') = '' AND coalesce(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') = ''
                                 AND coalesce(trim(message, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') = '')),
l AS (SELECT *, lag(submitted_at) OVER (PARTITION BY site_id, name, email, message, subject
        ORDER BY submitted_at, post_id) AS prev FROM r)
SELECT post_id, site_id, submitted_at, name, email, message, subject FROM l
WHERE prev IS NULL OR epoch_us(submitted_at) - epoch_us(prev) > 2000000
"""

PLACEHOLDER_RATE_DAILY_SQL = """
WITH d AS (SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, * FROM form_posts),
f AS (SELECT day, 'name' AS field, name = 'Name' AS hit FROM d
      UNION ALL SELECT day, 'email', email = 'Email' FROM d
      UNION ALL SELECT day, 'message', message = 'Message' FROM d)
SELECT day, field, count(*) AS posts, count(*) FILTER (WHERE hit) AS placeholder_posts,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM f GROUP BY day, field
"""

FORM_CLEANING_REPORT_SQL = f"""
WITH s AS ({STRIP_FORM_PLACEHOLDERS_SQL}),
q AS (SELECT *, coalesce(trim(name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') = '' AND coalesce(trim(email, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') = ''
        AND coalesce(trim(message, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') = '' AS empty FROM s),
l AS (SELECT *, lag(submitted_at) OVER (PARTITION BY site_id, name, email, message, subject
        ORDER BY submitted_at, post_id) AS prev FROM q WHERE NOT empty),
d AS (SELECT site_id, count(*) FILTER (WHERE prev IS NOT NULL
        AND epoch_us(submitted_at) - epoch_us(prev) <= 2000000) AS double_submits,
        count(*) FILTER (WHERE prev IS NULL
        OR epoch_us(submitted_at) - epoch_us(prev) > 2000000) AS kept FROM l GROUP BY site_id),
t AS (SELECT site_id, count(*) AS posts, count(*) FILTER (WHERE empty) AS quarantined
      FROM q GROUP BY site_id)
SELECT t.site_id, t.posts, coalesce(d.kept, 0), t.quarantined, coalesce(d.double_submits, 0)
FROM t LEFT JOIN d USING (site_id)
"""
