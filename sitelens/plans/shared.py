"""Jobs on the shared tables: document text encoding and order re-ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SVG_URL_RULES
from ..operators import sequences as seq
from ..operators.cleaning import rewrite_text
from ..sources.tables import read_table


def document_svg_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The icon data-URI encoding applied to document texts, flagging changes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    enc = rewrite_text(docs.withColumn("encoded", F.col("text")), ["encoded"], SVG_URL_RULES)
    return enc.select("doc_id", "encoded", (F.col("encoded") != F.col("text")).alias("changed"))


def urgent_orders_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's orders with urgent ones moved to the front one by one."""
    o = read_table(spark, data_dir, "orders").filter(F.col("o_custkey").isNotNull())
    order = [F.col("o_orderkey")]
    chunk = F.floor(F.col("o_orderkey") / F.lit(1 << 20))
    pinned = F.col("o_orderpriority") == "1-URGENT"
    ranked = seq.pin_rows(o, ["o_custkey"], order, chunk, pinned, "last_first",
                          original="old_pos")
    return ranked.select("o_orderkey", "o_custkey", "o_orderpriority", "old_pos", "new_pos")


# Reference SQL (DuckDB dialect) for the jobs above.
DOCUMENT_SVG_ENCODE_SQL = """
WITH d AS (SELECT doc_id, text, replace(replace(replace(replace(replace(replace(replace(
  replace(replace(text, '"', ''''), '%', '%25'), '<', '%3C'), '>', '%3E'), '&', '%26'),
  '#', '%23'), '{', '%7B'), '}', '%7D'), ';', '%3B') AS encoded FROM documents)
SELECT doc_id, encoded, encoded <> text FROM d
"""

URGENT_ORDERS_FIRST_SQL = """
WITH o AS (SELECT *, coalesce(o_orderpriority = '1-URGENT', false) AS p,
             row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderkey) AS old_pos
           FROM orders WHERE o_custkey IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY o_custkey, p ORDER BY o_orderkey) AS rk,
        count(*) FILTER (WHERE p) OVER (PARTITION BY o_custkey) AS np FROM o)
SELECT o_orderkey, o_custkey, o_orderpriority, CAST(old_pos AS INTEGER),
       CAST(CASE WHEN p THEN np - rk + 1 ELSE np + rk END AS INTEGER) FROM r
"""
