"""Inline SVG icon jobs: data-URI encoding and class-list rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import SVG_URL_RULES
from ..operators.cleaning import rewrite_text
from ..sources.tables import read_table

# Class renaming rules for icon class lists, applied in order.
CLASS_LIST_RULES = (("fa-", "icon-"), ("a", "aa"))


def svg_data_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """SVG markup encoded for embedding as a data URI in a style sheet."""
    icons = read_table(spark, data_dir, "icon_sources")
    out = rewrite_text(icons, ["svg"], SVG_URL_RULES)
    return out.select("icon_id", out["svg"].alias("encoded"))


def rewrite_class_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class-list element rewritten once by the ordered rules."""
    icons = read_table(spark, data_dir, "icon_sources")
    return rewrite_text(icons, ["class_list"], CLASS_LIST_RULES).select("icon_id", "class_list")


SVG_DATA_URI_SQL = """
SELECT icon_id, replace(replace(replace(replace(replace(replace(replace(replace(replace(
  svg, '"', ''''), '%', '%25'), '<', '%3C'), '>', '%3E'), '&', '%26'), '#', '%23'),
  '{', '%7B'), '}', '%7D'), ';', '%3B') AS encoded
FROM icon_sources
"""

REWRITE_CLASS_LISTS_SQL = """
SELECT icon_id, list_transform(class_list, lambda e: replace(replace(e, 'fa-', 'icon-'), 'a', 'aa'))
FROM icon_sources
"""
