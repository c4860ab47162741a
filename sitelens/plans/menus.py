"""Menu jobs: re-rank entries with important ones pinned to the front."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequences import pin_rows
from ..sources.tables import read_table

POS_CHUNK = 1 << 12


def _menu_order():
    # Original order: (pos, entry_id) ascending with NULL pos last.
    return [F.col("pos").isNull(), F.col("pos"), F.col("entry_id")]


def _menu_chunk():
    # Chunks of 4096 positions; NULL positions (sorted last) get the last chunk.
    return F.coalesce(F.floor(F.col("pos") / POS_CHUNK), F.lit(1 << 40))


def pinned_menu(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    entries = read_table(spark, data_dir, "menu_entries")
    return pin_rows(entries, ["menu_id"], _menu_order(), _menu_chunk(), F.col("pinned"), mode)


def pin_menu_entries_last_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Important entries moved to the front one by one (ending up reversed)."""
    return pinned_menu(spark, data_dir, "last_first").select(
        "entry_id", "menu_id", "pos", "pinned", "new_pos")


def pin_menu_entries_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Important entries first in their own order, then the rest."""
    return pinned_menu(spark, data_dir, "stable").select(
        "entry_id", "menu_id", "pos", "pinned", "new_pos")


def menu_head_entries(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` entries each menu shows after pinning."""
    top = pinned_menu(spark, data_dir, "stable").filter(F.col("new_pos") <= n)
    return top.select("menu_id", "new_pos", "entry_id", "label", "href")


_PIN_SQL = """
WITH e AS (SELECT *, coalesce(pinned, false) AS p FROM menu_entries),
r AS (SELECT *, row_number() OVER (PARTITION BY menu_id, p ORDER BY pos NULLS LAST, entry_id)
        AS rk, count(*) FILTER (WHERE p) OVER (PARTITION BY menu_id) AS np FROM e)
"""

PIN_MENU_ENTRIES_LAST_FIRST_SQL = _PIN_SQL + """
SELECT entry_id, menu_id, pos, pinned,
       CAST(CASE WHEN p THEN np - rk + 1 ELSE np + rk END AS INTEGER) AS new_pos FROM r
"""

PIN_MENU_ENTRIES_STABLE_SQL = _PIN_SQL + """
SELECT entry_id, menu_id, pos, pinned,
       CAST(CASE WHEN p THEN rk ELSE np + rk END AS INTEGER) AS new_pos FROM r
"""

MENU_HEAD_ENTRIES_SQL = _PIN_SQL + """
SELECT menu_id, CAST(CASE WHEN p THEN rk ELSE np + rk END AS INTEGER) AS new_pos,
       entry_id, label, href
FROM r WHERE CASE WHEN p THEN rk ELSE np + rk END <= 3
"""
