"""Navigation-link operators over a page table."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import navparse
from ..functions.links import escape_markup, link_kind
from ..session import pickle_by_value

LINK_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("depth", T.IntegerType()), T.StructField("href", T.StringType()),
    T.StructField("target", T.StringType()), T.StructField("text", T.StringType())])


def _parse_batches(batches):
    import pyarrow as pa
    for batch in batches:
        ids = batch.column(0).to_pylist()
        docs = batch.column(1).to_pylist()
        cols = ([], [], [], [], [], [])
        for pid, html in zip(ids, docs):
            for pos, depth, href, target, text in navparse.extract_links(html):
                for c, v in zip(cols, (pid, pos, depth, href, target, text)):
                    c.append(v)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int32()),
             pa.array(cols[2], pa.int32()), pa.array(cols[3], pa.string()),
             pa.array(cols[4], pa.string()), pa.array(cols[5], pa.string())],
            schema=pa.schema([("page_id", pa.int64()), ("pos", pa.int32()),
                              ("depth", pa.int32()), ("href", pa.string()),
                              ("target", pa.string()), ("text", pa.string())]))


def extract_nav_links(pages: DataFrame, id_col: str = "page_id",
                      html_col: str = "html") -> DataFrame:
    """One row per anchor inside any nav element of each page.

    Output ``(page_id, pos, depth, href, target, text)``.  Only the id and
    HTML columns cross into the Python workers (Arrow batches, no shuffle).
    """
    pickle_by_value(navparse)
    pickle_by_value(sys.modules[__name__])
    src = pages.select(F.col(id_col).cast("long").alias("page_id"),
                       F.col(html_col).alias("html"))
    return src.mapInArrow(_parse_batches, LINK_SCHEMA)


def classify_links(links: DataFrame, panel_id: str = "navPanel") -> DataFrame:
    """Add ``kind`` (inert, panel, new_window, same_window) and ``navigable``."""
    kind = link_kind(F.col("href"), F.col("target"), panel_id)
    return links.withColumn("kind", kind).withColumn(
        "navigable", F.col("kind").isin("new_window", "same_window"))


def menu_piece() -> F.Column:
    """Menu markup of one link, with & < > " escaped in attributes and text."""
    d = F.col("depth").cast("string")
    target = F.when(F.coalesce(F.col("target"), F.lit("")) != "",
                    F.concat(F.lit(' target="'), escape_markup(F.col("target")), F.lit('"')))
    href = F.when(F.coalesce(F.col("href"), F.lit("")) != "",
                  F.concat(F.lit(' href="'), escape_markup(F.col("href")), F.lit('"')))
    return F.concat(F.lit('<a class="link depth-'), d, F.lit('"'),
                    F.coalesce(target, F.lit("")), F.coalesce(href, F.lit("")),
                    F.lit('><span class="indent-'), d, F.lit('"></span>'),
                    escape_markup(F.coalesce(F.col("text"), F.lit(""))), F.lit("</a>"))


def render_nav_list(links: DataFrame, key: str = "page_id", order: str = "pos") -> DataFrame:
    """Fold each key's links, in ``order``, into one flattened menu string."""
    pieces = links.select(key, F.struct(F.col(order).alias("o"), menu_piece().alias("m"))
                          .alias("p"))
    folded = pieces.groupBy(key).agg(F.array_sort(F.collect_list("p")).alias("ps"))
    return folded.select(key, F.array_join(F.transform("ps", lambda p: p["m"]), "").alias("menu"),
                         F.size("ps").cast("int").alias("link_count"))
