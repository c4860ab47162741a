"""Theme settings documents: scoped colour lookups, flattening, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.colors import contrast, layered, luminance, parse_color
from ..functions.jsonpath import json_status, top_object
from ..operators.cleaning import project_paths
from ..session import work_path
from ..sources.tables import read_table

# Palette and font settings of a theme document: output column -> path.
PALETTE_PATHS = {
    "bg": "bg", "fg": "fg", "fg_bold": "fg-bold", "fg_light": "fg-light",
    "border": "border", "border_bg": "border-bg", "accent": "accent",
    "font_family": "font.family", "font_size": "font.size", "font_bold": "font.weight.bold",
}


def theme_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Background and foreground colour of each document under its own scope."""
    docs = read_table(spark, data_dir, "theme_docs")
    out = project_paths(docs, "doc", {"bg": "bg", "fg": "fg"}, scope="scope")
    return out.select("doc_id", "site_id", "scope", "bg", "fg")


def theme_palette_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per palette and font setting, read under the row's scope."""
    docs = read_table(spark, data_dir, "theme_docs")
    out = project_paths(docs, "doc", PALETTE_PATHS, scope="scope")
    return out.select("doc_id", "site_id", "scope", *PALETTE_PATHS)


def theme_status(docs: DataFrame) -> DataFrame:
    status = json_status(F.col("doc"))
    keys = F.size(F.array_distinct(F.map_keys(top_object(F.col("doc")))))
    return docs.withColumns({"status": status}).withColumn(
        "top_keys", F.when(F.col("status") == "ok", keys).cast("int"))


def theme_doc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's JSON status; documents that are not objects are set aside."""
    docs = theme_status(read_table(spark, data_dir, "theme_docs"))
    out = work_path(spark, "theme_docs")
    docs.write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select("doc_id", "site_id", "status", "top_keys")


def theme_missing_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and scope: documents missing bg or fg, and unreadable ones."""
    docs = read_table(spark, data_dir, "theme_docs")
    looked = project_paths(theme_status(docs), "doc", {"bg": "bg", "fg": "fg"}, scope="scope")
    return looked.groupBy("site_id", "scope").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("bg").isNull()).alias("missing_bg"),
        F.count_if(F.col("fg").isNull()).alias("missing_fg"),
        F.count_if(F.col("status") != "ok").alias("bad_docs"))


TEXT_COLORS = ("fg", "fg_bold", "fg_light")
#: Least contrast that the accessibility guidelines ask of normal text.
READABLE_CONTRAST = 4.5


def text_contrasts(palettes: DataFrame) -> DataFrame:
    """How well each text colour of a palette reads on its background.

    A background that can be seen through lies on white.  ``status`` is missing,
    invalid, low or ok; the first two have no contrast.
    """
    roles = F.explode(F.array(*[F.struct(F.lit(c).alias("role"), F.col(c).alias("text")) for c in TEXT_COLORS]))
    white = F.array(*[F.lit(255.0)] * 3)
    # each step uses the one before several times, so it gets a column of its own
    back = palettes.withColumn("back", parse_color(F.col("bg"))).withColumn("back", layered(F.col("back"), white))
    rows = back.withColumn("back_light", luminance(F.col("back"))).select("*", roles.alias("r"))
    seen = rows.withColumn("color", parse_color(F.col("r.text"))).withColumn(
        "color", layered(F.col("color"), F.col("back")))
    ratio = contrast(F.col("back_light"), luminance(F.col("color")))
    status = (F.when(F.col("bg").isNull() | F.col("r.text").isNull(), "missing")
              .when(F.col("contrast").isNull(), "invalid")
              .when(F.col("contrast") < READABLE_CONTRAST, "low").otherwise("ok"))
    return seen.withColumn("contrast", ratio).select(
        "doc_id", "site_id", "r.role", "contrast", status.alias("status"))


def theme_contrast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contrast of every text colour of each theme document with its background."""
    return text_contrasts(theme_palette_flatten(spark, data_dir))
