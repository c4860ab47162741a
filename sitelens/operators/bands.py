"""Band operators: label, filter, audit and follow readings through bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.bands import (Band, band_condition, band_label, band_matches,
                               bands_overlap, collect_bands, find_band)
from .scan import ordered_scan


def _as_bands(bands: DataFrame | list[Band], scheme: str | None) -> list[Band]:
    if isinstance(bands, DataFrame):
        return collect_bands(bands, scheme)
    return [b for b in bands if scheme is None or b.scheme == scheme]


def assign_bands(df: DataFrame, value: str, bands: DataFrame | list[Band],
                 scheme: str | None = "default", out: str = "band") -> DataFrame:
    """Label each row with the band holding ``value`` (NULL for gaps and NULLs).

    Bounds are inclusive and a NULL bound is open.  When bands of the scheme
    overlap, a row gets one output row per matching band.
    """
    bl = _as_bands(bands, scheme)
    v = F.col(value)
    if not bands_overlap(bl):
        return df.withColumn(out, band_label(v, bl))
    return df.withColumn(out, F.explode_outer(band_matches(v, bl)))


def _tag_scheme(scheme: str):
    def tag(name: Column) -> Column:
        return F.struct(F.lit(scheme).alias("scheme"), name.alias("band"))
    return tag


def assign_bands_all_schemes(df: DataFrame, value: str,
                             bands: DataFrame | list[Band]) -> DataFrame:
    """One row per (row, scheme, matching band); a scheme with no match gives
    one row with a NULL band, so overlaps and gaps stay visible."""
    bl = _as_bands(bands, None)
    v = F.col(value)
    schemes = sorted({b.scheme for b in bl})
    per_scheme = []
    for s in schemes:
        members = [b for b in bl if b.scheme == s]
        m = band_matches(v, members)
        names = F.when(F.size(m) > 0, m).otherwise(F.array(F.lit(None).cast("string")))
        per_scheme.append(F.transform(names, _tag_scheme(s)))
    if not per_scheme:
        return df.withColumns({"scheme": F.lit(None).cast("string"),
                               "band": F.lit(None).cast("string")}).limit(0)
    exploded = df.withColumn("__sb", F.explode(F.flatten(F.array(*per_scheme))))
    return exploded.withColumns({"scheme": F.col("__sb.scheme"),
                                 "band": F.col("__sb.band")}).drop("__sb")


def filter_band(df: DataFrame, value: str, bands: DataFrame | list[Band], op: str,
                band: str, scheme: str | None = "default") -> DataFrame:
    """Keep rows whose ``value`` satisfies ``op`` against the named band.

    The condition is built from literals, so it is pushed into the scan.
    """
    b = find_band(_as_bands(bands, scheme), band)
    return df.filter(band_condition(F.col(value), op, b))


def band_transitions(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                     chunk: Column, value: str, bands: DataFrame | list[Band],
                     op: str, band: str, scheme: str | None = "default",
                     distinct_by: Sequence[str] | None = None) -> DataFrame:
    """Rows where a key enters or leaves a band condition.

    Rows with a NULL value are skipped.  Every key starts outside the
    condition, so a key's first matching row is an ``enter``.
    """
    b = find_band(_as_bands(bands, scheme), band)
    rows = df.filter(F.col(value).isNotNull()).withColumn(
        "__match", band_condition(F.col(value), op, b))
    scanned = ordered_scan(rows, key, order, chunk, prev={"__before": F.col("__match")},
                           distinct_by=distinct_by)
    before = F.coalesce(F.col("__before"), F.lit(False))
    out = scanned.filter(F.col("__match") != before).withColumn(
        "transition", F.when(F.col("__match"), F.lit("enter")).otherwise(F.lit("leave")))
    return out.drop("__match", "__before")


def band_changes(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                 chunk: Column, band: str = "band",
                 distinct_by: Sequence[str] | None = None) -> DataFrame:
    """Rows whose band differs from the key's previous non-NULL band.

    Adds ``from_band`` (NULL for the key's first banded row) and ``to_band``.
    Rows with a NULL band neither emit nor reset the previous band.
    """
    rows = df.filter(F.col(band).isNotNull())
    scanned = ordered_scan(rows, key, order, chunk, prev={"from_band": F.col(band)},
                           distinct_by=distinct_by)
    out = scanned.filter(F.col("from_band").isNull() | (F.col("from_band") != F.col(band)))
    return out.withColumn("to_band", F.col(band))


def band_audit(bands: DataFrame, lo: int = 0, hi: int = 100_000) -> DataFrame:
    """Gaps and overlaps of every scheme over the whole numbers ``lo..hi``.

    A sweep over band boundaries: each scheme's widths are cut into segments
    at every ``lo`` and ``hi + 1``, each segment gets its covering set, and
    adjacent segments with the same set are merged into maximal runs.
    """
    b = bands.select("scheme", "band",
                     F.greatest(F.coalesce("lo", F.lit(lo)), F.lit(lo)).alias("blo"),
                     F.least(F.coalesce("hi", F.lit(hi)), F.lit(hi)).alias("bhi"))
    b = b.filter(F.col("blo") <= F.col("bhi"))
    schemes = bands.select("scheme").distinct()
    cuts = (b.select("scheme", F.col("blo").alias("cut"))
            .unionByName(b.select("scheme", (F.col("bhi") + 1).alias("cut")))
            .unionByName(schemes.select("scheme", F.lit(lo).cast("long").alias("cut")))
            .unionByName(schemes.select("scheme", F.lit(hi + 1).cast("long").alias("cut")))
            .filter((F.col("cut") >= lo) & (F.col("cut") <= hi + 1))
            .distinct())
    w = Window.partitionBy("scheme").orderBy("cut")
    seg = cuts.withColumn("seg_hi", F.lead("cut").over(w) - 1).filter(F.col("seg_hi").isNotNull())
    cover = seg.alias("s").join(
        b.alias("b"),
        (F.col("s.scheme") == F.col("b.scheme")) & (F.col("b.blo") <= F.col("s.cut"))
        & (F.col("b.bhi") >= F.col("s.cut")), "left")
    cover = cover.groupBy(F.col("s.scheme").alias("scheme"), F.col("s.cut").alias("lo"),
                          F.col("s.seg_hi").alias("hi")).agg(
        F.array_sort(F.collect_set(F.col("b.band"))).alias("bands"))
    w2 = Window.partitionBy("scheme").orderBy("lo")
    cover = cover.withColumn("__new", F.coalesce(
        F.lag("bands").over(w2) != F.col("bands"), F.lit(True)).cast("int"))
    cover = cover.withColumn("__run", F.sum("__new").over(
        w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = cover.groupBy("scheme", "__run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                                F.first("bands").alias("bands"))
    runs = runs.withColumn("issue", F.when(F.size("bands") == 0, F.lit("gap"))
                           .when(F.size("bands") >= 2, F.lit("overlap")))
    return runs.filter(F.col("issue").isNotNull()).select(
        "scheme", "issue", F.col("lo").cast("long"), F.col("hi").cast("long"), "bands")
