"""Named inclusive width ranges ("bands") compiled into column expressions.

A band table is a small dimension: ``(scheme, band, lo, hi)`` with inclusive
bounds and NULL meaning an open end.  Band lookups are compiled into literal
expressions (``CASE WHEN``, array filters) so assigning or filtering by band
is a projection inside whole-stage codegen, with no join and no shuffle, and
comparisons on a plain column are pushed to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the number of bands compiled into one expression.  Band
# tables describe screen-size classes; anything larger is a data error.
MAX_BANDS = 10_000

# The band condition operators: at/above, at/below, above, below, outside,
# inside a named band.
OPERATORS = (">=", "<=", ">", "<", "!", "=")


@dataclass(frozen=True)
class Band:
    scheme: str | None
    band: str
    lo: int | None
    hi: int | None


def collect_bands(bands: DataFrame, scheme: str | None = None) -> list[Band]:
    """Fetch a band table (optionally one scheme) after checking its size."""
    if scheme is not None:
        bands = bands.filter(F.col("scheme") == F.lit(scheme))
    cols = [c for c in ("scheme", "band", "lo", "hi") if c in bands.columns]
    # A bounded read (no shuffle); repeated rows are copies and are merged here.
    rows = bands.select(*cols).limit(MAX_BANDS + 1).collect()
    if len(rows) > MAX_BANDS:
        raise ValueError(f"band table has more than {MAX_BANDS} rows")
    out = list({Band(r["scheme"] if "scheme" in cols else None, r["band"], r["lo"], r["hi"])
                for r in rows})
    return sorted(out, key=lambda b: (b.scheme or "", b.lo if b.lo is not None else -2**63,
                                      b.band))


def find_band(bands: list[Band], name: str) -> Band:
    found = [b for b in bands if b.band == name]
    if not found:
        raise ValueError(f"unknown band {name!r}")
    if len(found) > 1:
        raise ValueError(f"band {name!r} is defined more than once")
    return found[0]


def in_band(value: Column, band: Band) -> Column:
    """``lo <= value <= hi`` with open bounds unchecked (NULL when value is NULL)."""
    cond = F.lit(True)
    if band.lo is not None:
        cond = cond & (value >= F.lit(band.lo))
    if band.hi is not None:
        cond = cond & (value <= F.lit(band.hi))
    return F.when(value.isNotNull(), cond)


def band_condition(value: Column, op: str, band: Band) -> Column:
    """Boolean column: does ``value`` satisfy ``op`` against ``band``?

    ``>=`` at or above the band, ``<=`` at or below it, ``>`` above it,
    ``<`` below it, ``!`` outside it, ``=`` inside it.  A missing bound makes
    a side always true (``>=``, ``<=``, ``=``) or never true (``>``, ``<``,
    ``!``).  A NULL value never matches; the result is never NULL.
    """
    lo, hi = band.lo, band.hi
    if op == ">=":
        cond = F.lit(True) if lo is None else value >= F.lit(lo)
    elif op == "<=":
        cond = F.lit(True) if hi is None else value <= F.lit(hi)
    elif op == ">":
        cond = F.lit(False) if hi is None else value >= F.lit(hi + 1)
    elif op == "<":
        cond = F.lit(False) if lo is None else value <= F.lit(lo - 1)
    elif op == "!":
        parts = []
        if lo is not None:
            parts.append(value <= F.lit(lo - 1))
        if hi is not None:
            parts.append(value >= F.lit(hi + 1))
        cond = F.lit(False)
        if parts:
            cond = parts[0]
            for p in parts[1:]:
                cond = cond | p
    elif op == "=":
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= F.lit(lo))
        if hi is not None:
            cond = cond & (value <= F.lit(hi))
    else:
        raise ValueError(f"unknown band operator {op!r}; expected one of {OPERATORS}")
    return value.isNotNull() & cond


def bands_overlap(bands: list[Band]) -> bool:
    """True when two bands of the list share an integer or fractional value."""
    spans = []
    for b in bands:
        lo = float("-inf") if b.lo is None else b.lo
        hi = float("inf") if b.hi is None else b.hi
        if lo <= hi:
            spans.append((lo, hi))
    spans.sort()
    return any(spans[i + 1][0] <= spans[i][1] for i in range(len(spans) - 1))


def band_label(value: Column, bands: list[Band]) -> Column:
    """Name of the band holding ``value`` (first match), NULL when none does."""
    expr = None
    for b in bands:
        cond = in_band(value, b)
        expr = F.when(cond, F.lit(b.band)) if expr is None else expr.when(cond, F.lit(b.band))
    return F.lit(None).cast("string") if expr is None else expr


def band_matches(value: Column, bands: list[Band]) -> Column:
    """Array of the names of every band holding ``value`` (empty when none)."""
    if not bands:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(in_band(value, b), F.lit(b.band)) for b in bands]))
