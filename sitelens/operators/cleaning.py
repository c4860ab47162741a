"""Field cleaning: placeholders, literal rewrites and nested projections."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import jsonpath
from ..functions.text import check_rules, replace_all


def fill_placeholders(df: DataFrame, placeholders: Mapping[str, str],
                      flag_suffix: str = "_is_placeholder") -> DataFrame:
    """Replace blank values by their placeholder text and flag them.

    A value that is NULL, '' or exactly the placeholder becomes the
    placeholder and gets a true flag; every other value is kept with a false
    flag.  Matching is exact: no trimming, no case folding.
    """
    cols = {}
    for c, text in placeholders.items():
        blank = F.col(c).isNull() | (F.col(c) == "") | (F.col(c) == F.lit(text))
        cols[c] = F.when(blank, F.lit(text)).otherwise(F.col(c))
        cols[c + flag_suffix] = blank
    return df.withColumns(cols)


def strip_placeholders(df: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    """Turn values exactly equal to their placeholder into ''; NULL stays NULL."""
    return df.withColumns({
        c: F.when(F.col(c) == F.lit(text), F.lit("")).otherwise(F.col(c))
        for c, text in placeholders.items()})


def rewrite_text(df: DataFrame, cols: Sequence[str],
                 rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Apply ordered literal replacements to string or array<string> columns.

    Array elements are each rewritten once, keeping order, repeats, NULL
    elements, and NULL or empty lists.
    """
    check_rules(rules)
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.ArrayType):
            out[c] = F.transform(F.col(c), lambda e: replace_all(e, rules))
        else:
            out[c] = replace_all(F.col(c), rules)
    return df.withColumns(out)


def project_paths(df: DataFrame, doc: str, paths: Mapping[str, str],
                  scope: str | None = None) -> DataFrame:
    """Add one column per dotted JSON path, read under the row's scope.

    ``paths`` maps output column names to paths such as ``font.weight.bold``.
    With ``scope`` the paths are read inside the object at that key of the
    row's document (exact, case-sensitive; no fallback to the top level).
    """
    values, types = jsonpath.top_level(F.col(doc))
    d = df.withColumns({"__v": values, "__t": types})
    if scope is None:
        base_v, base_t = F.col("__v"), F.col("__t")
    else:
        base_v, base_t = jsonpath.scoped(F.col("__v"), F.col("__t"), F.col(scope))
    d = d.withColumns({"__bv": base_v, "__bt": base_t})
    d = d.withColumns({name: jsonpath.path_value(F.col("__bv"), F.col("__bt"),
                                                 jsonpath.split_path(p))
                       for name, p in paths.items()})
    return d.drop("__v", "__t", "__bv", "__bt")
