"""Literal text rewriting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def trimmed(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Whether a text holds nothing but spaces, tabs and line breaks; NULL for NULL."""
    return ~text.rlike("[^ \\t\\n\\x0B\\f\\r]")

# The data-URI preset for inline SVG: double quotes become single quotes,
# then these characters are percent-encoded, in this order.  Spaces and all
# other characters stay as they are.
SVG_URL_RULES = (
    ('"', "'"),
    ("%", "%25"),
    ("<", "%3C"),
    (">", "%3E"),
    ("&", "%26"),
    ("#", "%23"),
    ("{", "%7B"),
    ("}", "%7D"),
    (";", "%3B"),
)


def check_rules(rules: Sequence[tuple[str, str]]) -> None:
    for search, _ in rules:
        if not search:
            raise ValueError("a replacement rule needs a non-empty search string")


def replace_all(text: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal replacements in order.

    Each rule replaces every non-overlapping occurrence left to right and does
    not rescan what it inserted; later rules see earlier output.  NULL stays
    NULL.
    """
    check_rules(rules)
    out = text
    for search, repl in rules:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def svg_data_uri(svg: Column) -> Column:
    """Encode SVG markup for use inside a CSS ``url("data:image/svg+xml;...")``."""
    return replace_all(svg, SVG_URL_RULES)
