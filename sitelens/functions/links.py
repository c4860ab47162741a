"""Link expressions: the panel click rule and menu markup pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("inert", "panel", "new_window", "same_window")


def link_kind(href: Column, target: Column, panel_id: str) -> Column:
    """How a click on the link behaves, by the first rule that applies.

    'inert' for a NULL, '' or '#' href; 'panel' for exactly '#<panel_id>';
    'new_window' for target exactly '_blank'; 'same_window' otherwise (other
    fragments included).  Comparisons are exact.
    """
    return (F.when(href.isNull() | href.isin("", "#"), F.lit("inert"))
            .when(href == F.lit("#" + panel_id), F.lit("panel"))
            .when(F.coalesce(target == F.lit("_blank"), F.lit(False)), F.lit("new_window"))
            .otherwise(F.lit("same_window")))


def escape_markup(text: Column) -> Column:
    """Escape & < > " for HTML text and attribute values (& first)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))
