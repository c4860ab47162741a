"""Declared schemas of the input tables.

Reading with a declared schema skips inference, fails fast on drift and
lets the Parquet reader prune columns and push filters.
"""

from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SESSIONS = _schema(("session_id", _L), ("site_id", _L), ("started_at", _TS),
                   ("user_agent", _S), ("pixel_ratio", _D), ("landing_url", _S),
                   ("device_kind", _S))
VIEWPORT_LOG = _schema(("event_id", _L), ("session_id", _L), ("ts", _TS), ("seq", _L),
                       ("width", _D), ("height", _D), ("received_at", _TS))
TOUCH_LOG = _schema(("event_id", _L), ("session_id", _L), ("ts", _TS), ("seq", _L),
                    ("phase", _S), ("x", _D), ("y", _D), ("received_at", _TS))
PANEL_LOG = _schema(("event_id", _L), ("session_id", _L), ("ts", _TS), ("seq", _L),
                    ("action", _S), ("href", _S), ("received_at", _TS))
BAND_SETS = _schema(("scheme", _S), ("band", _S), ("lo", _L), ("hi", _L))
WEB_PAGES = _schema(("page_id", _L), ("site_id", _L), ("url", _S), ("crawled_at", _TS),
                    ("status", _I), ("html", _S))
FORM_POSTS = _schema(("post_id", _L), ("site_id", _L), ("submitted_at", _TS), ("name", _S),
                     ("email", _S), ("message", _S), ("subject", _S))
ICON_SOURCES = _schema(("icon_id", _L), ("site_id", _L), ("name", _S), ("svg", _S),
                       ("class_list", T.ArrayType(_S)))
THEME_DOCS = _schema(("doc_id", _L), ("site_id", _L), ("scope", _S), ("doc", _S))
MENU_ENTRIES = _schema(("entry_id", _L), ("menu_id", _L), ("pos", _I), ("label", _S),
                       ("href", _S), ("pinned", _B))
# Shared tables used by the stand-in jobs.
EVENTS = _schema(("event_id", _L), ("ts", _NTZ), ("user_id", _L), ("event_type", _S),
                 ("value", _D), ("props", _S))
PAGES = _schema(("page_id", _L), ("url", _S), ("html", _S))
CUSTOMER = _schema(("c_custkey", _L), ("c_name", _S), ("c_nationkey", _I),
                   ("c_acctbal", _D), ("c_mktsegment", _S))
ORDERS = _schema(("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S),
                 ("o_totalprice", _D), ("o_orderdate", _NTZ), ("o_orderpriority", _S))
DOCUMENTS = _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S),
                    ("n_chars", _L))

TABLES = {
    "sessions": SESSIONS,
    "viewport_log": VIEWPORT_LOG,
    "touch_log": TOUCH_LOG,
    "panel_log": PANEL_LOG,
    "band_sets": BAND_SETS,
    "web_pages": WEB_PAGES,
    "form_posts": FORM_POSTS,
    "icon_sources": ICON_SOURCES,
    "theme_docs": THEME_DOCS,
    "menu_entries": MENU_ENTRIES,
    "events": EVENTS,
    "pages": PAGES,
    "customer": CUSTOMER,
    "orders": ORDERS,
    "documents": DOCUMENTS,
}
