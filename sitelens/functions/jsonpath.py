"""Scoped lookups in JSON settings documents, with built-in JSON functions.

Documents are parsed into ``map<string,string>``: string values come back as
they are, other scalars as their JSON text and nested objects or arrays as
compact JSON text, which is parsed again to go one level deeper.  A parallel
``map<string,variant>`` parse tells nested objects from strings.  Parsing is
strict (no single quotes, no NaN), and a document only counts as an object
when the whole text is exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
          "mode": "PERMISSIVE"}
MAP = "map<string,string>"


def _as_map(text: Column) -> Column:
    return F.from_json(text, MAP, STRICT)


def json_status(doc: Column) -> Column:
    """'null', 'ok' (one complete JSON object), 'not_object' (valid JSON of
    another kind) or 'unparseable' (anything else, truncated text included)."""
    wrapped = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<string>", STRICT)
    # a stray bracket ends one wrapper early but not the other
    member = _as_map(F.concat(F.lit('{"v":'), doc, F.lit("}")))
    single = wrapped.isNotNull() & (F.size(wrapped) == 1) & member.isNotNull()
    obj = _as_map(doc).isNotNull()
    return (F.when(doc.isNull(), F.lit("null"))
            .when(single & obj, F.lit("ok"))
            .when(single, F.lit("not_object"))
            .otherwise(F.lit("unparseable")))


VARIANT_MAP = "map<string,variant>"


def _types(text: Column) -> Column:
    return F.from_json(text, VARIANT_MAP, STRICT)


def _holds_object(types: Column, key: Column) -> Column:
    return F.startswith(F.schema_of_variant(F.try_element_at(types, key)), F.lit("OBJECT"))


def top_object(doc: Column) -> Column:
    """The document as a map when it is a JSON object, else NULL."""
    return F.when(json_status(doc) == "ok", _as_map(doc))


def top_level(doc: Column) -> tuple[Column, Column]:
    """(values, types) of a document that is a JSON object, else NULLs.

    ``values`` maps keys to their text (strings as they are, other values as
    compact JSON); ``types`` maps them to variants, used only to tell
    nested objects from strings that merely look like one.
    """
    ok = json_status(doc) == "ok"
    return F.when(ok, _as_map(doc)), F.when(ok, _types(doc))


def child(values: Column, types: Column, key: Column) -> tuple[Column, Column]:
    """(values, types) of the object at ``key``, NULLs when it is not an object."""
    is_obj = _holds_object(types, key)
    text = F.try_element_at(values, key)
    return F.when(is_obj, _as_map(text)), F.when(is_obj, _types(text))


def path_value(values: Column, types: Column, keys: Sequence[str]) -> Column:
    """Follow ``keys`` in order; NULL on a missing key, a JSON null or a
    non-object on the way."""
    for k in keys[:-1]:
        values, types = child(values, types, F.lit(k))
    return F.try_element_at(values, F.lit(keys[-1]))


def scoped(values: Column, types: Column, scope: Column) -> tuple[Column, Column]:
    """The object the paths are read in: the top level when ``scope`` is NULL,
    otherwise the object at key ``scope`` (exact match), with no fallback."""
    inner_values, inner_types = child(values, types, scope)
    return (F.when(scope.isNull(), values).otherwise(inner_values),
            F.when(scope.isNull(), types).otherwise(inner_types))


def split_path(path: str) -> list[str]:
    return path.split(".")
