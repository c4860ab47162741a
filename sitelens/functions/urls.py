"""URL normalization and relative-reference resolution as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ABS = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def _group(url: Column, i: int) -> Column:
    return F.regexp_extract(url, _ABS, i)


def is_absolute(url: Column) -> Column:
    return F.regexp_like(url, F.lit(_ABS))


def url_scheme(url: Column) -> Column:
    """Lower-cased scheme of a URL with one, else NULL."""
    s = F.regexp_extract(url, _SCHEME, 1)
    return F.when(s != "", F.lower(s))


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL (user info and port removed)."""
    auth = _group(url, 2)
    host = F.regexp_replace(F.regexp_replace(auth, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(is_absolute(url), F.lower(host))


def norm_url(url: Column) -> Column:
    """Scheme and host lower-cased, http written as https, query and fragment
    removed, an empty path written as '/', the path otherwise kept."""
    scheme = F.lower(_group(url, 1))
    scheme = F.when(scheme == "http", F.lit("https")).otherwise(scheme)
    path = _group(url, 3)
    path = F.when(path == "", F.lit("/")).otherwise(path)
    return F.when(is_absolute(url),
                  F.concat(scheme, F.lit("://"), F.lower(_group(url, 2)), path))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 dot-segment removal for an absolute path."""
    segs = F.split(path, "/")
    rest = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    stack = F.aggregate(
        rest, F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))))
    last = F.element_at(segs, -1)
    stack = F.when(last.isin(".", ".."), F.concat(stack, F.array(F.lit("")))).otherwise(stack)
    return F.concat(F.lit("/"), F.array_join(stack, "/"))


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the absolute ``base`` (RFC 3986), returning the
    result without query or fragment (they are dropped by normalization)."""
    ref = F.trim(href)
    ref_path = F.regexp_extract(ref, r"^([^?#]*)", 1)
    b_scheme = _group(base, 1)
    b_auth = _group(base, 2)
    b_path = _group(base, 3)
    b_path = F.when(b_path == "", F.lit("/")).otherwise(b_path)
    has_scheme = F.regexp_like(ref, F.lit(_SCHEME))
    # Absolute reference with an authority, or with a scheme but no authority.
    absolute = F.when(is_absolute(ref), F.concat(
        F.lower(_group(ref, 1)), F.lit("://"), _group(ref, 2),
        remove_dot_segments(F.when(_group(ref, 3) == "", F.lit("/")).otherwise(_group(ref, 3)))))
    net = F.regexp_extract(ref_path, r"^//([^/]*)(.*)$", 1)
    net_path = F.regexp_extract(ref_path, r"^//([^/]*)(.*)$", 2)
    from_net = F.concat(b_scheme, F.lit("://"), net,
                        remove_dot_segments(F.when(net_path == "", F.lit("/")).otherwise(net_path)))
    from_root = F.concat(b_scheme, F.lit("://"), b_auth, remove_dot_segments(ref_path))
    same_doc = F.concat(b_scheme, F.lit("://"), b_auth, b_path)
    merged = F.concat(F.regexp_replace(b_path, r"[^/]*$", ""), ref_path)
    from_rel = F.concat(b_scheme, F.lit("://"), b_auth, remove_dot_segments(merged))
    return (F.when(href.isNull(), F.lit(None).cast("string"))
            .when(has_scheme, F.when(is_absolute(ref), absolute).otherwise(ref))
            .when(F.startswith(ref_path, F.lit("//")), from_net)
            .when(F.startswith(ref_path, F.lit("/")), from_root)
            .when(ref_path == "", same_doc)
            .otherwise(from_rel))
