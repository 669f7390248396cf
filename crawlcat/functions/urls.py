"""Column functions for URL algebra: resolution, prefixes, names and keys.

Two absolutizers exist on purpose and must not be merged:

* :func:`resolve_rfc3986` -- standard reference resolution (RFC 3986 §5),
  used for data-hub links;
* :func:`absolutize_prefix` -- the report library's simpler prefix rule,
  which treats '//host/x', '../x' and other schemes differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3986 appendix B split, with a validated scheme:
# 1 scheme, 2 '//'+authority, 3 authority, 4 path, 5 '?'+query, 6 query,
# 7 '#'+fragment, 8 fragment.
URI_RE = r"(?s)^(?:([a-zA-Z][a-zA-Z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def _part(c: Column, group: int) -> Column:
    return F.regexp_extract(c, URI_RE, group)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 §5.2.4 on a path column, as a fold over its segments."""
    is_abs = path.startswith("/")
    segs = F.split(path, "/")
    body = F.when(is_abs, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))).otherwise(segs)
    empty = F.array().cast("array<string>")

    def step(acc: Column, s: Column) -> Column:
        return (
            F.when(s == ".", acc)
            .when(s == "..", F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
            .otherwise(F.concat(acc, F.array(s)))
        )

    stack = F.aggregate(body, empty, step)
    trailing = F.try_element_at(body, F.lit(-1)).isin(".", "..")
    return F.concat(
        F.when(is_abs, F.lit("/")).otherwise(F.lit("")),
        F.array_join(stack, "/"),
        F.when(trailing & (F.size(stack) > 0), F.lit("/")).otherwise(F.lit("")),
    )


def resolve_rfc3986(base: Column, ref: Column) -> Column:
    """Resolve reference ``ref`` against absolute URL ``base`` (RFC 3986 §5.2).

    An absolute reference with another scheme than the base is returned as
    is; a same-scheme reference without authority ('https:x.csv') is treated
    as relative, as lenient resolvers do.  Case and spaces are kept.
    """
    r_scheme = _part(ref, 1)
    r_has_auth = _part(ref, 2) != ""
    r_auth = _part(ref, 3)
    r_path = _part(ref, 4)
    r_has_query = _part(ref, 5) != ""
    r_query = _part(ref, 6)
    r_has_frag = _part(ref, 7) != ""
    r_frag = _part(ref, 8)

    b_scheme = _part(base, 1)
    b_has_auth = _part(base, 2) != ""
    b_auth = _part(base, 3)
    b_path = _part(base, 4)
    b_has_query = _part(base, 5) != ""
    b_query = _part(base, 6)

    has_scheme = r_scheme != ""
    same_scheme = F.lower(r_scheme) == F.lower(b_scheme)
    other_scheme = has_scheme & ~same_scheme
    # Treat the reference as absolute when it has a scheme and, for the base
    # scheme, also an authority.
    absolute = has_scheme & r_has_auth

    merged = F.when(b_has_auth & (b_path == ""), F.concat(F.lit("/"), r_path)).otherwise(
        F.concat(F.regexp_extract(b_path, r"(?s)^(.*/)?", 1), r_path)
    )

    t_scheme = F.when(absolute, r_scheme).otherwise(b_scheme)
    t_has_auth = F.when(absolute | r_has_auth, F.lit(True)).otherwise(b_has_auth)
    t_auth = F.when(absolute | r_has_auth, r_auth).otherwise(b_auth)
    t_path = (
        F.when(absolute | r_has_auth, remove_dot_segments(r_path))
        .when(r_path == "", b_path)
        .when(r_path.startswith("/"), remove_dot_segments(r_path))
        .otherwise(remove_dot_segments(merged))
    )
    keep_base_query = ~(absolute | r_has_auth) & (r_path == "") & ~r_has_query
    t_has_query = F.when(keep_base_query, b_has_query).otherwise(r_has_query)
    t_query = F.when(keep_base_query, b_query).otherwise(r_query)

    resolved = F.concat(
        t_scheme,
        F.lit(":"),
        F.when(t_has_auth, F.concat(F.lit("//"), t_auth)).otherwise(F.lit("")),
        t_path,
        F.when(t_has_query, F.concat(F.lit("?"), t_query)).otherwise(F.lit("")),
        F.when(r_has_frag, F.concat(F.lit("#"), r_frag)).otherwise(F.lit("")),
    )
    return F.when(ref.isNull(), F.lit(None)).when(other_scheme, ref).otherwise(resolved)


def site_root(url: Column) -> Column:
    """scheme://host of an absolute URL."""
    return F.regexp_extract(url, r"^([a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*)", 1)


def absolutize_prefix(site: Column, href: Column) -> Column:
    """The library's prefix rule: '/x' -> site+'/x'; not 'http…' -> site+'/'+x; else as is."""
    return (
        F.when(href.startswith("/"), F.concat(site, href))
        .when(~href.startswith("http"), F.concat(site, F.lit("/"), href))
        .otherwise(href)
    )


def url_path(url: Column) -> Column:
    """Path part of a URL: no scheme, authority, query or fragment."""
    return _part(url, 4)


def basename(url: Column) -> Column:
    """Last path segment: query, fragment and ';' parameters removed, trailing '/' ignored."""
    path = F.regexp_replace(url_path(url), r";[^/]*$", "")
    path = F.regexp_replace(path, r"/+$", "")
    return F.element_at(F.split(path, "/"), -1)


def fallback_filename(url: Column, prefix: Column) -> Column:
    """Basename of ``url``, or ``prefix_<md5[:8]>.csv`` when it is empty."""
    name = basename(url)
    return F.when(
        name == "", F.concat(prefix, F.lit("_"), F.substring(F.md5(url), 1, 8), F.lit(".csv"))
    ).otherwise(name)


def file_type(href: Column) -> Column:
    """Library file-type label: after the last '.', lower-cased, cut at the first '?'."""
    tail = F.lower(F.element_at(F.split(href, r"\."), -1))
    return F.element_at(F.split(tail, r"\?"), 1)


def url_key(url: Column) -> Column:
    """Manifest key of a URL: MD5 hex of its UTF-8 bytes."""
    return F.md5(url)


def has_any_extension(href: Column, extensions: tuple[str, ...]) -> Column:
    """True when the lower-cased href contains any of ``extensions`` anywhere."""
    low = F.lower(href)
    cond = F.lit(False)
    for ext in extensions:
        cond = cond | F.contains(low, F.lit(ext))
    return cond
