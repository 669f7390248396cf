"""Column functions that read hyperlinks and text out of raw HTML.

Everything here is a native Spark expression (regular expressions and
higher-order array functions), so it runs inside whole-stage code generation
on the executors with no Python round trip.  The HTML is hand-written and
dirty, so the rules follow what a forgiving HTML parser does:

* a document is read once, from left to right, as comments, ``<script>``/``<style>``
  elements, tags and text, so that markup inside an attribute value, a comment
  or a script is never taken for markup;
* tag and attribute names ignore case, attribute values may be double-,
  single- or unquoted;
* an anchor's text is the concatenation of its text nodes, each stripped of
  surrounding (Unicode) white space;
* character references in attribute values and text are decoded.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rest of an open tag after its name.  A quote opens a value only right after
# '='; elsewhere, as in ``title=it's``, it is an ordinary character.  Possessive
# parts take long values in one step, so tags of any length fit the regex stack.
_REST = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+|["'])*+"""

# What separates text nodes: a comment, a script or style element, or a tag.  What
# is never closed runs to the end of the document.
_SCRIPT = rf"<script(?=[\s/>]){_REST}>.*?(?:</script(?=[\s/>]){_REST}>|\z)"
_HIDDEN = rf"<!--(?:-?>|.*?(?:--!?>|\z))|{_SCRIPT}|{_SCRIPT.replace('script', 'style')}"
MARKUP_RE = rf"(?is)(?:{_HIDDEN}|<[a-z/!?]{_REST}(?:>|\z))"


def _sections_re(tag: str) -> str:
    """Pattern that cuts a document at the tags of one element.

    Its matches follow each other without gaps.  Group 1 is an opening or closing ``tag``
    with everything up to the next one; it is empty for the document's start.
    """
    own = rf"</?{tag}(?=[\s/>]){_REST}>"
    other = rf"(?:[^<]++|{_HIDDEN}|(?!{own})<[a-z/!?]{_REST}(?:>|\z)|<(?![a-z/!?]))*+"
    return rf"(?is)(?:\A{other})?+({own}{other})"


# One attribute of an open tag: a name, optionally '=' and a double-, single- or unquoted value.
ATTRIBUTE_RE = r"""[^\s"'>/=]++(?:\s*+=++\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""


# Name and '=' in front of an attribute's value, removed to leave the value
# (quoted or not).
_ATTR_HEAD_RE = r"(?s)^[^\s=]+\s*(?:=+\s*)?"


def attribute_source(attrs: Column, name: str) -> Column:
    """The whole last attribute ``name`` (``name="v"``) of an open tag, '' when absent."""
    every = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE_RE), F.lit(0))
    named = F.filter(every, lambda a: a.rlike(rf"(?i)^{name}(?![^\s=])"))
    return F.coalesce(F.try_element_at(named, F.lit(-1)), F.lit(""))


def attribute_value(source: Column) -> Column:
    """Value of an attribute taken by :func:`attribute_source`.

    Null when the attribute is absent, '' when it has no value; quotes
    around the value are removed.
    """
    raw = F.regexp_replace(source, _ATTR_HEAD_RE, "")
    quoted = F.substring(raw, 1, 1).isin('"', "'")
    value = F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.when(source != "", value)


# A character reference, or a stretch of text without one.
REFERENCE_RE = r"&(?:#[0-9]++|#[xX][0-9a-fA-F]++|[a-zA-Z][a-zA-Z0-9]*+);?+|&|[^&]++"

# Every named reference of HTML with its characters, as one constant that Spark
# turns into a map when it plans the query.
_NAMED = "\x01".join(f"&{name}\x02{chars}" for name, chars in html5.items())

# Python-style strip: leading and trailing Unicode white space.
STRIP_RE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, F.lit(STRIP_RE), F.lit(""))


def _numeric_reference(ref: Column) -> Column:
    """The character of a reference like ``&#233;`` or ``&#xE9;``; U+FFFD for numbers that are none."""
    digits = F.regexp_extract(ref, "([0-9a-fA-F]+);?$", 1)
    base = F.when(F.lower(F.substring(ref, 3, 1)) == "x", 16).otherwise(10)
    short = F.length(F.regexp_replace(digits, "^0+", "")) <= 8
    code = F.when(short, F.when(base == 16, F.conv(digits, 16, 10)).otherwise(digits).cast("long"))
    known = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(known, char).otherwise("\ufffd")


def decode_entities(c: Column) -> Column:
    """Decode HTML character references, each once, in one pass from left to right.

    Unknown names stay as they are.  Strings without '&' are passed through untouched.
    """
    named = F.str_to_map(F.lit(_NAMED), F.lit("\x01"), F.lit("\x02"))

    def decoded(part: Column) -> Column:
        return (
            F.when(~part.startswith("&"), part)
            .when(part == "&amp;", "&")
            .when(part.startswith("&#"), F.when(F.length(part) > 2, _numeric_reference(part)).otherwise(part))
            .otherwise(F.coalesce(F.try_element_at(named, part), part))
        )

    parts = F.regexp_extract_all(c, F.lit(REFERENCE_RE), F.lit(0))
    return F.when(F.instr(c, "&") > 0, F.array_join(F.transform(parts, decoded), "")).otherwise(c)


def _sections(html: Column, tag: str) -> Column:
    """Parts of a document that start at an opening or closing ``tag``, in order."""
    return F.regexp_extract_all(html, F.lit(_sections_re(tag)), F.lit(1))


def _opening_attributes(section: Column, tag: str) -> Column:
    """Attribute text of the opening tag that a section starts with, '' for a closing tag."""
    return F.regexp_extract(section, rf"(?i)\A<{tag}({_REST})>", 1)


def has_attribute(attrs: Column, name: str) -> Column:
    """True when an open tag's attribute text has attribute ``name``."""
    return attribute_source(attrs, name) != ""


def attribute(attrs: Column, name: str) -> Column:
    """Value of attribute ``name`` in an open tag's attribute text.

    Null when the attribute is absent, '' when it has no value.  When an
    attribute repeats, the last one wins.
    """
    return attribute_value(attribute_source(attrs, name))


def text_nodes(fragment: Column) -> Column:
    """Array of the raw text nodes of a document or a part of it."""
    return F.split(fragment, MARKUP_RE)


def text_of(fragment: Column) -> Column:
    """Concatenated, stripped, decoded text nodes of an HTML fragment."""
    return F.array_join(F.transform(text_nodes(fragment), lambda t: strip_unicode(decode_entities(t))), "")


def anchor_parts(html: Column) -> Column:
    """Array of ``struct(href_source, source)`` for every ``<a>`` with an href, in document order.

    ``href_source`` is the whole href attribute as written, ``source`` the anchor up to the
    next anchor tag.  The attribute's value and the anchor's text are computed after the
    array is exploded, which keeps each expression small.
    """
    pairs = F.transform(
        _sections(html, "a"),
        lambda s: F.struct(
            attribute_source(_opening_attributes(s, "a"), "href").alias("href_source"), s.alias("source")
        ),
    )
    return F.filter(pairs, lambda p: p["href_source"] != "")


def first_element(html: Column, tag: str, class_token: str) -> Column:
    """The first ``<tag>`` element whose class has ``class_token``, from its opening tag on.

    Null when there is none.  Elements of the same tag inside it are part of it; one that is
    never closed runs to the end.
    """

    def marked(section: Column) -> Column:
        value = F.coalesce(attribute(_opening_attributes(section, tag), "class"), F.lit(""))
        return F.array_contains(F.split(strip_unicode(decode_entities(value)), r"(?U)\s+"), class_token)

    sections = _sections(html, tag)
    first = F.array_min(F.transform(sections, lambda s, i: F.when(marked(s), i)))
    rest = F.slice(sections, first + 1, F.size(sections))
    # Sections belong to the element until it has as many closing as opening tags.
    begin = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("taken"))

    def step(state: Column, section: Column) -> Column:
        depth = state["depth"] + F.when(section.startswith("</"), -1).otherwise(1)
        closed = (state["depth"] == 0) & (state["taken"] > 0)
        return F.when(closed, state).otherwise(F.struct(depth.alias("depth"), (state["taken"] + F.when(depth > 0, 1).otherwise(0)).alias("taken")))

    return F.array_join(F.slice(rest, 1, F.aggregate(rest, begin, step)["taken"]), "")
