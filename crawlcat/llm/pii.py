"""Personal data in texts, plain or disguised, with exact source positions.

Plain e-mail addresses, IPv4 addresses, card numbers and phone numbers are
found in the text as it stands.  Disguised ones (``jane (at) mail dot example
dot org``, spelled-out digits, look-alike letters) are found in a normalised
copy.  Each rewrite keeps, for every character it produces, the range of source
characters it came from, so a find in the copy maps back to the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.llm.rows import documents, map_rows

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits that a match attempt already covered.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    even = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (odd + even) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work outward from each @, so long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def plain_spans(text: str) -> list[Span]:
    """Undisguised finds, leftmost and non-overlapping within each kind."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# Letters of other scripts that look like a Latin letter.
_LOOK_ALIKES = dict(
    zip(
        "АВЕКМНОРСТХУЅІЈаеорсхуѕіјһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανρ",
        "ABEKMHOPCTXYSIJaeopcxysijhdqwABEZHIKMNOPTYXoavp",
        strict=True,
    )
)
_INVISIBLE = frozenset("­​‌‍⁠﻿")
_FOREIGN = re.compile("[­Ͱ-ԯ؀-෿​-‍‐-―⁠﹐-﹫﻿＀-￯]")

_DIGIT_WORDS = {
    "0": "zero oh null cero zéro",
    "1": "one eins uno un",
    "2": "two zwei zwo dos deux",
    "3": "three drei tres trois",
    "4": "four vier cuatro quatre",
    "5": "five fünf cinco cinq",
    "6": "six sechs seis",
    "7": "seven sieben siete sept",
    "8": "eight acht ocho huit",
    "9": "nine neun nueve neuf",
}
_DIGIT_OF = {word: digit for digit, words in _DIGIT_WORDS.items() for word in words.split()}
_ONE_DIGIT = rf"(?:{'|'.join(sorted(_DIGIT_OF, key=len, reverse=True))}|[0-9])"
# At least four in a row, one of them a word: fewer are ordinary prose.
_SPELLED = re.compile(rf"\b(?:plus[ -]+)?{_ONE_DIGIT}(?:[ ,-]+{_ONE_DIGIT}){{3,}}\b", re.IGNORECASE)
_DIGIT_WORD = rf"(?:{'|'.join(sorted(_DIGIT_OF, key=len, reverse=True))})"
# Hints are looked for in lower-case text, which is much faster than ignoring case.
_SPELLED_HINT = re.compile(rf"\b(?:{_DIGIT_WORD}[ ,-]+{_ONE_DIGIT}|[0-9][ ,-]+{_DIGIT_WORD})")
# Between four numbers, a dot may be a word, and up to three digits may be spelled.
_DOT_WORDS = ("dot", "punkt", "punto", "point")
_SHORT_NUMBER = rf"(?:[0-9]{{1,3}}|{_DIGIT_WORD}(?:[ -]+{_ONE_DIGIT}){{0,2}})"
_DOT = rf"(?:\s+(?:{'|'.join(_DOT_WORDS)})\s+|\.)"
_DOTTED = re.compile(rf"\b{_SHORT_NUMBER}(?:{_DOT}{_SHORT_NUMBER}){{3}}\b", re.IGNORECASE)
_DOTTED_HINT = re.compile(rf"(?:dot|p(?:unkt|unto|oint))\s+{_ONE_DIGIT}|\.{_DIGIT_WORD}")
_DOTTED_PART = re.compile(r"\.|[^\W_]+")
_TOKEN = re.compile(r"[^\W_]+")

_BRACKETED = re.compile(r"(?:[(\[{<]\s*(at|dot|punkt|punto|point|@|\.)\s*[)\]}>])\s*", re.IGNORECASE)
# Domain endings: all country codes, and common others that seldom follow "dot" in prose.
_ENDINGS = """
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd
    cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge
    gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh
    ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw
    mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb
    sc sd se sg sh si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk
    us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
    com org net edu gov mil int info biz name pro aero coop museum jobs mobi tel cat asia app dev blog shop store online
    site website tech cloud xyz email digital software agency media news academy berlin hamburg wien paris london nyc
""".split()
# Bare words count only in the whole shape "name at host dot ending", which is looked for from its "at".  Country codes that are
# also English words end no address after "the" and the like.  After a host of several
# parts, any word but "dot" can be the ending.
_WORDED_HOST = re.compile(
    r"(?<!\s)(?:\s+at\s+|\s*@\s*)"
    r"(?!(?:the|a|an|this|that|each|every|one|my|your|his|her|its|our|their)\s+dot\s+"
    r"(?:am|as|at|be|by|do|in|is|me|my|no|so|to)\b)"
    r"(?:[A-Za-z0-9-]+(?:(?:\s+dot\s+|\.)[A-Za-z0-9-]+)*?\s+dot\s+"
    rf"(?:{'|'.join(_ENDINGS)})(?:\s+dot\s+[a-z]{{2}})?(?![A-Za-z0-9])"
    r"|(?:(?!dot\b)[A-Za-z0-9-]+(?:\s+dot\s+|\.)){2,}(?!dot\b)[a-z]{2,}(?![A-Za-z0-9]))",
    re.IGNORECASE,
)
_WORDED_NAME = re.compile(r"[A-Za-z0-9._%+-]+(?:\s+dot\s+[A-Za-z0-9._%+-]+)*", re.IGNORECASE)
_WORDED_PART = re.compile(r"\s+(at|dot|@)\s+", re.IGNORECASE)

Edit = tuple[int, int, str]


def _fold_letters(text: str) -> Iterator[Edit]:
    """Look-alike letters, full-width forms, foreign digits, invisible characters."""
    for m in _FOREIGN.finditer(text):
        c = m[0]
        if c in _INVISIBLE:
            yield m.start(), m.end(), ""
        elif plain := _LOOK_ALIKES.get(c):
            yield m.start(), m.end(), plain
        elif c.isdecimal():
            yield m.start(), m.end(), str(unicodedata.decimal(c))
        elif "‐" <= c <= "―":
            yield m.start(), m.end(), "-"
        elif len(plain := unicodedata.normalize("NFKC", c)) == 1 and plain.isascii():
            yield m.start(), m.end(), plain


def _join_addresses(text: str) -> Iterator[Edit]:
    """``(at)`` and ``[dot]`` anywhere, bare "at" and "dot" in a whole address."""
    sign = lambda word: "@" if word.lower() in ("at", "@") else "."
    if "(" in text or "[" in text or "{" in text or "<" in text:
        done = 0
        for m in _BRACKETED.finditer(text):
            start = m.start()
            while start > done and text[start - 1].isspace():
                start -= 1
            done = m.end()
            yield start, done, sign(m[1])


def _join_worded(text: str) -> Iterator[Edit]:
    if " dot " in text.lower():
        names = {m.end(): m.start() for m in _WORDED_NAME.finditer(text)}
        done = 0
        for host in _WORDED_HOST.finditer(text):
            start = names.get(host.start())
            if start is not None and start < done:  # the last address ended inside this name
                rest = [m.span() for m in _WORDED_NAME.finditer(text, done, host.start())]
                start = rest[-1][0] if rest and rest[-1][1] == host.start() else None
            if start is not None:
                done = host.end()
                for m in _WORDED_PART.finditer(text, start, done):
                    yield m.start(), m.end(), "@" if m[1].lower() in ("at", "@") else "."


def _join_numbers(text: str) -> Iterator[Edit]:
    """Four numbers up to 255 with worded dots or spelled digits become an address."""
    if not _DOTTED_HINT.search(text.lower()):
        return
    for group in _DOTTED.finditer(text):
        edits, last = [], group.start()
        for m in _DOTTED_PART.finditer(text, *group.span()):
            word = m[0].lower()
            edits.append((last, m.end(), "." if word in _DOT_WORDS else _DIGIT_OF.get(word, word)))
            last = m.end()
        address = "".join(new for *_, new in edits)
        if address != group[0] and all(int(part) <= 255 for part in address.split(".")):
            yield from edits


def _digits(text: str) -> Iterator[Edit]:
    """Runs of spelled digits become digits; a leading "plus" becomes +."""
    if not _SPELLED_HINT.search(text.lower()):
        return
    for run in _SPELLED.finditer(text):
        if run[0][0].isdigit() and not _SPELLED_HINT.search(run[0].lower()):
            continue
        last = run.start()
        for m in _TOKEN.finditer(text, *run.span()):
            word = m[0].lower()
            yield last, m.end(), "+" if word == "plus" else _DIGIT_OF.get(word, word)
            last = m.end()


TRANSDUCERS: tuple[Callable[[str], Iterable[Edit]], ...] = (
    _fold_letters,
    _join_addresses,
    _join_worded,
    _join_numbers,
    _digits,
)


class Normalised:
    """A rewritten text whose characters remember their source ranges."""

    def __init__(self, text: str):
        self.text = text
        self.starts: list[int] | range = range(len(text))
        self.ends: list[int] | range = range(1, len(text) + 1)
        self.changed = False

    def rewrite(self, edits: list[Edit]) -> None:
        """Apply edits in order of position; a replacement covers its whole source range."""
        if not edits:
            return
        text: list[str] = []
        starts: list[int] = []
        ends: list[int] = []
        done = 0
        for a, b, new in edits:
            text += self.text[done:a], new
            starts += self.starts[done:a]
            ends += self.ends[done:a]
            if new:
                starts += [self.starts[a]] * len(new)
                ends += [self.ends[b - 1]] * len(new)
            done = b
        self.text = "".join(text) + self.text[done:]
        self.starts = starts + list(self.starts[done:])
        self.ends = ends + list(self.ends[done:])
        self.changed = True

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain finds, and further finds that a disguise had hidden.

    Positions are code points, the end exclusive.  A disguised find is left
    out where a plain find of its kind covers it whole.  A null or empty
    text has none.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    copy = Normalised(text)
    for edits in TRANSDUCERS:
        copy.rewrite(list(edits(copy.text)))
    if not copy.changed:
        return plain, []
    hidden = []
    for kind, a, b in plain_spans(copy.text):
        a, b = copy.source(a, b)
        if not any(k == kind and s <= a and b <= e for k, s, e in plain):
            hidden.append((kind, a, b))
    return plain, hidden


def render_spans(spans: Iterable[Span]) -> str:
    """``kind:start:end`` by start, then kind in the order of KINDS, comma-joined."""
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def mask(text: str | None) -> str | None:
    """The text with each find replaced by its kind, such as ``<EMAIL>``.

    Overlapping finds become one replacement, named for the first of them.
    """
    plain, hidden = find_spans(text)
    if not plain and not hidden:
        return text
    pieces, done = [], 0
    for kind, start, end in sorted(plain + hidden, key=lambda s: (s[1], KINDS.index(s[0]))):
        if start >= done:
            pieces += text[done:start], f"<{kind.upper()}>"
        done = max(done, end)
    return "".join(pieces) + text[done:]


def personal_data(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each text with its plain and its hidden finds as span arrays."""
    span = "array<struct<kind: string, start: int, end: int>>"
    kind = dict(df.dtypes)[key]
    return map_rows(
        df.select(key, text),
        f"`{key}` {kind}, plain {span}, hidden {span}",
        lambda: lambda k, t: [(k, *([dict(zip(("kind", "start", "end"), s)) for s in x] for x in find_spans(t)))],
    )


def mask_documents(df: DataFrame) -> DataFrame:
    """The same documents with personal data masked and ``n_chars`` brought up to date.

    All columns keep their names, order and types.
    """
    names = df.columns
    at, size = names.index("text"), names.index("n_chars") if "n_chars" in names else None

    def each(*row):
        row = list(row)
        row[at] = mask(row[at])
        if size is not None and row[at] is not None:
            row[size] = len(row[at])
        return [tuple(row)]

    return map_rows(df, df.schema, lambda: each)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document, and a digest of the plain finds."""

    def start():
        def each(doc_id, text):
            plain, hidden = find_spans(text)
            kinds = [s[0] for s in plain + hidden]
            digest = hashlib.sha256(render_spans(plain).encode()).hexdigest()
            return [(doc_id, *map(kinds.count, KINDS), digest, render_spans(plain + hidden), len(hidden))]

        return each

    return map_rows(
        documents(spark, data_dir).select(F.col("doc_id").cast("long"), "text"),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
        "base_sha256 string, spans string, n_hidden long",
        start,
    )
