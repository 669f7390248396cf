"""Personal data: plain finds against the plain patterns, disguised ones by their source text."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from crawlcat.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_pattern(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": lambda: True,
                "ip": lambda m=m: all(int(part) <= 255 for part in m[0].split(".")),
                "card": lambda d=digits: 12 <= len(d) <= 19 and luhn(d),
                "phone": lambda d=digits: 9 <= len(d) <= 15,
            }[kind]
            if valid():
                yield kind, m.start(), m.end()


@settings(max_examples=3000, deadline=None)
@given(st.text(alphabet="ab12340.@+- ()_é", max_size=50))
def test_plain_spans_follow_the_patterns(text):
    assert pii.plain_spans(text) == list(by_pattern(text))


def hidden(text):
    return [(kind, text[a:b]) for kind, a, b in pii.find_spans(text)[1]]


def test_disguises_map_back_to_the_source():
    # Made-up addresses and numbers.
    assert hidden("mail jane (at) mail [dot] example dot org now") == [("email", "jane (at) mail [dot] example dot org")]
    assert hidden("or jane dot doe at mail dot example dot com!") == [("email", "jane dot doe at mail dot example dot com")]
    spelled = "plus one two three four five six seven eight nine zero"
    assert hidden(f"call {spelled}, please") == [("phone", spelled)]
    assert hidden("é аdmin@ехample.com") == [("email", "аdmin@ехample.com")]  # Cyrillic look-alikes
    assert hidden("ｊａｎｅ＠example.com") == [("email", "ｊａｎｅ＠example.com")]


def test_worded_numbers_and_any_ending():
    # Made-up addresses and numbers.
    for text in (
        "192 dot 168 dot 1 dot 7",
        "one nine two (dot) one six eight (dot) one (dot) seven",
        "one nine two dot 168 dot one dot seven",
        "10.zero.zero.seven",
    ):
        assert hidden(f"host {text}, port") == [("ip", text)]
    for ending in ("ch", "pl", "se", "jp", "in", "com", "co dot uk", "museum"):
        text = f"jane at mail dot example dot {ending}"
        assert hidden(f"or {text}.") == [("email", text)]
        assert hidden(f"or jane at example dot {ending}.") == [("email", f"jane at example dot {ending}")]
    for spelled in ("plus " + "six seven zero " * 3 + "six", "plus " + "eins sechs uno seis " * 3 + "uno"):
        assert hidden(f"call {spelled}, please") == [("phone", spelled)]


def test_prose_is_left_alone():
    for text in ("look at the dot in it", "1. 2. 3. 4. go", "one. two. three. four.", "looking at polka dot dresses"):
        assert pii.find_spans(text) == ([], [])
    for text in ("look at the dot on it", "one two three, go at once", "meet at noon dot dot dot", ""):
        assert pii.find_spans(text) == ([], [])
        assert pii.mask(text) == text
    assert pii.mask(None) is None
    assert pii.mask("to a.b@c.org or 10.0.0.1.") == "to <EMAIL> or <IP>."


def test_long_texts_take_linear_time():
    # Made-up filler around made-up disguises.
    for filler in (" " * 500_000 + "(", "a dot " * 80_000, "( " * 200_000, "a @ " * 80_000, "at " * 150_000, "x at y dot " * 40_000):
        start = time.perf_counter()
        finds = hidden(filler + "; jane at mail dot example dot org")
        assert finds[-1:] == [("email", "jane at mail dot example dot org")]
        assert time.perf_counter() - start < 6, filler[:12]


def test_names_after_an_address():
    # Made-up addresses.
    text = "jane at mail dot com dot foo at x dot org, and bob @ y dot net at z dot org"
    assert hidden(text) == [("email", "jane at mail dot com"), ("email", "foo at x dot org"), ("email", "bob @ y dot net")]
