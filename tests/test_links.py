"""Anchor extraction, data-link rules and URL algebra."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from crawlcat.functions import urls as U
from crawlcat.functions.text import safe_title
from crawlcat.operators import classify, links
from crawlcat.plans import hub, library
from crawlcat.sources.tables import read_table

from . import brute


def _anchor_rows(spark, html):
    df = spark.createDataFrame([(1, html)], "fetch_id long, html string")
    return [(r.pos, r.href, r.text) for r in links.explode_anchors(df).orderBy("pos").collect()]


def test_anchor_golden_rows(spark):
    html = (
        '<!-- <a href="c.csv">no</a> --><A class=x HREF=\'/f/H.xlsx\'>R-7 <b>FY</b> 2024\n</A>'
        '<a href=/z.zip>Z</a><article>q</article><abbr>x</abbr><a name=x>no href</a>'
        '<script>var s = "<a href=s.csv>s</a>";</script><style>a{}</style>'
        '<a title="href=fake.csv" href="a&amp;b.csv">A &amp; &#66;&#x43;</a><a href="">empty</a>'
    )
    assert _anchor_rows(spark, html) == [
        (0, "/f/H.xlsx", "R-7FY2024"),
        (1, "/z.zip", "Z"),
        (2, "a&b.csv", "A & BC"),
        (3, "", "empty"),
    ]


def test_anchors_match_stdlib_parser_on_whole_tables(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        pages = read_table(spark, folder, "crawled_pages").where("fetch_ok and html is not null")
        got = {}
        for r in links.explode_anchors(pages).collect():
            got.setdefault(r.fetch_id, []).append((r.pos, r.href, r.text))
        for r in pages.select("fetch_id", "html").collect():
            want = [(i, h, t) for i, (h, t) in enumerate(brute.anchors(r.html))]
            assert sorted(got.get(r.fetch_id, [])) == want, r.fetch_id


def test_data_link_rules(spark):
    df = spark.createDataFrame(
        [(1, "/x.csv-notes.html"), (2, "/y.pdf"), (3, "/A.XLSX?v=1"), (4, "/plain")], "pos int, href string"
    )
    hub_rows = sorted(r.pos for r in links.hub_data_links(df).collect())
    lib_rows = sorted(r.pos for r in links.library_data_links(df).collect())
    assert hub_rows == [1, 3]
    assert lib_rows == [1, 2, 3]


RFC_CASES = [
    ("https://w.org/a/b/", "../../../a.csv"),
    ("https://w.org/a/b/", "//cdn.org/a.csv"),
    ("https://w.org/a/b/", "?f=x.csv"),
    ("https://w.org/a/b/c", "#f"),
    ("https://w.org/a/b/c", "g;x?y#s"),
    ("https://w.org/a/b/c", "/./g"),
    ("https://w.org/a/b/c", "g/.."),
    ("https://w.org/a/b/c", "mailto:x.csv"),
    ("https://w.org/a/b/c", "https:x.csv"),
    ("https://w.org/a/b/c", ""),
    ("https://w.org/a/b/c", "../.."),
    ("https://w.org", "a b.csv"),
    ("https://w.org/a?q=1", "b.csv"),
]


def test_rfc_resolution_matches_stdlib(spark):
    df = spark.createDataFrame(RFC_CASES, "base string, ref string")
    for r in df.select("base", "ref", U.resolve_rfc3986(F.col("base"), F.col("ref")).alias("u")).collect():
        assert r.u == brute.resolve(r.base, r.ref), (r.base, r.ref)


def test_hub_links_resolve_like_stdlib_on_whole_table(spark, sf01):
    rows = hub.absolutize_rfc(spark, sf01).collect()
    pages = {
        r.fetch_id: r.page_url for r in read_table(spark, sf01, "crawled_pages").select("fetch_id", "page_url").collect()
    }
    assert rows
    for r in rows:
        assert r.url == brute.resolve(pages[r.fetch_id], r.href), (r.href, pages[r.fetch_id])


def test_prefix_rule_golden(spark):
    cases = ["/a.csv", "a.csv", "//cdn/x.csv", "mailto:x.csv", "http://o/a.csv", "../x.csv", "HTTP://o/a.csv"]
    df = spark.createDataFrame([(c,) for c in cases], "href string")
    got = [r.u for r in df.select(U.absolutize_prefix(F.lit("https://w.org"), F.col("href")).alias("u")).collect()]
    assert got == [brute.prefix_url("https://w.org", c) for c in cases]
    assert got[2] == "https://w.org//cdn/x.csv" and got[6] == "https://w.org/HTTP://o/a.csv"


def test_basename_and_fallback(spark):
    df = spark.createDataFrame(
        [("https://w.org/a/b.csv;v=1?q#f",), ("https://w.org/a/b/",), ("https://w.org/",)], "u string"
    )
    rows = df.select(U.basename(F.col("u")).alias("b"), U.fallback_filename(F.col("u"), F.lit("rb7")).alias("f")).collect()
    assert [r.b for r in rows] == ["b.csv", "b", ""]
    md5 = hashlib.md5(b"https://w.org/").hexdigest()[:8]
    assert rows[2].f == f"rb7_{md5}.csv"


def test_file_type_quirks(spark):
    cases = ["/a.csv?v=1.2", "/a.CSV?d=1", "/a.csv#top", "noext", "a."]
    df = spark.createDataFrame([(c,) for c in cases], "h string")
    got = [r.t for r in df.select(U.file_type(F.col("h")).alias("t")).collect()]
    assert got == [brute.file_type(c) for c in cases] == ["2", "csv", "csv#top", "noext", ""]


def test_safe_title_matches_python(spark):
    titles = ["  H-1B FY 2024 (CSV)  ", "tab\there", "x²½ 中文_ok-", "", "a" * 100, "!!!", "no break"]

    def py(t):
        kept = "".join(c for c in t if c.isalnum() or c in " -_").strip()
        return kept[:80]

    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.s for r in df.select(safe_title(F.col("t")).alias("s")).collect()]
    assert got == [py(t) for t in titles]


def test_url_key_is_md5(spark, sf01):
    rows = library.url_key(spark, sf01).collect()
    assert rows
    assert all(r.url_key == brute.url_key(r.url) for r in rows)


@pytest.mark.parametrize("name", ["file_type", "safe_title", "absolutize_prefix", "data_links_library"])
def test_library_link_jobs_cover_every_data_link(spark, sf01, name):
    n = getattr(library, name)(spark, sf01).count()
    assert n == library.data_links_library(spark, sf01).count()


def test_words_are_found_by_their_rarest_ngram(spark, monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abc é🎉\n", k=rng.randrange(30))) for _ in range(300)] + [None, "", "xyz" * 20_000]
    words = sorted({"".join(rng.choices("abc é🎉", k=rng.randrange(6))) for _ in range(400)}) + ["zxyzx", "abc.", None]
    left = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    right = spark.createDataFrame([(w, n) for n in (1, 2) for w in words], "w string, n int")
    expected = sorted((i, w, n) for i, t in enumerate(texts) for n in (1, 2) for w in words if None not in (t, w) and w in t)
    for limit in (classify.BROADCAST_WORDS, 1):
        monkeypatch.setattr(classify, "BROADCAST_WORDS", limit)
        found = classify.contains_join(left, "t", right, "w")
        assert "NestedLoop" not in found._jdf.queryExecution().toString()
        assert sorted((r.i, r.w, r.n) for r in found.collect()) == expected
    assert classify.contains_join(left, "t", right.limit(0), "w").count() == 0
