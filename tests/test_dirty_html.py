"""Hand-made cases of dirty markup, numbers and documents."""

import time

import pytest
from pyspark.sql import functions as F

from crawlcat.functions import html as H
from crawlcat.functions.text import megabytes
from crawlcat.operators import paging


def anchors(spark, page):
    part = F.explode(H.anchor_parts(F.col("html"))).alias("a")
    rows = spark.createDataFrame([(page,)], "html string").select(part)
    href = H.decode_entities(H.attribute_value(F.col("a.href_source")))
    return [tuple(r) for r in rows.select(href, H.text_of(F.col("a.source"))).collect()]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<a href=/a.csv title=it's>A</a>", [("/a.csv", "A")]),
        ("<a href='/caf&eacute;.csv'>x &ndash; &copy;</a>", [("/café.csv", "x – ©")]),
        ("<a href=x>&#38;lt; &#99999999999; &#xE9; &nosuch; &</a>", [("x", "&lt; � é &nosuch; &")]),
        ('<a href=x><img alt="a > b">y</a>', [("x", "y")]),
        ("<a title='href=no' HREF = \"y\" href=z>t</a>", [("z", "t")]),
        ('<a href=a.csv title="<!-- x">one</a><a href=b.csv>two</a>', [("a.csv", "one"), ("b.csv", "two")]),
        ('<p title="<script>"><a href=a.csv>one</a><a href=b.csv>two</a>', [("a.csv", "one"), ("b.csv", "two")]),
        ("<a href=x>R-7 <!-- c --> FY</a>", [("x", "R-7FY")]),
        ('<img alt="<a href=no>"><a href=x>a<img alt="</a>">b</a>', [("x", "ab")]),
        ("<!-- <a href=no> --><a href=x>a<script>'</a><a href=no>'</SCRIPT >b", [("x", "ab")]),
        ("<style>a > b { }</style><scripts><a href=x>t<!--> u</a><!-- open <a href=no>", [("x", "tu")]),
        ("1 < 2 <a\nhref=x>3 < 4 & 5</a><abbr href=no>z</abbr><a name=no>", [("x", "3 < 4 & 5")]),
        ("<a href=x>t</a ><a href=no", [("x", "t")]),
        (f"<a href=/{'x' * 1_000_000}>big</a>", [("/" + "x" * 1_000_000, "big")]),
        (f"<a {'b=1 ' * 100_000}href=x>many</a>", [("x", "many")]),
    ],
    ids=range(15),
)
def test_anchors(spark, page, expected):
    assert anchors(spark, page) == expected


def test_unclosed_anchors_take_linear_time(spark):
    anchors(spark, "<a href=x>warm</a>")
    start = time.perf_counter()
    assert len(anchors(spark, "<a href=/x>word " * 5000)) == 5000
    assert time.perf_counter() - start < 15


@pytest.mark.parametrize("part", ["<ul class=x><li>", "<ul><li></ul>", "<b", "<!--", "<a href='", "<script>", "< "])
def test_repeated_markup_takes_linear_time(spark, part):
    page = part * 20_000 + "<ul class='x pager'><a href='?page=8'>9</a></ul>"
    rows = spark.createDataFrame([(page,)], "html string").repartition(1)
    row = (paging.pager_pages(F.col("html")), paging.item_count(F.col("html")), F.size(H.anchor_parts(F.col("html"))))
    rows.select(*row).collect()
    start = time.perf_counter()
    found = rows.select(*row).first()
    assert time.perf_counter() - start < 3
    if part.startswith("<ul"):
        assert found[0] == 9


def test_page_counts(spark):
    pages = [
        "<p>1&nbsp;-&nbsp;10 of 1667</p>",
        "<p>1 - 10 of ١٢</p>",
        "<ul class=pager><li><ul><li><a href='?page=3'>4</a></ul><li><a href='?page=9'>10</a></ul><a href='?page=70'>n</a>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "i int, html string").select(
        "i", paging.item_count(F.col("html")), paging.pager_pages(F.col("html"))
    )
    assert [tuple(r)[1:] for r in rows.orderBy("i").collect()] == [(1667, None), (12, None), (None, 10)]


def test_no_pages_no_frontier(spark):
    listings = spark.createDataFrame([(1, "u"), (2, "v")], "listing_id long, listing_url string")
    totals = spark.createDataFrame([(1, 0), (2, 2)], "listing_id long, pages long")
    found = paging.page_frontier(listings, totals).orderBy("page_no").collect()
    assert [tuple(r) for r in found] == [(2, 0, "v"), (2, 1, "v?page=1")]


def test_megabytes_round_ties_to_even(spark):
    sizes = [(0, "0.00"), (5242, "0.00"), (5243, "0.01"), (131072, "0.12"), (393216, "0.38"), (3 << 40, "3145728.00")]
    rows = spark.createDataFrame([(n,) for n, _ in sizes], "n long").select(megabytes(F.col("n"))).collect()
    assert [str(r[0]) for r in rows] == [text for _, text in sizes]
