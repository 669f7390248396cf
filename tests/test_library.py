"""Report-library discovery: classification, first-seen, page counts, early stop."""

from __future__ import annotations

import pytest

from crawlcat.operators import paging
from crawlcat.plans import library
from crawlcat.sources.tables import read_table

from . import brute


def _rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_discovery_matches_page_loop(spark, request, folder):
    data = request.getfixturevalue(folder)
    totals = {r.listing_id: r.pages for r in library.total_pages(spark, data).collect()}
    want = brute.library_discovery(
        _rows(spark, data, "listings"), _rows(spark, data, "crawled_pages"),
        _rows(spark, data, "keyword_rules"), totals,
    )
    got: dict[int, list] = {}
    for r in library.library_discovery_run(spark, data).collect():
        got.setdefault(r.listing_id, []).append((r.url, r.title, list(r.categories), r.file_type, r.page_no))
    flat_want = {lid: [k[:5] for k in v] for lid, v in want.items() if v}
    assert got == flat_want


def test_discovery_rows_arrive_in_crawl_order(spark, sf01):
    rows = [(r.listing_id, r.page_no) for r in library.library_discovery_run(spark, sf01).collect()]
    assert rows == sorted(rows)


def test_first_seen_matches_loop_without_stop(spark, sf01):
    tax = brute.taxonomy(_rows(spark, sf01, "keyword_rules"))
    sites = {r["listing_id"]: brute.site_of(r["listing_url"]) for r in _rows(spark, sf01, "listings") if r["layout"] == "library"}
    want = {}
    for (lid, page_no), p in sorted(brute.latest_usable(_rows(spark, sf01, "crawled_pages")).items()):
        if lid not in sites:
            continue
        for pos, (href, text) in enumerate(brute.anchors(p["html"])):
            if brute.is_data_link(href, brute.LIB_EXT) and brute.categories(text, href, tax):
                want.setdefault((lid, brute.prefix_url(sites[lid], href)), (page_no, pos, text))
    got = {(r.listing_id, r.url): (r.page_no, r.pos, r.title) for r in library.first_seen(spark, sf01).collect()}
    assert got == want


def test_new_link_category_counts_keeps_zero_categories(spark, sf01):
    rows = {r.category: r.links for r in library.new_link_category_counts(spark, sf01).collect()}
    cats = {r.category for r in read_table(spark, sf01, "keyword_rules").collect()}
    assert set(rows) == cats
    assert sum(rows.values()) == library.first_seen(spark, sf01).count()


def test_early_stop_golden(spark):
    # counts 2,0,absent,0,0,0,0,3,1 on pages 0..8 stop at page 6
    rows = [(1, p, n) for p, n in enumerate([2, 0, None, 0, 0, 0, 0, 3, 1]) if n is not None]
    rows += [(2, 0, 1), (2, 1, 0)]
    df = spark.createDataFrame(rows, "listing_id long, page_no int, new_links long")
    got = {r.listing_id: r.stop_page for r in paging.early_stop(df).collect()}
    assert got == {1: 6, 2: None}


def test_early_stop_matches_loop(spark, sf01):
    per_page = library.links_per_page(spark, sf01).collect()
    by_listing: dict[int, list] = {}
    for r in per_page:
        by_listing.setdefault(r.listing_id, []).append((r.page_no, r.new_links))
    got = {r.listing_id: r.stop_page for r in library.early_stop(spark, sf01).collect()}
    assert got == {lid: brute.stop_page(v) for lid, v in by_listing.items()}


def test_item_count_and_pager(spark):
    html = [
        (1, "<div>Showing 1 - 10 of 1667</div><nav class='pager'><a href='?page=3'>3</a></nav>"),
        (2, "<!-- 1 - 10 of 99 --><nav class=\"x pager y\"><a href=\"?page=3\">3</a><a href='?perpage=20'>p</a>"
            "<a href='?page=166'>l</a></nav><a href='?page=900'>out</a>"),
        (3, "<ul class='pager'><li><a href='/l?page=4'>4</a></li></ul>"),
        (4, "<p>nothing</p>"),
    ]
    df = spark.createDataFrame(html, "listing_id long, html string")
    got = {r.listing_id: (r.items, r.item_pages, r.pager_pages) for r in paging.first_page_counts(df).collect()}
    assert got == {1: (1667, 167, 4), 2: (None, None, 167), 3: (None, None, 5), 4: (None, None, None)}


def test_total_pages_sources(spark, sf01):
    rows = library.total_pages(spark, sf01).collect()
    n_lib = read_table(spark, sf01, "listings").where("layout = 'library'").count()
    assert len(rows) == n_lib
    assert {r.source for r in rows} <= {"items", "pager", "fallback"}
    assert all(r.pages == 999 for r in rows if r.source == "fallback")


def test_page_limit_keeps_only_first_pages(spark, sf01):
    rows = library.page_limit(spark, sf01, n=3).collect()
    assert rows and all(r.page_no < 3 for r in rows)


def test_literal_and_join_classification_agree(spark, sf01, odd_dir):
    for data in (sf01, odd_dir):
        listed = {(r.fetch_id, r.pos): list(r.categories) for r in library.match_categories(spark, data).collect()}
        pairs: dict[tuple, list] = {}
        for r in library.taxonomy_join(spark, data).orderBy("category_rank", "category").collect():
            pairs.setdefault((r.fetch_id, r.pos), []).append(r.category)
        assert {k: v for k, v in listed.items() if v} == pairs


def test_substring_keywords_hit_inside_words(spark):
    from crawlcat.operators import classify

    # made-up taxonomy: a two-letter keyword, one with stray blanks, one shared by two categories
    rules = spark.createDataFrame(
        [(1, 1, "alpha", "TN"), (2, 2, "beta", " wage "), (3, 2, "beta", "tn"), (4, 3, "gamma", "zzz")],
        "rule_id long, category_rank int, category string, keyword string",
    )
    links = spark.createDataFrame(
        [(1, "Fitness data", "/a.csv"), (2, "minimum wage table", "/b.pdf"), (3, "none", "/c.zip")],
        "pos int, text string, href string",
    )
    got = {r.pos: list(r.categories) for r in classify.with_categories(links, rules, ("pos",)).collect()}
    assert got == {1: ["alpha", "beta"], 2: ["beta"], 3: []}
