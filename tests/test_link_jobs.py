"""Jobs on links, pages and manifests against plain loops over the awkward tables."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import PurePosixPath
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from crawlcat.operators import classify
from crawlcat.plans import hub, library, report
from crawlcat.sources.tables import read_table

from . import brute


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    names = ("crawled_pages", "listings", "keyword_rules", "manifest_docs")
    return {name: [r.asDict() for r in read_table(spark, odd_dir, name).collect()] for name in names}


@pytest.fixture(scope="module")
def anchors(tables):
    """(page row, position, href, text) of every anchor on usable pages."""
    usable = [p for p in tables["crawled_pages"] if p["fetch_ok"] and p["html"] is not None]
    return [(p, pos, *a) for p in usable for pos, a in enumerate(brute.anchors(p["html"]))]


def _name(text, url):
    return text or PurePosixPath(urlparse(url).path).name


def _rows(df):
    return Counter(map(str, map(tuple, df.collect())))


def _expected(rows):
    return Counter(map(str, rows))


def test_snapshot_holds_the_latest_usable_fetch(spark, odd_dir, tables):
    columns = ("listing_id", "page_no", "fetch_id", "page_url", "fetched_at", "html")
    want = {tuple(p[c] for c in columns) for p in brute.latest_usable(tables["crawled_pages"]).values()}
    assert {tuple(r) for r in library.scan_pages(spark, odd_dir).collect()} == want


def test_link_names(spark, odd_dir, anchors):
    want = []
    for page, pos, href, text in anchors:
        if brute.is_data_link(href, brute.HUB_EXT):
            url = brute.resolve(page["page_url"], href)
            want.append((page["fetch_id"], pos, url, _name(text, url)))
    assert want and _rows(hub.link_name(spark, odd_dir)) == _expected(want)


def test_hub_links_carry_their_seed(spark, odd_dir, tables, anchors):
    seeds = {r["listing_id"]: r for r in tables["listings"] if r["layout"] == "hub" and r["active"]}
    want = []
    for page, pos, href, text in anchors:
        seed = seeds.get(page["listing_id"])
        if seed and seed["category"] is not None and brute.is_data_link(href, brute.HUB_EXT):
            url = brute.resolve(page["page_url"], href)
            place = (seed["listing_id"], seed["seed_rank"], seed["category"].strip().lower(), page["page_no"])
            want.append((page["fetch_id"], pos, *place, url, _name(text, url)))
    assert want and _rows(hub.hub_link_discovery(spark, odd_dir)) == _expected(want)


def test_relevant_links_match_a_category(spark, odd_dir, tables, anchors):
    rules = brute.taxonomy(tables["keyword_rules"])
    library_ids = {r["listing_id"] for r in tables["listings"] if r["layout"] == "library"}
    want = []
    for page, pos, href, text in anchors:
        if page["listing_id"] in library_ids and brute.is_data_link(href, brute.LIB_EXT):
            if found := brute.categories(text, href, rules):
                want.append((page["fetch_id"], pos, href, text, found))
    assert want and _rows(library.relevant_links(spark, odd_dir)) == _expected(want)


def test_relevant_links_read_the_markup_of_a_link_once_per_step(spark, sf01):
    plan = library.relevant_links(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("split(") <= 2  # the filter's text and the column


def test_links_without_a_category_are_left_out(spark, monkeypatch):
    rules = [("odd", 2, "a+b (c"), ("odd", 2, r"\q.e\E"), ("plain", 1, "Fee"), (None, 3, "nameless"), ("odd", 2, "é|x")]
    rules = spark.createDataFrame(rules, "category string, category_rank int, keyword string")
    texts = ["A+B (C) fee", "aab c", r"\Q.E\e", r"\qxe\e", "nameless", "", None, "É|X", "é", "fee"]
    found = spark.createDataFrame([*enumerate(texts)], "id long, text string").withColumn("href", F.lit("/f.csv"))
    every = classify.with_categories(found, rules, ("id",)).where(F.size("categories") > 0).collect()
    assert {r.id: r.categories for r in every} == {0: ["plain", "odd"], 2: ["odd"], 7: ["odd"], 9: ["plain"]}
    assert _rows(classify.with_categories(found, rules, ("id",), matched_only=True)) == _expected(map(tuple, every))
    none = classify.with_categories(found, rules.limit(0), ("id",), matched_only=True)
    assert none.isEmpty()
    monkeypatch.setattr(classify, "MAX_LITERAL_KEYWORDS", 0)
    named = rules.where("category IS NOT NULL")
    assert _rows(classify.with_categories(found, named, ("id",), matched_only=True)) == _expected(map(tuple, every))


def test_largest_page_number_in_links(spark, odd_dir, tables, anchors):
    largest, pages = {}, defaultdict(set)
    for page in tables["crawled_pages"]:
        if page["fetch_ok"] and page["html"] is not None and page["page_no"] is not None:
            pages[page["listing_id"]].add(page["page_no"])
    for page, _, href, _ in anchors:
        for n in re.findall(r"page=(\d+)", href):
            largest[page["listing_id"]] = max(int(n), largest.get(page["listing_id"], 0))
    want = {(listing, n, len(pages[listing])) for listing, n in largest.items() if listing is not None}
    assert want and {tuple(r) for r in library.max_page(spark, odd_dir).collect()} == want


def test_totals_run_in_page_order(spark, odd_dir):
    want, total = set(), Counter()
    for r in sorted(library.links_per_page(spark, odd_dir).collect(), key=lambda r: (r.listing_id, r.page_no)):
        total[r.listing_id] += r.new_links
        want.add((r.listing_id, r.page_no, r.new_links, total[r.listing_id]))
    assert {tuple(r) for r in library.running_total(spark, odd_dir).collect()} == want


def test_discovery_is_numbered_and_sorted(spark, odd_dir):
    first = {(r.listing_id, r.url): (r.page_no, r.pos) for r in library.first_seen(spark, odd_dir).collect()}
    links = [(r.listing_id, first[r.listing_id, r.url], r.url) for r in library.library_discovery_run(spark, odd_dir).collect()]
    seq, want = Counter(), []
    for listing, (page_no, _), url in sorted(links):
        seq[listing] += 1
        want.append((listing, seq[listing], url, page_no))
    assert [tuple(r) for r in library.ordered_discovery(spark, odd_dir).collect()] == want


def _current_manifests(tables):
    """Parsed current manifest of each library listing; unreadable ones are left out."""
    library_ids = {r["listing_id"] for r in tables["listings"] if r["layout"] == "library"}
    latest = {}
    for doc in sorted(tables["manifest_docs"], key=lambda d: (d["written_at"] or datetime.min, d["doc_id"] or 0)):
        if doc["listing_id"] in library_ids:
            latest[doc["listing_id"]] = doc["body"]
    parsed = {}
    for listing, body in latest.items():
        try:
            parsed[listing] = json.loads(body or "")
        except ValueError:
            continue
    return parsed


def test_last_writer_of_a_path_survives(spark, monkeypatch):
    rows = [("a", "x", "f.csv", 1), ("b", "x", "f.csv", 3), ("c", "x", "f.csv", 2), ("d", "y", "f.csv", 4), ("e", "x", "g.csv", 5)]
    accepted = spark.createDataFrame(rows, "url string, category string, filename string, ordinal long")
    monkeypatch.setattr(hub, "hub_ingest", lambda *_: SimpleNamespace(accepted=accepted))
    found = {tuple(r) for r in hub.path_collisions(spark, "unused").collect()}
    assert found == {("a", "x/f.csv", 3, False), ("b", "x/f.csv", 3, True), ("c", "x/f.csv", 3, False)}


def test_report_file_holds_the_lines(spark, scratch):
    listing = "listing_id long, seed_rank int, layout string, category string, listing_url string, active boolean"
    seeds = [(1, 2, "hub", "beta", "u", True), (2, 1, "hub", " Alpha", "v", True), (3, 3, "library", None, "w", True)]
    spark.createDataFrame(seeds, listing).write.parquet(f"{scratch}/listings.parquet")
    entry = "url string, filename string, download_date timestamp, checksum string, size_bytes long, ordinal long"
    files = [("a", "alpha_1.csv", None, "1", 5243, 1), ("b", "alpha_2.csv", None, "2", 1048576, 2), ("c", "x.csv", None, "3", 1048576, 3)]
    spark.createDataFrame(files, entry).write.parquet(f"{scratch}/catalog_entries.parquet")
    rows = report.write_report(spark, scratch, as_of=datetime(2024, 3, 5, 7, 8, 9), report_dir=f"{scratch}/reports")
    lines = [r.line for r in sorted(rows.collect())]
    rule = "=" * 60
    assert lines[0] == lines[3] == lines[-1] == rule and lines[2] == "Generated: 2024-03-05 07:08:09"
    assert lines[4:-1] == [
        "", "ALPHA: 2 files (1.01 MB)", "BETA: 0 files (0.00 MB)", "", "Total files: 3", "Total size: 2.01 MB",
    ]
    with open(f"{scratch}/reports/report_20240305_070809.txt") as saved:
        assert saved.read().splitlines() == lines
