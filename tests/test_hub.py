"""Data-hub ingest: seed links, two-key dedup, catalog upsert and its by-products."""

from __future__ import annotations

import hashlib

import pytest
from crawlcat.plans import hub
from crawlcat.sources.tables import read_table

from . import brute


def _rows(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def _basename(url: str) -> str:
    path = brute.re.match(r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", url).group(1)
    last = path.rstrip("/").split("/")[-1] if path.rstrip("/") else ""
    return last.split(";")[0]


def _loop_ingest(spark, data):
    listings = _rows(spark, data, "listings")
    seeds = {r["listing_id"]: r["category"].strip().lower() for r in listings if r["layout"] == "hub" and r["active"]}
    cat_of = {r["listing_id"]: (r["category"] or "").strip().lower() or None for r in listings}
    links = set()
    for p in _rows(spark, data, "crawled_pages"):
        if p["listing_id"] in seeds and p["fetch_ok"] and p["html"] is not None:
            for href, _ in brute.anchors(p["html"]):
                if brute.is_data_link(href, brute.HUB_EXT):
                    links.add(brute.resolve(p["page_url"], href))
    urls = {r["url"] for r in _rows(spark, data, "catalog_entries")}
    sums = {r["checksum"] for r in _rows(spark, data, "checksum_index")}
    out = {}
    for f in sorted(_rows(spark, data, "fetched_files"), key=lambda r: r["fetch_seq"]):
        if not f["fetch_ok"] or f["checksum"] is None or f["url"] not in links:
            continue
        if f["url"] in urls or f["checksum"] in sums:
            continue
        urls.add(f["url"])
        sums.add(f["checksum"])
        cat = cat_of[f["listing_id"]]
        base = _basename(f["url"])
        name = base or f"{cat}_{hashlib.md5(f['url'].encode()).hexdigest()[:8]}.csv"
        out[f["url"]] = (cat, name, f["checksum"], f["size_bytes"], f["fetched_at"], f["fetch_seq"])
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_hub_ingest_matches_sequential_run(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = _loop_ingest(spark, data)
    got = {
        r.url: (r.category, r.filename, r.checksum, r.size_bytes, r.download_date, r.ordinal)
        for r in hub.hub_ingest_run(spark, data).collect()
    }
    assert got == want


def test_two_key_dedup_whole_table(spark, sf01):
    rows = [
        (r["fetch_seq"], r["url"], r["checksum"])
        for r in _rows(spark, sf01, "fetched_files")
        if r["fetch_ok"] and r["checksum"] is not None
    ]
    want = brute.greedy_two_key(
        rows,
        {r["url"] for r in _rows(spark, sf01, "catalog_entries")},
        {r["checksum"] for r in _rows(spark, sf01, "checksum_index")},
    )
    got = hub.two_key_dedup(spark, sf01).collect()
    assert sorted(r.fetch_seq for r in got) == sorted(want)
    assert len({r.url for r in got}) == len(got) == len({r.checksum for r in got})


def test_catalog_upsert_disjoint_and_complete(spark, sf01):
    up = hub.catalog_upsert(spark, sf01).collect()
    old = read_table(spark, sf01, "catalog_entries").count()
    new = hub.hub_ingest_run(spark, sf01).count()
    assert len(up) == old + new
    assert len({r.url for r in up}) == len(up)
    assert sum(r.is_new for r in up) == new


def test_new_per_category_keeps_zeros(spark, sf01):
    seeds = {r.category for r in hub.seed_listings(spark, sf01).collect()}
    rows = {r.category: r.new_files for r in hub.new_per_category(spark, sf01).collect()}
    assert set(rows) == seeds
    assert sum(rows.values()) == hub.hub_ingest_run(spark, sf01).count()


def test_rerun_on_published_state_adds_nothing(spark, sf001, scratch):
    first = hub.hub_ingest(spark, sf001, store_root=scratch, publish=True)
    assert first.accepted.count() > 0
    again = hub.hub_ingest(spark, sf001, store_root=scratch)
    assert again.accepted.count() == 0


def test_unknown_category_rejected(spark, sf001):
    seeds = [r.category for r in hub.seed_listings(spark, sf001).collect()]
    result = hub.hub_ingest(spark, sf001, categories=[" " + seeds[0].upper(), "no-such-category"])
    assert result.rejected_categories == ["no-such-category"]
    assert {r.category for r in result.accepted.collect()} <= {seeds[0]}


def test_partitioned_artifacts_one_folder_per_category(spark, sf001, scratch):
    import os

    target = os.path.join(scratch, "artifacts")
    rows = hub.partitioned_artifacts(spark, sf001, path=target).collect()
    cats = {r.category for r in rows}
    assert {d.split("=", 1)[1] for d in os.listdir(target) if d.startswith("category=")} == cats
    for c in cats:
        part = spark.read.parquet(os.path.join(target, f"category={c}")).count()
        assert part == sum(r.category == c for r in rows)


def test_stale_catalog_urls_match_loop(spark, sf01):
    listings = _rows(spark, sf01, "listings")
    seeds = {r["listing_id"] for r in listings if r["layout"] == "hub" and r["active"]}
    linked = set()
    for (lid, _), p in brute.latest_usable(_rows(spark, sf01, "crawled_pages")).items():
        if lid in seeds:
            for href, _ in brute.anchors(p["html"]):
                if brute.is_data_link(href, brute.HUB_EXT):
                    linked.add(brute.resolve(p["page_url"], href))
    want = {r["url"] for r in _rows(spark, sf01, "catalog_entries") if r["url"] not in linked}
    got = [r.url for r in hub.stale_catalog_urls(spark, sf01).collect()]
    assert want and len(got) == len(set(got))
    assert set(got) == want


def test_links_per_listing_match_loop(spark, sf01):
    hubs = {r["listing_id"] for r in _rows(spark, sf01, "listings") if r["layout"] == "hub"}
    want: dict[int, tuple[int, set]] = {}
    for (lid, _), p in brute.latest_usable(_rows(spark, sf01, "crawled_pages")).items():
        if lid not in hubs:
            continue
        n, urls = want.setdefault(lid, (0, set()))
        for href, _ in brute.anchors(p["html"]):
            if brute.is_data_link(href, brute.HUB_EXT):
                n += 1
                urls.add(brute.resolve(p["page_url"], href))
        want[lid] = (n, urls)
    got = {r.listing_id: (r.links, r.distinct_urls) for r in hub.links_per_listing(spark, sf01).collect()}
    assert got == {lid: (n, len(urls)) for lid, (n, urls) in want.items()}
