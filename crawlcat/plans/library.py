"""Report-library discovery jobs.

A library listing is paged through; every page's data links are classified
by the keyword taxonomy, made absolute by the library's prefix rule, and
kept at their first appearance.  The crawl stops after five consecutive
fetched pages that add nothing new.

Set form of the crawl loop: first-seen over all pages, then new links per
page, then the stop page, then the cut.  It equals the page-by-page loop
because whether a link is first seen depends only on earlier pages.

All jobs take ``(spark, data_dir)`` and return a DataFrame; optional keyword
parameters carry the run settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.config import LIBRARY_EXTENSIONS, MAX_EMPTY_PAGES, TEST_MODE_PAGES
from crawlcat.functions import urls as U
from crawlcat.operators import classify, links, listings as LS, paging, scan
from crawlcat.session import materialize
from crawlcat.sources.tables import read_pages, read_table, usable_fetches


def page_snapshot(spark: SparkSession, data_dir: str, max_pages: int | None = None) -> DataFrame:
    """Data links of the latest usable library pages, and one row per page.

    Everything discovery needs from the page bodies is taken in this one read.
    Columns: those of :func:`crawlcat.operators.links.latest_links`, and
    ``items`` and ``pager_pages``, filled for first pages.
    """
    pages = read_pages(spark, data_dir)
    if max_pages is not None:
        pages = pages.where(F.col("page_no") < int(max_pages))
    first_page = F.when(F.col("page_no") == 0, F.col("html"))
    pages = LS.pages_of(pages, _library(spark, data_dir)).select(
        "*",
        paging.item_count(first_page).alias("items"),
        paging.pager_pages(first_page).alias("pager_pages"),
    )
    found = links.latest_links(pages, LIBRARY_EXTENSIONS, ("items", "pager_pages"))
    return found.join(_library(spark, data_dir).select("listing_id"), "listing_id", "left_semi")


def library_link_rows(spark: SparkSession, data_dir: str, snapshot: DataFrame) -> DataFrame:
    """Data links of a page snapshot, classified, with absolute url.

    Columns: listing_id, page_no, fetch_id, pos, href, text, url, categories, primary.
    """
    lib = LS.library_listings(read_table(spark, data_dir, "listings"))
    found = snapshot.where(F.col("pos") != links.PAGE_ROW).drop("items", "pager_pages")
    data = found.join(lib.select("listing_id", "site"), "listing_id")
    rules = read_table(spark, data_dir, "keyword_rules")
    out = classify.with_categories(data, rules, ("fetch_id", "pos"))
    return out.withColumn("url", U.absolutize_prefix(F.col("site"), F.col("href"))).drop("site")


def first_seen_links(classified: DataFrame) -> DataFrame:
    """First occurrence of each (listing_id, url) among relevant links by (page_no, pos)."""
    relevant = classified.where(F.size("categories") > 0)
    best = relevant.groupBy("listing_id", "url").agg(
        F.min(F.struct("page_no", "pos", "fetch_id", "text", "href", "categories")).alias("f")
    )
    return best.select(
        "listing_id",
        "url",
        F.col("f.page_no").alias("page_no"),
        F.col("f.pos").alias("pos"),
        F.col("f.text").alias("title"),
        F.col("f.href").alias("href"),
        F.col("f.categories").alias("categories"),
    )


def snapshot_pages(snapshot: DataFrame) -> DataFrame:
    """The pages of a snapshot, one row each."""
    return snapshot.where(F.col("pos") == links.PAGE_ROW).drop("pos", "href", "text")


def _first_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    first = read_pages(spark, data_dir).where(F.col("page_no") == 0)
    first = LS.pages_of(first, _library(spark, data_dir))
    return paging.first_page_counts(LS.latest_usable_pages(first))


def _library(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings").where(F.col("layout") == "library")


# -- page counts ---------------------------------------------------------------


def pagination_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page count of each library listing from the item count on its first page."""
    counts = _first_page_counts(spark, data_dir).join(
        _library(spark, data_dir).select("listing_id"), "listing_id", "left_semi"
    )
    return counts.where(F.col("items").isNotNull()).select(
        "listing_id", "items", F.col("item_pages").alias("pages")
    )


def pager_max_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page count of each library listing from the largest page number in its pager block."""
    counts = _first_page_counts(spark, data_dir).join(
        _library(spark, data_dir).select("listing_id"), "listing_id", "left_semi"
    )
    return counts.where(F.col("pager_pages").isNotNull()).select(
        "listing_id", F.col("pager_pages").alias("pages")
    )


def total_pages(spark: SparkSession, data_dir: str, *, max_pages: int | None = None) -> DataFrame:
    """Final page count per library listing: limit, item count, pager, or 999."""
    return paging.total_pages(_library(spark, data_dir), _first_page_counts(spark, data_dir), max_pages)


def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of page URLs to crawl for each library listing."""
    lib = _library(spark, data_dir)
    return paging.page_frontier(lib, total_pages(spark, data_dir))


def max_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest 'page=N' among anchor hrefs of each listing's usable pages."""
    pages = usable_fetches(read_pages(spark, data_dir))
    # Each page also has a row of its own, so pages without links are counted in the same read.
    rows = links.explode_anchors(pages, keep=("listing_id", "page_no"), page_rows=True)
    numbers = F.regexp_extract_all("href", F.lit(paging.PAGE_PARAM_RE), F.lit(1))
    largest = F.array_max(F.transform(numbers, lambda n: n.try_cast("bigint")))
    by_page = rows.groupBy("listing_id", "page_no").agg(F.max(largest).alias("largest"))
    by_listing = by_page.groupBy("listing_id").agg(
        F.max("largest").alias("max_page_index"), F.count("page_no").alias("pages_seen")
    )
    return by_listing.where(F.col("max_page_index").isNotNull())


# -- link classification ---------------------------------------------------------


def _all_fetch_library_links(spark: SparkSession, data_dir: str) -> DataFrame:
    anchors = links.explode_anchors(usable_fetches(read_pages(spark, data_dir)))
    return links.library_data_links(anchors)


def data_links_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors of every usable fetch whose href names a data or document file."""
    return _all_fetch_library_links(spark, data_dir)


def file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The library's file-type label of every library data link."""
    return _all_fetch_library_links(spark, data_dir).select(
        "fetch_id", "pos", "href", U.file_type(F.col("href")).alias("file_type")
    )


def safe_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-system-safe title of every library data link's text."""
    from crawlcat.functions.text import safe_title as _safe

    return _all_fetch_library_links(spark, data_dir).select(
        "fetch_id", "pos", "text", _safe(F.col("text")).alias("safe_title")
    )


def _library_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = usable_fetches(read_pages(spark, data_dir))
    lib = LS.library_listings(read_table(spark, data_dir, "listings"))
    anchors = links.explode_anchors(LS.pages_of(pages, lib), keep=("fetch_id", "listing_id"))
    return links.library_data_links(anchors).join(lib.select("listing_id", "site"), "listing_id")


def absolutize_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library data links of every listing made absolute by the prefix rule.

    The site root is taken from the listing URL of the page's listing, whatever
    its layout, so the rule can be inspected on every data link in the crawl.
    """
    pages = usable_fetches(read_pages(spark, data_dir))
    sites = read_table(spark, data_dir, "listings").select(
        "listing_id", U.site_root(F.col("listing_url")).alias("site")
    )
    anchors = links.explode_anchors(pages, keep=("fetch_id", "listing_id"))
    return links.library_data_links(anchors).join(sites, "listing_id").select(
        "fetch_id", "pos", "href", U.absolutize_prefix(F.col("site"), F.col("href")).alias("url")
    )


def url_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 manifest key of every distinct prefix-absolutized library URL."""
    return (
        absolutize_prefix(spark, data_dir)
        .select("url")
        .distinct()
        .select("url", U.url_key(F.col("url")).alias("url_key"))
    )


def match_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every library data link of library listings with its ordered category list."""
    rules = read_table(spark, data_dir, "keyword_rules")
    data = _library_listing_links(spark, data_dir)
    return classify.with_categories(data, rules, ("fetch_id", "pos")).select(
        "fetch_id", "pos", "categories", "primary"
    )


def relevant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library data links matching at least one taxonomy category."""
    rules = read_table(spark, data_dir, "keyword_rules")
    data = _library_listing_links(spark, data_dir)
    return classify.with_categories(data, rules, ("fetch_id", "pos"), matched_only=True).select(
        "fetch_id", "pos", "href", "text", "categories"
    )


def taxonomy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """(anchor, category) pairs for every keyword match, as long rows."""
    rules = read_table(spark, data_dir, "keyword_rules")
    data = _library_listing_links(spark, data_dir)
    return classify.match_pairs(data, rules, ("fetch_id", "pos")).select(
        "fetch_id", "pos", "category", F.col("category_rank").cast("int")
    )


# -- first seen, per-page counts, stop ---------------------------------------------


def first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First occurrence of each absolute library link per listing (no early stop)."""
    snapshot = page_snapshot(spark, data_dir)
    return first_seen_links(library_link_rows(spark, data_dir, snapshot)).select(
        "listing_id", "url", "page_no", "pos", "title"
    )


def links_per_page(spark: SparkSession, data_dir: str, *, max_pages: int | None = None) -> DataFrame:
    """New first-seen links per usable page of each library listing, zeros kept."""
    snapshot = page_snapshot(spark, data_dir, max_pages)
    fs = first_seen_links(library_link_rows(spark, data_dir, snapshot))
    return paging.links_per_page(snapshot_pages(snapshot), fs)


def early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page where each library listing's crawl stops (fifth consecutive page with no new link)."""
    return paging.early_stop(materialize(links_per_page(spark, data_dir)))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative discovered links after each usable page of a library listing."""
    return paging.running_total(materialize(links_per_page(spark, data_dir)))


def discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    max_pages: int | None = None,
    max_empty: int = MAX_EMPTY_PAGES,
) -> dict[str, DataFrame]:
    """The whole library discovery, returning every intermediate it names.

    Keys: ``pages``, ``total_pages``, ``links_per_page``, ``running_total``,
    ``early_stop`` and ``links`` (the kept first-seen links with pos).
    ``max_pages`` only narrows a listing: pages beyond its own count stay out.
    """
    snapshot = page_snapshot(spark, data_dir, max_pages)
    fs = materialize(first_seen_links(library_link_rows(spark, data_dir, snapshot)))
    pages = snapshot_pages(snapshot)
    first = pages.where(F.col("page_no") == 0).select("listing_id", "items", "pager_pages").withColumn(
        "item_pages", paging.pages_for_items(F.col("items"))
    )
    totals = materialize(paging.total_pages(_library(spark, data_dir), first))
    usable = pages.join(totals.select("listing_id", "pages"), "listing_id").where(
        F.col("page_no") < F.col("pages")
    )
    per_page = materialize(paging.links_per_page(usable, fs))
    stops = materialize(paging.early_stop(per_page, max_empty))
    kept = (
        fs.join(totals.select("listing_id", "pages"), "listing_id")
        .where(F.col("page_no") < F.col("pages"))
        .join(stops, "listing_id")
        .where(F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page")))
        .select(
            "listing_id",
            "url",
            "title",
            "categories",
            U.file_type(F.col("href")).alias("file_type"),
            "page_no",
            "pos",
        )
    )
    return {
        "pages": pages,
        "total_pages": totals,
        "links_per_page": per_page,
        "running_total": paging.running_total(per_page),
        "early_stop": stops,
        "links": kept,
    }


def library_discovery_run(
    spark: SparkSession, data_dir: str, *, max_pages: int | None = None
) -> DataFrame:
    """Whole library discovery: classified first-seen links up to each listing's stop page."""
    kept = discovery(spark, data_dir, max_pages=max_pages)["links"]
    return kept.orderBy("listing_id", "page_no", "pos").drop("pos")


def page_limit(spark: SparkSession, data_dir: str, *, n: int = TEST_MODE_PAGES) -> DataFrame:
    """Test-mode crawl: discovery over only the first ``n`` pages of each listing."""
    return library_discovery_run(spark, data_dir, max_pages=n).select("listing_id", "url", "page_no")


def ordered_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered links of each listing numbered 1.. in crawl order, delivered sorted."""
    kept = discovery(spark, data_dir)["links"]
    numbered = scan.running_sum(kept, ["listing_id"], ["page_no", "pos"], F.lit(1), "seq")
    return numbered.select("listing_id", F.col("seq").cast("long"), "url", "page_no").orderBy(
        "listing_id", "seq"
    )


def new_link_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen library links over all pages, counted by primary category, zeros kept."""
    fs = first_seen_links(library_link_rows(spark, data_dir, page_snapshot(spark, data_dir)))
    counts = fs.groupBy(F.get(F.col("categories"), 0).alias("category")).agg(
        F.count(F.lit(1)).alias("links")
    )
    cats = read_table(spark, data_dir, "keyword_rules").select("category").distinct()
    return cats.join(counts, "category", "left").select(
        "category", F.coalesce("links", F.lit(0)).cast("long").alias("links")
    )


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable page snapshot: the latest successful fetch of every listing page."""
    pages = read_pages(spark, data_dir)
    return LS.latest_usable_pages(pages).select(
        "listing_id", "page_no", "fetch_id", "page_url", "fetched_at", "html"
    )
