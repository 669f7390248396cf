"""Pagination of report-library listings: page counts, frontier, early stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlcat.config import FALLBACK_PAGES, ITEMS_PER_PAGE, MAX_EMPTY_PAGES
from crawlcat.functions import html as H
from crawlcat.functions.text import ascii_digits
from crawlcat.operators import scan

# A text node announcing an item count, as in 'Showing 1 - 10 of 1667'.
ITEM_COUNT_RE = r"(?U)\d+\s*-\s*\d+\s+of\s+\d+"
ITEM_TOTAL_RE = r"(?U)of\s+(\d+)"
PAGE_PARAM_RE = r"page=(\d+)"


def item_count(html) -> F.Column:
    """Items announced by the first text node matching the item-count pattern."""
    nodes = F.transform(H.text_nodes(html), H.decode_entities)
    node = F.get(F.filter(nodes, lambda t: t.rlike(ITEM_COUNT_RE)), 0)
    return ascii_digits(F.regexp_extract(node, ITEM_TOTAL_RE, 1)).try_cast("bigint")


def pages_for_items(items) -> F.Column:
    """Pages needed for ``items`` at ITEMS_PER_PAGE per page (ceiling division)."""
    return F.floor((items + F.lit(ITEMS_PER_PAGE - 1)) / F.lit(ITEMS_PER_PAGE)).cast("long")


def pager_pages(html) -> F.Column:
    """Largest 'page=N' in the hrefs of the first pager block (+1), else null."""
    block = F.coalesce(H.first_element(html, "nav", "pager"), H.first_element(html, "ul", "pager"))
    hrefs = F.transform(H.anchor_parts(block), lambda a: H.attribute_value(a["href_source"]))
    nums = F.flatten(
        F.transform(hrefs, lambda h: F.regexp_extract_all(h, F.lit(PAGE_PARAM_RE), 1))
    )
    top = F.array_max(F.transform(nums, lambda n: n.try_cast("bigint")))
    return top + F.lit(1)


def first_page_counts(first_pages: DataFrame) -> DataFrame:
    """(listing_id, items, item_pages, pager_pages) from each listing's page-0 snapshot."""
    return first_pages.select(
        "listing_id",
        item_count(F.col("html")).alias("items"),
        pager_pages(F.col("html")).alias("pager_pages"),
    ).withColumn("item_pages", pages_for_items(F.col("items")))


def total_pages(
    listings: DataFrame, first_counts: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """(listing_id, pages, source): limit, else item count, else pager, else fallback."""
    out = listings.select("listing_id").join(first_counts, "listing_id", "left")
    if max_pages is not None:
        return out.select("listing_id", F.lit(int(max_pages)).cast("long").alias("pages"),
                          F.lit("limit").alias("source"))
    pages = F.coalesce(F.col("item_pages"), F.col("pager_pages"), F.lit(FALLBACK_PAGES).cast("long"))
    source = (
        F.when(F.col("item_pages").isNotNull(), F.lit("items"))
        .when(F.col("pager_pages").isNotNull(), F.lit("pager"))
        .otherwise(F.lit("fallback"))
    )
    return out.select("listing_id", pages.alias("pages"), source.alias("source"))


def page_frontier(listings: DataFrame, totals: DataFrame) -> DataFrame:
    """(listing_id, page_no, page_url) for page 0..pages-1 of every listing."""
    t = listings.select("listing_id", "listing_url").join(totals.where(F.col("pages") > 0), "listing_id")
    pages = t.select(
        "listing_id",
        "listing_url",
        F.explode(F.sequence(F.lit(0), (F.col("pages") - 1).cast("int"))).alias("page_no"),
    )
    url = F.when(F.col("page_no") == 0, F.col("listing_url")).otherwise(
        F.concat(F.col("listing_url"), F.lit("?page="), F.col("page_no").cast("string"))
    )
    return pages.select("listing_id", F.col("page_no").cast("int"), url.alias("page_url"))


def links_per_page(usable_pages: DataFrame, first_seen: DataFrame) -> DataFrame:
    """(listing_id, page_no, new_links): first-seen links per usable page, zeros kept."""
    counts = first_seen.groupBy("listing_id", "page_no").agg(F.count(F.lit(1)).alias("new_links"))
    return (
        usable_pages.select("listing_id", "page_no")
        .distinct()
        .join(counts, ["listing_id", "page_no"], "left")
        .select("listing_id", "page_no", F.coalesce("new_links", F.lit(0)).cast("long").alias("new_links"))
    )


def early_stop(per_page: DataFrame, max_empty: int = MAX_EMPTY_PAGES) -> DataFrame:
    """(listing_id, stop_page): page where the max_empty-th consecutive empty page is reached.

    One row per listing in ``per_page``; stop_page null when never reached.
    """
    stops = scan.first_run_end(
        per_page, ["listing_id"], "page_no", F.col("new_links") == 0, max_empty
    )
    return (
        per_page.select("listing_id")
        .distinct()
        .join(stops, "listing_id", "left")
        .select("listing_id", F.col("stop").cast("int").alias("stop_page"))
    )


def running_total(per_page: DataFrame) -> DataFrame:
    """links_per_page plus the cumulative total up to and including each page."""
    return scan.running_sum(
        per_page, ["listing_id"], ["page_no"], F.col("new_links"), "total"
    ).select("listing_id", "page_no", "new_links", "total")
