"""Seed lists, seed folders and the usable page snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlcat.functions.html import strip_unicode
from crawlcat.functions.urls import site_root
from crawlcat.session import materialize
from crawlcat.sources.tables import usable_fetches


# Largest listing-id set sent to every task to filter pages before parsing.
MAX_BROADCAST_LISTINGS = 1_000_000

# Most superseded fetches sent to every task to drop them from a page scan.
MAX_BROADCAST_FETCHES = 10_000_000


def pages_of(pages: DataFrame, listing_ids: DataFrame) -> DataFrame:
    """Pages of the given listings, filtered before their bodies are parsed.

    The id set is counted first; within ``MAX_BROADCAST_LISTINGS`` it is
    broadcast and the filter is a map-side semi join, so page bodies are
    never shuffled.  A larger set is not applied here: callers join their
    (much smaller) link rows with the listings after extraction anyway.
    """
    ids = listing_ids.select("listing_id").distinct()
    if ids.count() <= MAX_BROADCAST_LISTINGS:
        return pages.join(F.broadcast(ids), "listing_id", "left_semi")
    return pages


def normalized_category(c=None):
    """Category as matched everywhere: surrounding blanks removed, lower case."""
    return F.lower(strip_unicode(F.col("category") if c is None else c))


def hub_seeds(listings: DataFrame) -> DataFrame:
    """Active hub listings with their normalized category and category rank.

    category_rank numbers the distinct categories 1.. by their smallest
    seed_rank, which decides folder priority and report order.
    """
    seeds = listings.where((F.col("layout") == "hub") & F.col("active")).select(
        "listing_id", "seed_rank", normalized_category().alias("category"), "listing_url"
    )
    return seeds.join(category_ranks(seeds), "category")


def category_ranks(seeds: DataFrame) -> DataFrame:
    """(category, category_rank) for the distinct seed categories.

    The ranking window runs over one row per distinct category, a set bounded
    by the category vocabulary, not by the data volume.
    """
    firsts = seeds.groupBy("category").agg(F.min("seed_rank").alias("first_rank"))
    return firsts.select(
        "category",
        F.row_number().over(Window.orderBy("first_rank", "category")).cast("int").alias("category_rank"),
    )


def seed_folders(listings: DataFrame) -> DataFrame:
    """(folder, folder_rank): store folders searched for catalog files, in priority order."""
    return category_ranks(
        listings.where((F.col("layout") == "hub") & F.col("active")).select(
            normalized_category().alias("category"), "seed_rank"
        )
    ).select(F.col("category").alias("folder"), F.col("category_rank").alias("folder_rank"))


def library_listings(listings: DataFrame) -> DataFrame:
    """Report-library listings with the site root their links are made absolute against."""
    return listings.where(F.col("layout") == "library").select(
        "listing_id", "listing_url", site_root(F.col("listing_url")).alias("site")
    )


def superseded_fetches(pages: DataFrame) -> DataFrame:
    """``fetch_id`` of every usable fetch that a later one of the same page replaces.

    Later is the larger fetched_at, then the larger fetch_id.  Only the narrow key
    columns are read for it.
    """
    newest_first = Window.partitionBy("listing_id", "page_no").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    keys = usable_fetches(pages).select("listing_id", "page_no", "fetched_at", "fetch_id")
    return keys.withColumn("_nth", F.row_number().over(newest_first)).where(F.col("_nth") > 1).select("fetch_id")


def latest_usable_pages(pages: DataFrame) -> DataFrame:
    """The usable page snapshot: one row, the latest usable fetch, per page.

    Most fetches stay, so the few superseded ones are taken out by a broadcast anti
    join, and page bodies aren't shuffled.  Only a crawl with more than
    ``MAX_BROADCAST_FETCHES`` superseded fetches is left to an ordinary join.
    """
    old = materialize(superseded_fetches(pages))
    if old.count() <= MAX_BROADCAST_FETCHES:
        old = F.broadcast(old)
    return usable_fetches(pages).join(old, "fetch_id", "left_anti")
