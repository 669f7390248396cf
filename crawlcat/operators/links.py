"""Link extraction operators over page snapshots.

Each page row becomes one row per anchor through ``posexplode`` of a native
array expression: a narrow, shuffle-free generator that keeps the page's own
columns alongside.  Filters on the page table (``fetch_ok``, listing, page
number) are applied before the generator so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlcat.config import HUB_EXTENSIONS, LIBRARY_EXTENSIONS
from crawlcat.functions import html as H
from crawlcat.functions import urls as U
from crawlcat.session import materialize
from crawlcat.sources.tables import usable_fetches


#: Position of the row that stands for the page itself.
PAGE_ROW = -1


def explode_anchors(
    pages: DataFrame, keep: tuple[str, ...] = ("fetch_id",), page_rows: bool = False
) -> DataFrame:
    """One row per hyperlink: ``keep`` columns + pos (0-based), href, text.

    With ``page_rows`` each page also gives one row at ``PAGE_ROW`` without href and text.

    Three narrow steps: explode the anchors of each page, take the raw href
    and source of each, then decode and flatten them.
    """
    anchors = H.anchor_parts(F.col("html"))
    if page_rows:
        anchors = F.concat(F.array(F.lit(None).cast("struct<href_source: string, source: string>")), anchors)
    parts = pages.select(*keep, F.posexplode(anchors).alias("pos", "a"))
    raw = parts.select(
        *keep,
        (F.col("pos") + (PAGE_ROW if page_rows else 0)).cast("int").alias("pos"),
        H.attribute_value(F.col("a.href_source")).alias("_href"),
        F.col("a.source").alias("_source"),
    )
    return raw.select(
        *keep,
        "pos",
        H.decode_entities(F.col("_href")).alias("href"),
        H.text_of(F.col("_source")).alias("text"),
    )


def hub_data_links(anchors: DataFrame) -> DataFrame:
    """Anchors pointing to spreadsheets or archives (hub rule, substring match)."""
    return anchors.where(U.has_any_extension(F.col("href"), HUB_EXTENSIONS))


def library_data_links(anchors: DataFrame) -> DataFrame:
    """Anchors pointing to data or document files (library rule, admits PDF)."""
    return anchors.where(U.has_any_extension(F.col("href"), LIBRARY_EXTENSIONS))


def latest_links(pages: DataFrame, extensions: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Data links of every page's latest usable fetch, and one ``PAGE_ROW`` per page.

    Columns: fetch_id, listing_id, page_no, ``keep``, pos, href, text.  The page
    bodies are read once: links and page keys are stored together, and the
    latest fetches are chosen from the stored keys.
    """
    keep = ("fetch_id", "listing_id", "page_no", *keep)
    rows = explode_anchors(usable_fetches(pages), (*keep, "fetched_at"), page_rows=True)
    is_page = F.col("pos") == PAGE_ROW
    stored = materialize(rows.where(is_page | U.has_any_extension(F.col("href"), extensions)))
    latest = stored.where(is_page).groupBy("listing_id", "page_no").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("latest")
    )
    return stored.join(latest.select("latest.fetch_id"), "fetch_id", "left_semi").drop("fetched_at")


def link_name(text, url):
    """Display name: the anchor text when non-empty, else the URL's basename."""
    return F.coalesce(F.nullif(text, F.lit("")), U.basename(url))
