"""Data-hub jobs: link discovery on seed listings and incremental file ingest.

A data hub is a set of seed listings, each with a category.  Their pages are
scanned for spreadsheet and archive links, resolved by RFC 3986 against the
page URL; file fetches of those links are accepted into the download catalog
unless their URL or their content checksum is already known (greedy two-key
rule, see :mod:`crawlcat.operators.dedup`).

All jobs take ``(spark, data_dir)`` and return a DataFrame.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlcat.config import DEFAULT_AS_OF, HUB_EXTENSIONS
from crawlcat.functions import urls as U
from crawlcat.operators import dedup, links, listings as LS
from crawlcat.session import materialize, scratch_path
from crawlcat.sources import store
from crawlcat.sources.tables import read_pages, read_table, usable_fetches

log = logging.getLogger(__name__)

CATALOG = "catalog"
CHECKSUM_INDEX = "checksum_index"

CATALOG_COLUMNS = ("url", "filename", "download_date", "checksum", "size_bytes", "ordinal")


# -- seeds ---------------------------------------------------------------------


def seed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active hub listings with normalized category and category rank."""
    return LS.hub_seeds(read_table(spark, data_dir, "listings")).select(
        "listing_id", "seed_rank", "category", "category_rank", "listing_url"
    )


def validate_categories(listings: DataFrame, requested: DataFrame) -> DataFrame:
    """(requested, valid) for each distinct requested category string."""
    seeds = LS.hub_seeds(listings).select("category").distinct()
    req = requested.select(F.col("requested")).distinct()
    norm = req.withColumn("category", LS.normalized_category(F.col("requested")))
    return norm.join(seeds.withColumn("valid", F.lit(True)), "category", "left").select(
        "requested", F.coalesce("valid", F.lit(False)).alias("valid")
    )


def valid_category(
    spark: SparkSession, data_dir: str, *, requested: list[str] | None = None
) -> DataFrame:
    """Check requested categories against the seed list.

    Without an explicit list, every category written on any hub listing
    (active or not, as written) is checked.
    """
    listings = read_table(spark, data_dir, "listings")
    if requested is None:
        req = listings.where(
            (F.col("layout") == "hub") & F.col("category").isNotNull()
        ).select(F.col("category").alias("requested"))
    else:
        req = spark.createDataFrame([(r,) for r in requested], "requested string")
    return validate_categories(listings, req)


# -- links ----------------------------------------------------------------------


def _usable_anchors(spark: SparkSession, data_dir: str, keep: tuple[str, ...]) -> DataFrame:
    pages = usable_fetches(read_pages(spark, data_dir))
    return links.explode_anchors(pages, keep=keep)


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of every usable fetch: fetch_id, pos, href, text."""
    return _usable_anchors(spark, data_dir, ("fetch_id",))


def data_links_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors whose href names a spreadsheet or archive (hub rule)."""
    return links.hub_data_links(_usable_anchors(spark, data_dir, ("fetch_id",)))


def _resolved_hub_links(
    spark: SparkSession, data_dir: str, keep: tuple[str, ...], listings: DataFrame | None = None
) -> DataFrame:
    cols = tuple(dict.fromkeys(("fetch_id", "page_url", *keep)))
    if listings is None:
        anchors = _usable_anchors(spark, data_dir, cols)
    else:
        pages = LS.pages_of(usable_fetches(read_pages(spark, data_dir)), listings)
        anchors = links.explode_anchors(pages, keep=cols)
    return links.hub_data_links(anchors).withColumn(
        "url", U.resolve_rfc3986(F.col("page_url"), F.col("href"))
    )


def absolutize_rfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub data links resolved against their page URL by RFC 3986."""
    return _resolved_hub_links(spark, data_dir, ()).select("fetch_id", "pos", "href", "url")


def link_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub data links with a display name: text, else the URL's basename."""
    return _resolved_hub_links(spark, data_dir, ()).select(
        "fetch_id", "pos", "url", links.link_name(F.col("text"), F.col("url")).alias("name")
    )


def hub_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hub data links of every seed page, resolved and named, with processing order."""
    seeds = seed_listings(spark, data_dir).select("listing_id", "seed_rank", "category")
    found = _resolved_hub_links(spark, data_dir, ("listing_id", "page_no"), seeds)
    return found.join(seeds, "listing_id").select(
        "fetch_id",
        "pos",
        "listing_id",
        "seed_rank",
        "category",
        "page_no",
        "url",
        links.link_name(F.col("text"), F.col("url")).alias("name"),
    )


def links_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hub data links per hub listing over its latest page snapshots, repeats counted."""
    hubs = read_table(spark, data_dir, "listings").where(F.col("layout") == "hub").select("listing_id")
    # Rows that stand for a page have no url, so they keep a listing without counting.
    per_url = latest_hub_links(spark, data_dir, hubs).groupBy("listing_id", "url").agg(
        F.count("url").alias("links")
    )
    return per_url.groupBy("listing_id").agg(
        F.sum("links").alias("links"), F.count("url").alias("distinct_urls")
    )


def latest_hub_links(spark: SparkSession, data_dir: str, listings: DataFrame) -> DataFrame:
    """Resolved hub data links on the latest usable pages of ``listings``.

    Columns: listing_id, page_no, url.  Each page also has one row with a null url.
    """
    pages = LS.pages_of(read_pages(spark, data_dir), listings)
    return (
        links.latest_links(pages, HUB_EXTENSIONS, ("page_url",))
        .join(listings.select("listing_id"), "listing_id", "left_semi")
        .select("listing_id", "page_no", U.resolve_rfc3986(F.col("page_url"), F.col("href")).alias("url"))
    )


def stale_catalog_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose URL no seed page links to any more.

    A URL counts as linked when it is a resolved hub data link on the latest
    usable snapshot of some page of an active seed listing.  Such rows stay in
    the catalog (nothing is deleted); this lists them for review.
    """
    seeds = LS.hub_seeds(read_table(spark, data_dir, "listings")).select("listing_id")
    linked = latest_hub_links(spark, data_dir, seeds).select("url").distinct()
    catalog = read_table(spark, data_dir, "catalog_entries")
    return catalog.join(linked, "url", "left_anti").select(
        "url", "filename", "download_date", "size_bytes"
    )


def url_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """File name of every distinct URL of the fetch log and the catalog."""
    urls = (
        read_table(spark, data_dir, "fetched_files")
        .select("url")
        .unionByName(read_table(spark, data_dir, "catalog_entries").select("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
    return urls.select(
        "url",
        U.basename(F.col("url")).alias("basename"),
        U.fallback_filename(F.col("url"), F.lit("file")).alias("filename"),
    )


# -- ingest ---------------------------------------------------------------------


def new_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful file fetches whose URL is not in the catalog."""
    fetched = read_table(spark, data_dir, "fetched_files").where(F.col("fetch_ok"))
    catalog = read_table(spark, data_dir, "catalog_entries").select("url")
    return fetched.join(catalog, "url", "left_anti").select("fetch_seq", "url")


def new_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful file fetches whose checksum is not in the checksum index."""
    fetched = read_table(spark, data_dir, "fetched_files").where(
        F.col("fetch_ok") & F.col("checksum").isNotNull()
    )
    index = read_table(spark, data_dir, "checksum_index").select("checksum")
    return fetched.join(index, "checksum", "left_anti").select("fetch_seq", "checksum")


def two_key_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy URL + checksum dedup of all successful fetches against catalog history."""
    fetched = read_table(spark, data_dir, "fetched_files").where(
        F.col("fetch_ok") & F.col("checksum").isNotNull()
    )
    ids = dedup.greedy_two_key(
        fetched,
        read_table(spark, data_dir, "catalog_entries").select("url"),
        read_table(spark, data_dir, "checksum_index").select("checksum"),
    )
    return fetched.join(ids.select("fetch_seq"), "fetch_seq", "left_semi").select(
        "fetch_seq", "url", "checksum", "size_bytes"
    )


@dataclass
class IngestResult:
    """Everything one hub ingest run produces."""

    accepted: DataFrame
    per_category: DataFrame
    catalog: DataFrame
    checksum_index: DataFrame
    rejected_categories: list[str]
    version: int | None = None


def _current_state(spark: SparkSession, data_dir: str, store_root: str | None):
    saved = store.read_together(spark, store_root, [CATALOG, CHECKSUM_INDEX]) if store_root else None
    return saved or (
        read_table(spark, data_dir, "catalog_entries").select(*CATALOG_COLUMNS),
        read_table(spark, data_dir, "checksum_index").select("checksum", "url"),
    )


def hub_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: list[str] | None = None,
    store_root: str | None = None,
    publish: bool = False,
) -> IngestResult:
    """One whole hub ingest run.

    ``categories`` restricts the run to some seed categories; unknown ones
    are reported in ``rejected_categories`` and produce no rows.  With a
    ``store_root`` the current catalog and index are its latest versions, and
    ``publish=True`` adds the accepted rows there as new versions; the rows that
    the store already has aren't written again.
    """
    listings = read_table(spark, data_dir, "listings")
    seeds = LS.hub_seeds(listings)
    rejected: list[str] = []
    if categories is not None:
        checked = validate_categories(
            listings, spark.createDataFrame([(c,) for c in categories], "requested string")
        )
        rejected = sorted(r.requested for r in checked.where(~F.col("valid")).collect())
        for r in rejected:
            log.error("unknown category requested: %r", r)
        wanted = [c.strip().lower() for c in categories if c not in rejected]
        seeds = seeds.where(F.col("category").isin(wanted))

    pages = LS.pages_of(usable_fetches(read_pages(spark, data_dir)), seeds)
    anchors = links.explode_anchors(pages, keep=("fetch_id", "listing_id", "page_url"))
    seed_links = (
        links.hub_data_links(anchors)
        .join(seeds.select("listing_id"), "listing_id", "left_semi")
        .select(U.resolve_rfc3986(F.col("page_url"), F.col("href")).alias("url"))
        .distinct()
    )
    listing_category = listings.select(
        "listing_id", LS.normalized_category().alias("category")
    )
    fetched = read_table(spark, data_dir, "fetched_files").where(
        F.col("fetch_ok") & F.col("checksum").isNotNull()
    )
    candidates = fetched.join(seed_links, "url", "left_semi")
    catalog, index = _current_state(spark, data_dir, store_root)
    ids = dedup.greedy_two_key(candidates, catalog.select("url"), index.select("checksum"))
    # The accepted ids are a subset of the candidates, so their payload is
    # read back from the fetch table; the page-parsing lineage behind the
    # candidates is not evaluated a second time.
    accepted = materialize(
        fetched.join(ids.select("fetch_seq"), "fetch_seq", "left_semi")
        .join(listing_category, "listing_id", "left")
        .select(
            "url",
            "category",
            U.fallback_filename(F.col("url"), F.col("category")).alias("filename"),
            "checksum",
            "size_bytes",
            F.col("fetched_at").alias("download_date"),
            F.col("fetch_seq").alias("ordinal"),
        )
    )
    per_category = (
        seeds.select("category", "category_rank")
        .distinct()
        .join(accepted.groupBy("category").agg(F.count(F.lit(1)).alias("n")), "category", "left")
        .select("category", F.coalesce("n", F.lit(0)).cast("long").alias("new_files"))
    )
    new_catalog = catalog.select(*CATALOG_COLUMNS).withColumn("is_new", F.lit(False)).unionByName(
        accepted.select(*CATALOG_COLUMNS).withColumn("is_new", F.lit(True))
    )
    new_index = index.select("checksum", "url").unionByName(accepted.select("checksum", "url"))
    result = IngestResult(accepted, per_category, new_catalog, new_index, rejected)
    if publish:
        if store_root is None:
            raise ValueError("publishing needs a store_root")
        names = [CATALOG, CHECKSUM_INDEX]
        if store.read_together(spark, store_root, names) is None:  # a new store starts from the current tables
            start = (catalog.select(*CATALOG_COLUMNS), index.select("checksum", "url"))
            store.publish_together(dict(zip(names, start)), store_root)
        added = (accepted.select(*CATALOG_COLUMNS), accepted.select("checksum", "url"))
        result.version = store.publish_together(dict(zip(names, added)), store_root, added=True)
    return result


def _published_run(spark: SparkSession, data_dir: str, store_root: str | None) -> IngestResult:
    root = store_root or scratch_path(spark, "store")
    return hub_ingest(spark, data_dir, store_root=root, publish=True)


def hub_ingest_run(spark: SparkSession, data_dir: str, *, store_root: str | None = None) -> DataFrame:
    """Accepted new files of one whole hub run, published as the next catalog version.

    Without a ``store_root`` a new store in the shared work folder is used.
    """
    return _published_run(spark, data_dir, store_root).accepted


def catalog_upsert(spark: SparkSession, data_dir: str, *, store_root: str | None = None) -> DataFrame:
    """The catalog version an ingest run published: old rows and accepted rows (is_new true)."""
    return _published_run(spark, data_dir, store_root).catalog


def new_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly accepted files per seed category, zeros kept."""
    return hub_ingest(spark, data_dir).per_category


def dest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target storage path of each accepted file: category folder plus file name."""
    acc = hub_ingest(spark, data_dir).accepted
    return acc.select("url", F.concat_ws("/", "category", "filename").alias("dest_path"))


def path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted files sharing a target path; the largest ordinal survives on disk."""
    acc = hub_ingest(spark, data_dir).accepted.select(
        "url", F.concat_ws("/", "category", "filename").alias("dest_path"), "ordinal"
    )
    per_path = acc.groupBy("dest_path").agg(
        F.count(F.lit(1)).alias("writers"), F.max("ordinal").alias("last_ordinal")
    )
    return (
        acc.join(per_path.where(F.col("writers") > 1), "dest_path")
        .select(
            "url",
            "dest_path",
            F.col("writers").cast("long"),
            (F.col("ordinal") == F.col("last_ordinal")).alias("survivor"),
        )
    )


ARTIFACT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)


def write_partitioned_artifacts(accepted: DataFrame, path: str) -> None:
    """Write accepted file records in one folder per category."""
    accepted.select("url", "filename", "checksum", "size_bytes", "category").write.mode(
        "errorifexists"
    ).partitionBy("category").parquet(path)


def partitioned_artifacts(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Accepted records written one folder per category, read back."""
    target = path or scratch_path(spark, "artifacts")
    write_partitioned_artifacts(hub_ingest(spark, data_dir).accepted, target)
    return spark.read.schema(ARTIFACT_SCHEMA).parquet(target).select(
        "url", "category", "filename", "checksum", "size_bytes"
    )


def as_of_or_default(as_of: datetime | None) -> datetime:
    return DEFAULT_AS_OF if as_of is None else as_of


# -- reference SQL (DuckDB, tables registered as views under their names) ---------

SEED_LISTINGS_SQL = """
WITH seeds AS (
  SELECT listing_id, seed_rank, lower(trim(category)) AS category, listing_url
  FROM listings WHERE layout = 'hub' AND active
), ranks AS (
  SELECT category, row_number() OVER (ORDER BY min(seed_rank), category) AS category_rank
  FROM seeds GROUP BY category
)
SELECT s.listing_id, s.seed_rank, s.category, r.category_rank, s.listing_url
FROM seeds s JOIN ranks r USING (category)
"""

VALID_CATEGORY_SQL = """
SELECT DISTINCT l.category AS requested,
       lower(trim(l.category)) IN (
         SELECT lower(trim(category)) FROM listings WHERE layout = 'hub' AND active
       ) AS valid
FROM listings l WHERE l.layout = 'hub' AND l.category IS NOT NULL
"""

NEW_URLS_SQL = """
SELECT fetch_seq, url FROM fetched_files
WHERE fetch_ok AND url NOT IN (SELECT url FROM catalog_entries)
"""

NEW_CHECKSUMS_SQL = """
SELECT fetch_seq, checksum FROM fetched_files
WHERE fetch_ok AND checksum IS NOT NULL
  AND checksum NOT IN (SELECT checksum FROM checksum_index)
"""

URL_BASENAME_SQL = """
WITH u AS (
  SELECT url FROM fetched_files WHERE url IS NOT NULL
  UNION SELECT url FROM catalog_entries
), p AS (
  SELECT url,
         regexp_replace(
           regexp_replace(regexp_extract(url, '^(?:[a-zA-Z][a-zA-Z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1),
                          ';[^/]*$', ''),
           '/+$', '') AS path
  FROM u
)
SELECT url, string_split(path, '/')[-1] AS basename,
       CASE WHEN string_split(path, '/')[-1] = '' THEN 'file_' || md5(url)[1:8] || '.csv'
            ELSE string_split(path, '/')[-1] END AS filename
FROM p
"""
