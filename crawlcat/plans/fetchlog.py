"""Analytics over the file-fetch log: how often content changes, and where it repeats.

The log holds one row per fetch attempt of a hub link.  One URL (a "latest
export") can own a large share of all rows, and one checksum (an empty or
placeholder body) can be shared by many URLs, so neither job lets a single
URL or checksum land whole in one task:

* content changes are counted in blocks of the fetch sequence: inside a
  (url, block) a window compares each fetch with the previous one, and the
  boundaries between consecutive blocks of a URL are stitched from one
  summary row per (url, block);
* shared content is counted with grouped aggregates (partial, map-side) and
  joined back to the distinct (checksum, url) pairs, never collected into lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlcat.sources.tables import read_table

# Fetch-sequence numbers per block of the change scan.
CHANGE_BLOCK = 1 << 16


def successful_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_files").where(
        F.col("fetch_ok") & F.col("checksum").isNotNull()
    )


def content_changes_of(fetches: DataFrame, block: int = CHANGE_BLOCK) -> DataFrame:
    """(url, fetches, distinct_checksums, changes, first_seq, last_seq) per URL.

    ``changes`` counts consecutive successful fetches of a URL (in fetch_seq
    order) whose checksums differ.
    """
    rows = fetches.select("url", "fetch_seq", "checksum").withColumn(
        "_blk", F.floor(F.col("fetch_seq") / F.lit(block)).cast("long")
    )
    w = Window.partitionBy("url", "_blk").orderBy("fetch_seq")
    inner = rows.withColumn(
        "_chg",
        F.when(
            F.lag("checksum").over(w).isNotNull() & (F.lag("checksum").over(w) != F.col("checksum")), 1
        ).otherwise(0),
    )
    blocks = inner.groupBy("url", "_blk").agg(
        F.sum("_chg").alias("_inner"),
        F.min_by("checksum", "fetch_seq").alias("_first"),
        F.max_by("checksum", "fetch_seq").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.min("fetch_seq").alias("_lo"),
        F.max("fetch_seq").alias("_hi"),
    )
    # One row per (url, block): the window over them is small even for a hot URL.
    wb = Window.partitionBy("url").orderBy("_blk")
    stitched = blocks.withColumn(
        "_edge",
        F.when(
            F.lag("_last").over(wb).isNotNull() & (F.lag("_last").over(wb) != F.col("_first")), 1
        ).otherwise(0),
    )
    per_url = stitched.groupBy("url").agg(
        F.sum("_n").alias("fetches"),
        (F.sum("_inner") + F.sum("_edge")).alias("changes"),
        F.min("_lo").alias("first_seq"),
        F.max("_hi").alias("last_seq"),
    )
    distinct = (
        fetches.select("url", "checksum").distinct().groupBy("url").agg(
            F.count(F.lit(1)).alias("distinct_checksums")
        )
    )
    return per_url.join(distinct, "url").select(
        "url",
        F.col("fetches").cast("long"),
        F.col("distinct_checksums").cast("long"),
        F.col("changes").cast("long"),
        "first_seq",
        "last_seq",
    )


def content_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetched URL: successful fetches, distinct contents and content changes in fetch order."""
    return content_changes_of(successful_fetches(spark, data_dir))


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (checksum, url) whose content is served by at least two different URLs.

    urls_sharing is the number of distinct URLs with that checksum; size_bytes
    the largest size recorded for the pair; fetches the pair's fetch count.
    """
    pairs = successful_fetches(spark, data_dir).groupBy("checksum", "url").agg(
        F.count(F.lit(1)).alias("fetches"), F.max("size_bytes").alias("size_bytes")
    )
    sharing = pairs.groupBy("checksum").agg(F.count(F.lit(1)).alias("urls_sharing"))
    return (
        pairs.join(sharing.where(F.col("urls_sharing") > 1), "checksum")
        .select(
            "checksum",
            "url",
            F.col("urls_sharing").cast("long"),
            "size_bytes",
            F.col("fetches").cast("long"),
        )
    )


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: page fetches, failures (connection errors and bad statuses), empty bodies, re-crawls.

    A failed fetch yields no links and does not stop a crawl, so a listing
    that "found nothing new" may simply have failed; this separates the two.
    Re-crawls are fetches of a (listing, page) beyond its first.  One grouped
    aggregate (partial, map-side) per listing, plus one per (listing, page)
    for the re-crawl count.
    """
    pages = read_table(spark, data_dir, "crawled_pages").select(
        "listing_id", "page_no", "fetch_ok", "http_status", F.length("html").alias("_len")
    )
    per_listing = pages.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~F.col("fetch_ok")).alias("failed"),
        F.count_if(F.col("http_status").isNull()).alias("connection_errors"),
        F.count_if(F.col("fetch_ok") & (F.col("_len") == 0)).alias("empty_bodies"),
        F.countDistinct("page_no").alias("pages"),
    )
    return per_listing.select(
        "listing_id",
        F.col("fetches").cast("long"),
        F.col("pages").cast("long"),
        (F.col("fetches") - F.col("pages")).cast("long").alias("recrawls"),
        F.col("failed").cast("long"),
        F.col("connection_errors").cast("long"),
        F.col("empty_bodies").cast("long"),
        F.round(F.col("failed") / F.col("fetches"), 4).alias("failure_rate"),
    )


def run_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl run: page fetches, re-crawls, failures and empty bodies.

    Tells a run that found nothing new from one whose fetches failed.  Runs are the
    logged ones and those that a fetch is tied to; fetches tied to no run are left out.
    A logged run without fetches has zero counts and no failure rate.
    """
    runs = read_table(spark, data_dir, "run_log").groupBy("run_id").agg(F.max("listing_id").alias("listing_id"))
    made = read_table(spark, data_dir, "page_runs").where(F.col("run_id").isNotNull())
    empty = F.coalesce(F.length("html"), F.lit(0)) == 0
    pages = read_table(spark, data_dir, "crawled_pages").select(
        "fetch_id", F.struct("listing_id", "page_no").alias("page"), "fetch_ok", "http_status", empty.alias("empty")
    )
    failed = ~F.col("fetch_ok")
    counts = made.join(pages, "fetch_id").groupBy("run_id").agg(
        F.count("*").alias("fetches"),
        F.countDistinct("page").alias("pages"),
        F.count_if(failed).alias("failures"),
        F.count_if(failed & F.col("http_status").isNull()).alias("connection_errors"),
        F.count_if(F.col("fetch_ok") & F.col("empty")).alias("empty_bodies"),
    )
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return runs.join(counts, "run_id", "full").select(
        "run_id",
        "listing_id",
        number("fetches"),
        number("pages"),
        (F.coalesce(F.col("fetches") - F.col("pages"), F.lit(0))).cast("long").alias("recrawls"),
        number("failures"),
        number("connection_errors"),
        number("empty_bodies"),
        (F.col("failures") / F.col("fetches")).alias("failure_rate"),
    )


# -- reference SQL (DuckDB, tables registered as views under their names) ---------

CONTENT_CHANGES_SQL = """
WITH f AS (
  SELECT url, fetch_seq, checksum,
         lag(checksum) OVER (PARTITION BY url ORDER BY fetch_seq) AS prev
  FROM fetched_files WHERE fetch_ok AND checksum IS NOT NULL
)
SELECT url, count(*) AS fetches, count(DISTINCT checksum) AS distinct_checksums,
       sum(CASE WHEN prev IS NOT NULL AND prev <> checksum THEN 1 ELSE 0 END) AS changes,
       min(fetch_seq) AS first_seq, max(fetch_seq) AS last_seq
FROM f GROUP BY url
"""

DUPLICATE_CONTENT_SQL = """
WITH p AS (
  SELECT checksum, url, count(*) AS fetches, max(size_bytes) AS size_bytes
  FROM fetched_files WHERE fetch_ok AND checksum IS NOT NULL GROUP BY checksum, url
), s AS (SELECT checksum, count(*) AS urls_sharing FROM p GROUP BY checksum)
SELECT p.checksum, p.url, s.urls_sharing, p.size_bytes, p.fetches
FROM p JOIN s USING (checksum) WHERE s.urls_sharing > 1
"""

PAGE_FETCH_HEALTH_SQL = """
SELECT listing_id, count(*) AS fetches, count(DISTINCT page_no) AS pages,
       count(*) - count(DISTINCT page_no) AS recrawls,
       count(*) FILTER (WHERE NOT fetch_ok) AS failed,
       count(*) FILTER (WHERE http_status IS NULL) AS connection_errors,
       count(*) FILTER (WHERE fetch_ok AND length(html) = 0) AS empty_bodies,
       round(count(*) FILTER (WHERE NOT fetch_ok) / count(*), 4) AS failure_rate
FROM crawled_pages GROUP BY listing_id
"""

RUN_FETCH_HEALTH_SQL = """
WITH c AS (
  SELECT r.run_id, count(*) AS fetches, count(DISTINCT (p.listing_id, p.page_no)) AS pages,
         count(*) FILTER (WHERE NOT fetch_ok) AS failures,
         count(*) FILTER (WHERE NOT fetch_ok AND http_status IS NULL) AS connection_errors,
         count(*) FILTER (WHERE fetch_ok AND coalesce(html, '') = '') AS empty_bodies
  FROM page_runs r JOIN crawled_pages p USING (fetch_id) WHERE r.run_id IS NOT NULL GROUP BY r.run_id
), l AS (SELECT DISTINCT run_id, listing_id FROM run_log)
SELECT run_id, listing_id, coalesce(fetches, 0) AS fetches, coalesce(pages, 0) AS pages,
       coalesce(fetches - pages, 0) AS recrawls, coalesce(failures, 0) AS failures,
       coalesce(connection_errors, 0) AS connection_errors, coalesce(empty_bodies, 0) AS empty_bodies,
       failures / fetches AS failure_rate
FROM l FULL JOIN c USING (run_id)
"""
