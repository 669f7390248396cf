"""Incremental runs as Structured Streaming queries.

Each recurring crawl run only handles what landed since the previous one.
That is a file-source stream with ``trigger(availableNow=True)`` and a
checkpoint: a rerun on the same files adds nothing, and a stopped run
restarts from its checkpoint.  Every query here writes to a sink with
exactly-once commit (the file sink, or ``foreachBatch`` publishing versions
keyed by the batch id) and returns the sink's contents read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.functions import urls as U
from crawlcat.operators import dedup, links
from crawlcat.plans.hub import CATALOG, CATALOG_COLUMNS, CHECKSUM_INDEX
from crawlcat.session import materialize, scratch_path
from crawlcat.sources import store
from crawlcat.sources.tables import CRAWLED_PAGES_SCHEMA, FETCHED_FILES_SCHEMA, usable_fetches

log = logging.getLogger(__name__)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming run failed: {q.exception()}")


def page_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed page-fetch files as a stream with the fixed crawl schema."""
    reader = spark.readStream.schema(CRAWLED_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_pages(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Append every newly landed page fetch to ``sink`` exactly once; return the sink."""
    _run(page_stream(spark, source).writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.schema(CRAWLED_PAGES_SCHEMA).parquet(sink)


SEEN = "seen"

# Most distinct addresses of a batch that are sent to the scan of the history.
MAX_BROADCAST_URLS = 1_000_000


def first_seen_urls(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All-time first sighting of each resolved hub data link across runs.

    The addresses seen so far are a table in ``sink``, one version for each batch, and no
    streaming state is kept.  A batch looks its own addresses up in that table and adds
    the ones it lacks; the history is scanned, but neither shuffled nor rewritten.
    A replayed batch finds its version written.
    """

    def per_batch(pages: DataFrame, batch_id: int) -> None:
        session = pages.sparkSession
        anchors = links.explode_anchors(usable_fetches(pages), keep=("fetch_id", "listing_id", "page_url"))
        url = U.resolve_rfc3986(F.col("page_url"), F.col("href")).alias("url")
        found = links.hub_data_links(anchors).select(url, F.struct("fetch_id", "listing_id").alias("_first"))
        fresh = materialize(found.groupBy("url").agg(F.min("_first").alias("_first")))
        history = _versions(session, sink, SEEN, batch_id)
        if history:
            mine = fresh.select("url")
            small = mine.count() <= MAX_BROADCAST_URLS
            seen = session.read.parquet(*history).join(F.broadcast(mine) if small else mine, "url", "left_semi")
            fresh = fresh.join(seen.select("url"), "url", "left_anti")
        store.publish(fresh.select("url", "_first.listing_id", "_first.fetch_id"), sink, SEEN, batch_id)

    _run(page_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(per_batch), checkpoint)
    folders = _versions(spark, sink, SEEN)
    return spark.read.schema("url string, listing_id long, fetch_id long").parquet(*folders) if folders else (
        spark.createDataFrame([], "url string, listing_id long, fetch_id long")
    )


def _versions(spark: SparkSession, root: str, name: str, before: int | None = None) -> list[str]:
    """Folders of a table's committed versions, or of those before a number."""
    numbers = store.committed_versions(spark, root, name)
    return [store.version_folder(spark, root, name, n) for n in numbers if before is None or n < before]


ACCEPTED = "accepted"


def catalog_upsert_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    index: DataFrame,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per batch of landed file fetches: accept new non-duplicate files and
    publish them as the next catalog and checksum-index version.

    The store starts from ``catalog`` and ``index`` unless it already has a
    version.  Each batch first saves its accepted rows under its own number, then
    adds those the catalog lacks.  A replayed batch finds both done, or does
    what is left.  Only new rows are written, whatever the catalog's size; a
    batch that accepts nothing leaves the version as it is.  Returns every
    accepted row of all batches.
    """
    names = [CATALOG, CHECKSUM_INDEX]
    if store.read_together(spark, store_root, names) is None:
        start = (catalog.select(*CATALOG_COLUMNS), index.select("checksum", "url"))
        store.publish_together(dict(zip(names, start)), store_root)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        current, current_index = store.read_together(session, store_root, names)
        if store.version_folder(session, store_root, ACCEPTED, batch_id) is None:
            rows = batch.where(F.col("fetch_ok") & F.col("checksum").isNotNull())
            ids = dedup.greedy_two_key(rows, current.select("url"), current_index.select("checksum"))
            accepted = rows.join(ids.select("fetch_seq"), "fetch_seq", "left_semi").select(
                "url",
                U.basename(F.col("url")).alias("filename"),
                F.col("fetched_at").alias("download_date"),
                "checksum",
                "size_bytes",
                F.col("fetch_seq").alias("ordinal"),
            )
            store.publish(accepted, store_root, ACCEPTED, batch_id)
        saved = store.read_version(session, store_root, ACCEPTED, batch_id)
        added = materialize(saved.join(current.select("url"), "url", "left_anti"))
        if added.isEmpty():
            log.info("batch %s adds nothing to the catalog", batch_id)
            return
        tables = (added.select(*CATALOG_COLUMNS), added.select("checksum", "url"))
        store.publish_together(dict(zip(names, tables)), store_root, added=True)

    reader = spark.readStream.schema(FETCHED_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    _run(reader.parquet(source).writeStream.foreachBatch(per_batch), checkpoint)
    paths = _versions(spark, store_root, ACCEPTED)
    if not paths:
        return spark.createDataFrame(
            [], "url string, checksum string, size_bytes bigint, ordinal bigint, filename string"
        )
    return spark.read.parquet(*paths).select("url", "checksum", "size_bytes", "ordinal", "filename")


# -- registered jobs over a data folder ------------------------------------------


def landed_files(data_dir: str, name: str) -> str:
    """Glob of the files of table ``name`` (a file or a folder of files) for a file stream."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def stream_page_ingest(spark: SparkSession, data_dir: str, *, work: str | None = None) -> DataFrame:
    """Every landed page fetch exactly once, ingested incrementally."""
    base = work or scratch_path(spark, "page-ingest")
    return ingest_pages(spark, landed_files(data_dir, "crawled_pages"), f"{base}/out", f"{base}/ckpt")


def stream_first_seen(spark: SparkSession, data_dir: str, *, work: str | None = None) -> DataFrame:
    """Distinct resolved hub data links over all incremental runs."""
    base = work or scratch_path(spark, "first-seen")
    return first_seen_urls(spark, landed_files(data_dir, "crawled_pages"), f"{base}/out", f"{base}/ckpt")


def stream_catalog_upsert(spark: SparkSession, data_dir: str, *, work: str | None = None) -> DataFrame:
    """Accepted file fetches over an incremental stream, one catalog version per batch."""
    from crawlcat.sources.tables import read_table

    base = work or scratch_path(spark, "catalog-stream")
    return catalog_upsert_stream(
        spark,
        landed_files(data_dir, "fetched_files"),
        read_table(spark, data_dir, "catalog_entries"),
        read_table(spark, data_dir, "checksum_index"),
        f"{base}/store",
        f"{base}/ckpt",
    )
