"""Readers for the crawl-snapshot and catalog tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading
goes through ``spark.read.parquet`` so column pruning and predicate pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "listings",
    "keyword_rules",
    "crawled_pages",
    "fetched_files",
    "catalog_entries",
    "checksum_index",
    "stored_files",
    "manifest_docs",
    "run_log",
    "page_runs",
    "data_files",
)

CRAWLED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetch_ok", T.BooleanType()),
        T.StructField("html", T.StringType()),
    ]
)

FETCHED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_seq", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("fetch_ok", T.BooleanType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content_type", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(scan: DataFrame, key: str | None = None, min_partitions: int | None = None) -> DataFrame:
    """Spread a thinly split scan over all task slots before CPU-heavy work.

    A scan of a few large Parquet row groups yields fewer partitions than the
    cluster has task slots, and per-row work such as parsing page bodies
    would then run on a handful of cores.  Only in that case the rows are
    redistributed round-robin; a scan that is already split finely (the
    normal case on a large input) is returned unchanged, with no shuffle.
    With ``key`` (a unique column) rows are hash-distributed on it instead.

    ``scan`` should be a plain table read: its partition count is then known
    from the file splits without running anything.  Filters and column
    pruning applied later still reach the Parquet reader, since Catalyst
    pushes them through the repartition.
    """
    target = min_partitions or scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= target:
        return scan
    if key is not None:
        # Hashing a unique key balances the rows and is deterministic, so a
        # task retried after a lost executor gets the same rows without the
        # extra sort a round-robin repartition needs for that.
        return scan.repartition(target, F.col(key))
    return scan.repartition(target)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawled_pages table, spread over all task slots for HTML parsing."""
    return spread(read_table(spark, data_dir, "crawled_pages"), key="fetch_id")


def usable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that produced a body: fetch_ok true and html present."""
    return pages.where(F.col("fetch_ok") & F.col("html").isNotNull())
