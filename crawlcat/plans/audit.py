"""Catalog audit: reconcile the download catalog with the file store.

Each catalog row's file is looked up by name in the seed-category folders in
priority order, then at the store root.  Rows without a file are *missing*
(dropped so a later run fetches them again); rows whose file has other
content are *mismatched* (the stored content's checksum is accepted as the
new truth); files in seed folders that no remaining row names are
*orphans*.  The audit is a pure function of (catalog, index, store listing)
returning the issues and the corrected catalog and checksum index.

The file store is described by the ``stored_files`` listing table; the same
logic runs over a real folder tree through :mod:`crawlcat.sources.files`.
"""

from __future__ import annotations

import calendar
import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.config import DEFAULT_AS_OF, LOG_RETENTION_DAYS
from crawlcat.operators import listings as LS
from crawlcat.session import materialize, scratch_path
from crawlcat.sources import store
from crawlcat.sources.tables import read_table

log = logging.getLogger(__name__)

ISSUE_KINDS = ("missing", "mismatch", "orphan")
ROOT_RANK = 2**31 - 1


def store_rows(stored_files: DataFrame) -> DataFrame:
    """The store listing with exact repeats (same path) counted once."""
    return stored_files.dropDuplicates(["path"])


def best_file_per_name(files: DataFrame, folders: DataFrame) -> DataFrame:
    """(filename, path, current_sha256): the best-ranked searched file of each name.

    Searched are the seed folders (by rank) and then the store root.  The
    pick is a grouped minimum, so it combines map-side.
    """
    ranked = files.join(folders, "folder", "left").withColumn(
        "rank", F.when(F.col("folder") == "", F.lit(ROOT_RANK)).otherwise(F.col("folder_rank"))
    )
    best = ranked.where(F.col("rank").isNotNull()).groupBy("filename").agg(
        F.min(F.struct("rank", "path", "content_sha256")).alias("b")
    )
    return best.select(
        "filename", F.col("b.path").alias("path"), F.col("b.content_sha256").alias("current_sha256")
    )


def resolve(catalog: DataFrame, files: DataFrame, folders: DataFrame) -> DataFrame:
    """Catalog rows with the path and content checksum of their located file (or nulls)."""
    return catalog.join(best_file_per_name(files, folders), "filename", "left")


@dataclass
class AuditResult:
    """Everything one audit produces."""

    resolved: DataFrame
    missing: DataFrame
    mismatch: DataFrame
    orphans: DataFrame
    tracked: DataFrame
    issues: DataFrame
    catalog: DataFrame
    checksum_index: DataFrame
    published: bool = False


def fold_checksum_index(index: DataFrame, resolved: DataFrame) -> DataFrame:
    """Index after the audit's ordered put/delete log, folded per checksum.

    Missing rows delete their checksum key, mismatched rows put
    current_sha256 -> url; the later operation (catalog ordinal) on a key
    wins; the old key of a mismatched row stays.
    """
    base = index.select(
        "checksum", "url", F.lit(-(2**63)).alias("ord"), F.lit(True).alias("keep")
    )
    deletes = resolved.where(F.col("path").isNull()).select(
        "checksum", F.lit(None).cast("string").alias("url"), F.col("ordinal").alias("ord"),
        F.lit(False).alias("keep"),
    )
    puts = resolved.where(
        F.col("path").isNotNull() & (F.col("current_sha256") != F.col("checksum"))
    ).select(
        F.col("current_sha256").alias("checksum"), "url", F.col("ordinal").alias("ord"),
        F.lit(True).alias("keep"),
    )
    last = base.unionByName(deletes).unionByName(puts).groupBy("checksum").agg(
        F.max(F.struct("ord", "keep", "url")).alias("last")
    )
    return last.where(F.col("last.keep")).select("checksum", F.col("last.url").alias("url"))


def audit(
    catalog: DataFrame,
    index: DataFrame,
    stored_files: DataFrame,
    listings: DataFrame,
) -> AuditResult:
    """Pure audit of a catalog and index against a store listing."""
    folders = LS.seed_folders(listings)
    files = store_rows(stored_files)
    resolved = materialize(resolve(catalog, files, folders))
    missing = resolved.where(F.col("path").isNull())
    found = resolved.where(F.col("path").isNotNull())
    mismatch = found.where(F.col("current_sha256") != F.col("checksum"))
    tracked = found.groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))
    orphans = (
        files.join(folders, "folder")
        .join(tracked.select("filename"), "filename", "left_anti")
        .select("path", F.concat_ws("/", "folder", "filename").alias("item"))
    )
    issues = (
        missing.select(F.lit("missing").alias("kind"), F.col("filename").alias("item"))
        .unionByName(mismatch.select(F.lit("mismatch").alias("kind"), F.col("filename").alias("item")))
        .unionByName(orphans.select(F.lit("orphan").alias("kind"), "item"))
    )
    corrected = found.select(
        "url",
        "filename",
        "download_date",
        F.when(F.col("current_sha256") != F.col("checksum"), F.col("current_sha256"))
        .otherwise(F.col("checksum"))
        .alias("checksum"),
        "size_bytes",
        "ordinal",
    )
    return AuditResult(
        resolved, missing, mismatch, orphans, tracked, issues, corrected,
        fold_checksum_index(index, resolved),
    )


def _audit(spark: SparkSession, data_dir: str) -> AuditResult:
    return audit(
        read_table(spark, data_dir, "catalog_entries"),
        read_table(spark, data_dir, "checksum_index"),
        read_table(spark, data_dir, "stored_files"),
        read_table(spark, data_dir, "listings"),
    )


def run_audit(
    spark: SparkSession, data_dir: str, *, store_root: str | None = None, publish: bool = False
) -> AuditResult:
    """Whole audit; with ``publish`` the corrected catalog and index are written
    as new versions under ``store_root``, but only when missing or
    mismatched rows exist (orphans alone change nothing)."""
    result = _audit(spark, data_dir)
    if publish:
        if store_root is None:
            raise ValueError("publishing needs a store_root")
        changed = not result.issues.where(F.col("kind") != "orphan").isEmpty()
        if changed:
            from crawlcat.plans.hub import CATALOG, CHECKSUM_INDEX

            store.publish_together(
                {CATALOG: result.catalog, CHECKSUM_INDEX: result.checksum_index}, store_root
            )
            result.published = True
        else:
            log.info("audit found no missing or altered files; nothing published")
    return result


def issue_counts_of(spark: SparkSession, issues: DataFrame) -> DataFrame:
    """Issues per kind (zeros kept) plus a total row with kind null."""
    kinds = spark.createDataFrame([(k,) for k in ISSUE_KINDS], "kind string")
    per_kind = kinds.join(issues.groupBy("kind").agg(F.count(F.lit(1)).alias("n")), "kind", "left")
    total = issues.agg(F.count(F.lit(1)).alias("n")).select(F.lit(None).cast("string").alias("kind"), "n")
    return per_kind.unionByName(total).select(
        "kind", F.coalesce("n", F.lit(0)).cast("long").alias("issues")
    )


# -- registered jobs -------------------------------------------------------------


def located_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with the path and content checksum of their located file (or nulls)."""
    return _audit(spark, data_dir).resolved


def resolve_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row's located file (seed folders by rank, then root) and its checksum."""
    return located_files(spark, data_dir).select("url", "filename", "path", "current_sha256")


def audit_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose file is in no seed folder and not at the store root."""
    return _audit(spark, data_dir).missing.select("url", "filename", "checksum")


def audit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose located file has other content than recorded."""
    return _audit(spark, data_dir).mismatch.select(
        "url", "filename", "checksum", "current_sha256", "path"
    )


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files in seed folders whose name no remaining catalog row tracks."""
    return _audit(spark, data_dir).orphans


def tracked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct file names tracked after missing rows are removed, with row counts."""
    return _audit(spark, data_dir).tracked.select("filename", F.col("rows").cast("long"))


def catalog_after_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog after the audit: missing rows removed, altered checksums replaced."""
    return _audit(spark, data_dir).catalog


def checksum_index_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum index after the audit's deletes and puts, stale keys kept."""
    return _audit(spark, data_dir).checksum_index


def catalog_audit_run(spark: SparkSession, data_dir: str, *, store_root: str | None = None) -> DataFrame:
    """All audit issues, one row per (kind, item); the corrected tables are published.

    Without a ``store_root`` a new store in the shared work folder is used.
    """
    root = store_root or scratch_path(spark, "store")
    return run_audit(spark, data_dir, store_root=root, publish=True).issues


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit issue counts per kind and overall."""
    return issue_counts_of(spark, _audit(spark, data_dir).issues)


def issues_as_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issues collapsed into three code-point-sorted lists and a total.

    The single output row holds every issue item, as the audit report does;
    the lists are built with partial aggregation before the final merge.
    """
    issues = _audit(spark, data_dir).issues

    def items(kind: str):
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("item"))))

    return issues.agg(
        items("missing").alias("missing_files"),
        items("mismatch").alias("checksum_mismatches"),
        items("orphan").alias("orphaned_files"),
        F.count(F.lit(1)).alias("total"),
    )


def content_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and SHA-256 of the bytes of every saved data file.

    A path that was saved again counts with its latest bytes.  Files are hashed
    where they are read; only digests are shuffled.
    """
    saved = read_table(spark, data_dir, "data_files").select(
        "path",
        F.struct(
            "saved_at",
            "file_id",
            F.octet_length("content").cast("long").alias("length"),
            F.sha2("content", 256).alias("content_sha256"),
        ).alias("_saved"),
    )
    latest = saved.groupBy("path").agg(F.max("_saved").alias("_saved"))
    return latest.select("path", "_saved.saved_at", "_saved.length", "_saved.content_sha256")


CONTENT_DIGEST_SQL = """
SELECT path, saved_at, octet_length(content) AS length, sha256(content) AS content_sha256
FROM data_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY saved_at DESC, file_id DESC) = 1
"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files of the seed folders and the store root (files only, not recursive)."""
    files = store_rows(read_table(spark, data_dir, "stored_files"))
    folders = LS.seed_folders(read_table(spark, data_dir, "listings"))
    ranked = files.join(folders, "folder", "left")
    return ranked.where(F.col("folder_rank").isNotNull() | (F.col("folder") == "")).select(
        "path",
        F.when(F.col("folder") == "", F.lit(None)).otherwise(F.col("folder")).alias("category"),
        "filename",
        "length",
        "modification_time",
    )


def utc_instant(ts: datetime):
    """A naive datetime read as UTC, as a Spark TIMESTAMP literal."""
    return F.timestamp_seconds(F.lit(calendar.timegm(ts.utctimetuple()) + ts.microsecond / 1e6))


def expired_logs(stored_files: DataFrame, as_of: datetime, retention_days: int) -> DataFrame:
    """Run logs ('*.log') modified strictly before as_of minus the retention period."""
    cutoff = utc_instant(as_of - timedelta(days=retention_days))
    return store_rows(stored_files).where(
        F.col("filename").endswith(".log") & (F.col("modification_time") < cutoff)
    ).select("path", "modification_time", "length")


def log_retention_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    retention_days: int = LOG_RETENTION_DAYS,
) -> DataFrame:
    """Run logs older than the retention period, their number logged; nothing is deleted."""
    expired = expired_logs(read_table(spark, data_dir, "stored_files"), as_of, retention_days)
    log.info("%d run logs are older than %d days", expired.count(), retention_days)
    return expired


# -- reference SQL (DuckDB, tables registered as views under their names) ---------

_SEARCHED_FILES_SQL = """
WITH seeds AS (
  SELECT lower(trim(category)) AS category, seed_rank
  FROM listings WHERE layout = 'hub' AND active
), folders AS (
  SELECT category AS folder,
         row_number() OVER (ORDER BY min(seed_rank), category) AS folder_rank
  FROM seeds GROUP BY category
), files AS (
  SELECT DISTINCT * FROM stored_files
), ranked AS (
  SELECT f.filename, f.path, f.folder, f.content_sha256,
         CASE WHEN f.folder = '' THEN 2147483647 ELSE d.folder_rank END AS rnk
  FROM files f LEFT JOIN folders d ON f.folder = d.folder
), best AS (
  SELECT filename, path, content_sha256 AS current_sha256 FROM ranked
  WHERE rnk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY filename ORDER BY rnk, path) = 1
), resolved AS (
  SELECT c.*, b.path, b.current_sha256 FROM catalog_entries c LEFT JOIN best b USING (filename)
)
"""

RESOLVE_FILES_SQL = _SEARCHED_FILES_SQL + "SELECT url, filename, path, current_sha256 FROM resolved"

AUDIT_MISSING_SQL = _SEARCHED_FILES_SQL + (
    "SELECT url, filename, checksum FROM resolved WHERE path IS NULL"
)

AUDIT_MISMATCH_SQL = _SEARCHED_FILES_SQL + (
    "SELECT url, filename, checksum, current_sha256, path FROM resolved "
    "WHERE path IS NOT NULL AND current_sha256 <> checksum"
)

TRACKED_NAMES_SQL = _SEARCHED_FILES_SQL + (
    "SELECT filename, count(*) AS rows FROM resolved WHERE path IS NOT NULL GROUP BY filename"
)

AUDIT_ORPHANS_SQL = _SEARCHED_FILES_SQL + """
SELECT f.path, f.folder || '/' || f.filename AS item
FROM files f JOIN folders d ON f.folder = d.folder
WHERE f.filename NOT IN (SELECT filename FROM resolved WHERE path IS NOT NULL)
"""

CATALOG_AFTER_AUDIT_SQL = _SEARCHED_FILES_SQL + """
SELECT url, filename, download_date,
       CASE WHEN current_sha256 <> checksum THEN current_sha256 ELSE checksum END AS checksum,
       size_bytes, ordinal
FROM resolved WHERE path IS NOT NULL
"""

CHECKSUM_INDEX_FOLD_SQL = _SEARCHED_FILES_SQL + """
, ops AS (
  SELECT checksum, url, -9223372036854775808 AS ord, true AS keep FROM checksum_index
  UNION ALL
  SELECT checksum, NULL, ordinal, false FROM resolved WHERE path IS NULL
  UNION ALL
  SELECT current_sha256, url, ordinal, true FROM resolved
  WHERE path IS NOT NULL AND current_sha256 <> checksum
)
SELECT checksum, url FROM ops
QUALIFY row_number() OVER (PARTITION BY checksum ORDER BY ord DESC) = 1 AND keep
"""

_ISSUES_SQL = _SEARCHED_FILES_SQL + """
, issues AS (
  SELECT 'missing' AS kind, filename AS item FROM resolved WHERE path IS NULL
  UNION ALL
  SELECT 'mismatch', filename FROM resolved WHERE path IS NOT NULL AND current_sha256 <> checksum
  UNION ALL
  SELECT 'orphan', f.folder || '/' || f.filename
  FROM files f JOIN folders d ON f.folder = d.folder
  WHERE f.filename NOT IN (SELECT filename FROM resolved WHERE path IS NOT NULL)
)
"""

CATALOG_AUDIT_ISSUES_SQL = _ISSUES_SQL + "SELECT kind, item FROM issues"

ISSUE_COUNTS_SQL = _ISSUES_SQL + """
SELECT k.kind, count(i.kind) AS issues
FROM (VALUES ('missing'), ('mismatch'), ('orphan')) k(kind) LEFT JOIN issues i USING (kind)
GROUP BY k.kind
UNION ALL
SELECT NULL, count(*) FROM issues
"""

ISSUES_AS_ARRAYS_SQL = _ISSUES_SQL + """
SELECT coalesce(list_sort(list(item) FILTER (WHERE kind = 'missing')), []) AS missing_files,
       coalesce(list_sort(list(item) FILTER (WHERE kind = 'mismatch')), []) AS checksum_mismatches,
       coalesce(list_sort(list(item) FILTER (WHERE kind = 'orphan')), []) AS orphaned_files,
       count(*) AS total
FROM issues
"""

FILE_INVENTORY_SQL = """
WITH folders AS (
  SELECT DISTINCT lower(trim(category)) AS folder FROM listings WHERE layout = 'hub' AND active
)
SELECT DISTINCT s.path, CASE WHEN s.folder = '' THEN NULL ELSE s.folder END AS category,
       s.filename, s.length, s.modification_time
FROM stored_files s
WHERE s.folder = '' OR s.folder IN (SELECT folder FROM folders)
"""

LOG_RETENTION_SWEEP_SQL = """
SELECT DISTINCT path, modification_time, length FROM stored_files
WHERE filename LIKE '%.log'
  AND modification_time < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 90 DAY
"""
