"""The scheduled monthly run: ingest new hub files, audit the result, report.

Accepted files count as stored before the audit, since the crawler saves them
as it goes.  The catalog and checksum index become visible together, after the
audit, so a run that stops on the way leaves the last version in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlcat.config import DEFAULT_AS_OF, LOG_RETENTION_DAYS
from crawlcat.plans import audit, hub, report
from crawlcat.session import scratch_path
from crawlcat.sources import store
from crawlcat.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class MonthlyResult:
    """Everything one monthly run produces."""

    catalog: DataFrame
    per_category: DataFrame
    issue_counts: DataFrame
    expired_logs: int
    report: DataFrame
    version: int


def with_accepted(stored_files: DataFrame, accepted: DataFrame) -> DataFrame:
    """The file store after saving the accepted files; the last one saved under a name stays."""
    saved = accepted.groupBy(F.col("category").alias("folder"), "filename").agg(
        F.max(F.struct("ordinal", "checksum")).alias("last")
    )
    kept = stored_files.join(saved, ["folder", "filename"], "left_anti")
    columns = ("path", "folder", "filename", "content_sha256")
    return kept.select(*columns).unionByName(
        saved.select(
            F.concat_ws("/", "folder", "filename").alias("path"),
            "folder", "filename", F.col("last.checksum").alias("content_sha256"),
        )
    )


def run_month(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    store_root: str | None = None,
    report_dir: str | None = None,
) -> MonthlyResult:
    """One whole monthly run; without folders, new ones in the shared work folder are used."""
    root = store_root or scratch_path(spark, "store")
    listings = read_table(spark, data_dir, "listings")
    stored_files = read_table(spark, data_dir, "stored_files")
    ingest = hub.hub_ingest(spark, data_dir, store_root=root)
    audited = audit.audit(
        ingest.catalog, ingest.checksum_index, with_accepted(stored_files, ingest.accepted), listings
    )
    version = store.publish_together(
        {hub.CATALOG: audited.catalog, hub.CHECKSUM_INDEX: audited.checksum_index}, root
    )
    expired = audit.expired_logs(stored_files, as_of, LOG_RETENTION_DAYS).count()
    log.info("catalog version %d published; %d expired run logs", version, expired)
    catalog = audited.resolved.where(F.col("path").isNotNull()).select(
        "url",
        "filename",
        F.coalesce("current_sha256", "checksum").alias("checksum"),
        "size_bytes",
        "is_new",
        F.coalesce(F.col("current_sha256") != F.col("checksum"), F.lit(False)).alias("altered"),
    )
    lines = report.save_report(spark, report.summary(audited.catalog, listings), as_of, report_dir)
    counts = audit.issue_counts_of(spark, audited.issues)
    return MonthlyResult(catalog, ingest.per_category, counts, expired, lines, version)


def monthly_hub_run(spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The catalog after a monthly run: what is new, and which files had changed on disk."""
    return run_month(spark, data_dir, as_of=as_of).catalog
