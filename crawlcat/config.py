"""Run settings shared by every job.

The values mirror the behaviour of the crawler whose snapshots these jobs
analyse: which file extensions count as data links, how many items a listing
page shows, when a paginated crawl gives up, and how long run logs are kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Extensions (lower-case substrings of the href) that make an anchor a data
# link on a data-hub listing.
HUB_EXTENSIONS = (".csv", ".xls", ".xlsx", ".zip")

# Extensions that make an anchor a data link on a report-library listing;
# the library also admits PDF documents.
LIBRARY_EXTENSIONS = (".xlsx", ".xls", ".csv", ".pdf", ".zip")

# Items shown per listing page, used to turn an item count into a page count.
ITEMS_PER_PAGE = 10

# Page count assumed when neither an item count nor a pager is found.
FALLBACK_PAGES = 999

# A paginated crawl stops at the fifth consecutive fetched page that adds no
# new link.
MAX_EMPTY_PAGES = 5

# Run logs older than this many days are expired.
LOG_RETENTION_DAYS = 90

# Pages crawled in test mode.
TEST_MODE_PAGES = 10

# Longest file-system-safe title, in code points.
SAFE_TITLE_LENGTH = 80

# Run time used when a caller gives none; every job takes it as a parameter
# so results never depend on the wall clock.
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class RunConfig:
    """All tunables of a run in one immutable object."""

    hub_extensions: tuple[str, ...] = HUB_EXTENSIONS
    library_extensions: tuple[str, ...] = LIBRARY_EXTENSIONS
    items_per_page: int = ITEMS_PER_PAGE
    fallback_pages: int = FALLBACK_PAGES
    max_empty_pages: int = MAX_EMPTY_PAGES
    log_retention_days: int = LOG_RETENTION_DAYS
    as_of: datetime = field(default=DEFAULT_AS_OF)
    max_pages: int | None = None


DEFAULT = RunConfig()
