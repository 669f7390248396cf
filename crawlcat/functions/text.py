"""Text and number formatting shared by reports, manifests and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlcat.config import SAFE_TITLE_LENGTH


def safe_title(text: Column, length: int = SAFE_TITLE_LENGTH) -> Column:
    """Keep Unicode letters/digits, space, '-' and '_'; strip spaces; first ``length`` code points."""
    kept = F.regexp_replace(text, r"[^\p{L}\p{N} _\-]", "")
    return F.substring(F.regexp_replace(kept, r"^ +| +$", ""), 1, length)


def megabytes(num_bytes: Column) -> Column:
    """bytes / 1024 / 1024 rounded to 2 decimals, ties to even (131072 B -> 0.12)."""
    size = num_bytes.cast("long")
    whole = F.shiftright(size, 20)
    rest = (size - F.shiftleft(whole, 20)) * 100
    cents = F.shiftright(rest, 20)
    left = rest - F.shiftleft(cents, 20)
    up = (left > 1 << 19) | ((left == 1 << 19) & (cents % 2 == 1))
    return ((whole * 100 + cents + up.cast("int")).cast("decimal(20,0)") / 100).cast("decimal(20,2)")


def iso_timestamp(ts: Column) -> Column:
    """ISO-8601 like Python's isoformat(): fraction only when microseconds are non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(frac == "000000", whole).otherwise(
        F.concat(whole, F.lit("."), frac)
    )


#: Decimal digits of all scripts, each ten in order from zero.
_DIGITS = "".join(chr(c) for c in range(128, 0x110000) if chr(c).isdecimal())


def ascii_digits(text: Column) -> Column:
    """Decimal digits of any script as 0-9."""
    return F.translate(text, _DIGITS, "".join(str(int(c)) for c in _DIGITS))
