"""Time parsing helpers.  Sessions run in UTC (see tierlake.session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.functions.text import col_of

# Exported times are written as yyyy-MM-dd HH:mm:ss, zone-less, meaning UTC.
EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EXPORT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# ISO-8601 event times: date, 'T', time with optional fraction, then Z or an offset.
ISO_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"


def parse_export_time(c) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss as a UTC time; null unless it is exactly
    that shape and names a real time (so 2023-02-30 is null)."""
    c = col_of(c)
    return F.when(c.rlike(EXPORT_TIME_REGEX),
                  F.try_to_timestamp(c, F.lit(EXPORT_TIME_FORMAT)))


def parse_iso_time(c) -> Column:
    """Parse an ISO-8601 time with a zone; null when it is not one."""
    c = col_of(c)
    return F.when(c.rlike(ISO_TIME_REGEX), F.try_to_timestamp(c))


def format_micros(c) -> Column:
    """Timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS text."""
    return F.date_format(col_of(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def iso_utc(c) -> Column:
    """Timestamp as ISO-8601 UTC text with six fractional digits and Z."""
    return F.date_format(col_of(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
