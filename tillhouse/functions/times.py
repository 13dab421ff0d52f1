"""Helpers for UTC timestamps stored as TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-](?:[01]\d|2[0123]):[012345]\d)\z"
)
_MIN_TIMESTAMP = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"
_MAX_TIMESTAMP = "TIMESTAMP_NTZ'9999-12-31 23:59:59'"


def minutes(count: int) -> Column:
    return F.expr(f"INTERVAL {count:d} MINUTES")


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC TIMESTAMP_NTZ, truncated to the second."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return epoch + F.expr("INTERVAL 1 SECOND") * F.unix_seconds(timestamp)


def hour_folder(timestamp: Column) -> Column:
    """Format a timestamp as its raw-zone partition path, ``YYYY/MM/DD/HH``."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 13), "- ", "//")


def format_hour(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH``, suitable for a single directory name."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 13), " ", "T")


def floor_time(timestamp: Column, step_minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_minutes`` since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + minutes(1) * (minute_of_day - minute_of_day % step_minutes)


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with ``Z`` or a ``+hh:mm`` offset to UTC, or return null."""
    local_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    offset = F.when(text.endswith("Z"), minutes(0)).otherwise(
        F.substring(text, 20, 6).try_cast("interval hour to minute")
    )
    utc_time = local_time - offset
    in_range = utc_time.between(F.expr(_MIN_TIMESTAMP), F.expr(_MAX_TIMESTAMP))
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN) & in_range, utc_time)
