"""Ingestion timestamps: ISO-8601 strings in UTC, with six fractional digits unless all are zero."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    make_dt_interval,
    replace,
    rpad,
    when,
)

INGESTION_TIMESTAMP_COLUMN = "ingestion_timestamp"


def as_utc(timestamp: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to now. Naive datetimes are assumed to be UTC."""
    if timestamp is None:
        return datetime.now(timezone.utc)
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def format_timestamp(timestamp: datetime | None = None) -> str:
    return as_utc(timestamp).isoformat()


def ntz_literal(timestamp: datetime | None = None) -> Column:
    """Build a UTC ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(as_utc(timestamp).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def format_timestamp_column(utc_time: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` column as an ISO-8601 string.

    Uses a string cast because ``date_format`` converts through the session time zone
    and would shift times that fall in a daylight-saving gap.
    """
    text = replace(utc_time.cast("string"), lit(" "), lit("T"))
    padded_length = len("2025-01-01T00:00:00.000000")
    padded = when(text.contains("."), rpad(text, padded_length, "0")).otherwise(text)
    return concat(padded, lit("+00:00"))


def truncate_to_hour(utc_time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, independent of the session time zone."""
    midnight = utc_time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(utc_time))
