"""UTC date and timestamp helpers."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    floor,
    lit,
    timestamp_micros,
    try_multiply,
    unix_seconds,
    when,
)

# Supported range in epoch microseconds, from the start of year 1 to the end of year 9999.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, UTC)


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def month_label(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return date_format(timestamp, "yyyy-MM")


def from_epoch(count: Column, micros_per_unit: int = 1) -> Column:
    """Convert an epoch value to a timestamp, or null if it is outside the years 1 to 9999."""
    micros = try_multiply(count, lit(micros_per_unit))
    return when(
        micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), timestamp_micros(micros)
    )


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)
