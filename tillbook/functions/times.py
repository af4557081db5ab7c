"""Timestamp, business date and duration functions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"

# Minimum and maximum epoch seconds for the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def from_iso_text(text: Column) -> Column:
    """Parse an ISO 8601 string into a timestamp. Return null if the UTC offset is missing or the date is invalid."""
    with_seconds = F.when(
        text.rlike(rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\d(\.\d+)?{_OFFSET_PATTERN}\z"), text
    ).when(
        text.rlike(rf"^{_DATE_PATTERN}T\d\d:\d\d{_OFFSET_PATTERN}\z"),
        F.overlay(text, F.lit(":00"), 17, 0),
    )
    return with_seconds.try_cast("timestamp_ltz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp. Values outside the years 1 to 9999 return null."""
    return F.when(seconds.between(*_EPOCH_RANGE), F.timestamp_seconds(seconds))


def from_date_text(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` string into a date. Invalid input returns null."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def local_date(timestamp: Column | str, time_zone: Column) -> Column:
    """Return the date of ``timestamp`` in ``time_zone``, falling back to UTC if the time zone is null."""
    local_timestamp = F.from_utc_timestamp(
        timestamp, F.coalesce(time_zone, F.lit("UTC"))
    )
    return F.date_from_unix_date(period_index(local_timestamp, DAY).cast("int"))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the period containing ``timestamp``.

    ``period_micros`` must be a whole number of seconds, expressed in microseconds.
    """
    return F.floor(F.unix_seconds(timestamp) / (period_micros // SECOND))


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC-aligned period."""
    return F.timestamp_micros(period_index(timestamp, period_micros) * period_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. Divide by ``SECOND``, ``HOUR``, etc. for other units."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add an exact duration to ``timestamp``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)
