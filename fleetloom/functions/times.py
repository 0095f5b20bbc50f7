"""Date and timestamp utilities."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_SUNDAY, _SATURDAY = 1, 7


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if there is no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def month_start(timestamp: datetime, months_back: int = 0) -> datetime:
    """Return the start of the timestamp's month, moved back by `months_back` months."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 - months_back, 12)
    return datetime(year, month + 1, 1, tzinfo=UTC)


def format_month(timestamp: Column | str) -> Column:
    return F.date_format(timestamp, "yyyy-MM")


def format_date(timestamp: Column | str) -> Column:
    return F.date_format(timestamp, "yyyy-MM-dd")


def is_weekend(day: Column | str) -> Column:
    return F.dayofweek(day).isin(_SATURDAY, _SUNDAY)


def seconds_between(start_time: Column | str, end_time: Column | str) -> Column:
    """Return the elapsed time in seconds, including fractional seconds."""
    return (F.unix_micros(end_time) - F.unix_micros(start_time)) / MICROS_PER_SECOND


def time_bucket(
    timestamp: Column | str, bucket_seconds: int, offset_seconds: int = 0
) -> Column:
    """Return the timestamp's epoch-aligned bucket index after adding `offset_seconds`."""
    return F.floor((F.unix_seconds(timestamp) + offset_seconds) / bucket_seconds)


def date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of the dates in [start_date, end_date). `end_date` must be after `start_date`."""
    return F.sequence(start_date, F.date_sub(end_date, 1))
