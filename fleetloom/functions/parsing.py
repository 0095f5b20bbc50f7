"""Strict parsers for numbers, dates and timestamps in the raw feeds.

Each returns null for malformed input and never raises, whether ANSI mode is on or off.
Spark's casts are too permissive (`NaN`, `12d`, `2026-1`), so the format is validated first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.text import full_match

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

# Epoch seconds for the first second of year 1 and the last second of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Default time of day for fuel transactions that have only a date.
_DEFAULT_FUEL_TIME = "07:00:00"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(full_match(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def number(text: Column) -> Column:
    return _cast_if_matches(text, _NUMBER_PATTERN, "double")


def amount(text: Column) -> Column:
    """Parse a number with a decimal point or comma and round it half-up to two decimal places."""
    return F.round(number(F.replace(text, F.lit(","), F.lit("."))), 2)


def number_without_unit(text: Column | str) -> Column:
    """Parse a number after stripping everything but digits and decimal points, so `14.5 kmpl` becomes 14.5."""
    return number(F.regexp_replace(text, "[^0-9.]", ""))


def epoch_time(text: Column) -> Column:
    """Parse Unix epoch seconds as a timestamp, truncating fractional seconds."""
    seconds = parse_integer(F.substring_index(text, ".", 1))
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))


def leading_day(text: Column) -> Column:
    """Parse the date at the start of the string."""
    return _cast_if_matches(F.substring(text, 1, 10), _DATE_PATTERN, "date")


def reading_time(text: Column | str) -> Column:
    """Parse a telemetry timestamp: a date with optional time, fractional seconds and UTC offset (which is applied)."""
    return _cast_if_matches(
        F.trim(text),
        rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.\d{{1,6}})?{_UTC_OFFSET_PATTERN}?)?",
        "timestamp",
    )


def fuel_time(text: Column) -> Column:
    """Parse a fuel transaction timestamp: date and time, date only, or epoch seconds or milliseconds.

    Any UTC offset is ignored rather than applied.
    """

    def matches_format(pattern: str) -> Column:
        return full_match(text, f"{pattern}{_UTC_OFFSET_PATTERN}?")

    def get_prefix(length: int) -> Column:
        return F.substring(text, 1, length)

    return (
        F.when(
            matches_format(f"{_DATE_PATTERN}[ T]{_TIME_PATTERN}"),
            get_prefix(19).try_cast("timestamp"),
        )
        .when(
            matches_format(_DATE_PATTERN),
            F.concat(get_prefix(10), F.lit(f" {_DEFAULT_FUEL_TIME}")).try_cast(
                "timestamp"
            ),
        )
        .when(
            matches_format(r"\d{10}"),
            F.timestamp_seconds(get_prefix(10).try_cast("bigint")),
        )
        .when(
            matches_format(r"\d{13}"),
            F.timestamp_millis(get_prefix(13).try_cast("bigint")),
        )
    )
