"""Normalise and validate raw strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that suppliers use for missing values, matched case-insensitively.
NULL_MARKERS = ("", "null", "n/a", "none", "nan")

VIN_LENGTH = 8


def tidy(text: Column | str, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Trim surrounding spaces and convert null markers to null."""
    trimmed = F.trim(text)
    return F.when(~F.lower(trimmed).isin(*markers), trimmed)


def normalize_vin() -> Column:
    """Trim and uppercase a file feed's `vin` column, converting null markers to null."""
    return F.upper(tidy("vin"))


def normalize_id(text: Column | str) -> Column:
    """Trim and uppercase a telemetry identifier."""
    return F.upper(F.trim(text))


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike `$`, this does not ignore a trailing newline."""
    return F.rlike(text, F.lit(rf"(?s)\A(?:{pattern})\z"))


def is_vin(text: Column | str) -> Column:
    """Check whether an already uppercased string is a well-formed VIN."""
    return full_match(text, f"[A-Z0-9]{{{VIN_LENGTH}}}")


def is_driver_id(text: Column | str, min_digits: int = 1) -> Column:
    return full_match(text, f"DRV_[0-9]{{{min_digits},}}")


def service_title(text: Column | str) -> Column:
    """Normalise a maintenance service name: strip punctuation, collapse repeated spaces and uppercase it."""
    stripped = F.trim(F.regexp_replace(text, r"[^\p{Alnum} ]+", ""))
    return F.upper(F.regexp_replace(stripped, " {2,}", " "))
