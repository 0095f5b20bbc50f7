"""Parse, deduplicate and validate fuel receipts, and check their VINs against the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.registry import reject_unregistered
from fleetloom.cleaning.verdicts import filter_accepted, get_rejected_raw_lines
from fleetloom.functions.parsing import amount, fuel_time, number
from fleetloom.functions.rules import (
    REASON_COLUMN,
    all_failure_reasons,
    is_false_or_null,
)
from fleetloom.functions.text import VIN_LENGTH, full_match, tidy, normalize_vin
from fleetloom.operators.keyed import first_per_key, with_computed_once
from fleetloom.operators.ordered import previous_row, scan
from fleetloom.operators.skew import SkewProfile, measure_skew
from fleetloom.policy import DEFAULT_POLICY, Policy

FUEL_COLUMNS = [
    "line_id",
    "transaction_id",
    "vin",
    "fuel_liters",
    "odometer_reading",
    "timestamp",
]

# Sum litres as decimals so that totals don't depend on row order.
LITERS_TYPE = "decimal(14,2)"


def parse_fuel(raw: DataFrame) -> DataFrame:
    """Parse raw receipts. Timestamps come in several formats, and litres use a decimal point or comma."""
    parsed = raw.withColumns(
        {
            "transaction_id": tidy("transaction_id"),
            "vin": normalize_vin(),
            "fuel_liters": amount(F.trim("fuel_liters")),
            "odometer_reading": number(F.trim("odometer_reading")),
        }
    )
    return with_computed_once(parsed, "timestamp", fuel_time(F.trim("timestamp")))


def detect_vin_skew(raw: DataFrame) -> SkewProfile:
    """Detect skewed VINs with too many receipts for one task. Reads only the `vin` column."""
    return measure_skew(raw.select(normalize_vin().alias("vin")), ["vin"])


def validate_fuel(
    raw: DataFrame, registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate the first receipt per transaction in each file. Files are validated independently.

    The refuel gap rule compares against the vehicle's previous receipt, even if that receipt is invalid.
    """
    deduplicated = first_per_key(
        parse_fuel(raw), ["transaction_id", "source_file"], ["line_id"]
    )
    with_previous = scan(
        deduplicated,
        ["vin", "source_file"],
        ["timestamp", "line_id"],
        {"_before": previous_row("timestamp")},
        detect_vin_skew(raw),
    )
    liters = F.col("fuel_liters")
    odometer = F.col("odometer_reading")
    max_liters = policy.liters[1]
    min_gap = policy.min_refuel_gap_seconds
    rules = {
        "Invalid TXN_ID": is_false_or_null(
            full_match("transaction_id", "TXN_[0-9]{7,}")
        ),
        "Invalid VIN": is_false_or_null(F.length("vin") == VIN_LENGTH),
        "Invalid Timestamp": is_false_or_null(
            F.year("timestamp").between(*policy.fuel_years)
        ),
        "Fuel out of range": is_false_or_null(liters.between(*policy.liters)),
        "Odometer out of range": is_false_or_null(
            (odometer > 0) & (odometer <= policy.max_odometer_km)
        ),
        "Potential Fuel/Odo Swap": (liters > max_liters) & (odometer < max_liters),
        f"Refuel gap < {min_gap // 60}min": F.unix_seconds("timestamp")
        - F.unix_seconds("_before.timestamp")
        < min_gap,
    }
    return reject_unregistered(
        with_previous.withColumn(REASON_COLUMN, all_failure_reasons(rules)).drop(
            "_before"
        ),
        registry,
    )


def clean_fuel(validated: DataFrame) -> DataFrame:
    return filter_accepted(validated).select("source_file", *FUEL_COLUMNS)


def fuel_quarantine(raw: DataFrame, validated: DataFrame) -> DataFrame:
    return get_rejected_raw_lines(
        raw, validated, repeat_reason="Duplicate Transaction ID"
    )
