"""Clean maintenance schedules: normalize service types, validate dates and cap services per vehicle and year."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.verdicts import filter_accepted, get_rejected_raw_lines
from fleetloom.functions.parsing import leading_day
from fleetloom.functions.rules import (
    REASON_COLUMN,
    all_failure_reasons,
    is_false_or_null,
)
from fleetloom.functions.text import (
    VIN_LENGTH,
    is_vin,
    service_title,
    tidy,
    normalize_vin,
)
from fleetloom.functions.times import format_date, is_weekend
from fleetloom.operators.keyed import lookup_join
from fleetloom.policy import DEFAULT_POLICY, Policy

MAINTENANCE_COLUMNS = [
    "line_id",
    "vin",
    "service_date",
    "service_type",
    "is_weekend",
    "is_holiday",
]

_PLACEHOLDER_VIN = "0" * VIN_LENGTH


def parse_maintenance(raw: DataFrame) -> DataFrame:
    """Parse the raw schedule, normalizing `service_type` to upper snake case, such as OIL_CHANGE."""
    return raw.withColumns(
        {
            "vin": normalize_vin(),
            "service_date": leading_day(F.trim("service_date")),
            "service_type": F.replace(
                service_title(tidy("service_type")), F.lit(" "), F.lit("_")
            ),
        }
    )


def is_service_type(names: Iterable[str]) -> Column:
    return F.col("service_type").isin(
        *(name.upper().replace(" ", "_") for name in names)
    )


def validate_maintenance(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Validate the first row per visit in each file. Files are validated independently.

    If a vehicle exceeds the yearly cap, counting invalid visits too, all of its visits that year are rejected.
    """
    visits = (
        parse_maintenance(raw)
        .groupBy("source_file", "vin", "service_date", "service_type")
        .agg(F.min("line_id").alias("line_id"))
        .withColumn("_year", F.year("service_date"))
    )
    vehicle_year_key = ["source_file", "vin", "_year"]
    # Count line_id so that both sides of the join need the same columns and reuse one shuffle.
    yearly_counts = visits.groupBy(*vehicle_year_key).agg(
        F.count("line_id").alias("_lines")
    )
    flagged = lookup_join(
        visits,
        yearly_counts.filter(F.col("_lines") > policy.max_services_per_year),
        vehicle_year_key,
    )
    allowed_types = [
        name
        for name in policy.service_types
        if name not in policy.refused_service_types
    ]
    rules = {
        "Invalid VIN": is_false_or_null(
            is_vin("vin") & (F.col("vin") != _PLACEHOLDER_VIN)
        ),
        "Invalid Service Date": is_false_or_null(
            F.col("_year").between(*policy.service_years)
        ),
        "Invalid Service Type": is_false_or_null(is_service_type(allowed_types)),
        f"Exceeds {policy.max_services_per_year} services/year": F.isnotnull("_lines"),
    }
    return flagged.withColumn(REASON_COLUMN, all_failure_reasons(rules)).drop(
        "_year", "_lines"
    )


def clean_maintenance(
    validated: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return accepted visits with weekend and holiday flags."""
    calendar_flags = {
        "is_weekend": is_weekend("service_date"),
        "is_holiday": format_date("service_date").isin(*policy.workshop_holidays),
    }
    return (
        filter_accepted(validated)
        .withColumns(calendar_flags)
        .select("source_file", *MAINTENANCE_COLUMNS)
    )


def maintenance_quarantine(raw: DataFrame, validated: DataFrame) -> DataFrame:
    return get_rejected_raw_lines(raw, validated)
