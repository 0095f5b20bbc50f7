"""Build an SCD Type 2 history per vehicle from overlapping and amended driver assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.registry import reject_unregistered
from fleetloom.cleaning.verdicts import (
    filter_accepted,
    filter_rejected,
    get_rejected_raw_lines,
)
from fleetloom.functions.parsing import amount, epoch_time
from fleetloom.functions.rules import (
    REASON_COLUMN,
    all_failure_reasons,
    is_false_or_null,
)
from fleetloom.functions.text import VIN_LENGTH, is_driver_id, tidy, normalize_vin
from fleetloom.operators.keyed import (
    groups_larger_than,
    last_per_key,
    lookup_join,
    union_all,
)
from fleetloom.operators.ordered import next_row, scan
from fleetloom.operators.rivals import MAX_COMPARED_CLAIMS, with_rivals
from fleetloom.operators.skew import EVEN, SkewProfile
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.storage.scratch import materialize

IN_TRANSIT = "IN-TRANSIT"
ARCHIVED = "ARCHIVED"

ASSIGNMENT_KEY = ["vin", "driver_id", "start_date"]
ASSIGNMENT_COLUMNS = [*ASSIGNMENT_KEY, "end_date", "daily_rate", "region"]
HISTORY_COLUMNS = [*ASSIGNMENT_COLUMNS, "status"]

# Assignments for a vehicle can conflict only within the same source file.
CONFLICT_KEY = ["vin", "source_file"]

_LOWER_RATE_REASON = "Duplicate VIN Interval – Lower Rate Driver Rejected"
_EMPTY_INTERVAL_REASON = "End Date before Start after SCD2 alignment"


def parse_assignments(raw: DataFrame) -> DataFrame:
    """Parse raw assignments, converting the epoch strings to `start_date` and `end_date`."""
    return raw.select(
        "line_id",
        "source_file",
        normalize_vin().alias("vin"),
        tidy("driver_id").alias("driver_id"),
        epoch_time(F.trim("start_timestamp")).alias("start_date"),
        epoch_time(F.trim("end_timestamp")).alias("end_date"),
        amount(F.trim("daily_rate")).alias("daily_rate"),
        tidy("region").alias("region"),
    )


def assignment_status() -> Column:
    return F.when(F.isnull("end_date"), IN_TRANSIT).otherwise(ARCHIVED)


def normalize_region() -> Column:
    """Uppercase the region for grouping in reports, replacing nulls with UNKNOWN."""
    return F.coalesce(F.upper("region"), F.lit("UNKNOWN")).alias("region")


def _validate(raw: DataFrame, registry: DataFrame, policy: Policy) -> DataFrame:
    rules = {
        "Invalid VIN": is_false_or_null(F.length("vin") == VIN_LENGTH),
        "Invalid Driver ID": is_false_or_null(is_driver_id("driver_id", min_digits=4)),
        "Invalid Start Time": is_false_or_null(
            F.year("start_date") >= policy.first_assignment_year
        ),
        "Rate Out of Range": is_false_or_null(
            F.col("daily_rate").between(*policy.daily_rates)
        ),
    }
    return reject_unregistered(
        parse_assignments(raw).withColumn(REASON_COLUMN, all_failure_reasons(rules)),
        registry,
    )


def _align_end_dates(assignments: DataFrame, skew: SkewProfile | None) -> DataFrame:
    """Set each end date to the vehicle's next start date, if any, and reject empty or negative intervals."""
    with_next = scan(
        assignments,
        ["vin"],
        ["start_date", "daily_rate", "driver_id"],
        {"_next": next_row("start_date")},
        skew,
    )
    aligned = with_next.withColumn(
        "end_date", F.coalesce("_next.start_date", "end_date")
    ).drop("_next")
    return aligned.withColumn(
        REASON_COLUMN, F.when(F.expr("end_date <= start_date"), _EMPTY_INTERVAL_REASON)
    )


def validate_assignments(
    raw: DataFrame,
    registry: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Validate assignments, resolve overlaps within each file by highest rate, and align end dates per vehicle.

    If `existing` is given, incoming assignments are upserted into that history on VIN, driver and
    start date, and the result includes the existing assignments too. Rows superseded by a later row
    with the same key are omitted from the result.
    """
    validated = materialize(_validate(raw, registry, policy))
    valid = filter_accepted(validated)
    all_groups_small = groups_larger_than(
        valid, ["vin"], MAX_COMPARED_CLAIMS.of(raw.sparkSession)
    ).isEmpty()
    if all_groups_small:
        # Every grouping key below includes vin, so all steps can reuse this one shuffle.
        valid = valid.repartition("vin")
    else:
        # Rows with the same file, key, end date and rate get the same result, so deduplicate them first.
        valid = materialize(
            last_per_key(
                valid,
                ["source_file", *ASSIGNMENT_KEY, "end_date", "daily_rate"],
                ["line_id"],
            )
        )

    # If any row overlaps one with a higher rate, reject all rows of that assignment in the same file.
    candidates = (
        with_rivals(valid, CONFLICT_KEY, all_small=all_groups_small)
        .groupBy("source_file", *ASSIGNMENT_KEY)
        .agg(
            F.expr("bool_or(coalesce(best_rival_rate > daily_rate, false)) AS outbid"),
            F.expr("max(struct(line_id, end_date, daily_rate, region)) AS last_line"),
        )
    )
    if not all_groups_small:
        candidates = materialize(candidates)
    lower_rate_keys = candidates.filter("outbid").select("source_file", *ASSIGNMENT_KEY)
    lower_rate_rows = lookup_join(
        filter_accepted(validated),
        lower_rate_keys,
        lower_rate_keys.columns,
        "left_semi",
    ).withColumn(REASON_COLUMN, F.lit(_LOWER_RATE_REASON))

    assignments = last_per_key(
        candidates.filter("NOT outbid").select(*ASSIGNMENT_KEY, "last_line.*"),
        ASSIGNMENT_KEY,
        ["line_id"],
    )
    if existing is not None:
        existing_rows = existing.select(*assignments.columns).withColumn(
            "_delivered", F.lit(False)
        )
        assignments = last_per_key(
            existing_rows.unionByName(
                assignments.withColumn("_delivered", F.lit(True))
            ),
            ASSIGNMENT_KEY,
            ["_delivered"],
        )
    results = [
        _align_end_dates(
            assignments, EVEN if all_groups_small and existing is None else None
        ),
        lower_rate_rows,
        filter_rejected(validated),
    ]
    return union_all(
        [df.select("line_id", *ASSIGNMENT_COLUMNS, REASON_COLUMN) for df in results]
    )


def assignment_history(validated: DataFrame) -> DataFrame:
    """Return accepted assignments with their status and source `line_id`. A vehicle's assignments never overlap."""
    return filter_accepted(validated).withColumn("status", assignment_status())


def assignment_quarantine(raw: DataFrame, validated: DataFrame) -> DataFrame:
    return get_rejected_raw_lines(raw, validated)
