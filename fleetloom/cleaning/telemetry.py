"""Validate telemetry readings, check them against driver assignments, and deduplicate them.

The filters at the top are row-level and also work on streaming DataFrames. They are intended for
analyses that need every usable reading, whether or not it matches an assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.cleaning.verdicts import filter_accepted, filter_rejected
from fleetloom.functions.geo import MAX_LAT, MAX_LONG, has_valid_position
from fleetloom.functions.parsing import reading_time
from fleetloom.functions.rules import (
    REASON_COLUMN,
    first_failure_reason,
    is_false_or_null,
)
from fleetloom.functions.text import is_driver_id, is_vin, normalize_id
from fleetloom.functions.times import format_date, format_month
from fleetloom.operators.intervals import MAX_JOINED_INTERVALS, with_interval
from fleetloom.operators.keyed import (
    groups_larger_than,
    last_per_key,
    with_computed_once,
)
from fleetloom.operators.skew import MAX_BROADCAST_ROWS, EVEN, SkewProfile, measure_skew
from fleetloom.policy import DEFAULT_POLICY, Policy

TIME_COLUMN = "event_timestamp"
READING_KEY = ["vin", TIME_COLUMN]
READING_COLUMNS = ["vin", "driver_id", "speed", "lat", "long", TIME_COLUMN]

# Among duplicates of a VIN and timestamp, keep the row that ranks highest by these columns.
DEDUP_ORDER_COLUMNS = ["speed", "lat", "long", "driver_id"]

UNASSIGNED_REASON = "ASSIGNMENT_NOT_FOUND"

# Present in the validation output only if validation has already ranked the duplicates.
_IS_BEST_COLUMN = "is_best"
_DRIVERS_PER_VEHICLE = 8


def usable_readings(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rows with a valid VIN and a parseable timestamp, both normalised. Duplicates are kept."""
    valid_vin_df = (
        raw_df.select(*READING_COLUMNS, *extra_columns)
        .withColumn("vin", normalize_id("vin"))
        .filter(is_vin("vin"))
    )
    return with_computed_once(
        valid_vin_df, TIME_COLUMN, reading_time(TIME_COLUMN)
    ).filter(F.isnotnull(TIME_COLUMN))


def detect_burst_skew(raw_df: DataFrame) -> SkewProfile:
    """Detect skew that affects per-VIN windows of a few hours, without parsing timestamps.

    A high-volume VIN is not a problem as long as its rows are spread across days.
    """
    vin_days_df = raw_df.select(
        normalize_id("vin").alias("vin"),
        F.substring(F.trim(TIME_COLUMN), 1, 10).alias("day"),
    )
    return (
        EVEN
        if measure_skew(vin_days_df, vin_days_df.columns) == EVEN
        else measure_skew(vin_days_df, ["vin"])
    )


def filter_valid_driver_ids(readings_df: DataFrame) -> DataFrame:
    """Normalise driver IDs and keep the rows where they are valid."""
    return readings_df.withColumn("driver_id", normalize_id("driver_id")).filter(
        is_driver_id("driver_id")
    )


def filter_by_min_speed(
    readings_df: DataFrame, min_speed: int, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Keep rows with a speed between `min_speed` and the maximum plausible speed, inclusive."""
    return readings_df.filter(f"speed BETWEEN {min_speed} AND {policy.max_speed}")


def deduplicate_readings(df: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    """Keep the row that ranks highest by `order_columns` for each VIN and timestamp."""
    # Rows arrive roughly in time order and rarely share a timestamp, so sorting by timestamp first is fastest.
    return last_per_key(df, [TIME_COLUMN, "vin"], order_columns)


def get_unique_positions(readings_df: DataFrame) -> DataFrame:
    """Return one valid position per VIN and timestamp, preferring the highest lat, then long."""
    positions_df = readings_df.filter(has_valid_position()).select(
        *READING_KEY, "lat", "long"
    )
    return deduplicate_readings(positions_df, ["lat", "long"])


def is_speeding(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return true for a plausible speed above the limit, and false otherwise (never null)."""
    return F.expr(
        f"coalesce(speed > {policy.speed_limit} AND speed <= {policy.max_speed}, false)"
    )


def validate_format(raw_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Normalise the VIN, add `reading_time`, and record the first format rule that each row fails."""
    rules = {
        "VIN_NULL": F.isnull("vin"),
        "VIN_INVALID": ~is_vin("vin"),
        "DRIVER_NULL": F.isnull("driver_id"),
        "DRIVER_INVALID": ~is_driver_id(F.upper("driver_id")),
        "TIMESTAMP_INVALID": F.isnull("reading_time"),
        "SPEED_INVALID": F.expr(f"speed NOT BETWEEN 0 AND {policy.max_speed}"),
        "LAT_INVALID": F.abs("lat") > MAX_LAT,
        "LONG_INVALID": F.abs("long") > MAX_LONG,
    }
    parsed_df = with_computed_once(
        raw_df.withColumn("vin", normalize_id("vin")),
        "reading_time",
        reading_time(TIME_COLUMN),
    )
    return parsed_df.withColumn(REASON_COLUMN, first_failure_reason(rules))


def _reject_unassigned(joined_df: DataFrame, is_assigned: Column) -> DataFrame:
    return joined_df.withColumn(
        REASON_COLUMN,
        F.coalesce(
            REASON_COLUMN, F.when(is_false_or_null(is_assigned), UNASSIGNED_REASON)
        ),
    )


def _validate_with_join(
    raw_df: DataFrame, checked_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    assignments_df = history_df.selectExpr(
        "vin", "driver_id AS _driver", "start_date", "end_date"
    )
    # Rejected rows get a null lookup time, so they never match an assignment.
    lookup_time = F.when(F.isnull(REASON_COLUMN), F.col("reading_time"))
    probe_df = checked_df.withColumns(
        {"_driver": F.upper("driver_id"), "_moment": lookup_time}
    )
    keys_df = raw_df.select(
        normalize_id("vin").alias("vin"), F.upper("driver_id").alias("_driver")
    )
    joined_df = with_interval(
        probe_df,
        assignments_df,
        keys_df.columns,
        "_moment",
        "_term",
        end_included=True,
        moment_keys=keys_df,
    )
    return _reject_unassigned(joined_df, F.isnotnull("_term")).select(
        *checked_df.columns
    )


def _validate_with_salting(
    checked_df: DataFrame, history_df: DataFrame, skew: SkewProfile
) -> DataFrame:
    """Validate assignments and rank duplicates with a single shuffle of the readings, by VIN and salt.

    Readings of a hot VIN are salted by timestamp hash, and its assignments are replicated for each salt.
    Malformed rows get a negative salt per input partition, so they match no assignments and stay distributed.
    """
    num_salts = (
        F.lit(1) if skew == EVEN else F.when(skew.is_hot(), skew.slices).otherwise(1)
    )
    salt = F.when(
        F.isnull(REASON_COLUMN), F.pmod(F.hash("reading_time"), num_salts)
    ).otherwise(-1 - F.spark_partition_id())
    assignments_df = history_df.groupBy("vin").agg(
        F.collect_list(F.struct("driver_id", "start_date", "end_date")).alias("_terms")
    )
    assignments_df = assignments_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = checked_df.withColumn("_lane", salt).join(
        assignments_df.hint("shuffle_hash"), ["vin", "_lane"], "left"
    )
    in_interval_sql = "t.start_date <= reading_time AND (t.end_date IS NULL OR reading_time <= t.end_date)"
    dedup_window = Window.partitionBy("vin", "_lane", "reading_time").orderBy(
        REASON_COLUMN, *map(F.desc, DEDUP_ORDER_COLUMNS)
    )
    is_assigned = F.expr(
        f"exists(_terms, t -> {in_interval_sql} AND t.driver_id = upper(driver_id))"
    )
    validated_df = _reject_unassigned(joined_df, is_assigned).select(
        *checked_df.columns, "_lane"
    )
    return validated_df.select(
        *checked_df.columns,
        (F.row_number().over(dedup_window) == 1).alias(_IS_BEST_COLUMN),
    )


def _can_balance_with_salting(
    raw_df: DataFrame, history_df: DataFrame, skew: SkewProfile
) -> bool:
    """Return False if a VIN has too many assignments or a reading too many duplicates. Salting splits neither."""
    max_assignments = _DRIVERS_PER_VEHICLE * MAX_JOINED_INTERVALS.of(
        raw_df.sparkSession
    )
    readings_df = raw_df.select(normalize_id("vin").alias("vin"), TIME_COLUMN)
    has_few_duplicates = skew == EVEN or measure_skew(readings_df, READING_KEY) == EVEN
    return (
        has_few_duplicates
        and groups_larger_than(history_df, ["vin"], max_assignments).isEmpty()
    )


def validate_telemetry(
    raw_df: DataFrame,
    history_df: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Validate the format, then check that the driver was assigned to the vehicle at the reading time.

    Assignment intervals include both endpoints. A valid row on the boundary between two of its driver's
    assignments may be duplicated, which `clean_telemetry` resolves. Rejected rows are never duplicated.

    Combined with `clean_telemetry`, rows are parsed once and shuffled once: a small history is
    broadcast, and a large one is joined in the same shuffle that is used for deduplication.
    """
    checked_df = validate_format(
        raw_df.select(*READING_COLUMNS, *extra_columns), policy
    )
    if history_df.count() > MAX_BROADCAST_ROWS.of(raw_df.sparkSession):
        skew = measure_skew(raw_df.select(normalize_id("vin").alias("vin")), ["vin"])
        if _can_balance_with_salting(raw_df, history_df, skew):
            return _validate_with_salting(checked_df, history_df, skew)
    return _validate_with_join(raw_df, checked_df, history_df)


def clean_telemetry(
    validated_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one accepted row per VIN and timestamp, keeping the highest by speed, lat, long and driver ID."""
    accepted_df = filter_accepted(validated_df).withColumn(
        TIME_COLUMN, F.col("reading_time")
    )
    if _IS_BEST_COLUMN in validated_df.columns:
        readings_df = accepted_df.filter(_IS_BEST_COLUMN).select(*READING_COLUMNS)
    else:
        readings_df = deduplicate_readings(
            accepted_df.select(*READING_COLUMNS), DEDUP_ORDER_COLUMNS
        )
    return readings_df.withColumns(
        {
            "speed_flag": F.when(is_speeding(policy), "HIGH").otherwise("NORMAL"),
            "event_date": format_date(TIME_COLUMN),
            "month": format_month(TIME_COLUMN),
        }
    )


def telemetry_quarantine(validated_df: DataFrame) -> DataFrame:
    return filter_rejected(validated_df).select(*READING_COLUMNS, REASON_COLUMN)
