"""Driver violations, strikes and suspensions.

Window functions run over daily aggregates rather than readings, so a driver's partition has at most one row per day.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.cleaning.telemetry import (
    READING_KEY,
    TIME_COLUMN,
    is_speeding,
    filter_valid_driver_ids,
)
from fleetloom.functions.times import format_month
from fleetloom.operators.geofence import BoxGrid
from fleetloom.operators.keyed import lookup_join
from fleetloom.policy import DEFAULT_POLICY, Policy

_DRIVER_DAY_KEY = ["driver_id", "violation_date"]

# Maps each violation event flag to its daily total column.
_FLAG_TO_TOTAL_COLUMN = {
    "strike_flag": "daily_strikes",
    "speed_violation_flag": "speed_violations",
    "zone_violation_flag": "zone_violations",
}


def build_enforced_zone_grid(
    zones: DataFrame, policy: Policy = DEFAULT_POLICY
) -> BoxGrid:
    """Build a grid index of the clean zones in which a reading incurs a strike."""
    return BoxGrid(zones.filter(~F.col("zone_name").isin(*policy.unenforced_zones)))


def violation_events(
    readings: DataFrame, zone_grid: BoxGrid, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per clean reading and containing zone (null if none), with 0/1 violation flags."""
    speeding = is_speeding(policy)
    in_zone = F.isnotnull("zone_name")
    return zone_grid.locate(readings, "left").select(
        "driver_id",
        *READING_KEY,
        F.to_date(TIME_COLUMN).alias("violation_date"),
        "month",
        "speed",
        "lat",
        "long",
        speeding.cast("int").alias("speed_violation_flag"),
        in_zone.cast("int").alias("zone_violation_flag"),
        (speeding | in_zone).cast("int").alias("strike_flag"),
        "zone_name",
    )


def filter_strikes(events: DataFrame) -> DataFrame:
    return events.filter("strike_flag = 1")


def build_strike_ledger(
    events: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each driver's daily strikes, month-to-date total and `suspended_on` date.

    Days after the suspension remain in the ledger with `counted` set to false.
    """
    if not policy.strike_per_zone:
        events = events.groupBy(*_DRIVER_DAY_KEY, *READING_KEY).agg(
            *(F.max(flag).alias(flag) for flag in _FLAG_TO_TOTAL_COLUMN)
        )
    daily_totals = events.groupBy(*_DRIVER_DAY_KEY).agg(
        *(F.sum(flag).alias(total) for flag, total in _FLAG_TO_TOTAL_COLUMN.items())
    )
    month_window = Window.partitionBy("driver_id", "month").orderBy("violation_date")
    limit_reached_date = F.when(
        F.col("running_strikes") >= policy.suspension_strikes, F.col("violation_date")
    )
    return (
        daily_totals.repartition("driver_id")
        .select(
            *_DRIVER_DAY_KEY,
            format_month("violation_date").alias("month"),
            *_FLAG_TO_TOTAL_COLUMN.values(),
        )
        .withColumn("running_strikes", F.sum("daily_strikes").over(month_window))
        .withColumn(
            "suspended_on",
            F.min(limit_reached_date).over(Window.partitionBy("driver_id")),
        )
        .withColumn(
            "counted", F.expr("suspended_on IS NULL OR violation_date <= suspended_on")
        )
    )


def get_suspensions(ledger: DataFrame) -> DataFrame:
    """Return each suspended driver with the date they reached the strike limit."""
    return ledger.filter("violation_date = suspended_on").selectExpr(
        "driver_id",
        "suspended_on",
        "month AS suspended_month",
        "running_strikes AS strikes_at_suspension",
    )


def summarize_driving_after_suspension(
    readings: DataFrame, suspensions: DataFrame
) -> DataFrame:
    """Aggregate clean readings dated after a driver's suspension, per driver and vehicle."""
    joined = lookup_join(
        readings,
        suspensions.select("driver_id", "suspended_on"),
        ["driver_id"],
        "inner",
    )
    group_key = ["driver_id", "vin", "suspended_on"]
    daily_stats = (
        joined.filter(F.to_date(TIME_COLUMN) > F.col("suspended_on"))
        .groupBy(*group_key, F.to_date(TIME_COLUMN))
        .agg(
            F.count("*").alias("readings"),
            F.min(TIME_COLUMN).alias("first"),
            F.max(TIME_COLUMN).alias("last"),
        )
    )
    return daily_stats.groupBy(*group_key).agg(
        F.sum("readings").alias("readings"),
        F.count("*").alias("days_driven"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def compare_strike_policies(
    strikes: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each suspension under one strike per zone (a) with the outcome under one strike per reading (b)."""

    def summarize_scenario(suffix: str, per_zone: bool) -> DataFrame:
        ledger = build_strike_ledger(strikes, replace(policy, strike_per_zone=per_zone))
        return ledger.groupBy("driver_id").agg(
            F.min("suspended_on").alias(f"suspended_on_{suffix}"),
            F.sum("daily_strikes").alias(f"strikes_{suffix}"),
        )

    comparison = (
        summarize_scenario("a", True)
        .filter("suspended_on_a IS NOT NULL")
        .join(summarize_scenario("b", False), "driver_id")
    )
    return comparison.selectExpr(
        "driver_id",
        "suspended_on_a",
        "suspended_on_b",
        "strikes_a",
        "strikes_b",
        "CASE WHEN suspended_on_b IS NULL THEN 'CLEARED' WHEN suspended_on_b > suspended_on_a THEN 'LATER'"
        " ELSE 'SAME' END AS effect",
    )


def rank_top_speeders(
    readings: DataFrame, top_n: int = 10, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each month's `top_n` drivers by speeding readings, breaking ties by highest speed, then driver ID."""
    speeding_readings = filter_valid_driver_ids(readings.filter(is_speeding(policy)))
    daily_stats = speeding_readings.groupBy(
        "driver_id", F.to_date(TIME_COLUMN).alias("day")
    ).agg(
        F.count_distinct(*READING_KEY).alias("readings"), F.max("speed").alias("speed")
    )
    monthly_stats = daily_stats.groupBy(
        format_month("day").alias("month"), "driver_id"
    ).agg(
        F.sum("readings").alias("speeding_readings"),
        F.count("*").alias("speeding_days"),
        F.max("speed").alias("top_speed"),
    )
    # Spark pushes the rank limit down into each task, before the shuffle by month.
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("speeding_readings"), F.desc("top_speed"), "driver_id"
    )
    top_drivers = monthly_stats.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(f"place <= {top_n}")
    return top_drivers.select(
        "month", "place", "driver_id", "speeding_readings", "speeding_days", "top_speed"
    )
