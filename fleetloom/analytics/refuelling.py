"""Refuelling analytics: distance between fills, timing, location and driver attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.fuel import LITERS_TYPE, parse_fuel, detect_vin_skew
from fleetloom.cleaning.telemetry import TIME_COLUMN, get_unique_positions
from fleetloom.functions.times import format_month
from fleetloom.operators.intervals import with_interval
from fleetloom.operators.keyed import last_per_key, lookup_join
from fleetloom.operators.ordered import exact_median, previous_row, scan
from fleetloom.operators.spacing import with_blocker
from fleetloom.operators.tracks import filter_near_anchors, find_nearest_in_time
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.storage.scratch import materialize


def get_timestamped_fills(raw: DataFrame) -> DataFrame:
    """Return all receipts with a VIN and a parseable `fill_time`, including invalid and duplicate ones."""
    return (
        parse_fuel(raw)
        .withColumnRenamed("timestamp", "fill_time")
        .dropna(subset=["vin", "fill_time"])
    )


def refuel_legs(raw: DataFrame) -> DataFrame:
    """Compute the time and distance between each receipt and the vehicle's previous one."""
    fills = (
        get_timestamped_fills(raw)
        .filter("odometer_reading IS NOT NULL")
        .drop("source_file", "transaction_id")
    )
    scan_steps = {"before": previous_row("fill_time", "odometer_reading")}
    return scan(
        fills, ["vin"], ["fill_time", "line_id"], scan_steps, detect_vin_skew(raw)
    ).selectExpr(
        "line_id",
        "vin",
        "fill_time",
        "fuel_liters",
        "unix_seconds(fill_time) - unix_seconds(before.fill_time) AS gap_seconds",
        "if(odometer_reading > before.odometer_reading, odometer_reading - before.odometer_reading, 0D) AS distance_km",
        "coalesce(odometer_reading < before.odometer_reading, false) AS rollback",
    )


def get_plausible_legs(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return legs whose distance and fuel volume are within the policy limits."""
    legs = refuel_legs(raw).filter(
        f"distance_km > 0 AND distance_km <= {policy.max_leg_km}"
    )
    return legs.filter(F.col("fuel_liters").between(*policy.liters)).drop(
        "gap_seconds", "rollback"
    )


def find_consumption_outliers(
    legs: DataFrame, min_legs: int = 5, min_ratio_to_median: float = 0.7
) -> DataFrame:
    """Return legs with fuel economy well below the vehicle's median, along with the excess litres."""
    legs_with_kmpl = materialize(
        legs.withColumn("km_per_liter", F.expr("distance_km / fuel_liters"))
    )
    medians = exact_median(legs_with_kmpl, ["vin"], "km_per_liter").filter(
        f"observations >= {min_legs}"
    )
    joined = lookup_join(
        legs_with_kmpl,
        medians.selectExpr("vin", "median AS usual_kmpl"),
        ["vin"],
        "inner",
    )
    return joined.filter(
        F.col("km_per_liter") < F.col("usual_kmpl") * min_ratio_to_median
    ).selectExpr(
        "line_id",
        "vin",
        "fill_time",
        "km_per_liter",
        "usual_kmpl",
        "fuel_liters - distance_km / usual_kmpl AS excess_liters",
    )


def apply_min_refuel_gap(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Check the minimum gap since the last accepted fill, so rejected fills don't affect later ones."""
    fills = get_timestamped_fills(raw).select("line_id", "vin", "fill_time")
    flagged = with_blocker(
        fills, "vin", "fill_time", policy.min_refuel_gap_seconds, detect_vin_skew(raw)
    )
    return flagged.selectExpr(
        *fills.columns, "blocked_by IS NULL AS accepted", "blocked_by"
    )


def match_fills_to_positions(
    fills: DataFrame, readings: DataFrame, max_gap_seconds: int = 1800
) -> DataFrame:
    """Left join each fill to the vehicle's position nearest in time, within `max_gap_seconds`."""
    fill_times = materialize(
        fills.select("line_id", "vin", F.col("fill_time").alias(TIME_COLUMN))
    )
    candidates = materialize(
        get_unique_positions(
            filter_near_anchors(
                readings, fill_times, "vin", TIME_COLUMN, max_gap_seconds
            )
        )
    )
    matches = find_nearest_in_time(
        fill_times, candidates, "vin", TIME_COLUMN, max_gap_seconds
    ).filter("nearest IS NOT NULL")
    return lookup_join(fill_times, matches, ["vin", TIME_COLUMN]).selectExpr(
        "line_id",
        "vin",
        f"{TIME_COLUMN} AS fill_time",
        f"nearest.{TIME_COLUMN} AS reading_time",
        "nearest.lat",
        "nearest.long",
    )


def deduplicate_transactions(fuel: DataFrame) -> DataFrame:
    """Keep the latest clean row per transaction, since a receipt may appear in several source files."""
    receipts = fuel.select(
        "transaction_id", "line_id", "vin", "timestamp", "fuel_liters"
    )
    return last_per_key(receipts, ["transaction_id"], ["line_id"])


def find_duplicate_transactions(fuel: DataFrame) -> DataFrame:
    """Return transactions duplicated in the clean table, with the total litres of all but the latest row."""
    compared_values = F.struct("vin", "fuel_liters", "odometer_reading", "timestamp")
    liters = F.col("fuel_liters").cast(LITERS_TYPE)
    transactions = fuel.groupBy("transaction_id").agg(
        F.max_by("vin", "line_id").alias("vin"),
        F.count("*").alias("copies"),
        (F.sum(liters) - F.max_by(liters, "line_id"))
        .cast("double")
        .alias("surplus_liters"),
        (F.min(compared_values) != F.max(compared_values)).alias("values_differ"),
    )
    return transactions.filter("copies > 1")


def fuel_use_by_driver(fuel: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate clean fills by assigned driver and month, using the latest row per transaction."""
    assignments = history.select("vin", "driver_id", "start_date", "end_date")
    attributed_fills = with_interval(
        deduplicate_transactions(fuel),
        assignments,
        ["vin"],
        "timestamp",
        "term",
        moment_keys=fuel,
    )
    driver_id = F.expr("coalesce(term.driver_id, 'UNASSIGNED') AS driver_id")
    return attributed_fills.groupBy(
        driver_id, format_month("timestamp").alias("month")
    ).agg(
        F.count("*").alias("fills"),
        F.count_distinct("vin").alias("vehicles"),
        F.sum(F.col("fuel_liters").cast(LITERS_TYPE)).cast("double").alias("liters"),
    )
