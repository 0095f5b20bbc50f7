"""Recommend driver-to-vehicle assignments.

Daily cost is the sum of the driver's rate, expected strike penalties and fuel cost. Fuel use is the
vehicle's consumption times the driver's fuel factor (their usage relative to others in the same vehicle).
Only this product depends on the pairing, and its sum is minimized by giving the most efficient driver the
highest-consumption vehicle. Per-region rankings therefore replace a cross join, and
`find_min_cost_matching` selects and pairs the drivers jointly.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.assignments import normalize_region
from fleetloom.cleaning.registry import deduplicate_registry
from fleetloom.operators.allocation import find_min_cost_matching
from fleetloom.operators.intervals import with_interval
from fleetloom.operators.keyed import last_per_key
from fleetloom.storage.scratch import materialize

# Smooth short histories by adding this many pseudo-days with average fuel use and no strikes.
_PRIOR_DAYS = 5
# Fuel factors are accurate to 0.1% at best.
_HABIT_DECIMALS = 3
# Sum ratios as decimals so that rankings don't depend on row order.
_RATIO_TYPE = "decimal(18,9)"


@dataclass(frozen=True)
class Costs:
    """Cost parameters. Prices use the same currency as the daily rates."""

    fuel_per_liter: float = 90.0
    per_strike: float = 500.0
    km_per_day: float = 150.0


def _get_latest_assignments(
    history_df: DataFrame, key_col: str, tiebreak_col: str
) -> DataFrame:
    assignments_df = history_df.select(
        "vin", "driver_id", "start_date", "daily_rate", normalize_region()
    )
    return last_per_key(assignments_df, [key_col], ["start_date", tiebreak_col])


def _get_inlier_audit_days(audit_df: DataFrame) -> DataFrame:
    """Return liters per km for audit days within a factor of two of the baseline."""
    inliers_df = audit_df.filter(
        "km_per_liter * 2 BETWEEN baseline_kmpl AND baseline_kmpl * 4 AND km_per_liter > 0"
    )
    return inliers_df.selectExpr(
        "vin",
        "timestamp(audit_date) + INTERVAL 12 HOURS AS noon",
        f"CAST(1 / km_per_liter AS {_RATIO_TYPE}) AS thirst",
    )


def get_candidates(
    history_df: DataFrame,
    registry_df: DataFrame,
    ledger_df: DataFrame,
    audit_df: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return candidate drivers (excluding suspended ones) and vehicles, each in their latest assignment's region."""
    audit_days_df = _get_inlier_audit_days(audit_df)
    avg_consumption_df = audit_days_df.groupBy("vin").agg(
        F.expr("double(avg(thirst)) AS usual_thirst")
    )
    vehicles_df = (
        _get_latest_assignments(history_df, "vin", "driver_id")
        .join(deduplicate_registry(registry_df), "vin")
        .join(avg_consumption_df, "vin", "left")
        .selectExpr(
            "region",
            "vin",
            "model",
            "driver_id AS last_driver_id",
            "coalesce(usual_thirst, 1 / greatest(base_kmpl, 0.01D)) AS liters_per_km",
        )
    )

    assignments_df = history_df.select("vin", "driver_id", "start_date", "end_date")
    assigned_days_df = with_interval(
        audit_days_df.join(avg_consumption_df, "vin"),
        assignments_df,
        ["vin"],
        "noon",
        "term",
    ).filter("term IS NOT NULL")
    consumption_ratio_sum = F.sum(
        (F.col("thirst") / F.col("usual_thirst")).cast(_RATIO_TYPE)
    ).cast("double")
    fuel_factor = F.round(
        (consumption_ratio_sum + _PRIOR_DAYS) / (F.count("*") + _PRIOR_DAYS),
        _HABIT_DECIMALS,
    )
    fuel_factors_df = assigned_days_df.groupBy("term.driver_id").agg(
        fuel_factor.alias("habit")
    )
    strike_stats_df = ledger_df.groupBy(F.upper("driver_id").alias("driver_id")).agg(
        (F.sum("daily_strikes") / (F.count("*") + _PRIOR_DAYS)).alias("strike_rate"),
        F.min("suspended_on").alias("suspended_on"),
    )
    drivers_df = (
        _get_latest_assignments(history_df, "driver_id", "vin")
        .join(fuel_factors_df, "driver_id", "left")
        .join(strike_stats_df, "driver_id", "left")
        .filter("suspended_on IS NULL")
        .selectExpr(
            "region",
            "driver_id",
            "daily_rate",
            "coalesce(strike_rate, 0) AS strikes_per_day",
            "coalesce(habit, 1) AS fuel_factor",
        )
    )
    return drivers_df, vehicles_df


def match_drivers_to_vehicles(
    drivers_df: DataFrame, vehicles_df: DataFrame, costs: Costs = Costs()
) -> DataFrame:
    """Return a minimum-cost maximum matching of drivers to vehicles within each region."""
    fixed_cost = F.col("daily_rate") + F.col("strikes_per_day") * costs.per_strike
    base_fuel_cost = F.col("liters_per_km") * (costs.km_per_day * costs.fuel_per_liter)
    driver_costs_df = drivers_df.withColumns(
        {"group": F.col("region"), "fixed": fixed_cost, "factor": F.col("fuel_factor")}
    )
    vehicle_costs_df = vehicles_df.withColumnRenamed("region", "group").withColumn(
        "load", base_fuel_cost
    )
    return find_min_cost_matching(
        materialize(driver_costs_df), materialize(vehicle_costs_df), "driver_id", "vin"
    ).selectExpr(
        *vehicles_df.columns,
        *(name for name in drivers_df.columns if name != "region"),
        "fixed + factor * load AS expected_daily_cost",
    )
