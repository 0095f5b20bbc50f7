"""Current and historical views of the active fleet."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.cleaning.assignments import HISTORY_COLUMNS, assignment_status
from fleetloom.cleaning.registry import deduplicate_registry
from fleetloom.cleaning.telemetry import TIME_COLUMN
from fleetloom.functions.times import date_range
from fleetloom.operators.keyed import lookup_join


def _with_vehicle_model(assignments: DataFrame, registry: DataFrame) -> DataFrame:
    return lookup_join(
        assignments,
        deduplicate_registry(registry).select("vin", "model"),
        ["vin"],
        "inner",
    )


def asset_history(
    history: DataFrame, suspended: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the assignment history with suspended drivers' open assignments closed at `as_of`."""
    close_times = suspended.select("driver_id", F.lit(as_of).alias("_closed_at"))
    updated = lookup_join(history, close_times, ["driver_id"]).withColumn(
        "end_date", F.coalesce("end_date", "_closed_at")
    )
    return updated.withColumn("status", assignment_status()).select(*HISTORY_COLUMNS)


def find_suspended_open_assignments(
    assets: DataFrame, suspended: DataFrame
) -> DataFrame:
    """Find suspended drivers' open assignments, which stay open when the monthly status misses a suspension."""
    open_assignments = lookup_join(
        assets.filter("end_date IS NULL"), suspended, ["driver_id"], "inner"
    )
    return open_assignments.select("driver_id", "vin", "start_date", "suspended_on")


def active_fleet_snapshot(
    assets: DataFrame, registry: DataFrame, as_of: datetime
) -> DataFrame:
    """Count vehicles with an open assignment by model."""
    active_vehicles = _with_vehicle_model(
        assets.filter("end_date IS NULL").select("vin"), registry
    )
    counts = active_vehicles.groupBy("model").agg(
        F.count("*").alias("no_of_active_vehicles")
    )
    return counts.withColumns(
        {"snapshot_time": F.lit(as_of), "snapshot_date": F.lit(as_of.date())}
    )


def _ceil_to_date(time_col: str) -> Column:
    """Round a timestamp up to a date. A timestamp at midnight keeps its date."""
    return F.expr(
        f"date_add(to_date({time_col}), int({time_col} > date_trunc('DAY', {time_col})))"
    )


def count_active_fleet_by_day(
    history: DataFrame, registry: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count assigned vehicles by model at the start of each day in the inclusive date range.

    Assignments become +1/-1 deltas per model and date; only the running totals are exploded into daily rows.
    """
    intervals = history.select(
        "vin",
        F.greatest(_ceil_to_date("start_date"), F.lit(start_date)).alias("first"),
        F.least(_ceil_to_date("end_date"), F.lit(end_date + timedelta(days=1))).alias(
            "until"
        ),
    )
    deltas = (
        _with_vehicle_model(intervals.filter("first < until"), registry)
        .selectExpr("model", "stack(2, first, 1, until, -1) AS (first, change)")
        .groupBy("model", "first")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("model").orderBy("first")
    running_counts = deltas.withColumns(
        {
            "no_of_active_vehicles": F.sum("change").over(window),
            "until": F.lead("first").over(window),
        }
    )
    return running_counts.filter("no_of_active_vehicles > 0").select(
        F.explode(date_range("first", "until")).alias("snapshot_date"),
        "model",
        "no_of_active_vehicles",
    )


def find_non_reporting_vehicles(
    readings: DataFrame, history: DataFrame, as_of: datetime, lookback_days: int = 14
) -> DataFrame:
    """Find vehicles assigned at `as_of` with no readings in the preceding `lookback_days` days."""
    as_of_ts = F.lit(as_of)
    assigned = history.filter(
        (F.col("start_date") <= as_of_ts)
        & F.coalesce(F.col("end_date") > as_of_ts, F.lit(True))
    )
    last_seen = (
        readings.filter(F.col(TIME_COLUMN) < as_of_ts)
        .groupBy("vin")
        .agg(F.max(TIME_COLUMN).alias("last_seen"))
    )
    is_stale = F.isnull("last_seen") | (
        F.col("last_seen") < F.lit(as_of - timedelta(days=lookback_days))
    )
    non_reporting = assigned.join(last_seen, "vin", "left").filter(is_stale)
    return non_reporting.select(
        "vin",
        "driver_id",
        "last_seen",
        F.datediff(as_of_ts, "last_seen").alias("days_silent"),
    )
