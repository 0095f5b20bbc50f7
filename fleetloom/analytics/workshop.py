"""Workshop visit analytics, combining the schedule with telemetry, fuel and registry data.

These functions take the output of `parse_maintenance`, without the yearly cap applied to the clean table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.fuel import LITERS_TYPE
from fleetloom.cleaning.maintenance import is_service_type
from fleetloom.cleaning.registry import deduplicate_registry
from fleetloom.cleaning.telemetry import TIME_COLUMN, filter_by_min_speed
from fleetloom.functions.text import is_vin
from fleetloom.operators.skew import skew_aware_join
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.storage.scratch import materialize


def workshop_visits(schedule: DataFrame) -> DataFrame:
    """Return the distinct service dates for each well-formed VIN."""
    return (
        schedule.filter(is_vin("vin") & F.isnotnull("service_date"))
        .select("vin", "service_date")
        .distinct()
    )


def find_driving_on_service_days(
    readings: DataFrame, schedule: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the service dates on which telemetry shows the vehicle moving."""
    moving_readings = filter_by_min_speed(readings, 1, policy).withColumn(
        "service_date", F.to_date(TIME_COLUMN)
    )
    service_day_readings = skew_aware_join(
        moving_readings,
        materialize(workshop_visits(schedule)),
        ["vin", "service_date"],
        "left_semi",
    )
    return service_day_readings.groupBy("vin", "service_date").agg(
        F.count_distinct(TIME_COLUMN).alias("moving_readings"),
        F.min(TIME_COLUMN).alias("first_moving"),
        F.max(TIME_COLUMN).alias("last_moving"),
    )


def compute_service_status(
    schedule: DataFrame,
    fills: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each vehicle's last and next service, mean service interval and litres filled since the last service."""
    as_of_date = F.lit(as_of.date())
    past_service_date = F.when(
        F.col("service_date") < as_of_date, F.col("service_date")
    )
    visit_stats = (
        workshop_visits(schedule)
        .groupBy("vin")
        .agg(
            F.count(past_service_date).alias("past_visits"),
            F.min(past_service_date).alias("first_service"),
            F.max(past_service_date).alias("last_service"),
            F.min(F.when(F.isnull(past_service_date), F.col("service_date"))).alias(
                "next_service"
            ),
        )
    )
    daily_liters = (
        fills.filter(
            F.col("fuel_liters").between(*policy.liters)
            & (F.col("fill_time") < as_of_date)
        )
        .select("vin", "fill_time", "fuel_liters")
        .distinct()
        .groupBy("vin", F.to_date("fill_time").alias("fill_date"))
        .agg(F.sum(F.col("fuel_liters").cast(LITERS_TYPE)).alias("liters"))
    )
    liters_since_service = F.expr(
        "double(coalesce(sum(liters) FILTER (WHERE fill_date > last_service), 0)) AS liters"
    )
    with_liters = (
        visit_stats.join(daily_liters, "vin", "left")
        .groupBy(*visit_stats.columns)
        .agg(liters_since_service)
    )
    return with_liters.selectExpr(
        "vin",
        "past_visits",
        "last_service",
        "next_service",
        "datediff(last_service, first_service) / nullif(past_visits - 1, 0) AS mean_interval_days",
        "if(last_service IS NULL, NULL, liters) AS liters_since_service",
    )


def summarize_service_types(
    schedule: DataFrame, registry: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count jobs per model, year and known service type, and average them over all vehicles of the model."""
    vehicles = deduplicate_registry(registry).select("vin", "model")
    with_year = schedule.withColumn("service_year", F.year("service_date"))
    valid_services = with_year.filter(
        F.col("service_year").between(*policy.service_years)
        & is_service_type(policy.service_types)
    )
    per_vehicle = valid_services.groupBy("vin", "service_year", "service_type").agg(
        F.count_distinct("service_date").alias("jobs")
    )
    per_model = (
        per_vehicle.join(vehicles, "vin")
        .groupBy("model", "service_year", "service_type")
        .agg(F.sum("jobs").alias("jobs"), F.count("*").alias("vehicles"))
    )
    with_fleet_size = per_model.join(vehicles.groupBy("model").count(), "model")
    return with_fleet_size.withColumn("jobs_per_vehicle", F.expr("jobs / count")).drop(
        "count"
    )
