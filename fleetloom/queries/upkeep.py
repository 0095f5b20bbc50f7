"""Fuel and maintenance queries: audits, individual fills and service visits."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import dashboards, fuel_audit, refuelling, workshop
from fleetloom.queries.lineage import open_fleet
from fleetloom.session import run_concurrently
from fleetloom.storage.scratch import materialize


def fuel_efficiency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return kilometres per litre by vehicle and day, flagging values too far below the vehicle's baseline.

    `gold.build_fuel_audit` persists this table and copies it to the warehouse.
    """
    return open_fleet(spark, folder).audit()


def audit_exclusion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return service days and non-working days, indicating which the audit excludes."""
    fleet = open_fleet(spark, folder)
    return fuel_audit.build_exclusion_days(
        fleet.maintenance, fleet.raw("dim_date"), fleet.policy
    )


def persistent_fuel_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicles with at least three consecutive fuel flags."""
    return fuel_audit.find_flag_streaks(open_fleet(spark, folder).audit())


def fuel_audit_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return flag rates and median fuel economy by model and month."""
    return dashboards.summarize_fuel_flags(
        materialize(open_fleet(spark, folder).audit())
    )


def refuel_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time and distance between each vehicle's consecutive fills."""
    return refuelling.refuel_legs(open_fleet(spark, folder).raw("fuel_transactions"))


def fuel_consumption_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return fills that far exceed the vehicle's typical fuel consumption."""
    fleet = open_fleet(spark, folder)
    return refuelling.find_consumption_outliers(
        refuelling.get_plausible_legs(fleet.raw("fuel_transactions"), fleet.policy)
    )


def refuel_gap_acceptance(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the one-hour minimum refuel gap, measured from the last accepted fill."""
    fleet = open_fleet(spark, folder)
    return refuelling.apply_min_refuel_gap(fleet.raw("fuel_transactions"), fleet.policy)


def refuel_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Match each fill to the vehicle position nearest in time."""
    fleet = open_fleet(spark, folder)
    return refuelling.match_fills_to_positions(fleet.fills(), fleet.readings())


def fuel_use_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly fuel use, attributed to the driver assigned to the vehicle at the time."""
    fleet = open_fleet(spark, folder)
    return refuelling.fuel_use_by_driver(
        *run_concurrently(spark, lambda: fleet.fuel, lambda: fleet.history)
    )


def driven_on_service_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicles that were driven on a scheduled service day."""
    fleet = open_fleet(spark, folder)
    return workshop.find_driving_on_service_days(
        fleet.readings(), fleet.schedule(), fleet.policy
    )


def vehicle_service_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's last and next service, typical interval and fuel used since the last service."""
    fleet = open_fleet(spark, folder)
    return workshop.compute_service_status(
        fleet.schedule(), fleet.fills(), fleet.as_of, fleet.policy
    )


def service_mix_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize service jobs by model, year and service type."""
    fleet = open_fleet(spark, folder)
    return workshop.summarize_service_types(
        fleet.schedule(), fleet.registry, fleet.policy
    )


def fuel_flags_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly flag rates for working days, weekends and holidays."""
    fleet = open_fleet(spark, folder)
    return fuel_audit.summarize_flags_by_day_type(fleet.audit(), fleet.raw("dim_date"))


def fuel_counted_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions loaded into the clean fuel table from more than one source file."""
    return refuelling.find_duplicate_transactions(
        open_fleet(spark, folder).clean("fuel_transactions")
    )


def vehicle_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return days driven, strikes, fuel use and service days per vehicle and month."""
    fleet = open_fleet(spark, folder)
    return dashboards.summarize_vehicles_by_month(
        *run_concurrently(
            spark, fleet.events, lambda: fleet.fuel, lambda: fleet.maintenance
        )
    )
