"""Queries for violations, strikes, payroll and downstream reports."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import dashboards, payroll, strikes
from fleetloom.analytics import fleet as vehicles
from fleetloom.queries.lineage import open_fleet
from fleetloom.session import run_concurrently
from fleetloom.storage.scratch import materialize


def violation_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return every clean reading, flagged for speeding and once per restricted zone that contains it.

    `gold.build_violation_events` persists this table and copies it to the warehouse.
    """
    return open_fleet(spark, folder).events()


def driver_running_strikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return strikes per driver and day driven, with a month-to-date total."""
    fleet = open_fleet(spark, folder)
    return strikes.build_strike_ledger(fleet.events(), fleet.policy).drop(
        "suspended_on"
    )


def driver_suspensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return drivers who reached the strike limit and whether their monthly status reflects it."""
    fleet = open_fleet(spark, folder)
    return payroll.build_suspension_register(fleet.ledger, fleet.shown_as_suspended())


def driver_daily_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Return pay, strikes and deductions per driver and paid day."""
    return payroll.compute_daily_pay(open_fleet(spark, folder).pay_periods())


def driver_safety_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return strikes, pay, deductions and status per driver and month.

    `gold.build_safety_status` persists this table and copies it to the warehouse.
    """
    return open_fleet(spark, folder).status()


def driver_monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Render the report text for each driver and month.

    `gold.write_monthly_reports` writes each report to a separate file.
    """
    return payroll.render_monthly_reports(open_fleet(spark, folder).status())


def safety_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly status with line numbers ordered by driver and month.

    `gold.export_payroll` writes it as CSV files in that order.
    """
    return payroll.build_payroll_export(open_fleet(spark, folder).status())


def asset_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assignment history with suspended drivers' open assignments closed.

    `gold.build_asset_history` persists this table and copies it to the warehouse.
    """
    return open_fleet(spark, folder).assets()


def active_fleet_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-transit vehicles per model as of the run time.

    `gold.build_fleet_snapshot` persists this table and copies it to the warehouse.
    """
    fleet = open_fleet(spark, folder)
    return vehicles.active_fleet_snapshot(fleet.assets(), fleet.registry, fleet.as_of)


def driving_after_suspension(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize driving after suspension per driver and vehicle."""
    fleet = open_fleet(spark, folder)
    suspensions = strikes.get_suspensions(fleet.ledger)
    return strikes.summarize_driving_after_suspension(
        fleet.clean("telemetry"), suspensions
    )


def strike_policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Identify which suspensions depend on counting a reading once per overlapping zone."""
    fleet = open_fleet(spark, folder)
    return strikes.compare_strike_policies(materialize(fleet.strikes()), fleet.policy)


def top_speeders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten drivers with the most speeding readings in each month."""
    fleet = open_fleet(spark, folder)
    return strikes.rank_top_speeders(fleet.readings(), policy=fleet.policy)


def safety_penalty_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate strikes, suspensions and deductions by region and month, with subtotals."""
    fleet = open_fleet(spark, folder)
    return dashboards.summarize_safety_penalties(fleet.status(), fleet.history)


def monitoring_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day with activity, violation and fuel flag metrics."""
    fleet = open_fleet(spark, folder)
    return dashboards.compute_daily_kpis(
        *run_concurrently(spark, fleet.events, fleet.audit)
    )


def suspended_drivers_still_assigned(spark: SparkSession, folder: str) -> DataFrame:
    """Return suspended drivers' assignments that remain open in the asset history."""
    fleet = open_fleet(spark, folder)
    return vehicles.find_suspended_open_assignments(
        fleet.assets(), strikes.get_suspensions(fleet.ledger)
    )
