"""Queries on drivers, vehicle assignments and the active fleet."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import bookings, dashboards
from fleetloom.analytics import fleet as vehicles
from fleetloom.functions.times import month_start
from fleetloom.queries.lineage import open_fleet


def driver_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per driver with summary counts and their latest assignment.

    `gold.build_driver_dimension` writes this table.
    """
    return bookings.build_driver_dimension(open_fleet(spark, folder).history)


def latest_open_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest open-ended source assignment for each vehicle."""
    return bookings.get_latest_open_assignments(
        open_fleet(spark, folder).delivered_assignments()
    )


def assignment_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find source assignments that overlap another driver's and flag those outranked on daily rate."""
    return bookings.find_overlap_conflicts(
        open_fleet(spark, folder).delivered_assignments()
    )


def assignment_conflict_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve overlaps by daily rate so that only a retained assignment can displace another."""
    return bookings.resolve_overlap_conflicts(
        open_fleet(spark, folder).delivered_assignments()
    )


def reading_driver_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the assigned driver and rate as of each reading's timestamp."""
    fleet = open_fleet(spark, folder)
    return bookings.match_readings_to_bookings(
        fleet.readings(), fleet.delivered_assignments()
    )


def driver_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a driver is assigned to two or more vehicles."""
    fleet = open_fleet(spark, folder)
    return bookings.find_double_bookings(fleet.history, fleet.as_of)


def driver_vehicle_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Group drivers and vehicles into pools, the connected components of the assignment graph."""
    return bookings.build_driver_vehicle_pools(open_fleet(spark, folder).history)


def assignment_history_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize assignment starts, handovers, durations and rates by region and month."""
    return dashboards.summarize_assignment_activity(open_fleet(spark, folder).history)


def active_fleet_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Count assigned vehicles per model at the start of each day since the beginning of last year.

    `gold.backfill_fleet_snapshots` writes these snapshots for any date range.
    """
    fleet = open_fleet(spark, folder)
    start_date = date(fleet.as_of.year - 1, 1, 1)
    end_date = fleet.as_of.date() - timedelta(days=1)
    return vehicles.count_active_fleet_by_day(
        fleet.history, fleet.registry, start_date, end_date
    )


def silent_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Find assigned vehicles that have reported no telemetry for two weeks."""
    fleet = open_fleet(spark, folder)
    # Last month's readings may still be in the topic, so use the start of that month as the cutoff.
    return vehicles.find_non_reporting_vehicles(
        fleet.readings(), fleet.history, month_start(fleet.as_of, months_back=1)
    )


def assignment_end_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Return assignments that were closed, extended or shortened in the history, with the impact on pay."""
    fleet = open_fleet(spark, folder)
    return bookings.compute_end_date_adjustments(
        fleet.history, fleet.delivered_assignments()
    )
