"""Queries for the clean tables, their quarantine tables and feed data quality."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.analytics import calendar, quality
from fleetloom.cleaning.assignments import HISTORY_COLUMNS
from fleetloom.cleaning.registry import REGISTRY_COLUMNS, compute_kmpl_baselines
from fleetloom.functions.rules import REASON_COLUMN
from fleetloom.queries.lineage import FEEDS, open_fleet
from fleetloom.sources.schemas import CSV_FEEDS


def registry_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid vehicles with the baseline fuel economy for their model and fuel type.

    `silver.load_registry` writes this table and its quarantine from the files ingested by `intake.land_files`.
    """
    return open_fleet(spark, folder).clean("vehicle_registry").select(*REGISTRY_COLUMNS)


def assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vehicle's driver assignments as a non-overlapping SCD Type 2 history.

    `silver.load_assignments` writes this table and its quarantine from the files ingested by `intake.land_files`.
    """
    return (
        open_fleet(spark, folder).clean("vehicle_assignment").select(*HISTORY_COLUMNS)
    )


def maintenance_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid maintenance records with normalized service types.

    `silver.load_maintenance` writes this table and its quarantine from the files ingested by `intake.land_files`.
    """
    return open_fleet(spark, folder).clean("maintenance_schedules").drop("source_file")


def fuel_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid fuel receipts.

    `silver.load_fuel` writes this table and its quarantine from the files ingested by `intake.land_files`.
    """
    return open_fleet(spark, folder).clean("fuel_transactions").drop("source_file")


def zones_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid restricted zones.

    `silver.load_zones` writes this table and its quarantine from the files ingested by `intake.land_files`.
    """
    return open_fleet(spark, folder).clean("restricted_zones")


def telemetry_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid, deduplicated readings from assigned drivers.

    `silver.rebuild_telemetry` writes this table and its quarantine, and reports the row counts.
    """
    return open_fleet(spark, folder).clean("telemetry")


def registry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected registry rows with all failed validation rules."""
    return (
        open_fleet(spark, folder)
        .quarantine("vehicle_registry")
        .select("line_id", "vin", REASON_COLUMN)
    )


def assignment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected assignments with the reason from the first failed validation stage."""
    return (
        open_fleet(spark, folder)
        .quarantine("vehicle_assignment")
        .select("line_id", "vin", "driver_id", REASON_COLUMN)
    )


def maintenance_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected maintenance records with all failed validation rules."""
    return (
        open_fleet(spark, folder)
        .quarantine("maintenance_schedules")
        .drop("source_file")
    )


def fuel_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected fuel receipts with all failed validation rules."""
    return (
        open_fleet(spark, folder)
        .quarantine("fuel_transactions")
        .select("line_id", "transaction_id", "vin", REASON_COLUMN)
    )


def zones_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected zone records with all failed validation rules."""
    return (
        open_fleet(spark, folder)
        .quarantine("restricted_zones")
        .select("line_id", "zone_name", REASON_COLUMN)
    )


def telemetry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected readings with the first failed validation rule."""
    return open_fleet(spark, folder).quarantine("telemetry")


def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows by feed and validation rule.

    `gold.gather_rejects` writes the underlying rejected rows to a single table.
    """
    fleet = open_fleet(spark, folder)
    fleet.screen_file_feeds()
    return quality.summarize_rejection_reasons(
        quality.union_quarantines({feed: fleet.quarantine(feed) for feed in FEEDS})
    )


def feed_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each feed's raw row count against its stored, quarantined and merged rows."""
    fleet = open_fleet(spark, folder)
    fleet.screen_file_feeds()
    return quality.reconcile_row_counts(
        raw={feed: fleet.raw(feed) for feed in FEEDS},
        clean={feed: fleet.clean(feed) for feed in FEEDS},
        quarantines={feed: fleet.quarantine(feed) for feed in FEEDS},
    )


def feed_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, null placeholders and padded values by source file and column."""
    fleet = open_fleet(spark, folder)
    return quality.profile_nulls({feed: fleet.raw(feed) for feed in CSV_FEEDS})


def unregistered_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Find VINs in the operational feeds that are missing from the registry, with row counts per feed."""
    fleet = open_fleet(spark, folder)
    feeds = {
        "telemetry": fleet.raw("telemetry"),
        "assignment": fleet.raw("vehicle_assignment"),
        "fuel": fleet.raw("fuel_transactions"),
        "maintenance": fleet.raw("maintenance_schedules"),
    }
    return quality.find_unregistered_vehicles(feeds, fleet.raw("vehicle_registry"))


def kmpl_baseline_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline fuel economy per model and fuel type, with counts of differing and missing values."""
    return compute_kmpl_baselines(open_fleet(spark, folder).raw("vehicle_registry"))


def calendar_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates missing from the date dimension.

    `gold.complete_calendar` writes the whole calendar as CSV.
    """
    fleet = open_fleet(spark, folder)
    return calendar.find_missing_dates(fleet.raw("dim_date"), fleet.policy)
