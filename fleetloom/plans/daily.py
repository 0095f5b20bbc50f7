"""The two daily pipelines, from raw feeds to output tables.

Each stage reads the persisted output of earlier stages and is safe to rerun. A failure aborts the run
with its error before any downstream stage starts; rerun the pipeline to complete it.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.keyed import union_all
from fleetloom.plans import gold, publishing, readings, silver
from fleetloom.plans.lake import Run
from fleetloom.session import run_concurrently
from fleetloom.sources.deliveries import Feed

# Returns the landed files for the named feed. Called only for the feeds that a run needs.
FeedLoader = Callable[[str], Feed]


def _count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    return union_all(
        [
            df.agg(F.lit(name).alias("table_name"), row_count)
            for name, df in tables.items()
        ]
    )


def run_safety_pipeline(
    run: Run, get_feed: FeedLoader, landed_telemetry: DataFrame | None
) -> DataFrame:
    """Run the midnight safety pipeline and return the row count read back from each output table.

    Only new readings are cleaned, and violations are recomputed only for the affected months. Pass `None` for
    `landed_telemetry` if the streaming job keeps the clean table up to date. Reports are written only on the
    first day of the month.
    """
    lake = run.lake

    def load_vehicles_and_readings() -> None:
        silver.load_registry(run, get_feed("vehicle_registry"))
        silver.load_assignments(run, get_feed("vehicle_assignment"))
        if landed_telemetry is not None:
            readings.refresh_telemetry(run, landed_telemetry)

    def build_fleet_tables() -> None:
        gold.build_asset_history(run)
        gold.build_fleet_snapshot(run)

    def write_reports() -> None:
        if run.as_of.day == 1:
            gold.write_monthly_reports(run)

    run_concurrently(
        lake.spark,
        load_vehicles_and_readings,
        lambda: silver.load_zones(run, get_feed("restricted_zones")),
    )
    gold.refresh_violation_events(run)
    gold.build_safety_status(run)
    run_concurrently(lake.spark, build_fleet_tables, write_reports)
    return _count_table_rows(
        {
            "registry_clean": lake.registry.read(),
            "assignment_history": lake.history.read(),
            "zones_clean": lake.zones.read(),
            "telemetry_clean": lake.telemetry.read(),
            "violation_events": lake.violations.read(),
            "driver_safety_status": lake.safety.read(),
            "asset_history": lake.assets.read(),
            "active_fleet_snapshot": publishing.last_snapshot(lake),
            "driver_monthly_reports": gold.stored_reports(run),
        }
    )


def run_fuel_pipeline(run: Run, get_feed: FeedLoader, calendar: DataFrame) -> DataFrame:
    """Run the morning fuel pipeline and return the row count read back from each output table.

    The maintenance schedule is delivered annually, so it is loaded only on 1 January or if its table is missing.
    """
    lake = run.lake

    def load_fuel() -> None:
        if not lake.registry.exists():
            silver.load_registry(run, get_feed("vehicle_registry"))
        silver.load_fuel(run, get_feed("fuel_transactions"))

    def load_maintenance() -> None:
        if (run.as_of.month, run.as_of.day) == (1, 1) or not lake.maintenance.exists():
            silver.load_maintenance(run, get_feed("maintenance_schedules"))

    run_concurrently(lake.spark, load_fuel, load_maintenance)
    gold.build_fuel_audit(run, calendar)
    return _count_table_rows(
        {
            "registry_clean": lake.registry.read(),
            "maintenance_clean": lake.maintenance.read(),
            "fuel_clean": lake.fuel.read(),
            "fuel_efficiency_audit": lake.fuel_audit.read(),
            "registry_quarantine": lake.quarantine["vehicle_registry"].read(),
            "maintenance_quarantine": lake.quarantine["maintenance_schedules"].read(),
            "fuel_quarantine": lake.quarantine["fuel_transactions"].read(),
        }
    )
