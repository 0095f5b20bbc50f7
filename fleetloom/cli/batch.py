"""CLI commands for batch jobs."""

import json
from dataclasses import asdict

from fleetloom.analytics.estimates import estimate_activity_between
from fleetloom.cli.invocation import Invocation, JobRegistry
from fleetloom.plans import daily, gold, merges, publishing, readings, silver
from fleetloom.queries.catalog import QUERIES
from fleetloom.queries.lineage import POLICY_SETTING, RUN_TIME_SETTING
from fleetloom.storage.scratch import scratch_scope

jobs = JobRegistry()

_BATCH_OPTIONS = ("lake", "run-time", "policy")
_FILE_OPTIONS = (*_BATCH_OPTIONS, "inbox", "trust-file-times")
_WAREHOUSE_OPTIONS = ("warehouse-url", "warehouse-properties")


@jobs.taking(*_FILE_OPTIONS, *_WAREHOUSE_OPTIONS, "streamed-telemetry")
def safety_run(ctx: Invocation) -> dict:
    """Run the midnight pipeline: ingest feeds and build the safety status, fleet snapshot and monthly reports."""
    landed_df = ctx.landed_readings()
    return dict(
        daily.run_safety_pipeline(
            ctx.run, ctx.feed, None if ctx.arguments.streamed_telemetry else landed_df
        ).collect()
    )


@jobs.taking(*_FILE_OPTIONS, *_WAREHOUSE_OPTIONS, "calendar")
def fuel_run(ctx: Invocation) -> dict:
    """Run the morning pipeline: ingest feeds and build the fuel audit."""
    return dict(daily.run_fuel_pipeline(ctx.run, ctx.feed, ctx.calendar()).collect())


@jobs.taking(*_FILE_OPTIONS, "feed")
def land(ctx: Invocation) -> list[str]:
    """Land a feed's new and changed files without cleaning them."""
    return ctx.land(ctx.arguments.feed)


@jobs.taking(*_FILE_OPTIONS)
def load_registry(ctx: Invocation) -> None:
    """Clean the vehicle registry."""
    ctx.load("vehicle_registry", silver.load_registry)


@jobs.taking(*_FILE_OPTIONS)
def load_registry_by_file(ctx: Invocation) -> None:
    """Clean the registry one file at a time, without updating existing vehicles."""
    ctx.load("vehicle_registry", merges.load_registry_file_by_file)


@jobs.taking(*_FILE_OPTIONS)
def load_assignments(ctx: Invocation) -> None:
    """Merge new driver assignments into the history."""
    ctx.load("vehicle_assignment", silver.load_assignments)


@jobs.taking(*_FILE_OPTIONS)
def load_maintenance(ctx: Invocation) -> None:
    """Clean new maintenance schedules."""
    ctx.load("maintenance_schedules", silver.load_maintenance)


@jobs.taking(*_FILE_OPTIONS)
def load_fuel(ctx: Invocation) -> None:
    """Clean new fuel transactions."""
    ctx.load("fuel_transactions", silver.load_fuel)


@jobs.taking(*_FILE_OPTIONS)
def upsert_fuel(ctx: Invocation) -> None:
    """Upsert fuel transactions, keeping one current row per transaction."""
    ctx.load("fuel_transactions", merges.upsert_fuel_transactions)


@jobs.taking(*_FILE_OPTIONS)
def load_zones(ctx: Invocation) -> None:
    """Clean the restricted zones."""
    ctx.load("restricted_zones", silver.load_zones)


@jobs.taking(*_BATCH_OPTIONS)
def load_telemetry(ctx: Invocation) -> dict:
    """Rebuild the clean telemetry from all landed readings."""
    return readings.rebuild_telemetry(ctx.run, ctx.landed_readings())


@jobs.taking(*_BATCH_OPTIONS)
def refresh_telemetry(ctx: Invocation) -> dict:
    """Clean newly landed readings and reprocess those whose assignment has changed."""
    return readings.refresh_telemetry(ctx.run, ctx.landed_readings())


@jobs.taking("lake", "policy")
def readmit_readings(ctx: Invocation) -> int:
    """Accept streamed readings that were quarantined because their assignment arrived late."""
    return readings.readmit_readings(ctx.lake, ctx.arguments.policy).count()


@jobs.taking("lake")
def merge_readings(ctx: Invocation) -> list[dict]:
    """Merge landed readings into the deduplicated monthly table and report the counts per month."""
    return (
        merges.merge_readings(ctx.lake, ctx.landed_readings())
        .orderBy("month")
        .toArrow()
        .to_pylist()
    )


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS)
def violation_events(ctx: Invocation) -> None:
    """Detect speeding and restricted zone violations in all clean readings, overwriting existing events."""
    gold.build_violation_events(ctx.run)


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS)
def refresh_violation_events(ctx: Invocation) -> None:
    """Recompute violation events only for months whose clean readings have changed."""
    gold.refresh_violation_events(ctx.run)


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS)
def safety_status(ctx: Invocation) -> dict:
    """Compute each driver's monthly strikes, pay and status."""
    return gold.build_safety_status(ctx.run)


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS)
def restate_payroll(ctx: Invocation) -> dict:
    """Restate the issued status and reports after late-arriving readings, and store the payroll adjustments."""
    return dict(gold.restate_payroll(ctx.run).groupBy("change").count().collect())


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS)
def asset_history(ctx: Invocation) -> None:
    """Close the open assignments of suspended drivers."""
    gold.build_asset_history(ctx.run)


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS)
def fleet_snapshot(ctx: Invocation) -> None:
    """Count the vehicles in transit per model."""
    gold.build_fleet_snapshot(ctx.run)


@jobs.taking(*_BATCH_OPTIONS, "first", "last")
def backfill_snapshots(ctx: Invocation) -> None:
    """Backfill fleet snapshots for a date range."""
    gold.backfill_fleet_snapshots(ctx.run, ctx.arguments.first, ctx.arguments.last)


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS, "calendar")
def fuel_audit(ctx: Invocation) -> None:
    """Audit each vehicle's daily fuel economy."""
    gold.build_fuel_audit(ctx.run, ctx.calendar())


@jobs.taking(*_BATCH_OPTIONS)
def monthly_reports(ctx: Invocation) -> int:
    """Write one text report per driver and month."""
    return gold.write_monthly_reports(ctx.run)


@jobs.taking(*_BATCH_OPTIONS, *_WAREHOUSE_OPTIONS)
def publish(ctx: Invocation) -> dict:
    """Replace the five warehouse tables."""
    return publishing.publish_warehouse(ctx.run)


@jobs.taking(*_BATCH_OPTIONS)
def driver_dimension(ctx: Invocation) -> None:
    """Rebuild the driver dimension table."""
    gold.build_driver_dimension(ctx.run)


@jobs.taking(*_BATCH_OPTIONS, "out")
def payroll_export(ctx: Invocation) -> None:
    """Export the safety status as sorted CSV with row numbers."""
    gold.export_payroll(ctx.run, ctx.arguments.out)


@jobs.taking(*_BATCH_OPTIONS)
def gather_rejects(ctx: Invocation) -> None:
    """Consolidate all quarantine tables into one table."""
    gold.gather_rejects(ctx.run)


@jobs.taking(*_BATCH_OPTIONS)
def summarise_activity(ctx: Invocation) -> None:
    """Store daily cardinality sketches of active vehicles and drivers."""
    gold.summarise_activity(ctx.run, ctx.landed_readings())


@jobs.taking("lake", "first", "last")
def estimate_activity(ctx: Invocation) -> dict:
    """Estimate distinct counts of active vehicles and drivers over a date range from the daily sketches."""
    return (
        estimate_activity_between(
            ctx.lake.activity.read(), ctx.arguments.first, ctx.arguments.last
        )
        .first()
        .asDict()
    )


@jobs.taking(*_BATCH_OPTIONS, "calendar", "out")
def complete_calendar(ctx: Invocation) -> None:
    """Write the calendar with missing dates filled in."""
    gold.complete_calendar(ctx.run, ctx.calendar(), ctx.arguments.out)


@jobs.taking("lake")
def tables(ctx: Invocation) -> dict:
    """List each stored table's current directories and the superseded ones eligible for cleanup."""
    return {
        name: {
            "version": table.version(),
            "current": table.current_folders(),
            "superseded": table.superseded_folders(),
        }
        for name, table in ctx.lake.tables.items()
        if table.exists()
    }


@jobs.taking("lake", "table", "out", "format")
def export(ctx: Invocation) -> None:
    """Export a table's current rows to a new, unversioned directory for external tools."""
    ctx.write_out(ctx.lake.tables[ctx.arguments.table].read())


@jobs.taking()
def queries(ctx: Invocation) -> dict:
    """List the predefined queries and their descriptions."""
    return {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in sorted(QUERIES.items())
    }


@jobs.taking("name", "tables", "out", "format", "run-time", "policy")
def query(ctx: Invocation) -> None:
    """Run a predefined query and write its result to a new directory."""
    ctx.spark.conf.set(RUN_TIME_SETTING, ctx.as_of.isoformat())
    ctx.spark.conf.set(POLICY_SETTING, json.dumps(asdict(ctx.arguments.policy)))
    with scratch_scope():
        ctx.write_out(QUERIES[ctx.arguments.name](ctx.spark, ctx.arguments.tables))
