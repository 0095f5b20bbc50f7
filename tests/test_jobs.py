"""Tests for the state of stored tables after reruns, restarts and source file changes."""

import csv
from dataclasses import replace
from datetime import date

import pyarrow.parquet
import pytest
from fleetloom.cleaning.registry import clean_registry, validate_registry
from fleetloom.cleaning.telemetry import (
    clean_telemetry,
    validate_telemetry,
    telemetry_quarantine,
)
from fleetloom.plans import daily, merges
from fleetloom.plans.lake import Lake, Run
from fleetloom.queries.lineage import RUN_TIME
from fleetloom.sources.deliveries import Feed
from fleetloom.sources.raw_tables import RawTables
from fleetloom.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    data_folder,
    run_reference_query,
    make_feed_df,
    collect_sorted_rows,
    stopped_before_commit,
)

FOLDER = data_folder("sf0.001")
VIN = "AB123456"


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, FOLDER)


@pytest.fixture(scope="module")
def finished(spark, raw, tmp_path_factory):
    """Return a Run after both daily pipelines have been interrupted once and rerun to completion."""
    root = str(tmp_path_factory.mktemp("finished"))
    warehouse = Warehouse.embedded(spark, "jobs_test")

    def make_run():
        return Run(Lake(spark, root), RUN_TIME, warehouse=warehouse)

    def get_feed(name):
        return Feed.of(raw[name])

    run = make_run()
    with stopped_before_commit(run.lake.history.path):
        daily.run_safety_pipeline(run, get_feed, raw["telemetry"])
    assert not run.lake.telemetry.exists() and not run.lake.violations.exists()
    with stopped_before_commit(run.lake.fuel.path):
        daily.run_fuel_pipeline(run, get_feed, raw["dim_date"])
    daily.run_safety_pipeline(make_run(), get_feed, raw["telemetry"])
    daily.run_fuel_pipeline(make_run(), get_feed, raw["dim_date"])
    return make_run()


def assert_matches_reference(df, query_name):
    expected = run_reference_query(query_name, FOLDER)
    assert_same_rows(df.select(*expected.column_names), expected)


LAKE_TABLES = {
    "registry_clean": lambda lake: lake.registry,
    "assignment_history": lambda lake: lake.history,
    "maintenance_clean": lambda lake: lake.maintenance,
    "fuel_clean": lambda lake: lake.fuel,
    "zones_clean": lambda lake: lake.zones,
    "telemetry_clean": lambda lake: lake.telemetry,
    "violation_events": lambda lake: lake.violations,
    "driver_safety_status": lambda lake: lake.safety,
    "asset_history": lambda lake: lake.assets,
    "active_fleet_snapshot": lambda lake: lake.snapshots,
    "fuel_efficiency_audit": lambda lake: lake.fuel_audit,
    "registry_quarantine": lambda lake: lake.quarantine["vehicle_registry"],
    "assignment_quarantine": lambda lake: lake.quarantine["vehicle_assignment"],
    "maintenance_quarantine": lambda lake: lake.quarantine["maintenance_schedules"],
    "fuel_quarantine": lambda lake: lake.quarantine["fuel_transactions"],
    "zones_quarantine": lambda lake: lake.quarantine["restricted_zones"],
    "telemetry_quarantine": lambda lake: lake.quarantine["telemetry"],
}

PUBLISHED_TABLES = {
    "violation_events": "violation_events",
    "driver_safety_status": "driver_safety_status",
    "active_fleet_snapshot": "active_fleet_snapshot",
    "vehicle_driver_history": "asset_history",
    "fact_fuel_efficiency_audit": "fuel_efficiency_audit",
}


def test_tables_are_partitioned_and_have_ingestion_time(finished):
    lake = finished.lake
    assert any(
        "/month=2026-01/speed_flag=NORMAL/" in path
        for path in lake.telemetry.read().inputFiles()
    )
    quarantine_df = lake.quarantine["telemetry"].read()
    assert all(
        "/run_date=2026-06-01/corruption_reason=" in path
        for path in quarantine_df.inputFiles()
    )
    for table in (lake.history, lake.fuel, lake.maintenance, lake.violations):
        assert set(collect_sorted_rows(table.read(), "ingestion_time")) == {
            (RUN_TIME.replace(tzinfo=None),)
        }


OUTPUT_FOLDERS = PUBLISHED_TABLES | {"fact_asset_history": "asset_history"}


def store_one_vehicle(spark, run):
    raw_df = make_feed_df(
        spark, "vehicle_registry", {"r": [(VIN, "Model A", "Diesel", "10", "2020")]}
    )
    run.lake.registry.replace(clean_registry(validate_registry(raw_df, RUN_TIME)))


def test_registry_load_uses_stored_kmpl_for_later_files_and_resumes_after_failure(
    spark, run
):
    def make_vehicle_row(number, kmpl, year="2020"):
        return f"AB{number:06d}", "model a", "DIESEL", kmpl, year

    rows_by_file = {
        "1": [
            make_vehicle_row(1, "10.004"),
            make_vehicle_row(2, None),
            make_vehicle_row(2, "9"),
        ],
        "2": [make_vehicle_row(1, "12")],
        "3": [
            make_vehicle_row(3, "12"),
            *(make_vehicle_row(4, "12", year="1900") for _ in range(2)),
        ],
    }
    feed = Feed.of(make_feed_df(spark, "vehicle_registry", rows_by_file))
    table = run.lake.registry_by_file
    with stopped_before_commit(table.path, after_commits=1):
        merges.load_registry_file_by_file(run, feed)
    merges.load_registry_file_by_file(run, feed)
    assert table.version() == 3
    assert collect_sorted_rows(table.read(), "source_file", "vin", "base_kmpl") == [
        ("1", "AB000001", 10.0),
        ("1", "AB000002", 10.0),
        ("2", "AB000001", 10.0),
        ("3", "AB000003", 12.0),
    ]
