"""End-to-end CLI tests, from source files and exported messages to stored results."""

import csv
import json
from contextlib import redirect_stdout
from io import StringIO

import pyarrow.parquet
import pytest

from fleetloom.cli import main
from fleetloom.plans.intake import IntakeError
from fleetloom.plans.lake import Lake
from fleetloom.queries.lineage import POLICY_SETTING, RUN_TIME_SETTING
from fleetloom.sources.schemas import CSV_FEEDS, FEED_COLUMNS
from fleetloom.streaming.refuelling import RefuelGapAlerts
from fleetloom.streaming.safety import MonthlyStrikes
from fleetloom.streaming.tracking import DrivingSessions
from tests.support import (
    assert_same_rows,
    data_folder,
    run_reference_query,
    collect_sorted_rows,
)

FOLDER = data_folder("sf0.001")


def read_records(table_name):
    return pyarrow.parquet.read_table(f"{FOLDER}/{table_name}.parquet").to_pylist()


def write_csv(path, columns, rows):
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Write the sample tables in their production source formats and return the root directory."""
    root = tmp_path_factory.mktemp("site")
    for feed, columns in FEED_COLUMNS.items():
        feed_dir = root / "inbox" / feed
        feed_dir.mkdir(parents=True)
        records = sorted(read_records(feed), key=lambda row: row["line_id"])
        for file_name in {row["source_file"] for row in records}:
            rows = [
                {column: row[column] for column in columns}
                for row in records
                if row["source_file"] == file_name
            ]
            if feed in CSV_FEEDS:
                write_csv(feed_dir / file_name, columns, rows)
            else:
                (feed_dir / file_name).write_text(json.dumps(rows, indent=1))
    write_csv(
        root / "calendar.csv",
        ["is_holiday", "full_date", "date_key", "is_weekend"],
        read_records("dim_date"),
    )
    messages = [
        {"log_offset": offset, "log_partition": 0, "payload": json.dumps(row)}
        for offset, row in enumerate(read_records("telemetry"))
    ]
    (root / "messages").mkdir()
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(messages), root / "messages" / "0.parquet"
    )
    return root


def run_cli(*args):
    """Run a CLI job and return its parsed JSON output, or None if it prints nothing."""
    with redirect_stdout(StringIO()) as stdout:
        main(args)
    return json.loads(stdout.getvalue() or "null")


# Together, these queries cover every dataset that the lake provides in place of raw tables.
LAKE_QUERIES = [
    "active_fleet_snapshot",
    "audit_exclusion_days",
    "driver_suspensions",
    "feed_row_reconciliation",
    "fuel_use_by_driver",
    "monitoring_daily_kpis",
    "quarantine_reason_summary",
    "safety_penalty_dashboard",
    "telemetry_quarantine",
    "violation_events",
    "zone_visits",
]


STREAMS = {
    "stream-refuel-gaps": (RefuelGapAlerts, "stream_refuel_gap_alerts"),
    "stream-strikes": (MonthlyStrikes, "stream_monthly_strikes"),
    "stream-sessions": (DrivingSessions, "stream_driving_sessions"),
}


TESTED_ELSEWHERE = {
    "safety-run",
    "fuel-run",
    "publish",
    "query",
    "stream-landing",
    "stream-telemetry",
    *STREAMS,
}


@pytest.fixture(scope="module")
def status():
    return run_reference_query("driver_safety_status", FOLDER)


@pytest.mark.parametrize(
    ("rule", "value"),
    [("speed_limt", 90), ("deduction_percent", 2.5), ("fuel_types", "CNG")],
)
def test_policy_error_reports_rule_with_unknown_name_or_wrong_type(
    tmp_path, capsys, rule, value
):
    (tmp_path / "policy.json").write_text(json.dumps({rule: value}))
    with pytest.raises(SystemExit):
        run_cli(
            "safety-status", f"--lake={tmp_path}", f"--policy={tmp_path}/policy.json"
        )
    assert rule in capsys.readouterr().err


def test_job_applies_policy_and_loads_valid_files_before_failing(spark, tmp_path):
    feed_dir = tmp_path / "inbox" / "maintenance_schedules"
    feed_dir.mkdir(parents=True)
    (feed_dir / "a.csv").write_text("wrong header\n")
    (feed_dir / "b.csv").write_text(
        "vin,service_date,service_type\nAB123456,2026-01-05,AC Service\n"
    )
    (tmp_path / "policy.json").write_text('{"refused_service_types": []}')
    path_options = [f"--lake={tmp_path}/lake", f"--inbox={tmp_path}/inbox"]
    with pytest.raises(IntakeError):
        run_cli("load-maintenance", *path_options, f"--policy={tmp_path}/policy.json")
    assert collect_sorted_rows(
        Lake(spark, f"{tmp_path}/lake").maintenance.read(), "service_type"
    ) == [("AC_SERVICE",)]


def test_named_query_respects_run_time_and_policy(spark, tmp_path, settings):
    settings({RUN_TIME_SETTING: "2000-01-01", POLICY_SETTING: "{}"})
    (tmp_path / "policy.json").write_text('{"first_mfg_year": 2015}')
    options = ["--run-time=2020-07-01", f"--policy={tmp_path}/policy.json"]
    run_cli(
        "query",
        "--name=registry_clean",
        f"--tables={FOLDER}",
        f"--out={tmp_path}/vehicles",
        *options,
    )
    vehicles = collect_sorted_rows(run_reference_query("registry_clean", FOLDER))
    expected = [vehicle for vehicle in vehicles if 2015 <= vehicle[3] <= 2020]
    assert 0 < len(expected) < len(vehicles)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/vehicles"), expected)
