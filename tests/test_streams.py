"""Test that streaming jobs match their reference SQL regardless of batching, batch order or crashes."""

import random
from datetime import date

import pyarrow.compute
import pyarrow.parquet
import pytest

from fleetloom.analytics.quality import reconcile_row_counts
from fleetloom.queries.lineage import Fleet
from fleetloom.queries.streams import stream_reading_dedup, telemetry_stream_run
from fleetloom.sources.raw_tables import RawTables
from fleetloom.storage.tables import Table
from fleetloom.streaming import monitoring, refuelling, safety, tracking
from fleetloom.streaming.runner import StreamRun
from tests.awkward_tables import write_table
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_feed_df,
    collect_sorted_rows,
    rows_scanned,
    stopped_before_commit,
)


@pytest.fixture(scope="module")
def zones(spark, awkward):
    return Fleet(spark, awkward).zones


JOBS = {
    "stream_violation_alerts": (safety.ViolationAlerts, "telemetry"),
    "stream_monthly_strikes": (safety.MonthlyStrikes, "telemetry"),
    "stream_suspension_alerts": (safety.SuspensionAlerts, "telemetry"),
    "stream_speed_windows": (tracking.SpeedWindows, "telemetry"),
    "stream_last_position": (tracking.LastPositions, "telemetry"),
    "stream_driving_sessions": (tracking.DrivingSessions, "telemetry"),
    "stream_refuel_gap_alerts": (refuelling.RefuelGapAlerts, "fuel_transactions"),
    "stream_lateness_monitor": (monitoring.LatenessMonitor, "telemetry_messages"),
    "stream_quality_fanout": (monitoring.QualityFanout, "telemetry_messages"),
}


def assert_one_whole_row_per_reading(actual_df, candidates):
    value_columns = ["driver_id", "speed", "lat", "long"]
    rows = collect_sorted_rows(actual_df, "vin", "event_timestamp", *value_columns)
    assert sorted(row[:2] for row in rows) == sorted(
        set(collect_sorted_rows(candidates, "vin", "moment"))
    )
    assert set(map(repr, rows)) <= set(
        map(repr, collect_sorted_rows(candidates, "vin", "moment", *value_columns))
    )


def test_builtin_streams_deduplicate_readings_and_keep_rows_intact(spark, awkward):
    assert_one_whole_row_per_reading(
        stream_reading_dedup(spark, awkward),
        run_reference_query("usable_readings", awkward),
    )
    validation_results = run_reference_query("telemetry_verdicts", awkward)
    valid_readings = validation_results.filter(
        (pyarrow.compute.field("origin") == "topic")
        & pyarrow.compute.field("reason").is_null()
    )
    assert_one_whole_row_per_reading(
        telemetry_stream_run(spark, awkward), valid_readings
    )


def test_uncommitted_or_overwritten_transactions_do_not_trigger_alerts(
    spark, run, tmp_path
):
    landing_table = run.lake.landing["fuel_transactions"]
    job = refuelling.RefuelGapAlerts(spark, str(tmp_path / "out"))

    def ingest_transaction(file_name, minute):
        transaction = (
            f"TXN_{minute:07d}",
            "AB123456",
            "10",
            "100",
            f"2026-01-01 10:{minute}:00",
        )
        landing_table.replace_where(
            [file_name],
            make_feed_df(spark, "fuel_transactions", {file_name: [transaction]}),
        )

    ingest_transaction("a", 10)
    with stopped_before_commit(landing_table.path):
        ingest_transaction("b", 20)
    ingest_transaction("c", 30)
    ingest_transaction("c", 40)
    job.follow(
        landing_table, StreamRun(str(tmp_path / "checkpoint")), max_commits=2
    ).awaitTermination()
    assert collect_sorted_rows(
        job.current(), "transaction_id", "previous_transaction_id"
    ) == [("TXN_0000040", "TXN_0000010")]


def test_date_range_read_scans_only_matching_partitions(spark, awkward, tmp_path):
    job = tracking.SpeedWindows(spark, str(tmp_path / "out"))
    day = date(2026, 2, 1)
    job.start(
        RawTables(spark, awkward).stream("telemetry"),
        StreamRun(str(tmp_path / "checkpoint")),
    ).awaitTermination()
    expected = [
        row
        for row in collect_sorted_rows(
            run_reference_query("stream_speed_windows", awkward)
        )
        if row[1].date() == day
    ]
    with rows_scanned(spark) as scanned_row_counts:
        assert_same_rows(job.current(day, day), expected)
    assert scanned_row_counts == [len(expected)] != [0]
