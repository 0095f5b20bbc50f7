"""Tests for the business rules covering pay, suspensions, assignment history and fuel audit flags."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from fleetloom.analytics import fleet, fuel_audit, payroll, strikes
from fleetloom.analytics.calendar import build_date_dimension
from fleetloom.cleaning import assignments, maintenance, registry, zones
from fleetloom.cleaning.telemetry import validate_telemetry, telemetry_quarantine
from fleetloom.functions.rules import REASON_COLUMN
from fleetloom.policy import DEFAULT_POLICY
from fleetloom.queries.lineage import RUN_TIME
from fleetloom.sources.schemas import READING_SCHEMA
from tests.support import assert_same_rows, make_feed_df, collect_sorted_rows, utc

VIN = "AB123456"
HISTORY_SCHEMA = "vin string, driver_id string, start_date timestamp, end_date timestamp, daily_rate double, region string"


def vehicles(spark, kmpl="10"):
    raw_df = make_feed_df(
        spark, "vehicle_registry", {"r.csv": [(VIN, "Model A", "Diesel", kmpl, "2020")]}
    )
    return registry.clean_registry(registry.validate_registry(raw_df, RUN_TIME))


def make_assignment_history(spark, *intervals):
    rows = [
        (f"VIN{i:05d}", "DRV_0001", utc(start), end and utc(end), rate, None)
        for i, (start, end, rate) in enumerate(intervals)
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def build_ledger(spark, strikes_by_day, policy=DEFAULT_POLICY):
    """Build a strike ledger from one reading per day, with one zone violation per strike."""
    rows = [
        ("DRV_0001", VIN, utc(day), date.fromisoformat(day), 0, 1, 1)
        for day in Counter(strikes_by_day).elements()
    ]
    schema = (
        "driver_id string, vin string, event_timestamp timestamp, violation_date date,"
        " speed_violation_flag int, zone_violation_flag int, strike_flag int"
    )
    return strikes.build_strike_ledger(spark.createDataFrame(rows, schema), policy)


def status_of(spark, history_df, strikes_by_day, policy=DEFAULT_POLICY):
    ledger_df = build_ledger(spark, strikes_by_day, policy)
    return payroll.compute_safety_status(
        payroll.pay_periods(ledger_df, history_df, RUN_TIME, policy)
    )


PAYROLL_COLUMNS = [
    "month",
    "base_rate",
    "strike_count",
    "total_deduction_amount",
    "current_adjusted_rate",
    "status",
]


def test_strikes_deduct_five_percent_of_daily_rate_and_reset_monthly(spark):
    status_df = status_of(
        spark,
        make_assignment_history(spark, ("2026-01-30", "2026-02-03", 1000.0)),
        {"2026-01-31": 9, "2026-02-01": 2},
    )
    assert collect_sorted_rows(status_df, *PAYROLL_COLUMNS) == [
        ("2026-01", 2000.0, 9, 450.0, 1550.0, "ACTIVE"),
        ("2026-02", 2000.0, 2, 100.0, 1900.0, "ACTIVE"),
    ]


def test_pay_stops_on_day_of_tenth_strike(spark):
    history_df = make_assignment_history(spark, ("2026-01-01", None, 1000.0))
    status_df = status_of(
        spark, history_df, {"2026-01-02": 4, "2026-01-03": 7, "2026-01-09": 5}
    )
    assert collect_sorted_rows(status_df, *PAYROLL_COLUMNS) == [
        ("2026-01", 2000.0, 11, 200.0, 1800.0, "SUSPENDED")
    ]


def test_deduction_is_capped_at_pay_and_rounds_half_up(spark):
    lenient_policy = replace(DEFAULT_POLICY, suspension_strikes=100)
    history_df = make_assignment_history(spark, ("2026-01-31", "2026-02-02", 300.1))
    status_df = status_of(
        spark, history_df, {"2026-01-31": 25, "2026-02-01": 1}, lenient_policy
    )
    assert collect_sorted_rows(
        status_df, "month", "total_deduction_amount", "current_adjusted_rate"
    ) == [
        ("2026-01", 300.1, 0.0),
        ("2026-02", 15.01, 285.1),
    ]


@pytest.mark.parametrize(("days", "paid_days"), [(3649, 3649), (3650, 0)])
def test_implausibly_long_assignments_are_unpaid(spark, days, paid_days):
    history_df = make_assignment_history(
        spark, (str(RUN_TIME.date() - timedelta(days=days)), None, 300.0)
    )
    assert (
        payroll.compute_daily_pay(
            payroll.pay_periods(build_ledger(spark, {}), history_df, RUN_TIME)
        ).count()
        == paid_days
    )


def test_suspension_on_first_of_month_appears_only_in_register(spark):
    history_df = make_assignment_history(spark, ("2026-01-30", None, 500.0))
    strikes_by_day = {"2026-02-01": 10}
    ledger_df = build_ledger(spark, strikes_by_day)
    status_df = status_of(spark, history_df, strikes_by_day)
    assert collect_sorted_rows(status_df, "month", "status") == [("2026-01", "ACTIVE")]
    register_df = payroll.build_suspension_register(
        ledger_df, payroll.shown_as_suspended(status_df)
    )
    assert collect_sorted_rows(register_df, "suspended_on", "shown_in_status") == [
        (date(2026, 2, 1), False)
    ]
    assert payroll.find_drivers_paid_in_suspension_month(
        ledger_df, history_df, RUN_TIME
    ).isEmpty()
    assets_from_status_df = fleet.asset_history(
        history_df, payroll.shown_as_suspended(status_df), RUN_TIME
    )
    assets_from_register_df = fleet.asset_history(
        history_df, strikes.get_suspensions(ledger_df), RUN_TIME
    )
    assert collect_sorted_rows(assets_from_status_df, "end_date", "status") == [
        (None, "IN-TRANSIT")
    ]
    assert collect_sorted_rows(assets_from_register_df, "end_date", "status") == [
        (datetime(2026, 6, 1), "ARCHIVED")
    ]
    assert collect_sorted_rows(
        fleet.find_suspended_open_assignments(
            assets_from_status_df, strikes.get_suspensions(ledger_df)
        )
    ) == [("DRV_0001", "VIN00000", datetime(2026, 1, 30), date(2026, 2, 1))]
    assert fleet.find_suspended_open_assignments(
        assets_from_register_df, strikes.get_suspensions(ledger_df)
    ).isEmpty()


def test_overlapping_zones_can_count_as_one_strike(spark):
    ledger_df = build_ledger(
        spark, {"2026-01-05": 12}, replace(DEFAULT_POLICY, strike_per_zone=False)
    )
    assert collect_sorted_rows(ledger_df, "daily_strikes", "suspended_on") == [
        (1, None)
    ]


def test_report_amounts_have_one_or_two_decimals(spark):
    amounts = {
        31000.0: "31000.0",
        1234.5: "1234.5",
        987.25: "987.25",
        0.0: "0.0",
        12345678.9: "12345678.9",
        None: "0",
    }
    schema = "driver_id string, month string, strike_count long, current_adjusted_rate double"
    status_df = spark.createDataFrame(
        [("DRV_1", "2026-01", 3, amount) for amount in amounts], schema
    )
    prefix = (
        "Driver ID: DRV_1\nMonth: 2026-01\nStrike Count: 3\nCurrent Adjusted Rate: "
    )
    expected = [(prefix + text,) for text in amounts.values()]
    assert_same_rows(
        payroll.render_monthly_reports(status_df).select("report_text"), expected
    )


def test_each_assignment_ends_when_next_starts(spark):
    def make_row(driver_id, year, rate="500"):
        return (
            VIN,
            driver_id,
            str(int(utc(f"{year}-01-01").timestamp())),
            None,
            rate,
            "North",
        )

    rows_by_file = {
        "a.csv": [make_row("DRV_0001", 2012)],
        "b.csv": [
            make_row("DRV_0002", 2013),
            make_row("DRV_0003", 2014),
            make_row("DRV_0004", 2015, rate="400"),
        ],
    }
    raw_df = make_feed_df(spark, "vehicle_assignment", rows_by_file)
    validated_df = assignments.validate_assignments(raw_df, vehicles(spark))
    assert collect_sorted_rows(
        assignments.assignment_history(validated_df), "driver_id", "end_date", "status"
    ) == [
        ("DRV_0001", datetime(2013, 1, 1), "ARCHIVED"),
        ("DRV_0002", datetime(2014, 1, 1), "ARCHIVED"),
        ("DRV_0003", None, "IN-TRANSIT"),
    ]
    assert collect_sorted_rows(
        assignments.assignment_quarantine(raw_df, validated_df),
        "driver_id",
        REASON_COLUMN,
    ) == [("DRV_0004", "Duplicate VIN Interval – Lower Rate Driver Rejected")]


def test_telemetry_accepts_both_drivers_at_handover_and_null_measurements(spark):
    intervals = [
        ("DRV_1", utc("2026-01-01"), utc("2026-01-02")),
        ("DRV_2", utc("2026-01-02"), None),
    ]
    history_df = spark.createDataFrame(
        [(VIN, *interval, 1.0, None) for interval in intervals], HISTORY_SCHEMA
    )
    handover = "2026-01-02"
    after_handover = "2026-01-02 00:00:01"
    rows = [
        (VIN, driver_id, None, None, None, time)
        for driver_id in ("drv_1", "DRV_2")
        for time in (handover, after_handover)
    ]
    quarantine_df = telemetry_quarantine(
        validate_telemetry(spark.createDataFrame(rows, READING_SCHEMA), history_df)
    )
    assert collect_sorted_rows(
        quarantine_df, "driver_id", "event_timestamp", REASON_COLUMN
    ) == [("drv_1", after_handover, "ASSIGNMENT_NOT_FOUND")]


def test_policy_can_allow_cng_and_ac_service_and_reject_small_zones(spark):
    policy = replace(
        DEFAULT_POLICY, fuel_types=("CNG",), refused_service_types=(), min_zone_area=0.5
    )
    registry_df = make_feed_df(
        spark, "vehicle_registry", {"r.csv": [(VIN, "Model A", "cng", "10", "2020")]}
    )
    maintenance_df = make_feed_df(
        spark, "maintenance_schedules", {"m.csv": [(VIN, "2026-01-05", "ac service")]}
    )
    zones_df = make_feed_df(
        spark,
        "restricted_zones",
        {"z.json": [("Tiny", "1", "1.5", "1", "1.5", None, None)]},
    )

    def get_rejection_reasons(policy):
        validated_dfs = [
            registry.validate_registry(registry_df, RUN_TIME, policy),
            maintenance.validate_maintenance(maintenance_df, policy),
            zones.validate_zones(zones_df, policy),
        ]
        return [df.first()[REASON_COLUMN] for df in validated_dfs]

    assert get_rejection_reasons(DEFAULT_POLICY) == [
        "Unsupported Fuel Type",
        "Invalid Service Type",
        None,
    ]
    assert get_rejection_reasons(policy) == [None, None, "Zone too small"]


def compute_audit_statuses(spark, fuel_rows, visits=(), policy=DEFAULT_POLICY):
    rows = [
        (line_id, VIN, 100.0, odometer, utc(day))
        for line_id, (day, odometer) in enumerate(fuel_rows)
    ]
    schema = "line_id long, vin string, fuel_liters double, odometer_reading double, timestamp timestamp"
    fuel_df = spark.createDataFrame(rows, schema)
    maintenance_rows = [(vin, date.fromisoformat(day)) for vin, day in visits]
    maintenance_df = spark.createDataFrame(
        maintenance_rows, "vin string, service_date date"
    )
    calendar_df = build_date_dimension(spark, date(2026, 3, 1), date(2026, 3, 31))
    audit_df = fuel_audit.fuel_efficiency_audit(
        fuel_df, vehicles(spark), maintenance_df, calendar_df, policy
    )
    return {
        audit_date.day: status
        for audit_date, status in collect_sorted_rows(audit_df, "audit_date", "status")
    }


def test_fuel_efficiency_exactly_twelve_percent_below_baseline_passes(spark):
    fuel_rows = [
        ("2026-03-02", 1000.0),
        ("2026-03-03", 1880.0),
        ("2026-03-04", 2759.99),
        ("2026-03-05", 5.0),
    ]
    assert compute_audit_statuses(spark, fuel_rows) == {3: "OK", 4: "FLAGGED"}


def test_weekend_day_is_audited_if_any_vehicle_has_maintenance(spark):
    fuel_rows = [(f"2026-03-{day:02d}", 1000.0 * day) for day in (6, 7, 8, 9, 10)]
    visits = [("OTHER001", "2026-03-07"), (VIN, "2026-03-09")]
    assert compute_audit_statuses(spark, fuel_rows, visits) == {7: "OK", 10: "OK"}
    assert compute_audit_statuses(
        spark, fuel_rows, visits, replace(DEFAULT_POLICY, skip_all_days_off=True)
    ) == {10: "OK"}
