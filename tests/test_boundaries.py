"""Boundary condition tests with hand-calculated expected results."""

import json
from datetime import date, datetime, timedelta

import pytest

from fleetloom.queries.catalog import QUERIES
from tests.awkward_tables import write_empty_tables, write_table
from tests.support import assert_same_rows, utc

VAN = "VAN00001"
TRUCK = "TRUCK002"
BUS = "BUS00003"
NOON = datetime(2026, 3, 2, 12)
KM_PER_DEGREE = 111.19492664455873


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on three registered vehicles and the given raw rows. Each feed row starts with its file name."""

    def run_query(name, telemetry=(), messages=(), **feeds):
        write_empty_tables(tmp_path)
        write_table(tmp_path, "telemetry", telemetry)
        write_table(
            tmp_path,
            "telemetry_messages",
            [(offset, 0, None, text) for offset, text in enumerate(messages)],
        )
        feeds["vehicle_registry"] = [
            ("r", vin, "Alpha", "Diesel", "10", "2020") for vin in (VAN, TRUCK, BUS)
        ]
        for feed, rows in feeds.items():
            write_table(
                tmp_path, feed, [(line_id, *row) for line_id, row in enumerate(rows)]
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def reading(seconds, lat=0.0, long=0.0, vin=VAN, speed=50):
    return vin, "DRV_0001", speed, lat, long, str(seconds_after_noon(seconds))


def march_date(day):
    return day and datetime(2026, 3, day)


def make_assignment_row(vin, driver_number, start_day, end_day, rate=500, file="a"):
    start, end = (
        day and str(int(utc(str(march_date(day))).timestamp()))
        for day in (start_day, end_day)
    )
    return file, vin, f"DRV_000{driver_number}", start, end, str(rate), "North"


def test_gap_of_exactly_fifteen_minutes_does_not_split_trip(answer):
    trips_df = answer(
        "vehicle_trips",
        [reading(0), reading(900), reading(900, speed=70), reading(1800.000001)],
    )
    assert_same_rows(
        trips_df,
        [
            (VAN, seconds_after_noon(0), seconds_after_noon(900), 2, 70),
            (
                VAN,
                seconds_after_noon(1800.000001),
                seconds_after_noon(1800.000001),
                1,
                50,
            ),
        ],
    )


def test_gps_jump_requires_both_distance_and_speed_thresholds(answer):
    # Legs in order: 0.89 km in a second, 111 km in a minute, 11 km at 199 km/h, 11 km at 200.2 km/h, and a long gap.
    lat_by_second = {0: 0.0, 1: 0.008, 61: 1.008, 262: 1.108, 462: 1.208, 1363: 1.308}
    daily_distance_df = answer(
        "daily_vehicle_distance",
        [reading(seconds, lat) for seconds, lat in lat_by_second.items()],
    )
    assert_same_rows(
        daily_distance_df, [(VAN, NOON.date(), 6, 2, 0.108 * KM_PER_DEGREE)]
    )


def test_double_bookings_ignore_adjacent_assignments_and_merge_adjacent_overlaps(
    answer,
):
    adjacent = [make_assignment_row(VAN, 1, 1, 3), make_assignment_row(TRUCK, 1, 3, 5)]
    overlapping = [
        make_assignment_row(VAN, 2, 3, 20),
        make_assignment_row(TRUCK, 2, 5, 8),
        make_assignment_row(BUS, 2, 8, 10),
    ]
    bookings_df = answer(
        "driver_double_bookings", vehicle_assignment=adjacent + overlapping
    )
    assert_same_rows(bookings_df, [("DRV_0002", march_date(5), march_date(10), 2)])


def test_next_assignment_closes_extends_or_shortens_previous(answer):
    rows = [
        make_assignment_row(VAN, 1, 1, None),
        make_assignment_row(VAN, 2, 3, 4),
        make_assignment_row(VAN, 3, 6, 12),
        make_assignment_row(VAN, 4, 9, 15),
        make_assignment_row(VAN, 5, 15, 20),
    ]
    adjustments_df = answer("assignment_end_adjustments", vehicle_assignment=rows)
    assert_same_rows(
        adjustments_df.select("start_date", "adjustment", "days", "pay_effect"),
        [
            (march_date(1), "CLOSED", None, None),
            (march_date(3), "EXTENDED", 2, 1000.0),
            (march_date(6), "SHORTENED", -3, -1500.0),
        ],
    )


def test_service_on_run_date_is_upcoming_and_fuel_on_last_service_date_is_excluded(
    answer,
):
    visits = [
        ("m", VAN, day, "Oil Change")
        for day in ("2026-05-01", "2026-05-01", "2026-05-21", "2026-06-01")
    ]
    liters_by_time = {
        "2026-05-21 23:59:59": "1",
        "2026-05-22 00:00:00": "20",
        "2026-06-01 00:00:00": "300",
    }
    fuel_rows = [
        ("f", "TXN_0000001", VAN, liters, "100", time)
        for time, liters in liters_by_time.items()
    ]
    status_df = answer(
        "vehicle_service_status",
        maintenance_schedules=visits,
        fuel_transactions=fuel_rows * 2,
    )
    assert_same_rows(
        status_df, [(VAN, 2, date(2026, 5, 21), date(2026, 6, 1), 20.0, 20.0)]
    )


def test_driver_is_flagged_only_if_two_vehicles_move_in_same_window(answer):
    rows = [
        reading(0),
        reading(299, vin=TRUCK),
        reading(300, vin=BUS),
        reading(301, speed=0),
        reading(600),
    ]
    assert_same_rows(
        answer("drivers_in_two_vehicles", rows), [("DRV_0001", NOON.date(), 1, 2, NOON)]
    )


def test_unseen_crossings_exclude_legs_ending_in_zone_or_touching_corner(answer):
    def make_leg(vin, *endpoints):
        return [
            reading(400 * step, 10 + y / 64, 10 + x / 64, vin)
            for step, (y, x) in enumerate(endpoints)
        ]

    zone = ("z", "Yard", *(str(10 + bound / 64) for bound in (1, 2, 1, 2)), None, None)
    rows = (
        make_leg("DIAGONAL", (4, 4), (0, 0))
        + make_leg("ONEDGE01", (1, 0), (1, 5))
        + make_leg("CORNER01", (0, 2), (2, 0))
    )
    rows += make_leg("ENDSIN01", (0, 0), (2, 2)) + make_leg(
        "JUMPING1", (0, 0), (64, 64)
    )
    crossings_df = answer("unseen_zone_crossings", rows * 2, restricted_zones=[zone])
    assert_same_rows(
        crossings_df,
        [
            ("DIAGONAL", "Yard", NOON, seconds_after_noon(400), 100.0),
            ("ONEDGE01", "Yard", NOON, seconds_after_noon(400), 80.0),
        ],
    )
