"""Tests for the rejection reason assigned to each kind of invalid row. The corrupted values are synthetic."""

from fleetloom.cleaning import (
    assignments,
    fuel,
    maintenance,
    registry,
    telemetry,
    zones,
)
from fleetloom.functions.rules import REASON_COLUMN
from fleetloom.queries.lineage import RUN_TIME
from fleetloom.sources.schemas import READING_SCHEMA
from tests.support import make_feed_df, collect_sorted_rows

VIN = "AB123456"


def make_registry_df(spark):
    return spark.createDataFrame([(VIN,)], "vin string")


def assert_rejection_reasons(spark, feed, cases, build_quarantine):
    """Check the rejection reasons for one file. Each case is a row ending in its expected reason (None if valid)."""
    raw_df = make_feed_df(spark, feed, {"delivery": [case[:-1] for case in cases]})
    reasons_by_line = dict(
        collect_sorted_rows(build_quarantine(raw_df), "line_id", REASON_COLUMN)
    )
    assert [reasons_by_line.get(line_id) for line_id in range(len(cases))] == [
        case[-1] for case in cases
    ]


def test_zone_rejection_reasons(spark):
    def make_zone_case(name, reason, bounds="34.05 34.1 -118.25 -118.2"):
        return name, *bounds.split(), None, None, reason

    cases = [
        make_zone_case("Harbour", None),
        make_zone_case(" same-box_2 ", None),
        make_zone_case("HARBOUR", "Duplicate Zone Name"),
        make_zone_case(None, "Invalid/Missing Name"),
        make_zone_case(None, "Duplicate Zone Name"),
        make_zone_case("NULL", "Invalid/Missing Name"),
        make_zone_case(
            "", "Invalid/Missing Name | Special characters/Unicode not allowed"
        ),
        make_zone_case("Гавань", "Special characters/Unicode not allowed"),
        make_zone_case("x" * 100, None),
        make_zone_case(
            "x " * 51, "Name too long | Special characters/Unicode not allowed"
        ),
        make_zone_case("Lettered", "Latitude missing/non-numeric", "34N 35 1 2"),
        make_zone_case("Endless", "Longitude missing/non-numeric", "34 35 1 Infinity"),
        make_zone_case(
            "Beyond", "Lat out of bounds | Long out of bounds", "34 90.1 -181 2"
        ),
        make_zone_case("Inverted", "Lat Inverted/Zero-Area", "35 34 1 2"),
        make_zone_case(
            "Nowhere",
            "Lat Inverted/Zero-Area | Long Inverted/Zero-Area | Null Island Suspicion",
            "0 0 0 0",
        ),
        make_zone_case("Belt", None, "-85 85 -180 180"),
        make_zone_case("Everywhere", "Global-scale zone suspicious", "-90 90 -180 180"),
    ]

    def build_quarantine(raw_df):
        return zones.zones_quarantine(raw_df, zones.validate_zones(raw_df))

    assert_rejection_reasons(spark, "restricted_zones", cases, build_quarantine)


def test_registry_rejection_reasons(spark):
    cases = [
        (VIN, "Van", "diesel", "14.5 kmpl", "2000", None),
        ("AB000001", "VAN", "Diesel", "n/a", "2026", None),
        ("AB000002", "Van", None, "50", "2020", None),
        (VIN, "Van", "Diesel", "14.5", "2020", "Duplicate VIN in file"),
        (None, "Van", "Diesel", "14.5", "2020", "VIN missing"),
        ("AB12345", None, "Diesel", "14.5", "2020", "VIN length error | Model missing"),
        (
            "AB000003",
            "Bus",
            "Diesel",
            None,
            "2027",
            "KMPL not found in history/file | Year range error",
        ),
        (
            "AB000004",
            "Cart",
            "Coal",
            "50.1",
            "2020",
            "Invalid KMPL range | Unsupported Fuel Type",
        ),
        ("AB000005", "123", "Diesel", "9", "2020", "Model is numeric"),
        (
            "AB000006",
            "Größe",
            "Diesel",
            "9",
            "2020",
            "Model contains non-ASCII characters",
        ),
        ("AB000007", "Unknown", "Diesel", "9", "2020", "Model invalid or too long"),
        (
            "ab000008",
            "Van",
            "Diesel",
            "9",
            "2020",
            "VIN must contain both letters and numbers",
        ),
        (
            "AAAAAAAA",
            "Van",
            None,
            "9",
            "2020",
            "VIN all same characters | VIN must contain both letters and numbers",
        ),
    ]

    def build_quarantine(raw_df):
        return registry.registry_quarantine(
            raw_df, registry.validate_registry(raw_df, RUN_TIME)
        )

    assert_rejection_reasons(spark, "vehicle_registry", cases, build_quarantine)


def test_assignment_rejection_reasons(spark):
    lower_rate_reason = "Duplicate VIN Interval – Lower Rate Driver Rejected"
    cases = [
        (VIN, "DRV_0001", "946684800", "1000000000", "300", None, None),
        (VIN.lower(), "DRV_10002", "1000000000.5", "1100000000", "100000", None, None),
        (
            "SHORT",
            "DRV_12",
            "1000000000",
            None,
            "500",
            None,
            "Invalid VIN | Invalid Driver ID",
        ),
        (
            VIN,
            "DRV_0003",
            "946684799",
            None,
            "299,99",
            None,
            "Invalid Start Time | Rate Out of Range",
        ),
        (
            "ZZ999999",
            "DRV_0003",
            "1000000000",
            None,
            "500",
            None,
            "VIN Not Found in Vehicle Registry",
        ),
        (VIN, "DRV_0004", "1099999999", "1200000000", "500", None, lower_rate_reason),
        (VIN, "DRV_0005", "1199999999", "1300000000", "400", None, lower_rate_reason),
        (
            VIN,
            "DRV_0006",
            "1400000000",
            "1400000000",
            "500",
            None,
            "End Date before Start after SCD2 alignment",
        ),
    ]

    def build_quarantine(raw_df):
        return assignments.assignment_quarantine(
            raw_df, assignments.validate_assignments(raw_df, make_registry_df(spark))
        )

    assert_rejection_reasons(spark, "vehicle_assignment", cases, build_quarantine)


def test_fuel_rejection_reasons(spark):
    cases = [
        ("TXN_0000001", VIN, "1", "2000000", "2026-01-01 10:00:00", None),
        ("TXN_0000002", VIN, "12,5", "100", "2026-01-01 11:00:00", None),
        (
            "TXN_0000002",
            VIN,
            "12,5",
            "100",
            "2026-01-01 11:30:00",
            "Duplicate Transaction ID",
        ),
        (
            "TXN_3",
            VIN,
            "10",
            "0",
            "2026-01-01 12:00:00",
            "Invalid TXN_ID | Odometer out of range",
        ),
        ("TXN_0000004", VIN, "10", "100", "2026-01-01 12:59:59", "Refuel gap < 60min"),
        (
            "TXN_0000005",
            VIN,
            "52000",
            "40",
            "2026-01-02",
            "Fuel out of range | Potential Fuel/Odo Swap",
        ),
        (
            "TXN_0000006",
            "none",
            "10",
            "100",
            "2030-01-01",
            "Invalid VIN | Invalid Timestamp",
        ),
        (
            "TXN_0000007",
            "ZZ999999",
            "10",
            "100",
            "2026-01-03",
            "VIN Not Found in Vehicle Registry",
        ),
    ]

    def build_quarantine(raw_df):
        return fuel.fuel_quarantine(
            raw_df, fuel.validate_fuel(raw_df, make_registry_df(spark))
        )

    assert_rejection_reasons(spark, "fuel_transactions", cases, build_quarantine)


def test_maintenance_rejection_reasons(spark):
    annual_limit_reason = "Exceeds 12 services/year"
    cases = [
        *((VIN, f"2024-{month:02d}-01", "Oil Change", None) for month in range(1, 13)),
        (VIN, "2024-01-01 09:00:00", "oil  change!", None),
        *(
            (VIN, f"2025-{month:02d}-01", "Oil Change", annual_limit_reason)
            for month in range(1, 13)
        ),
        (
            VIN,
            "2025-01-01",
            "AC Service",
            f"Invalid Service Type | {annual_limit_reason}",
        ),
        ("00000000", "2017-12-31", "Oil Change", "Invalid VIN | Invalid Service Date"),
    ]

    def build_quarantine(raw_df):
        return maintenance.maintenance_quarantine(
            raw_df, maintenance.validate_maintenance(raw_df)
        )

    assert_rejection_reasons(spark, "maintenance_schedules", cases, build_quarantine)


def test_telemetry_rejection_reason_is_first_failed_rule(spark):
    cases = {
        (" ab123456", "drv_1", 200, -90.0, 180.0, "2026-01-01"): None,
        (VIN, "DRV_1", None, None, None, "2026-01-01"): None,
        (None, None, None, None, None, None): "VIN_NULL",
        ("", None, None, None, None, None): "VIN_INVALID",
        (VIN, None, 201, None, None, None): "DRIVER_NULL",
        (VIN, " DRV_1", 201, None, None, None): "DRIVER_INVALID",
        (VIN, "DRV_1", 201, None, None, "no fix"): "TIMESTAMP_INVALID",
        (VIN, "DRV_1", 201, 91.0, None, "2026-01-01"): "SPEED_INVALID",
        (VIN, "DRV_1", 0, float("nan"), 181.0, "2026-01-01"): "LAT_INVALID",
        (VIN, "DRV_1", 0, 0.0, -180.5, "2026-01-01"): "LONG_INVALID",
    }
    raw_df = spark.createDataFrame(
        [(line, *row) for line, row in enumerate(cases)], f"line int, {READING_SCHEMA}"
    )
    assert dict(
        collect_sorted_rows(telemetry.validate_format(raw_df), "line", REASON_COLUMN)
    ) == dict(enumerate(cases.values()))
