"""Tests for ingesting source files into landing tables. The malformed files are synthetic."""

import json
import os

import pytest

from fleetloom.plans.intake import (
    IntakeError,
    get_processed_files,
    land_files,
    read_landed_feed,
)
from tests.support import collect_sorted_rows, stopped_before_commit

FEED = "maintenance_schedules"
HEADER = "vin,service_date,service_type\n"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def land(run, inbox, run_label="run", feed=FEED):
    return land_files(run.lake, feed, str(inbox), run_label)


def read_landed_rows(run, *columns, feed=FEED):
    """Return the given columns from the landing table, ordered by line_id."""
    return [
        tuple(row[1:])
        for row in sorted(
            collect_sorted_rows(
                read_landed_feed(run.lake, feed).rows, "line_id", *columns
            )
        )
    ]


def test_normalizes_headers_and_preserves_quoted_values(run, inbox):
    raw_header = "\N{BYTE ORDER MARK} Service_Type ,extra,VIN,service_date\r\n"
    (inbox / "a [1] 100%+.csv").write_text(
        raw_header + '"x, ""y""\r\nz\\",1, A ,\r\n,,,\r\n', encoding="utf-8"
    )
    (inbox / "b.CSV").write_text(HEADER + "B,2026-01-01,oil\n" * 2)
    (inbox / "notes.txt").write_text("not a delivery")
    (inbox / "folder.csv").mkdir()
    assert land(run, inbox) == ["a [1] 100%+.csv", "b.CSV"]
    rows = read_landed_rows(run, "source_file", "vin", "service_type")
    assert [
        (name, vin, service_type and service_type.replace("\r", ""))
        for name, vin, service_type in rows
    ] == [
        ("a [1] 100%+.csv", " A ", 'x, "y"\nz\\'),
        ("a [1] 100%+.csv", None, None),
        ("b.CSV", "B", "oil"),
        ("b.CSV", "B", "oil"),
    ]


def test_reingests_file_only_when_content_changes(run, inbox):
    first_file = inbox / "a.csv"
    second_file = inbox / "b.csv"
    first_file.write_text(HEADER + "A,,\nB,,\n")
    second_file.write_text(HEADER + "C,,\n")
    assert [land(run, inbox, "1"), land(run, inbox, "2")] == [["a.csv", "b.csv"], []]
    os.utime(second_file, (1, 1))
    first_file.write_text(HEADER + "B,,\nA,,\n")
    assert land(run, inbox, "3") == ["a.csv"]
    assert read_landed_rows(run, "vin") == [("B",), ("A",), ("C",)]
    first_file.write_text(HEADER)
    assert land(run, inbox, "4") == ["a.csv"] and read_landed_rows(run, "vin") == [
        ("C",)
    ]
    processed_files = get_processed_files(run.lake, FEED)
    loads_by_file = {
        name: (record["run"], record["loads"])
        for name, record in processed_files.items()
    }
    assert loads_by_file == {"a.csv": ("4", 3), "b.csv": ("1", 1)}


def test_invalid_file_stays_unprocessed_without_blocking_other_files(run, inbox):
    (inbox / "a.csv").write_text("vin,wrong\nA,1\n")
    (inbox / "b.csv").write_text(HEADER + "B,,\n")
    with pytest.raises(IntakeError, match="a.csv"):
        land(run, inbox)
    assert list(get_processed_files(run.lake, FEED)) == ["b.csv"]
    (inbox / "a.csv").write_text(HEADER + "A,,\n")
    assert land(run, inbox) == ["a.csv"] and read_landed_rows(run, "vin") == [
        ("A",),
        ("B",),
    ]


def test_ingests_part_files_as_one_source_once_success_marker_exists(run, inbox):
    for name in ("a.csv", "b.csv"):
        (inbox / name).mkdir()
        (inbox / name / "part-1.csv").write_text(HEADER + "C,,\n")
        (inbox / name / "part-0.csv").write_text(HEADER + "A,,\nB,,\n")
    (inbox / "a.csv" / "_SUCCESS").touch()
    assert land(run, inbox) == ["a.csv"]
    (inbox / "b.csv" / "_SUCCESS").touch()
    assert land(run, inbox) == ["b.csv"]
    assert read_landed_rows(run, "source_file", "vin") == [
        (name, vin) for name in ("a.csv", "b.csv") for vin in "ABC"
    ]


def test_detects_change_when_value_moves_to_empty_column(run, inbox):
    for line in ("A,,\n", ",A,\n\n"):
        (inbox / "a.csv").write_text(HEADER + line)
        assert land(run, inbox) == ["a.csv"]


def test_empty_inbox_succeeds_and_missing_inbox_raises(run, inbox):
    assert land(run, inbox) == []
    with pytest.raises(FileNotFoundError):
        land(run, inbox / "misspelt")


def test_retry_after_failure_before_commit_creates_no_duplicates(run, inbox):
    (inbox / "a.csv").write_text(HEADER + "A,,\n")
    with stopped_before_commit(run.lake.landing[FEED].path):
        land(run, inbox)
    assert land(run, inbox) == ["a.csv"] and read_landed_rows(run, "vin") == [("A",)]


def test_preserves_line_order_when_file_is_split_across_partitions(
    run, inbox, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (inbox / "a.csv").write_text(HEADER + "".join(f"{i},,\n" for i in range(600)))
    land(run, inbox)
    assert read_landed_rows(run, "vin") == [(str(i),) for i in range(600)]


def test_multiline_csv_is_not_split(run, inbox, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (inbox / "a.csv").write_text(
        HEADER + "".join(f'{i},,"one\ntwo"\n' for i in range(200))
    )
    land(run, inbox)
    assert read_landed_rows(run, "vin", "service_type") == [
        (str(i), "one\ntwo") for i in range(200)
    ]


def test_ingests_json_with_mixed_types_and_unknown_fields(run, inbox):
    records = [
        {" Zone_Name ": "A", "MIN_LAT": 34.05, "max_lat": "34.1x", "stray": {"a": 1}},
        {},
        {"zone_name": None, "priority": 3},
    ]
    (inbox / "a.json").write_text(json.dumps(records, indent=2))
    (inbox / "b.json").write_text('{"zone_name": "cut off", ')
    (inbox / "c.json").write_text('\n {"zone_name": "Зона"}', encoding="utf-8")
    with pytest.raises(IntakeError, match="b.json"):
        land(run, inbox, feed="restricted_zones")
    assert read_landed_rows(
        run, "zone_name", "min_lat", "max_lat", "priority", feed="restricted_zones"
    ) == [
        ("A", "34.05", "34.1x", None),
        (None, None, None, None),
        (None, None, None, "3"),
        ("Зона", None, None, None),
    ]


def test_long_header_is_not_truncated(run, inbox):
    (inbox / "a.csv").write_text("x" * 100_000 + "," + HEADER + "1,A,,oil\n")
    assert land(run, inbox) == ["a.csv"] and read_landed_rows(
        run, "vin", "service_type"
    ) == [("A", "oil")]


@pytest.mark.parametrize(
    ("trust_file_times", "day"), [(False, "2026-04-01"), (True, "2026-03-01")]
)
def test_reingests_changed_file_with_same_size_and_mtime_unless_mtime_is_trusted(
    run, inbox, trust_file_times, day
):
    for month in ("03", "04"):
        (inbox / "a.csv").write_text(f"{HEADER}A,2026-{month}-01,\n")
        os.utime(inbox / "a.csv", (1000, 1000))
        land_files(run.lake, FEED, str(inbox), month, trust_file_times)
    assert read_landed_rows(run, "service_date") == [(day,)]
