"""Test the grid join, interval join and track operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetloom.analytics.movement import find_speeding_episodes
from fleetloom.cleaning.telemetry import detect_burst_skew
from fleetloom.operators.geofence import BoxGrid
from fleetloom.operators.intervals import with_interval
from fleetloom.operators.tracks import (
    collapse_runs,
    merge_sessions,
    filter_near_anchors,
    find_nearest_in_time,
    with_neighbours,
)
from fleetloom.sources.schemas import READING_SCHEMA
from tests.support import assert_same_rows, collect_sorted_rows, utc

BOXES_SCHEMA = (
    "name int, min_lat double, max_lat double, min_long double, max_long double"
)
BOUNDARY_COORDINATES = [-90.0, -1.0, -1e-9, 0.0, 0.25, 0.3, 1.0, 90.0]

# Test timestamps span the Unix epoch because floor and truncation differ for negative values.
EPOCH = utc("1970-01-01")


def seconds_after_epoch(seconds):
    return EPOCH + timedelta(seconds=seconds)


def make_random_boxes(edges):
    rng = random.Random(4)
    return [
        (name, *sorted(rng.sample(edges, 2)), *sorted(rng.sample(edges, 2)))
        for name in range(25)
    ]


@pytest.mark.parametrize(
    "edges",
    [BOUNDARY_COORDINATES, BOUNDARY_COORDINATES[1:-1]],
    ids=["huge boxes", "small boxes"],
)
def test_grid_join_handles_boundary_and_invalid_coordinates(spark, edges):
    boxes = make_random_boxes(edges)
    coords = [*BOUNDARY_COORDINATES, None, float("nan"), 1e300]
    points = [
        (point_id, *point)
        for point_id, point in enumerate(
            (lat, long) for lat in coords for long in coords
        )
    ]
    expected = []
    for point_id, lat, long in points:
        has_coords = lat is not None and long is not None
        matching_boxes = [
            box[0]
            for box in boxes
            if has_coords and box[1] <= lat <= box[2] and box[3] <= long <= box[4]
        ]
        expected += [(point_id, name) for name in matching_boxes or [None]]
    points_df = spark.createDataFrame(points, "number int, lat double, long double")
    joined_df = BoxGrid(spark.createDataFrame(boxes, BOXES_SCHEMA)).locate(
        points_df, "left"
    )
    assert_same_rows(joined_df.select("number", "name"), expected)
    assert "NestedLoop" not in joined_df._jdf.queryExecution().executedPlan().toString()


def make_skewed_boxes():
    """Generate many small bounding boxes on both sides of the equator, overlaid by a few very large ones."""
    rng = random.Random(8)
    corners = [
        (rng.randrange(-99, 99) / 512, rng.randrange(-99, 99) / 512) for _ in range(150)
    ]
    small_boxes = [
        (100 + name, lat, lat + 1 / 64, long, long + 1 / 64)
        for name, (lat, long) in enumerate(corners)
    ]
    return make_random_boxes(BOUNDARY_COORDINATES)[:3] + small_boxes


def test_grid_join_handles_mixed_box_sizes(spark, either_path):
    boxes = make_skewed_boxes()
    points = list(
        {(lat, long) for box in boxes for lat in box[1:3] for long in box[3:]}
    )
    expected = [
        (lat, long, name)
        for lat, long in points
        for name, south, north, west, east in boxes
        if south <= lat <= north and west <= long <= east
    ]
    joined_df = BoxGrid(spark.createDataFrame(boxes, BOXES_SCHEMA)).locate(
        spark.createDataFrame(points, ["lat", "long"])
    )
    assert_same_rows(joined_df.select("lat", "long", "name"), expected)


@pytest.mark.parametrize(
    "boxes",
    [make_random_boxes(BOUNDARY_COORDINATES[1:-1]), make_skewed_boxes()],
    ids=["shared edges", "crowded depot"],
)
def test_intersecting_boxes_are_returned_without_duplicates(spark, boxes):
    lat_overlaps = [
        (a, b) for a in boxes for b in boxes if a[1] <= b[2] and b[1] <= a[2]
    ]
    expected = [(a[0], b[0]) for a, b in lat_overlaps if a[3] <= b[4] and b[3] <= a[4]]
    boxes_df = spark.createDataFrame(boxes, BOXES_SCHEMA)
    assert_same_rows(
        BoxGrid(boxes_df).touching(boxes_df).selectExpr("name", "other.name AS other"),
        expected,
    )


@pytest.mark.parametrize("end_included", [False, True])
def test_interval_join_matches_events_to_containing_interval(
    spark, either_path, end_included
):
    intervals = [("many", start, start + 2) for start in range(0, 40, 3)] + [
        ("few", 2, 5),
        ("few", 9, None),
    ]
    events = [
        (key, second)
        for key in ("many", "few", "none", None)
        for second in [None, *range(-1, 45)]
    ] * 2

    def find_interval_start(key, second):
        for interval_key, start, end in intervals:
            if (
                interval_key == key
                and second is not None
                and start <= second
                and (end is None or second < end + end_included)
            ):
                return start
        return None

    interval_rows = [
        (key, start, seconds_after_epoch(start), end and seconds_after_epoch(end))
        for key, start, end in intervals
    ]
    joined_df = with_interval(
        spark.createDataFrame(events, "key string, second int").withColumn(
            "time", F.timestamp_seconds("second")
        ),
        spark.createDataFrame(
            interval_rows,
            "key string, name int, start_date timestamp, end_date timestamp",
        ),
        ["key"],
        "time",
        "term",
        end_included,
    )
    assert_same_rows(
        joined_df.select("key", "second", "term.name"),
        [(*event, find_interval_start(*event)) for event in events],
    )


def make_random_seconds(count, seed):
    return sorted(random.Random(seed).sample(range(-1500, 1500, 5), count))


def make_track_df(spark, seconds):
    df = spark.createDataFrame(
        [("key", second) for second in seconds], "key string, second long"
    )
    return df.withColumn("time", F.timestamp_seconds("second"))


def test_neighbours_are_found_across_time_blocks(spark, either_path):
    seconds = make_random_seconds(400, seed=1)

    def get_neighbour_within_gap(second, neighbour):
        return (
            neighbour
            if neighbour is not None and abs(neighbour - second) <= 10
            else None
        )

    triples = zip([None, *seconds], seconds, [*seconds[1:], None], strict=False)
    expected = [
        (
            second,
            get_neighbour_within_gap(second, before),
            get_neighbour_within_gap(second, after),
        )
        for before, second, after in triples
    ]
    neighbours_df = with_neighbours(
        make_track_df(spark, seconds + seconds[::3]), "key", "time", ["second"], 10
    )
    assert_same_rows(
        neighbours_df.selectExpr("second", "previous.second AS a", "next.second AS b"),
        expected,
    )


def test_filter_near_anchors_keeps_all_rows_within_tolerance(spark, either_path):
    seconds = make_random_seconds(500, seed=6)
    anchors = make_random_seconds(20, seed=7)
    duplicates = [anchors[0]] * 100
    filtered_df = filter_near_anchors(
        make_track_df(spark, seconds + duplicates),
        make_track_df(spark, anchors),
        "key",
        "time",
        10,
    )
    expected_counts = Counter(
        (second,)
        for second in seconds + duplicates
        if any(abs(second - anchor) <= 10 for anchor in anchors)
    )
    actual_counts = Counter(collect_sorted_rows(filtered_df, "second"))
    assert (
        all(actual_counts[row] == count for row, count in expected_counts.items())
        and len(actual_counts) < len(seconds) / 2
    )


def reference_sessions(seconds, max_gap):
    sessions = []
    for second in seconds:
        if sessions and second - sessions[-1][-1] <= max_gap:
            sessions[-1].append(second)
        else:
            sessions.append([second])
    return sessions


def test_runs_are_merged_across_time_blocks(spark, either_path):
    runs = reference_sessions(make_random_seconds(450, seed=2), 10)
    rows = [
        ("key", seconds_after_epoch(second), second == run[0], second == run[-1], 1)
        for run in runs
        for second in run
    ]
    flagged_df = spark.createDataFrame(
        rows, "key string, time timestamp, opens boolean, closes boolean, size int"
    )
    collapsed_df = collapse_runs(
        flagged_df, ["key"], "time", {"size": F.sum}, block_seconds=30
    )
    result_df = collapsed_df.selectExpr(
        "unix_seconds(run_start)", "unix_seconds(run_end)", "size"
    )
    assert_same_rows(result_df, [(run[0], run[-1], len(run)) for run in runs])


def test_burst_within_one_time_block_is_split_into_slices(spark, tiny_limits):
    speeds = [150 if micros % 7 < 3 else 50 for micros in range(350)]
    rows = [
        ("AB123456", None, speed, 1.0, 1.0, f"1970-01-01 00:00:00.{micros:06d}")
        for micros, speed in enumerate(speeds)
    ]
    raw_df = spark.createDataFrame(rows, READING_SCHEMA)
    assert detect_burst_skew(raw_df).slices > 10
    episodes_df = find_speeding_episodes(raw_df).selectExpr(
        "unix_micros(episode_start)", "unix_micros(episode_end)", "readings"
    )
    assert_same_rows(
        episodes_df, [(micros, micros + 2, 3) for micros in range(0, 350, 7)]
    )


def test_merging_interleaved_partial_sessions_matches_full_sessionization(spark):
    seconds = make_random_seconds(300, seed=3)

    def sessionize(df):
        return merge_sessions(df, ["key"], "start", "end", 20, {"size": F.sum})

    session_exprs = ["key", "time AS start", "time AS end", "1 AS size"]
    partial_dfs = [
        sessionize(make_track_df(spark, seconds[offset::2]).selectExpr(*session_exprs))
        for offset in (0, 1)
    ]
    result_df = sessionize(partial_dfs[0].union(partial_dfs[1])).selectExpr(
        "unix_seconds(start)", "unix_seconds(end)", "size"
    )
    assert_same_rows(
        result_df,
        [
            (session[0], session[-1], len(session))
            for session in reference_sessions(seconds, 20)
        ],
    )


def test_nearest_in_time_prefers_earlier_on_ties_and_respects_max_gap(
    spark, either_path
):
    facts = make_random_seconds(120, seed=4)
    probes = make_random_seconds(300, seed=5)
    nearest_facts = [
        min(facts, key=lambda fact: (abs(fact - probe), fact)) for probe in probes
    ]
    pairs = zip(probes, nearest_facts, strict=True)
    expected = [
        (probe, fact if abs(fact - probe) <= 10 else None) for probe, fact in pairs
    ]
    result_df = find_nearest_in_time(
        make_track_df(spark, probes * 2), make_track_df(spark, facts), "key", "time", 10
    )
    assert_same_rows(
        result_df.selectExpr("unix_seconds(time)", "nearest.second"), expected
    )
