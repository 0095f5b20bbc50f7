"""Telemetry analytics: trips, distances and speeding.

`raw` is the landed telemetry, and `readings` is the output of `usable_readings(raw)`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.cleaning.telemetry import (
    READING_KEY,
    TIME_COLUMN,
    detect_burst_skew,
    is_speeding,
    usable_readings,
    filter_valid_driver_ids,
    filter_by_min_speed,
)
from fleetloom.functions.geo import haversine_km, has_valid_position
from fleetloom.functions.rules import is_false_or_null
from fleetloom.functions.times import time_bucket, seconds_between
from fleetloom.operators.components import connected_components
from fleetloom.operators.skew import SkewProfile
from fleetloom.operators.tracks import (
    collapse_runs,
    merge_sessions,
    filter_near_anchors,
    with_neighbours,
)
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.storage.scratch import materialize

TRIP_GAP_SECONDS = 900

# A leg is treated as a GPS error if it exceeds this distance and implies an impossible speed.
_MAX_JITTER_KM = 1.0


def sessionize_trips(readings: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Sessionize each vehicle's deduplicated readings into trips, with an inactivity gap of `TRIP_GAP_SECONDS`."""
    valid_speed = F.when(F.col("speed").between(0, policy.max_speed), F.col("speed"))
    deduplicated = readings.groupBy(*READING_KEY).agg(
        F.max(valid_speed).alias("top_speed")
    )
    intervals = deduplicated.selectExpr(
        "vin",
        f"{TIME_COLUMN} AS trip_start",
        f"{TIME_COLUMN} AS trip_end",
        "1 AS readings",
        "top_speed",
    )
    aggregations = {"readings": F.sum, "top_speed": F.max}
    return merge_sessions(
        intervals, ["vin"], "trip_start", "trip_end", TRIP_GAP_SECONDS, aggregations
    )


def find_speeding_episodes(
    raw: DataFrame, max_gap_seconds: int = 300, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Group speeding readings into episodes, split by a non-speeding reading or a gap over `max_gap_seconds`."""
    readings = usable_readings(raw)
    skew = detect_burst_skew(raw)
    valid_readings = filter_by_min_speed(readings, 0, policy)
    candidates = filter_near_anchors(
        valid_readings,
        filter_by_min_speed(readings, policy.speed_limit + 1, policy),
        "vin",
        TIME_COLUMN,
        max_gap_seconds,
    )
    speeding = with_neighbours(
        candidates, "vin", TIME_COLUMN, ["speed"], max_gap_seconds, skew
    ).filter(is_speeding(policy))
    with_boundaries = speeding.withColumns(
        {
            "opens": is_false_or_null(F.col("previous.speed") > policy.speed_limit),
            "closes": is_false_or_null(F.col("next.speed") > policy.speed_limit),
            "readings": F.lit(1),
            "top_speed": F.col("speed"),
        }
    )
    aggregations = {"readings": F.sum, "top_speed": F.max, "speed": F.sum}
    return collapse_runs(
        with_boundaries, ["vin"], TIME_COLUMN, aggregations, skew
    ).selectExpr(
        "vin",
        "run_start AS episode_start",
        "run_end AS episode_end",
        "readings",
        "top_speed",
        "speed / readings AS mean_speed",
    )


def drivers_in_two_vehicles(
    readings: DataFrame, bucket_seconds: int = 300, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find days on which multiple moving vehicles report the same driver within one fixed time bucket."""
    moving = filter_by_min_speed(filter_valid_driver_ids(readings), 1, policy)
    buckets = moving.groupBy("driver_id", time_bucket(TIME_COLUMN, bucket_seconds)).agg(
        F.count_distinct("vin").alias("vehicles"), F.min(TIME_COLUMN).alias("first")
    )
    multi_vehicle_buckets = buckets.filter("vehicles > 1")
    return multi_vehicle_buckets.groupBy(
        "driver_id", F.to_date("first").alias("drive_date")
    ).agg(
        F.count("*").alias("periods"),
        F.max("vehicles").alias("most_vehicles"),
        F.min("first").alias("first_seen"),
    )


def build_trip_legs(
    readings: DataFrame, skew: SkewProfile, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Pair each valid position with the `previous` one in its trip and add `km`, `seconds` and `is_jump`."""
    paired = with_neighbours(
        readings.filter(has_valid_position()),
        "vin",
        TIME_COLUMN,
        ["lat", "long"],
        TRIP_GAP_SECONDS,
        skew,
    )
    legs = paired.withColumns(
        {
            "km": haversine_km("previous.lat", "previous.long", "lat", "long"),
            "seconds": seconds_between(f"previous.{TIME_COLUMN}", TIME_COLUMN),
        }
    )
    return legs.withColumn(
        "is_jump",
        F.expr(
            f"coalesce(km > {_MAX_JITTER_KM} AND km * 3600 > {policy.max_speed} * seconds, false)"
        ),
    )


def compute_daily_distance(
    raw: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute kilometres per vehicle and day. GPS jumps are counted but excluded from the distance."""
    by_vehicle_day = build_trip_legs(
        usable_readings(raw), detect_burst_skew(raw), policy
    ).groupBy("vin", F.to_date(TIME_COLUMN).alias("drive_date"))
    return by_vehicle_day.agg(
        F.count("*").alias("positions"),
        F.count_if("is_jump").alias("jumps"),
        F.expr("coalesce(sum(if(is_jump, 0, km)), 0) AS distance_km"),
    )


def find_speeding_hotspots(
    raw: DataFrame,
    cells_per_degree: int = 32,
    min_speeding: int = 2,
    min_percent: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Cluster adjacent grid cells with frequent speeding into hotspots, identified by minimum (`cell_y`, `cell_x`)."""
    row_stride = 1024 * cells_per_degree
    cells = (
        filter_by_min_speed(raw, 0, policy)
        .filter(has_valid_position())
        .groupBy(
            F.expr(f"int(floor(lat * {cells_per_degree})) AS cell_y"),
            F.expr(f"int(floor(long * {cells_per_degree})) AS cell_x"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_speeding(policy)).alias("speeding"),
        )
    )
    hotspot_cells = cells.filter(
        f"speeding >= {min_speeding} AND speeding * 100 >= readings * {min_percent}"
    )
    hotspot_cells = materialize(
        hotspot_cells.withColumn(
            "node", F.expr(f"bigint(cell_y) * {row_stride} + cell_x")
        )
    )
    # Link each cell to itself, its eastern neighbour and its three northern neighbours.
    offsets = F.lit([0, 1, row_stride - 1, row_stride, row_stride + 1])
    candidate_edges = hotspot_cells.select(
        "node", F.explode(offsets).alias("step")
    ).selectExpr("node AS source", "node + step AS target")
    edges = candidate_edges.join(
        hotspot_cells.selectExpr("node AS target"), "target", "left_semi"
    )
    by_component = hotspot_cells.join(connected_components(edges), "node").groupBy(
        "component"
    )
    return by_component.agg(
        F.min(F.struct("cell_y", "cell_x")).alias("least"),
        F.count("*").alias("cells"),
        F.sum("readings").alias("readings"),
        F.sum("speeding").alias("speeding_readings"),
    ).select("least.*", "cells", "readings", "speeding_readings")
