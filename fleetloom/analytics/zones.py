"""Restricted zone analytics: traffic, dwell time and overlapping zones.

These functions take raw readings, so that IDs and timestamps are parsed only for rows inside a zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.analytics.movement import TRIP_GAP_SECONDS, build_trip_legs
from fleetloom.cleaning.telemetry import TIME_COLUMN, detect_burst_skew, usable_readings
from fleetloom.functions.geo import MAX_LONG, has_valid_position, in_bounding_box
from fleetloom.functions.rules import is_false_or_null
from fleetloom.operators.components import connected_components
from fleetloom.operators.geofence import BOUND_COLUMNS, BoxGrid
from fleetloom.operators.keyed import lookup_join
from fleetloom.operators.tracks import (
    collapse_runs,
    filter_near_anchors,
    with_neighbours,
)
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.storage.scratch import materialize

# A leg inside a zone for at most this long counts as touching the boundary, not as a crossing.
_MIN_CROSSING_SECONDS = 0.001


def summarize_zone_traffic(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Count readings and vehicles per zone, including zones with no traffic."""
    per_vehicle = (
        usable_readings(BoxGrid(zones).locate(raw), "zone_name")
        .groupBy("zone_name", "vin")
        .agg(
            F.count_distinct(TIME_COLUMN).alias("readings"),
            F.min(TIME_COLUMN).alias("first"),
            F.max(TIME_COLUMN).alias("last"),
        )
    )
    all_zones = zones.selectExpr("zone_name", "0L AS readings")
    return (
        per_vehicle.unionByName(all_zones, allowMissingColumns=True)
        .groupBy("zone_name")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("vin").alias("vehicles"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def zone_visits(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Group a vehicle's consecutive readings in a zone into visits, with the time of the next reading outside."""
    grid = BoxGrid(zones)
    skew = detect_burst_skew(raw)
    zone_readings = usable_readings(grid.locate(raw, "left_semi"))
    candidates = filter_near_anchors(
        usable_readings(raw), zone_readings, "vin", TIME_COLUMN, TRIP_GAP_SECONDS
    )
    track = with_neighbours(
        candidates.filter(has_valid_position()),
        "vin",
        TIME_COLUMN,
        ["lat", "long"],
        TRIP_GAP_SECONDS,
        skew,
    )
    is_visit_end = is_false_or_null(in_bounding_box("next.lat", "next.long"))
    visit_columns = {
        "opens": is_false_or_null(in_bounding_box("previous.lat", "previous.long")),
        "closes": is_visit_end,
        "left_at": F.when(is_visit_end, F.col(f"next.{TIME_COLUMN}")),
        "readings": F.lit(1),
    }
    flagged = grid.locate(track).withColumns(visit_columns)
    visits = collapse_runs(
        flagged,
        ["vin", "zone_name"],
        TIME_COLUMN,
        {"readings": F.sum, "left_at": F.max},
        skew,
    )
    return visits.withColumnsRenamed(
        {"run_start": "entered_at", "run_end": "last_inside_at"}
    )


def infer_zone_crossings(
    raw: DataFrame, zones: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find legs that cross a zone with both endpoints outside it, and estimate the time spent inside.

    Assumes straight-line travel at constant speed. GPS jumps and legs crossing the antimeridian are excluded.
    """
    legs = build_trip_legs(usable_readings(raw), detect_burst_skew(raw), policy)
    valid_legs = legs.filter(f"NOT is_jump AND abs(long - previous.long) <= {MAX_LONG}")
    bound_exprs = (
        f"{func}({axis}, previous.{axis}) AS {bound}_{axis}"
        for axis in ("lat", "long")
        for func, bound in (("least", "min"), ("greatest", "max"))
    )
    leg_boxes = valid_legs.selectExpr(
        "vin",
        "previous AS start",
        f"struct({TIME_COLUMN}, lat, long) AS end",
        "seconds",
        *bound_exprs,
    )

    def compute_edge_fractions(axis: str) -> list[Column]:
        """Return the fraction of the leg travelled at each zone edge on `axis`, or nulls if parallel to the edges."""
        start = F.col(f"other.start.{axis}")
        end = F.col(f"other.end.{axis}")
        return [
            F.try_divide(F.col(f"{bound}_{axis}") - start, end - start)
            for bound in ("min", "max")
        ]

    edge_fractions = [compute_edge_fractions(axis) for axis in ("lat", "long")]
    entry_fraction = F.greatest(
        F.lit(0), *(F.least(*fractions) for fractions in edge_fractions)
    )
    exit_fraction = F.least(
        F.lit(1), *(F.greatest(*fractions) for fractions in edge_fractions)
    )
    endpoints_outside = ~in_bounding_box(
        "other.start.lat", "other.start.long"
    ) & ~in_bounding_box("other.end.lat", "other.end.long")
    candidates = BoxGrid(zones).touching(leg_boxes).filter(endpoints_outside)
    return candidates.select(
        "other.vin",
        "zone_name",
        F.col(f"other.start.{TIME_COLUMN}").alias("leg_start"),
        F.col(f"other.end.{TIME_COLUMN}").alias("leg_end"),
        ((exit_fraction - entry_fraction) * F.col("other.seconds")).alias(
            "seconds_inside"
        ),
    ).filter(F.col("seconds_inside") > _MIN_CROSSING_SECONDS)


def group_overlapping_zones(zones: DataFrame) -> DataFrame:
    """Return each zone with its connected component and the number of other zones it intersects.

    Zones with identical bounds are collapsed into one weighted node, so duplicates don't multiply the edges.
    """
    boxes = materialize(
        zones.groupBy(*BOUND_COLUMNS).agg(
            F.min("zone_name").alias("node"), F.count("*").alias("zones")
        )
    )
    edges = materialize(
        BoxGrid(boxes)
        .touching(boxes)
        .selectExpr("node AS source", "other.node AS target", "other.zones AS touched")
    )
    neighbour_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.expr("sum(touched) - 1 AS neighbours")
    )
    members = boxes.join(connected_components(edges), "node")
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), F.sum("zones").alias("group_size")
    )
    enriched_boxes = lookup_join(
        members.join(neighbour_counts, "node"), groups, ["component"], "inner"
    )
    return lookup_join(zones, enriched_boxes, BOUND_COLUMNS, "inner").select(
        "zone_name", "group_name", "group_size", "neighbours"
    )
