"""Suggest faster routes for past trips, using a road network inferred from fleet telemetry.

Positions are snapped to a grid. Two cells share an edge if a vehicle moved between them in consecutive
readings, and the observed speeds determine its travel time. Edges near a restricted zone are excluded.
Each search starts in the area around its origin and expands while a faster route could exist outside it.
Once an area exceeds the per-task edge limit, its routes fall back to a distributed search that
propagates paths across smaller areas with iterative joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.analytics.movement import build_trip_legs
from fleetloom.cleaning.telemetry import (
    READING_KEY,
    TIME_COLUMN,
    detect_burst_skew,
    usable_readings,
)
from fleetloom.functions.geo import MAX_LAT, MAX_LONG, haversine_km
from fleetloom.functions.times import seconds_between
from fleetloom.operators.geofence import BoxGrid
from fleetloom.operators.keyed import groups_larger_than, lookup_join, union_all
from fleetloom.operators.paths import (
    AREA_LINKS,
    cheapest_paths,
    cheapest_paths_by_joins,
    filter_connected_pairs,
)
from fleetloom.operators.skew import SkewProfile
from fleetloom.operators.tracks import collapse_runs
from fleetloom.policy import DEFAULT_POLICY, Policy
from fleetloom.storage.scratch import materialize

CELLS_PER_DEGREE = 64

_CELLS_PER_ROW = 2 * MAX_LONG * CELLS_PER_DEGREE + 1
_CELLS_PER_TILE = 32
# Cap each leg's weight at this duration: longer legs are weaker evidence of straight-line speed.
_FULL_WEIGHT_SECONDS = 300
# Smooth the estimates for rarely driven roads with a prior of one extra minute at this speed.
_PRIOR_KMH, _PRIOR_SECONDS = 50, 60

_ENDPOINT_COLUMNS = ["source", "target"]
_AREA_COLUMNS = ["origin_row", "origin_column"]


def get_cell_id(lat: str, long: str) -> Column:
    """Return the ID of the grid cell containing a position, in row-major order from the south-west."""
    row = F.floor((F.col(lat) + MAX_LAT) * CELLS_PER_DEGREE)
    return row * _CELLS_PER_ROW + F.floor((F.col(long) + MAX_LONG) * CELLS_PER_DEGREE)


def _get_row_and_column(cell_id: Column) -> tuple[Column, Column]:
    return F.floor(cell_id / _CELLS_PER_ROW), cell_id % _CELLS_PER_ROW


def _get_cell_centre(cell_id: Column) -> Column:
    row, column = _get_row_and_column(cell_id)
    lat = (row + 0.5) / CELLS_PER_DEGREE - MAX_LAT
    long = (column + 0.5) / CELLS_PER_DEGREE - MAX_LONG
    return F.struct(lat.alias("lat"), long.alias("long"))


def _get_tile_columns(cell_column: str, cells_per_tile: int) -> dict[str, Column]:
    """Return the row and column indices of the tile containing the cell, keyed by the area column names."""
    cell_indices = zip(
        _AREA_COLUMNS, _get_row_and_column(F.col(cell_column)), strict=True
    )
    return {name: F.floor(index / cells_per_tile) for name, index in cell_indices}


def build_road_network(
    legs_df: DataFrame, zones: BoxGrid, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build bidirectional edges that avoid restricted zones, with `km` and `seconds` between cell centres."""
    from_cell = get_cell_id("previous.lat", "previous.long")
    to_cell = get_cell_id("lat", "long")
    # Sum integer metres and milliseconds so the result is independent of row order.
    weight = f"least(1, {_FULL_WEIGHT_SECONDS} / seconds)"
    km = f"sum(bigint({weight} * km * 1000)) / 1000"
    hours = f"sum(bigint({weight} * seconds * 1000)) / 3600000"
    prior_hours = _PRIOR_SECONDS / 3600
    smoothed_kmh = f"({km} + {_PRIOR_KMH * prior_hours}D) / ({hours} + {prior_hours}D)"
    speeds_df = (
        legs_df.filter(F.col("is_sound") & (from_cell != to_cell))
        .groupBy(
            F.least(from_cell, to_cell).alias("source"),
            F.greatest(from_cell, to_cell).alias("target"),
        )
        .agg(F.expr(f"least({smoothed_kmh}, {policy.speed_limit}) AS kmh"))
    )
    roads_df = materialize(speeds_df).withColumns(
        {"a": _get_cell_centre(F.col("source")), "b": _get_cell_centre(F.col("target"))}
    )
    boxes_df = roads_df.selectExpr(
        *_ENDPOINT_COLUMNS,
        "least(a.lat, b.lat) AS min_lat",
        "greatest(a.lat, b.lat) AS max_lat",
        "least(a.long, b.long) AS min_long",
        "greatest(a.long, b.long) AS max_long",
    )
    restricted_df = zones.touching(boxes_df).select("other.source", "other.target")
    distance_km = haversine_km("a.lat", "a.long", "b.lat", "b.long")
    return (
        roads_df.join(restricted_df, _ENDPOINT_COLUMNS, "left_anti")
        .withColumn("km", distance_km)
        .selectExpr(
            "stack(2, source, target, target, source) AS (source, target)",
            "km",
            "km / kmh * 3600 AS seconds",
        )
    )


def _summarise_past_trips(
    legs_df: DataFrame, zones: BoxGrid, skew: SkewProfile
) -> DataFrame:
    """Compute each trip's endpoints, distance and duration from its valid legs, and flag zone entries."""
    movements_df = legs_df.selectExpr(
        *READING_KEY,
        "previous IS NULL AS opens",
        "next IS NULL AS closes",
        "if(is_sound, previous, NULL) AS origin",
        f"if(is_sound, struct({TIME_COLUMN}, lat, long), NULL) AS destination",
        "if(is_sound, km, 0) AS driven_km",
        "false AS entered_zone",
    )
    zone_entries_df = zones.locate(legs_df, "left_semi").selectExpr(
        *READING_KEY, "true AS entered_zone"
    )
    aggregations = {
        "origin": F.min,
        "destination": F.max,
        "driven_km": F.sum,
        "entered_zone": F.max,
    }
    trips_df = collapse_runs(
        union_all([movements_df, zone_entries_df]),
        ["vin"],
        TIME_COLUMN,
        aggregations,
        skew,
    )
    return trips_df.select(
        "vin",
        F.col("run_start").alias("trip_start"),
        "driven_km",
        seconds_between(f"origin.{TIME_COLUMN}", f"destination.{TIME_COLUMN}").alias(
            "driven_seconds"
        ),
        "entered_zone",
        get_cell_id("origin.lat", "origin.long").alias("source"),
        get_cell_id("destination.lat", "destination.long").alias("target"),
    ).filter("source != target")


def _replicate_edges_by_area(edges_df: DataFrame, cells_per_tile: int) -> DataFrame:
    """Replicate each edge to the nine areas containing its source. An area is a tile and its eight neighbours."""
    for name, index in _get_tile_columns("source", cells_per_tile).items():
        edges_df = edges_df.withColumn(
            name, F.explode(F.sequence(index - 1, index + 1))
        )
    tile_distance = F.greatest(
        *(
            F.abs(index - F.col(name))
            for name, index in _get_tile_columns("target", cells_per_tile).items()
        )
    )
    return edges_df.withColumn("leaves", tile_distance > 1)


def _find_oversized_areas(edges_df: DataFrame, cells_per_tile: int) -> DataFrame:
    return groups_larger_than(
        _replicate_edges_by_area(edges_df, cells_per_tile),
        _AREA_COLUMNS,
        AREA_LINKS.of(edges_df.sparkSession),
    )


def _search_around_origins(
    pairs_df: DataFrame, edges_df: DataFrame, cells_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Run a shortest-path search for each pair within the area around its origin.

    Return the search results and the pairs skipped because their area exceeds the per-task edge limit.
    """
    pairs_df = pairs_df.withColumns(_get_tile_columns("source", cells_per_tile))
    oversized_areas_df = materialize(_find_oversized_areas(edges_df, cells_per_tile))
    searchable_df, skipped_df = (
        lookup_join(pairs_df, oversized_areas_df, _AREA_COLUMNS, how)
        for how in ("left_anti", "left_semi")
    )
    paths_df = materialize(
        cheapest_paths(
            searchable_df,
            _replicate_edges_by_area(edges_df, cells_per_tile),
            _AREA_COLUMNS,
        )
    )
    return paths_df, skipped_df.select(*_ENDPOINT_COLUMNS)


def _search_across_areas(
    pairs_df: DataFrame, edges_df: DataFrame, cells_per_tile: int
) -> DataFrame:
    """Find shortest paths with iterative joins, first halving the tile size until each area fits in a task."""
    while (
        cells_per_tile > 1
        and not _find_oversized_areas(edges_df, cells_per_tile).isEmpty()
    ):
        cells_per_tile //= 2
    return cheapest_paths_by_joins(
        pairs_df,
        _replicate_edges_by_area(edges_df, cells_per_tile),
        _get_tile_columns("target", cells_per_tile),
    )


def find_fastest_routes(
    requested_pairs_df: DataFrame, roads_df: DataFrame
) -> DataFrame:
    """Return the fastest route, as a sequence of cell centres, for each distinct pair of connected cells.

    The tile size doubles on each iteration, and only pairs whose result could still change are searched again.
    """
    edges_df = materialize(
        roads_df.withColumnsRenamed({"seconds": "cost", "km": "length"})
    )
    # Drop targets with no incoming edge or in another connected component: they are unreachable at any tile size.
    pairs_df = lookup_join(
        requested_pairs_df.select(*_ENDPOINT_COLUMNS).distinct(),
        edges_df.select("target"),
        ["target"],
        "left_semi",
    )
    pairs_df = materialize(filter_connected_pairs(pairs_df, edges_df))
    result_dfs: list[DataFrame] = []
    skipped_dfs: list[DataFrame] = []
    while not result_dfs or not pairs_df.isEmpty():
        paths_df, skipped_df = _search_around_origins(
            pairs_df, edges_df, _CELLS_PER_TILE << len(result_dfs)
        )
        result_dfs.append(paths_df)
        skipped_dfs.append(skipped_df)
        pairs_df = paths_df.filter("NOT is_final").select(*_ENDPOINT_COLUMNS)
    if not (remaining_df := union_all(skipped_dfs)).isEmpty():
        result_dfs.append(
            _search_across_areas(
                remaining_df, edges_df, _CELLS_PER_TILE << (len(result_dfs) - 1)
            )
        )
    centres = F.transform(
        "path",
        lambda cell_id: F.concat_ws(
            ",", _get_cell_centre(cell_id).lat, _get_cell_centre(cell_id).long
        ),
    )
    routes_df = union_all(result_dfs).filter("is_final AND cost IS NOT NULL")
    return routes_df.select(
        *_ENDPOINT_COLUMNS,
        F.col("length").alias("route_km"),
        F.col("cost").alias("route_seconds"),
        F.array_join(centres, " ").alias("route"),
    )


def propose_routes(
    raw: DataFrame, zones: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Join each trip that starts and ends in different cells to the fastest route avoiding restricted zones.

    `advice` is REROUTE if the trip entered a zone, FASTER if the route saves time, KEEP if it
    doesn't, and NO_ROUTE if no known unrestricted roads connect the endpoints.
    """
    grid = BoxGrid(zones)
    skew = detect_burst_skew(raw)
    is_valid_leg = F.expr("coalesce(km > 0 AND NOT is_jump, false)")
    legs_df = materialize(
        build_trip_legs(usable_readings(raw), skew, policy).withColumn(
            "is_sound", is_valid_leg
        )
    )
    trips_df = materialize(_summarise_past_trips(legs_df, grid, skew))
    advice = (
        F.when(F.isnull("route"), "NO_ROUTE")
        .when(F.col("entered_zone"), "REROUTE")
        .when(F.col("route_seconds") < F.col("driven_seconds"), "FASTER")
        .otherwise("KEEP")
    )
    routes_df = find_fastest_routes(trips_df, build_road_network(legs_df, grid, policy))
    return (
        lookup_join(trips_df, routes_df, _ENDPOINT_COLUMNS)
        .withColumn("advice", advice)
        .drop(*_ENDPOINT_COLUMNS)
    )
