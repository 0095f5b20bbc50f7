"""Spatial joins that use a grid index to compare points and bounding boxes only with nearby boxes.

Boxes have the columns `min_lat`, `max_lat`, `min_long` and `max_long`, which must be valid coordinates.
Grid lines are about 400 metres apart, and a cell of size n is 2^n grid units wide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.geo import MAX_LONG, has_valid_position, in_bounding_box
from fleetloom.operators.skew import MAX_BROADCAST_ROWS
from fleetloom.storage.scratch import materialize

BOUND_COLUMNS = ["min_lat", "max_lat", "min_long", "max_long"]

# Multiplying by a power of two is exact, so a point on a box's boundary gets the same grid index as the boundary.
_GRID_LINES_PER_DEGREE = 256
_GRID_BOUND_COLUMNS = ["_south", "_north", "_west", "_east"]
_CELL_LEVELS = range(13)

_MIN_AREA_ROWS = 10_000
_AREAS_PER_BOX = 4
_CELLS_PER_BOX_AND_AREA = 8


def _grid_index_sql(degrees: str) -> str:
    return f"floor({degrees} * {_GRID_LINES_PER_DEGREE})"


def _get_cell_id(row: str, column: str, size: str | int) -> Column:
    """Return the ID of the cell of the given size containing a grid position, based on its south-west corner."""
    south, west = (
        f"shiftleft(shiftright({index}, {size}), {size})" for index in (row, column)
    )
    return F.expr(f"{south} * {4 * MAX_LONG * _GRID_LINES_PER_DEGREE} + {west}")


def _covered_cell_count_sql(size: int) -> str:
    """Build a SQL aggregate that sums the number of cells of the given size that each box intersects."""
    south, north, west, east = (
        f"shiftright({grid_bound}, {size})" for grid_bound in _GRID_BOUND_COLUMNS
    )
    return f"coalesce(sum(double({north} - {south} + 1) * ({east} - {west} + 1)), 0)"


def _with_grid_bounds(boxes_df: DataFrame) -> DataFrame:
    return boxes_df.selectExpr(
        "*",
        *(
            f"{_grid_index_sql(bound)} AS {grid_bound}"
            for bound, grid_bound in zip(
                BOUND_COLUMNS, _GRID_BOUND_COLUMNS, strict=True
            )
        ),
    )


def _explode_to_cells(
    boxes_df: DataFrame, size: str | int, output_column: str
) -> DataFrame:
    """Explode each box into one row per intersected cell, clipping its grid bounds to that cell."""
    for low, high in (_GRID_BOUND_COLUMNS[:2], _GRID_BOUND_COLUMNS[2:]):
        cell_indices = F.expr(
            f"explode(sequence(shiftright({low}, {size}), shiftright({high}, {size})))"
        )
        boxes_df = boxes_df.withColumn("_step", cell_indices).withColumns(
            {
                low: F.expr(f"greatest({low}, shiftleft(_step, {size}))"),
                high: F.expr(f"least({high}, shiftleft(_step + 1, {size}) - 1)"),
            }
        )
    return boxes_df.withColumn(output_column, _get_cell_id("_south", "_west", size))


class BoxGrid:
    """A two-level spatial index from grid cells to the bounding boxes that intersect them.

    The globe is partitioned into areas coarse enough that even very large boxes intersect only a few. Each
    area is subdivided as finely as its own boxes allow, which separates clusters of small boxes, e.g. around
    a depot. The index is broadcast only if the upper bound on its row count is within `MAX_BROADCAST_ROWS`.
    """

    def __init__(self, boxes_df: DataFrame):
        grid_boxes_df = _with_grid_bounds(boxes_df)
        box_count, *cell_counts = grid_boxes_df.selectExpr(
            "count(*)", *map(_covered_cell_count_sql, _CELL_LEVELS)
        ).first()
        max_area_rows = max(_MIN_AREA_ROWS, _AREAS_PER_BOX * box_count, cell_counts[-1])
        self._area_size = next(
            size for size in _CELL_LEVELS if cell_counts[size] <= max_area_rows
        )

        area_boxes_df = _explode_to_cells(grid_boxes_df, self._area_size, "_area")
        max_cells_sql = f"count(*) * least(count(*), {_CELLS_PER_BOX_AND_AREA})"
        when_clauses = (
            f"WHEN {_covered_cell_count_sql(size)} <= {max_cells_sql} THEN {size}"
            for size in range(self._area_size + 1)
        )
        sizes_df = materialize(
            area_boxes_df.groupBy("_area").agg(
                F.expr(f"CASE {' '.join(when_clauses)} END AS _size")
            )
        )
        cells_df = materialize(
            _explode_to_cells(
                area_boxes_df.join(sizes_df, "_area"), "_size", "_cell"
            ).select(*boxes_df.columns, "_cell")
        )

        can_broadcast = cell_counts[
            self._area_size
        ] * _CELLS_PER_BOX_AND_AREA <= MAX_BROADCAST_ROWS.of(boxes_df.sparkSession)
        self._sizes, self._cells = (
            map(F.broadcast, (sizes_df, cells_df))
            if can_broadcast
            else (sizes_df, cells_df)
        )

    def locate(self, positions_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join batch or streaming `lat`/`long` rows to the boxes that contain them."""

        def get_position_cell_id(size: str | int) -> Column:
            return F.when(
                has_valid_position(),
                _get_cell_id(_grid_index_sql("lat"), _grid_index_sql("long"), size),
            )

        with_size_df = positions_df.withColumn(
            "_area", get_position_cell_id(self._area_size)
        ).join(self._sizes, "_area", "left")
        with_cell_df = with_size_df.select(
            *positions_df.columns, get_position_cell_id("_size").alias("_own_cell")
        )
        return with_cell_df.join(
            self._cells, F.expr("_own_cell = _cell") & in_bounding_box(), how
        ).drop("_own_cell", "_cell")

    def touching(self, other_boxes_df: DataFrame) -> DataFrame:
        """Join each indexed box to every input box that overlaps or touches it, returned as the `other` struct."""
        with_size_df = _explode_to_cells(
            _with_grid_bounds(other_boxes_df), self._area_size, "_area"
        ).join(self._sizes, "_area")
        other_struct = F.struct(*other_boxes_df.columns).alias("other")
        exploded_df = _explode_to_cells(with_size_df, "_size", "_own_cell").select(
            other_struct, "_size", "_own_cell"
        )
        intersects = F.expr(
            "_own_cell = _cell AND min_lat <= other.max_lat AND other.min_lat <= max_lat"
            " AND min_long <= other.max_long AND other.min_long <= max_long"
        )
        # Two boxes match in every cell of their overlap; deduplicate by keeping only its south-west corner cell.
        corner_cell = _get_cell_id(
            _grid_index_sql("greatest(min_lat, other.min_lat)"),
            _grid_index_sql("greatest(min_long, other.min_long)"),
            "_size",
        )
        return exploded_df.join(
            self._cells, intersects & (F.col("_cell") == corner_cell)
        ).drop("_size", "_own_cell", "_cell")
