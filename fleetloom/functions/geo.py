"""Geospatial expressions for coordinates, bounding boxes and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MAX_LAT = 90
MAX_LONG = 180


def has_valid_position() -> Column:
    """Check whether the `lat` and `long` columns are within the valid coordinate ranges."""
    return F.expr(f"abs(lat) <= {MAX_LAT} AND abs(long) <= {MAX_LONG}")


def in_bounding_box(lat_col: str = "lat", long_col: str = "long") -> Column:
    """Check whether a position is inside the row's bounding box, including its edges."""
    return F.expr(
        f"{lat_col} >= min_lat AND {lat_col} <= max_lat AND {long_col} >= min_long AND {long_col} <= max_long"
    )


def haversine_km(from_lat: str, from_long: str, to_lat: str, to_long: str) -> Column:
    """Compute the haversine distance in kilometres between two positions, given as column names."""
    sin_half_dlat = F.sin(F.radians(F.col(to_lat) - F.col(from_lat)) / 2)
    sin_half_dlong = F.sin(F.radians(F.col(to_long) - F.col(from_long)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(from_lat))
        * F.cos(F.radians(to_lat))
        * sin_half_dlong
        * sin_half_dlong
    )
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_KM
    )
