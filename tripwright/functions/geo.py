"""Distances, bearings and grid cells for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Radius of the spherical Earth model used for all distances, in metres.
EARTH_RADIUS_M = 6_378_100


def haversine_metres(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in metres, or null if either position is null."""
    return F.expr(haversine_metres_sql(lat_a, lon_a, lat_b, lon_b))


def haversine_metres_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build the SQL for `haversine_metres`. The haversine formula gives exactly 0 for identical positions.

    Stop detection relies on that. For antipodal points rounding can push the sine above 1; this yields half the circumference.
    """
    sin_lat = f"sin(radians({lat_b} - {lat_a}) / 2)"
    sin_lon = f"sin(radians({lon_b} - {lon_a}) / 2)"
    haversine = f"pow({sin_lat}, 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow({sin_lon}, 2)"
    return f"({2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def path_metres(points: str) -> Column:
    """Return the length of the polyline through an array of structs with `lat` and `lon`."""
    distance = haversine_metres_sql(
        "point.lat",
        "point.lon",
        f"get({points}, place + 1).lat",
        f"get({points}, place + 1).lon",
    )
    segment_lengths = f"transform({points}, (point, place) -> coalesce({distance}, 0))"
    return F.expr(
        f"aggregate({segment_lengths}, 0D, (total, metres) -> total + metres)"
    )


def bearing(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the initial bearing from one position to another, in degrees clockwise from north."""
    a = f"radians({lat_a})"
    b = f"radians({lat_b})"
    delta_lon = f"radians({lon_b} - {lon_a})"
    east = f"sin({delta_lon}) * cos({b})"
    north = f"cos({a}) * sin({b}) - sin({a}) * cos({b}) * cos({delta_lon})"
    return F.expr(f"pmod(degrees(atan2({east}, {north})), 360)")


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return whether the coordinates are in range; never true for null or NaN."""
    return F.expr(f"{lat} >= -90 AND {lat} <= 90 AND {lon} >= -180 AND {lon} <= 180")


def grid_cell(
    cells_per_degree: int, lat: str = "lat", lon: str = "lon"
) -> dict[str, Column]:
    """Return the `cell_y` and `cell_x` columns of the position's grid cell at the given resolution."""
    return {
        "cell_y": F.expr(f"floor({lat} * {cells_per_degree})"),
        "cell_x": F.expr(f"floor({lon} * {cells_per_degree})"),
    }


def cell_id(cell_y: str = "cell_y", cell_x: str = "cell_x") -> Column:
    """Encode a grid cell as a single bigint that preserves the sort order of (cell_y, cell_x)."""
    return F.expr(f"shiftleft(bigint({cell_y}), 32) + ({cell_x})")


def decode_cell_id(id_col: str) -> dict[str, Column]:
    """Decode a `cell_id` into its `cell_y` and `cell_x` columns."""
    cell_y = f"shiftright({id_col} + {1 << 31}, 32)"
    return {
        "cell_y": F.expr(cell_y),
        "cell_x": F.expr(f"{id_col} - shiftleft({cell_y}, 32)"),
    }


def unit_vector(lat: str, lon: str) -> Column:
    """Convert the position to a struct (x, y, z) on the unit sphere."""
    lat_rad = f"radians({lat})"
    lon_rad = f"radians({lon})"
    return F.expr(
        f"struct(cos({lat_rad}) * cos({lon_rad}) AS x, cos({lat_rad}) * sin({lon_rad}) AS y, sin({lat_rad}) AS z)"
    )
