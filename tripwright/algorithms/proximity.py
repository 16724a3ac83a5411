"""Join keys for finding positions within a radius of each other, anywhere on the globe.

Positions are bucketed into 3D cubes rather than a 2D grid, so the poles and the antimeridian need no
special handling. Join `with_containing_cube` of the larger side to `explode_nearby_cubes` of the smaller
side on `cube`, then filter by exact distance. Each pair appears at most once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.geo import EARTH_RADIUS_M, unit_vector

# With cubes four radii wide, each position explodes to 3.4 cubes on average and at most 8.
_RADII_PER_CUBE = 4
# Cubes of at least this size can be indexed with 21 bits per axis.
_MIN_CUBE_SIZE_M = 8.0
_CUBE_ID_SQL = "shiftleft(_x, 42) + shiftleft(_y, 21) + _z"


def _cubes_per_earth_radius(radius_m: float) -> float:
    return EARTH_RADIUS_M / max(_MIN_CUBE_SIZE_M, _RADII_PER_CUBE * radius_m)


def with_containing_cube(
    df: DataFrame, radius_m: float, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add a `cube` column with the ID of the cube containing each position."""
    scale = _cubes_per_earth_radius(radius_m)
    return (
        df.withColumn("_at", unit_vector(lat, lon))
        .withColumns(
            {f"_{axis}": F.expr(f"floor(_at.{axis} * {scale}D)") for axis in "xyz"}
        )
        .selectExpr(*df.columns, f"{_CUBE_ID_SQL} AS cube")
    )


def explode_nearby_cubes(
    df: DataFrame, radius_m: float, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Explode each row into one row per `cube` that may contain a position within `radius_m` of it."""
    scale = _cubes_per_earth_radius(radius_m)
    # Add 1 mm to allow for rounding error.
    normalized_radius = (radius_m + 0.001) / EARTH_RADIUS_M
    exploded = df.withColumn("_at", unit_vector(lat, lon))
    for axis in "xyz":
        low, high = (
            f"floor((_at.{axis} {sign} {normalized_radius}D) * {scale}D)"
            for sign in "-+"
        )
        exploded = exploded.withColumn(
            f"_{axis}", F.explode(F.expr(f"sequence({low}, {high})"))
        )
    return exploded.selectExpr(*df.columns, f"{_CUBE_ID_SQL} AS cube")
