"""Vectorised distances from positions to a polyline of great-circle arcs, using matrix products of unit vectors."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.functions.geo import EARTH_RADIUS_M

# Below this sine the endpoints are coincident or antipodal, so the arc between them is undefined.
_MIN_SINE = 1e-12


def metres_to_nearest_arc(positions: Column | str, arcs: Column | str) -> Column:
    """Return the distance from each position (`lat`, `lon`) in an array to the nearest arc in another array.

    Each arc is the minor arc from `lat`, `lon` to `next_lat`, `next_lon`. Callers must bound the size of both arrays.
    """
    return F.arrow_udf(_compute_nearest_arc_distances, "array<double>")(positions, arcs)


def _compute_nearest_arc_distances(positions: pa.Array, arcs: pa.Array) -> pa.Array:
    points = _unit_vectors(positions)
    a = _unit_vectors(arcs)
    b = _unit_vectors(arcs, "next_")
    # Cross with b - a instead of b to avoid catastrophic cancellation when the endpoints are nearly equal.
    normals = np.cross(a, b - a, axis=0)
    sines = np.linalg.norm(normals, axis=0)
    normals /= np.where(sines > _MIN_SINE, sines, np.nan)
    # A position projects onto an arc if it lies between the two planes through the arc's endpoints.
    planes = np.stack([normals.T, np.cross(normals.T, a.T), np.cross(b.T, normals.T)])
    endpoints = np.stack([a, b], axis=2)

    distances = np.empty(points.shape[1])
    point_offsets = _offsets(positions)
    for (point_lo, point_hi), (arc_lo, arc_hi) in zip(
        pairwise(point_offsets), pairwise(_offsets(arcs))
    ):
        row_points = points[:, point_lo:point_hi]
        heights, past_a, before_b = planes[:, arc_lo:arc_hi] @ row_points
        min_height = np.abs(heights).min(
            axis=0, where=(past_a >= 0) & (before_b >= 0), initial=np.inf
        )
        min_chord = np.sqrt(
            ((endpoints[:, arc_lo:arc_hi].reshape(3, -1, 1) - row_points[:, None]) ** 2)
            .sum(axis=0)
            .min(axis=0)
        )
        cross_track_angle = np.where(
            np.isinf(min_height), np.inf, np.arcsin(np.minimum(min_height, 1))
        )
        distances[point_lo:point_hi] = EARTH_RADIUS_M * np.minimum(
            cross_track_angle, 2 * np.arcsin(np.minimum(min_chord / 2, 1))
        )
    return pa.ListArray.from_arrays(point_offsets, distances)


def _offsets(list_array: pa.Array) -> np.ndarray:
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def _unit_vectors(list_array: pa.Array, prefix: str = "") -> np.ndarray:
    """Flatten lists of position structs into an array of unit vectors with shape (3, n)."""
    lat_rad, lon_rad = (
        np.radians(list_array.flatten().field(prefix + name).to_numpy())
        for name in ("lat", "lon")
    )
    return np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
