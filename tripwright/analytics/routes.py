"""Route similarity based on footprints, the sets of grid cells that trips or buses visit."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.similar_sets import (
    collect_sets,
    similar_pairs,
    similarity_groups,
)
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.geo import cell_id, grid_cell
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import read_tracks, split_trips
from tripwright.storage import materialize

# Grid resolution: cells of about 550 m for a trip's sparse pings, about 220 m for a bus's full history.
TRIP_CELLS_PER_DEGREE = 200
BUS_CELLS_PER_DEGREE = 500


def _build_footprints(
    pings: DataFrame, cells_per_degree: int, min_cells: int, *key_cols: str
) -> DataFrame:
    cells = pings.withColumns(grid_cell(cells_per_degree)).withColumn("item", cell_id())
    footprints = collect_sets(cells, *key_cols).withColumn(
        "cells", F.size("items").cast("long")
    )
    return materialize(footprints.where(F.col("cells") >= min_cells))


def group_routes(
    tracks: Timeline, threshold: Fraction = Fraction(7, 10), min_cells: int = 5
) -> DataFrame:
    """Assign trips to families: connected components of similar footprints, each identified by its earliest trip."""
    pings = split_trips(tracks).with_running(trip_start=("min", "event_ts")).rows
    footprints = _build_footprints(
        pings, TRIP_CELLS_PER_DEGREE, min_cells, "bus_id", "trip_start"
    )
    trips = materialize(
        footprints.drop("items").join(
            similarity_groups(footprints, threshold), "set_id"
        )
    )
    families = trips.groupBy("group").agg(
        F.min(F.struct("trip_start", "bus_id")).alias("earliest"),
        F.count("*").alias("family_trips"),
    )
    family_exprs = (
        "earliest.bus_id AS family_bus_id",
        "earliest.trip_start AS family_start",
        "family_trips",
    )
    return trips.join(materialize(families), "group").selectExpr(
        "bus_id", "trip_start", "cells", *family_exprs
    )


def find_overlapping_buses(
    pings: DataFrame, threshold: Fraction = Fraction(1, 2), min_cells: int = 10
) -> DataFrame:
    """Return bus pairs whose footprints have a Jaccard similarity of at least `threshold`, with no false negatives."""
    footprints = _build_footprints(pings, BUS_CELLS_PER_DEGREE, min_cells, "bus_id")
    identical_pairs = footprints.selectExpr(
        "set_id AS a", "set_id AS b", "cells AS shared", "1D AS similarity"
    ).distinct()
    return (
        similar_pairs(footprints, threshold)
        .unionByName(identical_pairs)
        .join(footprints.selectExpr("set_id AS a", "bus_id AS one"), "a")
        .join(footprints.selectExpr("set_id AS b", "bus_id AS other"), "b")
        .where("a != b OR one < other")
        .withColumns(
            {"bus_a": F.least("one", "other"), "bus_b": F.greatest("one", "other")}
        )
        .selectExpr("bus_a", "bus_b", "shared AS shared_cells", "similarity")
    )


def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the routes actually driven by clustering trips with similar footprints into families."""
    return group_routes(read_tracks(spark, data_dir))


def overlapping_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of buses with similar footprints, as candidates for merging their routes."""
    return find_overlapping_buses(read_valid_pings(spark, data_dir))
