"""Stop locations and dwell times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.components import (
    connected_components,
    build_adjacent_cell_edges,
)
from tripwright.algorithms.proximity import explode_nearby_cubes, with_containing_cube
from tripwright.algorithms.slicing import salted_join
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_standing
from tripwright.functions.geo import (
    cell_id,
    grid_cell,
    haversine_metres,
    is_valid_position,
)
from tripwright.functions.instants import seconds_between
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import find_episodes, fill_speed, read_tracks
from tripwright.rules import STOP_RADIUS_M
from tripwright.sources.tables import read_table
from tripwright.storage import materialize

# Grid resolution: cells of about 11 m to distinguish stops, about 110 m to identify a general location.
CLUSTER_CELLS_PER_DEGREE = 10_000
FREQUENT_STOP_CELLS_PER_DEGREE = 1_000


def find_dwells(tracks: Timeline) -> DataFrame:
    """Merge consecutive stationary pings into dwells, each located at its first ping."""
    stationary_pings = find_episodes(fill_speed(tracks), is_standing())
    dwells = stationary_pings.agg(
        first=stationary_pings.first("event_id", "driver_id", "lat", "lon"),
        start_ts=F.min("event_ts"),
        end_ts=F.max("event_ts"),
        pings=F.count("*"),
    )
    return dwells.withColumn(
        "seconds", seconds_between("start_ts", "end_ts")
    ).selectExpr(
        "first.event_id AS first_event_id",
        "bus_id",
        "first.driver_id",
        "start_ts",
        "end_ts",
        "seconds",
        "pings",
        "first.lat",
        "first.lon",
    )


def match_to_stops(
    dwells: DataFrame, stops: DataFrame, radius_m: float = STOP_RADIUS_M
) -> DataFrame:
    """Match each dwell to the nearest planned stop within `radius_m` (null if none), breaking ties by lowest ID."""
    stop_locations = (
        stops.where(is_valid_position())
        .groupBy(F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon"))
        .agg(
            F.min("stop_id").alias("stop_id"),
            F.min_by("stop_kind", "stop_id").alias("stop_kind"),
        )
    )
    nearest_stop = F.min(
        F.when(F.col("metres") <= radius_m, F.struct("metres", "stop_id", "stop_kind"))
    )
    dwell_cols = ("first_event_id", "bus_id", "start_ts", "seconds")
    dwells_with_cube = materialize(with_containing_cube(dwells, radius_m))
    return (
        salted_join(
            dwells_with_cube,
            explode_nearby_cubes(stop_locations, radius_m, "stop_lat", "stop_lon"),
            ["cube"],
            "left",
        )
        .withColumn("metres", haversine_metres("lat", "lon", "stop_lat", "stop_lon"))
        .groupBy(*dwell_cols)
        .agg(nearest_stop.alias("nearest"))
        .select(*dwell_cols, "nearest.stop_id", "nearest.stop_kind", "nearest.metres")
    )


def cluster_stops(tracks: Timeline, min_pings: int = 2) -> DataFrame:
    """Cluster adjacent grid cells with at least `min_pings` stationary pings; the lowest cell identifies a cluster."""
    stationary_pings = (
        fill_speed(tracks)
        .rows.where(is_standing())
        .withColumns(grid_cell(CLUSTER_CELLS_PER_DEGREE))
    )
    cell_bus_totals = stationary_pings.groupBy("cell_y", "cell_x", "bus_id").agg(
        F.count("*").alias("stops"),
        F.sum("lat").alias("lat"),
        F.sum("lon").alias("lon"),
    )
    cell_bus_totals = materialize(cell_bus_totals.withColumn("cell", cell_id()))
    dense_cells = (
        cell_bus_totals.groupBy("cell")
        .agg(F.sum("stops").alias("stops"))
        .where(F.col("stops") >= min_pings)
    )
    clusters = connected_components(
        build_adjacent_cell_edges(dense_cells)
    ).withColumnRenamed("node", "cell")
    return (
        cell_bus_totals.join(clusters, "cell")
        .groupBy("component")
        .agg(
            F.min("cell_y").alias("cell_y"),
            F.min_by("cell_x", "cell").alias("cell_x"),
            F.count_distinct("cell").alias("cells"),
            F.sum("stops").alias("stops"),
            F.count_distinct("bus_id").alias("buses"),
            (F.sum("lat") / F.sum("stops")).alias("lat"),
            (F.sum("lon") / F.sum("stops")).alias("lon"),
        )
        .drop("component")
    )


def find_frequent_stop_cells(
    pings: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return grid cells containing at least `1 / share_denominator` of all pings with a reported speed of 0.

    Counts are exact: partial aggregation runs before the shuffle, so an approximate sketch would save very little.
    """
    by_cell = (
        pings.where(is_standing())
        .withColumns(grid_cell(FREQUENT_STOP_CELLS_PER_DEGREE))
        .groupBy("cell_y", "cell_x")
    )
    counts = materialize(by_cell.agg(F.count("*").alias("stops")))
    total = counts.agg(F.sum("stops")).scalar()
    return counts.withColumn("total_stops", total).where(
        f"stops * {share_denominator} >= total_stops"
    )


def stop_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus dwell with its location and duration."""
    return find_dwells(read_tracks(spark, data_dir))


def dwell_stop_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dwells to planned stops; unmatched dwells indicate unplanned stops."""
    return match_to_stops(
        stop_dwells(spark, data_dir), read_table(spark, data_dir, "planned_stops")
    )


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of observed stop locations, independent of the planned stops."""
    return cluster_stops(read_tracks(spark, data_dir))


def frequent_stop_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grid cells that account for at least 0.2% of all stationary pings."""
    return find_frequent_stop_cells(read_valid_pings(spark, data_dir))
