"""Traffic analytics from fleet telemetry: origin-destination flows, congestion and travel times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.algorithms.quantiles import cumulative_distribution, median, quantile
from tripwright.algorithms.shortest_paths import nearest_source
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.geo import (
    cell_id,
    decode_cell_id,
    grid_cell,
    is_valid_position,
)
from tripwright.functions.instants import seconds_between, utc_hour
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import fill_speed, is_within, read_tracks
from tripwright.operators.trips import first_and_last_pings, trip_slots
from tripwright.rules import TOP_SPEED_KPH
from tripwright.sources.tables import read_table

# Grid resolution in cells per degree: about 1.1 km per district cell and 220 m per block cell.
DISTRICT_CELLS_PER_DEGREE = 100
BLOCK_CELLS_PER_DEGREE = 500
FREE_FLOW_PERCENTILE = 85
# Maximum duration and distance for a move between two blocks to count as a graph edge.
MAX_MOVE_DURATION = timedelta(minutes=5)
MAX_MOVE_CELLS = 5
# The shortest-path search is partitioned into tiles of 256 by 256 blocks to bound the graph size per task.
_TILE_BITS = 8
_ALL_HOURS = -1


def count_flows(pings: DataFrame) -> DataFrame:
    """Aggregate trip count, bus count and mean duration by origin and destination district, excluding single-ping trips."""
    first, last = first_and_last_pings("event_id", "cell_y", "cell_x")
    slots = trip_slots(
        pings.withColumns(grid_cell(DISTRICT_CELLS_PER_DEGREE)),
        first.alias("first"),
        last.alias("last"),
    )
    trips = slots.groupBy("bus_id", "trip_start").agg(
        F.min_by("first", "slot").alias("first"),
        F.max_by("last", "slot").alias("last"),
        F.max("last_ts").alias("trip_end"),
    )
    flow_keys = {
        "from_y": "first.cell_y",
        "from_x": "first.cell_x",
        "to_y": "last.cell_y",
        "to_x": "last.cell_x",
    }
    return (
        trips.where("first.event_id != last.event_id")
        .groupBy(*(F.col(source).alias(name) for name, source in flow_keys.items()))
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("bus_id").alias("buses"),
            (F.avg(seconds_between("trip_start", "trip_end")) / 60).alias(
                "mean_minutes"
            ),
        )
    )


def map_congestion(tracks: Timeline) -> DataFrame:
    """Compare the median driving speed per district and UTC hour with the district's free-flow speed."""
    cell_keys = ["cell_y", "cell_x"]
    moving_pings = (
        fill_speed(tracks)
        .rows.where((F.col("speed") > 0) & (F.col("speed") <= TOP_SPEED_KPH))
        .withColumns(grid_cell(DISTRICT_CELLS_PER_DEGREE))
        .withColumn(
            "hour_of_day", F.explode(F.array(utc_hour("event_ts"), F.lit(_ALL_HOURS)))
        )
    )
    hourly_stats = cumulative_distribution(
        moving_pings, [*cell_keys, "hour_of_day"], "speed"
    ).agg(
        pings=F.sum("occurrences"),
        median_kph=median("speed"),
        free_kph=quantile("speed", FREE_FLOW_PERCENTILE),
    )
    return (
        hourly_stats.withColumn(
            "free_kph",
            F.min_by("free_kph", "hour_of_day").over(Window.partitionBy(*cell_keys)),
        )
        .where(F.col("hour_of_day") != _ALL_HOURS)
        .withColumn("speed_ratio", F.expr("median_kph / free_kph"))
    )


def _node_columns(prefix: str = "", alias_prefix: str = "") -> list[Column]:
    """Return the graph's `node` and `tile` columns for the cell columns prefixed with `prefix`."""
    y, x = f"{prefix}cell_y", f"{prefix}cell_x"
    tile = cell_id(f"shiftright({y}, {_TILE_BITS})", f"shiftright({x}, {_TILE_BITS})")
    return [
        cell_id(y, x).alias(f"{alias_prefix}node"),
        tile.alias(f"{alias_prefix}tile"),
    ]


def compute_depot_travel_times(tracks: Timeline, stops: DataFrame) -> DataFrame:
    """Compute the shortest travel time from any depot to each block, using observed moves weighted by median duration."""
    entries = tracks.with_columns(**grid_cell(BLOCK_CELLS_PER_DEGREE)).with_previous(
        "cell_y", "cell_x"
    )
    entries = entries.where("NOT (prev <=> struct(cell_y, cell_x))").with_next(
        "cell_y", "cell_x", "event_ts"
    )
    is_near = (
        F.expr("greatest(abs(next.cell_y - cell_y), abs(next.cell_x - cell_x))")
        <= MAX_MOVE_CELLS
    )
    moves = entries.rows.where(is_within("next", MAX_MOVE_DURATION) & is_near).select(
        *_node_columns(),
        *_node_columns("next.", "to_"),
        F.expr("unix_millis(next.event_ts) - unix_millis(event_ts)").alias("ms"),
    )
    edges = cumulative_distribution(
        moves, ["node", "tile", "to_node", "to_tile"], "ms"
    ).agg(cost=median("ms"))
    depots = stops.where(
        (F.col("stop_kind") == "depot") & is_valid_position()
    ).withColumns(grid_cell(BLOCK_CELLS_PER_DEGREE))
    reachable_nodes = nearest_source(
        edges, depots.select(*_node_columns(), F.col("stop_id").alias("source"))
    )
    cells = reachable_nodes.withColumns(decode_cell_id("node"))
    return cells.selectExpr(
        "cell_y", "cell_x", "cost AS travel_ms", "source AS depot_id"
    )


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean duration for each pair of origin and destination districts."""
    return count_flows(read_valid_pings(spark, data_dir))


def congestion_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median speed relative to free-flow speed for each district and hour."""
    return map_congestion(read_tracks(spark, data_dir))


def depot_reach_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the travel time from the nearest depot to each reachable block."""
    return compute_depot_travel_times(
        read_tracks(spark, data_dir), read_table(spark, data_dir, "planned_stops")
    )
