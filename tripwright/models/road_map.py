"""Infer the street network from sparse GPS traces.

Pings are hundreds of metres apart, so connecting them directly would cut across blocks. Instead:

1. Keep the steps whose start and end headings are consistent with a straight line, a single corner,
   or a U-turn along one line.
2. Treat grid cells with traffic along two clearly different axes as junctions or sharp bends.
   Merge adjacent ones into a single node at the intersection of their lanes. A lane with no traffic
   observed beyond it is a dead end.
3. Follow each trace from node to node to derive the directed streets, their geometry and their traffic.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.components import (
    connected_components,
    build_adjacent_cell_edges,
)
from tripwright.algorithms.proximity import explode_nearby_cubes, with_containing_cube
from tripwright.algorithms.slicing import salted_join
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.evaluation import evaluate_once
from tripwright.functions.geo import (
    EARTH_RADIUS_M,
    bearing,
    cell_id,
    decode_cell_id,
    grid_cell,
    haversine_metres,
    is_valid_position,
    path_metres,
)
from tripwright.operators.motion import (
    FIX_COLUMNS,
    is_reachable,
    is_within,
    read_tracks,
    seconds_to,
    drop_spikes,
)
from tripwright.storage import materialize

# Grid cells per degree (about 45 m each), wide enough for both lanes of a street plus GPS noise.
NODE_CELLS = 2_500
SAMPLE_SPACING_M = 15.0
SHAPE_SPACING_M = 60.0
# A trace within this distance of a node counts as visiting it.
NODE_RADIUS_M = 20.0

_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
_AXIS_SECTORS = 8
# Nodes are indexed by tiles of 2 ** _TILE_BITS cells per side (about 1.4 km), so most steps fall in a single tile.
_TILE_BITS = 5
_TRACE_KEY = ["bus_id", "trace_no"]
_STREET_KEY = ["from_node", "to_node"]


@dataclass(frozen=True)
class NoiseThresholds:
    """Thresholds for separating GPS noise from street geometry."""

    # Longer intervals can hide too many turns; shorter distances are GPS jitter around one position.
    longest_step: timedelta = timedelta(seconds=100)
    shortest_step_m: float = 20.0
    # Cross-track tolerance from the adjacent ping's heading: a fixed distance plus a fraction of the step length.
    sideways_m: float = 10.0
    sideways_share: float = 0.08
    # Axes that differ by at least this angle belong to different streets.
    smallest_turn: float = math.radians(35)
    # A street is a dead end if no traffic was observed within this distance beyond it.
    open_end_m: float = 100.0


def build_trace_steps(tracks: Timeline, thresholds: NoiseThresholds) -> DataFrame:
    """Materialize the steps whose path can be inferred, grouped into continuous traces.

    A step runs from its ping to the corner (`cx`, `cy`) and then to the next ping (`dx`, `dy`), given as offsets
    in metres east and north. The corner of a straight step is its midpoint. `step_no` increases along a trace.
    """
    offsets = {
        "dx": F.expr(
            f"(pmod(next.lon - lon + 180, 360) - 180) * cos(radians(lat)) * {_METRES_PER_DEGREE}D"
        ),
        "dy": F.expr(f"(next.lat - lat) * {_METRES_PER_DEGREE}D"),
    }
    # Distance from each ping to the intersection of the two heading lines.
    intersection_distances = {
        "out": F.expr(
            "try_divide(dx * cos(next.heading) - dy * sin(next.heading), sin(heading - next.heading))"
        ),
        "back": F.expr(
            "try_divide(dy * sin(heading) - dx * cos(heading), sin(heading - next.heading))"
        ),
    }
    tolerance = f"{thresholds.sideways_m} + {thresholds.sideways_share} * hypot(dx, dy)"
    starts_forward, ends_forward = (
        F.expr(f"dx * sin({angle}) + dy * cos({angle}) > 0")
        for angle in ("heading", "next.heading")
    )
    collinearity_checks = (
        f"abs(dx * cos({angle}) - dy * sin({angle})) <= {tolerance}"
        for angle in ("heading", "next.heading")
    )
    is_collinear = F.expr(" AND ".join(collinearity_checks))
    is_short = F.hypot("dx", "dy") < thresholds.shortest_step_m
    has_corner = F.expr(
        f"abs(sin(heading - next.heading)) >= sin({thresholds.smallest_turn}) AND least(out, back) >= 0"
    )
    has_valid_geometry = (
        has_corner | is_short | is_collinear & (starts_forward | ends_forward)
    )
    is_valid_step = (
        is_within("next", thresholds.longest_step)
        & is_reachable("next")
        & has_valid_geometry
    )

    steps = _with_headings(drop_spikes(tracks), thresholds).with_next(
        *FIX_COLUMNS, "heading"
    )
    # In a U-turn, the bus travelled at least as far as the farther of the two pings.
    corner_fraction = F.when(starts_forward == ends_forward, 0.5).otherwise(
        starts_forward.cast("double")
    )
    corner_offsets = {
        "cx": F.when(has_corner, F.expr("out * sin(heading)")).otherwise(
            F.col("dx") * corner_fraction
        ),
        "cy": F.when(has_corner, F.expr("out * cos(heading)")).otherwise(
            F.col("dy") * corner_fraction
        ),
    }
    valid_steps = (
        steps.with_columns(**offsets)
        .with_columns(**intersection_distances)
        .with_columns(known=is_valid_step, seconds=seconds_to("next"), **corner_offsets)
        .numbered("step_no")
        .runs("trace_no", continues=F.col("known"))
        .rows.where("known")
        .selectExpr(
            *_TRACE_KEY,
            *("step_no", "lat", "lon", "heading", "seconds", *offsets, *corner_offsets),
            "next.heading AS next_heading",
        )
    )
    return materialize(
        _with_lengths(valid_steps).where("metres > 0").select(*valid_steps.columns)
    )


def _with_headings(tracks: Timeline, thresholds: NoiseThresholds) -> Timeline:
    """Impute missing headings where a ping is collinear with its neighbours, and drop pings still without one."""
    inbound_bearing = F.radians(bearing("prev.lat", "prev.lon", "lat", "lon"))
    outbound_bearing = F.radians(bearing("lat", "lon", "next.lat", "next.lon"))
    has_moved = F.expr(
        "(prev.lat != lat OR prev.lon != lon) AND (next.lat != lat OR next.lon != lon)"
    )
    imputed_heading = F.when(
        has_moved
        & (
            F.cos(outbound_bearing - inbound_bearing)
            >= math.cos(thresholds.sideways_share)
        ),
        outbound_bearing,
    )
    imputed_tracks = tracks.with_neighbours("lat", "lon").with_columns(
        heading=F.coalesce("heading", imputed_heading)
    )
    return imputed_tracks.where("heading IS NOT NULL")


def _with_lengths(steps: DataFrame) -> DataFrame:
    """Add the distances `to_corner` and `from_corner`, their sum `metres`, and the number of `samples`."""
    return (
        steps.withColumns(
            {
                "to_corner": F.hypot("cx", "cy"),
                "from_corner": F.expr("hypot(dx - cx, dy - cy)"),
            }
        )
        .withColumn("metres", F.expr("to_corner + from_corner"))
        .withColumn("samples", F.expr(f"ceil(metres / {SAMPLE_SPACING_M})"))
    )


def _sample_offset_sql(sample_no: str) -> str:
    """Return SQL for a sample's distance along its step. `sample_no` is 1-based."""
    return f"((({sample_no}) - 0.5D) * metres / samples)"


def _sample_position_sql(sample_no: str) -> tuple[str, str]:
    """Return SQL for the latitude and longitude of a step's sample."""
    offset = _sample_offset_sql(sample_no)
    east, north = (
        f"if({offset} <= to_corner, c{axis} * {offset} / to_corner, "
        f"d{axis} - (d{axis} - c{axis}) * (metres - {offset}) / from_corner)"
        for axis in "xy"
    )
    return (
        f"(lat + {north} / {_METRES_PER_DEGREE}D)",
        f"(pmod(lon + {east} / cos(radians(lat)) / {_METRES_PER_DEGREE}D + 180, 360) - 180)",
    )


def _cell_indices_sql(lat: str, lon: str) -> list[str]:
    """Return SQL for the row and column indices of a position's grid cell."""
    return [f"floor({degrees} * {NODE_CELLS})" for degrees in (lat, lon)]


def _tile_id_sql(cell_y: str = "cell_y", cell_x: str = "cell_x") -> str:
    """Return SQL for the ID of the tile that contains a grid cell."""
    return f"(shiftleft(shiftright({cell_y}, {_TILE_BITS}), 32) + shiftright({cell_x}, {_TILE_BITS}))"


def sample_steps(
    steps: DataFrame, first_sample: str = "1", last_sample: str = "samples"
) -> DataFrame:
    """Explode each step into evenly spaced points with position, `heading`, `cell` and offset in metres (`into`)."""
    lat, lon = _sample_position_sql("sample_no")
    sample_columns = {
        "lat": F.expr(lat),
        "lon": F.expr(lon),
        "heading": F.expr("if(into <= to_corner, heading, next_heading)"),
        "step_metres": F.col("metres"),
        "metres": F.expr("metres / samples"),
        "seconds": F.expr("seconds / samples"),
    }
    return (
        _with_lengths(steps)
        .withColumn(
            "sample_no", F.explode(F.expr(f"sequence({first_sample}, {last_sample})"))
        )
        .withColumn("into", F.expr(_sample_offset_sql("sample_no")))
        .withColumns(sample_columns)
        .withColumns(grid_cell(NODE_CELLS))
        .withColumn("cell", cell_id())
    )


def find_nodes(samples: DataFrame, thresholds: NoiseThresholds) -> DataFrame:
    """Return each `cell` at a junction, sharp bend or dead end, with a `node` struct of ID and position.

    A lane is one observed axis of travel within one cell.
    """
    sector = F.expr(f"floor(pmod(heading, pi()) / pi() * {_AXIS_SECTORS})")
    # Double the angle so that opposite directions on a street average to the same axis.
    lanes = materialize(
        samples.where(F.col("step_metres") >= thresholds.shortest_step_m)
        .groupBy("cell", sector.alias("sector"))
        .agg(
            F.count("*").alias("samples"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.expr("atan2(sum(sin(2 * heading)), sum(cos(2 * heading))) / 2").alias(
                "axis"
            ),
        )
    )
    axis_alignment = F.expr("hypot(avg(sin(2 * axis)), avg(cos(2 * axis)))").alias(
        "agreement"
    )
    turn_cells = (
        lanes.groupBy("cell")
        .agg(axis_alignment)
        .where(F.col("agreement") <= math.cos(thresholds.smallest_turn))
    )
    cell_components = connected_components(
        build_adjacent_cell_edges(turn_cells)
    ).withColumnRenamed("node", "cell")
    turn_nodes = materialize(
        _intersect_lanes(lanes.join(cell_components, "cell")).where(
            is_valid_position("node.lat", "node.lon")
        )
    )
    nodes = turn_nodes.union(_find_dead_ends(lanes, turn_nodes, thresholds))

    lat_radius = f"{NODE_RADIUS_M / _METRES_PER_DEGREE}D"
    lon_radius = f"{lat_radius} / greatest(0.1, cos(radians(node.lat)))"
    for name, centre, radius in (
        ("cell_y", "node.lat", lat_radius),
        ("cell_x", "node.lon", lon_radius),
    ):
        min_index, max_index = (
            f"floor(({centre} {sign} {radius}) * {NODE_CELLS})" for sign in "-+"
        )
        nodes = nodes.withColumn(
            name, F.explode(F.expr(f"sequence({min_index}, {max_index})"))
        )
    return nodes.groupBy(cell_id().alias("cell")).agg(F.min("node").alias("node"))


def _intersect_lanes(lanes: DataFrame) -> DataFrame:
    """Compute the least-squares intersection of the lanes in each connected component."""
    normal = {"a": F.expr("sin(axis)"), "b": F.expr("-cos(axis) * cos(radians(lat))")}
    offset = "(a * lat + b * lon)"
    terms = {
        "aa": "a * a",
        "ab": "a * b",
        "bb": "b * b",
        "ac": f"a * {offset}",
        "bc": f"b * {offset}",
    }
    equations = (
        lanes.withColumns(normal)
        .groupBy("component")
        .agg(
            F.min("cell").alias("id"),
            *(
                F.expr(f"sum(samples * {term})").alias(name)
                for name, term in terms.items()
            ),
        )
    )
    lat, lon = (
        f"try_divide({numerator}, aa * bb - ab * ab)"
        for numerator in ("ac * bb - bc * ab", "bc * aa - ac * ab")
    )
    return equations.selectExpr(f"struct(id, {lat} AS lat, {lon} AS lon) AS node")


def _find_dead_ends(
    lanes: DataFrame, turn_nodes: DataFrame, thresholds: NoiseThresholds
) -> DataFrame:
    """Return a `node` for each lane that continues in only one direction and has no turn node nearby.

    The number of lanes per cube is bounded regardless of traffic volume, which limits the join's fan-out.
    """
    search_radius_m = thresholds.open_end_m
    candidates = lanes.selectExpr("lat", "lon", "false").union(
        turn_nodes.selectExpr("node.lat", "node.lon", "true")
    )
    candidates = explode_nearby_cubes(
        candidates.toDF("other_lat", "other_lon", "is_turn"),
        search_radius_m,
        "other_lat",
        "other_lon",
    )
    coordinate_columns = "lat", "lon", "other_lat", "other_lon"
    angle = F.radians(bearing(*coordinate_columns)) - F.col("axis")
    is_collinear = f"abs(metres * sin(angle)) <= {2 * thresholds.sideways_m} + {thresholds.sideways_share} * metres"
    return (
        with_containing_cube(lanes, search_radius_m)
        .join(candidates, "cube")
        .withColumns({"metres": haversine_metres(*coordinate_columns), "angle": angle})
        .where(F.col("metres") <= search_radius_m)
        .groupBy("cube", "cell", "sector", "lat", "lon")
        .agg(
            F.bool_or("is_turn").alias("is_near_turn"),
            F.expr(f"bool_or({is_collinear} AND metres * cos(angle) > 0)").alias(
                "goes_on"
            ),
            F.expr(f"bool_or({is_collinear} AND metres * cos(angle) < 0)").alias(
                "goes_back"
            ),
        )
        .where("NOT is_near_turn AND goes_on != goes_back")
        .selectExpr("struct(cell AS id, lat, lon) AS node")
    )


def _split_steps_at_nodes(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split steps into segments that start at `first_sample` and whose samples share the same `node`, possibly null.

    Each step is replicated to the tiles it crosses and sampled after the join, to avoid shuffling the samples.
    """
    nodes_by_cell = F.map_from_entries(F.collect_list(F.struct("cell", "node"))).alias(
        "nodes"
    )
    tiles = materialize(
        nodes.withColumns(decode_cell_id("cell"))
        .groupBy(F.expr(_tile_id_sql()).alias("tile"))
        .agg(nodes_by_cell)
    )
    crossed_tiles = f"array_distinct(transform(sequence(1, samples), n -> {_tile_id_sql(*_cell_indices_sql(*_sample_position_sql('n')))}))"
    steps_by_tile = _with_lengths(steps).selectExpr(
        *steps.columns, f"explode({crossed_tiles}) AS tile"
    )
    start_tiles = steps.selectExpr(
        f"{_tile_id_sql(*_cell_indices_sql('lat', 'lon'))} AS tile"
    )

    current_cell = ("cell_y", "cell_x")
    prev_cell = ("before_y", "before_x")
    cell_indices = _cell_indices_sql(
        *_sample_position_sql("first_sample")
    ) + _cell_indices_sql(*_sample_position_sql("greatest(1, first_sample - 1)"))
    cells = F.struct(
        *(
            F.expr(index_sql).alias(name)
            for name, index_sql in zip(current_cell + prev_cell, cell_indices)
        )
    )
    node, prev_node = (
        F.try_element_at("nodes", cell_id(*cell)) for cell in (current_cell, prev_cell)
    )
    is_segment_start = F.expr(
        f"first_sample = 1 OR {_tile_id_sql(*prev_cell)} != tile"
    ) | ~node.eqNullSafe(prev_node)
    return (
        _with_lengths(
            salted_join(
                steps_by_tile,
                tiles.hint("shuffle_hash"),
                ["tile"],
                "left",
                sizes_from=start_tiles,
            )
        )
        .withColumn("first_sample", F.explode(F.expr("sequence(1, samples)")))
        .withColumn("cells", evaluate_once(cells))
        .select("*", "cells.*")
        .where(F.expr(f"{_tile_id_sql(*current_cell)} = tile") & is_segment_start)
        .select(*steps.columns, "first_sample", node.alias("node"))
    )


def find_street_traversals(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return every traversal between consecutive nodes, with one row per `section` of its length.

    Traversals are assembled from whole segments, which are exploded into samples only for the final aggregation.
    """
    segments = Timeline.of(
        _split_steps_at_nodes(steps, nodes),
        _TRACE_KEY,
        ["step_no", "first_sample"],
        sizes_from=steps,
    )
    node_visit = F.when(
        F.isnotnull("node"),
        F.expr(f"struct(along + {_sample_offset_sql('last_sample')} AS along, node)"),
    )
    traversals = (
        segments.with_next("first_sample")
        .transform(_with_lengths)
        .with_columns(
            last_sample=F.expr(
                "if(next.first_sample > 1, next.first_sample - 1, samples)"
            )
        )
        .with_running(along=("sum", F.expr("if(first_sample = 1, metres, 0)")))
        .with_columns(along=F.expr("along - metres"))
        .with_running(visited=("max", node_visit))
        .with_columns(from_node=F.col("visited.node"))
        .with_neighbours("from_node")
        .runs("pass_no", continues=F.expr("prev.from_node = from_node"))
        .with_overall(
            to_node=(
                "max",
                F.expr("if(next.from_node != from_node, next.from_node, NULL)"),
            ),
            left_at=("max", "visited.along"),
        )
        .where("to_node IS NOT NULL")
        .transform(lambda df: sample_steps(df, "first_sample", "last_sample"))
        .with_columns(
            section=F.expr(
                f"greatest(0, ceil((along + into - left_at) / {SHAPE_SPACING_M}))"
            )
        )
    )
    sections = traversals.within(*_STREET_KEY, "section").agg(
        lat=F.avg("lat"),
        lon=F.avg("lon"),
        metres=F.sum("metres"),
        seconds=F.sum("seconds"),
    )
    return sections.drop("trace_no", "pass_no")


def infer_streets(
    tracks: Timeline, thresholds: NoiseThresholds = NoiseThresholds()
) -> DataFrame:
    """Return one row per street and driving direction between two nodes.

    `from_streets` and `to_streets` are the node degrees at each end: three or more indicates a junction,
    and one a dead end. `one_way` means that no bus was observed in the opposite direction. Low-traffic
    streets are not filtered out; `passes` gives the number of traversals that support each street.
    """
    steps = build_trace_steps(tracks, thresholds)
    streets = materialize(
        _aggregate_streets(
            find_street_traversals(steps, find_nodes(sample_steps(steps), thresholds))
        )
    )
    reversed_streets = streets.selectExpr(
        "to_node AS from_node", "from_node AS to_node", "false AS one_way"
    )

    adjacency = streets.selectExpr(
        "stack(2, from_node, to_node, to_node, from_node) AS (node, neighbour)"
    )
    node_degrees = adjacency.distinct().groupBy("node").count()
    return (
        streets.join(reversed_streets, _STREET_KEY, "left")
        .join(node_degrees.toDF("from_node", "from_streets"), "from_node")
        .join(node_degrees.toDF("to_node", "to_streets"), "to_node")
        .select(
            *(
                F.col(f"from_node.{field}").alias(f"from_{field}")
                for field in ("id", "lat", "lon")
            ),
            *(
                F.col(f"to_node.{field}").alias(f"to_{field}")
                for field in ("id", "lat", "lon")
            ),
            "from_streets",
            "to_streets",
            F.coalesce("one_way", F.lit(True)).alias("one_way"),
            bearing(
                "from_node.lat", "from_node.lon", "to_node.lat", "to_node.lon"
            ).alias("bearing"),
            path_metres("shape").alias("metres"),
            "passes",
            "buses",
            "mean_kph",
            "shape",
        )
    )


def _aggregate_streets(sections: DataFrame) -> DataFrame:
    """Aggregate each street's traffic and `shape`, a polyline through its nodes and median section positions.

    The shape uses only sections present in most traversals. All have section 0, so it gives traversal and bus counts.
    """
    section_stats = sections.groupBy(*_STREET_KEY, "section").agg(
        F.count("*").alias("passes"),
        F.size(F.collect_set(F.expr("if(section = 0, bus_id, NULL)")))
        .cast("long")
        .alias("buses"),
        F.struct(
            *(F.percentile_approx(name, 0.5).alias(name) for name in ("lat", "lon"))
        ).alias("point"),
        *(F.sum(name).alias(name) for name in ("metres", "seconds")),
    )
    interior_points = (
        "filter(points, p -> p.section > 0 AND 2 * p.passes > points[0].passes).point"
    )
    start, end = (f"array(struct({node}.lat, {node}.lon))" for node in _STREET_KEY)
    return (
        section_stats.groupBy(*_STREET_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("passes", "buses")),
            F.expr("try_divide(3.6D * sum(metres), sum(seconds))").alias("mean_kph"),
            F.sort_array(F.collect_list(F.struct("section", "passes", "point"))).alias(
                "points"
            ),
        )
        .selectExpr(
            *_STREET_KEY,
            "passes",
            "buses",
            "mean_kph",
            f"concat({start}, {interior_points}, {end}) AS shape",
        )
    )


def road_map_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the street network used by the buses, including junctions, dead ends and driving directions."""
    return infer_streets(read_tracks(spark, data_dir))
