"""Impute a bus's trajectory during signal gaps from other trips along the same route.

Buses repeat their routes. An uninterrupted drive that passed both endpoints of a gap, with a similar
duration and odometer distance, most likely took the same route and made the same stops. This donor drive's
pings between the two endpoints are rescaled to the gap's duration and used to fill it.

Gaps are never compared with individual drives. Drives are reduced to *routes* between pairs of grid cells,
which are deduplicated by rounded endpoints, duration and distance. The number of candidates per gap
therefore depends on the number of distinct routes, not on the number of drives.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import salted_join
from tripwright.algorithms.time_ranges import interval_join
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_standing
from tripwright.functions.geo import (
    cell_id,
    grid_cell,
    haversine_metres,
    haversine_metres_sql,
    path_metres,
)
from tripwright.functions.instants import seconds_between, shift_timestamp, time_bucket
from tripwright.operators.motion import (
    FIX_COLUMNS,
    is_reachable,
    is_within,
    kph_to,
    read_tracks,
    seconds_to,
    drop_spikes,
)
from tripwright.rules import TRIP_GAP
from tripwright.storage import materialize

# A longer interval between pings within a trip is a gap; dongles normally report at least once a minute.
MIN_GAP = timedelta(minutes=3)
# Grid cells per degree (about 370 m each). A drive matches a gap endpoint if it pings in one of the four nearest cells.
ROUTE_CELLS = 300
# Maximum factor by which a donor drive's duration may differ from the gap's, in either direction.
DURATION_FACTOR = 2
# Rounding used to deduplicate routes: endpoint decimal places in degrees, duration ratio, distance in metres.
_END_DECIMALS = 3
_DURATION_STEP = 1.1
_DISTANCE_STEP_M = 100
# Penalty for a duration that is off by a factor of e, expressed in metres of endpoint error.
_DURATION_WEIGHT_M = 1_000

_GAP_KEY = ["bus_id", "lost", "found"]
_DRIVE_KEY = ["donor_bus_id", "drive_no"]
_CELL_PAIR_KEY = ["from_cell", "to_cell"]


def find_gaps_and_drives(tracks: Timeline) -> tuple[DataFrame, DataFrame]:
    """Return the signal gaps, and all pings sessionized into uninterrupted drives."""
    steps = drop_spikes(tracks).with_neighbours(*FIX_COLUMNS, "mileage")
    drives = steps.runs(
        "drive_no", continues=is_within("prev", MIN_GAP) & is_reachable("prev")
    )
    is_gap = ~is_within("next", MIN_GAP) & is_within("next") & is_reachable("next")
    pings = materialize(
        drives.rows.withColumn("speed", F.coalesce("speed", kph_to("next")))
        .withColumns({"standing": is_standing(), "next": F.when(is_gap, F.col("next"))})
        .select("bus_id", "drive_no", *FIX_COLUMNS, "mileage", "standing", "next")
    )
    gaps = pings.where("next IS NOT NULL").select(
        "bus_id",
        F.struct(*FIX_COLUMNS).alias("lost"),
        F.col("next").dropFields("mileage").alias("found"),
        seconds_to("next").alias("seconds"),
        F.expr(
            "if(next.mileage >= mileage, 1000 * (next.mileage - mileage), NULL)"
        ).alias("odometer_metres"),
    )
    return gaps, pings.drop("next").withColumnRenamed("bus_id", "donor_bus_id")


def with_candidate_routes(gaps: DataFrame, drives: DataFrame) -> DataFrame:
    """Return one row per gap and endpoint cell pair connected by a drive, with the distinct routes in `ways`."""
    for cell_col, endpoint in zip(_CELL_PAIR_KEY, ("lost", "found")):
        y, x = (
            f"floor({endpoint}.{axis} * {ROUTE_CELLS} - 0.5)" for axis in ("lat", "lon")
        )
        nearest_cells = (
            cell_id(f"{y} + {dy}", f"{x} + {dx}") for dy in (0, 1) for dx in (0, 1)
        )
        gaps = gaps.withColumn(cell_col, F.explode(F.array(*nearest_cells)))

    def round_endpoint_sql(endpoint: str) -> str:
        return f"struct(round({endpoint}.lat, {_END_DECIMALS}) AS lat, round({endpoint}.lon, {_END_DECIMALS}) AS lon) AS {endpoint}"

    rounded_distance = f"rint(1000 * (goal.mileage - origin.mileage) / {_DISTANCE_STEP_M}) * {_DISTANCE_STEP_M} AS drove"
    rounded_duration = (
        f"pow({_DURATION_STEP}, rint(ln(took) / {math.log(_DURATION_STEP)})) AS took"
    )
    donor = F.expr(
        "struct(donor_bus_id, drive_no, origin.event_ts AS left_at, goal.event_ts AS came_at)"
    )
    routes = (
        _find_cell_pairs(drives)
        .join(
            materialize(gaps.select(*_CELL_PAIR_KEY).distinct()), _CELL_PAIR_KEY, "semi"
        )
        .groupBy(
            *_CELL_PAIR_KEY,
            F.expr(
                f"struct({round_endpoint_sql('origin')}, {round_endpoint_sql('goal')}, {rounded_duration}, {rounded_distance})"
            ).alias("way"),
        )
        .agg(F.min(donor).alias("donor"))
        .groupBy(*_CELL_PAIR_KEY)
        .agg(F.collect_list(F.struct("way.*", "donor")).alias("ways"))
    )
    return salted_join(gaps, materialize(routes), _CELL_PAIR_KEY)


def _find_cell_pairs(drives: DataFrame) -> DataFrame:
    """Return each drive's cell visit pairs (`origin`, `goal`) that could span a gap, with elapsed seconds in `took`.

    A visit is the ping nearest to a cell's centre within a time bucket, so the number of visits per hour is bounded
    by the bus's speed rather than its ping rate.
    """
    min_duration = MIN_GAP / DURATION_FACTOR
    max_duration = TRIP_GAP * DURATION_FACTOR
    centre_distance = F.expr(
        f"hypot(lat * {ROUTE_CELLS} - cell_y - 0.5, lon * {ROUTE_CELLS} - cell_x - 0.5)"
    )
    cell_visits = (
        drives.withColumns(grid_cell(ROUTE_CELLS))
        .withColumn("cell", cell_id())
        .groupBy(*_DRIVE_KEY, "cell", time_bucket("event_ts", MIN_GAP))
        .agg(
            F.min_by(
                F.struct("cell", *FIX_COLUMNS, "mileage"),
                F.struct(centre_distance, *FIX_COLUMNS, "mileage"),
            ).alias("pass")
        )
    )
    period = time_bucket("pass.event_ts", max_duration)
    return (
        cell_visits.withColumn("period", F.explode(F.array(period - 1, period)))
        .groupBy(*_DRIVE_KEY, "period")
        .agg(F.collect_list("pass").alias("passes"))
        .withColumn("origin", F.explode("passes"))
        .where(time_bucket("origin.event_ts", max_duration) == F.col("period"))
        .withColumn("goal", F.explode("passes"))
        .withColumn("took", seconds_between("origin.event_ts", "goal.event_ts"))
        .where(
            F.col("took").between(
                min_duration.total_seconds(), max_duration.total_seconds()
            )
        )
        .selectExpr(
            *_DRIVE_KEY,
            "origin.cell AS from_cell",
            "goal.cell AS to_cell",
            "origin",
            "goal",
            "took",
        )
    )


def _select_best_donors(gaps: DataFrame, drives: DataFrame) -> DataFrame:
    """Select each gap's lowest-cost donor. Drives on one route share a cost, so deduplication loses no better match."""
    endpoint_error = " + ".join(
        haversine_metres_sql(
            f"{gap_endpoint}.lat",
            f"{gap_endpoint}.lon",
            f"way.{route_endpoint}.lat",
            f"way.{route_endpoint}.lon",
        )
        for gap_endpoint, route_endpoint in (("lost", "origin"), ("found", "goal"))
    )
    duration_penalty = f"{_DURATION_WEIGHT_M} * abs(ln(way.took / seconds))"
    cost = F.expr(
        f"misfit + {duration_penalty} + coalesce(abs(way.drove - odometer_metres), misfit)"
    )
    return (
        with_candidate_routes(gaps, drives)
        .withColumn("way", F.explode("ways"))
        .where(
            f"way.took <= seconds * {DURATION_FACTOR} AND seconds <= way.took * {DURATION_FACTOR}"
        )
        .withColumn("misfit", F.expr(endpoint_error))
        .groupBy(*_GAP_KEY)
        .agg(F.min(F.struct(cost, "way.donor"))["donor"].alias("donor"))
        .select(*_GAP_KEY, "donor.*")
    )


def _extract_donor_points(donors: DataFrame, drives: DataFrame) -> DataFrame:
    """Return the donor's `points` between its pings nearest to each gap's endpoints, rescaled to the gap's interval."""
    margin = MIN_GAP / DURATION_FACTOR / 2
    donor_intervals = donors.withColumns(
        {
            "earliest": shift_timestamp("left_at", -margin),
            "latest": shift_timestamp("came_at", margin),
        }
    )

    def find_nearest_ping(endpoint: str, visit_ts_col: str) -> Column:
        metres = haversine_metres_sql(
            "p.lat", "p.lon", f"{endpoint}.lat", f"{endpoint}.lon"
        )
        is_outside_margin = f"abs(unix_millis(p.event_ts) - unix_millis({visit_ts_col})) >= {margin // timedelta(milliseconds=1)}"
        return F.expr(
            f"array_min(transform(pings, (p, i) -> struct({is_outside_margin}, {metres}, i AS place, p.event_ts)))"
        )

    time_scale = f"({_elapsed_millis_sql('lost', 'found')}) / ({_elapsed_millis_sql('first', 'last')})"
    rescaled_ts = f"timestamp_millis(unix_millis(lost.event_ts) + bigint(({_elapsed_millis_sql('first', 'p')}) * {time_scale}))"
    interior_pings = "slice(pings, first.place + 2, last.place - first.place - 1)"
    return (
        interval_join(
            drives,
            donor_intervals,
            _DRIVE_KEY,
            at="event_ts",
            start="earliest",
            end="latest",
            finest=TRIP_GAP,
        )
        .groupBy(*_GAP_KEY, "donor_bus_id", "left_at", "came_at")
        .agg(
            F.sort_array(F.collect_set(F.struct(*FIX_COLUMNS, "standing"))).alias(
                "pings"
            )
        )
        .withColumns(
            {
                "first": find_nearest_ping("lost", "left_at"),
                "last": find_nearest_ping("found", "came_at"),
            }
        )
        .selectExpr(
            *_GAP_KEY,
            "donor_bus_id",
            "first.event_ts AS donor_start",
            f"transform({interior_pings}, p -> struct({rescaled_ts} AS event_ts, p.lat, p.lon, p.standing)) AS points",
        )
    )


def _elapsed_millis_sql(start: str, end: str) -> str:
    return f"unix_millis({end}.event_ts) - unix_millis({start}.event_ts)"


def reconstruct_gaps(tracks: Timeline) -> DataFrame:
    """Return one row per gap with its imputed `path`, `stops` and `metres`, and the donor drive they came from.

    If no drive matches, `donor_bus_id` is null and the path falls back to a straight line between the endpoints.
    """
    gaps, drives = find_gaps_and_drives(tracks)
    is_stop_start = "p.standing AND NOT coalesce(get(points, i - 1).standing, false)"
    point_to_fix = "p -> struct(p.event_ts, p.lat, p.lon)"
    return (
        gaps.join(
            _extract_donor_points(_select_best_donors(gaps, drives), drives),
            _GAP_KEY,
            "left",
        )
        .withColumn("points", F.expr("coalesce(points, array())"))
        .withColumn(
            "path",
            F.expr(
                f"concat(array(lost), transform(points, {point_to_fix}), array(found))"
            ),
        )
        .select(
            "bus_id",
            F.col("lost.event_ts").alias("lost_at"),
            F.col("found.event_ts").alias("found_at"),
            "donor_bus_id",
            "donor_start",
            path_metres("path").alias("metres"),
            haversine_metres("lost.lat", "lost.lon", "found.lat", "found.lon").alias(
                "straight_metres"
            ),
            "odometer_metres",
            F.expr(
                f"transform(filter(points, (p, i) -> {is_stop_start}), {point_to_fix})"
            ).alias("stops"),
            "path",
        )
    )


def track_gap_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed path, stops and distance for every signal gap within a trip."""
    return reconstruct_gaps(read_tracks(spark, data_dir))
