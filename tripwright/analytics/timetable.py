"""Timetable adherence, stop-to-stop travel times and route deviation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.proximity import explode_nearby_cubes, with_containing_cube
from tripwright.algorithms.quantiles import cumulative_distribution, median, quantile
from tripwright.algorithms.time_ranges import interval_join
from tripwright.algorithms.timeline import CollectList, Timeline
from tripwright.functions.arcs import metres_to_nearest_arc
from tripwright.functions.geo import haversine_metres, is_valid_position
from tripwright.functions.instants import (
    seconds_between,
    shift_timestamp,
    time_bucket_start,
    time_bucket,
)
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import read_tracks
from tripwright.rules import CALL_TOLERANCE, STOP_RADIUS_M
from tripwright.session import shuffle_partitions
from tripwright.sources.tables import read_table
from tripwright.storage import materialize

OFF_ROUTE_M = 1_000.0

# A call's arrival window is exactly one time bucket (`slot`) wide, so it always spans two consecutive buckets.
_TIME_BUCKET_WIDTH = 2 * CALL_TOLERANCE
_ARCS_PER_ROW = 64
_PINGS_PER_ROW = 512
_IS_COMPLETE_SQL = (
    "bus_id IS NOT NULL AND planned_at IS NOT NULL AND stop_lat IS NOT NULL"
)


def _with_stop_position(timetable: DataFrame, stops: DataFrame) -> DataFrame:
    positions = stops.where(is_valid_position()).selectExpr(
        "stop_id", "lat AS stop_lat", "lon AS stop_lon"
    )
    return timetable.join(positions, "stop_id", "left")


def get_complete_calls(timetable: DataFrame, stops: DataFrame) -> DataFrame:
    """Return calls that have a bus, a planned time and a valid stop position, added as `stop_lat` and `stop_lon`."""
    return _with_stop_position(timetable, stops).where(_IS_COMPLETE_SQL)


def _with_arrival_window(calls: DataFrame) -> DataFrame:
    bounds = {
        "opens": shift_timestamp("planned_at", -CALL_TOLERANCE),
        "closes": shift_timestamp("planned_at", CALL_TOLERANCE),
    }
    return calls.withColumns(bounds).withColumn(
        "slot", time_bucket("opens", _TIME_BUCKET_WIDTH)
    )


def find_first_arrivals(pings: DataFrame, calls: DataFrame) -> DataFrame:
    """Return `arrived_at` for each served call: its bus's first ping within the stop radius and arrival window.

    `calls` is the output of `get_complete_calls`. The join key combines bus, time bucket and spatial cube,
    so each ping is compared only with calls that are close in both time and location.
    """
    bucketed_calls = _with_arrival_window(calls).withColumn(
        "slot", F.explode(F.expr("array(slot, slot + 1)"))
    )
    return (
        with_containing_cube(
            pings.withColumn("slot", time_bucket("event_ts", _TIME_BUCKET_WIDTH)),
            STOP_RADIUS_M,
        )
        .join(
            explode_nearby_cubes(bucketed_calls, STOP_RADIUS_M, "stop_lat", "stop_lon"),
            ["bus_id", "slot", "cube"],
        )
        .where("event_ts >= opens AND event_ts <= closes")
        .where(haversine_metres("lat", "lon", "stop_lat", "stop_lon") <= STOP_RADIUS_M)
        .groupBy("call_id", "bus_id", "stop_id", "planned_at")
        .agg(F.min("event_ts").alias("arrived_at"))
    )


def with_delay(calls: DataFrame) -> DataFrame:
    """Add `delay_seconds`, from `planned_at` to `arrived_at`; negative when the bus was early."""
    return calls.withColumn(
        "delay_seconds", seconds_between("planned_at", "arrived_at")
    )


def _find_bucket_boundary_pings(pings: DataFrame) -> DataFrame:
    """Return each bus's last ping time in each time bucket and its first ping time in the next."""
    bucket_bounds = pings.groupBy(
        "bus_id", time_bucket("event_ts", _TIME_BUCKET_WIDTH).alias("slot")
    ).agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
    stack_expr = "stack(2, slot, last_ts, NULL, slot - 1, NULL, first_ts) AS (slot, before, after)"
    return materialize(
        bucket_bounds.selectExpr("bus_id", stack_expr)
        .groupBy("bus_id", "slot")
        .agg(F.max("before").alias("heard_before"), F.min("after").alias("heard_after"))
    )


def check_calls(pings: DataFrame, timetable: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `arrived_at`, `delay_seconds` and `status` (incomplete, no_signal, served or missed) to the timetable."""
    status = F.expr(f"""CASE WHEN NOT ({_IS_COMPLETE_SQL}) THEN 'incomplete'
                 WHEN arrived_at IS NOT NULL THEN 'served'
                 WHEN heard_before >= opens OR heard_after <= closes THEN 'missed'
                 ELSE 'no_signal' END""")
    arrivals = find_first_arrivals(pings, get_complete_calls(timetable, stops)).select(
        "call_id", "arrived_at"
    )
    enriched_calls = (
        _with_arrival_window(_with_stop_position(timetable, stops))
        .join(_find_bucket_boundary_pings(pings), ["bus_id", "slot"], "left")
        .join(arrivals, "call_id", "left")
    )
    return with_delay(enriched_calls).select(
        *timetable.columns, status.alias("status"), "arrived_at", "delay_seconds"
    )


def build_run_timeline(checked_calls: DataFrame) -> Timeline:
    """Build a timeline from the output of `check_calls`, partitioned by run and ordered by stop sequence."""
    return Timeline.of_computed(checked_calls, ["run_id"], ["stop_seq", "call_id"])


def measure_legs(checked_calls: DataFrame) -> DataFrame:
    """Aggregate observed and planned travel times between consecutive stops, over runs that served both."""
    call_pairs = (
        build_run_timeline(checked_calls)
        .with_next("stop_id", "planned_at", "arrived_at")
        .rows
    )
    legs = call_pairs.where(
        "next.stop_id != stop_id AND next.arrived_at > arrived_at"
    ).select(
        F.col("stop_id").alias("from_stop_id"),
        F.col("next.stop_id").alias("to_stop_id"),
        seconds_between("arrived_at", "next.arrived_at").alias("seconds"),
        seconds_between("planned_at", "next.planned_at").alias("planned"),
    )
    return cumulative_distribution(
        legs,
        ["from_stop_id", "to_stop_id"],
        "seconds",
        F.sum("planned").alias("planned"),
    ).agg(
        legs=F.sum("occurrences"),
        median_seconds=median("seconds"),
        p90_seconds=quantile("seconds", 90),
        planned_seconds=F.sum("planned") / F.sum("occurrences"),
    )


def _build_planned_routes(calls: DataFrame) -> DataFrame:
    """Return each run's time span and the `arcs` between its stops; very long runs span several rows (`parts`)."""
    legs = (
        Timeline.of_computed(calls, ["run_id", "bus_id"], ["stop_seq", "call_id"])
        .with_columns(stop=F.expr("struct(stop_lat AS lat, stop_lon AS lon)"))
        .with_neighbours("stop")
        .with_overall(
            departs=("min", "planned_at"),
            arrives=("max", "planned_at"),
            calls=("sum", F.lit(1)),
        )
        .where("next IS NOT NULL OR prev IS NULL")
        .with_columns(
            next_stop=F.coalesce("next.stop", "stop"),
            parts=F.ceil(F.col("calls") / _ARCS_PER_ROW),
        )
        .with_columns(part=F.expr("pmod(xxhash64(stop, next_stop), parts)"))
    )
    arc = F.expr(
        "struct(stop.lat, stop.lon, next_stop.lat AS next_lat, next_stop.lon AS next_lon)"
    )
    return legs.within("departs", "arrives", "parts", "part").agg(
        arcs=F.collect_set(arc)
    )


def measure_deviation(
    tracks: Timeline, calls: DataFrame, off_route_m: float = OFF_ROUTE_M
) -> DataFrame:
    """Measure how far each run's pings deviate from the great-circle path through its stops.

    `calls` is the output of `get_complete_calls`. Pings are joined to runs in batches, and each batch is
    measured against all legs at once. A run that fits in one row is aggregated directly. Only runs split
    into several parts need a per-ping aggregation first, to find the minimum distance across the parts.
    """
    bucketed_pings = tracks.numbered().with_columns(
        slot=time_bucket_start("event_ts", _TIME_BUCKET_WIDTH),
        row=F.expr(f"seq div {_PINGS_PER_ROW}"),
    )
    list_aggregations = {
        "times": CollectList(F.col("event_ts")),
        "positions": CollectList(F.struct("lat", "lon")),
    }
    ping_batches = bucketed_pings.within("slot", "row").agg(
        bundle=F.min("seq"), **list_aggregations
    )
    # An explicit partition count stops Spark from coalescing these few, compute-heavy rows into a single task.
    ping_batches = ping_batches.repartition(
        shuffle_partitions(calls.sparkSession), "bus_id", "bundle"
    )
    routes = _build_planned_routes(calls).withColumn(
        "first_slot", time_bucket_start("departs", _TIME_BUCKET_WIDTH)
    )
    partial_stats = (
        interval_join(
            ping_batches,
            routes,
            ["bus_id"],
            at="slot",
            start="first_slot",
            end="arrives",
            finest=_TIME_BUCKET_WIDTH,
        )
        .select(
            "*",
            F.posexplode_outer(metres_to_nearest_arc("positions", "arcs")).alias(
                "place", "metres"
            ),
        )
        .where("times[place] BETWEEN departs AND arrives")
        .groupBy(
            "run_id",
            "bus_id",
            F.expr("if(parts > 1, concat_ws(' ', bundle, place), NULL)").alias(
                "single_ping"
            ),
        )
        .agg(
            F.min("metres").alias("least"),
            F.struct(
                F.count("*").alias("pings"),
                F.count_if(F.col("metres") > off_route_m).alias("off_route"),
                F.max("metres").alias("metres"),
            ).alias("whole_run"),
        )
    )
    single_ping_metrics = F.expr(
        f"struct(1L AS pings, bigint(least > {off_route_m}D) AS off_route, least AS metres)"
    )
    metrics = F.when(F.isnull("single_ping"), F.col("whole_run")).otherwise(
        single_ping_metrics
    )
    return partial_stats.groupBy("run_id", "bus_id").agg(
        F.sum(metrics["pings"]).alias("pings"),
        F.sum(metrics["off_route"]).alias("off_route"),
        F.max(metrics["metres"]).alias("max_metres"),
    )


def read_checked_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from `data_dir` and apply `check_calls`."""
    schedule_tables = read_table(spark, data_dir, "timetable"), read_table(
        spark, data_dir, "planned_stops"
    )
    return check_calls(read_valid_pings(spark, data_dir), *schedule_tables)


def timetable_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned call with its status and, if it was served, its delay."""
    return read_checked_calls(spark, data_dir).drop("stop_seq", "planned_at")


def stop_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed travel times between consecutive planned stops, for setting realistic timetables."""
    return measure_legs(read_checked_calls(spark, data_dir))


def route_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's deviation from the path through its planned stops."""
    calls = get_complete_calls(
        read_table(spark, data_dir, "timetable"),
        read_table(spark, data_dir, "planned_stops"),
    )
    return measure_deviation(read_tracks(spark, data_dir), calls)
