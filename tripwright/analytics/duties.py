"""Duty reports: driver shifts, and run-to-block assignments that minimize the number of buses."""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.path_cover import minimum_path_cover
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.geo import EARTH_RADIUS_M, is_valid_position
from tripwright.functions.instants import to_micros, utc_date
from tripwright.operators.motion import read_tracks, split_stints
from tripwright.sources.tables import read_table
from tripwright.storage import materialize

# A gap of at least MIN_BREAK counts as a break; a gap of at least MIN_REST ends the shift.
MIN_BREAK = timedelta(minutes=45)
MIN_REST = timedelta(hours=9)

_RUN_COLUMNS = ["run_id", "depot_id", "service_date", "start_us", "end_us"]
_BLOCK_SCHEMA = (
    "run_id bigint, depot_id bigint, service_date date, start_us bigint, end_us bigint, "
    "block_no bigint, buses_needed bigint, buses_planned bigint"
)


def find_shifts(
    tracks: Timeline, min_break: timedelta = MIN_BREAK, min_rest: timedelta = MIN_REST
) -> DataFrame:
    """Return one row per driver and shift, with the working time, break count and preceding rest period.

    Working time covers a driver's stints on all buses, with overlaps counted once. A single-ping stint adds
    no time but does end a gap. `longest_work_seconds` is the maximum working time between two breaks.
    """
    stints = split_stints(tracks).agg(
        start=F.min(F.unix_micros("event_ts")), end=F.max(F.unix_micros("event_ts"))
    )
    gap_us = F.col("start") - F.col("prev.busy_until")
    work_periods = (
        Timeline.of_computed(stints, ["driver_id"], ["start", "bus_id", "stint_no"])
        .with_running(busy_until=("max", "end"))
        .with_previous("busy_until")
        .with_columns(worked=F.expr("busy_until - greatest(start, prev.busy_until)"))
        .runs("shift_no", continues=gap_us < to_micros(min_rest))
        .runs("spell_no", continues=gap_us < to_micros(min_break))
        .with_running(worked_in_spell=("sum", "worked"))
    )
    shifts = work_periods.across("spell_no").agg(
        shift_start=F.timestamp_micros(F.min("start")),
        shift_end=F.timestamp_micros(F.max("end")),
        buses=F.count_distinct("bus_id"),
        work_seconds=F.sum("worked") / 1e6,
        breaks=F.max("spell_no") - 1,
        longest_work_seconds=F.max("worked_in_spell") / 1e6,
        rest_seconds=F.max(F.when(gap_us >= to_micros(min_rest), gap_us)) / 1e6,
    )
    return shifts.drop("shift_no")


@dataclass(frozen=True)
class Changeover:
    """The time required between two runs: a layover plus a straight-line deadhead to the next run's first stop."""

    layover: timedelta = timedelta(minutes=5)
    empty_kph: float = 30.0

    def fits(self, gap_us: np.ndarray, metres: np.ndarray) -> np.ndarray:
        """Return whether the gap between two runs is at least the required changeover time."""
        return (gap_us - to_micros(self.layover)) / 1e6 >= metres / (
            self.empty_kph / 3.6
        )


def build_planned_runs(
    timetable: DataFrame, stops: DataFrame, buses: DataFrame
) -> DataFrame:
    """Return each run with its `first` and `last` stop call, and the bus, depot and UTC date of the first.

    Only calls with a planned time and valid stop coordinates count. Runs need a depot and a positive duration.
    """
    calls = timetable.where("planned_at IS NOT NULL").join(
        stops.where(is_valid_position()), "stop_id"
    )
    call = F.struct("bus_id", "planned_at", "lat", "lon")
    order = F.struct("stop_seq", "call_id")
    endpoints = calls.groupBy("run_id").agg(
        F.min_by(call, order).alias("first"), F.max_by(call, order).alias("last")
    )
    runs = materialize(
        endpoints.where("last.planned_at > first.planned_at").select(
            "*", "first.bus_id"
        )
    )
    depots = buses.where("depot_id IS NOT NULL").select("bus_id", "depot_id")
    return runs.join(depots, "bus_id").withColumn(
        "service_date", utc_date("first.planned_at")
    )


def assign_runs_to_blocks(
    runs: DataFrame, changeover: Changeover = Changeover()
) -> DataFrame:
    """Assign each run from `build_planned_runs` to a block, minimizing the buses needed per depot and date.

    The minimum is exact. Each depot and date is solved in one task, which stores a few values per run and no pairs.
    """

    def assign_daily_blocks(daily_runs: pa.Table) -> pa.Table:
        daily_runs = daily_runs.sort_by(
            [("start_us", "ascending"), ("run_id", "ascending")]
        )
        start, end, from_lat, from_lon, to_lat, to_lon = (
            daily_runs[name].to_numpy()
            for name in (
                "start_us",
                "end_us",
                "from_lat",
                "from_lon",
                "to_lat",
                "to_lon",
            )
        )

        def can_precede(run: int, candidates: np.ndarray) -> np.ndarray:
            metres = _great_circle_metres(
                to_lat[run], to_lon[run], from_lat[candidates], from_lon[candidates]
            )
            return changeover.fits(start[candidates] - end[run], metres)

        blocks = minimum_path_cover(len(daily_runs), can_precede)
        needed, planned = (
            np.full(len(daily_runs), n)
            for n in (blocks.max(), len(daily_runs["bus_id"].unique()))
        )
        block_columns = {
            "block_no": blocks,
            "buses_needed": needed,
            "buses_planned": planned,
        }
        return pa.table(
            {name: daily_runs[name] for name in _RUN_COLUMNS} | block_columns
        )

    flattened = runs.selectExpr(
        "run_id",
        "depot_id",
        "service_date",
        "bus_id",
        "unix_micros(first.planned_at) AS start_us",
        "unix_micros(last.planned_at) AS end_us",
        "first.lat AS from_lat",
        "first.lon AS from_lon",
        "last.lat AS to_lat",
        "last.lon AS to_lon",
    )
    assigned = flattened.groupBy("depot_id", "service_date").applyInArrow(
        assign_daily_blocks, _BLOCK_SCHEMA
    )
    ts_renames = {"start_us": "start_ts", "end_us": "end_ts"}
    return assigned.withColumns(
        {name: F.timestamp_micros(name) for name in ts_renames}
    ).withColumnsRenamed(ts_renames)


def _great_circle_metres(
    lat: float, lon: float, lats: np.ndarray, lons: np.ndarray
) -> np.ndarray:
    """Return great-circle distances from one position to many; identical positions give exactly 0."""
    lon_term = (
        np.cos(np.radians(lat))
        * np.cos(np.radians(lats))
        * np.sin(np.radians(lons - lon) / 2) ** 2
    )
    haversine = np.sin(np.radians(lats - lat) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def driver_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each driver's shifts, driving time, breaks and rest across all buses, for working-time compliance."""
    return find_shifts(read_tracks(spark, data_dir))


def bus_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily blocks that minimize each depot's bus count, alongside the currently planned count."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("timetable", "planned_stops", "buses")
    )
    return assign_runs_to_blocks(build_planned_runs(*tables))
