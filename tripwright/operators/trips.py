"""Aggregate pings into trip records with hard brakes, speeds, stops, fuel consumption and distance."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import CollectList, Timeline
from tripwright.functions.driving import is_hard_brake, is_speeding, is_standing
from tripwright.functions.instants import seconds_between, time_bucket
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import fill_speed, read_tracks, split_trips
from tripwright.rules import SPEED_LIMIT_KPH, TRIP_GAP
from tripwright.schema import PING_ORDER

TRIP_SCHEMA = (
    "dongle_id string, driver_id string, bus_id string, driver_phone_id string, "
    "trip_start_time string, trip_end_time string, hard_brakes bigint, "
    "speeding array<struct<time:string,speed:double>>, bus_stops array<struct<lat:double,lon:double>>, "
    "fuel_consumed double, distance_covered double"
)
TRIP_COLUMNS = tuple(field.split()[0] for field in TRIP_SCHEMA.split(", "))

_ID_COLUMNS = ("dongle_id", "driver_id", "driver_phone_id")
# Ping columns required to build a trip record, in addition to the sort keys.
TRIP_INPUT_COLUMNS = (
    "bus_id",
    *_ID_COLUMNS,
    "event_time",
    "lat",
    "lon",
    "speed",
    "fuel",
    "mileage",
    "g_force",
)


def first_and_last_pings(
    *columns: str, order: Sequence[str] = PING_ORDER
) -> tuple[Column, Column]:
    """Build aggregates that return `columns` as a struct for the first and last ping in each group."""
    values = F.struct(*columns)
    sort_key = F.struct(*order)
    return F.min_by(values, sort_key), F.max_by(values, sort_key)


def _identity_columns(first_ping: Column) -> list[Column]:
    """Return the first ping's IDs. A null phone ID stays null even if later pings have one."""
    return [first_ping[name].alias(name) for name in _ID_COLUMNS]


def _time_bounds(first_ping: Column, last_ping: Column) -> list[Column]:
    """Return the raw `event_time` strings of the first and last ping, as reported by the dongle."""
    return [
        first_ping["event_time"].alias("trip_start_time"),
        last_ping["event_time"].alias("trip_end_time"),
    ]


def _hard_brakes() -> Column:
    return F.count_if(is_hard_brake()).alias("hard_brakes")


def _fuel_consumed() -> Column:
    """Return the maximum minus the minimum fuel reading. Refuelling mid-trip distorts the result."""
    return (F.max("fuel") - F.min("fuel")).alias("fuel_consumed")


def _distance_covered(first_ping: Column, last_ping: Column) -> Column:
    """Return the odometer delta between the first and last ping: 0 if one reading is null, null if both are."""
    start_mileage = first_ping["mileage"]
    end_mileage = last_ping["mileage"]
    return (
        F.coalesce(end_mileage, start_mileage) - F.coalesce(start_mileage, end_mileage)
    ).alias("distance_covered")


def endpoint_columns(first_ping: Column, last_ping: Column) -> list[Column]:
    """Return the trip record columns that depend only on the first and last ping."""
    return [
        *_identity_columns(first_ping),
        *_time_bounds(first_ping, last_ping),
        _distance_covered(first_ping, last_ping),
    ]


def speeding_list(limit_kph: float | None = None) -> CollectList:
    """Build the `speeding` aggregate, which collects all non-null speeds, or only those above `limit_kph` if given."""
    condition = F.isnotnull("speed") if limit_kph is None else is_speeding(limit_kph)
    return CollectList(F.expr("struct(event_time AS time, speed)"), condition)


def bus_stops_list() -> CollectList:
    """Build the `bus_stops` aggregate, which collects the positions of stationary pings."""
    return CollectList(F.struct("lat", "lon"), is_standing())


def trip_totals(order: Sequence[str] = PING_ORDER) -> list[Column]:
    """Build aggregates for the scalar trip record columns, plus `pings`, `trip_start` and `trip_end`.

    These use fixed-size state and require neither sorted input nor imputed speeds.
    """
    first_ping, _ = first_and_last_pings(
        *_ID_COLUMNS, "event_time", "mileage", order=order
    )
    _, last_ping = first_and_last_pings("event_time", "mileage", order=order)
    return [
        *endpoint_columns(first_ping, last_ping),
        _hard_brakes(),
        _fuel_consumed(),
        F.count("*").alias("pings"),
        F.min("event_ts").alias("trip_start"),
        F.max("event_ts").alias("trip_end"),
    ]


def summarize(tracks: Timeline, limit_kph: float | None = None) -> DataFrame:
    """Return one trip record per group, with its keys, `TRIP_COLUMNS`, `pings`, `trip_start` and `trip_end`.

    Speeds are imputed within each group of `tracks`. `speeding` contains all non-null speeds, or only
    those above `limit_kph` if given. Each record's arrays must fit in a single row; use
    `plans.trip_tables.write_flat_trips` for longer histories.
    """
    list_aggregates = {
        "speeding": speeding_list(limit_kph),
        "bus_stops": bus_stops_list(),
    }
    return fill_speed(tracks).agg(*trip_totals(tracks.order), **list_aggregates)


def trip_slots(
    pings: DataFrame, *aggregates: Column, gap: timedelta = TRIP_GAP
) -> DataFrame:
    """Sessionize pings into trips without sorting or shuffling individual pings.

    Pings in the same time bucket of width `gap` always belong to the same trip. Returns one row per
    bus and `slot` (time bucket), with `first_ts`, `last_ts`, the given aggregates and its trip's
    `trip_start`. The window processes a few dozen rows per bus per day, regardless of ping frequency.
    """
    slots = pings.groupBy("bus_id", time_bucket("event_ts", gap).alias("slot")).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        *aggregates
    )
    bus_window = Window.partitionBy("bus_id").orderBy("slot")
    is_same_trip = seconds_between("_heard_at", "first_ts") <= gap.total_seconds()
    return (
        slots.withColumn("_heard_at", F.lag("last_ts").over(bus_window))
        .withColumn(
            "trip_start",
            F.max(F.when(is_same_trip, None).otherwise(F.col("first_ts"))).over(
                bus_window
            ),
        )
        .drop("_heard_at")
    )


def gap_trips(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = TRIP_GAP,
    limit_kph: float = SPEED_LIMIT_KPH,
) -> DataFrame:
    """Return one record per trip, splitting at gaps longer than `gap` and listing only speeds above the limit."""
    trips = summarize(split_trips(read_tracks(spark, data_dir), gap), limit_kph)
    return trips.select("trip_no", "pings", *TRIP_COLUMNS)


def _aggregate_per_bus(
    spark: SparkSession, data_dir: str, *aggregates: Column
) -> DataFrame:
    return read_valid_pings(spark, data_dir).groupBy("bus_id").agg(*aggregates)


def trip_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dongle, driver and phone IDs from each bus's first ping."""
    return _aggregate_per_bus(
        spark, data_dir, *_identity_columns(first_and_last_pings(*_ID_COLUMNS)[0])
    )


def trip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw `event_time` strings of each bus's first and last ping."""
    return _aggregate_per_bus(
        spark, data_dir, *_time_bounds(*first_and_last_pings("event_time"))
    )


def hard_brake_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hard-brake events for each bus."""
    return _aggregate_per_bus(spark, data_dir, _hard_brakes())


def fuel_consumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum minus the minimum fuel level for each bus."""
    return _aggregate_per_bus(spark, data_dir, _fuel_consumed())


def distance_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odometer delta between each bus's first and last ping."""
    return _aggregate_per_bus(
        spark, data_dir, _distance_covered(*first_and_last_pings("mileage"))
    )


def speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time-ordered array of reported and imputed speeds for each bus."""
    imputed_tracks = fill_speed(read_tracks(spark, data_dir, keep_repeats=True))
    return imputed_tracks.agg(speeding=speeding_list())


def stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time-ordered array of stop positions for each bus."""
    imputed_tracks = fill_speed(read_tracks(spark, data_dir, keep_repeats=True))
    return imputed_tracks.agg(bus_stops=bus_stops_list())
