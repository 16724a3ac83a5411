"""Detection of bus encounters and concurrent driver logins."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.proximity import explode_nearby_cubes, with_containing_cube
from tripwright.algorithms.slicing import salted_join
from tripwright.algorithms.time_ranges import interval_join
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.geo import haversine_metres
from tripwright.functions.instants import time_bucket_start, utc_date
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import read_tracks, split_stints
from tripwright.operators.trips import first_and_last_pings
from tripwright.storage import materialize

MEETING_RADIUS_M = 100.0


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def find_encounters(pings: DataFrame, radius_m: float = MEETING_RADIUS_M) -> DataFrame:
    """Count the minutes in which two buses were within `radius_m` of each other, per date and bus pair.

    Pings are downsampled to each bus's last position per clock minute, then self-joined on minute
    and spatial cube. Position (0, 0) means the receiver had no GPS fix and is excluded.
    """
    _, last_ping = first_and_last_pings("lat", "lon")
    by_bus_minute = pings.where("lat != 0 OR lon != 0").groupBy(
        F.col("bus_id").alias("bus"),
        time_bucket_start("event_ts", timedelta(minutes=1)).alias("minute"),
    )
    positions = materialize(
        by_bus_minute.agg(last_ping.alias("last")).select("bus", "minute", "last.*")
    )
    positions_a = _add_column_suffix(
        with_containing_cube(positions, radius_m), "a", "bus", "lat", "lon"
    )
    positions_b = _add_column_suffix(
        explode_nearby_cubes(positions, radius_m), "b", "bus", "lat", "lon"
    )
    return (
        salted_join(positions_a, positions_b, ["minute", "cube"])
        .where("bus_a < bus_b")
        .withColumn("metres", haversine_metres("lat_a", "lon_a", "lat_b", "lon_b"))
        .where(F.col("metres") <= radius_m)
        .groupBy(utc_date("minute").alias("service_date"), "bus_a", "bus_b")
        .agg(
            F.count("*").alias("minutes_together"),
            F.min("minute").alias("first_minute"),
            F.min("metres").alias("min_metres"),
        )
    )


def find_concurrent_logins(tracks: Timeline) -> DataFrame:
    """Return pairs of a driver's stints on different buses that overlap for a non-zero duration.

    Two stints overlap if and only if the later one starts during the earlier one, so each pair is matched once.
    """
    stint_pings = split_stints(tracks)
    stints = stint_pings.agg(
        event=stint_pings.first("event_id")["event_id"],
        start=F.min("event_ts"),
        end=F.max("event_ts"),
    )
    nonzero_stints = stints.where("start < end")
    stints = materialize(
        nonzero_stints.select(
            "driver_id", F.struct("bus_id", "event").alias("on"), "start", "end"
        )
    )

    later, earlier = (
        _add_column_suffix(stints, suffix, "on", "start", "end")
        for suffix in ("later", "earlier")
    )
    join_kwargs = {
        "at": "start_later",
        "start": "start_earlier",
        "end": "end_earlier",
        "finest": timedelta(seconds=1),
    }
    return (
        interval_join(later, earlier, ["driver_id"], **join_kwargs)
        .where("on_later.bus_id != on_earlier.bus_id AND start_later < end_earlier")
        .where("start_later > start_earlier OR on_later.bus_id > on_earlier.bus_id")
        .withColumns(
            {
                "a": F.least("on_later", "on_earlier"),
                "b": F.greatest("on_later", "on_earlier"),
            }
        )
        .selectExpr(
            "driver_id",
            "a.bus_id AS bus_a",
            "b.bus_id AS bus_b",
            "a.event AS event_a",
            "b.event AS event_b",
            "start_later AS overlap_start",
            "least(end_later, end_earlier) AS overlap_end",
        )
    )


def bus_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of buses in the same place at the same time, which may indicate bunching or duplicate service."""
    return find_encounters(read_valid_pings(spark, data_dir))


def driver_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers logged in on two buses at once, which makes their trip records unreliable."""
    return find_concurrent_logins(read_tracks(spark, data_dir))
