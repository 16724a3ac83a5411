"""Track resampling and simplification for replay and map rendering."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.line_simplification import simplify
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.geo import EARTH_RADIUS_M
from tripwright.functions.instants import to_micros
from tripwright.operators.motion import FIX_COLUMNS, is_within, read_tracks, split_trips
from tripwright.schema import PING_ORDER


def resample(
    tracks: Timeline,
    interval: timedelta = timedelta(minutes=1),
    max_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Resample bus positions at multiples of `interval`, interpolating between pings at most `max_gap` apart."""
    interval_micros = to_micros(interval)
    # Each ping covers [its timestamp, the next ping's), or only its own timestamp if no ping follows within `max_gap`.
    segments = (
        tracks.with_next(*FIX_COLUMNS)
        .rows.withColumns(
            {"start": F.unix_micros("event_ts"), "end": F.unix_micros("next.event_ts")}
        )
        .withColumns(
            {
                "first": F.expr(f"start + pmod(-start, {interval_micros})"),
                "last": F.when(is_within("next", max_gap), F.col("end") - 1).otherwise(
                    F.col("start")
                ),
            }
        )
    )
    position_exprs = (
        f"if(moment = start, {name}, {name} + (next.{name} - {name}) * ((moment - start) / (end - start))) AS {name}"
        for name in ("lat", "lon")
    )
    return (
        segments.where("first <= last")
        .withColumn(
            "moment", F.explode(F.expr(f"sequence(first, last, {interval_micros}L)"))
        )
        .selectExpr(
            "bus_id",
            "timestamp_micros(moment) AS minute_ts",
            *position_exprs,
            "moment > start AS interpolated",
        )
    )


def simplify_trips(tracks: Timeline, tolerance_m: float = 25.0) -> DataFrame:
    """Simplify each trip to within `tolerance_m`, using an equirectangular projection at its first ping's latitude."""
    projected_trips = (
        split_trips(tracks)
        .with_running(
            seq=("sum", F.lit(1)), origin=("min", F.struct(*PING_ORDER, "lat"))
        )
        .with_columns(
            x=F.expr(f"{EARTH_RADIUS_M} * radians(lon) * cos(radians(origin.lat))"),
            y=F.expr(f"{EARTH_RADIUS_M} * radians(lat)"),
            started=F.unix_micros("origin.event_ts"),
        )
    )
    simplified_trips = simplify(
        projected_trips, tolerance_m, "event_id", "started", "lat", "lon"
    )
    return simplified_trips.selectExpr(
        "event_id",
        "bus_id",
        "timestamp_micros(started) AS trip_start",
        "seq",
        "lat",
        "lon",
    )


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all bus tracks to aligned one-minute intervals."""
    return resample(read_tracks(spark, data_dir))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each trip to the points needed to draw it within a 25-metre tolerance."""
    return simplify_trips(read_tracks(spark, data_dir))
