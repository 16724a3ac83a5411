"""Extract the ping-level events behind trip metrics as flat tables that scale to any number of events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_hard_brake, is_speeding, is_standing
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.motion import fill_speed, read_tracks
from tripwright.rules import HARD_BRAKE_G, SPEED_LIMIT_KPH


def find_hard_brakes(pings: DataFrame, threshold_g: float = HARD_BRAKE_G) -> DataFrame:
    """Filter valid pings to those whose g-force is strictly below the threshold."""
    hard_brakes = pings.where(is_hard_brake(threshold_g))
    return hard_brakes.select(
        "event_id", "bus_id", "driver_id", "event_ts", "lat", "lon", "g_force"
    )


def find_speed_samples(tracks: Timeline) -> DataFrame:
    """Return pings with a reported or imputed speed, including zero."""
    samples = fill_speed(tracks).rows.where("speed IS NOT NULL")
    return samples.select(
        "event_id", "bus_id", "driver_id", "event_time", "speed", "imputed"
    )


def find_speeding(tracks: Timeline, limit_kph: float = SPEED_LIMIT_KPH) -> DataFrame:
    """Return pings whose reported or imputed speed is strictly above the limit."""
    return find_speed_samples(tracks).where(is_speeding(limit_kph))


def find_stops(tracks: Timeline) -> DataFrame:
    """Return pings whose reported or imputed speed is 0. Consecutive stationary pings count as separate stops."""
    return (
        fill_speed(tracks)
        .rows.where(is_standing())
        .select("event_id", "bus_id", "event_time", "lat", "lon")
    )


def count_speeding(tracks: Timeline, limit_kph: float = SPEED_LIMIT_KPH) -> DataFrame:
    """Compute the speeding ping count, speed sample count and top speed for each bus."""
    return fill_speed(tracks).agg(
        speeding_count=F.count_if(is_speeding(limit_kph)),
        speed_samples=F.count("speed"),
        top_speed=F.max("speed"),
    )


def hard_brake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hard-brake event with its bus, driver, time and position."""
    return find_hard_brakes(read_valid_pings(spark, data_dir))


def speed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported or imputed speed with its bus and time."""
    return find_speed_samples(read_tracks(spark, data_dir, keep_repeats=True))


def speeding_events(
    spark: SparkSession, data_dir: str, limit_kph: float = SPEED_LIMIT_KPH
) -> DataFrame:
    """Return each speeding event with its time and speed."""
    return find_speeding(read_tracks(spark, data_dir, keep_repeats=True), limit_kph)


def stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and time of each stationary ping."""
    return find_stops(read_tracks(spark, data_dir, keep_repeats=True))


def speeding_count(
    spark: SparkSession, data_dir: str, limit_kph: float = SPEED_LIMIT_KPH
) -> DataFrame:
    """Count the pings above the speed limit for each bus."""
    return count_speeding(read_tracks(spark, data_dir, keep_repeats=True), limit_kph)
