"""Order each bus's pings by time and derive motion metrics from consecutive positions.

Throughout the library, `tracks` is a `Timeline` of valid pings keyed by bus.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import CollectList, Timeline
from tripwright.functions.driving import is_impossible_move
from tripwright.functions.geo import haversine_metres
from tripwright.functions.instants import seconds_between
from tripwright.operators.contract import filter_valid_pings
from tripwright.rules import TRIP_GAP
from tripwright.schema import PING_ORDER
from tripwright.sources.tables import read_table

# Timestamp and position of a GPS fix. The operators below read these columns from neighbouring pings.
FIX_COLUMNS = ("event_ts", "lat", "lon")


def build_tracks(
    pings: DataFrame, *, keep_repeats: bool = False, key: str = "bus_id"
) -> Timeline:
    """Filter out invalid pings and build a timeline per `key`, ordered by timestamp and event ID."""
    return Timeline.of(
        filter_valid_pings(pings),
        [key],
        PING_ORDER,
        keep_copies=keep_repeats,
        sizes_from=pings,
    )


def read_tracks(
    spark: SparkSession, data_dir: str, *, keep_repeats: bool = False
) -> Timeline:
    """Read the pings from `data_dir` and build their tracks."""
    return build_tracks(read_table(spark, data_dir, "pings"), keep_repeats=keep_repeats)


def metres_to(neighbour: str) -> Column:
    """Return the distance in metres between a ping and its `prev` or `next` neighbour."""
    return haversine_metres("lat", "lon", f"{neighbour}.lat", f"{neighbour}.lon")


def seconds_to(neighbour: str) -> Column:
    """Return the absolute time difference in seconds between a ping and its `prev` or `next` neighbour."""
    return F.abs(seconds_between("event_ts", f"{neighbour}.event_ts"))


def kph_to(neighbour: str) -> Column:
    """Return the straight-line speed to the neighbour, or null if it is missing or no time has elapsed."""
    return F.try_divide(metres_to(neighbour), seconds_to(neighbour)) * 3.6


def is_within(neighbour: str, gap: timedelta = TRIP_GAP) -> Column:
    """Check whether the time to the neighbour is at most `gap`. Null if there is no neighbour."""
    return seconds_to(neighbour) <= gap.total_seconds()


def is_reachable(neighbour: str) -> Column:
    """Check whether a bus could cover the distance to the neighbour in the elapsed time. Null if there is none."""
    return ~is_impossible_move(metres_to(neighbour), seconds_to(neighbour))


def is_spike() -> Column:
    """Check for a GPS outlier: a ping unreachable from both `prev` and `next`, which are reachable from each other."""
    direct_metres = haversine_metres("prev.lat", "prev.lon", "next.lat", "next.lon")
    is_direct_move_possible = ~is_impossible_move(
        direct_metres, seconds_between("prev.event_ts", "next.event_ts")
    )
    return F.coalesce(
        ~is_reachable("prev") & ~is_reachable("next") & is_direct_move_possible,
        F.lit(False),
    )


def drop_spikes(tracks: Timeline) -> Timeline:
    """Drop isolated GPS outliers and pings at (0, 0), which indicates that the receiver had no fix."""
    located_tracks = tracks.where("lat != 0 OR lon != 0").with_neighbours(*FIX_COLUMNS)
    return located_tracks.where(~is_spike()).transform(
        lambda pings: pings.drop("prev", "next")
    )


def with_segments(tracks: Timeline) -> Timeline:
    """Pair each ping with `next` and add `metres`, `seconds` and `derived_kph`, all null for the last ping."""
    return tracks.with_next(*FIX_COLUMNS).with_columns(
        metres=metres_to("next"), seconds=seconds_to("next"), derived_kph=kph_to("next")
    )


def fill_speed(tracks: Timeline, within: timedelta | None = None) -> Timeline:
    """Impute a null `speed` from the straight-line speed to the `next` ping and set the `imputed` flag.

    A reported speed is never overwritten, even if it is 0. Speed is not imputed for the last ping,
    or when the next ping has the same timestamp or is more than `within` (if given) later.
    """
    derived_kph = (
        kph_to("next")
        if within is None
        else F.when(is_within("next", within), kph_to("next"))
    )
    return (
        tracks.with_next(*FIX_COLUMNS)
        .with_columns(speed=F.coalesce("speed", derived_kph), imputed=F.isnull("speed"))
        .with_columns(imputed=F.expr("imputed AND speed IS NOT NULL"))
    )


def split_trips(tracks: Timeline, gap: timedelta = TRIP_GAP) -> Timeline:
    """Sessionize tracks into trips at inactivity gaps longer than `gap`. `trip_no` starts at 1 for each bus."""
    return tracks.with_previous("event_ts").runs(
        "trip_no", continues=is_within("prev", gap)
    )


def split_stints(tracks: Timeline, gap: timedelta = TRIP_GAP) -> Timeline:
    """Split tracks at driver changes or inactivity gaps longer than `gap`, incrementing `stint_no`."""
    is_same_stint = F.expr("prev.driver_id = driver_id") & is_within("prev", gap)
    return (
        tracks.with_previous("event_ts", "driver_id")
        .runs("stint_no", continues=is_same_stint)
        .within("driver_id")
    )


def find_episodes(
    tracks: Timeline, condition: Column, gap: timedelta = TRIP_GAP
) -> Timeline:
    """Group consecutive pings that match `condition` into episodes, also splitting at gaps longer than `gap`."""
    matching = (
        tracks.with_columns(_meets=condition)
        .with_previous("event_ts", "_meets")
        .where("_meets")
    )
    return matching.runs(
        "episode_no", continues=F.col("prev._meets") & is_within("prev", gap)
    )


def time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid ping a per-bus sequence number in time order."""
    tracks = read_tracks(spark, data_dir, keep_repeats=True)
    return tracks.numbered().rows.select(
        "bus_id", "seq", "event_id", "event_time", "event_ts"
    )


def bus_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bus with a time-ordered array of its positions and reported speeds."""
    tracks = read_tracks(spark, data_dir, keep_repeats=True)
    return tracks.agg(
        pings=F.count("*"), track=CollectList(F.struct(*FIX_COLUMNS, "speed"))
    )


def ping_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid ping's sequence number, its next ping, and the distance, time and speed between them."""
    segments = with_segments(read_tracks(spark, data_dir, keep_repeats=True)).numbered()
    next_columns = (
        "next.event_ts AS next_ts",
        "next.lat AS next_lat",
        "next.lon AS next_lon",
    )
    return segments.rows.selectExpr(
        "bus_id",
        "seq",
        "event_id",
        "event_ts",
        *next_columns,
        "metres",
        "seconds",
        "derived_kph",
    )


def segment_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the great-circle distance of each segment between consecutive pings of a bus."""
    return (
        ping_segments(spark, data_dir)
        .where("next_ts IS NOT NULL")
        .select("bus_id", "seq", "event_id", "metres")
    )


def segment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and speed of each segment between consecutive pings of a bus."""
    segments = ping_segments(spark, data_dir).where("next_ts IS NOT NULL")
    return segments.select("bus_id", "seq", "event_id", "seconds", "derived_kph")


def impute_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid ping's speed, imputing missing values from the next position."""
    imputed_tracks = fill_speed(
        read_tracks(spark, data_dir, keep_repeats=True)
    ).numbered()
    return imputed_tracks.rows.select(
        "bus_id", "seq", "event_id", "event_ts", "speed", "imputed"
    )
