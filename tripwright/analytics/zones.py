"""Geofence analytics: speeding and visits in school zones and other areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.polygons import PolygonIndex
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_finite
from tripwright.operators.motion import fill_speed, is_within, read_tracks
from tripwright.sources.tables import read_table


def find_zone_speeding(tracks: Timeline, zones: DataFrame) -> DataFrame:
    """Return pings that exceed the lowest limit of the zones containing them, breaking ties by lowest zone id.

    A ping that exceeds any limit also exceeds the lowest, so the point-in-polygon test only runs for exceeded limits.
    Pings too slow to exceed any zone's limit are filtered out before the lookup.
    """
    ping_columns = ("event_id", "bus_id", "driver_id", "event_ts", "speed")
    zones_with_limit = zones.where(is_finite("limit_kph")).select(
        "zone_id", "limit_kph", "corners"
    )
    min_limit = F.lit(zones_with_limit.agg(F.min("limit_kph")).first()[0])
    candidate_pings = (
        fill_speed(tracks)
        .rows.where(F.col("speed") > min_limit)
        .select(*ping_columns, "lat", "lon")
    )
    return (
        PolygonIndex(zones_with_limit, tracks.sizes_from)
        .containing(candidate_pings, only_if="speed > limit_kph")
        .groupBy(*ping_columns)
        .agg(F.min(F.struct("limit_kph", "zone_id")).alias("strictest"))
        .select(*ping_columns, "strictest.zone_id", "strictest.limit_kph")
    )


def find_zone_visits(tracks: Timeline, zones: DataFrame) -> DataFrame:
    """Group a bus's consecutive pings in a zone into visits. `left_at` is null if the bus stopped reporting there."""
    micros_to_next = F.when(
        is_within("next"), F.unix_micros("next.event_ts") - F.unix_micros("event_ts")
    )
    # Gaps and islands: `place` skips a number at each reporting gap, so `place - seq` is constant within a visit.
    numbered_tracks = (
        tracks.with_neighbours("event_ts")
        .with_running(place=("sum", F.when(is_within("prev"), 1).otherwise(2)))
        .with_columns(until_next=micros_to_next)
        .select("place", "until_next", "lat", "lon")
    )
    zone_index = PolygonIndex(zones.select("zone_id", "corners"), tracks.sizes_from)
    zone_pings = (
        numbered_tracks.transform(zone_index.containing).within("zone_id").numbered()
    )
    visit_pings = zone_pings.with_columns(visit_no=F.expr("place - seq")).within(
        "visit_no"
    )
    aggregations = {
        "entered_at": F.min("event_ts"),
        "last_seen_at": F.max("event_ts"),
        "left_at": F.expr(
            "timestamp_micros(unix_micros(max(event_ts)) + max_by(until_next, place))"
        ),
        "pings": F.count("*"),
    }
    visits = visit_pings.agg(
        first_event_id=F.min_by("event_id", "place"), **aggregations
    )
    return visits.select("zone_id", "first_event_id", "bus_id", *aggregations)


def zone_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ping that exceeds the speed limit of the zone containing it."""
    return find_zone_speeding(
        read_tracks(spark, data_dir), read_table(spark, data_dir, "speed_zones")
    )


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's zone visits with their entry and exit times."""
    return find_zone_visits(
        read_tracks(spark, data_dir), read_table(spark, data_dir, "speed_zones")
    )
