"""Tests for the shuffle volume of zone reports when the zones table is too large to broadcast."""

import pytest

from tests.building import make_df, make_ping
from tests.measuring import shuffle_totals
from tests.test_boundaries import make_zone
from tripwright.analytics import zones
from tripwright.operators.motion import build_tracks
from tripwright.session import temporary_settings

PING_COUNT = 5_000
# Squares of five sizes, with one corner at (-1, -1).
SQUARE_ZONES = [
    make_zone(
        zone_id,
        30 + zone_id,
        (-1, -1),
        (-1, side - 1),
        (side - 1, side - 1),
        (side - 1, -1),
    )
    for zone_id, side in enumerate((0.01, 0.04, 0.16, 0.64, 2.56))
]


@pytest.fixture
def measured(spark, tmp_path):
    """Provide a function that runs a report on the square zones and returns selected columns and shuffled row count."""

    def run_report(report, pings: list[dict], *columns: str) -> tuple[list[tuple], int]:
        tracks = build_tracks(make_df(spark, "pings", pings))
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            with shuffle_totals(spark, tmp_path / "log") as shuffle_metrics:
                rows = (
                    report(tracks, make_df(spark, "speed_zones", SQUARE_ZONES))
                    .select(*columns)
                    .collect()
                )
        return sorted(map(tuple, rows)), shuffle_metrics["rows"]

    return run_report


def test_each_ping_is_joined_once_regardless_of_zone_size_count(measured):
    pings = [make_ping(f"e{n}", "bus", n, lat=9.0, lon=9.0) for n in range(PING_COUNT)]
    for n, coordinate in {1: -0.995, 2: -0.9, 3: -0.995}.items():
        pings[n] |= {"lat": coordinate, "lon": coordinate}
    visits, shuffled_rows = measured(
        zones.find_zone_visits, pings, "zone_id", "first_event_id", "pings"
    )
    assert visits == [
        (0, "e1", 1),
        (0, "e3", 1),
        (1, "e1", 1),
        (1, "e3", 1),
        (2, "e1", 3),
        (3, "e1", 3),
        (4, "e1", 3),
    ]
    assert PING_COUNT <= shuffled_rows < 2.2 * PING_COUNT


def test_pings_within_lowest_speed_limit_are_filtered_before_join(measured):
    pings = [
        make_ping(f"e{n}", "bus", n, lat=-0.995, lon=-0.995, speed=30.0)
        for n in range(PING_COUNT)
    ]
    pings[1] |= {"speed": 30.5}
    pings[3] |= {"speed": None}
    pings[4] |= {"speed": 30.5, "lat": -0.9}
    speeding, shuffled_rows = measured(
        zones.find_zone_speeding, pings, "event_id", "zone_id"
    )
    assert speeding == [("e1", 0), ("e3", 0)]
    assert PING_COUNT <= shuffled_rows < 1.2 * PING_COUNT
