"""Boundary tests for the zone, timetable, fuel and encounter reports, with hand-computed expected values."""

import math
from itertools import count

import pytest

from tests.building import at, make_ping, write_tables
from tests.comparing import collect_rows
from tripwright.catalog import QUERIES

HOUR, MILLISECOND = 3_600, 0.001
# Degrees of latitude per metre.
DEGREES_PER_METRE = math.degrees(1 / 6_378_100)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns the selected columns as sorted tuples."""

    def run_query(name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        result = QUERIES[name](
            spark, write_tables(tmp_path / name, **tables)
        ).selectExpr(*columns.split(", "))
        return [
            tuple(row.values())
            for row in collect_rows(result.orderBy(*range(1, len(result.columns) + 1)))
        ]

    return run_query


def make_track(bus_id: str, fields: str, *readings: tuple) -> list[dict]:
    """Build pings from (seconds, *field values) tuples, with event IDs `<bus_id>0`, `<bus_id>1` and so on."""
    field_names = fields.split()
    return [
        make_ping(f"{bus_id}{i}", bus_id, seconds, **dict(zip(field_names, values)))
        for i, (seconds, *values) in enumerate(readings)
    ]


def make_zone(zone_id: int, limit_kph: float | None, *corners: tuple) -> dict:
    corners = corners or [(0, 0), (0, 4), (4, 4), (4, 0)]
    return {
        "zone_id": zone_id,
        "limit_kph": limit_kph,
        "corners": [{"lat": lat, "lon": lon} for lat, lon in corners],
    }


def test_zone_speeding_requires_exceeding_lowest_valid_zone_limit(report):
    concave_polygon = (0, 0), (4, 0), (4, 1), (1, 1), (1, 3), (4, 3), (4, 4), (0, 4)
    zones = [
        make_zone(1, 50),
        make_zone(3, 30, *concave_polygon),
        make_zone(2, 30, *concave_polygon[::-1]),
        make_zone(4, None),
        make_zone(5, math.nan),
    ]
    zones += [
        make_zone(6, 5, (0, 0), (4, 4)),
        make_zone(7, 5, (0, 0), (0, 9), (9, 9), (9, None)),
    ]
    readings = (
        (0, 0.5, 2, 30),
        (1, 0.5, 2, 30.01),
        (2, 3, 2, 50),
        (3, 3, 2, 51),
        (4, 5, 2, 200),
        (5, 0.5, 2, None),
    )
    pings = 2 * make_track("a", "lat lon speed", *readings)
    assert report(
        "zone_speeding", "event_id, zone_id", pings=pings, speed_zones=zones
    ) == [("a1", 2), ("a3", 1)]


def test_zone_visit_ends_on_exit_or_gap_over_30_minutes(report):
    pings = make_track(
        "a",
        "lat lon",
        (0, 1, 1),
        (1_800, 1, 1),
        (3_600, 5, 1),
        (3_601, 1, 1),
        (5_401 + MILLISECOND, 1, 1),
    )
    actual = report(
        "zone_visits",
        "first_event_id, pings, left_at",
        pings=2 * pings,
        speed_zones=[make_zone(1, None)],
    )
    assert actual == [("a0", 2, at(3_600)), ("a3", 1, None), ("a4", 1, None)]


STOPS = [
    {"stop_id": stop_id, "lat": float(stop_id), "lon": 0.0} for stop_id in (1, 2, 3, 91)
]


def make_timetable(*runs: list[tuple]) -> list[dict]:
    """Build timetable rows from runs, each a list of (bus ID, stop ID, planned time in seconds) tuples."""
    call_ids = count()
    return [
        {
            "call_id": next(call_ids),
            "run_id": run_id,
            "stop_seq": seq,
            "bus_id": bus_id,
            "stop_id": stop_id,
            "planned_at": at(seconds),
        }
        for run_id, calls in enumerate(runs)
        for seq, (bus_id, stop_id, seconds) in enumerate(calls)
    ]


def test_scheduled_stop_is_served_within_50_metres_and_15_minutes(report):
    pings = make_track(
        "a",
        "lat",
        (0, 1 + 49.9 * DEGREES_PER_METRE),
        (10, 1.0),
        (20, 2 + 50.1 * DEGREES_PER_METRE),
    )
    planned = [
        ("a", 1, 900),
        ("a", 1, 900 + MILLISECOND),
        ("a", 1, -900),
        ("a", 1, -900 - MILLISECOND),
        ("a", 2, 20),
    ]
    timetable = make_timetable([*planned, (None, 1, 0), ("a", 7, 0), ("a", 91, 0)])
    tables = {"pings": pings, "timetable": timetable, "planned_stops": STOPS}
    actual = report("timetable_adherence", "call_id, status, delay_seconds", **tables)
    served = [("served", -900), ("served", -890.001), ("served", 900)]
    assert [row[1:] for row in actual] == [
        *served,
        ("no_signal", None),
        ("missed", None),
        *3 * [("incomplete", None)],
    ]


def test_travel_times_use_discrete_percentiles_and_do_not_span_unserved_stops(report):
    travel_seconds = {"a": 100, "b": 200, "c": 300, "d": 700}
    pings = [
        row
        for bus_id, seconds in travel_seconds.items()
        for row in make_track(bus_id, "lat", (0, 1.0), (seconds, 2.0))
    ]
    runs = [
        [(bus_id, 1, 0), (bus_id, 2, seconds / 2)]
        for bus_id, seconds in travel_seconds.items()
    ]
    runs += [
        [("a", 1, 0), ("a", 3, 50), ("a", 2, 100)],
        [("a", 2, 0), ("a", 1, 100)],
        [("a", 1, 0), ("a", 1, 9)],
    ]
    columns = (
        "from_stop_id, to_stop_id, legs, median_seconds, p90_seconds, planned_seconds"
    )
    actual = report(
        "stop_travel_times",
        columns,
        pings=pings,
        timetable=make_timetable(*runs),
        planned_stops=STOPS,
    )
    assert actual == [(1, 2, 4, 200, 700, 162.5)]


def test_route_deviation_measures_distance_to_segments_and_endpoints_during_run(report):
    readings = (
        (-1, 9.0, 0.0),
        (0, 1.5, 0.0),
        (5, 1 - 999 * DEGREES_PER_METRE, 0.0),
        (60, 2 + 1_001 * DEGREES_PER_METRE, 0.0),
        (61, 9.0, 0.0),
    )
    lon_offset = 500 * DEGREES_PER_METRE / math.cos(math.radians(2.5))
    pings = (
        2 * make_track("a", "lat lon", *readings)
        + make_track("b", "lat lon", (1, 2.5, lon_offset))
        + make_track("c", "lat", (0, 3.0))
    )
    timetable = make_timetable(
        [("a", 1, 0), ("a", 2, 60)],
        [("b", 1, 0), ("b", 2, 1), ("b", 3, 2)],
        [("c", 3, 0)],
    )
    columns = "bus_id, pings, off_route, round(max_metres)"
    actual = report(
        "route_deviation",
        columns,
        pings=pings,
        timetable=timetable,
        planned_stops=STOPS,
    )
    assert actual == [("a", 3, 1, 1_001), ("b", 1, 0, 500), ("c", 1, 0, 0)]


BUSES = [{"bus_id": "a", "tank_litres": 200.0}, {"bus_id": "b", "tank_litres": 0.0}]


def test_refuel_event_requires_increase_of_at_least_5_points(report):
    pings = make_track(
        "a",
        "fuel",
        (0, 10),
        (1, 14.5),
        (2, None),
        (900 * HOUR, 19.5),
        (901 * HOUR, 29.5),
    )
    pings += make_track("b", "fuel", (0, 0), (1, 100)) + make_track(
        "c", "fuel", (0, 0), (1, 100)
    )
    actual = report(
        "refuel_events", "event_id, fuel_before, litres", pings=pings, buses=BUSES
    )
    assert actual == [
        ("a3", 14.5, 10),
        ("a4", 19.5, 20),
        ("b1", 0, None),
        ("c1", 0, None),
    ]


def test_parked_fuel_loss_requires_gap_over_30_minutes_within_500_metres(report):
    next_readings = {
        "a": (1_801, 45, 100.5),
        "b": (1_801, 45, 99.5),
        "c": (1_800, 45, 100),
        "d": (1_801, 45.5, 100),
    }
    next_readings |= {"e": (1_801, 45, 100.75)}
    pings = [
        row
        for bus_id, reading in next_readings.items()
        for row in make_track(bus_id, "fuel mileage", (0, 50, 100), reading)
    ]
    assert report("parked_fuel_loss", "event_id, points_lost", pings=pings) == [
        ("a1", 5),
        ("b1", 5),
    ]


def test_fuel_economy_excludes_refuels_and_odometer_resets_and_jumps(report):
    readings = (
        (0, 50, 0),
        (1, 40, 50),
        (2, 44, 50),
        (3, 49, 60),
        (4, 30, 110.5),
        (5, 29, 0),
        (6, 20, 25),
    )
    pings = make_track("a", "fuel mileage", *readings) + make_track(
        "b", "fuel mileage", (0, 9, 7), (1, 8, 7)
    )
    actual = report(
        "fuel_economy",
        "bus_id, km, fuel_points, litres, litres_per_100km",
        pings=pings,
        buses=BUSES,
    )
    assert actual == [("a", 75, 15, 30, 40), ("b", 0, 1, None, None)]


def test_fuel_purchase_check_uses_readings_from_3_days_to_10_minutes_before_purchase(
    report,
):
    pings = make_track("a", "fuel", (0, 25), (1_000, 75), (100 * HOUR, 100))
    purchase_cases = [
        (600, 110),
        (600, 110.5),
        (600 - MILLISECOND, 110),
        (1_000, -5),
        (28 * HOUR - 1, 50),
        (28 * HOUR, 50),
    ]
    purchase_cases += [(72 * HOUR + 1_000, 61), (72 * HOUR + 1_001, 61)]
    purchases = [
        {
            "purchase_id": purchase_id,
            "bus_id": "a",
            "bought_at": at(seconds),
            "litres": litres,
        }
        for purchase_id, (seconds, litres) in enumerate(purchase_cases)
    ]
    tables = {"pings": pings, "buses": BUSES, "fuel_purchases": 2 * purchases}
    assert report(
        "fuel_purchase_check", "purchase_id, fuel_before, fuel_after, verdict", **tables
    ) == [
        (0, 25, 75, "ok"),
        (1, 25, 75, "excess"),
        (2, None, 75, "unknown"),
        (3, 25, 75, "unknown"),
        (4, 75, None, "unknown"),
        (5, 75, 100, "ok"),
        (6, 75, 100, "excess"),
        (7, None, 100, "unknown"),
    ]


def test_bus_encounters_match_last_fix_per_minute_within_100_metres(report):
    pings = make_track(
        "a",
        "lat lon",
        (0, 1, 180),
        (59, 0, 0),
        (60, 1, 180),
        (120, 1, 180),
        (180, 1, 180),
    )
    near_lat = 1 + 99.9 * DEGREES_PER_METRE
    far_lat = 1 + 100.1 * DEGREES_PER_METRE
    pings += make_track(
        "B",
        "lat lon",
        (60 - MILLISECOND, near_lat, -180),
        (60, far_lat, 180),
        (120, 1, 180),
        (121, 5, 180),
    )
    pings += make_track("c", "lat lon", (59, 0, 0), (240, 1, 180))
    actual = report(
        "bus_encounters",
        "bus_a, bus_b, minutes_together, first_minute, min_metres",
        pings=pings,
    )
    assert actual == [("B", "a", 1, at(0), pytest.approx(99.9))]


def test_driver_overlaps_require_positive_duration(report):
    times_by_bus = {
        "a": (0, 1_800, 3_601, 3_700),
        "b": (1_799, 1_900),
        "touching": (3_700, 3_800),
        "instant": (100,),
    }
    pings = [
        row
        for bus_id in times_by_bus
        for row in make_track(
            bus_id, "driver_id", *((seconds, "one") for seconds in times_by_bus[bus_id])
        )
    ]
    pings += make_track("other", "driver_id", (0, "One"), (100, "One"))
    actual = report(
        "driver_overlaps", "event_a, event_b, overlap_start, overlap_end", pings=pings
    )
    assert actual == [("a0", "b0", at(1_799), at(1_800))]
