"""Tests for trip records against hand-calculated values, and for their query plans."""

import json

import pytest

from tests.building import make_df, make_ping
from tests.comparing import assert_same_rows, collect_rows
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.documents import parse_documents, to_documents
from tripwright.operators.events import count_speeding, hard_brake_events
from tripwright.operators.motion import read_tracks, split_trips, build_tracks
from tripwright.operators.trips import gap_trips, summarize, trip_slots

# Event ID, seconds, longitude, speed, fuel, mileage, g-force. The event ID's first letter identifies the bus.
TRACKS = [
    ("a1", 0, 0.0, None, 80, 1000, None),
    ("a2", 10, 0.001, 60, 79, None, -0.5),
    ("a3", 20, 0.002, None, None, None, -0.75),
    ("a4", 30, 0.002, 0, 95, None, -0.6),
    ("a5", 40, 0.003, None, 94, 1000.5, 0.25),
    ("b1", 0, 0.0, None, 50, 10, None),
    ("c1", 0, 0.0, 50, None, None, None),
    ("c2", 1800, 0.1, 50.5, None, 7, None),
    ("c3", 3601, 0.2, 0, None, None, None),
    ("d1", 0, 0.0, None, None, None, None),
    ("d2", 0, 0.001, 10, None, 5, None),
    ("e1", -3600, 0.0, 30, None, 100, None),
    ("e2", 0, 0.25, 30, None, 130, None),
]
PING_OVERRIDES = {
    "a1": {"driver_phone_id": None},
    "e1": {"event_time": "2024-01-01T09:00:00+02:00"},
}


@pytest.fixture(scope="module")
def tracks(spark):
    rows = []
    for event_id, seconds, *readings in reversed(TRACKS):
        ids = {
            "dongle_id": f"dg-{event_id}",
            "driver_id": f"dr-{event_id}",
            "driver_phone_id": f"ph-{event_id}",
        }
        fields = dict(zip(("lon", "speed", "fuel", "mileage", "g_force"), readings))
        rows.append(
            make_ping(
                event_id,
                event_id[0].upper(),
                seconds,
                **ids | fields | PING_OVERRIDES.get(event_id, {}),
            )
        )
    return build_tracks(make_df(spark, "pings", rows), keep_repeats=True)


@pytest.fixture(scope="module")
def records(tracks):
    return {row["bus_id"]: row for row in collect_rows(summarize(tracks))}


def get_values_per_bus(records, column):
    return [records[bus_id][column] for bus_id in "ABCDE"]


def test_missing_speeds_are_filled_from_next_ping_only(records):
    speeds = [
        [sample["speed"] for sample in samples]
        for samples in get_values_per_bus(records, "speeding")
    ]
    assert speeds == [
        [pytest.approx(40.074784), 60, 0, 0],
        [],
        [50, 50.5, 0],
        [10],
        [30, 30],
    ]


def test_every_stationary_ping_counts_as_stop(records):
    longitudes = [
        [stop["lon"] for stop in stops]
        for stops in get_values_per_bus(records, "bus_stops")
    ]
    assert longitudes == [[0.002, 0.002], [], [0.2], [], []]


def test_hard_brake_requires_g_force_strictly_below_threshold(records):
    assert get_values_per_bus(records, "hard_brakes") == [2, 0, 0, 0, 0]


def test_fuel_is_max_minus_min_and_distance_uses_first_and_last_pings(records):
    assert get_values_per_bus(records, "fuel_consumed") == [16, 0, None, None, None]
    assert get_values_per_bus(records, "distance_covered") == [0.5, 0, None, 0, 30]


def test_ids_and_times_come_from_first_and_last_pings_in_utc_order(records):
    assert get_values_per_bus(records, "driver_phone_id") == [
        None,
        "ph-b1",
        "ph-c1",
        "ph-d1",
        "ph-e1",
    ]
    assert records["E"]["trip_start_time"] == "2024-01-01T09:00:00+02:00"
    assert records["E"]["trip_end_time"] == "2024-01-01T08:00:00Z"


def test_speed_limit_is_exclusive_and_configurable(tracks):
    for limit, expected in ((50, [1, 0, 1, 0, 0]), (30, [2, 0, 2, 0, 0])):
        assert [
            row.speeding_count
            for row in count_speeding(tracks, limit).orderBy("bus_id").collect()
        ] == expected
        assert [
            len(row.speeding)
            for row in summarize(tracks, limit).orderBy("bus_id").collect()
        ] == expected


def test_gap_equal_to_threshold_does_not_split_trip(tracks):
    trips = (
        summarize(split_trips(tracks))
        .where("bus_id IN ('C', 'E')")
        .orderBy("bus_id", "trip_no")
    )
    assert [row.pings for row in trips.collect()] == [2, 1, 1, 1]


def test_documents_use_explicit_nulls_and_service_key_names(tracks):
    documents = {
        row.bus_id: row.document for row in to_documents(summarize(tracks)).collect()
    }
    assert documents["B"] == (
        '{"dongleId":"dg-b1","driverId":"dr-b1","busId":"B","driverPhoneId":"ph-b1",'
        '"tripStartTime":"2024-01-01T08:00:00Z","tripEndTime":"2024-01-01T08:00:00Z",'
        '"hardBrakes":0,"speeding":[],"busStops":[],"fuelConsumed":0.0,"distanceCovered":0.0}'
    )
    assert documents["C"].endswith(
        '"busStops":[{"lat":0.0,"long":0.2}],"fuelConsumed":null,"distanceCovered":null}'
    )


def test_legacy_documents_use_hand_brakes_key(tracks):
    parsed_row = (
        parse_documents(to_documents(summarize(tracks), legacy_keys=True))
        .where("bus_id = 'A'")
        .first()
    )
    document = json.loads(parsed_row.document)
    assert (document["handBrakes"], parsed_row.hard_brakes) == (2, 2)
    assert "hardBrakes" not in document


def test_slot_based_trips_match_window_based_trips(spark, data_dirs):
    pings = read_valid_pings(spark, data_dirs["awkward"])
    window_trips = summarize(split_trips(read_tracks(spark, data_dirs["awkward"])))
    slot_trips = trip_slots(pings).select("bus_id", "trip_start").distinct()
    assert_same_rows(
        collect_rows(slot_trips),
        collect_rows(window_trips.select("bus_id", "trip_start")),
    )


def test_trip_plan_has_one_scan_one_shuffle_and_no_python_udfs(
    spark, data_dirs, capsys
):
    gap_trips(spark, data_dirs["small"]).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("RLIKE")) == (
        1,
        1,
        1,
    )
    assert "Python" not in plan


def test_hard_brake_filter_is_pushed_down_without_shuffle(spark, data_dirs, capsys):
    hard_brake_events(spark, data_dirs["small"]).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThan(g_force,-0.5)" in plan
    assert "Exchange" not in plan
