"""Synthetic fleet data made up mostly of edge cases.

Buses drive near a pole, across the antimeridian and around (0, 0) during a North American DST
transition. The data includes exact threshold values, tied timestamps, a stuck clock, a row with
hundreds of duplicates, and deliberately corrupted rows and messages.
"""

import math
import random
from datetime import timedelta, timezone
from decimal import Decimal

from tests.building import at, body, messages, make_ping

# Offset in seconds from the shared test start time to 9 March 2024, 23:00 UTC.
_START_OFFSET_SECONDS = 68 * 86_400 + 15 * 3_600
_BASE_POSITIONS = {
    "busy": (48.0, 11.0),
    "BUSY": (48.0, 11.0),
    "twin": (48.0, 11.0),
    "": (0.0, 0.0),
    "￮": (-33.0, 179.9995),
    "\U0001f68c": (-33.0, -179.9995),
    "pole's": (89.9996, 20.0),
    "pole/2": (89.9996, -160.0),
}
_STEP_SECONDS = (
    0,
    0.001,
    10,
    20,
    20,
    30,
    30,
    30,
    60,
    60,
    60,
    120,
    180,
    180.001,
    300,
    600,
)
_PAUSE_SECONDS = (1_800, 1_800.001, 7_200, 86_400)
_INVALID_OVERRIDES = (
    {"driver_id": None},
    {"bus_id": None},
    {"lat": None},
    {"event_time": "2024-02-30T10:00:00Z"},
    {"event_time": "2043-01-01"},
    {"event_time": "1969-12-31T23:59:59.9999Z"},
    {"speed": math.nan},
    {"fuel": -math.inf},
    {"event_type": "Location"},
    {"lat": 91.0, "lon": 181.0},
    {"lat": 0.0, "lon": 0.0},
    {"lat": 10.0},
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)
    timed_pings = [
        pair
        for bus_id in _BASE_POSITIONS
        for pair in _generate_track(rng, bus_id, 500 if bus_id == "busy" else 110)
    ]
    timed_pings += [
        (
            _START_OFFSET_SECONDS,
            make_ping(
                f"stuck-{n}", "stuck", _START_OFFSET_SECONDS, lon=n / 1e4, fuel=n / 2
            ),
        )
        for n in range(60)
    ]
    timed_pings += [
        (_START_OFFSET_SECONDS, make_ping("alone", "single", _START_OFFSET_SECONDS))
    ]
    timed_pings += [
        (seconds, _generate_nearby_ping(rng, row))
        for seconds, row in rng.sample(timed_pings, 150)
        if row["lat"] is not None
    ]
    parked_readings = [
        (
            _START_OFFSET_SECONDS + n * 1_800.001,
            {"fuel": 90 - 5 * n, "mileage": n * n / 2},
        )
        for n in range(3)
    ]
    timed_pings += 3 * [
        (seconds, make_ping(f"parked-{seconds}", "parked", seconds, **fields))
        for seconds, fields in parked_readings
    ]
    timed_pings += [
        next(pair for pair in timed_pings[20:] if pair[1]["speed"] is None)
    ] * 300 + rng.sample(timed_pings, 40)
    rng.shuffle(timed_pings)
    stops, calls = _generate_stops_and_timetable(rng, timed_pings)
    return {
        "pings": [row for _, row in timed_pings if rng.random() < 0.85],
        "ping_messages": _generate_messages(rng, timed_pings),
        "buses": [
            {
                "bus_id": bus_id,
                "depot_id": rng.choice([1, 1, 2, None]),
                "tank_litres": litres,
            }
            for bus_id, litres in zip(
                ["silent", *_BASE_POSITIONS],
                [90.0, 100.0, 0.0, 80.0, 60.0, math.nan, None, math.inf],
            )
        ],
        "planned_stops": stops,
        "timetable": calls,
        "speed_zones": _generate_zones(rng),
        "fuel_purchases": 2
        * [
            _generate_purchase(rng, purchase_id, *rng.choice(timed_pings))
            for purchase_id in range(60)
        ],
        "breakdowns": _generate_tickets(
            rng,
            [
                *rng.sample(timed_pings, 30),
                (0, {"bus_id": None}),
                (0, {"bus_id": "busy"}),
            ],
        ),
    }


def _generate_track(
    rng: random.Random, bus_id: str, num_pings: int
) -> list[tuple[float, dict]]:
    """Generate (true time, ping) pairs for a bus moving back and forth on a short route through its base position."""
    (base_lat, base_lon), seconds, offset, fuel, mileage, driver_id = (
        _BASE_POSITIONS[bus_id],
        _START_OFFSET_SECONDS,
        0,
        80.0,
        1_000.0,
        "ada",
    )
    track = []
    for i in range(num_pings):
        seconds = round(
            seconds
            + rng.choice(_PAUSE_SECONDS if rng.random() < 0.03 else _STEP_SECONDS),
            3,
        )
        offset = max(-9, min(9, offset + rng.choice([-2, -1, 0, 0, 1, 2])))
        fuel += rng.choice([0, 0, 0, 0, -0.25, -0.5, 0.25, -5, 5])
        mileage += rng.choice([0, 0, 0.25, 0.5, 1, 20, 50, 50.25, -3])
        driver_id = (
            rng.choice(["ada", "bo", "", driver_id])
            if rng.random() < 0.1
            else driver_id
        )
        tz = timezone(timedelta(minutes=rng.choice([0, 0, 120, -210])))
        readings = {
            "speed": rng.choice([0.0, 0.0, -1.0, 30.0, 50.0, 50.5, 80.0, 150.0, 255.0]),
            "heading": rng.uniform(0, 2 * math.pi),
            "fuel": fuel,
            "mileage": mileage,
            "battery": rng.choice([11.5, 12.0, 12.25, 12.5]),
            "g_force": rng.choice([0.0, 0.1, -0.5, -0.51, -0.9]),
            "driver_phone_id": f"phone-{driver_id}",
        }
        fields = {
            name: value for name, value in readings.items() if rng.random() < 0.75
        } | {
            "driver_id": driver_id,
            "dongle_id": rng.choice([f"dongle-{bus_id}"] * 9 + ["spare"]),
            "event_time": at(seconds).astimezone(tz).isoformat(),
            "lat": base_lat - abs(offset) * 0.00031,
            "lon": (base_lon + offset * 0.00213 + 180) % 360 - 180,
        }
        invalid_fields = rng.choice(_INVALID_OVERRIDES) if rng.random() < 0.06 else {}
        track.append(
            (
                seconds,
                make_ping(
                    f"{rng.getrandbits(24):x}-{bus_id}-{i}",
                    bus_id,
                    **fields | invalid_fields,
                ),
            )
        )
    return track


def _generate_nearby_ping(rng: random.Random, row: dict) -> dict:
    """Generate a ping from another bus with the same timestamp, roughly 100 m away."""
    lat = row["lat"] - rng.uniform(0, 0.001)
    lon = (row["lon"] + rng.uniform(-0.001, 0.001) + 180) % 360 - 180
    return row | {
        "event_id": f"{row['event_id']}'",
        "bus_id": f"beside {row['bus_id']}",
        "lat": lat,
        "lon": lon,
    }


def _generate_messages(
    rng: random.Random, timed_pings: list[tuple[float, dict]]
) -> list[dict]:
    lags = (0, 0, 1, 5, 90, 599, 600, -600, 600.000001, -601, 90_000)
    arrivals = [
        (seconds + rng.choice(lags), row)
        for seconds, row in timed_pings
        if rng.random() < 0.8
    ]
    full_body = body(timed_pings[0][1])
    malformed_bodies = [
        None,
        "",
        " \t\r\n",
        "42",
        "[]",
        "{}",
        "{boot",
        full_body[:70],
        full_body + " x",
        '{"lat": "12"}',
        '{"Lat": [1]}',
    ]
    arrivals += [(rng.choice(timed_pings)[0], text) for text in malformed_bodies]
    queue = messages(*sorted(arrivals, key=lambda arrival: arrival[0]))
    return [message for message in queue if rng.random() < 0.97]


def _generate_stops_and_timetable(
    rng: random.Random, timed_pings: list[tuple[float, dict]]
) -> tuple[list[dict], list[dict]]:
    stops = [
        {"stop_id": -1, "stop_kind": "depot", "lat": math.nan, "lon": 0.0},
        {"stop_id": -2},
    ]
    calls = []
    for run_id, (run_start, first_ping) in enumerate(rng.sample(timed_pings, 60)):
        run_pings = {
            s: row
            for s, row in timed_pings
            if row["bus_id"] == first_ping["bus_id"] and 0 <= s - run_start < 1_500
        }
        for i, (seconds, row) in enumerate(
            sorted(run_pings.items())[: rng.choice([1, 3, 6])]
        ):
            stop = {
                "stop_id": len(stops),
                "stop_kind": rng.choice(["depot", "school", "pickup", "pickup", None]),
            }
            stops.append(stop | {"lat": row["lat"], "lon": row["lon"]})
            planned_at = at(
                seconds
                + rng.choice([0, 30, -900, 900, 900.000001, 40_000, 400 * 86_400])
            )
            call = {
                "call_id": len(calls),
                "run_id": run_id,
                "stop_seq": 2 * i,
                "stop_id": stop["stop_id"],
            }
            invalid_fields = rng.choice(
                [{}] * 15
                + [
                    {"bus_id": None},
                    {"planned_at": None},
                    {"stop_id": -1},
                    {"stop_id": -9},
                ]
            )
            calls.append(
                call
                | {"bus_id": row["bus_id"], "planned_at": planned_at}
                | invalid_fields
            )
    oversized_run = [
        {"call_id": -n, "run_id": -1, "stop_seq": n, "bus_id": "busy"}
        for n in range(1, 100)
    ]
    return stops, calls + [rng.choice(calls) | call for call in oversized_run]


def _generate_zones(rng: random.Random) -> list[dict]:
    def generate_polygon(lat: float, lon: float, max_offset: float) -> list[dict]:
        corners = range(rng.choice([3, 5, 40]))
        return [
            {
                "lat": lat + rng.uniform(-max_offset, max_offset),
                "lon": lon + rng.uniform(-max_offset, max_offset),
            }
            for _ in corners
        ]

    polygons = [
        generate_polygon(*position, max_offset)
        for position in _BASE_POSITIONS.values()
        for max_offset in (0.004, 0.02, 3.0)
    ]
    polygons += [
        generate_polygon(0, 0, 400),
        polygons[0][::-1],
        polygons[1] + polygons[1][:1],
        None,
        [],
        polygons[2][:2],
    ]
    invalid_corners = (None, {"lat": None, "lon": 11.0}, {"lat": 48.0, "lon": math.inf})
    polygons += [[*polygons[2], corner] for corner in invalid_corners]
    speed_limits = [20.0, 30.0, 30.0, 50.0, -5.0, None, math.nan]
    return [
        {"zone_id": zone_id, "limit_kph": rng.choice(speed_limits), "corners": corners}
        for zone_id, corners in enumerate(polygons)
    ]


def _generate_tickets(
    rng: random.Random, timed_pings: list[tuple[float, dict]]
) -> list[dict]:
    return [
        {
            "ticket_id": ticket_id,
            "bus_id": row["bus_id"],
            "reported_at": at(seconds + rng.choice([0, 1e-6, 86_400])),
        }
        for ticket_id, (seconds, row) in enumerate(timed_pings)
    ]


def _generate_purchase(
    rng: random.Random, purchase_id: int, seconds: float, row: dict
) -> dict:
    return {
        "purchase_id": purchase_id,
        "bus_id": rng.choice([row["bus_id"]] * 9 + [None]),
        "bought_at": at(
            seconds
            + rng.choice([0, 599.999, 600, 72 * 3_600, 72 * 3_600 + 1, -72 * 3_600])
        ),
        "litres": rng.choice([5.0, 10.0, 15.0, 60.0, -20.0, math.nan, None]),
        "amount": Decimal("19.99"),
    }
