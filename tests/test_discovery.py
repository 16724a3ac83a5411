"""Tests for map inference, gap filling and anomaly ranking against ground truth."""

import math
import random
from itertools import batched, pairwise
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import EARTH_RADIUS_M
from tests.building import at, make_df, make_ping
from tests.comparing import collect_rows, query_rows
from tripwright.models.anomalies import (
    build_trip_features,
    compute_baselines,
    rank_trips,
)
from tripwright.models.gap_filling import (
    find_gaps_and_drives,
    reconstruct_gaps,
    with_candidate_routes,
)
from tripwright.models.road_map import infer_streets
from tripwright.operators.motion import build_tracks
from tripwright.sources.tables import read_table

# Synthetic street grid: square blocks, rotated from north, driven at constant speed.
BLOCK_M = 400
TURNED = 0.5
SPEED_MPS = 8
CENTRE = (50.0, -0.004)
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def grid_to_lat_lon(point: complex) -> tuple[float, float]:
    """Convert a grid point, measured in blocks, to latitude and longitude."""
    offset_metres = point * BLOCK_M * complex(math.cos(TURNED), math.sin(TURNED))
    metres_per_lon_degree = METRES_PER_DEGREE * math.cos(math.radians(CENTRE[0]))
    return (
        CENTRE[0] + offset_metres.imag / METRES_PER_DEGREE,
        CENTRE[1] + offset_metres.real / metres_per_lon_degree,
    )


def planar_distance_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    return METRES_PER_DEGREE * math.hypot(
        a[0] - b[0], (a[1] - b[1]) * math.cos(math.radians(a[0]))
    )


def simulate_drive(
    bus_id: str,
    start: float,
    corners: list[complex],
    thirst=0.3,
    wait_at: complex | None = None,
    wait=600,
    every=20,
) -> list[dict]:
    """Generate noisy pings along the route through `corners`, sampled at intervals of `every` seconds.

    If `wait_at` is set, the bus stops at that corner for `wait` seconds.
    `thirst` is the fuel consumption in percentage points per kilometre.
    """
    rng, trajectory = random.Random(start), []
    for a, b in pairwise(corners):
        heading = (
            math.pi / 2 - math.atan2((b - a).imag, (b - a).real) - TURNED
        ) % math.tau
        trajectory += wait * (a == wait_at) * [(a, heading, 0)]
        seconds = round(abs(b - a) * BLOCK_M / SPEED_MPS)
        trajectory += [
            (a + (b - a) * second / seconds, heading, SPEED_MPS)
            for second in range(seconds)
        ]
    driven_km = np.cumsum([speed / 1000 for *_, speed in trajectory])

    pings = []
    for second in range(rng.randrange(every), len(trajectory), every):
        point, heading, speed = trajectory[second]
        lat, lon = grid_to_lat_lon(
            point + complex(rng.gauss(0, 3), rng.gauss(0, 3)) / BLOCK_M
        )
        fuel = 90 - thirst * driven_km[second]
        readings = {
            "speed": 3.6 * speed,
            "heading": heading + rng.gauss(0, 0.01),
            "fuel": fuel,
        }
        pings.append(
            make_ping(
                f"{bus_id}-{start}-{second}",
                bus_id,
                start + second,
                lat=lat,
                lon=lon,
                **readings,
            )
        )
    return pings


def find_street_corner(
    street: dict, endpoint: str, tolerance_metres: float = 15
) -> complex:
    position = street[f"{endpoint}_lat"], street[f"{endpoint}_lon"]
    (corner,) = (
        x + y * 1j
        for x in range(4)
        for y in range(3)
        if planar_distance_metres(grid_to_lat_lon(x + y * 1j), position)
        < tolerance_metres
    )
    return corner


def test_infers_known_street_network(spark):
    ring = [1, 2, 2 + 2j, 2j, 0, 2, 2 + 1j]
    shortcut = [1j, 0, 1, 1 + 2j, 2 + 2j, 2 + 1j]
    routes = 5 * [ring, ring[::-1], shortcut]
    pings = [
        row
        for day, route in enumerate(routes)
        for row in simulate_drive(f"bus-{day % 2}", day * 86_400, route)
    ]
    pings[7] |= {"lat": 51.0}
    pings[40] |= {"lat": 0.0, "lon": 0.0}
    pings[60] |= {"heading": None}
    streets = collect_rows(
        infer_streets(build_tracks(make_df(spark, "pings", pings + pings[:9])))
    )

    edges = list(pairwise([0, 1, 2, 2 + 2j, 1 + 2j, 2j, 0]))
    expected = dict.fromkeys(edges + [edge[::-1] for edge in edges], False) | {
        (1, 1 + 2j): True
    }
    assert {
        (find_street_corner(street, "from"), find_street_corner(street, "to")): street[
            "one_way"
        ]
        for street in streets
    } == expected
    assert {
        find_street_corner(street, "from")
        for street in streets
        if street["from_streets"] == 3
    } == {1, 1 + 2j}
    for street in streets:
        assert street["metres"] == pytest.approx(
            BLOCK_M
            * abs(
                find_street_corner(street, "to") - find_street_corner(street, "from")
            ),
            rel=0.05,
        )
        assert street["mean_kph"] == pytest.approx(3.6 * SPEED_MPS, rel=0.1)


def test_infers_dead_ends_and_streets_driven_once(spark):
    routes = 4 * [[1j, 0, 2, 3, 2, 2 + 2j, 2j, 0, 1]] + [[1j, 0, 1, 1 + 2j, 2j, 1j]]
    pings = [
        row
        for day, route in enumerate(routes)
        for row in simulate_drive("bus", day * 86_400, route, every=5)
    ]
    streets = collect_rows(infer_streets(build_tracks(make_df(spark, "pings", pings))))
    streets = {
        (
            find_street_corner(street, "from", 40),
            find_street_corner(street, "to", 40),
        ): street
        for street in streets
    }

    assert streets.keys() == {
        *pairwise([0, 1, 2, 3, 2, 2 + 2j, 1 + 2j, 2j, 0]),
        (1, 1 + 2j),
    }
    assert streets[1, 1 + 2j]["passes"] == 1
    assert [
        streets[2, 3][name]
        for name in ("from_streets", "to_streets", "one_way", "passes")
    ] == [3, 1, False, 4]


def test_gap_filling_imputes_5_second_stop_from_donor_sampled_every_second(spark):
    drive_kwargs = {"corners": [0, 3, 3 + 3j], "wait_at": 3, "wait": 5, "every": 1}
    donor_pings = simulate_drive("a", 1, **drive_kwargs)
    target_pings = simulate_drive("b", 9, **drive_kwargs)
    (gap,) = collect_rows(
        reconstruct_gaps(
            build_tracks(
                make_df(
                    spark, "pings", donor_pings + target_pings[:20] + target_pings[-20:]
                )
            )
        )
    )
    (stop,) = gap["stops"]
    assert planar_distance_metres((stop["lat"], stop["lon"]), grid_to_lat_lon(3)) < 15
    assert abs(stop["event_ts"] - at(9 + 150)).total_seconds() < 3
    assert len(gap["path"]) == pytest.approx(len(target_pings) - 38, abs=4)


def test_gap_join_size_scales_linearly_with_history(spark):
    def count_candidate_pairs(days: int) -> int:
        drives = [
            simulate_drive("bus", i * 43_200, [0, 4, 4 + 4j]) for i in range(2 * days)
        ]
        pings = [
            row
            for donor_pings, target_pings in batched(drives, 2)
            for row in donor_pings + target_pings[:3] + target_pings[-3:]
        ]
        return with_candidate_routes(
            *find_gaps_and_drives(build_tracks(make_df(spark, "pings", pings)))
        ).count()

    assert 0 < count_candidate_pairs(40) < 2.3 * count_candidate_pairs(20)


def test_gap_filling_imputes_detour_and_stop_from_donor_drive(spark):
    detour = [-1, 0, 2j, 1 + 2j, 1, 2]
    donor_pings, target_pings, unmatched_pings = (
        simulate_drive(bus_id, start, detour, wait_at=2j)
        for bus_id, start in (("a", 0), ("b", 9_000), ("c", 0))
    )
    unmatched_pings = [row | {"lat": row["lat"] + 1} for row in unmatched_pings]
    pings = (
        donor_pings
        + target_pings[:2]
        + target_pings[-2:]
        + unmatched_pings[:2]
        + unmatched_pings[-2:]
    )
    gaps = {
        gap["bus_id"]: gap
        for gap in collect_rows(
            reconstruct_gaps(build_tracks(make_df(spark, "pings", 2 * pings)))
        )
    }

    assert {bus_id: gap["donor_bus_id"] for bus_id, gap in gaps.items()} == {
        "b": "a",
        "c": None,
    }
    assert gaps["b"]["metres"] == pytest.approx(
        gaps["b"]["straight_metres"] + 4 * BLOCK_M, rel=0.1
    )
    (stop,) = gaps["b"]["stops"]
    assert planar_distance_metres((stop["lat"], stop["lon"]), grid_to_lat_lon(2j)) < 15
    times = [point["event_ts"] for point in gaps["b"]["path"]]
    assert times == sorted(times) and (times[0], times[-1]) == (
        gaps["b"]["lost_at"],
        gaps["b"]["found_at"],
    )
    assert (gaps["c"]["metres"], gaps["c"]["stops"]) == (
        gaps["c"]["straight_metres"],
        [],
    )


def test_gap_filling_outperforms_linear_interpolation_on_held_out_pings(
    spark, data_dirs
):
    held_out_pings = query_rows(
        data_dirs["medium"],
        """FROM {{trip_pings}} WHERE trip_no % 5 = 2 WINDOW trip AS (PARTITION BY bus_id, trip_no)
           QUALIFY {{seconds min(event_ts) OVER trip | event_ts}} BETWEEN 300 AND 720""",
    )
    is_held_out = F.col("event_id").isin([row["event_id"] for row in held_out_pings])
    observed_df = read_table(spark, data_dirs["medium"], "pings").where(~is_held_out)

    def compute_position_error(path: list[dict], actual: dict) -> float:
        timestamp = actual["event_ts"].timestamp()
        path_timestamps = [point["event_ts"].timestamp() for point in path]
        estimate = [
            np.interp(timestamp, path_timestamps, [point[axis] for point in path])
            for axis in ("lat", "lon")
        ]
        return planar_distance_metres(estimate, (actual["lat"], actual["lon"]))

    position_errors, distance_errors = [], []
    for gap in collect_rows(reconstruct_gaps(build_tracks(observed_df))):
        bus_pings = (row for row in held_out_pings if row["bus_id"] == gap["bus_id"])
        gap_pings = [
            row
            for row in bus_pings
            if gap["lost_at"] < row["event_ts"] < gap["found_at"]
        ]
        position_errors += [
            (
                compute_position_error(gap["path"], row),
                compute_position_error([gap["path"][0], gap["path"][-1]], row),
            )
            for row in gap_pings
        ]
        if gap_pings and gap["odometer_metres"]:
            distance_errors.append(
                [
                    abs(gap[name] - gap["odometer_metres"])
                    for name in ("metres", "straight_metres")
                ]
            )
    assert len(position_errors) > 500
    reconstruction_error, baseline_error = map(median, zip(*position_errors))
    assert reconstruction_error < 0.5 * baseline_error
    reconstruction_error, baseline_error = map(mean, zip(*distance_errors))
    assert reconstruction_error < 0.5 * baseline_error


def test_each_anomaly_type_ranks_above_normal_trips(spark):
    usual_route, day_seconds = [0, 4, 4 + 4j], 86_400
    anomalous_trips = {
        "path": simulate_drive("bus", 20 * day_seconds, [0, 4j, 4 + 4j]),
        "departure": simulate_drive("bus", 21.5 * day_seconds, usual_route),
        "stops": simulate_drive("bus", 22 * day_seconds, usual_route, wait_at=4),
        "fuel": simulate_drive("bus", 23 * day_seconds, usual_route, thirst=0.9),
    }
    normal_trips = [
        simulate_drive("bus", day * day_seconds, usual_route) for day in range(12)
    ]
    normal_trips[3][5] |= {"lat": 51.0}
    pings = [
        row
        for trip in [
            *normal_trips,
            *anomalous_trips.values(),
            simulate_drive("newcomer", 0, usual_route),
        ]
        for row in trip
    ]
    features = build_trip_features(build_tracks(make_df(spark, "pings", pings)))
    ranked = collect_rows(
        rank_trips(features, compute_baselines(features)).orderBy("place")
    )

    assert [row["place"] for row in ranked] == list(range(1, 18))
    assert {
        row["reason"]: (row["trip_start"] - at(0)).days for row in ranked[:4]
    } == dict(zip(anomalous_trips, range(20, 24)))
    assert ranked[3]["score"] > 3 > 1 > ranked[4]["score"]


def test_ranking_includes_short_trips_and_buses_without_history(spark):
    normal_pings = [
        row
        for day in range(6)
        for row in simulate_drive("bus", day * 86_400, [0, 4, 4 + 4j])
    ]
    new_bus_pings = [
        *simulate_drive("newcomer", 0, [0, 4, 4 + 4j]),
        *simulate_drive("stray", 0, [0, -8]),
        make_ping("only", "bus without a fix"),
    ]
    features = build_trip_features(
        build_tracks(make_df(spark, "pings", normal_pings + new_bus_pings))
    )
    scores = [
        (row.bus_id, row.score)
        for row in rank_trips(features, compute_baselines(features)).collect()
    ]
    assert len(scores) == 9
    assert {bus_id for bus_id, score in scores if score > 2} == {
        "stray",
        "bus without a fix",
    }
