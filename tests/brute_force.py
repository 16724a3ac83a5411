"""Pure Python reference implementations of queries that are hard to express in SQL."""

import heapq
import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from operator import itemgetter
from statistics import median_low

from tests.comparing import query_rows

EARTH_RADIUS_M = 6_378_100


def _read_groups(data_dir: str, *keys: str, where: str = "true") -> list[list[dict]]:
    rows = query_rows(
        data_dir,
        f"FROM {{{{trip_pings}}}} WHERE {where} ORDER BY bus_id, event_ts, event_id",
    )
    return [list(group) for _, group in groupby(rows, itemgetter(*keys))]


def _grid_cell(row: dict, cells_per_degree: int) -> tuple[int, int]:
    return math.floor(row["lat"] * cells_per_degree), math.floor(
        row["lon"] * cells_per_degree
    )


def _fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def components(nodes, edges) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return set(map(frozenset, component_by_node.values()))


def douglas_peucker(points: list[tuple[float, float]], tolerance: float) -> set[int]:
    """Return the zero-based indices of the points retained by Douglas-Peucker simplification."""

    def distance_to_segment(index: int, start: int, end: int) -> float:
        (x, y), (ax, ay), (bx, by) = points[index], points[start], points[end]
        px, py, dx, dy = x - ax, y - ay, bx - ax, by - ay
        projection = (
            min(1, max(0, (px * dx + py * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        )
        return math.hypot(px - projection * dx, py - projection * dy)

    retained_indices = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    while segments:
        start, end = segments.pop()
        farthest = max(
            range(start + 1, end),
            key=lambda index: distance_to_segment(index, start, end),
            default=None,
        )
        if farthest and distance_to_segment(farthest, start, end) > tolerance:
            retained_indices.add(farthest)
            segments += [(start, farthest), (farthest, end)]
    return retained_indices


def fuel_smoothing(data_dir: str) -> list[dict]:
    result = []
    for readings in _read_groups(data_dir, "bus_id", where="fuel IS NOT NULL"):
        smooth_fuel = None
        for prev_row, row in pairwise([None, *readings]):
            if prev_row is None or row["fuel"] - prev_row["fuel"] >= 5:
                smooth_fuel = row["fuel"]
            else:
                weight = math.exp(
                    -(row["event_ts"] - prev_row["event_ts"]).total_seconds() / 120
                )
                smooth_fuel = weight * smooth_fuel + (1 - weight) * row["fuel"]
            result.append(
                _fields(row, "event_id", "bus_id", "event_ts", "fuel")
                | {"smooth_fuel": smooth_fuel}
            )
    return result


def track_simplify(data_dir: str) -> list[dict]:
    result = []
    for trip in _read_groups(data_dir, "bus_id", "trip_no"):
        lon_scale = math.cos(math.radians(trip[0]["lat"]))
        projected_points = [
            (
                EARTH_RADIUS_M * math.radians(row["lon"]) * lon_scale,
                EARTH_RADIUS_M * math.radians(row["lat"]),
            )
            for row in trip
        ]
        for index in douglas_peucker(projected_points, 25):
            retained_ping = _fields(trip[index], "event_id", "bus_id", "lat", "lon")
            result.append(
                retained_ping | {"trip_start": trip[0]["event_ts"], "seq": index + 1}
            )
    return result


def route_families(data_dir: str) -> list[dict]:
    trips = _read_groups(data_dir, "bus_id", "trip_no")
    footprints = {
        (trip[0]["event_ts"], trip[0]["bus_id"]): {_grid_cell(row, 200) for row in trip}
        for trip in trips
    }
    cells = {
        trip: footprint for trip, footprint in footprints.items() if len(footprint) >= 5
    }
    edges = [
        (a, b)
        for a, b in combinations(cells, 2)
        if 10 * len(cells[a] & cells[b]) >= 7 * len(cells[a] | cells[b])
    ]
    return [
        {
            "bus_id": trip[1],
            "trip_start": trip[0],
            "cells": len(cells[trip]),
            "family_bus_id": min(family)[1],
            "family_start": min(family)[0],
            "family_trips": len(family),
        }
        for family in components(cells, edges)
        for trip in family
    ]


def depot_reach_times(data_dir: str) -> list[dict]:
    edge_times_ms = defaultdict(lambda: defaultdict(list))
    for track in _read_groups(data_dir, "bus_id"):
        visits = [
            (cell, next(rows)["event_ts"])
            for cell, rows in groupby(track, lambda row: _grid_cell(row, 500))
        ]
        for (src, src_ts), (dst, dst_ts) in pairwise(visits):
            if (
                dst_ts - src_ts <= timedelta(minutes=5)
                and max(abs(src[0] - dst[0]), abs(src[1] - dst[1])) <= 5
            ):
                edge_times_ms[src][dst].append(
                    (dst_ts - src_ts) // timedelta(milliseconds=1)
                )
    depots = query_rows(
        data_dir,
        "FROM planned_stops WHERE stop_kind = 'depot' AND abs(lat) <= 90 AND abs(lon) <= 180",
    )
    queue = sorted((0, depot["stop_id"], _grid_cell(depot, 500)) for depot in depots)
    visited = {}
    while queue:
        cost, depot_id, cell = heapq.heappop(queue)
        if cell not in visited:
            visited[cell] = {
                "cell_y": cell[0],
                "cell_x": cell[1],
                "travel_ms": cost,
                "depot_id": depot_id,
            }
            for neighbour, times in edge_times_ms[cell].items():
                heapq.heappush(queue, (cost + median_low(times), depot_id, neighbour))
    return list(visited.values())


BRUTE_FORCE = {
    query.__name__: query
    for query in (fuel_smoothing, track_simplify, route_families, depot_reach_times)
}
