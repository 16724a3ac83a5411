"""Test driver shifts against hand-computed values, and vehicle blocks against an exhaustive search."""

import math
from collections import defaultdict
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import at, make_df, make_ping, write_tables
from tests.comparing import collect_rows, query_rows
from tripwright.algorithms.path_cover import minimum_path_cover
from tripwright.analytics.duties import bus_blocks, find_shifts
from tripwright.operators.motion import build_tracks

MINUTE, HOUR, MILLISECOND = 60, 3_600, 0.001
# Degrees of latitude per kilometre. Deadheading one kilometre takes two minutes.
DEGREES_PER_KM = math.degrees(1_000 / 6_378_100)

RUNS_SQL = """
    SELECT run_id, depot_id, bus_id, {{utc_date a.planned_at}} AS service_date, a, z
    FROM (
        SELECT run_id, first(c ORDER BY stop_seq, call_id) AS a, last(c ORDER BY stop_seq, call_id) AS z
        FROM (FROM timetable JOIN {{placed_stops}} USING (stop_id) WHERE planned_at IS NOT NULL) c
        GROUP BY run_id
    ) JOIN buses ON bus_id = a.bus_id
    WHERE depot_id IS NOT NULL AND z.planned_at > a.planned_at"""
SUCCESSORS_SQL = (
    f"WITH runs AS ({RUNS_SQL})"
    """
    SELECT p.run_id AS before, q.run_id AS after FROM runs p JOIN runs q USING (depot_id, service_date)
    WHERE {{seconds p.z.planned_at | q.a.planned_at}}
        >= 300 + 0.12 * {{metres p.z.stop_lat | p.z.stop_lon | q.a.stop_lat | q.a.stop_lon}}"""
)


def compute_shifts(spark, *bus_pings: tuple) -> list[tuple]:
    """Return one driver's shifts, given tuples of a bus ID followed by its ping times in seconds."""
    pings = [
        make_ping(f"{bus}{time}", bus, time, driver_id="driver")
        for bus, *times in bus_pings
        for time in times
    ]
    shifts_df = find_shifts(
        build_tracks(make_df(spark, "pings", pings + pings[:1]))
    ).drop("driver_id")
    return [
        tuple(row.values()) for row in collect_rows(shifts_df.orderBy("shift_start"))
    ]


def test_overlapping_time_on_multiple_buses_counts_once(spark):
    overlapping = ("a", 0, 1_000), ("b", 100, 200), ("c", 900, 1_500)
    assert compute_shifts(spark, *overlapping) == [
        (at(0), at(1_500), 3, 1_500.0, 0, 1_500.0, None)
    ]


def test_break_requires_45_minutes_and_rest_requires_9_hours(spark):
    after_pause = 100 + 45 * MINUTE - MILLISECOND
    after_break = 3_000 + 45 * MINUTE
    after_long_break = 6_000 + 9 * HOUR - MILLISECOND
    after_rest = 38_500 + 9 * HOUR
    times = (
        0,
        100,
        after_pause,
        3_000,
        after_break,
        6_000,
        after_long_break,
        38_500,
        after_rest,
    )
    assert compute_shifts(spark, ("a", *times)) == [
        (at(0), at(38_500), 1, 700.002, 2, 300.001, None),
        (at(after_rest), at(after_rest), 1, 0.0, 0, 0.0, 9.0 * HOUR),
    ]


def test_single_ping_interrupts_rest_period(spark):
    assert compute_shifts(spark, ("a", 0, 10 * HOUR), ("b", 5 * HOUR)) == [
        (at(0), at(10 * HOUR), 2, 0.0, 2, 0.0, None)
    ]


@given(st.integers(0, 9), st.sets(st.sampled_from(list(combinations(range(9), 2)))))
def test_path_cover_is_minimum(num_nodes, edges):
    @cache
    def min_path_count(node: int, path_ends: frozenset[int]) -> int:
        if node == num_nodes:
            return len(path_ends)
        choices = [
            path_ends,
            *(path_ends - {end} for end in path_ends if (end, node) in edges),
        ]
        return min(
            min_path_count(node + 1, other_ends | {node}) for other_ends in choices
        )

    paths = minimum_path_cover(
        num_nodes,
        lambda node, candidates: np.array(
            [(node, other) in edges for other in candidates], bool
        ),
    )
    assert set(paths) == set(range(1, min_path_count(0, frozenset()) + 1))
    assert all(
        edge in edges
        for path in set(paths)
        for edge in pairwise(np.flatnonzero(paths == path))
    )


def compute_blocks(spark, base_dir, *runs: tuple) -> list[int]:
    """Return the block number of each (start seconds, start stop, end seconds, end stop) run. Stop n is n km north."""
    calls = [
        {
            "call_id": 2 * run_id + seq,
            "run_id": run_id,
            "stop_seq": seq,
            "stop_id": stop,
            "planned_at": at(time),
        }
        for run_id, endpoints in enumerate(runs)
        for seq, (time, stop) in enumerate((endpoints[:2], endpoints[2:]))
    ]
    data_dir = write_tables(
        base_dir,
        timetable=[call | {"bus_id": "bus"} for call in calls],
        planned_stops=[
            {"stop_id": stop, "lat": stop * DEGREES_PER_KM, "lon": 0.0}
            for stop in range(30)
        ],
        buses=[{"bus_id": "bus", "depot_id": 1}],
    )
    return [
        row.block_no for row in bus_blocks(spark, data_dir).orderBy("run_id").collect()
    ]


@pytest.mark.parametrize(
    ("start", "stop", "expected"),
    [
        (400, 1, [1, 1]),
        (399.999, 1, [1, 2]),
        (520.001, 2, [1, 1]),
        (519.999, 2, [1, 2]),
    ],
)
def test_consecutive_runs_require_five_minute_layover_plus_deadhead_time(
    spark, tmp_path, start, stop, expected
):
    assert (
        compute_blocks(spark, tmp_path, (0, 0, 100, 1), (start, stop, 900, 0))
        == expected
    )


def test_block_assignment_is_optimal_where_greedy_matching_fails(spark, tmp_path):
    runs = (0, 0, 100, 0), (10, 0, 100, 10), (1_100, 5, 2_000, 0), (1_200, 15, 2_000, 0)
    assert compute_blocks(spark, tmp_path, *runs) == [1, 2, 1, 2]


def max_matching_size(runs: list[int], successors: dict[int, set[int]]) -> int:
    """Return the size of a maximum matching of runs to successors, using depth-first search for augmenting paths."""
    matching = {}

    def try_augment(run: int, visited: set[int]) -> bool:
        for successor in successors[run]:
            if successor not in visited:
                visited.add(successor)
                if successor not in matching or try_augment(
                    matching[successor], visited
                ):
                    matching[successor] = run
                    return True
        return False

    return sum(try_augment(run, set()) for run in runs)


@pytest.mark.parametrize("data", ["large", "awkward"])
def test_fleet_blocks_are_feasible_and_minimize_bus_count(spark, data_dirs, data):
    runs = {run["run_id"]: run for run in query_rows(data_dirs[data], RUNS_SQL)}
    successors = defaultdict(set)
    rows_by_depot_day = defaultdict(list)
    for pair in query_rows(data_dirs[data], SUCCESSORS_SQL):
        successors[pair["before"]].add(pair["after"])
    rows = collect_rows(
        bus_blocks(spark, data_dirs[data]).orderBy("block_no", "start_ts")
    )
    assert rows and sorted(row["run_id"] for row in rows) == sorted(runs)
    for row in rows:
        run = runs[row["run_id"]]
        expected = (
            run["depot_id"],
            run["service_date"],
            run["a"]["planned_at"],
            run["z"]["planned_at"],
        )
        assert (
            row["depot_id"],
            row["service_date"],
            row["start_ts"],
            row["end_ts"],
        ) == expected
        rows_by_depot_day[expected[:2]].append(row)

    for day_rows in rows_by_depot_day.values():
        run_ids = [row["run_id"] for row in day_rows]
        needed = len(run_ids) - max_matching_size(run_ids, successors)
        planned = len({runs[run]["bus_id"] for run in run_ids})
        assert {(row["buses_needed"], row["buses_planned"]) for row in day_rows} == {
            (needed, planned)
        }
        assert {row["block_no"] for row in day_rows} == set(range(1, needed + 1))
        assert all(
            b["run_id"] in successors[a["run_id"]]
            for a, b in pairwise(day_rows)
            if a["block_no"] == b["block_no"]
        )
