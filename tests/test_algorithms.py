"""Test the distributed algorithms against brute force, focusing on the code paths for large inputs."""

import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from statistics import median_low
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from tests.building import at
from tripwright.algorithms import line_simplification
from tripwright.algorithms.components import connected_components
from tripwright.algorithms.line_simplification import simplify
from tripwright.algorithms.median_slope import lower_median_slope
from tripwright.algorithms.proximity import explode_nearby_cubes, with_containing_cube
from tripwright.algorithms.quantiles import cumulative_distribution, quantile
from tripwright.algorithms.shortest_paths import nearest_source
from tripwright.algorithms.similar_sets import (
    collect_sets,
    similar_pairs,
    similarity_groups,
)
from tripwright.algorithms.slicing import HOT_GROUP_ROWS_CONF, salted_join
from tripwright.algorithms.time_ranges import aggregate_ranges, interval_join
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.geo import cell_id, decode_cell_id, haversine_metres
from tripwright.session import temporary_settings
from tripwright.storage import materialize

LINE_SCHEMA = "line string, seq long, x double, y double"


@pytest.fixture
def chance():
    return random.Random(3)


def make_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema))


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    pairs = list(pairs)
    return {
        frozenset(member for member, member_label in pairs if member_label == label)
        for _, label in pairs
    }


def test_connected_components_handles_long_chain_star_and_small_cycles(
    spark, tiny_tasks, chance
):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1_000, 1_000 + n) for n in range(80)]
        + [(-1, -1), (-2, -3), (-3, -2)]
    )
    chance.shuffle(edges)
    labels = connected_components(
        make_materialized_df(spark, edges, "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes)
    assert group_by_label(labels) == brute_force.components(nodes, edges)


def test_shortest_paths_cross_tiles_and_break_ties_by_lowest_source(spark, chance):
    edges = [
        (chance.randrange(40), chance.randrange(40), chance.randrange(3))
        for _ in range(90)
    ]
    sources = {0: 7, 13: 5, 99: 1}
    expected = {node: (0, source) for node, source in sources.items()}
    for _ in range(40):
        for start, end, cost in edges:
            if start in expected:
                expected[end] = min(
                    expected.get(end, (math.inf,)),
                    (expected[start][0] + cost, expected[start][1]),
                )

    edges_df = make_materialized_df(spark, edges, "node long, to_node long, cost long")
    edges_df = edges_df.selectExpr(
        "*", "node div 14 AS tile", "to_node div 14 AS to_tile"
    )
    sources_df = make_materialized_df(
        spark, sources.items(), "node long, source long"
    ).selectExpr("*", "node div 14 AS tile")
    assert {
        row.node: (row.cost, row.source)
        for row in nearest_source(edges_df, sources_df).collect()
    } == expected


@pytest.fixture
def variants(chance):
    """Generate random variants of three base sets. Every variant contains the item -1."""
    base_sets = [range(0, 12), range(6, 20), range(40, 47)]
    subsets = [
        {item for item in chance.choice(base_sets) if chance.random() < 0.8}
        for _ in range(70)
    ]
    return [frozenset({-1, chance.randrange(60), *items}) for items in subsets]


def make_sets_df(spark, sets):
    rows = [(owner, item) for owner, items in enumerate(sets) for item in items]
    return materialize(
        collect_sets(spark.createDataFrame(rows, "owner long, item long"), "owner")
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10)])
def test_similar_pairs_match_brute_force(spark, variants, threshold):
    sets_df = make_sets_df(spark, variants)
    items_by_set = {row.set_id: frozenset(row["items"]) for row in sets_df.collect()}
    actual = [
        frozenset((items_by_set[row.a], items_by_set[row.b]))
        for row in similar_pairs(sets_df, threshold).collect()
    ]
    expected = {
        frozenset((a, b))
        for a, b in combinations(set(variants), 2)
        if len(a & b) >= threshold * len(a | b)
    }
    assert (len(actual), set(actual)) == (len(expected), expected)


def test_similarity_groups_are_exact_for_dense_clusters(spark, variants):
    sets_df = make_sets_df(spark, variants)
    groups = sets_df.join(
        similarity_groups(sets_df, Fraction(7, 10), crowded=2), "set_id"
    ).collect()
    edges = [
        (a, b)
        for a, b in combinations(variants, 2)
        if 10 * len(a & b) >= 7 * len(a | b)
    ]
    assert group_by_label(
        (frozenset(row["items"]), row.group) for row in groups
    ) == brute_force.components(variants, edges)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_hot_key(spark, tiny_tasks, how):
    left_df = spark.range(300).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    right_df = spark.range(200).selectExpr("id AS partner", "id div 2 AS key")
    salted_df = salted_join(left_df, right_df, ["key"], how)
    assert "_salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(salted_df.collect(), key=str) == sorted(
        left_df.join(right_df, "key", how).collect(), key=str
    )


def test_quantiles_are_exact_for_hot_group(spark, tiny_tasks, chance):
    values = {
        "hot": [chance.choice([0.0, chance.gauss(0, 1e6)]) for _ in range(400)],
        "pair": [2.0, 1.0],
    }
    df = make_materialized_df(
        spark,
        [(key, value) for key in values for value in [*values[key], None]],
        "key string, value double",
    )
    percentiles = (1, 50, 85, 100)
    aggregates = {
        f"p{percentile}": quantile("value", percentile) for percentile in percentiles
    }
    result_df = cumulative_distribution(df, ["key"], "value").agg(**aggregates)
    assert {key: list(quantiles) for key, *quantiles in result_df.collect()} == {
        key: [
            sorted(group)[math.ceil(Fraction(len(group) * percentile, 100)) - 1]
            for percentile in percentiles
        ]
        for key, group in values.items()
    }


def test_overlapping_ranges_are_aggregated_exactly(spark, tiny_tasks, chance):
    readings = [
        (chance.randrange(-100, 100), chance.randrange(1_000)) for _ in range(300)
    ]
    starts = [*range(-160, 120, 7), 0, 0, 50]
    events = [("k", at(second), value) for second, value in readings]
    probes = [("k", probe_id, at(start)) for probe_id, start in enumerate(starts)]
    result_df = aggregate_ranges(
        make_materialized_df(
            spark, events, "key string, event_ts timestamp, value long"
        ),
        make_materialized_df(
            spark, probes, "key string, id long, range_start timestamp"
        ),
        key="key",
        probe_id="id",
        width=timedelta(seconds=50),
        total=("sum", "value"),
        least=("min", "value"),
    )
    values_per_range = [
        [value for second, value in readings if start <= second < start + 50]
        for start in starts
    ]
    expected = [
        (sum(values), min(values)) if values else (None, None)
        for values in values_per_range
    ]
    assert [
        (row.total, row.least) for row in result_df.orderBy("id").collect()
    ] == expected


def test_interval_join_matches_each_containing_interval_once(spark, chance):
    lengths = (0, 1, 8, 63, 64, 5_000, 20 * 365 * 86_400)
    bounds = [
        (start, start + length) for length in lengths for start in (-70, -1, 0, 31)
    ]
    offsets = [*range(-75, 100, 3), 4_930, 10**8]
    intervals = [(0, n, at(a), at(b)) for n, (a, b) in enumerate(bounds)]
    joined_df = interval_join(
        make_materialized_df(
            spark,
            [(0, offset, at(offset)) for offset in offsets],
            "key int, moment long, at timestamp",
        ),
        make_materialized_df(
            spark, intervals, "key int, n int, a timestamp, b timestamp"
        ),
        ["key"],
        at="at",
        start="a",
        end="b",
        finest=timedelta(seconds=1),
    )
    expected = [
        (offset, n)
        for offset in offsets
        for n, (a, b) in enumerate(bounds)
        if a <= offset <= b
    ]
    assert sorted((row.moment, row.n) for row in joined_df.collect()) == expected


def test_cube_join_finds_all_nearby_pairs_including_poles_and_antimeridian(
    spark, chance
):
    def jitter_position(lat, lon):
        delta_lat = chance.uniform(-1e-3, 1e-3)
        delta_lon = chance.uniform(-1e-3, 1e-3)
        return (
            max(-90.0, min(90.0, lat + delta_lat)),
            (lon + delta_lon + 180) % 360 - 180,
        )

    centres = [(0, 0), (45, 180), (-60, 90)] * 40 + [
        (pole, chance.uniform(-180, 180)) for pole in (90, -90) * 40
    ]
    left_df = make_materialized_df(
        spark,
        [(n, *jitter_position(*centre)) for n, centre in enumerate(centres)],
        "n int, lat double, lon double",
    )
    right_df = left_df.toDF("m", "y", "x")
    within_radius = haversine_metres("lat", "lon", "y", "x") <= 50
    joined_df = (
        with_containing_cube(left_df, 50)
        .join(explode_nearby_cubes(right_df, 50, "y", "x"), "cube")
        .where(within_radius)
    )
    assert sorted(joined_df.select("n", "m").collect()) == sorted(
        left_df.join(right_df, within_radius).select("n", "m").collect()
    )


def test_haversine_distance_handles_edge_cases(spark):
    pairs = [
        (12.3, 45.6, 12.3, 45.6),
        (0.0, 179.5, 0.0, -179.5),
        (8.0, 0.0, -8.0, 180.0),
        (1.0, 1.0, None, None),
    ]
    pairs = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    metres_per_degree = math.radians(brute_force.EARTH_RADIUS_M)
    distances = [row[0] for row in pairs.select(haversine_metres(*"abcd")).collect()]
    assert distances == [
        0,
        pytest.approx(metres_per_degree),
        pytest.approx(180 * metres_per_degree),
        None,
    ]


def test_cell_ids_preserve_order_and_round_trip(spark):
    cells = [
        (y, x)
        for y in (-900_000, -1, 0, 900_000)
        for x in (-1_800_000, -1, 0, 1_800_000)
    ]
    cell_ids_df = (
        spark.createDataFrame(cells, "cell_y long, cell_x long")
        .select(cell_id().alias("id"))
        .orderBy("id")
    )
    assert [
        (row.cell_y, row.cell_x)
        for row in cell_ids_df.withColumns(decode_cell_id("id")).collect()
    ] == cells


def test_simplify_matches_douglas_peucker_for_long_and_short_lines(
    spark, tiny_tasks, chance
):
    lines = {
        "walk": [(30.0 * n, chance.gauss(0, 40)) for n in range(50)],
        "loop": [(0.0, 0.0), *[(100.0, 0.0)] * 20, *[(0.0, 0.0)] * 20],
        "at the tolerance": [(0.0, 0.0), *[(50.0, 25.0)] * 30, (100.0, 0.0)],
        "point": [(1.0, 1.0)],
    }
    rows = [
        (line, seq, x, y)
        for line, points in lines.items()
        for seq, (x, y) in enumerate(points)
    ]
    simplified_df = simplify(
        Timeline.of(make_materialized_df(spark, rows, LINE_SCHEMA), ["line"], ["seq"]),
        25,
    )
    expected = [
        (line, seq)
        for line, points in lines.items()
        for seq in brute_force.douglas_peucker(points, 25)
    ]
    assert sorted(map(tuple, simplified_df.collect())) == sorted(expected)


def test_simplify_converges_in_few_passes_on_back_and_forth_route(spark):
    points = [
        (100.0 * abs(seq % 8 - 4), 30.0 * abs(seq % 8 - 4) ** 2) for seq in range(400)
    ]
    points_df = make_materialized_df(
        spark,
        [("shuttle", seq, *point) for seq, point in enumerate(points)],
        LINE_SCHEMA,
    )
    patcher = mock.patch.object(
        line_simplification, "replace_table", wraps=line_simplification.replace_table
    )
    with temporary_settings(
        spark, {HOT_GROUP_ROWS_CONF: 100}
    ), patcher as replace_table_spy:
        simplified_rows = simplify(
            Timeline.of(points_df, ["line"], ["seq"]), 25
        ).collect()
    assert sorted(row.seq for row in simplified_rows) == sorted(
        brute_force.douglas_peucker(points, 25)
    )
    assert replace_table_spy.call_count <= 6


@given(
    st.dictionaries(st.integers(-50, 50), st.integers(-5, 5), min_size=1),
    st.sampled_from([1, 10, 10_000]),
)
def test_median_slope_is_independent_of_memory_limit(series, memory_limit):
    points = sorted(series.items())
    slopes = [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)]
    x, y = np.array(points, dtype=float).T
    assert lower_median_slope(x, y, memory_limit) == (
        median_low(slopes) if slopes else None
    )
