"""Test every exact query against its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.brute_force import BRUTE_FORCE
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tripwright.algorithms.slicing import HOT_GROUP_ROWS_CONF
from tripwright.catalog import QUERIES
from tripwright.statements import has_statement, load_statement

EXACT_QUERIES = [name for name in QUERIES if has_statement(name) or name in BRUTE_FORCE]
# Together, these queries cover every step with special handling for hot keys.
SLICED_QUERIES = [
    "ping_segments",
    "speed_series",
    "trip_summary",
    "gap_trips",
    "daily_trips_backfill",
    "stop_dwells",
    "stop_clusters",
    "zone_visits",
    "odometer_audit",
    "dongle_history",
    "driver_hours",
    "congestion_map",
    "fuel_purchase_check",
    "fuel_smoothing",
    "queue_offset_gaps",
    "track_simplify",
]
CASES = [
    *((name, "medium", False) for name in EXACT_QUERIES),
    *((name, "awkward", True) for name in SLICED_QUERIES),
    *((name, dataset, False) for dataset in ("awkward", "empty") for name in QUERIES),
]


def check(spark, name: str, data_dir: str, sliced: bool) -> int:
    """Run a query in an isolated session, compare it with its reference if one exists, and return the row count."""
    session = spark.newSession()
    if sliced:
        session.conf.set(HOT_GROUP_ROWS_CONF, 48)
    result_df = QUERIES[name](session, data_dir)
    if has_statement(name):
        return assert_matches_sql(result_df, data_dir, load_statement(name))
    rows = collect_rows(result_df)
    if name in BRUTE_FORCE:
        assert_same_rows(rows, BRUTE_FORCE[name](data_dir))
    return len(rows)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case: pool.submit(check, spark, case[0], data_dirs[case[1]], case[2])
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0]}-{case[1]}{'-sliced' * case[2]}"
)
def test_query(outcomes, case):
    name, dataset, _ = case
    row_count = outcomes[case].result()
    if name in EXACT_QUERIES and dataset != "empty":
        assert row_count > 0
