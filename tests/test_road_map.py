"""Test the shuffle volume of map inference, and that its results are independent of partitioning."""

from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import shuffle_totals
from tests.test_discovery import BLOCK_M, simulate_drive
from tripwright.algorithms.slicing import HOT_GROUP_ROWS_CONF
from tripwright.models import road_map
from tripwright.operators.motion import build_tracks
from tripwright.session import temporary_settings
from tripwright.storage import materialize

LAP_CORNERS = [0, 3, 3 + 3j, 3j]


def test_shuffles_fewer_rows_than_samples_when_broadcast_is_disabled(spark, tmp_path):
    laps = 40
    pings = make_df(
        spark, "pings", simulate_drive("bus", 0, laps * LAP_CORNERS, every=45)
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with shuffle_totals(spark, tmp_path / "log") as shuffle_metrics:
            streets = collect_rows(road_map.infer_streets(build_tracks(pings)))
    assert len(streets) == 4
    assert 0 < shuffle_metrics["rows"] < laps * 12 * BLOCK_M / road_map.SAMPLE_SPACING_M


def test_street_traversals_match_with_and_without_slicing(spark):
    thresholds = road_map.NoiseThresholds()
    steps = road_map.build_trace_steps(
        build_tracks(
            make_df(spark, "pings", simulate_drive("bus", 0, 4 * LAP_CORNERS))
        ),
        thresholds,
    )
    nodes = materialize(road_map.find_nodes(road_map.sample_steps(steps), thresholds))
    unsliced_rows = collect_rows(road_map.find_street_traversals(steps, nodes))
    with temporary_settings(spark, {HOT_GROUP_ROWS_CONF: 48}):
        assert_same_rows(
            collect_rows(road_map.find_street_traversals(steps, nodes)), unsliced_rows
        )
    assert unsliced_rows
