"""Test the archive's shuffle volume and the pre-filtered joins that reduce it."""

import pytest

from tests.building import make_df, messages, make_ping
from tests.measuring import shuffle_totals
from tripwright.algorithms.key_filter import anti_join, first_per_key, semi_join
from tripwright.algorithms.slicing import HOT_GROUP_ROWS_CONF
from tripwright.plans import archive
from tripwright.session import temporary_settings


def test_merge_does_not_reshuffle_archived_pings(spark, tmp_path):
    archived_pings = [make_ping(f"e{n}", f"bus-{n % 5}", n) for n in range(5_000)]
    late_arrivals = [(0, make_ping(f"e{n}", "bus-0", n)) for n in range(4_990, 5_200)]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with shuffle_totals(spark, tmp_path / "log") as shuffle_metrics:
            archive.create_archive(
                make_df(spark, "pings", archived_pings + archived_pings[:9]),
                str(tmp_path),
            )
            archive.merge_messages(
                make_df(
                    spark,
                    "ping_messages",
                    messages(*late_arrivals, *late_arrivals[-9:]),
                ),
                str(tmp_path),
            )
    events = (
        archive.read_archive(spark, str(tmp_path))
        .select("event_id", "from_queue")
        .collect()
    )
    assert sorted(events) == sorted((f"e{n}", n >= 5_000) for n in range(5_200))
    assert len(archived_pings) <= shuffle_metrics["rows"] < 1.3 * len(archived_pings)


@pytest.mark.parametrize("blocks", [1, 1_000], ids=["overfull", "roomy"])
def test_filtered_joins_are_exact_regardless_of_filter_saturation(spark, blocks):
    rows = [(None if n % 97 == 0 else str(n % 2_000), n) for n in range(3_000)]
    left_df = spark.createDataFrame(rows, "key string, n int")
    right_df = left_df.where("n % 3 = 0")
    right_keys = {key for key, n in rows if n % 3 == 0} - {None}

    def collect_sorted_ids(df) -> list[int]:
        return sorted(row.n for row in df.collect())

    with temporary_settings(spark, {HOT_GROUP_ROWS_CONF: blocks}):
        assert collect_sorted_ids(semi_join(left_df, right_df, ["key"])) == [
            n for key, n in rows if key in right_keys
        ]
        assert collect_sorted_ids(anti_join(left_df, right_df, ["key"])) == [
            n for key, n in rows if key not in right_keys
        ]
        assert collect_sorted_ids(first_per_key(left_df, "key", "n", ["n"])) == sorted(
            dict(reversed(rows)).values()
        )
