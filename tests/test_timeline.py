"""Test that Timeline returns the same results with and without hot-key slicing, and that slices stay small."""

from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import HOT_GROUP_ROWS_CONF, SLICE_COLUMN
from tripwright.algorithms.timeline import Timeline
from tripwright.session import temporary_settings

KEY_ORDER_PAIRS = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "warm", ""]), st.integers(-40, 40)
)


@settings(
    max_examples=5,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    records=st.lists(KEY_ORDER_PAIRS, min_size=60, max_size=150),
    num_duplicates=st.integers(0, 50),
    keep_duplicates=st.booleans(),
)
def test_windows_over_sliced_groups_match_python_reference(
    spark, tiny_tasks, records, num_duplicates, keep_duplicates
):
    records = records + num_duplicates * records[:1]
    expected = []
    for key, group in groupby(
        sorted(records if keep_duplicates else set(records)), lambda record: record[0]
    ):
        times = [time for _, time in group]
        prev_times, next_times = [None, *times[:-1]], [*times[1:], None]
        run_ids = accumulate(
            int(prev_time is None or time - prev_time > 1)
            for prev_time, time in zip(prev_times, times)
        )
        rows = zip(times, prev_times, next_times, accumulate(times), run_ids)
        expected += [(key, seq, *row, max(times)) for seq, row in enumerate(rows, 1)]

    rows = spark.createDataFrame(records, "key string, time long")
    timeline = (
        Timeline.of(rows, ["key"], ["time"], keep_copies=keep_duplicates)
        .with_neighbours("time")
        .with_running(seq=("sum", F.lit(1)), total=("sum", "time"))
        .with_overall(latest=("max", "time"))
        .runs("run", continues=F.expr("time - prev.time <= 1"))
    )
    result_df = timeline.rows.select(
        "key", "seq", "time", "prev.time", "next.time", "total", "run", "latest"
    )
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[:2]) == expected


@pytest.mark.parametrize(
    ("instant", "event"),
    [("id", "string(id)"), ("0", "string(id)"), ("0", "'same'")],
    ids=["spread over time", "stuck clock", "copies of one row"],
)
def test_hot_key_is_split_into_small_slices(spark, instant, event):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key",
        f"timestamp_seconds(if(id % 3 = 0, {instant}, id)) AS instant",
        f"if(id % 3 = 0, {event}, string(id)) AS event",
    )
    with temporary_settings(spark, {HOT_GROUP_ROWS_CONF: 4_000}):
        timeline = Timeline.of(df, ["key"], ["instant", "event"])
    slice_sizes = [
        row["count"] for row in timeline.hot.groupBy(SLICE_COLUMN).count().collect()
    ]
    assert (sum(slice_sizes), timeline.ordinary.count()) == (20_000, 40_000)
    assert max(slice_sizes) < 1_500
    numbered_df = timeline.numbered().rows.where("key = 'hot'")
    assert tuple(numbered_df.selectExpr("count(DISTINCT seq)", "max(seq)").first()) == (
        20_000,
        20_000,
    )


def test_hot_keys_are_detected_with_default_config(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key", "id")
    assert [
        row.key
        for row in Timeline.of(df, ["key"], ["id"])
        .hot.select("key")
        .distinct()
        .collect()
    ] == [-1]
    assert Timeline.of(df.where("key >= 0"), ["key"], ["id"]).hot is None
