"""Tests for batch job behavior on reruns, interruptions and delivery failures."""

import json
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.building import at, body, make_df, messages, make_ping
from tests.comparing import assert_same_rows, collect_rows, query_rows
from tests.senders import UnreliableSender
from tripwright import storage
from tripwright.plans import archive, backfill, file_job, posting, trip_tables
from tripwright.plans.trip_updates import JourneyTable
from tripwright.schema import PING_FIELDS
from tripwright.sinks import logs, tables
from tripwright.sinks import outbox
from tripwright.sinks.delivery import (
    NOT_TRIED,
    RetryPolicy,
    UndeliveredError,
    send_documents,
)
from tripwright.sinks.senders import (
    DeliveryKey,
    FolderSender,
    HttpSender,
    DocumentRejectedError,
)
from tripwright.sources.tables import read_table

DAY_SECONDS = 86_400
NO_DELAY_RETRY = RetryPolicy(attempts=2, pause_seconds=0)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_rerun_overwrites_trips_and_reads_do_not_recompute(spark, tmp_path):
    invalid_ping = make_ping("x", "bus", lat=99.0)
    trip_tables.write_trips(
        make_df(spark, "pings", [make_ping("1", "old")]), str(tmp_path)
    )
    trip_tables.write_trips(
        make_df(spark, "pings", [make_ping("2", "new"), invalid_ping]), str(tmp_path)
    )
    trips_df = trip_tables.read_trips(spark, str(tmp_path))
    assert [row.bus_id for row in trips_df.collect()] == ["new"]
    assert all(f"{tmp_path}/trips/" in path for path in trips_df.inputFiles())
    assert collect_rows(spark.read.parquet(f"{tmp_path}/rejected")) == [
        invalid_ping | {"reject_reason": "bad_position"}
    ]


def test_flat_tables_match_nested_records(spark, data_dirs, tmp_path):
    totals_df = trip_tables.write_flat_trips(
        read_table(spark, data_dirs["awkward"], "pings"), str(tmp_path)
    )
    records = collect_rows(totals_df.drop("pings", "speed_samples", "stop_count"))
    array_columns = {
        "speeding": ("speed_samples", "time", "speed"),
        "bus_stops": ("stops", "lat", "lon"),
    }
    for column, (table, *fields) in array_columns.items():
        rows = collect_rows(
            spark.read.parquet(f"{tmp_path}/{table}")
            .orderBy("seq")
            .withColumn("entry", F.struct(*fields))
        )
        for record in records:
            record[column] = [
                row["entry"] for row in rows if row["bus_id"] == record["bus_id"]
            ]
    assert_same_rows(records, query_rows(data_dirs["awkward"], "FROM {{trip_summary}}"))


def test_file_job_reports_input_quarantines_invalid_records_and_overwrites_output(
    spark, tmp_path
):
    input_path = tmp_path / "in.json"
    output_dir = str(tmp_path / "out")
    # The last two lines are intentionally malformed.
    lines = [
        body(make_ping("1", "bus", g_force=-1)),
        "",
        "{oops",
        body(make_ping("2", "bus", event_time="junk")),
    ]
    input_path.write_text("\n".join(lines))
    file_job.write_trip_documents(spark, str(input_path), output_dir)
    report = file_job.write_trip_documents(
        spark, str(input_path), output_dir, legacy_keys=True
    )

    assert report.records == 3
    assert all(name in report.schema for name in PING_FIELDS)
    (output_row,) = file_job.read_trip_documents(spark, output_dir).collect()
    assert json.loads(output_row.document)["handBrakes"] == 1
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "reject_reason", "corrupt_record", "event_id"
    )
    assert set(quarantined_df.collect()) == {
        ("corrupt_json", "{oops", None),
        ("bad_time", None, "2"),
    }


def test_delivery_retries_reports_failures_and_resumes(spark, tmp_path):
    pings = [make_ping(bus_id, bus_id) for bus_id in "abc"]
    service_dir = tmp_path / "service"

    def post(rows, down_for=()):
        sender = UnreliableSender(service_dir, down_for)
        posting.deliver_archive(
            make_df(spark, "pings", rows),
            sender,
            str(tmp_path),
            retry=NO_DELAY_RETRY,
            waves=2,
        )

    def get_received_bus_ids():
        return sorted(
            row.bus_id
            for row in UnreliableSender(service_dir).received(spark).collect()
        )

    with pytest.raises(UndeliveredError, match="1 documents"):
        post(pings, down_for=("b",))
    assert get_received_bus_ids() == ["a", "c"]
    post(pings)
    assert get_received_bus_ids() == ["a", "b", "c"]
    post([*pings, make_ping("later", "c", 60)])
    assert get_received_bus_ids() == ["a", "b", "c", "c"]


def test_interrupted_delivery_reuses_outbox_and_sends_only_pending_documents(
    spark, tmp_path
):
    bus_ids = [f"bus-{i:02}" for i in range(20)]
    pings_df = make_df(
        spark, "pings", [make_ping(bus_id, bus_id) for bus_id in bus_ids]
    )
    sender = FolderSender(f"{tmp_path}/service")
    crash_on_second_call = mock.Mock(
        wraps=outbox.send_documents, side_effect=[mock.DEFAULT, SimulatedCrash]
    )
    with mock.patch.object(
        outbox, "send_documents", crash_on_second_call
    ), pytest.raises(SimulatedCrash):
        posting.deliver_archive(pings_df, sender, str(tmp_path))
    assert (
        0
        < posting.read_receipts(spark, str(tmp_path)).count()
        == sender.received(spark).count()
        < len(bus_ids)
    )
    with mock.patch.object(
        posting, "summarize", side_effect=AssertionError("computed again")
    ):
        posting.deliver_archive(pings_df, sender, str(tmp_path))
    assert sorted(row.bus_id for row in sender.received(spark).collect()) == bus_ids


def test_send_documents_stops_on_outage_but_continues_after_rejections(spark):
    def collect_attempts(error_type):
        def failing_sender(_key, _document):
            raise error_type("no")

        documents_df = spark.range(0, 6, 1, 1).selectExpr(
            "string(id) bus_id", "'' trip_start_time", "'{}' document"
        )
        return [
            (row.attempts, row.error == NOT_TRIED)
            for row in send_documents(
                documents_df, failing_sender, NO_DELAY_RETRY
            ).collect()
        ]

    assert collect_attempts(TimeoutError) == 3 * [(2, False)] + 3 * [(0, True)]
    assert collect_attempts(DocumentRejectedError) == 6 * [(1, False)]


def test_http_sender_posts_json_with_stable_idempotency_key_and_reuses_connection():
    key = DeliveryKey("büs\n", "2024-01-01")
    sender = HttpSender("https://trips.example/trips?v=2", {"Fleet": "north"})
    with mock.patch("http.client.HTTPSConnection") as mock_connection_cls, sender:
        response = mock_connection_cls.return_value.getresponse.return_value
        response.status = 201
        sender(key, '{"busId": "büs"}')
        for response.status, error_type in (
            (302, OSError),
            (401, OSError),
            (422, DocumentRejectedError),
            (503, OSError),
        ):
            with pytest.raises(error_type, match=str(response.status)):
                sender(key, "{}")
    mock_connection_cls.assert_called_once_with("trips.example", timeout=30)
    headers = {
        "Content-Type": "application/json",
        "Idempotency-Key": key.token(),
        "Fleet": "north",
    }
    first_request, *other_requests = (
        call.args for call in mock_connection_cls.return_value.request.call_args_list
    )
    assert first_request == ("POST", "/trips?v=2", '{"busId": "büs"}'.encode(), headers)
    assert other_requests == 4 * [("POST", "/trips?v=2", b"{}", headers)]


def test_merge_is_idempotent_and_leaves_other_partitions_unchanged(spark, tmp_path):
    pings_df = make_df(
        spark,
        "pings",
        2 * [make_ping("kept", "bus", 0)]
        + [make_ping("mended", "bus", DAY_SECONDS, lat=None)],
    )
    incoming_pings = [
        make_ping("kept", "bus", 5 * DAY_SECONDS),
        make_ping("mended", "bus", DAY_SECONDS, speed=1),
        make_ping("mended", "bus", DAY_SECONDS, speed=2),
    ]
    # The last message is intentionally malformed.
    messages_df = make_df(
        spark,
        "ping_messages",
        messages(
            *((9 * DAY_SECONDS, payload) for payload in [*incoming_pings, "{oops"])
        ),
    )
    archive.create_archive(pings_df, str(tmp_path))
    original_files = list_parquet_files(tmp_path / "pings" / "event_date=2024-01-01")
    for _ in range(2):
        archive.create_archive(pings_df, str(tmp_path))
        archive.merge_messages(messages_df, str(tmp_path))

    archived_df = archive.read_archive(spark, str(tmp_path)).select(
        "event_id", "event_date", "speed", "from_queue"
    )
    assert sorted(archived_df.collect()) == [
        ("kept", date(2024, 1, 1), None, False),
        ("mended", date(2024, 1, 2), 1, True),
    ]
    assert (
        original_files
        and list_parquet_files(tmp_path / "pings" / "event_date=2024-01-01")
        == original_files
    )
    for table, reason in (
        ("rejected_pings", "missing_required"),
        ("rejected_messages", "corrupt_json"),
    ):
        assert [
            row.reject_reason
            for row in spark.read.parquet(f"{tmp_path}/{table}").collect()
        ] == [reason]


def test_late_pings_merge_journeys_and_shift_start_times_after_interrupted_update(
    spark, tmp_path
):
    midnight = 16 * 3_600 + 2 * DAY_SECONDS
    archived_pings = [
        make_ping("1", "joined", 0),
        make_ping("2", "joined", 3_600),
        make_ping("3", "moved", midnight),
        make_ping("4", "idle", 9 * DAY_SECONDS),
    ]
    late_pings = [
        make_ping("5", "joined", 1_800),
        make_ping("6", "moved", midnight - 60),
    ]
    pings_df = make_df(spark, "pings", archived_pings)
    messages_df = make_df(
        spark, "ping_messages", messages(*((0, row) for row in late_pings))
    )
    table = JourneyTable(spark, f"{tmp_path}/journeys")
    table.create(pings_df)
    unaffected_partition = max((tmp_path / "journeys").glob("part=*"))
    original_files = list_parquet_files(unaffected_partition)

    with mock.patch.object(
        tables, "replace_partitions", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        table.update(pings_df, messages_df)
    table.create(pings_df)
    table.update(pings_df, messages_df)

    journeys = {
        (row["bus_id"], row["trip_start"], row["pings"])
        for row in collect_rows(table.read())
    }
    assert journeys == {
        ("joined", at(0), 3),
        ("moved", at(midnight - 60), 2),
        ("idle", at(9 * DAY_SECONDS), 1),
    }
    assert spark.read.parquet(f"{tmp_path}/journeys").count() == 3
    assert list_parquet_files(unaffected_partition) == original_files


def test_incremental_updates_match_full_recomputation(spark, tmp_path):
    rows = [make_ping(str(i), "bus", 600 * i, lon=i / 10, g_force=-1) for i in range(4)]
    incremental_table = JourneyTable(spark, f"{tmp_path}/updated")
    recomputed_table = JourneyTable(spark, f"{tmp_path}/whole")
    incremental_table.create(make_df(spark, "pings", rows[:1]))
    # By the last update, the archive includes the ping from the first update.
    for archived_pings, incoming_pings in (
        (rows[:1], rows[1:2]),
        (rows[:1], rows[1:3]),
        (rows[:2], rows[3:]),
    ):
        messages_df = make_df(
            spark, "ping_messages", messages(*((0, row) for row in incoming_pings))
        )
        incremental_table.update(make_df(spark, "pings", archived_pings), messages_df)
    recomputed_table.create(make_df(spark, "pings", rows))
    assert_same_rows(
        collect_rows(incremental_table.read()), collect_rows(recomputed_table.read())
    )


def test_batch_log_compacts_directories_and_appends_idempotently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "_MERGED_AT_ONCE", 2)
    log = logs.BatchLog(spark, str(tmp_path), "id bigint, day bigint", divided_by="day")
    for batch_id in (0, 1, 1, 2, 2, *range(3, 12)):
        batch_df = spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
            "id", "id % 3 - 1 AS day"
        )
        assert (
            log.append(batch_df, batch_id, note=f"after {batch_id}").collect()
            == batch_df.collect()
        )
    assert sorted(row.id for row in log.read().collect()) == list(range(12))
    assert sorted(row.id for row in log.read([-1, 7]).collect()) == [0, 3, 6, 9]
    assert log.read([]).isEmpty()
    assert len(list(tmp_path.iterdir())) <= 5
    log.keep_only(log.read().where("id > 9"))
    assert (log.read().count(), log.next_batch_id(), log.last_note()) == (
        2,
        12,
        "after 11",
    )


def test_keyed_table_recovers_rows_lost_during_interrupted_upsert(spark, tmp_path):
    table = tables.KeyedTable(
        spark, f"{tmp_path}/table", "id long, value string", ["id"], F.col("id") % 2
    )
    table.upsert(spark.range(4).withColumn("value", F.lit("old")))

    def truncate_partition_and_crash(df, path, partition_col):
        storage.replace_table(
            df.drop(partition_col).limit(0), f"{path}/{partition_col}=0"
        )
        raise SimulatedCrash

    with mock.patch.object(
        tables, "replace_partitions", truncate_partition_and_crash
    ), pytest.raises(SimulatedCrash):
        table.upsert(spark.range(1).withColumn("value", F.lit("new")))
    expected = [(0, "new"), (1, "old"), (2, "old"), (3, "old")]
    assert sorted(table.read().collect()) == expected
    table.upsert(spark.range(5, 6).withColumn("value", F.lit("added")))
    assert sorted(spark.read.parquet(table.path).drop("part").collect()) == [
        *expected,
        (5, "added"),
    ]


def test_replayed_batch_reads_previous_batch_state(spark, tmp_path):
    state_store = logs.BatchStateStore(spark, str(tmp_path))
    empty_df = spark.range(0)
    for batch_id, expected in (
        (0, []),
        (0, []),
        (3, [0]),
        (4, [3]),
        (4, [3]),
        (5, [4]),
    ):
        assert [
            row.id for row in state_store.extend(empty_df, batch_id).collect()
        ] == expected
        state_store.leave(spark.range(batch_id, batch_id + 1), batch_id)


def test_backfill_resumes_and_rebuilds_only_requested_dates(spark, tmp_path):
    def make_pings_df(g_force):
        return make_df(
            spark,
            "pings",
            [
                make_ping(str(day), "bus", day * DAY_SECONDS, g_force=g_force)
                for day in range(3)
            ],
        )

    def read_hard_brake_counts():
        daily_trips_df = backfill.read_daily_trips(spark, str(tmp_path))
        return [
            row.hard_brakes for row in daily_trips_df.orderBy("service_date").collect()
        ]

    crash_on_second_call = mock.Mock(
        wraps=backfill.summarize, side_effect=[mock.DEFAULT, SimulatedCrash]
    )
    with mock.patch.object(backfill, "summarize", crash_on_second_call), pytest.raises(
        SimulatedCrash
    ):
        backfill.backfill_daily_trips(make_pings_df(0), str(tmp_path), dates_per_step=1)
    assert read_hard_brake_counts() == [0]
    assert backfill.backfill_daily_trips(make_pings_df(0), str(tmp_path)) == [
        "2024-01-02",
        "2024-01-03",
    ]
    assert backfill.backfill_daily_trips(make_pings_df(-1), str(tmp_path)) == []
    backfill.backfill_daily_trips(
        make_pings_df(-1),
        str(tmp_path),
        date(2024, 1, 2),
        date(2024, 1, 2),
        run_name="repair",
    )
    assert read_hard_brake_counts() == [0, 1, 0]
    third_day_df = make_pings_df(-1).where("event_id = '2'")
    backfill.backfill_daily_trips(
        third_day_df, str(tmp_path), date(2024, 1, 2), run_name="second day withdrawn"
    )
    assert read_hard_brake_counts() == [0, 1]
    assert (
        backfill.read_daily_trips(spark, str(tmp_path))
        .where("service_date = '2024-01-02'")
        .isEmpty()
    )


def test_scratch_path_uses_and_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert storage.scratch_path(mock_spark, "table").startswith(
        "hdfs:///shared/tripwright-"
    )
    mock_spark.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(mock_spark, "table")


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_file = storage.materialize(outer_df).inputFiles()[0]
        assert storage.exists(spark, scoped_file)
    assert not storage.exists(spark, scoped_file)
    assert outer_df.count() == 3
