"""Test the streaming jobs across micro-batches, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import at, body, write_stream_file, messages, make_ping
from tests.comparing import assert_matches_sql, collect_rows
from tests.senders import UnreliableSender
from tripwright.rules import LiveRules
from tripwright.sinks.delivery import RetryPolicy, get_latest_deliveries
from tripwright.sinks.logs import BatchLog
from tripwright.sinks.senders import FolderSender
from tripwright.sources.tables import read_table, table_path
from tripwright.statements import load_statement
from tripwright.streaming import (
    alerts,
    boards,
    feed,
    ingest,
    intake,
    running_trips,
    trips,
)
from tripwright.streaming.replay import replay

REPLAY_JOBS = {
    "stream_pings": (ingest.ingest_job, ingest.read_ingested),
    "stream_feed_health": (ingest.feed_health_job, ingest.read_feed_health),
    "stream_closed_trips": (trips.closed_trips_job, trips.read_closed_trips),
    "stream_running_trips": (
        running_trips.running_trips_job,
        running_trips.read_running_trips,
    ),
    "stream_safety_windows": (alerts.safety_windows_job, alerts.read_safety_windows),
    "stream_silence_alerts": (alerts.silence_alerts_job, alerts.read_silence_alerts),
    "stream_speeding_alerts": (alerts.speeding_alerts_job, alerts.read_speeding_alerts),
    "stream_brake_bursts": (alerts.brake_bursts_job, alerts.read_brake_bursts),
    "stream_stop_arrivals": (boards.stop_arrivals_job, boards.read_stop_arrivals),
}


@pytest.fixture(scope="module")
def replayed(spark, data_dirs, tmp_path_factory):
    """Replay the edge-case messages through each job, restarting for every batch, and yield the result futures."""
    data_dir = data_dirs["awkward"]

    def replay_job(job, reader, output):
        session = spark.newSession()
        if job is boards.stop_arrivals_job:
            timetable = read_table(session, data_dir, "timetable")
            stops = read_table(session, data_dir, "planned_stops")
            job = partial(job, timetable=timetable, stops=stops)
        replay(
            session,
            table_path(data_dir, "ping_messages"),
            job,
            str(output),
            rows_per_batch=350,
        )
        assert len(list((output / "replay" / "released").iterdir())) >= 4
        return reader(session, str(output))

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(replay_job, *pair, tmp_path_factory.mktemp(name))
            for name, pair in REPLAY_JOBS.items()
        }


class FileQueue:
    """A file-backed message queue for tests that restarts the job after each batch is written."""

    def __init__(self, spark, base_dir):
        self.spark = spark.newSession()
        self.spark.conf.set("spark.sql.shuffle.partitions", 2)
        self.folder = base_dir / "queue"
        self.output = str(base_dir / "output")
        self.delivered = 0
        self.clock = feed.FeedHeartbeat(self.spark, str(base_dir / "clock"))

    def deliver(self, job, *arrivals):
        write_stream_file(
            self.folder, "ping_messages", messages(*arrivals, first_id=self.delivered)
        )
        self.delivered += len(arrivals)
        feed.run(self.spark, self.writer(job), clock=self.clock)

    def writer(self, job):
        return job(
            self.clock.attach(feed.read_file_stream(self.spark, str(self.folder))),
            self.output,
        )

    def read(self, reader, *columns):
        return sorted(
            tuple(row.values())
            for row in collect_rows(
                reader(self.spark, self.output).selectExpr(*columns)
            )
        )


@pytest.fixture
def queue(spark, tmp_path):
    return FileQueue(spark, tmp_path)


def make_on_time_ping(event, bus, seconds, **fields):
    return seconds, make_ping(event, bus, seconds, **fields)


def test_trip_is_emitted_and_state_evicted_after_trip_closes(queue):
    job = trips.closed_trips_job
    read_closed = partial(
        queue.read, trips.read_closed_trips, "bus_id", "size(speeding)"
    )
    queue.deliver(
        job,
        make_on_time_ping("1", "a", 0),
        make_on_time_ping("3", "a", 20),
        (21, make_ping("9", "fast clock", 10**8)),
    )
    queue.deliver(
        job,
        (600, make_ping("2", "a", 10)),
        (610, make_ping("2", "a", 10)),
        (700, make_ping("4", "a", 30)),
    )
    assert read_closed() == []
    queue.deliver(job, make_on_time_ping("5", "z", 7_200))
    assert read_closed() == [("a", 2)]

    queue.clock.tick(at(7_200 + 1_800 + 600))
    queue.deliver(job)
    assert read_closed() == [("a", 2)]
    queue.clock.tick(at(7_200 + 1_800 + 601))
    queue.deliver(job)
    assert read_closed() == [("a", 2), ("z", 0)]
    state_log = BatchLog(
        queue.spark, f"{queue.output}/checkpoints/held_pings", "event_id string"
    )
    assert state_log.next_batch_id() > 0 and state_log.read().isEmpty()
    assert queue.read(intake.read_quarantine, "reject_reason") == [("untimely",)] * 2


def test_earliest_on_time_ping_is_not_dropped_when_latest_arrives_first(queue):
    queue.deliver(alerts.safety_windows_job, (600, make_ping("ahead", "a", 1_200)))
    queue.deliver(alerts.safety_windows_job, (600, None))
    queue.clock.tick()
    queue.deliver(alerts.safety_windows_job, (600, make_ping("behind", "b", 0)))
    assert queue.read(alerts.read_safety_windows, "driver_id").count(("driver-b",)) == 3


def test_lagging_partition_is_processed_within_out_of_order_tolerance(queue):
    job = partial(
        alerts.silence_alerts_job, rules=LiveRules(disorder=timedelta(hours=2))
    )
    queue.deliver(job, make_on_time_ping("1", "ahead", 7_200))
    queue.clock.tick()
    queue.deliver(job, make_on_time_ping("2", "lagging", 0, speed=9))
    assert queue.read(alerts.read_silence_alerts, "bus_id") == [("lagging",)]


def test_message_behind_watermark_is_quarantined_and_counted(spark, tmp_path):
    def run_with_late_message(name, job):
        queue = FileQueue(spark, tmp_path / name)
        queue.deliver(
            job, make_on_time_ping("0", "a", 0), make_on_time_ping("1", "ahead", 1_800)
        )
        queue.deliver(job, make_on_time_ping("2", "lagging", 1, speed=9))
        return queue

    alerts_queue = run_with_late_message("alerts", alerts.silence_alerts_job)
    quarantined = alerts_queue.read(intake.read_quarantine, "reject_reason", "body")
    assert quarantined == [
        ("out_of_order", body(make_ping("2", "lagging", 1, speed=9)))
    ]
    health_queue = run_with_late_message("health", ingest.feed_health_job)
    assert health_queue.read(
        ingest.read_feed_health, "window_start", "messages", "timely"
    ) == [(at(0), 2, 2)]


def service_job(pings, output):
    return trips.trips_service_job(pings, output, FolderSender(f"{output}/service"))


def read_service(spark, output):
    return get_latest_deliveries(FolderSender(f"{output}/service").received(spark))


# Event x is redelivered without its speed, then much later with a new timestamp, just before another hard brake.
DUPLICATE_BATCHES = [
    [
        make_on_time_ping("x", "a", 0, speed=70, g_force=-1),
        (1, make_ping("x", "a", 0)),
        make_on_time_ping("next", "a", 200, lon=0.1, speed=0),
    ],
    [make_on_time_ping("other", "b", 9_000)],
    [
        make_on_time_ping("x", "a", 12_000, speed=80, g_force=-1),
        make_on_time_ping("y", "a", 12_010, g_force=-1),
    ],
]
DEDUPLICATION_CASES = {
    "closed": (
        trips.closed_trips_job,
        trips.read_closed_trips,
        "hard_brakes",
        [(0,), (1,), (1,)],
    ),
    "service": (service_job, read_service, "speeding_count", [(0,), (0,), (1,)]),
    "windows": (
        alerts.safety_windows_job,
        alerts.read_safety_windows,
        "sum(pings)",
        [(3 * 4,)],
    ),
    "silence": (
        alerts.silence_alerts_job,
        alerts.read_silence_alerts,
        "silent_from",
        [(at(0),)],
    ),
    "speeding": (
        alerts.speeding_alerts_job,
        alerts.read_speeding_alerts,
        "speed",
        [(70,)],
    ),
    "bursts": (alerts.brake_bursts_job, alerts.read_brake_bursts, "event_id", []),
}


@pytest.mark.parametrize("name", DEDUPLICATION_CASES)
def test_deduplication_keeps_first_event_regardless_of_batching(spark, tmp_path, name):
    job, reader, column, expected = DEDUPLICATION_CASES[name]

    def run_batches(batches):
        queue = FileQueue(spark, tmp_path / str(len(batches)))
        for batch in batches:
            queue.deliver(job, *batch)
        return queue.read(reader, column)

    micro_batches = [
        *DUPLICATE_BATCHES[:-1],
        [*DUPLICATE_BATCHES[-1], (99_000, "only moves the clock")],
    ]
    with ThreadPoolExecutor() as pool:
        assert list(
            pool.map(run_batches, [micro_batches, [sum(micro_batches, [])]])
        ) == [expected, expected]


def test_batch_retry_is_idempotent_after_output_was_written(queue):
    original_append = BatchLog.append

    def fail_on_seen_events(log, *args, **kwargs):
        if log.path.endswith("seen_events"):
            raise InterruptedError("stopped")
        return original_append(log, *args, **kwargs)

    with mock.patch.object(BatchLog, "append", fail_on_seen_events), pytest.raises(
        StreamingQueryException
    ):
        queue.deliver(
            trips.closed_trips_job,
            make_on_time_ping("1", "a", 0),
            make_on_time_ping("2", "a", 7_200),
        )
    queue.deliver(
        trips.closed_trips_job,
        make_on_time_ping("3", "a", 7_210),
        make_on_time_ping("4", "b", 20_000),
    )
    assert queue.read(trips.read_closed_trips, "bus_id", "size(speeding)") == [
        ("a", 0),
        ("a", 1),
    ]


def test_failed_delivery_is_retried_without_blocking_other_documents(queue, tmp_path):
    def make_job(*failing_buses):
        sender = UnreliableSender(tmp_path / "service", failing_buses)
        return partial(
            trips.trips_service_job,
            sender=sender,
            retry=RetryPolicy(attempts=2, pause_seconds=0),
        )

    def get_received_bus_ids():
        return sorted(
            row.bus_id
            for row in UnreliableSender(tmp_path / "service")
            .received(queue.spark)
            .collect()
        )

    queue.deliver(
        make_job("b"),
        make_on_time_ping("1", "a", 0),
        make_on_time_ping("2", "b", 0),
        make_on_time_ping("3", "c", 7_200),
    )
    assert get_received_bus_ids() == ["a"]
    queue.deliver(make_job("b"), make_on_time_ping("4", "open", 14_400))
    assert get_received_bus_ids() == ["a", "c"]
    assert queue.read(
        trips.read_undelivered, "bus_id", "attempts", "error LIKE '%not answering%'"
    ) == [("b", 4, True)]
    queue.deliver(make_job())
    assert get_received_bus_ids() == ["a", "b", "c"]
    assert queue.read(trips.read_undelivered, "bus_id") == []


def test_late_ping_updates_previous_ping_speed_without_reading_other_days(queue):
    job = running_trips.running_trips_job
    day_seconds = 86_400
    read_speeds = partial(
        queue.read,
        running_trips.read_running_trips,
        "speeding.speed::array<int>",
        "hard_brakes",
    )
    history = [
        make_on_time_ping(
            f"old-{days_ago}", "a", -days_ago * day_seconds, speed=1, g_force=-1
        )
        for days_ago in (3, 2, 1)
    ]
    queue.deliver(
        job,
        *history,
        make_on_time_ping("1", "a", 3_000),
        make_on_time_ping("3", "a", 7_200, speed=2),
    )
    assert read_speeds() == [([1, 1, 1, 0, 2], 3)]

    with mock.patch.object(
        BatchLog, "read", autospec=True, side_effect=BatchLog.read
    ) as read_spy:
        queue.deliver(
            job,
            (9 * day_seconds, make_ping("2", "a", 6_600, lon=0.5, speed=3, g_force=-1)),
        )
    assert read_speeds() == [([1, 1, 1, 55, 3, 2], 4)]
    assert [BatchLog.read(*call.args).count() for call in read_spy.call_args_list] == [
        3
    ]


def test_running_job_receives_heartbeat(queue):
    write_stream_file(
        queue.folder, "ping_messages", messages(make_on_time_ping("1", "a", 0))
    )
    writer = queue.writer(ingest.feed_health_job)
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            feed.run, queue.spark, writer, timedelta(seconds=1), queue.clock
        )
        queue.clock.tick()
        deadline = time.monotonic() + 120
        while (
            not (counts := queue.read(ingest.read_feed_health, "messages"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        for query in queue.spark.streams.active:
            query.stop()
        job_future.result()
    assert counts == [(1,)]


def test_speeding_alerts_are_emitted_before_trip_ends(queue):
    job = alerts.speeding_alerts_job
    read_alerts = partial(
        queue.read, alerts.read_speeding_alerts, "event_id", "imputed"
    )
    queue.deliver(
        job,
        make_on_time_ping("reported", "a", 0, speed=70),
        make_on_time_ping("filled", "a", 10),
    )
    assert read_alerts() == [("reported", False)]
    queue.deliver(job, make_on_time_ping("far", "a", 1_300, lon=0.3, speed=10))
    assert read_alerts() == [("reported", False)]
    queue.deliver(
        job, make_on_time_ping("still driving", "a", 2_600, lon=0.3, speed=10)
    )
    assert read_alerts() == [("filled", True), ("reported", False)]


def test_silence_alert_is_emitted_when_only_other_buses_report(queue):
    queue.deliver(
        alerts.silence_alerts_job,
        make_on_time_ping("1", "a", 0, speed=9),
        make_on_time_ping("2", "b", 1_400, speed=9),
    )
    assert queue.read(alerts.read_silence_alerts, "bus_id", "silent_from") == [
        ("a", at(0))
    ]


def test_brake_burst_is_emitted_without_further_brake_events(queue):
    brakes = make_on_time_ping("1", "a", 0, g_force=-1), make_on_time_ping(
        "2", "a", 600, g_force=-1
    )
    queue.deliver(alerts.brake_bursts_job, *brakes, make_on_time_ping("3", "b", 1_300))
    queue.deliver(alerts.brake_bursts_job, make_on_time_ping("4", "b", 1_900))
    assert queue.read(alerts.read_brake_bursts, "event_id", "first_ts", "brakes") == [
        ("2", at(0), 2)
    ]


def test_results_are_independent_of_ping_and_ticket_arrival_order(
    queue, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    spark = queue.spark
    pings, tickets = (
        pq.read_table(table_path(data_dir, name)).to_pylist()
        for name in ("pings", "breakdowns")
    )
    for ping_batch, ticket_batch in (
        ([], tickets[::2]),
        (pings[:700], []),
        (pings[700:], tickets[1::2]),
    ):
        write_stream_file(tmp_path / "pings", "pings", ping_batch)
        write_stream_file(tmp_path / "breakdowns", "breakdowns", ticket_batch)
        streams = [
            feed.read_file_stream(spark, str(tmp_path / name), name)
            for name in ("pings", "breakdowns")
        ]
        feed.run(spark, boards.breakdown_context_job(*streams, queue.output))
        feed.run(spark, boards.bus_state_job(streams[0], queue.output))
    assert_matches_sql(
        boards.read_breakdown_context(spark, queue.output),
        data_dir,
        load_statement("stream_breakdown_context"),
    )
    assert_matches_sql(
        boards.read_bus_state(spark, queue.output),
        data_dir,
        load_statement("stream_bus_state"),
    )
