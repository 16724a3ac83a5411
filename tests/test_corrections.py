"""Tests for trips service corrections: payloads and consistency after crashes, delivery failures and reruns."""

import json
from pathlib import Path
from unittest import mock

import pytest

from tests.building import write_stream_file, make_df, messages, make_ping
from tests.measuring import shuffle_totals
from tests.senders import UnreliableSender
from tripwright.operators.contract import decode_valid_messages, filter_valid_pings
from tripwright.plans.corrections import (
    TripCorrector,
    build_corrected_documents,
    build_live_documents,
)
from tripwright.session import temporary_settings
from tripwright.sinks.delivery import RetryPolicy, UndeliveredError, send_documents
from tripwright.sinks.logs import BatchLog
from tripwright.sinks.outbox import Outbox
from tripwright.sinks.senders import (
    CorrectionKey,
    DeliveryKey,
    FolderSender,
    HttpSender,
)
from tripwright.storage import materialize
from tripwright.streaming.feed import read_file_stream
from tripwright.streaming.intake import read_quarantine

LATE_ARRIVAL_SECONDS = 50_000
NO_DELAY_RETRY = RetryPolicy(attempts=2, pause_seconds=0)


def make_queued_ping(
    bus_id: str, event_seconds: int, queued_seconds: int | None = None, **fields: object
) -> tuple:
    return event_seconds if queued_seconds is None else queued_seconds, make_ping(
        f"{bus_id}{event_seconds}", bus_id, event_seconds, **fields
    )


class Fleet:
    """Test harness with a message queue, a fake trips service and a new corrector for each run."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.archived = []
        self.output = f"{folder}/out"
        self.service = FolderSender(f"{folder}/service")
        self._queued, self._live_receipts = 0, None

    def queue(self, *arrivals: tuple) -> None:
        write_stream_file(
            self.folder / "queue",
            "ping_messages",
            messages(*arrivals, first_id=self._queued),
        )
        self._queued += len(arrivals)

    def deliver_live(self, *arrivals: tuple) -> None:
        documents = build_live_documents(
            decode_valid_messages(
                make_df(self.spark, "ping_messages", messages(*arrivals))
            )
        )
        receipts = materialize(send_documents(documents, self.service))
        self._live_receipts = (
            receipts
            if self._live_receipts is None
            else self._live_receipts.union(receipts)
        )

    def correct(self, sender=None) -> TripCorrector:
        corrector = TripCorrector(self.spark, self.output)
        corrector.catch_up(
            read_file_stream(self.spark, f"{self.folder}/queue", maxFilesPerTrigger=1)
        )
        archived_df = make_df(self.spark, "pings", self.archived)
        corrector.correct(
            archived_df, self._live_receipts, sender or self.service, NO_DELAY_RETRY
        )
        return corrector

    def corrections(self) -> list[tuple]:
        """Return received corrections as (bus ID, start HH:MM, action, end HH:MM) tuples, ordered by revision."""
        received_df = self.service.received(self.spark, CorrectionKey).where(
            "action IS NOT NULL"
        )
        time_exprs = (
            "substr(trip_start_time, 12, 5)",
            "substr(get_json_object(document, '$.tripEndTime'), 12, 5)",
        )
        sorted_df = received_df.orderBy("revision", "bus_id", "trip_start_time")
        return [
            tuple(row)
            for row in sorted_df.selectExpr(
                "bus_id", time_exprs[0], "action", time_exprs[1]
            ).collect()
        ]


@pytest.fixture
def fleet(spark, tmp_path) -> Fleet:
    return Fleet(spark, tmp_path)


def test_late_pings_merge_shift_and_add_trips_and_rerun_is_idempotent(spark, fleet):
    on_time_pings = (
        make_queued_ping("joined", 0),
        make_queued_ping("same", 0),
        make_queued_ping("moved", 600),
        make_queued_ping("joined", 3_000),
    )
    fleet.archived = [
        make_ping("old", "same", -9_000),
        make_ping("near", "new", 60),
        make_ping("bad", "new", 0, lat=None),
    ]
    fleet.deliver_live(*on_time_pings)
    fleet.queue(*on_time_pings, (3_000, "{cut off"))
    conflicting_duplicate = make_queued_ping("same", 0, LATE_ARRIVAL_SECONDS, speed=99)
    fleet.queue(
        make_queued_ping("joined", 1_500, LATE_ARRIVAL_SECONDS),
        make_queued_ping("moved", 0, LATE_ARRIVAL_SECONDS),
        make_queued_ping("new", 0, LATE_ARRIVAL_SECONDS),
        conflicting_duplicate,
    )
    expected = [
        ("joined", "08:00", "replace", "08:50"),
        ("joined", "08:50", "withdraw", None),
        ("moved", "08:00", "add", "08:10"),
        ("moved", "08:10", "withdraw", None),
        ("new", "08:00", "add", "08:01"),
    ]
    fleet.correct(UnreliableSender(fleet.folder / "service"))
    assert fleet.corrections() == expected
    service_state = fleet.correct().holdings()
    assert fleet.corrections() == expected
    assert sorted(row.bus_id for row in service_state.collect()) == [
        "joined",
        "moved",
        "new",
        "same",
    ]
    assert [
        row.reject_reason for row in read_quarantine(spark, fleet.output).collect()
    ] == ["corrupt_json"]
    assert (
        spark.read.parquet(f"{fleet.output}/rejected_pings").first().reject_reason
        == "missing_required"
    )


def test_deduplication_prefers_archived_event_even_with_different_bus_id(fleet):
    fleet.archived = [make_ping("wrong0", "right", 120)]
    fleet.deliver_live(make_queued_ping("wrong", 0))
    fleet.queue(make_queued_ping("wrong", 0))
    fleet.correct()
    assert fleet.corrections() == [
        ("right", "08:02", "add", "08:02"),
        ("wrong", "08:00", "withdraw", None),
    ]


def test_failed_correction_is_reported_and_resent_without_blocking_others(fleet):
    fleet.deliver_live()
    fleet.queue(
        *(make_queued_ping(bus_id, 0, LATE_ARRIVAL_SECONDS) for bus_id in "abc")
    )
    with pytest.raises(UndeliveredError, match="1 documents were refused"):
        fleet.correct(UnreliableSender(fleet.folder / "service", down_for=("a",)))
    assert [bus_id for bus_id, *_ in fleet.corrections()] == ["b", "c"]
    fleet.correct()
    assert [bus_id for bus_id, *_ in fleet.corrections()] == ["b", "c", "a"]


def test_trip_sent_before_crash_is_withdrawn_when_superseded(fleet):
    original_append = BatchLog.append

    def crash_before_writing_receipts(log, df, *args):
        if "attempts" in df.columns:
            df.collect()
            raise InterruptedError
        return original_append(log, df, *args)

    fleet.deliver_live()
    fleet.queue(make_queued_ping("bus", 600, LATE_ARRIVAL_SECONDS))
    with mock.patch.object(
        BatchLog, "append", crash_before_writing_receipts
    ), pytest.raises(InterruptedError):
        fleet.correct()
    fleet.queue(make_queued_ping("bus", 0, LATE_ARRIVAL_SECONDS))
    fleet.correct()
    first_correction = "bus", "08:10", "add", "08:10"
    assert fleet.corrections() == [
        first_correction,
        first_correction,
        ("bus", "08:00", "add", "08:10"),
        ("bus", "08:10", "withdraw", None),
    ]


def test_correction_is_reapplied_after_live_delivery_overwrites_it(fleet):
    fleet.deliver_live()
    fleet.queue(make_queued_ping("bus", 0), make_queued_ping("bus", 60, 1_000))
    fleet.correct()
    fleet.deliver_live(make_queued_ping("bus", 0))
    fleet.correct()
    assert fleet.corrections() == [
        ("bus", "08:00", "add", "08:01"),
        ("bus", "08:00", "replace", "08:01"),
    ]


def test_outbox_completes_despite_permanently_failing_documents(spark, tmp_path):
    documents = spark.createDataFrame(
        [(bus_id, "08:00", "{}") for bus_id in "abc"],
        [*DeliveryKey._fields, "document"],
    )
    outbox = Outbox(spark, str(tmp_path))
    sender = UnreliableSender(tmp_path / "service", down_for=tuple("abc"))
    outbox.fill(documents.coalesce(1), waves=1)
    retry_policy = RetryPolicy(attempts=1, outage_after=2)
    with pytest.raises(UndeliveredError, match="seems to be down"):
        outbox.send(sender, retry_policy)
    assert outbox.send(sender, retry_policy) == 3
    assert not outbox.is_unfinished()


def test_http_correction_includes_action_and_distinct_idempotency_key():
    with mock.patch("http.client.HTTPConnection") as connection_cls, HttpSender(
        "http://trips.example"
    ) as sender:
        connection_cls().getresponse().status = 200
        sender(DeliveryKey("bus", "08:00"), '{"hardBrakes":1}')
        sender(CorrectionKey("bus", "08:00", "replace", 1), '{"hardBrakes":2}')
        sender(CorrectionKey("bus", "08:00", "withdraw", 2), None)
    requests = [call.args for call in connection_cls().request.call_args_list]
    assert [json.loads(body) for _, _, body, _ in requests[1:]] == [
        {
            "busId": "bus",
            "tripStartTime": "08:00",
            "action": "replace",
            "revision": 1,
            "trip": {"hardBrakes": 2},
        },
        {
            "busId": "bus",
            "tripStartTime": "08:00",
            "action": "withdraw",
            "revision": 2,
            "trip": None,
        },
    ]
    assert len({headers["Idempotency-Key"] for *_, headers in requests}) == 3


def test_unrelated_archived_pings_are_not_shuffled_when_auto_broadcast_is_disabled(
    spark, tmp_path
):
    history = [make_ping(f"old{i}", f"bus-{i % 5}", -9_000 - i) for i in range(5_000)]
    archived_df = filter_valid_pings(
        make_df(
            spark,
            "pings",
            [*history, make_ping("near", "bus-0", -60), make_ping("known", "bus-1", 0)],
        )
    )
    arrivals = messages(
        make_queued_ping("bus-0", 0, LATE_ARRIVAL_SECONDS),
        (LATE_ARRIVAL_SECONDS, make_ping("known", "bus-2", 600)),
    )
    queued_df = materialize(
        decode_valid_messages(make_df(spark, "ping_messages", arrivals))
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with shuffle_totals(spark, tmp_path / "log") as shuffle_metrics:
            trips = (
                build_corrected_documents(archived_df, queued_df)
                .select("bus_id", "trip_start_time")
                .collect()
            )
    assert sorted(trips) == [
        ("bus-0", "2024-01-01T07:59:00Z"),
        ("bus-1", "2024-01-01T08:00:00Z"),
    ]
    assert 0 < shuffle_metrics["rows"] < len(history) / 10
