"""Reconcile the trips service with late messages that the streaming job quarantined.

The streaming job sends each trip once, using only on-time pings. Late pings can extend a trip, move its start,
merge it with the next one or form new trips. This job runs periodically and sends the differences.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.algorithms.key_filter import anti_join, first_per_key, semi_join
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.instants import time_bucket
from tripwright.operators.contract import is_on_time, rejected_pings, filter_valid_pings
from tripwright.operators.documents import parse_documents, to_documents
from tripwright.operators.motion import split_trips
from tripwright.operators.trips import TRIP_INPUT_COLUMNS, summarize, trip_slots
from tripwright.rules import LiveRules
from tripwright.schema import PING_ORDER, TABLES
from tripwright.sinks.delivery import (
    DELIVERY_KEY,
    DOCUMENT_SUMMARY_COLUMNS,
    RetryPolicy,
    send_documents,
    with_digest,
)
from tripwright.sinks.logs import BatchLog
from tripwright.sinks.outbox import Outbox, compute_wave_count
from tripwright.sinks.senders import CorrectionKey, FolderSender, Sender
from tripwright.sources.tables import read_table, table_path
from tripwright.storage import materialize, replace_table, scratch_path, scratch_scope
from tripwright.streaming.feed import read_file_stream, run
from tripwright.streaming.intake import on_valid_pings

_PING_COLUMNS = (*PING_ORDER, *TRIP_INPUT_COLUMNS)
_MESSAGE_COLUMNS = ("message_id", "queued_at", *_PING_COLUMNS)


class TripCorrector:
    """Sends trip corrections, storing valid queued pings, delivery receipts and pending corrections under `output`."""

    def __init__(
        self, spark: SparkSession, output: str, rules: LiveRules = LiveRules()
    ):
        self._spark = spark
        self._output = output
        self._rules = rules
        schema = f"message_id bigint, queued_at timestamp, event_ts timestamp, {TABLES['pings']}"
        self._queued = BatchLog(spark, f"{output}/queued_pings", schema)
        self._outbox = Outbox(spark, output, CorrectionKey)

    def catch_up(self, stream: DataFrame) -> None:
        """Ingest the stream's new valid pings, regardless of lateness, and quarantine invalid messages.

        Nothing is sent during ingestion, so corrections do not depend on micro-batch size or order.
        """
        run(
            self._spark,
            on_valid_pings(stream, self._output, _MESSAGE_COLUMNS, self._queued.append),
        )

    def queued_pings(self) -> DataFrame:
        """Return the pings ingested by `catch_up`, including duplicates, with `message_id` and `queued_at`."""
        return self._queued.read().select(*_MESSAGE_COLUMNS)

    def correct(
        self,
        archived: DataFrame,
        live_receipts: DataFrame,
        sender: Sender,
        retry: RetryPolicy = RetryPolicy(),
    ) -> None:
        """Sync the service to exactly the trips that contain a queued event, recomputed from all known pings.

        `archived` contains unvalidated pings; invalid ones are written to `output/rejected_pings`. Read
        `live_receipts` before calling `catch_up`, or a trip whose messages are still unread would be withdrawn.

        Pending corrections from a previous run are sent first. If the service rejects any corrections,
        `UndeliveredError` is raised after the rest are sent, and the next run recomputes them. Nothing is sent if
        there are no differences.
        """
        if self._outbox.is_unfinished():
            self._outbox.send(sender, retry)
        replace_table(rejected_pings(archived), f"{self._output}/rejected_pings")
        self._record(live_receipts)
        with scratch_scope(self._spark):
            queued = self.queued_pings()
            changes = diff_documents(
                build_corrected_documents(
                    filter_valid_pings(archived), queued, self._rules
                ),
                self.holdings(),
            )
            revision = F.lit(self._outbox.receipts.next_batch_id()).cast("long")
            self._outbox.fill(
                changes.withColumn("revision", revision), compute_wave_count(queued)
            )
        self._outbox.deliver(sender, retry)

    def holdings(self) -> DataFrame:
        """Return the delivery key and `digest` of each document in the service, according to the stored receipts."""
        latest = F.max_by(F.struct("action", "digest"), "revision").alias("latest")
        accepted = (
            self._outbox.receipts.read()
            .where("error IS NULL")
            .groupBy(*DELIVERY_KEY)
            .agg(latest)
        )
        return accepted.where("latest.action IS DISTINCT FROM 'withdraw'").select(
            *DELIVERY_KEY, "latest.digest"
        )

    def _record(self, live_receipts: DataFrame) -> None:
        """Record new streaming deliveries as receipts with a null action. They override earlier corrections."""
        receipts = self._outbox.receipts
        join_keys = [*DELIVERY_KEY, "digest"]
        recorded = receipts.read().where("action IS NULL")
        revision = receipts.next_batch_id()
        new_receipts = (
            live_receipts.where("error IS NULL")
            .select(*join_keys)
            .join(recorded, join_keys, "anti")
        )
        receipts.append(
            new_receipts.withColumn("revision", F.lit(revision).cast("long")), revision
        )


def build_corrected_documents(
    archived: DataFrame, queued: DataFrame, rules: LiveRules = LiveRules()
) -> DataFrame:
    """Build documents for the trips that contain a queued event, using both `queued` and `archived` pings.

    Both inputs must be valid. Events are deduplicated, preferring the archived ping, then the lowest message id.
    Trips are located by time slot, so archived pings outside them are scanned but rarely shuffled.
    """
    archived = archived.select(*_PING_COLUMNS)
    event_columns = ["event_id", "bus_id", "event_ts"]
    overlap = materialize(
        semi_join(archived.select(*event_columns), queued, ["event_id"]).distinct()
    )
    new_pings = anti_join(_deduplicate_messages(queued), overlap, ["event_id"])

    queued_events = overlap.union(new_pings.select(*event_columns)).withColumn(
        "queued", F.lit(True)
    )
    all_events = queued_events.unionByName(
        archived.select(*event_columns), allowMissingColumns=True
    )
    slots = trip_slots(all_events, F.max("queued").alias("queued"), gap=rules.gap)
    flagged_slots = slots.withColumn(
        "queued", F.max("queued").over(Window.partitionBy("bus_id", "trip_start"))
    )
    affected_slots = materialize(flagged_slots.where("queued").select("bus_id", "slot"))

    # A new ping's own slot is always affected, so only the archived pings need filtering.
    bucketed = archived.withColumn("slot", time_bucket("event_ts", rules.gap))
    matched = materialize(
        semi_join(bucketed, affected_slots, ["bus_id", "slot"]).select(*_PING_COLUMNS)
    )
    return _build_documents(
        matched.unionByName(new_pings),
        matched.unionByName(queued.select(*_PING_COLUMNS)),
        rules,
    )


def build_live_documents(
    queued: DataFrame, rules: LiveRules = LiveRules()
) -> DataFrame:
    """Build the documents the streaming job would emit if these valid messages arrived in message id order."""
    on_time = queued.where(is_on_time(rules.lateness))
    return _build_documents(_deduplicate_messages(on_time), on_time, rules)


def diff_documents(documents: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `action` and `document` (null for withdrawals) per delivery key to sync `existing` to `documents`."""
    joined = with_digest(documents).join(
        existing.withColumnRenamed("digest", "held"), DELIVERY_KEY, "full"
    )
    action = "CASE WHEN held IS NULL THEN 'add' WHEN digest IS NULL THEN 'withdraw' ELSE 'replace' END AS action"
    return joined.where("digest IS DISTINCT FROM held").selectExpr(
        *DELIVERY_KEY, action, "document"
    )


def _deduplicate_messages(queued: DataFrame) -> DataFrame:
    return first_per_key(queued, "event_id", "message_id", _PING_COLUMNS)


def _build_documents(
    pings: DataFrame, sizes_from: DataFrame, rules: LiveRules
) -> DataFrame:
    tracks = Timeline.of(
        pings, ["bus_id"], PING_ORDER, keep_copies=False, sizes_from=sizes_from
    )
    return to_documents(summarize(split_trips(tracks, rules.gap), rules.limit_kph))


def describe_corrections(received: DataFrame) -> DataFrame:
    """Return the latest correction received for each delivery key, with its document's summary metrics."""
    latest = F.max_by(F.struct("action", "document"), "revision").alias("latest")
    corrections = (
        received.where("action IS NOT NULL").groupBy(*DELIVERY_KEY).agg(latest)
    )
    keyed = corrections.select(
        F.struct(*DELIVERY_KEY, "latest.action").alias("key"), "latest.document"
    )
    return parse_documents(keyed, "key").selectExpr("key.*", *DOCUMENT_SUMMARY_COLUMNS)


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a stub service with the stored queue's on-time trips, reconcile it, and return the corrections received."""
    output = scratch_path(spark, "corrections")
    service = FolderSender(f"{output}/service")
    corrector = TripCorrector(spark, output)
    corrector.catch_up(read_file_stream(spark, table_path(data_dir, "ping_messages")))
    with scratch_scope(spark):
        live_receipts = materialize(
            send_documents(build_live_documents(corrector.queued_pings()), service)
        )
        corrector.correct(read_table(spark, data_dir, "pings"), live_receipts, service)
    return describe_corrections(service.received(spark, CorrectionKey))
