"""Streaming jobs that write closed trips to a table or send them as documents to the trips service."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripwright.algorithms.timeline import Timeline
from tripwright.functions.instants import shift_timestamp
from tripwright.operators.documents import to_documents
from tripwright.operators.motion import split_trips
from tripwright.operators.trips import (
    TRIP_COLUMNS,
    TRIP_INPUT_COLUMNS,
    TRIP_SCHEMA,
    summarize,
    trip_slots,
)
from tripwright.rules import LiveRules
from tripwright.schema import PING_ORDER
from tripwright.sinks.delivery import (
    RECEIPT_SCHEMA,
    RetryPolicy,
    get_latest_deliveries,
    send_documents,
)
from tripwright.sinks.logs import AppendTable, BatchStateStore
from tripwright.sinks.senders import FolderSender, Sender
from tripwright.storage import materialize, scratch_path
from tripwright.streaming.feed import BatchWriter
from tripwright.streaming.intake import PingBatch, on_timely_pings
from tripwright.streaming.replay import replay_stored_queue


def _on_closed_trips(
    feed: DataFrame,
    output: str,
    rules: LiveRules,
    limit_kph: float | None,
    write_batch: BatchWriter,
) -> DataStreamWriter:
    """Pass the trips closed in each micro-batch to `write_batch` and release their buffered pings.

    Trip boundaries are derived from time slots, so only the pings of closing trips need to be sorted.
    """

    def close_trips(ping_batch: PingBatch) -> DataFrame:
        slots_df = trip_slots(ping_batch.held, gap=rules.gap)
        trips_df = slots_df.groupBy("bus_id", "trip_start").agg(
            F.max("last_ts").alias("trip_end")
        )
        timeout_ts = shift_timestamp("trip_end", rules.gap)
        bounds_df = trips_df.groupBy("bus_id").agg(
            F.min(
                F.when(ping_batch.has_just_passed(timeout_ts), F.col("trip_start"))
            ).alias("closing_from"),
            F.min(F.when(~ping_batch.is_past(timeout_ts), F.col("trip_start"))).alias(
                "open_from"
            ),
        )
        pings_df = ping_batch.held.join(materialize(bounds_df), "bus_id")
        is_open = F.expr("(event_ts >= open_from) IS TRUE")
        closing_pings_df = pings_df.where("event_ts >= closing_from").where(~is_open)
        timeline = Timeline.of(
            closing_pings_df, ["bus_id"], PING_ORDER, sizes_from=ping_batch.held
        )
        write_batch(
            summarize(split_trips(timeline, rules.gap), limit_kph).select(
                *TRIP_COLUMNS
            ),
            ping_batch.batch_id,
        )
        return pings_df.where(is_open).select(*ping_batch.held.columns)

    return on_timely_pings(feed, output, rules, TRIP_INPUT_COLUMNS, close_trips)


def _closed_trips_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/closed_trips", TRIP_SCHEMA)


def closed_trips_job(
    feed: DataFrame, output: str, rules: LiveRules = LiveRules()
) -> DataStreamWriter:
    """Append each trip to `output/closed_trips` once its bus has sent no pings for longer than `rules.gap`.

    No speed limit filter is applied, so each record lists every known speed.
    """
    return _on_closed_trips(
        feed, output, rules, None, _closed_trips_table(feed.sparkSession, output).append
    )


def read_closed_trips(spark: SparkSession, output: str) -> DataFrame:
    """Return the trips written by `closed_trips_job`."""
    return _closed_trips_table(spark, output).read()


def _receipts_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/receipts", RECEIPT_SCHEMA)


def _undelivered_state(spark: SparkSession, output: str) -> BatchStateStore:
    return BatchStateStore(spark, f"{output}/undelivered")


def trips_service_job(
    feed: DataFrame,
    output: str,
    sender: Sender,
    rules: LiveRules = LiveRules(),
    retry: RetryPolicy = RetryPolicy(),
) -> DataStreamWriter:
    """Send each closed trip's document at least once, recording a receipt for every attempt in `output/receipts`.

    A failed delivery does not block other documents. The document is stored in a table (see `read_undelivered`)
    and retried in every subsequent micro-batch until it is accepted.
    """
    receipts_table = _receipts_table(feed.sparkSession, output)
    undelivered_state = _undelivered_state(feed.sparkSession, output)

    def deliver_trips(trips_df: DataFrame, batch_id: int) -> None:
        pending_df = undelivered_state.read(RECEIPT_SCHEMA, batch_id).unionByName(
            to_documents(trips_df), allowMissingColumns=True
        )
        receipts_df = receipts_table.append(
            send_documents(pending_df, sender, retry), batch_id
        )
        undelivered_state.leave(receipts_df.where("error IS NOT NULL"), batch_id)

    return _on_closed_trips(feed, output, rules, rules.limit_kph, deliver_trips)


def read_receipts(spark: SparkSession, output: str) -> DataFrame:
    """Return the delivery receipts written by `trips_service_job`; `error` is null for an accepted document."""
    return _receipts_table(spark, output).read()


def read_undelivered(spark: SparkSession, output: str) -> DataFrame:
    """Return the documents `trips_service_job` has not yet delivered, with their `attempts` and latest `error`."""
    return _undelivered_state(spark, output).read(RECEIPT_SCHEMA)


def stream_closed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return its trips, each written once after the inactivity gap elapsed."""
    return read_closed_trips(
        spark, replay_stored_queue(spark, data_dir, closed_trips_job)
    )


def queue_to_trips_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the stored queue's trips to a file-based stub of the trips service and return the latest deliveries."""
    sender = FolderSender(scratch_path(spark, "service"))
    replay_stored_queue(spark, data_dir, partial(trips_service_job, sender=sender))
    return get_latest_deliveries(sender.received(spark))
