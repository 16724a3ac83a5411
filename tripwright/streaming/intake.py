"""Shared input stage of the streaming jobs: decode, validate and deduplicate messages, and quarantine rejects.

Jobs that close trips or raise alerts need to know when no earlier ping can arrive. They use a custom watermark
(`PingBatch.horizon`): the latest arrival time seen, minus the allowed lateness and disorder. It is based on queue
time rather than dongle time, so clock skew on one bus cannot affect the others. Unlike with Spark's built-in
watermark, a message that falls behind it is quarantined with a reason instead of being dropped.

Accepted event IDs and the pings buffered for pending results are stored in tables rather than in streaming state.
As a result, IDs never expire, and a high-volume bus does not become one huge row that a single task keeps rewriting.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripwright.functions.instants import to_micros
from tripwright.operators.contract import validate_pings, is_on_time
from tripwright.rules import LiveRules
from tripwright.schema import PING_ORDER, TABLES
from tripwright.sinks.logs import AppendTable, BatchLog
from tripwright.sources.messages import decode, is_blank
from tripwright.streaming.feed import BatchWriter, for_each_batch

UNTIMELY = "untimely"
OUT_OF_ORDER = "out_of_order"

_ENVELOPE_COLUMNS = ("message_id", "queue_partition", "queue_offset", "queued_at")
_NO_WATERMARK = -(2**63)


@dataclass(frozen=True)
class PingBatch:
    """A micro-batch of on-time pings, with the watermarks (horizons) before and after it in epoch microseconds."""

    batch_id: int
    # Deduplicated events first seen in this batch.
    fresh: DataFrame
    # Buffered pings: the new events plus at least those retained by the previous batch.
    held: DataFrame
    earlier_horizon: int
    horizon: int

    def is_past(self, timestamp: Column | str) -> Column:
        """Return whether the watermark has passed `timestamp`, so no ping at or before it will follow."""
        return F.unix_micros(timestamp) < self.horizon

    def has_just_passed(self, timestamp: Column | str) -> Column:
        """Return whether the watermark passed `timestamp` in this batch, which happens exactly once per timestamp."""
        return self.is_past(timestamp) & (
            F.unix_micros(timestamp) >= self.earlier_horizon
        )


def on_valid_pings(
    feed: DataFrame, output: str, columns: Sequence[str], write_batch: BatchWriter
) -> DataStreamWriter:
    """Pass `columns` of all valid pings, including late and duplicate ones, to `write_batch` and quarantine rejects."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        _quarantine_rejected(batch_df, output, batch_id)
        write_batch(batch_df.where("reject_reason IS NULL").select(*columns), batch_id)

    validated_df = _decode_and_validate(feed).where("message_id IS NOT NULL")
    pruned_df = validated_df.withColumn(
        "body", F.when(F.isnotnull("reject_reason"), F.col("body"))
    )
    return for_each_batch(
        _select_with_envelope(pruned_df, columns), output, "intake", route_batch
    )


def on_timely_pings(
    feed: DataFrame,
    output: str,
    rules: LiveRules,
    columns: Sequence[str],
    process_batch: Callable[[PingBatch], DataFrame],
) -> DataStreamWriter:
    """Call `process_batch` with a `PingBatch` for each micro-batch; it must return the buffered pings to retain.

    Pings have `event_ts`, `event_id` and the given columns. They are valid, with an event time within the allowed
    lateness of their arrival. They are deduplicated by `event_id`, keeping the first arrival even if payloads differ.
    Corrupt, invalid and untimely messages are quarantined, as are those with an event time before the watermark.
    """
    spark = feed.sparkSession
    ping_columns = [*PING_ORDER, *columns]
    validated_df = _select_with_envelope(
        _mark_rejected(
            _decode_and_validate(feed), ~is_on_time(rules.lateness), UNTIMELY
        ),
        ping_columns,
    )
    seen_events = BatchLog(
        spark, f"{output}/checkpoints/seen_events", "event_id string"
    )
    ping_buffer = BatchLog(
        spark,
        f"{output}/checkpoints/held_pings",
        validated_df.select(*ping_columns).schema.toDDL(),
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip committed batches. Recording the event IDs is the last required step of a batch.
        if batch_id < seen_events.next_batch_id():
            return
        previous_watermark = int(seen_events.last_note() or _NO_WATERMARK)
        batch_df = _mark_rejected(
            batch_df, F.unix_micros("event_ts") < previous_watermark, OUT_OF_ORDER
        )
        candidate_watermark = F.max(F.unix_micros("queued_at")) - to_micros(
            rules.lateness + rules.disorder
        )
        watermark, rejected_count = batch_df.agg(
            F.greatest(candidate_watermark, F.lit(previous_watermark)),
            F.count("reject_reason"),
        ).first()
        if rejected_count:
            _quarantine_rejected(batch_df, output, batch_id)

        valid_df = batch_df.where("message_id IS NOT NULL AND reject_reason IS NULL")
        new_pings_df = ping_buffer.append(
            _deduplicate_events(valid_df, seen_events.read(), ping_columns), batch_id
        )
        ping_batch = PingBatch(
            batch_id, new_pings_df, ping_buffer.read(), previous_watermark, watermark
        )
        retained_df = process_batch(ping_batch)
        seen_events.append(
            new_pings_df.select("event_id"), batch_id, note=str(watermark)
        )
        # Compact only when it removes over half the buffer, keeping the amortized cost per ping constant.
        if 2 * retained_df.count() < ping_batch.held.count():
            ping_buffer.keep_only(retained_df)

    return for_each_batch(validated_df, output, "intake", ingest_batch)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the messages quarantined by a streaming job, with their body and `reject_reason`."""
    return _quarantine_table(spark, output).read()


def _quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{output}/quarantine",
        f"{TABLES['ping_messages']}, reject_reason string",
    )


def _quarantine_rejected(batch_df: DataFrame, output: str, batch_id: int) -> None:
    _quarantine_table(batch_df.sparkSession, output).append(
        _select_with_envelope(batch_df.where("reject_reason IS NOT NULL"), []), batch_id
    )


def _decode_and_validate(feed: DataFrame) -> DataFrame:
    """Decode non-blank messages and add `reject_reason`. Heartbeat rows pass through with a null reason."""
    is_heartbeat = F.isnull("message_id")
    validated_df = validate_pings(
        decode(feed.where(is_heartbeat | ~is_blank())), F.col("corrupt")
    )
    return validated_df.withColumn(
        "reject_reason", F.when(~is_heartbeat, F.col("reject_reason"))
    )


def _mark_rejected(messages_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    return messages_df.withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(condition, reason))
    )


def _select_with_envelope(messages_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return messages_df.select(
        *dict.fromkeys([*_ENVELOPE_COLUMNS, "body", "reject_reason", *columns])
    )


def _deduplicate_events(
    messages_df: DataFrame, seen_ids_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the first message of each event not in `seen_ids_df`, combining duplicates before the shuffle.

    A semi join finds the previously seen IDs first: for a small batch, Spark broadcasts the batch's IDs, so the
    stored IDs are scanned but never shuffled.
    """
    duplicate_ids_df = seen_ids_df.join(
        messages_df.select("event_id").distinct(), "event_id", "semi"
    )
    first_ping = F.min_by(
        F.struct(*columns), F.struct("queued_at", "message_id")
    ).alias("ping")
    return (
        messages_df.groupBy("event_id")
        .agg(first_ping)
        .join(duplicate_ids_df, "event_id", "anti")
        .select("ping.*")
    )
