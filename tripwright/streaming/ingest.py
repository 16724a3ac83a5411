"""Streaming jobs that ingest queue messages and report feed health metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripwright.functions.instants import shift_timestamp, time_bucket_start
from tripwright.operators.contract import validate_pings, is_on_time, with_event_ts
from tripwright.rules import LiveRules
from tripwright.schema import PING_FIELDS, TABLES
from tripwright.sinks.logs import AppendTable, BatchStateStore
from tripwright.sources.messages import decode, is_blank
from tripwright.storage import materialize
from tripwright.streaming.feed import for_each_batch
from tripwright.streaming.intake import on_valid_pings, read_quarantine
from tripwright.streaming.replay import replay_stored_queue

HEALTH_WINDOW = timedelta(minutes=5)

_MESSAGE_STATUSES = ("blank", "corrupt", "invalid", "untimely", "timely")
_COUNT_COLUMNS = ("messages", *_MESSAGE_STATUSES)
_WINDOW_KEYS = ("queue_partition", "window_start")


def _pings_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{output}/pings",
        f"message_id bigint, {TABLES['pings']}, event_ts timestamp",
    )


def ingest_job(feed: DataFrame, output: str) -> DataStreamWriter:
    """Append all valid pings, including late and duplicate ones, to `output/pings` and quarantine rejected messages."""
    columns = ["message_id", *PING_FIELDS, "event_ts"]
    return on_valid_pings(
        feed, output, columns, _pings_table(feed.sparkSession, output).append
    )


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """Union the pings and quarantine tables of `ingest_job`, decoding rejected messages where possible."""
    rejected_df = with_event_ts(decode(read_quarantine(spark, output)))
    rejected_df = rejected_df.select(
        "message_id", *PING_FIELDS, "event_ts", "reject_reason"
    )
    return (
        _pings_table(spark, output)
        .read()
        .unionByName(rejected_df, allowMissingColumns=True)
    )


def _feed_health_table(spark: SparkSession, output: str) -> AppendTable:
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return AppendTable(
        spark,
        f"{output}/feed_health",
        f"queue_partition int, window_start timestamp, {counts_ddl}",
    )


def feed_health_job(
    feed: DataFrame, output: str, rules: LiveRules = LiveRules()
) -> DataStreamWriter:
    """Append message counts per queue partition and five-minute arrival window to `output/feed_health`.

    A window is written once the latest arrival time reaches its end plus `rules.disorder`. Messages read after that
    produce an additional row for their window, which `read_feed_health` includes, so every message is counted.
    """
    status = (
        F.when(F.isnull("message_id"), None)
        .when(is_blank(), "blank")
        .when(F.col("corrupt"), "corrupt")
        .when(F.isnotnull("reject_reason"), "invalid")
        .when(is_on_time(rules.lateness), "timely")
        .otherwise("untimely")
    )
    classified_df = validate_pings(decode(feed)).select(
        "queue_partition", "queued_at", status.alias("verdict")
    )
    window_state = BatchStateStore(
        feed.sparkSession, f"{output}/checkpoints/open_windows"
    )

    def update_window_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(
            "queue_partition",
            time_bucket_start("queued_at", HEALTH_WINDOW).alias("window_start"),
        ).agg(
            F.max("queued_at").alias("latest"),
            F.count("verdict").alias("messages"),
            *(
                F.count_if(F.col("verdict") == name).alias(name)
                for name in _MESSAGE_STATUSES
            ),
        )
        grouped = window_state.extend(counts_df, batch_id).groupBy(*_WINDOW_KEYS)
        windows_df = materialize(
            grouped.agg(
                F.max("latest").alias("latest"),
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            )
        )
        is_complete = (
            shift_timestamp("window_start", HEALTH_WINDOW + rules.disorder)
            <= windows_df.agg(F.max("latest")).scalar()
        )
        complete_df = windows_df.where(is_complete & (F.col("messages") > 0)).drop(
            "latest"
        )
        _feed_health_table(feed.sparkSession, output).append(complete_df, batch_id)
        window_state.leave(windows_df.where(~is_complete), batch_id)

    return for_each_batch(classified_df, output, "feed_health", update_window_counts)


def read_feed_health(spark: SparkSession, output: str) -> DataFrame:
    """Return the total counts for each partition and window completed by `feed_health_job`."""
    return (
        _feed_health_table(spark, output)
        .read()
        .groupBy(*_WINDOW_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )


def stream_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return every non-blank message, decoded, with its `reject_reason` if any."""
    return read_ingested(spark, replay_stored_queue(spark, data_dir, ingest_job))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return message counts by status, per partition and five-minute window."""
    return read_feed_health(
        spark, replay_stored_queue(spark, data_dir, feed_health_job)
    )
