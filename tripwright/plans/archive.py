"""Maintain a deduplicated archive of valid pings, partitioned by UTC event date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright import storage
from tripwright.algorithms.key_filter import anti_join, first_per_key, semi_join
from tripwright.functions.instants import utc_date
from tripwright.operators.contract import (
    validate_messages,
    rejected_pings,
    filter_valid_pings,
)
from tripwright.schema import PING_FIELDS, PING_ORDER, TABLES
from tripwright.sinks.tables import read_or_empty
from tripwright.sources.tables import read_table

_ARCHIVE_SCHEMA = (
    f"{TABLES['pings']}, event_ts timestamp, from_queue boolean, event_date date"
)
_QUARANTINE_SCHEMA = f"{TABLES['ping_messages']}, reject_reason string"


def find_new_events(messages: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Return pings from valid decoded messages whose event ID is not in `existing_events`.

    Deduplicates by event ID, keeping the lowest message ID. Both inputs should be cheap to rescan.
    Full rows are shuffled only for events that may be duplicated or already archived, and archived
    IDs are shuffled only if they may appear in `messages`.
    """
    matched_ids = storage.materialize(
        semi_join(existing_events.select("event_id"), messages, ["event_id"]).distinct()
    )
    incoming_events = first_per_key(
        messages, "event_id", "message_id", [*PING_FIELDS, "event_ts"]
    )
    return anti_join(incoming_events, matched_ids, ["event_id"])


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived pings, including `event_ts`, `event_date` and `from_queue`."""
    return read_or_empty(spark, f"{archive_dir}/pings", _ARCHIVE_SCHEMA)


def create_archive(pings: DataFrame, archive_dir: str) -> None:
    """Create an archive from unvalidated pings. Does nothing if it has already been created."""
    spark = pings.sparkSession
    marker_path = f"{archive_dir}/_CREATED"
    if storage.exists(spark, marker_path):
        return
    storage.replace_table(rejected_pings(pings), f"{archive_dir}/rejected_pings")
    writer = _deduplicate_and_range_partition(
        _with_archive_columns(filter_valid_pings(pings), from_queue=False)
    ).write.partitionBy("event_date")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        f"{archive_dir}/pings"
    )
    storage.write_text_atomic(spark, marker_path)


def _deduplicate_and_range_partition(pings: DataFrame) -> DataFrame:
    """Deduplicate pings and range-partition them evenly by date, bus and time.

    A single shuffle co-locates duplicates, keeps file counts low for small dates and spreads large dates
    across many tasks. Pings from the same bus are similar, so pre-sorting by bus improves shuffle compression.
    """
    sort_keys = ["event_date", "bus_id", *PING_ORDER]
    dedup_window = Window.partitionBy(
        *sort_keys, *pings.drop(*sort_keys).columns
    ).orderBy(F.lit(0))
    partitioned = pings.sortWithinPartitions("bus_id").repartitionByRange(*sort_keys)
    return (
        partitioned.withColumn("copy_no", F.row_number().over(dedup_window))
        .where("copy_no = 1")
        .drop("copy_no")
    )


def merge_messages(messages: DataFrame, archive_dir: str) -> None:
    """Append new events to the archive, regardless of lateness, and quarantine invalid messages.

    Writes are append-only and touch only date partitions with new events. The merge is idempotent:
    a retry skips any events that an interrupted run already wrote.
    """
    spark = messages.sparkSession
    quarantine_path = f"{archive_dir}/rejected_messages"
    validated = validate_messages(messages).withColumn(
        "body", F.expr("if(reject_reason IS NULL, NULL, body)")
    )
    validated = storage.materialize(validated)

    rejected = validated.where("reject_reason IS NOT NULL").select(
        *messages.columns, "reject_reason"
    )
    newly_rejected = rejected.join(
        read_or_empty(spark, quarantine_path, _QUARANTINE_SCHEMA), "message_id", "anti"
    )
    newly_rejected.write.mode("append").parquet(quarantine_path)

    new_events = _with_archive_columns(
        find_new_events(
            validated.where("reject_reason IS NULL"), read_archive(spark, archive_dir)
        ),
        from_queue=True,
    )
    new_events.hint("rebalance", "event_date").write.mode("append").partitionBy(
        "event_date"
    ).parquet(f"{archive_dir}/pings")


def _with_archive_columns(pings: DataFrame, from_queue: bool) -> DataFrame:
    return pings.withColumns(
        {"from_queue": F.lit(from_queue), "event_date": utc_date("event_ts")}
    )


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return total and queue-sourced event counts and the first and last timestamp, per date and bus."""
    return (
        read_archive(spark, archive_dir)
        .groupBy("event_date", "bus_id")
        .agg(
            F.count("*").alias("pings"),
            F.count_if("from_queue").alias("inserted"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def ping_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored pings, merge in the queue messages and return the archive inventory."""
    archive_dir = storage.scratch_path(spark, "archive")
    create_archive(read_table(spark, data_dir, "pings"), archive_dir)
    merge_messages(read_table(spark, data_dir, "ping_messages"), archive_dir)
    return archive_inventory(spark, archive_dir)
