"""Streaming sources for the message queue, and helpers for running streaming jobs.

A feed is a streaming DataFrame with the schema of the `ping_messages` table. A job turns a feed into a configured
writer, which `run` starts.
"""

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripwright import storage
from tripwright.functions.instants import to_interval_string
from tripwright.schema import TABLES
from tripwright.session import temporary_settings

BatchWriter = Callable[[DataFrame, int], None]

END_OF_FEED = datetime(9999, 1, 1, tzinfo=UTC)
# Default micro-batch size limits for draining a backlog. Source options can override them.
BATCH_ROWS_PER_CORE = 1_000_000
BATCH_BYTES_PER_CORE = 256 << 20

# A query copies the session config at startup, so jobs that share a session must start one at a time.
_QUERY_START_LOCK = threading.Lock()


def kafka_options(
    spark: SparkSession, servers: str, topic: str, **options: object
) -> dict[str, object]:
    """The options of `kafka_feed`: the given ones, such as `kafka.security.protocol`, over the defaults."""
    max_offsets = spark.sparkContext.defaultParallelism * BATCH_ROWS_PER_CORE
    source_options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    return (
        source_options
        | {"startingOffsets": "earliest", "maxOffsetsPerTrigger": max_offsets}
        | options
    )


def kafka_feed(
    spark: SparkSession, servers: str, topic: str, **options: object
) -> DataFrame:
    """Read a Kafka topic as a feed. Requires Spark's Kafka connector on the classpath."""
    reader = spark.readStream.format("kafka").options(
        **kafka_options(spark, servers, topic, **options)
    )
    return from_kafka_records(reader.load())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka records to the feed schema, deriving the message id from the partition and offset."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "partition AS queue_partition",
        "offset AS queue_offset",
        "timestamp AS queued_at",
        "make_valid_utf8(string(value)) AS body",
    )


def read_file_stream(
    spark: SparkSession, path: str, table: str = "ping_messages", **options: object
) -> DataFrame:
    """Stream a Parquet file, or the Parquet files arriving in a folder, using the schema of `table`."""
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE,
        )
    folder, _, name = path.rstrip("/").rpartition("/")
    # Spark can only stream a single file if its path is a glob pattern.
    pattern = f"{folder or '.'}/{{{name}}}"
    return spark.readStream.schema(TABLES[table]).options(**options).parquet(pattern)


@dataclass(frozen=True)
class FeedHeartbeat:
    """Advances a job's watermark when no bus is sending messages.

    A job derives time from the messages it reads, so the evening's last trips would otherwise stay open until morning.
    A heartbeat is a row without a message id that guarantees no earlier message will follow. It is staged in a folder
    until `run` confirms that the job has caught up, so that it is never processed ahead of a backlog.
    """

    spark: SparkSession
    folder: str

    def attach(self, feed: DataFrame) -> DataFrame:
        """Union the feed with the stream of released heartbeats."""
        storage.make_folder(self.spark, f"{self.folder}/released")
        return feed.unionByName(
            self.spark.readStream.schema(TABLES["ping_messages"]).json(
                f"{self.folder}/released"
            )
        )

    def tick(self, delivered_until: datetime = END_OF_FEED) -> None:
        """Stage a heartbeat that finalises results that cannot change after `delivered_until`.

        The default finalises all results and permanently ends the feed.
        """
        payload = json.dumps({"queued_at": delivered_until.astimezone(UTC).isoformat()})
        storage.write_text_atomic(
            self.spark, f"{self.folder}/waiting/{uuid.uuid4().hex}.json", payload
        )

    def waiting(self) -> list[str]:
        """Return the file names of the heartbeats that have not been released."""
        return storage.glob_paths(self.spark, f"{self.folder}/waiting", "*.json")

    def release(self, file_names: Sequence[str]) -> None:
        """Make the given heartbeat files visible to the feed."""
        for name in file_names:
            storage.move(
                self.spark,
                f"{self.folder}/waiting/{name}",
                f"{self.folder}/released/{name}",
            )


def for_each_batch(
    stream: DataFrame, output: str, name: str, write_batch: BatchWriter
) -> DataStreamWriter:
    """Materialize each micro-batch and pass it to `write_batch`, which must be idempotent as a restart may replay it.

    `write_batch` receives the rows in the job's own session, because the stream's session disables adaptive query
    execution. Scratch tables are deleted after each batch so that they do not accumulate in long-running jobs.
    """

    def materialize_and_write(batch: DataFrame, batch_id: int) -> None:
        with storage.scratch_scope(stream.sparkSession):
            write_batch(
                storage.materialize(batch, reader=stream.sparkSession), batch_id
            )

    return stream.writeStream.option(
        "checkpointLocation", f"{output}/checkpoints/{name}"
    ).foreachBatch(materialize_and_write)


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    every: timedelta | None = None,
    clock: FeedHeartbeat | None = None,
    state_partitions: int | None = None,
) -> None:
    """Start or resume a job with trigger interval `every`. If it is None, process all available data and stop.

    `state_partitions` defaults to the session's shuffle partition count and cannot change after the first run.
    """

    def start_query() -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": to_interval_string(every)}
        )
        settings = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with _QUERY_START_LOCK, temporary_settings(spark, settings):
            return writer.trigger(**trigger).start()

    initial_heartbeats = clock.waiting() if clock else []
    query = start_query()
    try:
        while not query.awaitTermination(1):
            if every and clock and (pending_heartbeats := clock.waiting()):
                query.processAllAvailable()
                clock.release(pending_heartbeats if query.isActive else [])
        if initial_heartbeats and not every:
            clock.release(initial_heartbeats)
            query = start_query()
            query.awaitTermination()
    finally:
        query.stop()
