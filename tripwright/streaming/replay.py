"""Replay stored messages through a streaming job, to backfill or to test new rules on historical data."""

import math
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripwright import storage
from tripwright.sources.tables import read_messages, read_table, table_path
from tripwright.streaming.feed import (
    BATCH_ROWS_PER_CORE,
    FeedHeartbeat,
    read_file_stream,
    run,
)

# A streaming job takes a feed and an output directory and returns a configured stream writer.
Job = Callable[[DataFrame, str], DataStreamWriter]

# Each state partition writes files in every micro-batch, so it needs about this many rows to justify the overhead.
_MIN_ROWS_PER_PARTITION = 10_000


def replay(
    spark: SparkSession,
    messages_path: str,
    job: Job,
    output: str,
    rows_per_batch: int | None = None,
) -> None:
    """Stream the table at `messages_path` through `job` in arrival order, then end the feed to flush pending results.

    A table that fits in one micro-batch is read in place. A larger one is range-partitioned by `queued_at`, staged
    under `output/replay` and released one micro-batch at a time. The result is the same for any batch size.
    Calling this again resumes an interrupted replay.
    """
    messages_df = read_messages(spark, messages_path)
    num_cores = spark.sparkContext.defaultParallelism
    rows_per_batch = rows_per_batch or num_cores * BATCH_ROWS_PER_CORE
    num_batches = math.ceil(messages_df.count() / rows_per_batch)
    staging_dir = f"{output}/replay/waiting"
    source_dir = f"{output}/replay/released"
    heartbeat = FeedHeartbeat(spark, f"{output}/replay/clock")
    if num_batches > 1 and not storage.exists(spark, heartbeat.folder):
        files_per_batch = _get_partition_count(spark, rows_per_batch)
        partitioned_df = messages_df.repartitionByRange(
            num_batches * files_per_batch, "queued_at", "message_id"
        )
        batched_df = partitioned_df.withColumn(
            "step",
            F.expr(
                f"format_string('%09d', spark_partition_id() div {files_per_batch})"
            ),
        )
        batched_df.write.mode("overwrite").partitionBy("step").parquet(staging_dir)
        storage.make_folder(spark, source_dir)

    is_partitioned = storage.exists(spark, source_dir)
    options = {"recursiveFileLookup": is_partitioned, "maxBytesPerTrigger": sys.maxsize}
    writer = job(
        heartbeat.attach(
            read_file_stream(
                spark, source_dir if is_partitioned else messages_path, **options
            )
        ),
        output,
    )
    for index, batch_dir in enumerate(
        storage.list_subfolders(spark, staging_dir) if is_partitioned else ()
    ):
        if index:
            run(spark, writer)
        storage.move(
            spark,
            f"{staging_dir}/{batch_dir}",
            f"{source_dir}/{batch_dir.removeprefix('step=')}",
        )
    # The source reads all available files at once, so the final heartbeat can share the last micro-batch.
    heartbeat.tick()
    heartbeat.release(heartbeat.waiting())
    run(spark, writer)


def _get_partition_count(spark: SparkSession, row_count: int) -> int:
    return max(
        1,
        min(
            spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_PARTITION
        ),
    )


def replay_stored_tables(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    *table_names: str,
) -> str:
    """Stream tables from `data_dir` through `job` in arbitrary order and return the new scratch output directory."""
    output = storage.scratch_path(spark, "stream")
    streams = (
        read_file_stream(spark, table_path(data_dir, name), name)
        for name in table_names
    )
    num_partitions = _get_partition_count(
        spark, read_table(spark, data_dir, table_names[0]).count()
    )
    run(spark, job(*streams, output), state_partitions=num_partitions)
    return output


def replay_stored_queue(spark: SparkSession, data_dir: str, job: Job) -> str:
    """Replay the messages in `data_dir` through `job` and return the new scratch output directory."""
    output = storage.scratch_path(spark, "stream")
    replay(spark, table_path(data_dir, "ping_messages"), job, output)
    return output
