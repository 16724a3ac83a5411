"""Collect shuffle write metrics from the Spark event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def shuffle_totals(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of the `rows` and `bytes` shuffled inside the `with` block.

    The counter is populated when the block exits. The event log is written to `folder`, which must not exist yet.
    """
    folder.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    totals = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "job").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            write_metrics = metrics["Shuffle Write Metrics"]
            totals.update(
                rows=write_metrics["Shuffle Records Written"],
                bytes=write_metrics["Shuffle Bytes Written"],
            )
