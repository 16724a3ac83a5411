"""Streaming safety metrics and alerts. All outputs are append-only: each row is written once and never updated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripwright.algorithms.time_ranges import aggregate_ranges
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.driving import is_hard_brake, is_speeding
from tripwright.functions.instants import (
    MICROSECOND,
    to_interval_string,
    shift_timestamp,
)
from tripwright.operators.motion import fill_speed, is_within
from tripwright.rules import LiveRules
from tripwright.schema import PING_ORDER
from tripwright.sinks.logs import AppendTable
from tripwright.streaming.intake import PingBatch, on_timely_pings
from tripwright.streaming.replay import replay_stored_queue

SAFETY_WINDOW = timedelta(minutes=15)
SAFETY_SLIDE = timedelta(minutes=5)
MAX_PING_GAP = timedelta(minutes=3)
BURST_WINDOW = timedelta(minutes=10)
BURST_MIN_HARD_BRAKES = 2

_SCHEMAS = {
    "safety_windows": (
        "driver_id string, window_start timestamp, "
        "pings bigint, hard_brakes bigint, speeding_count bigint, top_speed double"
    ),
    "silence_alerts": "event_id string, bus_id string, silent_from timestamp, lat double, lon double, speed double",
    "speeding_alerts": (
        "event_id string, bus_id string, driver_id string, event_ts timestamp, "
        "lat double, lon double, speed double, imputed boolean"
    ),
    "brake_bursts": (
        "event_id string, driver_id string, bus_id string, event_ts timestamp, first_ts timestamp, brakes bigint"
    ),
}


def _table(spark: SparkSession, output: str, name: str) -> AppendTable:
    return AppendTable(spark, f"{output}/{name}", _SCHEMAS[name])


def _get_recent_pings(batch: PingBatch, lookback: timedelta) -> DataFrame:
    """Return the buffered pings that are at most `lookback` behind the watermark."""
    return batch.held.where(~batch.is_past(shift_timestamp("event_ts", lookback)))


def safety_windows_job(
    feed: DataFrame, output: str, rules: LiveRules = LiveRules()
) -> DataStreamWriter:
    """Append per-driver metrics over 15-minute windows, sliding every 5 minutes, to `output/safety_windows`."""

    def emit_closed_windows(batch: PingBatch) -> DataFrame:
        windows = (
            batch.held.withColumn(
                "window",
                F.window(
                    "event_ts",
                    to_interval_string(SAFETY_WINDOW),
                    to_interval_string(SAFETY_SLIDE),
                ),
            )
            .where(batch.has_just_passed(shift_timestamp("window.end", -MICROSECOND)))
            .groupBy("driver_id", F.col("window.start").alias("window_start"))
            .agg(
                F.count("*").alias("pings"),
                F.count_if(is_hard_brake()).alias("hard_brakes"),
                F.count_if(is_speeding(rules.limit_kph)).alias("speeding_count"),
                F.max("speed").alias("top_speed"),
            )
        )
        _table(feed.sparkSession, output, "safety_windows").append(
            windows, batch.batch_id
        )
        return _get_recent_pings(batch, SAFETY_WINDOW)

    return on_timely_pings(
        feed, output, rules, ["driver_id", "speed", "g_force"], emit_closed_windows
    )


def read_safety_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the closed windows written by `safety_windows_job`."""
    return _table(spark, output, "safety_windows").read()


def silence_alerts_job(
    feed: DataFrame, output: str, rules: LiveRules = LiveRules()
) -> DataStreamWriter:
    """Append the last ping of each moving bus that has stopped reporting to `output/silence_alerts`."""

    def emit_silence_alerts(batch: PingBatch) -> DataFrame:
        alerts = (
            Timeline.of(batch.held, ["bus_id"], PING_ORDER)
            .with_next("event_ts")
            .rows.where(
                ~is_within("next", MAX_PING_GAP).eqNullSafe(True) & (F.col("speed") > 0)
            )
            .where(batch.has_just_passed(shift_timestamp("event_ts", MAX_PING_GAP)))
            .selectExpr(
                "event_id", "bus_id", "event_ts AS silent_from", "lat", "lon", "speed"
            )
        )
        _table(feed.sparkSession, output, "silence_alerts").append(
            alerts, batch.batch_id
        )
        return _get_recent_pings(batch, MAX_PING_GAP)

    return on_timely_pings(
        feed, output, rules, ["bus_id", "lat", "lon", "speed"], emit_silence_alerts
    )


def read_silence_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by `silence_alerts_job`."""
    return _table(spark, output, "silence_alerts").read()


def speeding_alerts_job(
    feed: DataFrame, output: str, rules: LiveRules = LiveRules()
) -> DataStreamWriter:
    """Append every ping above the speed limit to `output/speeding_alerts`.

    A reported speed triggers its alert on arrival. A missing speed is imputed as soon as the bus's next ping
    can no longer change.
    """

    def emit_speeding_alerts(batch: PingBatch) -> DataFrame:
        reported = batch.fresh.withColumn("imputed", F.lit(False))
        imputed = fill_speed(
            Timeline.of(batch.held, ["bus_id"], PING_ORDER), within=rules.gap
        ).rows
        imputed = imputed.where(
            F.col("imputed") & batch.has_just_passed("next.event_ts")
        ).select(*reported.columns)
        alerts = reported.union(imputed).where(is_speeding(rules.limit_kph))
        _table(feed.sparkSession, output, "speeding_alerts").append(
            alerts, batch.batch_id
        )
        return _get_recent_pings(batch, rules.gap)

    return on_timely_pings(
        feed,
        output,
        rules,
        ["bus_id", "driver_id", "lat", "lon", "speed"],
        emit_speeding_alerts,
    )


def read_speeding_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by `speeding_alerts_job`."""
    return _table(spark, output, "speeding_alerts").read()


def brake_bursts_job(
    feed: DataFrame, output: str, rules: LiveRules = LiveRules()
) -> DataStreamWriter:
    """Append a hard brake to `output/brake_bursts` if its driver has another in the trailing 10-minute window."""

    def emit_brake_bursts(batch: PingBatch) -> DataFrame:
        hard_brakes = batch.held.where(is_hard_brake()).drop("g_force")
        brake_counts = aggregate_ranges(
            hard_brakes,
            hard_brakes.where(batch.has_just_passed("event_ts")).withColumn(
                "range_start", shift_timestamp("event_ts", -BURST_WINDOW)
            ),
            key="driver_id",
            probe_id="event_id",
            width=BURST_WINDOW + MICROSECOND,
            first_ts=("min", "event_ts"),
            brakes=("sum", F.lit(1)),
        )
        bursts = brake_counts.where(F.col("brakes") >= BURST_MIN_HARD_BRAKES).drop(
            "range_start"
        )
        _table(feed.sparkSession, output, "brake_bursts").append(bursts, batch.batch_id)
        return _get_recent_pings(batch, BURST_WINDOW).where(is_hard_brake())

    return on_timely_pings(
        feed, output, rules, ["driver_id", "bus_id", "g_force"], emit_brake_bursts
    )


def read_brake_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by `brake_bursts_job`."""
    return _table(spark, output, "brake_bursts").read()


def stream_safety_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return each driver's hard brake and speeding metrics per 15-minute sliding window."""
    return read_safety_windows(
        spark, replay_stored_queue(spark, data_dir, safety_windows_job)
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return an alert for each time a moving bus stopped reporting."""
    return read_silence_alerts(
        spark, replay_stored_queue(spark, data_dir, silence_alerts_job)
    )


def stream_speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return all speeding pings, including those from dongles that report no speed."""
    return read_speeding_alerts(
        spark, replay_stored_queue(spark, data_dir, speeding_alerts_job)
    )


def stream_brake_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return every repeated hard brake by the same driver within 10 minutes."""
    return read_brake_bursts(
        spark, replay_stored_queue(spark, data_dir, brake_bursts_job)
    )
