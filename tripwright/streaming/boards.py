"""Streaming jobs that maintain latest-state tables: bus state, stop arrivals and ticket telemetry."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripwright.algorithms.time_ranges import aggregate_ranges
from tripwright.analytics.timetable import (
    get_complete_calls,
    find_first_arrivals,
    with_delay,
)
from tripwright.functions.driving import is_hard_brake
from tripwright.functions.instants import (
    MICROSECOND,
    to_micros,
    shift_timestamp,
    time_bucket,
)
from tripwright.operators.contract import filter_valid_pings
from tripwright.operators.trips import first_and_last_pings
from tripwright.rules import CALL_TOLERANCE, LiveRules
from tripwright.schema import PING_ORDER
from tripwright.sinks.logs import BatchLog
from tripwright.sinks.tables import DEFAULT_BUCKETS, KeyedTable, hash_bucket
from tripwright.sources.tables import read_table
from tripwright.storage import materialize
from tripwright.streaming.feed import for_each_batch
from tripwright.streaming.intake import PingBatch, on_timely_pings
from tripwright.streaming.replay import replay_stored_queue, replay_stored_tables

CONTEXT_LOOKBACK = timedelta(hours=24)

_SENSORS = ("speed", "fuel", "mileage", "battery")
_STATE_SCHEMA = (
    "bus_id string, event_id string, event_ts timestamp, driver_id string, lat double, lon double, "
    "speed double, fuel double, mileage double, battery double"
)
_ARRIVAL_SCHEMA = "call_id bigint, bus_id string, stop_id bigint, planned_at timestamp, arrived_at timestamp"
_CONTEXT_SCHEMA = (
    "ticket_id bigint, bus_id string, reported_at timestamp, "
    "pings bigint, hard_brakes bigint, min_battery double, last_ts timestamp, lat double, lon double"
)


def _bus_state_table(
    spark: SparkSession, output: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/bus_state",
        _STATE_SCHEMA,
        ["bus_id"],
        hash_bucket("bus_id", buckets),
    )


def bus_state_job(
    pings: DataFrame, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Upsert each bus's latest position and latest non-null sensor readings into `output/bus_state`.

    `pings` is a stream of unvalidated pings that may be out of order. Each value is kept in state with
    its event time, so a late ping never overwrites a newer one.
    """
    _, last_ping = first_and_last_pings(
        "event_id", "event_ts", "driver_id", "lat", "lon"
    )
    readings = (
        F.max_by(name, F.when(F.isnotnull(name), F.struct(*PING_ORDER))).alias(name)
        for name in _SENSORS
    )
    pings_by_bus = filter_valid_pings(pings).groupBy("bus_id")
    state = pings_by_bus.agg(last_ping.alias("last"), *readings).select(
        "bus_id", "last.*", *_SENSORS
    )

    def upsert_state(updates: DataFrame, _batch_id: int) -> None:
        _bus_state_table(pings.sparkSession, output, buckets).upsert(updates)

    return for_each_batch(state, output, "bus_state", upsert_state).outputMode("update")


def read_bus_state(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of `bus_state_job`."""
    return _bus_state_table(spark, output).read()


def _stop_arrivals_table(spark: SparkSession, output: str) -> KeyedTable:
    day_partition = time_bucket("planned_at", timedelta(days=1))
    return KeyedTable(
        spark, f"{output}/stop_arrivals", _ARRIVAL_SCHEMA, ["call_id"], day_partition
    )


def stop_arrivals_job(
    feed: DataFrame,
    output: str,
    timetable: DataFrame,
    stops: DataFrame,
    rules: LiveRules = LiveRules(),
) -> DataStreamWriter:
    """Maintain the earliest arrival time for each planned stop call in `output/stop_arrivals`.

    A call is inserted on its first matching ping and updated if a matching ping with an earlier event time arrives.
    Taking the minimum makes batch retries idempotent, and no pings need to be buffered.
    """
    calls = get_complete_calls(timetable, stops)
    tolerance_micros = to_micros(CALL_TOLERANCE)

    def merge_earliest_arrivals(target: DataFrame, source: DataFrame) -> DataFrame:
        combined = target.unionByName(source)
        return combined.groupBy("call_id", "bus_id", "stop_id", "planned_at").agg(
            F.min("arrived_at").alias("arrived_at")
        )

    def upsert_arrivals(batch: PingBatch) -> DataFrame:
        min_micros, max_micros = batch.fresh.selectExpr(
            "unix_micros(min(event_ts))", "unix_micros(max(event_ts))"
        ).first()
        if min_micros is not None:
            earliest, latest = (
                F.timestamp_micros(F.lit(bound))
                for bound in (
                    min_micros - tolerance_micros,
                    max_micros + tolerance_micros,
                )
            )
            arrivals = find_first_arrivals(
                batch.fresh, calls.where(F.col("planned_at").between(earliest, latest))
            )
            _stop_arrivals_table(feed.sparkSession, output).merge(
                arrivals, merge_earliest_arrivals
            )
        return batch.held.limit(0)

    return on_timely_pings(
        feed, output, rules, ["bus_id", "lat", "lon"], upsert_arrivals
    )


def read_stop_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of `stop_arrivals_job` and add each call's delay."""
    return with_delay(_stop_arrivals_table(spark, output).read()).drop("planned_at")


def build_ticket_context(tickets: DataFrame, pings: DataFrame) -> DataFrame:
    """Enrich each ticket with metrics over its bus's deduplicated valid pings in the 24 hours up to `reported_at`."""
    metrics = aggregate_ranges(
        pings.distinct(),
        tickets.where("bus_id IS NOT NULL").withColumn(
            "range_start", shift_timestamp("reported_at", -CONTEXT_LOOKBACK)
        ),
        key="bus_id",
        probe_id="ticket_id",
        width=CONTEXT_LOOKBACK + MICROSECOND,
        pings=("sum", F.lit(1)),
        hard_brakes=("sum", is_hard_brake().cast("int")),
        min_battery=("min", "battery"),
        last=("max", F.struct(*PING_ORDER, "lat", "lon")),
    )
    return metrics.unionByName(
        tickets.where("bus_id IS NULL"), allowMissingColumns=True
    ).selectExpr(
        *tickets.columns,
        "coalesce(pings, 0) AS pings",
        "coalesce(hard_brakes, 0) AS hard_brakes",
        "min_battery",
        "last.event_ts AS last_ts",
        "last.lat",
        "last.lon",
    )


def _breakdown_context_table(spark: SparkSession, output: str) -> KeyedTable:
    day_partition = time_bucket("reported_at", timedelta(days=1))
    return KeyedTable(
        spark,
        f"{output}/breakdown_context",
        _CONTEXT_SCHEMA,
        ["ticket_id"],
        day_partition,
    )


def breakdown_context_job(
    pings: DataFrame, tickets: DataFrame, output: str
) -> DataStreamWriter:
    """Upsert each workshop ticket's `build_ticket_context` result into `output/breakdown_context`.

    Either stream may arrive first and lateness is unbounded, so a stream-stream join would keep every ping in
    state forever. Instead, both streams are logged to tables partitioned by day, and each micro-batch reads only
    the days it can affect.
    """
    spark = pings.sparkSession
    lookback_days = F.explode(F.expr("array(day - 1, day)")).alias("day")
    readings = filter_valid_pings(pings).select(
        "bus_id", *PING_ORDER, "lat", "lon", "battery", "g_force"
    )
    readings = readings.withColumn("day", time_bucket("event_ts", CONTEXT_LOOKBACK))
    reports = tickets.select(
        "ticket_id",
        "bus_id",
        "reported_at",
        time_bucket("reported_at", CONTEXT_LOOKBACK).alias("day"),
    )
    ping_log, ticket_log = (
        BatchLog(
            spark,
            f"{output}/checkpoints/seen_{name}",
            stream.schema.toDDL(),
            divided_by="day",
        )
        for name, stream in (("pings", readings), ("tickets", reports))
    )

    def read_matching_rows(log: BatchLog, join_keys: DataFrame) -> DataFrame:
        join_keys = materialize(join_keys.distinct())
        days = [row.day for row in join_keys.select("day").distinct().collect()]
        return log.read(days).join(join_keys, ["bus_id", "day"], "semi")

    def upsert_context(batch: DataFrame, batch_id: int) -> None:
        new_pings = ping_log.append(
            batch.where("ticket_id IS NULL").select(*readings.columns), batch_id
        )
        new_tickets = ticket_log.append(
            batch.where("ticket_id IS NOT NULL").select(*reports.columns), batch_id
        )
        affected_tickets = read_matching_rows(
            ticket_log,
            new_pings.selectExpr("bus_id", "explode(array(day, day + 1)) AS day"),
        )
        tickets_to_refresh = materialize(
            affected_tickets.unionByName(new_tickets).distinct()
        )
        context_pings = read_matching_rows(
            ping_log, tickets_to_refresh.select("bus_id", lookback_days)
        )
        _breakdown_context_table(spark, output).upsert(
            build_ticket_context(
                tickets_to_refresh.drop("day"), context_pings.drop("day")
            )
        )

    return for_each_batch(
        readings.unionByName(reports, allowMissingColumns=True),
        output,
        "breakdown_context",
        upsert_context,
    )


def read_breakdown_context(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of `breakdown_context_job`."""
    return _breakdown_context_table(spark, output).read().drop("reported_at")


def stream_bus_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored pings and return each bus's latest position and sensor readings."""
    return read_bus_state(
        spark, replay_stored_tables(spark, data_dir, bus_state_job, "pings")
    )


def stream_stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return each bus's arrival times and delays at its planned stops."""
    schedule_tables = read_table(spark, data_dir, "timetable"), read_table(
        spark, data_dir, "planned_stops"
    )
    output = replay_stored_queue(
        spark,
        data_dir,
        lambda feed, output_dir: stop_arrivals_job(feed, output_dir, *schedule_tables),
    )
    return read_stop_arrivals(spark, output)


def stream_breakdown_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored pings and workshop tickets as two streams, joining each ticket to its bus's prior 24 hours of telemetry."""
    output = replay_stored_tables(
        spark, data_dir, breakdown_context_job, "pings", "breakdowns"
    )
    return read_breakdown_context(spark, output)
