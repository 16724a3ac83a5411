"""Message queue audits: delivery lag, missing offsets and schema drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.quantiles import cumulative_distribution, median
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.evaluation import evaluate_once
from tripwright.functions.instants import seconds_between
from tripwright.functions.json_objects import (
    parse_json_object,
    json_type,
    mark_string_values,
)
from tripwright.operators.contract import decode_valid_messages
from tripwright.rules import LATENESS
from tripwright.schema import MESSAGE_KEYS
from tripwright.sources.tables import read_table


def measure_lag(
    messages: DataFrame, allowed_lateness: timedelta = LATENESS
) -> DataFrame:
    """Compute redelivery counts per dongle, plus lag and out-of-order metrics based on each event's first delivery."""
    arrival_order = ("queued_at", "message_id")
    events = decode_valid_messages(messages).groupBy("dongle_id", "event_id")
    events = events.agg(
        F.min(F.struct(*arrival_order, "event_ts")).alias("first"),
        F.count("*").alias("deliveries"),
    )
    first_deliveries = Timeline.of_computed(
        events.select("dongle_id", "first.*", "deliveries"),
        ["dongle_id"],
        arrival_order,
    )
    arrivals = first_deliveries.with_running(newest=("max", "event_ts")).rows
    lag_distribution = cumulative_distribution(
        arrivals.withColumn("lag", seconds_between("event_ts", "queued_at")),
        ["dongle_id"],
        "lag",
        F.sum("deliveries").alias("deliveries"),
        F.expr("count_if(event_ts < newest)").alias("overtaken"),
    )
    return lag_distribution.agg(
        messages=F.sum("deliveries"),
        redelivered=F.expr("sum(deliveries - occurrences)"),
        late=F.sum(
            F.when(
                F.col("lag") > allowed_lateness.total_seconds(), F.col("occurrences")
            ).otherwise(0)
        ),
        out_of_order=F.sum("overtaken"),
        median_lag=median("lag"),
        max_lag=F.max("lag"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each queue partition."""
    offsets = messages.select(
        "queue_partition", "queue_offset", "message_id", "queued_at"
    )
    ordered_offsets = Timeline.of(
        offsets, ["queue_partition"], ["queue_offset", "message_id"]
    )
    offset_pairs = ordered_offsets.with_next("queue_offset", "queued_at").rows
    return offset_pairs.where("next.queue_offset - queue_offset > 1").selectExpr(
        "queue_partition",
        "queue_offset + 1 AS first_missing",
        "next.queue_offset - 1 AS last_missing",
        "next.queue_offset - queue_offset - 1 AS missing",
        "queued_at AS before_at",
        "next.queued_at AS after_at",
    )


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, considering only bodies that are a single well-formed object."""

    def build_schema_sql(map_expr: str) -> str:
        types_sql = f"transform(map_values({map_expr}), value -> {json_type('value')})"
        return f"struct(map_keys({map_expr}) AS keys, {types_sql} AS types)"

    # The parsed map retains duplicate keys, so count only the last occurrence of each.
    is_last_occurrence = F.expr(
        "NOT (repeats AND array_contains(slice(keys, place + 2, size(keys)), json_key))"
    )
    return (
        messages.withColumn("marked", F.expr(mark_string_values("body")))
        .withColumn(
            "layout",
            evaluate_once(F.expr(parse_json_object("marked", None, build_schema_sql))),
        )
        # Dongles send few distinct schemas, so pre-aggregate by schema to avoid exploding every message.
        .groupBy("layout.keys", "layout.types")
        .agg(
            F.count("*").alias("messages"),
            F.min("queued_at").alias("first_at"),
            F.max("queued_at").alias("last_at"),
        )
        .withColumn("repeats", F.expr("size(array_distinct(keys)) < size(keys)"))
        .selectExpr("*", "posexplode(keys) AS (place, json_key)")
        .where(is_last_occurrence)
        .groupBy(
            "json_key",
            F.expr("types[place]").alias("json_type"),
            F.col("json_key").isin(*MESSAGE_KEYS.values()).alias("in_schema"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late, redelivered and out-of-order messages per dongle, for tuning the streams' allowed lateness."""
    return measure_lag(read_table(spark, data_dir, "ping_messages"))


def queue_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue offsets that were never ingested, so that lost messages can be replayed."""
    return find_offset_gaps(read_table(spark, data_dir, "ping_messages"))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in dongle messages, including those the fixed schema ignores or rejects."""
    return profile_json_keys(read_table(spark, data_dir, "ping_messages"))
