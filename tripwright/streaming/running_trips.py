"""Incrementally maintain one trip record per bus over all its pings, at a cost that does not grow with its history.

Each record is stored in two tables. The stats table has one row per bus, into which each micro-batch's aggregates
are merged. The segments table has the speeding and bus stop lists per bus and hour, and a micro-batch recomputes
only the hours in which it has pings. Filling in the speed of an hour's last ping may require the first ping of a
later hour, so these segment boundaries are resolved at read time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripwright.algorithms.timeline import CollectList, Timeline
from tripwright.functions.driving import is_hard_brake
from tripwright.functions.instants import floor_div, time_bucket
from tripwright.operators.motion import FIX_COLUMNS, fill_speed, kph_to
from tripwright.operators.trips import (
    TRIP_COLUMNS,
    TRIP_INPUT_COLUMNS,
    first_and_last_pings,
    endpoint_columns,
    speeding_list,
    bus_stops_list,
)
from tripwright.schema import PING_ORDER
from tripwright.sinks.logs import BatchLog
from tripwright.sinks.tables import DEFAULT_BUCKETS, KeyedTable, hash_bucket
from tripwright.streaming.intake import on_valid_pings
from tripwright.streaming.replay import replay_stored_queue

_ORDER_COLUMNS = (*PING_ORDER, "message_id")
_ENDPOINT_FIELDS = {
    "event_ts": "timestamp",
    "event_id": "string",
    "message_id": "bigint",
    "dongle_id": "string",
    "driver_id": "string",
    "driver_phone_id": "string",
    "event_time": "string",
    "mileage": "double",
}
_ENDPOINT_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _ENDPOINT_FIELDS.items())}>"
_TRIP_STATS_SCHEMA = (
    f"bus_id string, first {_ENDPOINT_TYPE}, last {_ENDPOINT_TYPE}, "
    "hard_brakes bigint, least_fuel double, most_fuel double, last_batch bigint"
)
_TRIP_SEGMENTS_SCHEMA = (
    "bus_id string, hour bigint, first struct<event_ts: timestamp, lat: double, lon: double>, "
    "last struct<event_ts: timestamp, lat: double, lon: double, event_time: string, speed: double>, "
    "speeding array<struct<time: string, speed: double>>, bus_stops array<struct<lat: double, lon: double>>"
)


def _trip_stats_table(
    spark: SparkSession, output: str, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/running_trips",
        _TRIP_STATS_SCHEMA,
        ["bus_id"],
        hash_bucket("bus_id", buckets),
    )


def _trip_segments_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/running_trip_lists",
        _TRIP_SEGMENTS_SCHEMA,
        ["bus_id", "hour"],
        floor_div("hour", 24),
    )


def running_trips_job(
    feed: DataFrame, output: str, buckets: int = DEFAULT_BUCKETS
) -> DataStreamWriter:
    """Maintain one record per bus under `output` from all its valid pings, including late and duplicate ones."""
    spark = feed.sparkSession

    def upsert_batch(pings_df: DataFrame, batch_id: int) -> None:
        pings_df = pings_df.withColumn(
            "hour", time_bucket("event_ts", timedelta(hours=1))
        )
        pings_df = pings_df.withColumn("day", floor_div("hour", 24))
        history = BatchLog(
            spark,
            f"{output}/checkpoints/history",
            pings_df.schema.toDDL(),
            divided_by="day",
        )
        history.append(pings_df, batch_id)

        affected_hours = [
            row.hour for row in pings_df.select("hour").distinct().collect()
        ]
        history_df = history.read({hour // 24 for hour in affected_hours}).where(
            F.col("hour").isin(affected_hours)
        )
        affected_pings_df = history_df.join(
            pings_df.select("bus_id", "hour").distinct(), ["bus_id", "hour"], "semi"
        )
        timeline = fill_speed(
            Timeline.of(
                affected_pings_df,
                ["bus_id", "hour"],
                _ORDER_COLUMNS,
                sizes_from=history_df,
            )
        )
        endpoints = {
            "first": timeline.first(*FIX_COLUMNS),
            "last": timeline.last(*FIX_COLUMNS, "event_time", "speed"),
        }
        _trip_segments_table(spark, output).upsert(
            timeline.agg(
                **endpoints, speeding=speeding_list(), bus_stops=bus_stops_list()
            )
        )
        _trip_stats_table(spark, output, buckets).merge(
            _aggregate_trip_stats(pings_df, batch_id), _merge_trip_stats
        )

    return on_valid_pings(
        feed, output, [*_ORDER_COLUMNS, *TRIP_INPUT_COLUMNS], upsert_batch
    )


def _aggregate_trip_stats(pings_df: DataFrame, batch_id: int) -> DataFrame:
    first_ping, last_ping = first_and_last_pings(
        *_ENDPOINT_FIELDS, order=_ORDER_COLUMNS
    )
    return pings_df.groupBy("bus_id").agg(
        first_ping.alias("first"),
        last_ping.alias("last"),
        F.count_if(is_hard_brake()).alias("hard_brakes"),
        F.min("fuel").alias("least_fuel"),
        F.max("fuel").alias("most_fuel"),
        F.lit(batch_id).cast("bigint").alias("last_batch"),
    )


def _merge_trip_stats(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new stats into stored stats idempotently: a row that already includes the batch is left unchanged."""
    combined_df = stored.unionByName(new.join(stored, ["bus_id", "last_batch"], "anti"))
    return combined_df.groupBy("bus_id").agg(
        F.sum("hard_brakes").alias("hard_brakes"),
        *(F.min(name).alias(name) for name in ("first", "least_fuel")),
        *(F.max(name).alias(name) for name in ("last", "most_fuel", "last_batch")),
    )


def read_running_trips(spark: SparkSession, output: str) -> DataFrame:
    """Return the current trip records maintained by `running_trips_job`."""
    segments_df = (
        _trip_segments_table(spark, output)
        .read()
        .select(
            "*",
            "last.*",
            F.lead("first")
            .over(Window.partitionBy("bus_id").orderBy("hour"))
            .alias("next"),
        )
        .withColumn("speed", F.when(F.isnull("speed"), kph_to("next")))
    )

    def concat_segment_lists(column_name: str, list_agg: CollectList) -> Column:
        with_boundary_entry = F.when(
            list_agg.where, F.array_append(column_name, list_agg.element)
        ).otherwise(F.col(column_name))
        return F.flatten(CollectList(with_boundary_entry).in_order(["hour"])).alias(
            column_name
        )

    lists_df = segments_df.groupBy("bus_id").agg(
        concat_segment_lists("speeding", speeding_list()),
        concat_segment_lists("bus_stops", bus_stops_list()),
    )
    stats_df = _trip_stats_table(spark, output).read()
    derived_columns = *endpoint_columns(F.col("first"), F.col("last")), F.expr(
        "most_fuel - least_fuel AS fuel_consumed"
    )
    return (
        stats_df.select("bus_id", "hard_brakes", *derived_columns)
        .join(lists_df, "bus_id")
        .select(*TRIP_COLUMNS)
    )


def stream_running_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored queue and return the final running trip record for each bus."""
    return read_running_trips(
        spark, replay_stored_queue(spark, data_dir, running_trips_job)
    )
