"""Time-range aggregations and interval joins that avoid a Cartesian product per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import AGGREGATES, AggregateSpec, Timeline
from tripwright.functions.instants import floor_div, to_micros, time_bucket
from tripwright.storage import materialize

# Maximum number of time buckets per interval, plus one if it straddles a bucket boundary.
_CELLS_PER_INTERVAL = 8


def aggregate_ranges(
    readings: DataFrame,
    probes: DataFrame,
    key: str,
    probe_id: str,
    width: timedelta,
    **agg_specs: AggregateSpec,
) -> DataFrame:
    """Add to each probe the aggregates of its key's readings with `range_start <= event_ts < range_start + width`.

    Time is bucketed into blocks of `width`, so every range is a suffix of one block plus a prefix of the
    next (van Herk 1992; Gil and Werman 1993). One backward and one forward running aggregate per
    block cover all probes, so the cost stays linear no matter how many ranges overlap.
    A probe is identified by `probe_id` and `range_start`; its key must not be null.
    """
    width_us = to_micros(width)
    range_endpoints = F.expr(
        f"""array(struct(_block AS _block, -1 AS _direction, -unix_micros(range_start) AS _step),
                  struct(_block + 1 AS _block, 1 AS _direction, unix_micros(range_start) + {width_us - 1} AS _step))"""
    )
    scan_keys = [key, "_block", "_direction"]
    queries = probes.withColumn("_block", time_bucket("range_start", width)).select(
        key,
        probe_id,
        F.struct(*probes.columns).alias("_probe"),
        F.inline(range_endpoints),
    )
    block = time_bucket("event_ts", width)
    partials = (
        readings.withColumn("_block", block)
        .withColumn("_direction", F.explode(F.lit([-1, 1])))
        .join(materialize(queries.select(*scan_keys).distinct()), scan_keys, "semi")
        # Also grouping by block would reuse the join's partitioning and leave a hot block in one partition.
        .groupBy(key, "_direction", "event_ts")
        .agg(
            *(
                AGGREGATES[kind](value).alias(name)
                for name, (kind, value) in agg_specs.items()
            )
        )
        .withColumns(
            {"_block": block, "_step": F.expr("_direction * unix_micros(event_ts)")}
        )
        .drop("event_ts")
    )
    # Readings have a null probe ID, so they sort before a probe at the same step.
    scan = Timeline.of_computed(
        partials.unionByName(queries, allowMissingColumns=True),
        scan_keys,
        ["_step", probe_id],
    )
    running_aggs = scan.with_running(
        **{name: (kind, name) for name, (kind, _) in agg_specs.items()}
    ).rows
    return (
        running_aggs.where(F.isnotnull(probe_id))
        .groupBy("_probe")
        .agg(
            *(
                AGGREGATES[kind](name).alias(name)
                for name, (kind, _) in agg_specs.items()
            )
        )
        .select("_probe.*", *agg_specs)
    )


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    finest: timedelta,
) -> DataFrame:
    """Join points to intervals on `keys` and `start <= at <= end`, returning one row per match.

    Each interval is assigned to a few time buckets whose width, `finest` times a power of 8, scales with
    its length; each point probes one bucket per width in use. A point is therefore compared only with
    nearby intervals, and an interval spanning years produces no more rows than one spanning minutes.
    """
    length = f"greatest(1, (unix_micros({end}) - unix_micros({start})) / {to_micros(finest)})"
    level = f"floor(log({_CELLS_PER_INTERVAL}, {length}))"
    bucket_width = F.expr(
        f"{to_micros(finest)} * bigint(pow({_CELLS_PER_INTERVAL}, {level}))"
    )
    intervals = materialize(intervals.withColumn("_width", bucket_width))
    # Safe to collect: fewer than 24 powers of 8 fit in the timestamp range.
    bucket_widths = [row[0] for row in intervals.select("_width").distinct().collect()]

    buckets = F.sequence(
        floor_div(f"unix_micros({start})", "_width"),
        floor_div(f"unix_micros({end})", "_width"),
    )
    return (
        points.withColumn(
            "_width", F.explode(F.lit(bucket_widths).cast("array<bigint>"))
        )
        .withColumn("_cell", floor_div(f"unix_micros({at})", "_width"))
        .join(
            intervals.withColumn("_cell", F.explode(buckets)),
            [*keys, "_width", "_cell"],
        )
        .where(F.col(at).between(F.col(start), F.col(end)))
        .drop("_width", "_cell")
    )
