"""Fleet-wide reports: mileage, peak demand, register reconciliation, and approximate counts and speed percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import Timeline
from tripwright.functions.geo import cell_id, grid_cell
from tripwright.functions.instants import (
    MICROSECOND,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from tripwright.operators.contract import deduplicate_events, read_valid_pings
from tripwright.operators.motion import fill_speed, read_tracks
from tripwright.operators.trips import trip_slots
from tripwright.schema import PING_ORDER
from tripwright.sources.tables import read_table
from tripwright.storage import replace_table, scratch_path

# A trip distance above this limit is treated as an odometer fault.
MAX_TRIP_KM = 1_000.0
# Grid resolution for measuring geographic coverage: each cell is about 110 m across.
COVERAGE_CELLS_PER_DEGREE = 1_000
# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1/1000.
_PERCENTILE_ACCURACY = 1_000
_DISTINCT_METRICS = ("buses", "drivers", "cells")


def report_mileage(pings: DataFrame, buses: DataFrame) -> DataFrame:
    """Roll up trips, buses, hours and kilometres per depot and day, per depot, and for the fleet."""
    order = F.when(F.isnotnull("mileage"), F.struct(*PING_ORDER))
    slots = trip_slots(
        pings,
        F.min_by("mileage", order).alias("first_km"),
        F.max_by("mileage", order).alias("last_km"),
    )
    slot_order = F.when(F.isnotnull("first_km"), F.col("slot"))
    trips = slots.groupBy("bus_id", "trip_start").agg(
        F.max("last_ts").alias("trip_end"),
        (F.max_by("last_km", slot_order) - F.min_by("first_km", slot_order)).alias(
            "km"
        ),
    )
    report_level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'day' WHEN 1 THEN 'depot' ELSE 'fleet' END"
    )
    return (
        trips.join(buses.select("bus_id", "depot_id"), "bus_id", "left")
        .withColumn("service_date", utc_date("trip_start"))
        .rollup("depot_id", "service_date")
        .agg(
            report_level.alias("report_level"),
            F.count("*").alias("trips"),
            F.count_distinct("bus_id").alias("buses"),
            (F.sum(seconds_between("trip_start", "trip_end")) / 3600).alias(
                "trip_hours"
            ),
            F.sum(
                F.when(F.col("km").between(0, MAX_TRIP_KM), F.col("km")).otherwise(0.0)
            ).alias("km"),
        )
        .select(
            "report_level",
            "depot_id",
            "service_date",
            "trips",
            "buses",
            "trip_hours",
            "km",
        )
    )


def find_peak_demand(pings: DataFrame, buses: DataFrame) -> DataFrame:
    """Find the peak number of concurrent trips per depot and day, using a running count of departures and returns."""
    trips = (
        trip_slots(pings)
        .groupBy("bus_id", "trip_start")
        .agg(F.max("last_ts").alias("trip_end"))
    )
    deltas = (
        trips.join(buses.where("depot_id IS NOT NULL"), "bus_id")
        .withColumn("back_at", shift_timestamp("trip_end", MICROSECOND))
        .selectExpr("depot_id", "stack(2, trip_start, 1, back_at, -1) AS (at, change)")
        .groupBy("depot_id", "at")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change > 0)").alias("departures"),
        )
    )
    running_counts = Timeline.of_computed(deltas, ["depot_id"], ["at"]).with_running(
        under_way=("sum", "change")
    )
    return (
        running_counts.where("departures > 0")
        .with_columns(service_date=utc_date("at"))
        .within("service_date")
        .agg(
            trips=F.sum("departures"),
            peak_buses=F.max("under_way"),
            peak_at=F.expr("min_by(at, struct(-under_way, at))"),
        )
    )


def reconcile_bus_register(pings: DataFrame, buses: DataFrame) -> DataFrame:
    """Classify every bus in the register or the pings as 'reporting', 'silent' or 'unregistered'."""
    daily_activity = (
        deduplicate_events(pings, "bus_id", "dongle_id", "event_ts")
        .groupBy("bus_id", "dongle_id", utc_date("event_ts").alias("day"))
        .agg(F.count("*").alias("pings"), F.max("event_ts").alias("last_ts"))
    )
    bus_activity = daily_activity.groupBy("bus_id").agg(
        F.sum("pings").alias("pings"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("dongle_id").alias("dongles"),
        F.max("last_ts").alias("last_ts"),
    )
    status = "CASE WHEN pings IS NULL THEN 'silent' WHEN registered THEN 'reporting' ELSE 'unregistered' END AS status"
    count_columns = ["pings", "active_days", "dongles"]
    joined = buses.selectExpr("bus_id", "depot_id", "true AS registered").join(
        bus_activity, "bus_id", "full"
    )
    return joined.selectExpr(
        "bus_id", status, "depot_id", *count_columns, "last_ts"
    ).fillna(0, count_columns)


def estimate_speed_percentiles(tracks: Timeline) -> DataFrame:
    """Estimate percentiles of positive speeds per bus and for the fleet. The fleet row has a null `bus_id`."""
    moving = fill_speed(tracks).rows.where("speed > 0")
    percentiles = F.percentile_approx("speed", [0.5, 0.85, 0.99], _PERCENTILE_ACCURACY)
    return (
        moving.rollup("bus_id")
        .agg(F.count("*").alias("samples"), percentiles.alias("p"))
        .selectExpr("bus_id", "samples", "p[0] AS p50", "p[1] AS p85", "p[2] AS p99")
    )


def build_daily_sketches(pings: DataFrame) -> DataFrame:
    """Build a bounded-size summary per UTC date: a row count and HyperLogLog sketches of buses, drivers and cells."""
    sketch_inputs = pings.withColumns(grid_cell(COVERAGE_CELLS_PER_DEGREE)).select(
        utc_date("event_ts").alias("service_date"),
        # The sketch ignores empty strings, which are valid IDs, so add a prefix to count them.
        F.concat(F.lit("#"), "bus_id").alias("buses"),
        F.concat(F.lit("#"), "driver_id").alias("drivers"),
        cell_id().alias("cells"),
    )
    sketches = (
        F.hll_sketch_agg(name, _SKETCH_BITS).alias(name) for name in _DISTINCT_METRICS
    )
    return sketch_inputs.groupBy("service_date").agg(
        F.count("*").alias("ping_rows"), *sketches
    )


def estimate_distinct(summaries: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct counts using only the output of `build_daily_sketches`."""
    is_same_day = F.expr("ahead = 0")
    daily = (
        F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(name)
        for name in _DISTINCT_METRICS
    )
    weekly = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"week_{name}")
        for name in _DISTINCT_METRICS
    )
    return (
        summaries.withColumn("ahead", F.explode(F.expr("sequence(0, 6)")))
        .groupBy(F.date_add("service_date", "ahead").alias("service_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("ping_rows"))).alias("ping_rows"),
            *daily,
            *weekly,
        )
        .where("ping_rows IS NOT NULL")
    )


def fleet_mileage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, hours and kilometres with depot and fleet totals, for cost control and funding reports."""
    return report_mileage(
        read_valid_pings(spark, data_dir), read_table(spark, data_dir, "buses")
    )


def fleet_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrently active buses per depot and day, for fleet sizing."""
    return find_peak_demand(
        read_valid_pings(spark, data_dir), read_table(spark, data_dir, "buses")
    )


def fleet_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bus register with telemetry to find buses that never report or are unregistered."""
    return reconcile_bus_register(
        read_valid_pings(spark, data_dir), read_table(spark, data_dir, "buses")
    )


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report driving-speed percentiles per bus and for the whole fleet."""
    return estimate_speed_percentiles(read_tracks(spark, data_dir))


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buses, drivers and grid cells per day and rolling week from small persisted daily sketches."""
    summaries = replace_table(
        build_daily_sketches(read_valid_pings(spark, data_dir)),
        scratch_path(spark, "daily-sketches"),
    )
    return estimate_distinct(summaries)
