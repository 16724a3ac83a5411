"""Health reports for dongles and their sensors."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.median_slope import median_slope
from tripwright.algorithms.quantiles import cumulative_distribution, median
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.instants import time_bucket
from tripwright.operators.contract import deduplicate_events, read_valid_pings
from tripwright.operators.motion import (
    FIX_COLUMNS,
    is_reachable,
    is_spike,
    metres_to,
    read_tracks,
    split_trips,
    build_tracks,
    with_segments,
)
from tripwright.schema import PING_ORDER
from tripwright.sources.tables import read_table

# Speeds are compared only on segments up to this duration, and count as matching within this tolerance.
MAX_COMPARISON_INTERVAL = timedelta(seconds=120)
SPEED_TOLERANCE_KPH = 10.0
# A fuel gauge is considered stuck if its reading is unchanged over this distance.
STUCK_GAUGE_MIN_KM = 20.0


def measure_battery_trend(pings: DataFrame) -> DataFrame:
    """Summarize each bus's daily median voltages and their Theil-Sen slope, which is robust to outlier days."""
    day = time_bucket("event_ts", timedelta(days=1)).alias("day")
    readings = deduplicate_events(
        pings.where("battery IS NOT NULL"), "bus_id", day, "battery"
    )
    daily_medians = cumulative_distribution(readings, ["bus_id", "day"], "battery").agg(
        volts=median("battery")
    )
    bus_stats = daily_medians.groupBy("bus_id").agg(
        F.count("*").alias("days_seen"),
        F.max_by("volts", "day").alias("latest_volts"),
        F.min("volts").alias("lowest_volts"),
        F.sort_array(F.collect_list(F.struct("day", "volts"))).alias("days"),
    )
    return bus_stats.withColumn(
        "volts_per_day", median_slope("days.day", "days.volts")
    ).drop("days")


def find_gps_spikes(tracks: Timeline) -> DataFrame:
    """Find pings that are unreachable from both adjacent pings, where those two are consistent with each other."""
    spikes = tracks.with_neighbours(*FIX_COLUMNS).rows.where(is_spike())
    distances = metres_to("prev").alias("metres_in"), metres_to("next").alias(
        "metres_out"
    )
    return spikes.select("event_id", "bus_id", *FIX_COLUMNS, *distances)


def audit_odometers(tracks: Timeline) -> DataFrame:
    """Compare odometer and GPS distance per trip, skipping impossible GPS segments, and count odometer rollbacks."""
    reading = F.when(F.isnotnull("mileage"), F.struct(*PING_ORDER, "mileage"))
    trips = (
        split_trips(tracks)
        .with_running(odometer=("max", reading))
        .with_previous(*FIX_COLUMNS, "odometer")
    )
    audit = trips.agg(
        trip_start=F.min("event_ts"),
        gps_km=F.sum(F.when(is_reachable("prev"), metres_to("prev")).otherwise(0.0))
        / 1000,
        skipped_steps=F.count_if(~is_reachable("prev")),
        odometer_km=F.expr(
            "if(count(mileage) >= 2, max(odometer).mileage - min(odometer).mileage, NULL)"
        ),
        rollbacks=F.expr("count_if(mileage < prev.odometer.mileage)"),
    )
    return audit.withColumn(
        "km_ratio", F.expr("if(gps_km >= 1, odometer_km / gps_km, NULL)")
    ).drop("trip_no")


def compare_speeds(tracks: Timeline) -> DataFrame:
    """Compare each dongle's reported speed while moving with the speed derived from the next GPS position."""
    segments = with_segments(tracks).rows.where(
        f"speed > 0 AND seconds > 0 AND seconds <= {MAX_COMPARISON_INTERVAL.seconds}"
    )
    measures = segments.selectExpr(
        "dongle_id",
        "stack(2, 'error', abs(derived_kph - speed), 'ratio', derived_kph / speed) AS (measure, value)",
    )
    medians = cumulative_distribution(measures, ["dongle_id", "measure"], "value").agg(
        compared=F.sum("occurrences"),
        middle=median("value"),
        close=F.sum(
            F.when(
                F.col("value") <= SPEED_TOLERANCE_KPH, F.col("occurrences")
            ).otherwise(0)
        ),
    )
    return medians.groupBy("dongle_id").agg(
        F.max("compared").alias("compared"),
        F.expr("max(middle) FILTER (WHERE measure = 'error')").alias(
            "median_abs_error"
        ),
        F.expr("max(middle) FILTER (WHERE measure = 'ratio')").alias("median_ratio"),
        F.expr("max(close / compared) FILTER (WHERE measure = 'error')").alias(
            "close_share"
        ),
    )


def find_stuck_gauges(
    tracks: Timeline, min_km: float = STUCK_GAUGE_MIN_KM
) -> DataFrame:
    """Find runs of identical fuel readings over which the odometer advanced at least `min_km`."""
    readings = tracks.where("fuel IS NOT NULL AND mileage IS NOT NULL").with_previous(
        "fuel"
    )
    constant_runs = readings.runs("stretch_no", continues=F.expr("prev.fuel = fuel"))
    run_summaries = constant_runs.agg(
        first=constant_runs.first(
            "event_id", "dongle_id", "fuel", "event_ts", "mileage"
        ),
        last=constant_runs.last("event_ts", "mileage"),
        readings=F.count("*"),
    )
    return run_summaries.selectExpr(
        "first.event_id AS first_event_id",
        "bus_id",
        "first.dongle_id",
        "first.fuel",
        "first.event_ts AS start_ts",
        "last.event_ts AS end_ts",
        "readings",
        "last.mileage - first.mileage AS km",
    ).where(F.col("km") >= min_km)


def derive_installation_periods(dongle_tracks: Timeline) -> DataFrame:
    """Return the periods in which each dongle reported from one bus, each valid until the next begins (SCD Type 2)."""
    same_bus = F.expr("prev.bus_id = bus_id")
    periods = dongle_tracks.with_neighbours("bus_id", "event_ts").runs(
        "period_no", continues=same_bus
    )
    return periods.within("bus_id").agg(
        valid_from=F.min("event_ts"),
        valid_to=F.expr("max(if(next.bus_id != bus_id, next.event_ts, NULL))"),
        last_seen_at=F.max("event_ts"),
        pings=F.count("*"),
    )


def battery_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bus's voltage trend, so batteries can be replaced before they fail."""
    return measure_battery_trend(read_valid_pings(spark, data_dir))


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report isolated GPS outliers, which corrupt derived speeds and distances."""
    return find_gps_spikes(read_tracks(spark, data_dir))


def odometer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's odometer distance with its GPS distance."""
    return audit_odometers(read_tracks(spark, data_dir))


def imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well imputed speeds would match reported ones, which also exposes miscalibrated dongles."""
    return compare_speeds(read_tracks(spark, data_dir))


def stuck_fuel_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods in which a bus kept driving while its fuel reading stayed constant."""
    return find_stuck_gauges(read_tracks(spark, data_dir))


def dongle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bus each dongle was installed in, and when."""
    return derive_installation_periods(
        build_tracks(read_table(spark, data_dir, "pings"), key="dongle_id")
    )
