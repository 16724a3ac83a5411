"""Main batch job: aggregate the ping archive into one stored trip record per bus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.driving import is_standing
from tripwright.operators.contract import rejected_pings, filter_valid_pings
from tripwright.operators.motion import fill_speed, build_tracks
from tripwright.operators.trips import TRIP_COLUMNS, TRIP_SCHEMA, summarize, trip_totals
from tripwright.rules import SPEED_LIMIT_KPH
from tripwright.sources.tables import read_table
from tripwright.storage import replace_table, scratch_path

_TOTALS_COLUMNS = (
    "bus_id",
    "dongle_id",
    "driver_id",
    "driver_phone_id",
    "trip_start_time",
    "trip_end_time",
    "pings",
    "hard_brakes",
    "speed_samples",
    "stop_count",
    "fuel_consumed",
    "distance_covered",
)


def write_validated_pings(pings: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Split unvalidated pings into the `valid` and `rejected` tables under `output`, and return both."""
    valid = replace_table(filter_valid_pings(pings), f"{output}/valid")
    return valid, replace_table(rejected_pings(pings), f"{output}/rejected")


def write_trips(pings: DataFrame, output: str, limit_kph: float | None = None) -> None:
    """Aggregate each bus's full history into one record in `output/trips`; write invalid pings to `output/rejected`."""
    replace_table(rejected_pings(pings), f"{output}/rejected")
    trips = summarize(build_tracks(pings, keep_repeats=True), limit_kph)
    replace_table(trips.select(*TRIP_COLUMNS), f"{output}/trips")


def read_trips(spark: SparkSession, output: str) -> DataFrame:
    """The records that `store_trips` left below `output`. Nothing is computed again."""
    return spark.read.schema(TRIP_SCHEMA).parquet(f"{output}/trips")


def write_flat_trips(pings: DataFrame, output: str) -> DataFrame:
    """Write the trip data of `write_trips` as flat `totals`, `speed_samples` and `stops` tables; return the totals.

    Row size does not grow with a bus's history. `seq`, the ping's position in its track, preserves the array order.
    """
    filled = fill_speed(build_tracks(pings, keep_repeats=True)).numbered().rows
    samples = filled.where("speed IS NOT NULL").selectExpr(
        "bus_id", "seq", "event_time AS time", "speed", "lat", "lon"
    )
    samples = replace_table(samples, f"{output}/speed_samples")
    replace_table(
        samples.where(is_standing()).select("bus_id", "seq", "lat", "lon"),
        f"{output}/stops",
    )

    counts = samples.groupBy("bus_id").agg(
        F.count("*").alias("speed_samples"),
        F.count_if(is_standing()).alias("stop_count"),
    )
    totals = (
        filter_valid_pings(pings)
        .groupBy("bus_id")
        .agg(*trip_totals())
        .join(counts, "bus_id", "left")
    )
    return replace_table(
        totals.fillna(0, ["speed_samples", "stop_count"]).select(*_TOTALS_COLUMNS),
        f"{output}/totals",
    )


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `valid` and `rejected` tables, then read back every ping with its reject reason, if any."""
    valid, rejected = write_validated_pings(
        read_table(spark, data_dir, "pings"), scratch_path(spark, "checked")
    )
    all_pings = valid.unionByName(rejected, allowMissingColumns=True)
    return all_pings.select("event_id", "bus_id", "event_time", "reject_reason")


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one trip record per bus: hard brakes, speed samples, stops, fuel used and distance covered."""
    return trips_table(spark, data_dir, limit_kph=None)


def trips_table(
    spark: SparkSession, data_dir: str, limit_kph: float | None = SPEED_LIMIT_KPH
) -> DataFrame:
    """Write and return the trip records, keeping only speeds above `limit_kph` in `speeding`."""
    output = scratch_path(spark, "trips")
    write_trips(read_table(spark, data_dir, "pings"), output, limit_kph)
    return read_trips(spark, output)


def trip_flat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each bus's totals, speed samples and stops as flat tables, and return the totals."""
    return write_flat_trips(
        read_table(spark, data_dir, "pings"), scratch_path(spark, "flat-trips")
    )
