"""Resumable backfill of trip records per bus and service date."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import storage
from tripwright.algorithms.timeline import Timeline
from tripwright.functions.instants import utc_date
from tripwright.operators.contract import filter_valid_pings
from tripwright.operators.trips import (
    TRIP_COLUMNS,
    TRIP_INPUT_COLUMNS,
    TRIP_SCHEMA,
    summarize,
)
from tripwright.schema import PING_ORDER
from tripwright.sinks.tables import read_or_empty, replace_partitions
from tripwright.sources.tables import read_table


def backfill_daily_trips(
    pings: DataFrame,
    output: str,
    first_date: date | None = None,
    last_date: date | None = None,
    *,
    run_name: str = "initial",
    dates_per_step: int = 31,
) -> list[str]:
    """Write trip records to `output/daily_trips`, partitioned by UTC date, and return the dates written.

    Completed dates are checkpointed under `run_name` after each batch and skipped when that run is
    restarted. A new `run_name` rebuilds the partitions in its date range and truncates those that no
    longer have pings. Partitions outside the range are unchanged.
    """
    spark = pings.sparkSession
    checkpoint_dir = f"{output}/finished/{run_name}"
    storage.make_folder(spark, checkpoint_dir)
    is_pending = ~F.col("service_date").isin(
        storage.list_subfolders(spark, checkpoint_dir)
    )
    if first_date:
        is_pending &= F.col("service_date") >= first_date.isoformat()
    if last_date:
        is_pending &= F.col("service_date") <= last_date.isoformat()
    pending_pings = (
        filter_valid_pings(pings)
        .select(
            *PING_ORDER, *TRIP_INPUT_COLUMNS, utc_date("event_ts").alias("service_date")
        )
        .where(is_pending)
    )

    pending_dates = _collect_service_dates(pending_pings)
    existing_trips = read_daily_trips(spark, output)
    for stale_date in set(
        _collect_service_dates(existing_trips.where(is_pending))
    ).difference(pending_dates):
        storage.replace_table(
            existing_trips.drop("service_date").limit(0),
            f"{output}/daily_trips/service_date={stale_date}",
        )
    is_multi_batch = len(pending_dates) > dates_per_step
    if is_multi_batch:
        pending_pings = _stage_by_date(pending_pings)
    for batch_dates in batched(pending_dates, dates_per_step):
        rows = pending_pings.where(F.col("service_date").isin(*batch_dates))
        tracks = Timeline.of(
            rows, ["bus_id"], PING_ORDER, sizes_from=rows if is_multi_batch else pings
        )
        trips = summarize(tracks.within("service_date")).select(
            *TRIP_COLUMNS, "service_date"
        )
        replace_partitions(trips, f"{output}/daily_trips", "service_date")
        for completed_date in batch_dates:
            storage.make_folder(spark, f"{checkpoint_dir}/{completed_date}")
    return pending_dates


def _collect_service_dates(rows: DataFrame) -> list[str]:
    return sorted(
        row[0]
        for row in rows.select(F.col("service_date").cast("string"))
        .distinct()
        .collect()
    )


def _stage_by_date(pings: DataFrame) -> DataFrame:
    """Stage pings partitioned by date so each batch can prune partitions instead of rescanning the full input."""
    staging_path = storage.scratch_path(pings.sparkSession, "pings-by-date")
    replace_partitions(pings, staging_path, "service_date")
    return pings.sparkSession.read.schema(pings.schema).parquet(staging_path)


def read_daily_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the trip records that `backfill_daily_trips` wrote under `output`."""
    return read_or_empty(
        spark, f"{output}/daily_trips", f"{TRIP_SCHEMA}, service_date date"
    )


def daily_trips_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all dates and read back the trip metrics per bus and service date."""
    output = storage.scratch_path(spark, "backfill")
    backfill_daily_trips(read_table(spark, data_dir, "pings"), output)
    return read_daily_trips(spark, output).selectExpr(
        "service_date",
        "bus_id",
        "driver_id",
        "trip_start_time",
        "trip_end_time",
        "hard_brakes",
        "bigint(size(speeding)) AS speed_samples",
        "bigint(size(bus_stops)) AS stop_count",
        "fuel_consumed",
        "distance_covered",
    )
