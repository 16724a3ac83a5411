"""Serialize trip records as JSON documents for the trips service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.motion import read_tracks
from tripwright.operators.trips import summarize

# Maps trip record columns to JSON keys, in document order.
DOCUMENT_KEYS = {
    "dongle_id": "dongleId",
    "driver_id": "driverId",
    "bus_id": "busId",
    "driver_phone_id": "driverPhoneId",
    "trip_start_time": "tripStartTime",
    "trip_end_time": "tripEndTime",
    "hard_brakes": "hardBrakes",
    "speeding": "speeding",
    "bus_stops": "busStops",
    "fuel_consumed": "fuelConsumed",
    "distance_covered": "distanceCovered",
}
# Key names for backward compatibility with older consumers.
LEGACY_KEYS = DOCUMENT_KEYS | {"hard_brakes": "handBrakes"}

_STOPS_TYPE = "array<struct<lat:double,long:double>>"
_DOCUMENT_SCHEMA = (
    "dongleId string, driverId string, busId string, driverPhoneId string, tripStartTime string, tripEndTime string, "
    "hardBrakes bigint, handBrakes bigint, speeding array<struct<speed:double>>, "
    f"busStops {_STOPS_TYPE}, fuelConsumed double, distanceCovered double"
)


def to_documents(trips: DataFrame, *, legacy_keys: bool = False) -> DataFrame:
    """Return `bus_id`, `trip_start_time` and a JSON `document` with explicit nulls for each trip record."""
    json_keys = LEGACY_KEYS if legacy_keys else DOCUMENT_KEYS
    record = F.struct(*(F.col(column).alias(key) for column, key in json_keys.items()))
    return trips.withColumn("bus_stops", F.col("bus_stops").cast(_STOPS_TYPE)).select(
        "bus_id",
        "trip_start_time",
        F.to_json(record, {"ignoreNullFields": "false"}).alias("document"),
    )


def parse_documents(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each JSON `document` into scalar fields and array sizes, accepting current or legacy keys.

    The result also includes `passthrough_columns` and the original `document`.
    """
    return documents.select(
        *passthrough_columns,
        "document",
        F.from_json("document", _DOCUMENT_SCHEMA).alias("trip"),
    ).selectExpr(
        *passthrough_columns,
        "trip.busId AS bus_id",
        "document",
        "trip.dongleId AS dongle_id",
        "trip.driverId AS driver_id",
        "trip.driverPhoneId AS driver_phone_id",
        "trip.tripStartTime AS trip_start_time",
        "trip.tripEndTime AS trip_end_time",
        "coalesce(trip.hardBrakes, trip.handBrakes) AS hard_brakes",
        "bigint(size(trip.speeding)) AS speed_samples",
        "bigint(size(trip.busStops)) AS stop_count",
        "trip.fuelConsumed AS fuel_consumed",
        "trip.distanceCovered AS distance_covered",
    )


def trips_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored pings into one JSON trip document per bus."""
    return to_documents(summarize(read_tracks(spark, data_dir, keep_repeats=True)))
