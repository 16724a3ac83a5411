"""Predict fuel consumption per trip."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.instants import seconds_between
from tripwright.models.training import (
    TRAIN_UNTIL,
    clamp,
    fit_and_save,
    predict,
    write_error_report,
)
from tripwright.operators.contract import read_valid_pings
from tripwright.operators.trips import trip_slots
from tripwright.schema import PING_ORDER
from tripwright.sources.tables import read_table
from tripwright.storage import materialize, replace_table, scratch_path

# Upper bound on kilometres or litres per trip. Higher values indicate a faulty sensor.
PLAUSIBLE_MAX = 200

# Fuel consumption depends on distance and idle time, and both effects scale with bus size.
_FEATURES = {
    "km": "km",
    "hours": "hours",
    "tank_km": "tank_litres * km",
    "seat_km": "coalesce(seats, 0) * km",
    "unknown_seats_km": "if(seats IS NULL, km, 0)",
    "tank_hours": "tank_litres * hours",
}


def build_trip_fuel_examples(pings: DataFrame, buses: DataFrame) -> DataFrame:
    """Return trips with plausible `km` and `litres` for the buses in `buses`.

    Both are measured between the first and last ping that have both a fuel and a mileage reading.
    """
    reading = F.when(
        F.expr("fuel IS NOT NULL AND mileage IS NOT NULL"),
        F.struct(*PING_ORDER, "fuel", "mileage"),
    )
    slots = trip_slots(
        pings, F.min(reading).alias("first"), F.max(reading).alias("last")
    )
    trips = slots.groupBy("bus_id", "trip_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    metrics = {
        "km": F.expr("last.mileage - first.mileage"),
        "litres": F.expr("(first.fuel - last.fuel) * tank_litres / 100"),
        "hours": seconds_between("first.event_ts", "last.event_ts") / 3600,
    }
    is_plausible = (
        f"km > 0 AND km <= {PLAUSIBLE_MAX} AND litres > 0 AND litres <= {PLAUSIBLE_MAX}"
    )
    return (
        trips.join(buses, "bus_id")
        .withColumns(metrics)
        .where(is_plausible)
        .drop("first", "last")
    )


def train_trip_fuel_model(
    pings: DataFrame, buses: DataFrame, output: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Regress litres on distance, duration and bus size for trips before `train_until`, then score the rest."""
    features = {name: F.expr(sql) for name, sql in _FEATURES.items()}
    trips = materialize(build_trip_fuel_examples(pings, buses).withColumns(features))
    is_train = F.col("trip_start") < train_until
    # Variance grows with distance, so a few long trips would dominate an unweighted fit.
    train_df = trips.where(is_train).withColumn("weight", F.expr("1 / pow(1 + km, 2)"))
    estimator = LinearRegression(
        labelCol="litres", weightCol="weight", regParam=1e-3, solver="normal"
    )
    fit_and_save(train_df, features, estimator, "0", output)

    prediction = clamp("prediction", 0, PLAUSIBLE_MAX).alias("predicted_litres")
    scores = predict(trips.where(~is_train), output).select(
        "bus_id", "trip_start", "km", "litres", prediction
    )
    scores = replace_table(scores, f"{output}/scores")
    write_error_report(
        scores,
        "litres",
        "predicted_litres",
        train_df.agg(F.avg("litres")).scalar(),
        output,
    )
    return scores


def trip_fuel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual litres for held-out trips, for budgeting and detecting fuel waste."""
    buses = read_table(spark, data_dir, "buses")
    return train_trip_fuel_model(
        read_valid_pings(spark, data_dir), buses, scratch_path(spark, "fuel-model")
    )
