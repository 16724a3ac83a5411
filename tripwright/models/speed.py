"""Estimate each ping's speed more accurately than the baseline of straight-line speed to the next ping."""

from datetime import datetime

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.algorithms.timeline import Timeline
from tripwright.models.training import (
    TRAIN_UNTIL,
    clamp,
    fit_and_save,
    predict,
    write_error_report,
)
from tripwright.operators.motion import FIX_COLUMNS, kph_to, read_tracks, seconds_to
from tripwright.rules import TOP_SPEED_KPH
from tripwright.session import shuffle_partitions
from tripwright.storage import materialize, replace_table, scratch_path

# Sentinel for missing values. It is below every valid value, so the tree can isolate it with a split.
_MISSING_SENTINEL = -1_000.0


def _feature_columns() -> dict[str, Column]:
    """Return the per-ping feature expressions, none of which use reported speed or speed change."""
    features = {"g": F.col("g_force"), "jolt": F.abs("g_force")}
    for neighbour in ("prev", "next"):
        features |= {
            f"{neighbour}_kph": kph_to(neighbour),
            f"{neighbour}_seconds": seconds_to(neighbour),
            f"{neighbour}_odometer_kph": F.try_divide(
                F.expr(f"3600 * abs({neighbour}.mileage - mileage)"),
                seconds_to(neighbour),
            ),
            f"{neighbour}_straightness": F.expr(f"cos({neighbour}.heading - heading)"),
        }
    step_speeds = kph_to("prev"), kph_to("next")
    return features | {
        "slower_kph": F.least(*step_speeds),
        "faster_kph": F.greatest(*step_speeds),
    }


def train_speed_model(
    tracks: Timeline, output_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Fit a regression tree to the plausible reported speeds before `train_until` and score every later ping."""
    features = _feature_columns()
    pings = materialize(
        tracks.with_neighbours(*FIX_COLUMNS, "mileage", "heading").rows.select(
            "event_id",
            "bus_id",
            "event_ts",
            "speed",
            clamp(kph_to("next"), 0, TOP_SPEED_KPH).alias("rule_kph"),
            *(
                clamp(value, _MISSING_SENTINEL, -_MISSING_SENTINEL).alias(name)
                for name, value in features.items()
            ),
        )
    )
    is_train = F.col("event_ts") < train_until
    is_labelled = F.col("speed").between(0, TOP_SPEED_KPH)
    estimator = DecisionTreeRegressor(
        labelCol="speed", maxDepth=9, maxBins=64, minInstancesPerNode=20, seed=1
    )
    # The tree samples its split points, so reproducible training needs deterministic partitioning and row order.
    num_partitions = shuffle_partitions(pings.sparkSession)
    train_df = (
        pings.where(is_train & is_labelled)
        .repartition(num_partitions, "event_id")
        .sortWithinPartitions("event_id")
    )
    fit_and_save(train_df, features, estimator, "rule_kph", output_dir)

    predicted_kph = clamp("prediction", 0, TOP_SPEED_KPH).alias("predicted_kph")
    scores = predict(pings.where(~is_train), output_dir).select(
        "event_id", "bus_id", "speed", "rule_kph", predicted_kph
    )
    scores = replace_table(scores, f"{output_dir}/scores")
    write_error_report(
        scores.where(is_labelled),
        "speed",
        "predicted_kph",
        F.col("rule_kph"),
        output_dir,
    )
    return scores


def speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted, reported and next-ping baseline speeds for the holdout pings."""
    return train_speed_model(
        read_tracks(spark, data_dir), scratch_path(spark, "speed-model")
    )
