"""Predict a bus's delay at its next stop from the data available when it reaches the current stop."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.analytics.timetable import build_run_timeline, read_checked_calls
from tripwright.functions.instants import seconds_between
from tripwright.models.training import (
    TRAIN_UNTIL,
    clamp,
    fit_and_save,
    predict,
    write_error_report,
)
from tripwright.rules import CALL_TOLERANCE, TRIP_GAP
from tripwright.storage import materialize, replace_table, scratch_path

_LEG_KEY = ["previous_stop_id", "stop_id"]
# Pseudo-count of zero-residual runs that shrinks each leg's mean residual towards zero.
_PRIOR_RUNS = 3


def train_arrival_delay_model(
    checked_calls: DataFrame, output_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on served calls that follow a served call and are planned before `train_until`, and score later ones.

    A linear regression propagates the previous delay. Its smoothed mean residual on each stop-to-stop leg, caused
    for example by a tight timetable, is saved to `output_dir/legs` and added to the prediction.
    """
    call_pairs = (
        build_run_timeline(checked_calls)
        .with_previous("stop_id", "planned_at", "delay_seconds")
        .rows
    )
    examples = materialize(
        call_pairs.where(
            "delay_seconds IS NOT NULL AND prev.delay_seconds IS NOT NULL"
        ).select(
            "call_id",
            "planned_at",
            "delay_seconds",
            "stop_id",
            F.col("prev.stop_id").alias("previous_stop_id"),
            F.col("prev.delay_seconds").alias("previous_delay"),
            clamp(
                seconds_between("prev.planned_at", "planned_at"), 0, TRIP_GAP.seconds
            ).alias("planned_seconds"),
        )
    )
    is_train = F.col("planned_at") < train_until
    estimator = LinearRegression(
        labelCol="delay_seconds", regParam=1e-3, solver="normal"
    )
    fit_and_save(
        examples.where(is_train),
        ["previous_delay", "planned_seconds"],
        estimator,
        "previous_delay",
        output_dir,
    )
    base_predictions = predict(examples, output_dir)
    leg_bias = F.expr(
        f"sum(delay_seconds - prediction) / (count(*) + {_PRIOR_RUNS})"
    ).alias("habit")
    leg_biases = replace_table(
        base_predictions.where(is_train).groupBy(*_LEG_KEY).agg(leg_bias),
        f"{output_dir}/legs",
    )

    max_delay_seconds = CALL_TOLERANCE.total_seconds()
    predicted_delay = clamp(
        F.expr("prediction + coalesce(habit, 0)"), -max_delay_seconds, max_delay_seconds
    ).alias("predicted_delay")
    holdout_df = base_predictions.where(~is_train).join(leg_biases, _LEG_KEY, "left")
    scores = holdout_df.select(
        "call_id", "delay_seconds", "previous_delay", predicted_delay
    )
    scores = replace_table(scores, f"{output_dir}/scores")
    write_error_report(
        scores, "delay_seconds", "predicted_delay", F.lit(0.0), output_dir
    )
    return scores


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next-stop delay for the holdout calls."""
    return train_arrival_delay_model(
        read_checked_calls(spark, data_dir), scratch_path(spark, "delay-model")
    )
