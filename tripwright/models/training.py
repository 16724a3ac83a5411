"""Shared helpers for supervised models: time-based train/test split, model persistence and evaluation.

Each job writes the fitted model to `output/model`, its scores to `output/scores` and a single row of
evaluation metrics to `output/report`.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.storage import replace_table

# Start of the second school week in the archive. Models train on data before this cutoff.
TRAIN_UNTIL = datetime(2024, 3, 4, tzinfo=UTC)


def fit_and_save(
    train_df: DataFrame,
    feature_columns: Sequence[str],
    estimator: Estimator,
    fallback_sql: str,
    output: str,
) -> None:
    """Fit the estimator and save the model. If `train_df` is empty, the model predicts `fallback_sql`."""
    if train_df.isEmpty():
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({fallback_sql}) AS prediction FROM __THIS__"
            )
        ]
    else:
        stages = [
            VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
            estimator,
        ]
    Pipeline(stages=stages).fit(train_df).write().overwrite().save(f"{output}/model")


def predict(df: DataFrame, output: str) -> DataFrame:
    """Add a `prediction` column using the model saved under `output`."""
    return PipelineModel.load(f"{output}/model").transform(df)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the range [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def write_error_report(
    scores: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline: Column,
    output: str,
) -> None:
    """Write the mean absolute error of both the model and the baseline."""
    report = scores.select(label_col, prediction_col, baseline.alias("baseline")).agg(
        F.count("*").alias("examples"),
        F.expr(f"avg(abs({prediction_col} - {label_col}))").alias("model_error"),
        F.expr(f"avg(abs(baseline - {label_col}))").alias("baseline_error"),
    )
    replace_table(report, f"{output}/report")


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the held-out evaluation metrics for the model saved under `output`."""
    return spark.read.parquet(f"{output}/report")
