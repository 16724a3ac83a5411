"""Predict each bus's daily risk of a workshop ticket within the forecast horizon."""

from datetime import datetime, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.algorithms.quantiles import cumulative_distribution
from tripwright.functions.driving import is_hard_brake
from tripwright.functions.instants import utc_date
from tripwright.models.training import TRAIN_UNTIL, fit_and_save, predict
from tripwright.operators.contract import deduplicate_events, read_valid_pings
from tripwright.sources.tables import read_table
from tripwright.storage import materialize, replace_table, scratch_path

HORIZON_DAYS = 3
# Resting voltage of a charged 12 V battery, and the range outside which a reading is a sensor fault.
HEALTHY_VOLTS = 12.6
PLAUSIBLE_VOLTS = (8.0, 16.0)

_FEATURES = ("volts_short", "volts_lost", "has_volts", "brake_share", "just_repaired")


def build_daily_bus_features(pings: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return end-of-day features and the forward-looking `broke_down` label for each bus and date with a ping."""
    bus_day_key = ["bus_id", "service_date"]
    events = deduplicate_events(
        pings,
        "bus_id",
        utc_date("event_ts").alias("service_date"),
        "battery",
        "g_force",
    )
    daily_metrics = events.groupBy(*bus_day_key).agg(
        F.avg(
            F.when(F.col("battery").between(*PLAUSIBLE_VOLTS), F.col("battery"))
        ).alias("volts"),
        F.count_if(is_hard_brake()).alias("hard_brakes"),
        F.count("*").alias("pings"),
    )
    ticket_counts = (
        tickets.withColumn("service_date", utc_date("reported_at"))
        .groupBy(*bus_day_key)
        .count()
    )

    bus_window = Window.partitionBy("bus_id").orderBy(F.unix_date("service_date"))
    trailing_week = bus_window.rangeBetween(-6, 0)
    latest_volts = F.last("volts", ignorenulls=True).over(trailing_week)
    daily_features = daily_metrics.join(ticket_counts, bus_day_key, "full").select(
        *bus_day_key,
        "pings",
        F.max("count")
        .over(bus_window.rangeBetween(1, HORIZON_DAYS))
        .isNotNull()
        .alias("broke_down"),
        F.greatest(HEALTHY_VOLTS - latest_volts, F.lit(0.0)).alias("volts_short"),
        F.coalesce(F.max("volts").over(trailing_week) - latest_volts, F.lit(0.0)).alias(
            "volts_lost"
        ),
        latest_volts.isNotNull().alias("has_volts"),
        (
            F.sum("hard_brakes").over(trailing_week)
            / F.sum("pings").over(trailing_week)
        ).alias("brake_share"),
        F.isnotnull("count").alias("just_repaired"),
    )
    return daily_features.where("pings IS NOT NULL").drop("pings")


def train_breakdown_risk_model(
    pings: DataFrame,
    tickets: DataFrame,
    output_dir: str,
    score_from: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Fit a logistic regression on days whose label is known before `score_from`, and score the days from then on."""
    daily_features = materialize(build_daily_bus_features(pings, tickets))
    train_df = daily_features.where(
        F.col("service_date") < score_from.date() - timedelta(days=HORIZON_DAYS)
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-2, maxIter=8, tol=1e-2
    )
    fit_and_save(
        train_df.withColumn("label", F.col("broke_down").cast("double")),
        _FEATURES,
        estimator,
        "0.5",
        output_dir,
    )

    holdout_df = daily_features.where(F.col("service_date") >= score_from.date())
    scores = predict(holdout_df, output_dir).selectExpr(
        "bus_id", "service_date", "broke_down", "prediction AS risk"
    )
    scores = replace_table(scores, f"{output_dir}/scores")
    replace_table(area_under_curve(scores), f"{output_dir}/report")
    return scores


def area_under_curve(scores: DataFrame) -> DataFrame:
    """Compute the ROC AUC of `risk` against the `broke_down` label, counting ties as half."""
    risk_distribution = cumulative_distribution(
        scores.withColumn("all", F.lit(0)),
        ["all"],
        "risk",
        F.count_if("broke_down").alias("hits"),
    )
    positives = "sum(hits)"
    negatives = "sum(occurrences - hits)"
    rank_sum = "sum(hits * (at_or_below - (occurrences - 1) / 2))"
    return risk_distribution.rows.selectExpr(
        "sum(occurrences) AS examples",
        f"{positives} AS breakdowns",
        f"try_divide(try_divide({rank_sum}, {positives}) - ({positives} + 1) / 2, {negatives}) AS area_under_curve",
    )


def breakdown_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus's risk of a ticket within three days, and the actual outcome, for the holdout dates."""
    tickets = read_table(spark, data_dir, "breakdowns")
    return train_breakdown_risk_model(
        read_valid_pings(spark, data_dir), tickets, scratch_path(spark, "risk-model")
    )
