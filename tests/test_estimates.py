"""Test approximate aggregates against exact values, and models against holdout data."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import at, make_df, make_ping
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    query_rows,
)
from tripwright.analytics.fleet import daily_distinct_counts, speed_percentiles
from tripwright.analytics.timetable import read_checked_calls
from tripwright.models.arrival_delay import train_arrival_delay_model
from tripwright.models.breakdowns import (
    build_daily_bus_features,
    train_breakdown_risk_model,
)
from tripwright.models.speed import train_speed_model
from tripwright.models.styles import cluster_driving_styles
from tripwright.models.training import TRAIN_UNTIL, read_report
from tripwright.models.trip_fuel import train_trip_fuel_model
from tripwright.operators.contract import read_valid_pings, filter_valid_pings
from tripwright.operators.motion import read_tracks, build_tracks
from tripwright.sources.tables import read_table
from tripwright.statements import load_statement


@pytest.mark.parametrize("data", ["large", "awkward"])
def test_speed_percentile_rank_error_is_within_half_a_percent(spark, data_dirs, data):
    sql = "SELECT bus_id, list(filled ORDER BY filled) AS speeds FROM {{distinct_segments}} WHERE filled > 0"
    exact = {
        row["bus_id"]: row["speeds"]
        for row in query_rows(data_dirs[data], f"{sql} GROUP BY ROLLUP (bus_id)")
    }
    estimates = speed_percentiles(spark, data_dirs[data]).collect()
    assert {row.bus_id: row.samples for row in estimates} == {
        bus: len(speeds) for bus, speeds in exact.items()
    }
    for row in estimates:
        for quantile, estimate in ((0.5, row.p50), (0.85, row.p85), (0.99, row.p99)):
            low = max(1, math.floor((quantile - 0.005) * row.samples))
            high = math.ceil((quantile + 0.005) * row.samples)
            assert exact[row.bus_id][low - 1] <= estimate <= exact[row.bus_id][high - 1]


@pytest.mark.parametrize("data", ["large", "awkward"])
def test_distinct_counts_are_within_five_percent(spark, data_dirs, data):
    sql = """SELECT {{utc_date event_ts}} AS day, bus_id AS buses, driver_id AS drivers,
                    [floor(lat * 1000)::INT, floor(lon * 1000)::INT]::VARCHAR AS cells FROM {{valid_pings}}"""
    pings_by_day = defaultdict(list)
    for row in query_rows(data_dirs[data], sql):
        pings_by_day[row["day"]].append(row)
    estimates = collect_rows(daily_distinct_counts(spark, data_dirs[data]))
    row_counts = {day: len(rows) for day, rows in pings_by_day.items()}
    assert {row["service_date"]: row["ping_rows"] for row in estimates} == row_counts
    for row in estimates:
        for prefix, window_days in (("", 1), ("week_", 7)):
            pings = [
                ping
                for lag in range(window_days)
                for ping in pings_by_day.get(row["service_date"] - timedelta(lag), [])
            ]
            for name in ("buses", "drivers", "cells"):
                assert row[prefix + name] == pytest.approx(
                    len({ping[name] for ping in pings}), rel=0.05
                )


def assert_beats_baseline(
    scores_pdf: pd.DataFrame,
    label_col: str,
    prediction_col: str,
    baseline,
    max_ratio: float,
    report,
) -> None:
    """Assert that the MAE is at most `max_ratio` times the baseline MAE and that the stored report matches."""
    mae = (scores_pdf[prediction_col] - scores_pdf[label_col]).abs().mean(skipna=False)
    baseline_mae = (baseline - scores_pdf[label_col]).abs().mean()
    assert mae <= max_ratio * baseline_mae
    assert tuple(report.first()) == pytest.approx((len(scores_pdf), mae, baseline_mae))


def replace_in_holdout(timestamp_col: str, replacement_expr: str, column: str):
    return F.when(
        F.col(timestamp_col) >= TRAIN_UNTIL, F.expr(replacement_expr)
    ).otherwise(F.col(column))


def test_speed_model_beats_next_ping_baseline_without_label_leakage(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["medium"]
    output = f"{tmp_path}/true"
    tracks = read_tracks(spark, data_dir)
    scores = train_speed_model(tracks, output)
    assert_matches_sql(
        scores.drop("predicted_kph"), data_dir, load_statement("held_out_speeds")
    )
    scores_pdf = scores.toPandas()
    assert scores_pdf.predicted_kph.between(0, 150).all()
    labelled = scores_pdf[scores_pdf.speed.between(0, 150)]
    assert_beats_baseline(
        labelled,
        "speed",
        "predicted_kph",
        labelled.rule_kph,
        0.85,
        read_report(spark, output),
    )

    masked_columns = {
        name: replace_in_holdout("event_ts", "7", name)
        for name in ("speed", "speed_change")
    }
    masked_scores = train_speed_model(
        tracks.with_columns(**masked_columns), f"{tmp_path}/blind"
    )
    assert_same_rows(
        collect_rows(masked_scores.drop("speed")), collect_rows(scores.drop("speed"))
    )


def test_fuel_model_beats_mean_baseline_without_label_leakage(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["medium"]
    output = f"{tmp_path}/true"
    pings = read_valid_pings(spark, data_dir)
    buses = read_table(spark, data_dir, "buses")
    scores = train_trip_fuel_model(pings, buses, output)
    holdout_sql = "FROM {{measured_trips}} WHERE trip_start >= '2024-03-04'"
    assert_matches_sql(scores.drop("predicted_litres"), data_dir, holdout_sql)
    (train_stats,) = query_rows(
        data_dir,
        "SELECT avg(litres) AS mean FROM {{measured_trips}} WHERE trip_start < '2024-03-04'",
    )
    assert_beats_baseline(
        scores.toPandas(),
        "litres",
        "predicted_litres",
        train_stats["mean"],
        0.6,
        read_report(spark, output),
    )

    perturbed_pings = pings.withColumn(
        "fuel", replace_in_holdout("event_ts", "fuel / 2", "fuel")
    )
    perturbed_scores = train_trip_fuel_model(
        perturbed_pings, buses, f"{tmp_path}/blind"
    )
    assert_same_rows(
        collect_rows(perturbed_scores.drop("litres")),
        collect_rows(scores.drop("litres")),
    )


def test_delay_model_beats_timetable_and_previous_delay_baselines(
    spark, data_dirs, tmp_path
):
    scores = train_arrival_delay_model(
        read_checked_calls(spark, data_dirs["medium"]), str(tmp_path)
    )
    assert_matches_sql(
        scores.drop("predicted_delay"),
        data_dirs["medium"],
        load_statement("held_out_delays"),
    )
    scores_pdf = scores.toPandas()
    assert_beats_baseline(
        scores_pdf,
        "delay_seconds",
        "predicted_delay",
        0,
        0.75,
        read_report(spark, str(tmp_path)),
    )
    mae = (
        scores_pdf[["predicted_delay", "previous_delay"]]
        .sub(scores_pdf.delay_seconds, axis="index")
        .abs()
        .mean()
    )
    assert mae.predicted_delay < mae.previous_delay


def test_breakdown_risk_ranks_failing_buses_first(spark, data_dirs, tmp_path):
    data_dir = data_dirs["large"]
    scores = train_breakdown_risk_model(
        read_valid_pings(spark, data_dir),
        read_table(spark, data_dir, "breakdowns"),
        str(tmp_path),
    )
    assert_matches_sql(
        scores.drop("risk"), data_dir, load_statement("held_out_bus_days")
    )
    scores_pdf = scores.toPandas()
    risk_diffs = np.subtract.outer(
        scores_pdf.risk[scores_pdf.broke_down].to_numpy(),
        scores_pdf.risk[~scores_pdf.broke_down].to_numpy(),
    )
    auc = (risk_diffs > 0).mean() + (risk_diffs == 0).mean() / 2
    assert scores_pdf.risk.between(0, 1).all()
    assert auc >= 0.65
    assert read_report(spark, str(tmp_path)).first().area_under_curve == pytest.approx(
        auc
    )


def test_breakdown_features_do_not_leak_future_data(spark, data_dirs):
    pings = read_valid_pings(spark, data_dirs["medium"])
    tickets = read_table(spark, data_dirs["medium"], "breakdowns")
    train_inputs = pings.where(F.col("event_ts") < TRAIN_UNTIL), tickets.where(
        F.col("reported_at") < TRAIN_UNTIL
    )
    point_in_time_df = build_daily_bus_features(*train_inputs)
    full_history_df = build_daily_bus_features(pings, tickets).where(
        F.col("service_date") < TRAIN_UNTIL.date()
    )
    assert_same_rows(
        collect_rows(point_in_time_df.drop("broke_down")),
        collect_rows(full_history_df.drop("broke_down")),
    )


def test_models_predict_finite_values_from_single_training_example(spark, tmp_path):
    def make_trip_pings(day: int) -> list[dict]:
        readings = [
            {"speed": 30, "fuel": 50 - step, "mileage": 5 * step} for step in range(2)
        ]
        return [
            make_ping(f"{day}-{n}", "bus", day * 86_400 + 60 * n, **fields)
            for n, fields in enumerate(readings)
        ]

    raw_df = make_df(spark, "pings", make_trip_pings(0) + make_trip_pings(10))
    split_ts = at(5 * 86_400)
    buses = make_df(spark, "buses", [{"bus_id": "bus", "tank_litres": 100}])
    tickets = make_df(spark, "breakdowns", [])
    assert (
        train_speed_model(build_tracks(raw_df), f"{tmp_path}/speed", split_ts)
        .first()
        .predicted_kph
        == 30
    )
    assert (
        train_trip_fuel_model(
            filter_valid_pings(raw_df), buses, f"{tmp_path}/fuel", split_ts
        )
        .first()
        .predicted_litres
        == 1
    )
    assert (
        0
        <= train_breakdown_risk_model(
            filter_valid_pings(raw_df), tickets, f"{tmp_path}/risk", split_ts
        )
        .first()
        .risk
        < 0.5
    )


def test_driving_style_clusters_are_compact_and_persisted(spark, data_dirs, tmp_path):
    clustered_df = cluster_driving_styles(
        read_valid_pings(spark, data_dirs["large"]), str(tmp_path)
    )
    assert_matches_sql(
        clustered_df.drop("style"), data_dirs["large"], load_statement("driver_traits")
    )
    features = clustered_df.toPandas().set_index("style").drop(columns="driver_id")
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby("style").mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == scaled.index).mean() >= 0.95
    assert (
        squared_distances[range(len(scaled)), scaled.index].sum()
        <= 0.45 * (scaled**2).to_numpy().sum()
    )

    stored_centroids = (
        spark.read.parquet(f"{tmp_path}/styles")
        .orderBy("style")
        .select(*features.columns)
        .toPandas()
    )
    assert stored_centroids.to_numpy() == pytest.approx(
        features.groupby("style").mean().to_numpy()
    )
    scaling = spark.read.parquet(f"{tmp_path}/scaling").first()
    assert tuple(scaling.mean_kph) == pytest.approx(
        (features.mean_kph.mean(), features.mean_kph.std(ddof=0))
    )
