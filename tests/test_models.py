"""Tests for the models: holdout performance against baselines, data leakage and edge-case input."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    DISTANT_PAST_DATE,
    create_df,
    collect_sorted_rows,
    run_sql,
    make_dimension_row,
)
from wellhouse import schemas
from wellhouse.models import abandonment, forecast, imputation, queries, segments
from wellhouse.operators.merge import update_where
from wellhouse.sources.tables import read_table
from wellhouse.sql_text import load_sql


def read_metrics(lake, model):
    return lake.spark.read.parquet(lake.path(f"models/{model}/metrics")).first()


def split_train_test(scores):
    scores = scores.toPandas()
    return scores[scores.data_split == "train"], scores[scores.data_split == "test"]


def test_fluid_prediction_beats_majority_class_baseline(spark, lake, large_dir):
    train, test = split_train_test(
        queries.fluid_prediction(spark, large_dir, lake.root)
    )
    accuracy = (test.predicted_fluid == test.actual_fluid).mean()
    baseline_accuracy = (test.actual_fluid == train.actual_fluid.mode()[0]).mean()
    assert len(test) >= 1000 and accuracy >= baseline_accuracy + 0.1
    assert tuple(read_metrics(lake, "fluid")) == pytest.approx(
        (len(test), accuracy, baseline_accuracy)
    )


def test_depth_estimation_beats_median_baseline(spark, lake, large_dir):
    train, test = split_train_test(
        queries.depth_estimation(spark, large_dir, lake.root)
    )
    actual = test.actual_depth.astype(float)
    mae = (test.estimated_depth - actual).abs().mean()
    baseline_mae = (train.actual_depth.astype(float).median() - actual).abs().mean()
    assert len(test) >= 1000 and mae <= 0.75 * baseline_mae
    assert tuple(read_metrics(lake, "depth")) == pytest.approx(
        (len(test), mae, baseline_mae), rel=1e-3
    )


def test_fluid_prediction_covers_all_wells_without_label_leakage(spark, awkward_dir):
    wells_df = read_table(spark, awkward_dir, "dim_well")
    relabelled_df = update_where(
        wells_df, col("well_sk") % 5 == 0, fluid_desc=lit("LEAKED")
    )
    output_cols = ("well_id", "predicted_fluid", "confidence")
    predictions = collect_sorted_rows(imputation.predict_fluids(wells_df), *output_cols)
    assert (
        collect_sorted_rows(imputation.predict_fluids(relabelled_df), *output_cols)
        == predictions
    )
    assert len(predictions) == len(
        run_sql(load_sql("marts/current_wells"), awkward_dir)[1]
    )
    assert all(
        fluid.strip() and 0 < confidence < 1 for _, fluid, confidence in predictions
    )


def test_depth_estimation_covers_all_wells_without_label_leakage(spark, awkward_dir):
    wells_df = read_table(spark, awkward_dir, "dim_well")
    relabelled_df = update_where(
        wells_df, col("well_sk") % 5 == 0, well_total_depth=lit(Decimal("7.00"))
    )
    estimates = collect_sorted_rows(
        imputation.estimate_depths(wells_df), "well_id", "estimated_depth"
    )
    assert (
        collect_sorted_rows(
            imputation.estimate_depths(relabelled_df), "well_id", "estimated_depth"
        )
        == estimates
    )
    assert all(0 < depth < math.inf for _, depth in estimates)


def test_imputation_returns_null_without_training_data(spark):
    holdout_row = make_dimension_row(
        well_sk=5, well_id="W", fluid_desc="GAS", well_total_depth=Decimal(900)
    )
    wells_df = create_df(spark, schemas.DIM_WELL, [holdout_row])
    assert collect_sorted_rows(
        imputation.predict_fluids(wells_df), "predicted_fluid", "confidence"
    ) == [(None, None)]
    assert collect_sorted_rows(
        imputation.estimate_depths(wells_df), "data_split", "estimated_depth"
    ) == [("test", None)]


def test_abandonment_risk_meets_auc_threshold(spark, lake, large_dir):
    scores = queries.abandonment_risk(spark, large_dir, lake.root).dropna().toPandas()
    positives = scores.was_abandoned.sum()
    negatives = (~scores.was_abandoned).sum()
    auc = (
        scores.risk.rank()[scores.was_abandoned].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert min(positives, negatives) >= 50 and auc >= 0.75
    assert read_metrics(lake, "abandonment").area_under_curve == pytest.approx(
        auc, abs=1e-3
    )


def test_abandonment_risk_has_no_leakage_from_future_snapshots(spark, awkward_dir):
    snapshots_df = read_table(spark, awkward_dir, "well_snapshots")
    risks_df = abandonment.abandonment_risk(snapshots_df)
    assert (
        collect_sorted_rows(risks_df.drop("risk"))
        == run_sql(load_sql("models/abandonment_cases"), awkward_dir)[1]
    )
    assert all(0 <= risk <= 1 for (risk,) in collect_sorted_rows(risks_df, "risk"))

    is_latest = (
        col("snapshot_date")
        == collect_sorted_rows(snapshots_df, "snapshot_date")[-1][0]
    )
    rescored_df = abandonment.abandonment_risk(
        update_where(snapshots_df, is_latest, mode_desc=lit("ABANDONED"))
    )
    assert collect_sorted_rows(
        rescored_df.filter(~is_latest), "well_id", "risk"
    ) == collect_sorted_rows(risks_df.filter(~is_latest), "well_id", "risk")


def test_price_forecast_is_close_to_naive_baseline_with_calibrated_intervals(
    spark, lake, large_dir
):
    forecasts = queries.price_forecast(spark, large_dir, lake.root).toPandas()
    forecasts = forecasts.sort_values(["series_code", "price_date"])
    series, days, prices, previous_prices = map(
        list, zip(*run_sql(load_sql("models/held_out_prices"), large_dir)[1])
    )
    assert (list(forecasts.series_code), list(forecasts.price_date)) == (series, days)

    actual = np.array(prices, float)
    mae = np.abs(forecasts.forecast_price - actual).mean()
    baseline_mae = np.abs(np.array(previous_prices, float) - actual).mean()
    coverage = (
        (forecasts.lower_price <= actual) & (actual <= forecasts.upper_price)
    ).mean()
    assert mae <= 1.1 * baseline_mae and 0.65 <= coverage <= 0.95
    assert tuple(read_metrics(lake, "price")) == pytest.approx(
        (len(actual), mae, baseline_mae, coverage)
    )


def test_backtest_handles_constant_and_negative_prices_without_lookahead(spark):
    def run_backtest(last_price):
        oscillating_prices = [(-1) ** n * (n % 7) for n in range(49)] + [last_price]
        series = {"FLAT": [3] * 50, "SHORT": [1] * 49, "SWINGING": oscillating_prices}
        observations = [
            (code, n, price)
            for code, prices in series.items()
            for n, price in enumerate(prices)
        ]
        rows = [
            (key, code, DISTANT_PAST_DATE + timedelta(n * n), Decimal(price))
            for key, (code, n, price) in enumerate(observations)
        ]
        backtest_df = forecast.backtest_forecasts(
            create_df(spark, schemas.FACT_OIL_PRICE, rows)
        )
        return collect_sorted_rows(
            backtest_df,
            "series_code",
            "price_date",
            "lower_price",
            "forecast_price",
            "upper_price",
        )

    forecasts = run_backtest(last_price=1)
    assert [row[0] for row in forecasts] == ["FLAT"] * 10 + ["SWINGING"] * 10
    assert all(
        -math.inf < lower <= predicted <= upper < math.inf
        for *_, lower, predicted, upper in forecasts
    )
    assert run_backtest(last_price=999) == forecasts


def test_operator_clusters_are_compact_and_non_empty(spark, large_dir):
    operators = queries.operator_segments(spark, large_dir).toPandas()
    features = np.column_stack(
        [np.log(operators.well_rows), operators.active_share, operators.avg_well_depth]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(operators.segment) == set(range(5))

    centroids = np.array(
        [features[operators.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == operators.segment).mean() >= 0.95
    assert ((features - centroids[operators.segment]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_operators_with_identical_features_share_a_segment(spark):
    codes = ["A", "B", "a", " ", None]
    rows = [
        {
            "snapshot_sk": 1,
            "snapshot_date": DISTANT_PAST_DATE,
            "well_id": "W",
            "operator_code": code,
        }
        for code in codes
    ]
    actual = collect_sorted_rows(
        segments.segment_operators(create_df(spark, schemas.WELL_SNAPSHOTS, rows))
    )
    assert actual == [(code, 1, 0.0, 0.0, 0) for code in "ABa"]
