"""Entry points that train a model on the tables in ``data_dir`` and return its scores.

Models with a holdout set write their scores and test metrics to ``models/<name>`` in the lakehouse at
``root`` (by default, a new lakehouse in the shared scratch directory) and log the metrics.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wellhouse.models import abandonment, forecast, identity, imputation, segments
from wellhouse.sources.tables import read_table, read_tables
from wellhouse.storage.folders import FullRefreshTable
from wellhouse.storage.lake import Lake

log = logging.getLogger(__name__)


def fluid_prediction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict the fluid of every current well, with a confidence score."""
    predictions = imputation.predict_fluids(read_table(spark, data_dir, "dim_well"))
    return _save_scores_and_metrics(
        Lake.at(spark, root), "fluid", predictions, imputation.fluid_accuracy
    )


def depth_estimation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the depth of every current well."""
    estimates = imputation.estimate_depths(read_table(spark, data_dir, "dim_well"))
    return _save_scores_and_metrics(
        Lake.at(spark, root), "depth", estimates, imputation.depth_error
    )


def abandonment_risk(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score wells on the last two snapshot dates for risk of abandonment by the next snapshot."""
    risks = abandonment.abandonment_risk(read_table(spark, data_dir, "well_snapshots"))
    return _save_scores_and_metrics(
        Lake.at(spark, root), "abandonment", risks, abandonment.area_under_curve
    )


def price_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Generate next-day forecasts with 80% prediction intervals for the last 20% of each series."""
    forecasts = forecast.backtest_forecasts(
        read_table(spark, data_dir, "fact_oil_price")
    )
    return _save_scores_and_metrics(
        Lake.at(spark, root), "price", forecasts, forecast.forecast_error
    ).drop("last_price")


def operator_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster operators into five segments by well count, activity and depth."""
    return segments.segment_operators(read_table(spark, data_dir, "well_snapshots"))


def well_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match registry rows with missing or misspelled ids to known wells."""
    return identity.resolve_identities(
        *read_tables(spark, data_dir, "well_extracts", "dim_well")
    )


def _save_scores_and_metrics(
    lake: Lake,
    model_name: str,
    scores: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    scores = _save(lake, f"models/{model_name}/scores", scores)
    metrics = _save(lake, f"models/{model_name}/metrics", evaluate(scores))
    if log.isEnabledFor(logging.INFO):
        log.info("%s model on held-out rows: %s", model_name, metrics.first().asDict())
    return scores


def _save(lake: Lake, relative_path: str, df: DataFrame) -> DataFrame:
    table = FullRefreshTable(lake.spark, lake.path(relative_path), df.schema)
    table.replace(df)
    return table.read()
