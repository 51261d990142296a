"""Impute missing fluids and depths in the well registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    exp,
    floor,
    log,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from wellhouse.functions.text import blank_to_null
from wellhouse.marts.common import current_wells
from wellhouse.models.contexts import (
    estimate_smoothed_mean,
    explode_contexts,
    with_context_stats,
)
from wellhouse.scratch import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# One in N labelled wells is held out for testing, selected by surrogate key. All wells are scored.
TEST_SPLIT_MODULUS = 5
DEPTH_BAND_METRES = 300

FLUID_LEVELS = (
    (),
    ("depth_band",),
    ("operator_code",),
    ("field_code",),
    ("field_code", "depth_band"),
)
DEPTH_LEVELS = {
    (): 0,
    ("fluid_desc",): 100,
    ("field_code",): 1,
    ("field_code", "operator_code"): 20,
}
# Z-score for the Wilson interval around a fluid's share within a context.
_WILSON_Z = 2.0


def depth_band(depth_column: str = "well_total_depth") -> Column:
    """Bucket depths into fixed-width bands, returning null for missing or non-positive values."""
    return when(
        col(depth_column) > 0,
        floor(col(depth_column).cast("double") / DEPTH_BAND_METRES),
    )


def predict_fluids(dim_well: DataFrame) -> DataFrame:
    """Predict each current well's fluid as the most frequent fluid in its highest-ranked context.

    Contexts are ranked by the Wilson lower bound of that fluid's share, so a clear majority in a large
    sample outranks a unanimous small sample. ``confidence`` is the Laplace-smoothed share.
    """
    wells = current_wells(
        dim_well, "field_code", "operator_code", "well_total_depth", "fluid_desc"
    )
    wells = _with_split(
        wells.withColumn("depth_band", depth_band()),
        "actual_fluid",
        blank_to_null("fluid_desc"),
    )
    fluid_counts = (
        explode_contexts(_filter_split(wells, TRAIN), FLUID_LEVELS)
        .groupBy("level", "context", "actual_fluid")
        .count()
    )
    top_count = F.max("count").cast("double")
    total_count = F.sum("count")
    prediction = struct(
        _wilson_lower_bound(top_count, total_count).alias("sureness"),
        _most_frequent("actual_fluid").alias("predicted_fluid"),
        ((top_count + 1) / (total_count + 2)).alias("confidence"),
    )
    model = fluid_counts.groupBy("level", "context").agg(prediction.alias("evidence"))
    scored = with_context_stats(wells, model, FLUID_LEVELS).withColumn(
        "best", array_max("evidence")
    )
    return scored.select(
        "well_id",
        "well_sk",
        "data_split",
        "actual_fluid",
        "best.predicted_fluid",
        "best.confidence",
    )


def fluid_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy for the model and for a baseline that predicts the most frequent training fluid."""
    fluid_counts = _filter_split(predictions, TRAIN).groupBy("actual_fluid").count()
    test_df = _filter_split(predictions, TEST).withColumn(
        "baseline", fluid_counts.agg(_most_frequent("actual_fluid")).scalar()
    )
    return test_df.agg(
        count("*").alias("test_rows"),
        avg((col("predicted_fluid") == col("actual_fluid")).cast("int")).alias(
            "accuracy"
        ),
        avg((col("baseline") == col("actual_fluid")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def estimate_depths(dim_well: DataFrame) -> DataFrame:
    """Estimate each current well's depth from similar wells, primarily those in the same field.

    Depths are averaged in log space. This keeps estimates positive and, since depths are skewed, close
    to the median, which minimizes absolute error.
    """
    wells = current_wells(
        dim_well, "field_code", "operator_code", "well_total_depth", "fluid_desc"
    )
    wells = _with_split(
        wells,
        "actual_depth",
        when(col("well_total_depth") > 0, col("well_total_depth")),
    )
    scored = estimate_smoothed_mean(
        wells,
        _filter_split(wells, TRAIN),
        log("actual_depth"),
        DEPTH_LEVELS,
        "log_depth",
    )
    estimate = exp("log_depth").alias("estimated_depth")
    return scored.select("well_id", "well_sk", "data_split", "actual_depth", estimate)


def depth_error(estimates: DataFrame) -> DataFrame:
    """Compute test mean absolute error for the model and for a baseline that predicts the training median."""
    actual = col("actual_depth").cast("double")
    median = (
        _filter_split(estimates, TRAIN).agg(percentile_approx(actual, 0.5)).scalar()
    )
    return (
        _filter_split(estimates, TEST)
        .withColumn("baseline", median)
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(col("estimated_depth") - actual)).alias("mean_error"),
            avg(F.abs(col("baseline") - actual)).alias("baseline_mean_error"),
        )
    )


def _with_split(wells: DataFrame, label_name: str, label: Column) -> DataFrame:
    """Add the label and ``data_split`` columns, and materialize the result for reuse in training and scoring."""
    split = (
        when(label.isNull(), UNLABELLED)
        .when(col("well_sk") % TEST_SPLIT_MODULUS == 0, TEST)
        .otherwise(TRAIN)
    )
    return materialize(
        wells.withColumns({"data_split": split, label_name: label}), "labelled-wells"
    )


def _filter_split(wells: DataFrame, split: str) -> DataFrame:
    return wells.filter(col("data_split") == split)


def _most_frequent(column: str) -> Column:
    """Aggregate value counts to the value with the highest ``count``, breaking ties by smallest value."""
    return F.min(struct(-col("count"), column))[column]


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    spread = sqrt(successes * (trials - successes) / trials + _WILSON_Z**2 / 4)
    return (successes + _WILSON_Z**2 / 2 - _WILSON_Z * spread) / (trials + _WILSON_Z**2)
