"""Predict each well's risk of abandonment by the next snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    lead,
    try_divide,
    when,
    zeroifnull,
)

from wellhouse.functions.text import has_text
from wellhouse.marts.common import ABANDONED, get_snapshot_states
from wellhouse.models.contexts import estimate_smoothed_mean
from wellhouse.models.imputation import depth_band
from wellhouse.operators.calendar import collect_distinct_dates, get_adjacent_dates
from wellhouse.scratch import materialize

# The latest dates are scored and held out from training. The first of them has labels for evaluation.
SCORED_DATES = 2
RISK_LEVELS = {
    (): 0,
    ("mode_desc",): 20,
    ("mode_desc", "depth_band"): 500,
    ("mode_desc", "depth_band", "has_fluid"): 1000,
}


def abandonment_risk(snapshots: DataFrame) -> DataFrame:
    """Score non-abandoned wells on the last two dates using the historical abandonment rate of similar wells.

    Features come only from the well's own snapshot row, which prevents leakage of future data.
    """
    examples = materialize(_build_examples(snapshots), "abandonment-cases")
    is_scored = col("snapshot_date").isin(
        *collect_distinct_dates(snapshots, "snapshot_date")[-SCORED_DATES:]
    )
    train_df = examples.filter(~is_scored & isnotnull("was_abandoned"))
    scored = estimate_smoothed_mean(
        examples.filter(is_scored),
        train_df,
        col("was_abandoned").cast("int"),
        RISK_LEVELS,
        "risk",
    )
    return scored.select(
        "snapshot_date", "well_id", "was_abandoned", zeroifnull("risk").alias("risk")
    )


def area_under_curve(risks: DataFrame) -> DataFrame:
    """Compute the ROC AUC of the risk scores on the date with known outcomes.

    Wells in the same context share a risk score, so the ranking window has one row per context.
    """
    label_counts = (
        risks.dropna(subset=["was_abandoned"])
        .groupBy("snapshot_date", "risk")
        .agg(
            count_if("was_abandoned").alias("hits"),
            count_if(~col("was_abandoned")).alias("misses"),
        )
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("snapshot_date").orderBy("risk"))
        - col("misses") / 2
    )
    pair_count = F.sum("hits").cast("double") * F.sum("misses")
    return label_counts.withColumn("outranked", negatives_below).agg(
        zeroifnull(F.sum(col("hits") + col("misses"))).alias("test_rows"),
        try_divide(F.sum(col("hits") * col("outranked")), pair_count).alias(
            "area_under_curve"
        ),
    )


def _build_examples(snapshots: DataFrame) -> DataFrame:
    well_window = Window.partitionBy("well_id").orderBy("snapshot_date")
    is_abandoned = col("mode_desc").eqNullSafe(ABANDONED)
    is_in_next_snapshot = lead("snapshot_date").over(well_window) == col("next_date")
    with_features = snapshots.withColumns(
        {"depth_band": depth_band(), "has_fluid": has_text("fluid_desc")}
    )
    return (
        get_snapshot_states(with_features, "mode_desc", "depth_band", "has_fluid")
        .join(
            broadcast(get_adjacent_dates(snapshots, "snapshot_date")), "snapshot_date"
        )
        .withColumn(
            "was_abandoned",
            when(is_in_next_snapshot, lead(is_abandoned).over(well_window)),
        )
        .filter(~is_abandoned)
        .drop("previous_date", "next_date")
    )
