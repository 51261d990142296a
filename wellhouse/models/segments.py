"""Operator segmentation using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    zeroifnull,
)

from wellhouse.functions.stats import mean_amount
from wellhouse.functions.text import has_text
from wellhouse.marts.common import is_active
from wellhouse.operators.calendar import filter_latest_date
from wellhouse.scratch import materialize


def operator_profiles(snapshots: DataFrame) -> DataFrame:
    """Compute each operator's row count, active share and mean well depth in the latest snapshot."""
    operated_wells = filter_latest_date(snapshots, "snapshot_date").filter(
        has_text("operator_code")
    )
    return operated_wells.groupBy("operator_code").agg(
        count("*").alias("well_rows"),
        avg(is_active().cast("int")).alias("active_share"),
        zeroifnull(mean_amount("well_total_depth")).alias("avg_well_depth"),
    )


def segment_operators(
    snapshots: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster operator profiles with k-means. Well count is log-transformed because it spans orders of magnitude."""
    profiles = materialize(operator_profiles(snapshots), "operator-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = _standardise_features(
        profiles, [log("well_rows"), col("active_share"), col("avg_well_depth")]
    )
    with_features = profiles.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=60, tol=1e-3, predictionCol="segment"
    ).fit(with_features)
    return model.transform(with_features).drop("features")


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over ``df``. Constant features become 0."""
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(features, stats)
    ]
