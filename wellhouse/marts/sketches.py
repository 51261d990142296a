"""Sketch-based approximate aggregations that avoid the full shuffle exact results would require."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from wellhouse import schemas
from wellhouse.functions.text import has_text
from wellhouse.marts.common import is_active

# 2^14 registers take at most 16 KB and give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
SKETCH_COLUMNS = ("wells", "active_wells", "operators")
SUMMARY_SCHEMA = schemas.schema(
    snapshot_date=schemas.DATE,
    well_rows=schemas.LONG,
    **dict.fromkeys(SKETCH_COLUMNS, BinaryType()),
)

DEPTH_QUANTILES = {
    "depth_p10": 0.1,
    "depth_p50": 0.5,
    "depth_p90": 0.9,
    "depth_p99": 0.99,
}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def summarise_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of wells, active wells and operators per snapshot date."""
    return snapshots.groupBy("snapshot_date").agg(
        count("*").alias("well_rows"),
        _build_hll_sketch("well_id", lit(True)).alias("wells"),
        _build_hll_sketch("well_id", is_active()).alias("active_wells"),
        _build_hll_sketch("operator_code", has_text("operator_code")).alias(
            "operators"
        ),
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the summary sketches to estimate distinct counts per snapshot, per year and overall."""
    period_starts = stack(
        lit(3),
        *(lit("snapshot"), "snapshot_date"),
        *(lit("year"), trunc("snapshot_date", "year")),
        *(lit("all"), lit(None)),
    )
    return (
        summaries.select("*", period_starts.alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min("snapshot_date")).alias("period_start"),
            F.sum("well_rows").alias("well_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in SKETCH_COLUMNS
            ),
        )
        .drop("start")
    )


def depth_quantiles(snapshots: DataFrame) -> DataFrame:
    """Return approximate quantiles of positive depths per snapshot date and fluid. Each is an observed value."""
    depth = col("well_total_depth")
    quantiles = percentile_approx(
        depth, list(DEPTH_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        snapshots.filter(depth > 0)
        .groupBy("snapshot_date", "fluid_desc")
        .agg(
            count("*").alias("depth_rows"),
            F.min(depth).alias("min_depth"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DEPTH_QUANTILES)
            ),
            F.max(depth).alias("max_depth"),
        )
    )


def _build_hll_sketch(column: str, condition: Column) -> Column:
    # Hash values first because the sketch would otherwise skip empty strings.
    return hll_sketch_agg(when(condition, xxhash64(column)), HLL_LG_CONFIG_K)
