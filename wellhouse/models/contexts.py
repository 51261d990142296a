"""Models built from statistics grouped by context, such as a field, or a field and an operator.

The categorical features have millions of distinct values, so each model is a table with one row per
context. Training is a single aggregation and scoring uses joins, so it never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, posexplode, struct, zeroifnull

from wellhouse.operators.joins import lookup_join
from wellhouse.scratch import materialize

# The grouping columns that define a context. An empty tuple is the global context.
ContextLevel = tuple[str, ...]

# Labels are summed as fixed-point integers so that training is deterministic regardless of row order.
_LABEL_SCALE = 1_000_000


def explode_contexts(df: DataFrame, levels: Sequence[ContextLevel]) -> DataFrame:
    """Explode each row into one row per level, adding the ``level`` index and ``context`` key."""
    return df.select(
        "*", posexplode(array(*map(_context_key, levels))).alias("level", "context")
    )


def with_context_stats(
    df: DataFrame, model: DataFrame, levels: Sequence[ContextLevel]
) -> DataFrame:
    """Add an ``evidence`` array with the model's statistics for the row's context at each level (null if unseen).

    ``model`` has one row per ``level`` and ``context``, with the statistics in an ``evidence`` struct.
    """
    model = materialize(model, "model", partition_by="level")
    enriched = df
    stats_columns = [f"_evidence_{index}" for index in range(len(levels))]
    for index, level in enumerate(levels):
        level_stats = model.filter(col("level") == index).select(
            "context", col("evidence").alias(stats_columns[index])
        )
        if level:
            enriched = lookup_join(
                enriched.withColumn("context", _context_key(level)),
                level_stats,
                ["context"],
            )
        else:
            enriched = enriched.withColumn(
                stats_columns[index], level_stats.drop("context").scalar()
            )
    return enriched.select(*df.columns, array(*stats_columns).alias("evidence"))


def estimate_smoothed_mean(
    df: DataFrame,
    train_df: DataFrame,
    label: Column,
    levels: Mapping[ContextLevel, float],
    output_column: str,
) -> DataFrame:
    """Estimate a numeric label with a hierarchically smoothed mean, which is null only without training rows.

    ``levels`` maps each level, from coarsest to finest, to a prior weight in rows. Each level's mean is
    shrunk toward the previous estimate by that weight, so rare contexts have little effect and unseen
    contexts have none.
    """
    totals = struct(
        count("*").alias("rows"),
        F.sum((label * _LABEL_SCALE).cast("long")).alias("total"),
    )
    model = (
        explode_contexts(train_df, list(levels))
        .groupBy("level", "context")
        .agg(totals.alias("evidence"))
    )
    estimate = None
    for index, prior_weight in enumerate(levels.values()):
        stats = col("evidence")[index]
        if estimate is None:
            estimate = stats["total"] / stats["rows"]
        else:
            estimate = (zeroifnull(stats["total"]) + prior_weight * estimate) / (
                zeroifnull(stats["rows"]) + prior_weight
            )
    return with_context_stats(df, model, list(levels)).select(
        *df.columns, (estimate / _LABEL_SCALE).alias(output_column)
    )


def _context_key(level: ContextLevel) -> Column:
    return array(*(col(column).cast("string") for column in level)).cast(
        "array<string>"
    )
