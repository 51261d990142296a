"""Validity periods of versioned rows.

A row is valid over the half-open interval [``effective_from``, ``effective_to``); a null end date means
open-ended. Rows are first aggregated to one per key and start date, so each window partition holds at
most one row per calendar day, regardless of how many versions a key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lead,
    lit,
    stack,
    when,
)

# Sentinel end date for a version that is still valid.
OPEN_END = date(9999, 12, 31)


def period_end() -> Column:
    """Return ``effective_to``, replacing null with ``OPEN_END``."""
    return coalesce("effective_to", lit(OPEN_END))


def has_positive_duration() -> Column:
    """Return a predicate that is false for zero-length and reversed periods."""
    return col("effective_from") < period_end()


def explode_valid_dates(versions: DataFrame, dates: Column, date_col: str) -> DataFrame:
    """Explode each version into one row per date in ``dates`` on which it is valid, stored in ``date_col``.

    This turns a point-in-time lookup into an equi-join on key and date, avoiding a per-key Cartesian
    product of facts and versions.
    """
    valid_dates = F.filter(
        date_col, lambda day: (day >= col("effective_from")) & _is_before_end(day)
    )
    return versions.withColumn(date_col, dates).withColumn(
        date_col, explode(valid_dates)
    )


def merge_periods(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent periods per key (gaps and islands), counting ``versions_joined``."""
    window = Window.partitionBy(*keys).orderBy("effective_from")
    is_after_gap = col("effective_from") > _max_preceding_end(keys)
    return (
        versions.filter(has_positive_duration())
        .groupBy(*keys, "effective_from")
        .agg(F.max(period_end()).alias("_end"), count("*").alias("_rows"))
        .withColumn("_after_gap", is_after_gap)
        .withColumn("_period", count_if("_after_gap").over(window))
        .groupBy(*keys, "_period")
        .agg(
            F.min("effective_from").alias("effective_from"),
            F.max("_end").alias("effective_to"),
            F.sum("_rows").alias("versions_joined"),
        )
        .drop("_period")
    )


def periods_to_deltas(periods: DataFrame) -> DataFrame:
    """Convert periods to (``change_date``, ``step``) events: +1 at the start and, unless open-ended, -1 at the end."""
    boundaries = stack(lit(2), "effective_from", lit(1), "effective_to", lit(-1))
    deltas = periods.select("*", boundaries.alias("change_date", "step")).drop(
        "effective_from", "effective_to"
    )
    return deltas.filter(col("change_date") < OPEN_END)


def count_overlaps(
    versions: DataFrame, keys: Sequence[str], /, **conditions: Column
) -> DataFrame:
    """Count, per key, the rows with overlapping periods (``overlapping_rows``) and those matching each condition.

    Avoids a self-join. A row overlaps if another starts on the same day, an earlier one ends after its
    start, or the next one starts before its end.
    """
    has_duration = has_positive_duration()
    by_start_date = versions.groupBy(
        *keys, when(has_duration, col("effective_from")).alias("_start")
    ).agg(
        count_if(has_duration).alias("_rows"),
        F.max(when(has_duration, period_end())).alias("_end"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    next_start = lead("effective_from").over(
        Window.partitionBy(*keys).orderBy("effective_from")
    )
    has_overlap = (
        (col("_rows") > 1)
        | (_max_preceding_end(keys) > col("effective_from"))
        | (next_start < col("_end"))
    )
    return (
        by_start_date.withColumnRenamed("_start", "effective_from")
        .withColumn("overlapping_rows", when(has_overlap, col("_rows")).otherwise(0))
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*conditions, "overlapping_rows")))
    )


def _is_before_end(day: Column) -> Column:
    return isnull("effective_to") | (day < col("effective_to"))


def _max_preceding_end(keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("effective_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("_end").over(window)
