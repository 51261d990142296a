"""Date-based filters, comparisons and joins.

Date cardinality is bounded regardless of table size: 365 values a year, and under four million across
the full date range. Distinct dates are therefore safe to collect or broadcast, and windows over one
row per key and date have bounded partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    size,
    sort_array,
    stack,
    struct,
    when,
)

from wellhouse.operators.totals import union_all


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[date]:
    """Collect the distinct dates in a column, in ascending order."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


def collect_run_dates(*tables: DataFrame) -> list[date]:
    """Collect the distinct run dates across the tables, in ascending order."""
    return collect_distinct_dates(
        union_all(table.select("run_date") for table in tables), "run_date"
    )


def filter_run_dates(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Filter rows to the given run dates."""
    return df.filter(col("run_date").isin(*run_dates))


def get_latest_date(df: DataFrame, date_column: str) -> date | None:
    """Return the latest date in a column, or None if the DataFrame is empty."""
    return df.agg(F.max(date_column)).first()[0]


def filter_latest_date(df: DataFrame, date_column: str) -> DataFrame:
    """Filter rows to the latest date. The predicate is pushed down to the scan."""
    return df.filter(col(date_column) == df.agg(F.max(date_column)).scalar())


def distinct_dates_array(df: DataFrame, date_column: str) -> Column:
    """Return an ascending array of distinct dates as a scalar subquery, usable in any other DataFrame."""
    return df.agg(sort_array(collect_set(date_column))).scalar()


def get_adjacent_dates(df: DataFrame, date_column: str) -> DataFrame:
    """Return each distinct date with the ``previous_date`` and ``next_date`` present in the column."""
    dates = df.agg(sort_array(collect_set(date_column)).alias(date_column))
    shifted = dates.select(
        date_column,
        array_prepend(date_column, lit(None).cast("date")).alias("previous_date"),
        F.slice(date_column, 2, size(date_column)).alias("next_date"),
    )
    return shifted.select(inline(arrays_zip(*shifted.columns))).filter(
        isnotnull(date_column)
    )


def compare_consecutive(
    states: DataFrame, adjacent_dates: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Pair each key's state with its state on the previous date, for every date except the first.

    ``states`` has one row per key and date, and ``adjacent_dates`` comes from ``get_adjacent_dates``.
    The result has the key, the date, ``previous_date`` and the remaining columns in ``before`` and
    ``after`` structs, one of which is null where the key is absent. This is equivalent to a full outer
    self-join but needs only one scan and one shuffle.
    """
    key_window = Window.partitionBy(key).orderBy(date_column)
    state = struct(
        *(name for name in states.columns if name not in (key, date_column))
    ).alias("state")
    exists_on_previous = lag(date_column).over(key_window) == col("previous_date")
    exists_on_next = lead(date_column).over(key_window).eqNullSafe(col("next_date"))
    with_adjacent = (
        states.select(key, date_column, state)
        .join(broadcast(adjacent_dates), date_column)
        .withColumns(
            {
                "before": when(exists_on_previous, lag("state").over(key_window)),
                "gone_on": when(~exists_on_next, col("next_date")),
            }
        )
    )
    present_row = [date_column, "previous_date", "before", "state"]
    removed_row = ["gone_on", date_column, "state", lit(None)]
    transitions = stack(lit(2), *present_row, *removed_row).alias(
        date_column, "previous_date", "before", "after"
    )
    return with_adjacent.select(key, transitions).filter(
        isnotnull(date_column) & isnotnull("previous_date")
    )


def as_of_join(
    left: DataFrame, right: DataFrame, key: str, left_on: str, right_on: str
) -> DataFrame:
    """Join each distinct key and date in ``left`` to the latest ``right`` row on or before that date.

    ``right`` must have one row per key and date. Its columns are null where there is no match.
    """
    value_columns = [column for column in right.columns if column != key]
    right_events = right.select(
        key, col(right_on).alias(left_on), struct(*value_columns).alias("_known")
    )
    events = union_all([right_events, left.select(key, left_on).distinct()]).withColumn(
        "_asked", isnull("_known")
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(left_on, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = events.withColumn(
        "_known", last("_known", ignorenulls=True).over(running_window)
    )
    return forward_filled.filter("_asked").select(key, left_on, "_known.*")
