"""Aggregates that preserve precision and return null instead of failing on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from wellhouse.functions import ColumnOrName, as_column


def sum_if(value: ColumnOrName, condition: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))


def to_hundredths(amount: ColumnOrName) -> Column:
    """Scale a two-decimal amount to integer hundredths for fast, exact summation."""
    return (as_column(amount) * 100).cast("long")


def mean_amount(amount: ColumnOrName) -> Column:
    """Compute the unrounded mean of an amount, independent of summation order."""
    return avg(to_hundredths(amount)) / 100


def mean_from_totals(total_hundredths: ColumnOrName, count: ColumnOrName) -> Column:
    """Compute the mean amount from pre-aggregated sums (in hundredths) and counts."""
    return try_divide(F.sum(total_hundredths), F.sum(count)) / 100


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation over non-null pairs, returning null if either column is constant."""
    x, y = _complete_pairs(x, y)
    return when(
        _has_variance(x) & _has_variance(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Compute the least-squares slope of y on x: null if x is constant, exactly 0 if only y is constant."""
    x, y = _complete_pairs(x, y)
    return when(
        _has_variance(x), when(_has_variance(y), regr_slope(y, x)).otherwise(0.0)
    )


def _complete_pairs(x: ColumnOrName, y: ColumnOrName) -> tuple[Column, Column]:
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def _has_variance(value: Column) -> Column:
    return F.min(value) < F.max(value)
