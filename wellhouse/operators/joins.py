"""Null-safe joins that avoid row fan-out and tolerate skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has at most one row per join key, using null-safe equality.

    Spark broadcasts the lookup table if its measured size is small. Otherwise both sides are shuffled,
    and adaptive query execution (AQE) splits skewed partitions. AQE does so only if both sides read
    directly from a shuffle, which is not the case for a table just grouped by the same columns. A
    null-safe join hashes its keys differently, which forces that shuffle.
    """
    aliases = {column: f"_lookup_{column}" for column in on}
    condition = reduce(
        operator.and_,
        (col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()),
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the join key occurs at least once in ``other_df`` (null-safe)."""
    keys = other_df.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys, on).withColumn(flag_col, isnotnull(flag_col))


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is not in ``other_df``, using null-safe equality."""
    return lookup_join(df, other_df.select(*on).distinct(), on, "left_anti")
