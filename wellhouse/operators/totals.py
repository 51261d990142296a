"""Helpers for unions, row counts and share-of-total calculations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide

from wellhouse.operators.joins import lookup_join
from wellhouse.scratch import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return one row per table with its name and row count (0 for an empty table)."""
    return union_all(
        df.agg(lit(table_name).alias(name_col), count("*").alias(count_col))
        for table_name, df in tables.items()
    )


def with_share(
    df: DataFrame, count_col: str, share_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of the ``count_col`` total, either overall or within its ``group_by`` group.

    Totals are aggregated and joined back, because a window would move all the rows to a single partition.
    The input is materialized first to avoid computing it twice.
    """
    df = materialize(df, "groups")
    if not group_by:
        return df.withColumn(
            share_col, try_divide(count_col, df.agg(F.sum(count_col)).scalar())
        )
    totals = df.groupBy(*group_by).agg(F.sum(count_col).alias("_total"))
    return (
        lookup_join(df, totals, group_by)
        .withColumn(share_col, try_divide(count_col, "_total"))
        .drop("_total")
    )
