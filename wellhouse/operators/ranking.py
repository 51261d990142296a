"""Skew-tolerant deduplication, top-N selection and row numbering within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from wellhouse.functions import ColumnOrName
from wellhouse.operators.joins import lookup_join
from wellhouse.scratch import materialize

# Number of salt buckets per group that ``top_n_per_group`` ranks separately before the final ranking.
GROUP_SLICES = 256
WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the full row with the highest ``order_by`` per key, plus ``aggs`` computed over all the key's rows.

    Uses an aggregate instead of a window: map-side partial aggregation means each task shuffles at most
    one row per key.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest = max_by(
        struct(*value_cols), struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    aliased_aggs = [agg.alias(name) for name, agg in aggs.items()]
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_latest"), *aliased_aggs)
        .select(*keys, "_latest.*", *aggs)
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, at half the cost of ``dropDuplicates`` on wide rows.

    Spark applies the limit before the shuffle, so each task shuffles at most one row per key.
    Put the most selective column first.
    """
    return _limit_per_group(df, keys, asc(keys[0]), 1)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return the ``n`` rows per group with the highest ``order_col``, which must be unique within the group.

    For ``n`` up to the window group limit threshold, Spark ranks within each task before the shuffle.
    Above it, groups are first salted into buckets that are ranked separately. Either way, the final
    ranking sees only the partial top-N results, regardless of group size.
    """
    if n > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_CONF)):
        df = _limit_per_group(
            df,
            [*keys, pmod(xxhash64(order_col), lit(GROUP_SLICES))],
            desc(order_col),
            n,
        )
    return _limit_per_group(df, keys, desc(order_col), n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number`` but without moving a group to a single partition.

    A range-partitioned sort spreads a large group over several partitions. The row number is the row's
    position among its group's rows in the partition, plus the group's row count in earlier partitions.
    The sorted rows are materialized so that both steps see the same partitioning even if tasks are retried.
    """
    sorted_df = df.orderBy(*keys, *order_by).withColumns(
        {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted-rows")
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(*keys, "_slice", (running_count - col("_last_place")).alias("_shift"))
    )
    row_number = (col("_place") + col("_shift")).alias(output_col)
    return lookup_join(sorted_df, offsets, [*keys, "_slice"], "inner").select(
        *df.columns, row_number
    )


def _limit_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Column, n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")
