"""Surrogate key generation without a global sort or a second pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

# The low bits of ``monotonically_increasing_id`` hold the row index; the high bits hold the partition ID.
_ROW_BITS = 33


def fill_surrogate_keys(df: DataFrame, key_col: str, after: int) -> DataFrame:
    """Assign a unique surrogate key greater than ``after`` to each row with no value in ``key_col``.

    Keys are derived from the partition ID and the row's index in the partition, so they have gaps, as a
    database sequence may. Write the result immediately: a retried task then replaces all its rows, and
    keys stay unique after executor loss.

    Spark's own IDs reserve 2^33 values per partition, so a million partitions would exhaust the key space
    in a thousand loads. The Rosenberg-Strong pairing function grows only with the square of its larger input.
    """
    existing_key = col(key_col) if key_col in df.columns else lit(None)
    partition_id = shiftright("_new_row", _ROW_BITS)
    row_index = col("_new_row").bitwiseAND(2**_ROW_BITS - 1)
    shell = greatest(partition_id, row_index)
    return (
        df.withColumn(
            "_new_row", when(existing_key.isNull(), monotonically_increasing_id())
        )
        .withColumn(
            key_col,
            coalesce(
                existing_key,
                shell * shell + shell + partition_id - row_index + (after + 1),
            ),
        )
        .drop("_new_row")
    )
