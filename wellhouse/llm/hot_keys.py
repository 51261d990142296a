"""Join duplicate-group metadata back to documents, handling skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

# With a digest and a few numbers per group, this keeps the broadcast under 64 MB.
MAX_BROADCAST_GROUPS = 1 << 18


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Left join ``rows`` to ``groups`` on ``key``, leaving the group columns null for unmatched rows.

    ``groups`` must be materialized, with one fixed-width row per ``key`` and a ``count`` of the rows with
    that key. It is broadcast in full if it has at most ``max_broadcast`` rows. Otherwise only the hot keys
    are broadcast: those with more than ``1 / max_broadcast`` of the grouped rows, which limits them to
    ``max_broadcast`` keys. Their rows are salted by ``doc_id`` for the shuffle join with the remaining
    groups, so no task receives an entire large group.
    """
    num_groups, num_grouped_rows = groups.agg(count("*"), F.sum("count")).first()
    if num_groups <= max_broadcast:
        return rows.join(broadcast(groups), key, "left")

    is_hot_key = col("count") * max_broadcast > num_grouped_rows
    group = struct(*groups.drop(key).columns)
    large_groups = groups.filter(is_hot_key).select(key, group.alias("large_group"))
    small_groups = groups.filter(~is_hot_key).select(
        key, lit(0).cast("long").alias("salt"), group.alias("small_group")
    )
    return (
        rows.join(broadcast(large_groups), key, "left")
        .withColumn(
            "salt", when(isnull("large_group"), 0).otherwise(xxhash64("doc_id"))
        )
        .join(small_groups, [key, "salt"], "left")
        .withColumn("group", coalesce("large_group", "small_group"))
        .select(key, *rows.drop(key).columns, "group.*")
    )
