"""Remove ranges of bytes, lines or sentences from documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from wellhouse.llm.corpus import DOC_KEY, select_key_and_text
from wellhouse.llm.steps import checkpoint
from wellhouse.operators.joins import lookup_join

# Broadcast up to this many ranges (at most 64 MB). Above this threshold, the join shuffles the texts.
MAX_BROADCAST_RANGES = 1 << 19


def join_removed_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and merged ranges (``DOC_KEY``, ``start``, ``end``) as ``removed``.

    ``removed`` is a sorted array of non-overlapping, non-adjacent half-open ranges.
    """
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        ranges.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*DOC_KEY, "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )
    merged = checkpoint(merged, "removed-ranges")
    if merged.select(explode("removed")).count() <= MAX_BROADCAST_RANGES:
        merged = broadcast(merged)
    joined = lookup_join(select_key_and_text(docs), merged, DOC_KEY)
    return joined.select(
        "doc_id", "text", coalesce("removed", array()).alias("removed")
    )


def removed_count() -> Column:
    """Return the total length of the ``removed`` ranges."""
    return aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remaining_items(items: Column) -> Column:
    """Return the array elements outside the ``removed`` ranges."""
    return flatten(_slice_between_ranges(items, size, F.slice))


def remaining_bytes(data: Column) -> Column:
    """Return the bytes outside the ``removed`` ranges."""
    return array_join(
        _slice_between_ranges(data, length, substring).cast("array<string>"), ""
    ).cast("binary")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in an array function, it would be recomputed or copied per element."""
    return transform(array(value), lambda x: func(x))[0]


def _slice_between_ranges(
    column: Column,
    length_fn: Callable[[Column], Column],
    slice_fn: Callable[..., Column],
) -> Column:
    def slice_gaps(value: Column) -> Column:
        starts = array_prepend(col("removed.end"), 0)
        ends = array_append(col("removed.start"), length_fn(value))
        return zip_with(
            starts, ends, lambda start, end: slice_fn(value, start + 1, end - start)
        )

    return evaluate_once(column, slice_gaps)
