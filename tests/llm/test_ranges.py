"""Tests for joining ranges to documents and removing them from the text."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, size

from tests.llm.samples import documents
from tests.support import create_df, get_physical_plan, collect_sorted_rows, settings
from wellhouse.llm import ranges
from wellhouse.llm.corpus import select_key_and_text


@pytest.mark.parametrize("limit", [1, 2])
def test_merges_overlapping_or_adjacent_ranges_and_broadcasts_within_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(ranges, "MAX_BROADCAST_RANGES", limit)
    docs_df = documents(spark, [(1, "0123456789"), (2, "untouched")])
    ranges_df = create_df(
        spark,
        "doc_id long, start int, end int",
        [(1, 0, 4), (1, 1, 2), (1, 4, 5), (1, 8, 10), (1, 8, 10)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = ranges.join_removed_ranges(
            docs_df, ranges_df.join(select_key_and_text(docs_df), "doc_id")
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (limit == 2)
        remaining_col = ranges.remaining_bytes(col("text").cast("binary"))
        assert collect_sorted_rows(
            joined_df, size("removed"), ranges.removed_count(), remaining_col
        ) == [(0, 0, b"untouched"), (2, 7, b"567")]
